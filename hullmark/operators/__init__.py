"""DataFrame transformations for ships, pages, positions, zones and cargoes."""
