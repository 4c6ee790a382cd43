"""Readers, decoders and writers for stored pages, CSV exports, ship reports, positions and tables."""
