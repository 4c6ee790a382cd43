"""Skew-resistant joins, windows, statistics and graph algorithms."""
