"""Shared settings for the built-in queries."""

from datetime import UTC, datetime

SITE_URL = "https://ships.example"
MAP_URL = "https://map.example"

# Cutoff timestamp for snapshot comparisons and train/test splits.
CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

GT_CLASS_THRESHOLD = 120_000
