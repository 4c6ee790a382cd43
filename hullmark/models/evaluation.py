"""The shared model result type and the train/test split for ship models."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from hullmark.sources.tables import write_snapshot

log = logging.getLogger(__name__)

# Deterministic split that holds out about 20% of ships for testing.
TRAIN_TEST_SPLIT_SQL = "if(right(imo, 1) IN ('0', '5'), 'test', 'train')"

_MAX_LOGGED_ROWS = 20


class ModelResult(NamedTuple):
    """A model's output rows and a short evaluation report."""

    rows: DataFrame
    report: DataFrame

    def publish(self, output_dir: str) -> DataFrame:
        """Write the report to the ``report`` table, log it, and return the output rows."""
        for row in write_snapshot(self.report, f"{output_dir}/report").take(
            _MAX_LOGGED_ROWS
        ):
            log.info("%s: %s", output_dir, row.asDict())
        return self.rows
