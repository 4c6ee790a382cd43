"""A per-ship index of day partitions, used to find a ship's adjacent rows without a full table scan."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, expr, sort_array

from hullmark.primitives.merging import latest_row
from hullmark.sources.stored_table import StoredTable, TableLayout

# One row per ship, listing the day partitions of a job's table that contain rows for that ship.
SHIP_DAYS = TableLayout(
    "ship_days",
    "mmsi bigint, days array<date>, revision bigint",
    merge=partial(latest_row, keys=["mmsi"], order=["revision"]),
)


def look_up_days(index: StoredTable, batch: DataFrame) -> DataFrame:
    """Return one row per ship in ``batch``, with its indexed ``days`` and its days in the batch (``new_days``).

    ``neighbours`` holds the nearest indexed day before and after each new day, excluding the new days themselves.
    """
    nearest_sql = "array_max(filter(days, day -> day < new)), array_min(filter(days, day -> day > new))"
    neighbours_sql = f"array_except(array_compact(flatten(transform(new_days, new -> array({nearest_sql})))), new_days)"
    ships = (
        batch.groupBy("mmsi")
        .agg(collect_set("day").alias("new_days"))
        .join(index.read(), "mmsi", "left")
    )
    ship_days = ships.selectExpr("mmsi", "new_days", "nvl(days, array()) AS days")
    return ship_days.withColumn("neighbours", expr(neighbours_sql))


def read_ship_days(table: StoredTable, ships: DataFrame, days_col: str) -> DataFrame:
    """Read each ship's rows for the days in its ``days_col`` array, pruning partitions that no ship references."""
    lookup_keys = ships.select("mmsi", explode(days_col).alias("day"))
    rows = table.read(
        lookup_keys.agg(collect_set(col("day").cast("string"))).first()[0]
    )
    return rows.withColumn("day", expr(table.layout.day)).join(
        lookup_keys, ["mmsi", "day"], "left_semi"
    )


def upsert_ship_days(
    index: StoredTable, ships: DataFrame, days_sql: str, batch_id: int
) -> None:
    """Upsert each ship's index entry from the SQL array expression ``days_sql``, skipping unchanged entries."""
    changed = ships.withColumn("revised", sort_array(expr(days_sql))).filter(
        "revised != days"
    )
    index.upsert(
        changed.selectExpr("mmsi", "revised AS days", f"{batch_id:d} AS revision"),
        batch_id,
    )
