"""Select rows using a few narrow columns, then apply those decisions to the full rows that contain the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, xxhash64

from hullmark.functions.columns import quoted
from hullmark.primitives.skew import join_lookup
from hullmark.session import materialize


def row_key(docs: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a full-row hash, so rows with null or duplicate ids can still be matched."""
    columns = [col(quoted(name)).cast("string") for name in docs.columns]
    digest = xxhash64(
        *(part for column in columns for part in (column.isNull(), column))
    )
    return struct("doc_id", digest.alias("digest")).alias("row_key")


def mark_rows_to_keep(rows: DataFrame, group_col: str) -> DataFrame:
    """Add ``group_size`` and ``keep_id`` (the group's smallest ``doc_id``), and flag one row per group as ``kept``.

    Null ids sort last, and the unique ``row_id`` breaks ties between duplicate rows. ``rows`` is read more than once.
    """
    sort_key = struct(col("doc_id").isNull().alias("is_null"), "row_key", "row_id")
    groups = rows.groupBy(group_col).agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    joined = join_lookup(
        rows,
        materialize(groups.filter("group_size > 1"), "groups"),
        [group_col],
        "left",
    )
    return joined.withColumns(
        {
            "keep_id": coalesce("first.row_key.doc_id", "doc_id"),
            "group_size": coalesce("group_size", lit(1)),
            "kept": expr("first IS NULL OR first.row_id = row_id"),
        }
    ).drop("first")


def replicate_rows(docs: DataFrame, decisions: DataFrame, copies_col: str) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as the numeric or boolean ``copies_col`` specifies.

    ``decisions`` must have one row per row of ``docs``, with its ``row_key`` and ``copies_col``. Only decisions that
    drop or duplicate rows are joined, so the text is not shuffled if they are small enough to broadcast, and is
    shuffled once otherwise.
    """
    decisions = decisions.select("row_key", col(copies_col).cast("int").alias("copies"))
    copy_bounds = decisions.groupBy("row_key").agg(
        F.min("copies").alias("fewest"), F.max("copies").alias("most")
    )
    changes = materialize(copy_bounds.filter("fewest != 1 OR most != 1"), "changes")
    rows = docs.select(row_key(docs), struct("*").alias("row"))
    counted = join_lookup(rows, changes.drop("most"), ["row_key"], "left").selectExpr(
        "row", "nvl(fewest, 1) AS copies"
    )

    # Identical rows share a key, so any copies beyond their minimum count are made from one representative row.
    varying = changes.filter("fewest != most")
    if not varying.isEmpty():
        unique_rows = materialize(
            join_lookup(rows, varying, ["row_key"]).dropDuplicates(["row_key"]),
            "specimens",
        )
        counted = counted.union(
            join_lookup(decisions, unique_rows, ["row_key"]).selectExpr(
                "row", "copies - fewest"
            )
        )
    return counted.selectExpr("row", "explode(array_repeat(0, copies))").select("row.*")
