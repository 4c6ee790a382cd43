"""Skew-resistant window operations over ordered groups.

A standard window sends every row of a group to the same task, and a single MMSI can account for a third of a position
archive. This module range-partitions large groups into ordered *slices*. Windows run within each slice, each slice is
aggregated to one row, and a second window over those aggregates carries state forward from preceding slices.

The slice ID is stored in ``SLICE_COLUMN``. It is null for unsplit groups, and the column is absent if no group is
split. Key and order columns must be non-null, and rows that match on all of them are treated as duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    last,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from hullmark.functions.columns import evaluated_once
from hullmark.session import cached, materialize

SLICE_COLUMN = "_slice"
MAX_WINDOW_ROWS = 50_000
MAX_CUTS = 2**16 - 1

_SAMPLES_PER_SLICE = 32
_MAX_PUSHDOWN_VALUES = 100


def slice_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """If any group exceeds about ``MAX_WINDOW_ROWS`` rows, split groups into slices of about half that size.

    As in a distributed sort, one sample determines both whether and where to split; the slices cover every row.
    Boundaries follow the row distribution, so neither bursts at one timestamp nor outlier timestamps cause skew.
    Slices grow with the table once it would need more than ``MAX_CUTS`` boundaries. ``rows`` is evaluated more than
    once, so materialize it if it is expensive to compute.
    """
    stride = min(_SAMPLES_PER_SLICE, MAX_WINDOW_ROWS // 2)
    with cached(rows.sample(stride / (MAX_WINDOW_ROWS // 2), seed=0)) as sample:
        max_group_samples, total_samples = (
            sample.groupBy(*keys)
            .count()
            .agg(F.max("count"), F.sum("count"))
            .fillna(0)
            .first()
        )
        samples_per_slice = max(stride, 2 * total_samples // MAX_CUTS)
        if max_group_samples <= 2 * samples_per_slice:
            return rows
        boundary_rows = materialize(
            sample.sample(stride / samples_per_slice, seed=1)
            .withColumn(
                "_sample_no",
                row_number().over(Window.partitionBy(*keys).orderBy(*order)),
            )
            .filter(col("_sample_no") % stride == 0)
            .drop("_sample_no")
            .limit(MAX_CUTS),
            "cuts",
        )
    return _assign_slice_ids(rows, boundary_rows, keys, order).withMetadata(
        SLICE_COLUMN, _collect_pushdown_values(boundary_rows, keys)
    )


def _collect_pushdown_values(
    boundary_rows: DataFrame, keys: Sequence[str]
) -> dict[str, list]:
    """Collect the sliced groups' distinct values of the first key column for predicate pushdown.

    Returns an empty dict if there are no keys, the key type is unsupported or there are too many values.
    """
    if not keys or dict(boundary_rows.dtypes)[keys[0]] not in (
        "int",
        "bigint",
        "string",
    ):
        return {}
    values = [
        value
        for (value,) in boundary_rows.select(keys[0])
        .distinct()
        .take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    return {keys[0]: values} if len(values) <= _MAX_PUSHDOWN_VALUES else {}


def _filter_sliced_groups(sliced: DataFrame) -> DataFrame:
    """Filter to the groups that were split, pushing the predicate down to the scan when their keys are known."""
    for key, values in sliced.schema[SLICE_COLUMN].metadata.items():
        sliced = sliced.filter(col(key).isin(values))
    return sliced.filter(col(SLICE_COLUMN).isNotNull())


def _assign_slice_ids(
    rows: DataFrame, boundary_rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Assign each row a slice ID by binary search over its group's slice boundaries.

    Duplicates cannot be split across slices. However, a heavily duplicated row is almost certain to be sampled as a
    boundary, and each boundary row replaces all of its duplicates, so they are dropped before the shuffle.
    """
    sort_key = struct(*order)
    group_boundaries = boundary_rows.groupBy(*keys).agg(
        sort_array(collect_list(sort_key)).alias("_cuts")
    )
    with_boundaries = (
        rows.withColumn("_is_opener", lit(False))
        .unionByName(boundary_rows.withColumn("_is_opener", lit(True)))
        .join(broadcast(group_boundaries), list(keys), "left")
        .withColumns(
            {"_place": sort_key, SLICE_COLUMN: when(col("_cuts").isNotNull(), 0)}
        )
    )
    for bit in reversed(range(MAX_CUTS.bit_length())):
        candidate_id = f"{SLICE_COLUMN} + {1 << bit}"
        with_boundaries = with_boundaries.withColumn(
            SLICE_COLUMN,
            expr(
                f"if(get(_cuts, {candidate_id} - 1) <= _place, {candidate_id}, {SLICE_COLUMN})"
            ),
        )
    is_boundary_duplicate = expr(
        f"NOT _is_opener AND get(_cuts, {SLICE_COLUMN} - 1) <=> _place"
    ).alias("_is_replaced")
    with_slice_ids = evaluated_once(
        with_boundaries.select(*rows.columns, SLICE_COLUMN, is_boundary_duplicate),
        [SLICE_COLUMN, "_is_replaced"],
    )
    return with_slice_ids.filter("NOT _is_replaced").drop("_is_replaced")


def get_slice_keys(sliced: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the columns that uniquely identify a slice of ``sliced``."""
    return [*keys, SLICE_COLUMN] if SLICE_COLUMN in sliced.columns else list(keys)


def build_slice_window(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    """Build a window partitioned by slice and sorted by ``order``."""
    return Window.partitionBy(*get_slice_keys(sliced, keys)).orderBy(*order)


def is_first_copy(window: WindowSpec, order: Sequence[str]) -> Column:
    """Flag exactly one row in each set of duplicates, given a window from ``build_slice_window``."""
    sort_key = struct(*order)
    return ~sort_key.eqNullSafe(lag(sort_key).over(window))


def with_previous(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    value: Column,
) -> DataFrame:
    """Deduplicate rows and add column ``name`` with the last non-null ``value`` from the group's preceding rows.

    Equivalent to ``lag`` when the value is never null, such as a struct.
    """
    rows = sliced.withColumn("_value", value)
    window = build_slice_window(rows, keys, order)
    last_value = last("_value", ignorenulls=True)
    lagged = (
        rows.withColumns(
            {
                name: last_value.over(_preceding_rows_window(window)),
                "_is_first": is_first_copy(window, order),
            }
        )
        .filter("_is_first")
        .drop("_value", "_is_first")
    )
    if SLICE_COLUMN not in rows.columns:
        return lagged
    previous_slice_values = (
        _filter_sliced_groups(rows)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            max_by("_value", when(col("_value").isNotNull(), struct(*order))).alias(
                "_value"
            )
        )
        .select(
            *keys,
            SLICE_COLUMN,
            last_value.over(_preceding_slices_window(keys)).alias("_carried"),
        )
    )
    return (
        lagged.join(previous_slice_values, [*keys, SLICE_COLUMN], "left")
        .withColumn(name, coalesce(name, "_carried"))
        .drop("_carried")
    )


def with_running_totals(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str], *amounts: str
) -> DataFrame:
    """Add a running total ``<amount>_so_far`` and a group total ``<amount>_total`` for each amount column.

    The running total includes the current row. Input rows must be distinct.
    """
    window = build_slice_window(sliced, keys, order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_slice_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_slice_totals = sliced.select(
        "*",
        *(
            F.sum(amount).over(running_window).alias(f"{amount}_so_far")
            for amount in amounts
        ),
        *(
            F.sum(amount).over(full_slice_window).alias(f"{amount}_total")
            for amount in amounts
        ),
    )
    if SLICE_COLUMN not in sliced.columns:
        return with_slice_totals

    def sum_amounts_over(window_spec: WindowSpec) -> Column:
        return struct(
            *(F.sum(amount).over(window_spec).alias(amount) for amount in amounts)
        )

    cross_slice_totals = (
        _filter_sliced_groups(sliced)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.sum(amount).alias(amount) for amount in amounts))
        .withColumns(
            {
                "_earlier": sum_amounts_over(_preceding_slices_window(keys)),
                "_all": sum_amounts_over(Window.partitionBy(*keys)),
            }
        )
        .drop(*amounts)
    )
    return (
        with_slice_totals.join(cross_slice_totals, [*keys, SLICE_COLUMN], "left")
        .withColumns(
            {
                f"{amount}_so_far": expr(
                    f"{amount}_so_far + coalesce(_earlier.{amount}, 0)"
                )
                for amount in amounts
            }
        )
        .withColumns(
            {
                f"{amount}_total": coalesce(f"_all.{amount}", f"{amount}_total")
                for amount in amounts
            }
        )
        .drop("_earlier", "_all")
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_order: Sequence[str],
    event_order: Sequence[str],
    name: str,
    forward: bool = False,
) -> DataFrame:
    """Deduplicate ``rows`` and join each to its group's latest event at or before its timestamp, as struct ``name``.

    ``row_order`` and ``event_order`` each name a timestamp column and an ID column. With ``forward``, match the
    earliest event at or after the row's timestamp instead. Ties are broken by the highest event ID, or the lowest with
    ``forward``. The inputs are unioned into one sliced timeline, so the cost scales with the sum of their sizes rather
    than the product.
    """

    def build_sort_exprs(time_col: str, id_col: str, is_row: bool) -> list[str]:
        invert_op = "~" if forward else ""
        return [
            f"{invert_op}unix_micros({time_col}) AS _time",
            f"{is_row} AS _is_row",
            f"{invert_op}bigint({id_col}) AS _id",
        ]

    order = ["_time", "_is_row", "_id"]
    probe_rows = rows.selectExpr("*", *build_sort_exprs(*row_order, is_row=True))
    event_expr = f"struct(* EXCEPT ({', '.join(keys)})) AS _event"
    event_rows = events.selectExpr(
        *keys, *build_sort_exprs(*event_order, is_row=False), event_expr
    )
    timeline = slice_groups(
        probe_rows.unionByName(event_rows, allowMissingColumns=True), keys, order
    )
    return (
        with_previous(timeline, keys, order, name, col("_event"))
        .filter("_is_row")
        .select(*rows.columns, name)
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return _preceding_rows_window(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
