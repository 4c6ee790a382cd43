"""Recover missing IMOs by fuzzy matching vessel names against rows that have an IMO.

Tonnage, length and width are the blocking keys, so rows are compared only when all three are equal. Most blocks
contain few names. A hot block, such as a long series of sister ships, is subdivided by progressively finer name
signatures, which avoids an all-pairs comparison without losing matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from hullmark.functions.text import comparable_name, null_if_empty, trim_whitespace
from hullmark.operators.registry import MEASURE_COLUMNS, parse_registry
from hullmark.primitives.skew import AdaptiveLookup, join_lookup, salted_join
from hullmark.session import materialize

MAX_EDIT_DISTANCE = 2
HOT_BLOCK_THRESHOLD = 64

# With two segments, a signature covers only the blocking keys and the name length. At the highest count, each segment
# of a typical name is a single character, which also separates names that differ only in a serial number.
_NAME_SEGMENT_COUNTS = (2, 8, 48)

_BLOCKING_KEYS = list(MEASURE_COLUMNS)
_IS_COMPARABLE = " AND ".join(f"{col} IS NOT NULL" for col in [*_BLOCKING_KEYS, "name"])


def match_missing_imo(raw_registry: DataFrame) -> DataFrame:
    """Return the best matching IMO and the number of candidate IMOs for each registry row without one.

    A match has the same blocking keys and a name within ``MAX_EDIT_DISTANCE`` edits. The best match has the lowest
    edit distance, with ties broken by the smallest IMO.
    """
    registry = parse_registry(raw_registry, skip_empty_imo=False)
    clean_cols = {
        "imo": null_if_empty(trim_whitespace("imo")),
        "name": null_if_empty(comparable_name("ship_name")),
    }
    rows = materialize(
        registry.withColumns(clean_cols).select(
            "row_seq", "imo", "name", *_BLOCKING_KEYS
        ),
        "names",
    )
    missing_imo_rows = rows.filter("imo IS NULL").drop("imo")
    query_names = (
        missing_imo_rows.filter(_IS_COMPARABLE)
        .select(*_BLOCKING_KEYS, "name")
        .distinct()
    )
    known_names = rows.filter(f"imo IS NOT NULL AND {_IS_COMPARABLE}").selectExpr(
        *_BLOCKING_KEYS, "name AS known_name", "imo"
    )

    similar_names = materialize(
        _find_similar_names(query_names, known_names.drop("imo").distinct()),
        "similar-names",
    )
    matches = (
        join_lookup(
            known_names.distinct(), similar_names, [*_BLOCKING_KEYS, "known_name"]
        )
        .groupBy(*_BLOCKING_KEYS, "name")
        .agg(
            F.min(struct("edits", "imo")).alias("best"),
            count_distinct("imo").alias("n_candidates"),
        )
    )
    return salted_join(
        missing_imo_rows, matches, [*_BLOCKING_KEYS, "name"], "left"
    ).selectExpr(
        "row_seq",
        "best.imo AS matched_imo",
        "best.edits",
        "coalesce(n_candidates, 0) AS n_candidates",
    )


def _find_similar_names(query_names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return the (``name``, ``known_name``) pairs in each block that are within ``MAX_EDIT_DISTANCE`` edits."""
    pairs = reduce(
        DataFrame.unionByName, _generate_candidate_pairs(query_names, known_names)
    )
    return (
        pairs.withColumn("edits", levenshtein("name", "known_name", MAX_EDIT_DISTANCE))
        .filter("edits >= 0")
        .distinct()
    )


def _generate_candidate_pairs(
    query_names: DataFrame, known_names: DataFrame
) -> Iterator[DataFrame]:
    """Yield name pairs that share an infrequent signature, deferring names with hot signatures to a finer pass."""
    for max_segments in _NAME_SEGMENT_COUNTS:
        probes = _add_signatures(query_names, "name", max_segments, growths=[-1, 0, 1])
        index = _add_signatures(known_names, "known_name", max_segments, growths=[0])
        if max_segments == _NAME_SEGMENT_COUNTS[-1]:
            break
        hot_signatures = (
            index.groupBy("signature")
            .count()
            .filter(F.col("count") > HOT_BLOCK_THRESHOLD)
            .drop("count")
        )
        hot_lookup = AdaptiveLookup(
            materialize(hot_signatures, "signatures"), ["signature"]
        )
        if hot_lookup.table.isEmpty():
            break
        yield _join_on_signature(
            hot_lookup.join(probes, "left_anti"), hot_lookup.join(index, "left_anti")
        )
        query_names = _select_names_in_hot_blocks(probes, hot_lookup)
        known_names = _select_names_in_hot_blocks(index, hot_lookup)
    yield _join_on_signature(probes, index)


def _select_names_in_hot_blocks(
    signatures: DataFrame, hot_lookup: AdaptiveLookup
) -> DataFrame:
    names = materialize(
        hot_lookup.join(signatures, "left_semi").drop("signature").distinct(),
        "crowded-names",
    )
    # Repartition explicitly: Spark sizes tasks by their input and does not account for the upcoming explode.
    return names.repartition(names.sparkSession.sparkContext.defaultParallelism)


def _join_on_signature(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Sort-merge join on the signature and blocking keys.

    Spark estimates the exploded signatures to be no larger than the input names, and might otherwise broadcast far
    too much data.
    """
    return (
        probes.hint("merge")
        .join(index, ["signature", *_BLOCKING_KEYS])
        .drop("signature")
    )


def _add_signatures(
    df: DataFrame, name: str, max_segments: int, growths: list[int]
) -> DataFrame:
    """Explode each row into hashes of ``name``, at least one of which is shared with any known name within two edits.

    When a known name is split into equal segments, two edits affect at most two of them. Each ``signature`` hashes the
    blocking keys and the name with segments ``first`` and ``second`` removed. In a misspelt name these segments may
    have lost or gained a character, so every length delta in ``growths`` is tried for both. Two edits in one segment
    are covered by pairing it with an adjacent segment, since no characters lie between them.
    """

    def offset_sql(segment: str) -> str:
        return f"int(bigint(known_length) * ({segment}) div n_pieces)"

    prefix = f"left({name}, {offset_sql('first')})"
    middle = f"substr({name}, {offset_sql('first + 1')} + grown + 1, {offset_sql('second')} - {offset_sql('first + 1')})"
    suffix = f"right({name}, known_length - {offset_sql('second + 1')})"
    signature = xxhash64(
        *_BLOCKING_KEYS,
        "known_length",
        "first",
        "second",
        *map(expr, (prefix, middle, suffix)),
    )
    return (
        df.withColumn("grown", explode(lit(growths)))
        .withColumn("also_grown", explode(lit(growths)))
        .withColumn("known_length", length(name) - F.col("grown") - F.col("also_grown"))
        .withColumn(
            "n_pieces", expr(f"greatest(least(known_length, {max_segments}), 2)")
        )
        .withColumn("second", expr("explode(sequence(1, n_pieces - 1))"))
        .withColumn("first", expr("explode(sequence(0, second - 1))"))
        .select(*df.columns, signature.alias("signature"))
    )
