"""Near-duplicate detection with SimHash (Charikar, 2002), using an inverted index on byte position and value.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index has one posting
list per byte position and value. Counting shared lists finds the candidate pairs with enough matching bytes, and only
those are compared bit by bit.

A single global index would have 2,048 posting lists and make the counting quadratic. However, at least half of a
candidate pair's matching bytes fall in the same half of the fingerprint, so the index is sharded by every combination
of that many bytes within a half. At distance three this gives eight shards per fingerprint, and two random
fingerprints share a posting list for a given shard mask and position with probability one in four billion.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from hullmark.llm.batches import (
    concat_aranges,
    split_ranges_by_weight,
    rebatch_by_group,
)
from hullmark.llm.columns import text_or_empty
from hullmark.llm.selection import replicate_rows, row_key, mark_rows_to_keep
from hullmark.primitives.graph_tasks import contract_to_stars
from hullmark.primitives.graphs import connected_components
from hullmark.primitives.skew import join_lookup
from hullmark.session import materialize

HASH_SEED = 42
BLOCK_FINGERPRINTS = 1024
TALLY_ENTRIES = 1_000_000

_SHINGLE_BATCH_SIZE = 2**16 - 1
_TILE_KEYS = ["mask", "masked", "tile"]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each row of ``docs``.

    Fingerprints are signed 64-bit integers, linked when their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and that row is kept. Fingerprints are
    deduplicated before indexing, skewed shards are split across tasks, and tasks emit a spanning forest instead of
    all pairs. These optimizations preserve connectivity exactly.

    Null or blank text has fingerprint zero and is linked like any other. A tied bit vote gives zero. Null ids sort
    last, and only one copy of a duplicate row is kept. Text is never truncated. Other columns are ignored, and empty
    input returns an empty result.
    """
    decisions = _compute_dedup_decisions(docs, shingle_words, max_distance)
    return decisions.selectExpr(
        "doc_id", "fingerprint", "keep_id AS component_id", "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the one row per group that ``find_near_duplicates`` keeps, with all columns unchanged."""
    return replicate_rows(
        docs, _compute_dedup_decisions(docs, shingle_words, max_distance), "kept"
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all ``fingerprint`` pairs within ``max_distance``.

    A shard larger than two blocks is split into blocks of about ``BLOCK_FINGERPRINTS``. Each pair of blocks forms a
    *tile* with its own index, so per-task work and memory do not depend on shard skew.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(f"max_distance must be from 0 to 6, not {max_distance}")
    subsets = (
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, _shard_bytes(max_distance))
    )
    masks = [
        int.from_bytes(
            [255 * (position in subset) for position in range(8)], signed=True
        )
        for subset in subsets
    ]
    entries = (
        materialize(fingerprints.select("fingerprint").distinct(), "fingerprints")
        .withColumn("mask", explode(lit(masks).cast("array<bigint>")))
        .withColumn("masked", expr("fingerprint & mask"))
    )
    shards = entries.groupBy("mask", "masked").agg(
        ceil(count("*") / BLOCK_FINGERPRINTS).alias("n_blocks")
    )
    other_blocks_sql = "array_remove(sequence(0L, n_blocks - 1), block)"
    tiles_sql = f"transform({other_blocks_sql}, other -> least(block, other) * n_blocks + greatest(block, other))"
    return (
        join_lookup(
            entries,
            materialize(shards.filter("n_blocks > 2"), "crowded"),
            ["mask", "masked"],
            "left",
        )
        .withColumn("block", expr("pmod(xxhash64(fingerprint), n_blocks)"))
        .selectExpr(
            "fingerprint",
            "mask",
            "masked",
            f"explode(nvl({tiles_sql}, array(0L))) AS tile",
        )
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(
            partial(_link_tiles, max_distance=max_distance),
            "node bigint, parent bigint",
        )
        .toDF("a", "b")
    )


def _shard_bytes(max_distance: int) -> int:
    return (8 - max_distance + 1) // 2


def _compute_dedup_decisions(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    texts = docs.select(
        row_key(docs), "doc_id", text_or_empty().cast("binary").alias("text")
    )
    schema = texts.selectExpr("row_key", "doc_id", "0L AS fingerprint").schema
    hashed = texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), schema
    )
    rows = materialize(
        hashed.withColumn("row_id", monotonically_increasing_id()), "fingerprints"
    )
    # Materialize the edges so linking and contraction don't share a task, which would need a second Python worker.
    edges = materialize(link_fingerprints(rows, max_distance), "links")
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = join_lookup(rows, components, ["fingerprint"], "left")
    return mark_rows_to_keep(
        grouped.withColumn("component", coalesce("component", "fingerprint")),
        "component",
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise strict majority of the shingle hashes. Lowercasing and splitting are ASCII-only by design."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in batch["text"]],
            pa.int64(),
        )
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for rows, tile_ids in rebatch_by_group(batches, _TILE_KEYS):
        fingerprints = rows["fingerprint"].to_numpy()
        posting_keys = (tile_ids[:, None] * 8 + np.arange(8)) * 256 + fingerprints.view(
            np.uint8
        ).reshape(-1, 8)
        is_outside_mask = rows["mask"].to_numpy().view(np.uint8).reshape(-1, 8) == 0
        for row_pairs, shared_counts in _count_shared_postings(
            posting_keys[is_outside_mask].reshape(len(rows), -1)
        ):
            pairs = fingerprints[
                row_pairs[
                    shared_counts + _shard_bytes(max_distance) >= 8 - max_distance
                ]
            ]
            yield contract_to_stars(
                pairs[
                    np.bitwise_count((pairs[:, 0] ^ pairs[:, 1]).view(np.uint64))
                    <= max_distance
                ]
            )


def _count_shared_postings(
    posting_keys: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Given each row's posting list keys, yield the row pairs that share a list and the number of lists they share.

    Each row scans the entries after its own in each of its lists, in batches of about ``TALLY_ENTRIES`` entries.
    """
    n_rows, keys_per_row = posting_keys.shape
    index = np.argsort(posting_keys, axis=None, kind="stable")
    sorted_keys = posting_keys.ravel()[index]
    next_entry = np.empty_like(index)
    next_entry[index] = np.arange(1, index.size + 1)
    n_later = (
        np.searchsorted(sorted_keys, sorted_keys, side="right")[next_entry - 1]
        - next_entry
    )
    for start_row, end_row in split_ranges_by_weight(
        n_later.reshape(posting_keys.shape).sum(axis=1), TALLY_ENTRIES
    ):
        entries = np.arange(start_row * keys_per_row, end_row * keys_per_row)
        later_entries = index[
            np.repeat(next_entry[entries], n_later[entries])
            + concat_aranges(n_later[entries])
        ]
        pair_ids = (
            np.repeat(entries // keys_per_row * n_rows, n_later[entries])
            + later_entries // keys_per_row
        )
        pair_ids, shared_counts = np.unique(pair_ids, return_counts=True)
        yield np.column_stack(np.divmod(pair_ids, n_rows)), shared_counts
