"""Helpers for rebatching a task's Arrow record batches to keep its memory usage bounded."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Split ``weights`` into contiguous index ranges that each sum to at most ``limit``, excluding their last item."""
    range_ids = (np.cumsum(weights) - weights) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(weights)]
    )


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, with a soft limit of ``max_bytes`` of ``text`` per batch."""
    for batch in batches:
        for start, stop in split_ranges_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with each row's batch-local group ID. Input must be sorted by integer ``keys``."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(rows[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_ids = np.concatenate([[0], np.cumsum(key_changed)])
        if last_group_start := np.searchsorted(group_ids, group_ids[-1]):
            yield rows.slice(0, last_group_start), group_ids[:last_group_start]
        pending = rows.slice(last_group_start)
    if pending is not None:
        yield pending, np.zeros(len(pending), np.int64)


def concat_aranges(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``np.arange(count)`` for each count in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
