"""Vectorized Douglas-Peucker simplification of multiple polylines, for use inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keep points exactly at the tolerance so the error bound holds despite floating-point rounding.
ROUNDING_TOLERANCE_FACTOR = 1 - 1e-9

_MAX_SHORT_SPAN_POINTS = 256
_MIN_HULL_POINTS = 64


def thin_pieces(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify polylines given as ordered fixes, where ``starts_piece`` marks each new line. Lines may span batches."""

    def simplify(fixes: pa.Table) -> list[pa.RecordBatch]:
        lon, lat, is_start = (
            fixes[name].to_numpy() for name in ("lon", "lat", "starts_piece")
        )
        return fixes.filter(
            compute_keep_mask(lon + 1j * lat, is_start, tolerance)
        ).to_batches()

    pending_batches = []
    for batch in filter(len, batches):
        if (start_indices := np.flatnonzero(batch["starts_piece"])).size:
            yield from simplify(
                pa.Table.from_batches(
                    [*pending_batches, batch.slice(0, start_indices[-1])]
                )
            )
            pending_batches = []
            batch = batch.slice(start_indices[-1])
        pending_batches.append(batch)
    if pending_batches:
        yield from simplify(pa.Table.from_batches(pending_batches))


def compute_keep_mask(
    points: np.ndarray, is_start: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the ``points`` to keep, with coordinates encoded as complex numbers.

    A span is always split at its furthest point. Long spans are split one at a time, then each vectorized pass splits
    all short spans that still exceed the tolerance.
    """
    keep_mask = is_start | np.roll(is_start, -1)
    is_resolved = np.zeros_like(is_start)
    threshold = tolerance * ROUNDING_TOLERANCE_FACTOR
    _split_long_spans(points, keep_mask, is_resolved, threshold)
    candidates = np.flatnonzero(~keep_mask & ~is_resolved)
    while candidates.size:
        kept_indices = np.flatnonzero(keep_mask)
        span_ids = np.searchsorted(kept_indices, candidates)
        distances = _distance_to_segment(
            points[candidates],
            points[kept_indices[span_ids - 1]],
            points[kept_indices[span_ids]],
        )

        max_distances = np.zeros(kept_indices.size)
        np.maximum.at(max_distances, span_ids, distances)
        needs_split = max_distances[span_ids] > threshold
        furthest = np.flatnonzero(needs_split & (distances == max_distances[span_ids]))
        split_indices = furthest[np.diff(span_ids[furthest], prepend=0) > 0]
        keep_mask[candidates[split_indices]] = True
        candidates = candidates[needs_split & ~keep_mask[candidates]]
    return keep_mask


def _split_long_spans(
    points: np.ndarray, keep_mask: np.ndarray, is_resolved: np.ndarray, threshold: float
) -> None:
    """Split spans until all unresolved spans are short, updating ``keep_mask`` and ``is_resolved`` in place.

    A zigzag track, such as one from two ships sharing an MMSI, resolves only one point per split. The furthest point
    is always a vertex of its block's convex hull, so each split only needs to check the hulls of a few nested blocks.
    """

    @cache
    def get_block_hull(start: int, size: int) -> np.ndarray:
        if size == _MIN_HULL_POINTS:
            return _convex_hull(points, np.arange(start, start + size))
        return _convex_hull(
            points,
            np.concatenate(
                [
                    get_block_hull(start, size // 2),
                    get_block_hull(start + size // 2, size // 2),
                ]
            ),
        )

    def iter_candidates(first: int, last: int) -> Iterator[np.ndarray]:
        start = first + -first % _MIN_HULL_POINTS
        stop = last - last % _MIN_HULL_POINTS
        yield from (np.arange(first, start), np.arange(stop, last))
        while start < stop:
            size = min(start & -start or stop, 1 << (stop - start).bit_length() - 1)
            yield get_block_hull(start, size)
            start += size

    kept_indices = np.flatnonzero(keep_mask)
    spans = np.column_stack([kept_indices[:-1], kept_indices[1:]])[
        np.diff(kept_indices) > _MAX_SHORT_SPAN_POINTS
    ].tolist()
    while spans:
        first, last = spans.pop()
        candidates = np.concatenate(list(iter_candidates(first, last)))
        distances = _distance_to_segment(
            points[candidates], points[first], points[last]
        )
        if (max_distance := distances.max()) <= threshold:
            is_resolved[first:last] = True
            continue
        furthest = min(
            candidates[distances == max_distance].tolist(),
            key=lambda index: abs(2 * index - first - last),
        )
        keep_mask[furthest] = True
        spans += [
            (start, end)
            for start, end in ((first, furthest), (furthest, last))
            if end - start > _MAX_SHORT_SPAN_POINTS
        ]


def _convex_hull(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the subset of ``indices`` whose points are convex hull vertices, using Andrew's monotone chain."""
    sorted_points = sorted(
        zip(
            points[indices].real.tolist(),
            points[indices].imag.tolist(),
            indices.tolist(),
        )
    )
    hull_indices = set()
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for x, y, index in sweep:
            while len(chain) > 1 and (chain[-2][0] - x) * (chain[-1][1] - y) <= (
                chain[-2][1] - y
            ) * (chain[-1][0] - x):
                chain.pop()
            chain.append((x, y, index))
        hull_indices.update(index for _, _, index in chain)
    return np.array(sorted(hull_indices))


def _distance_to_segment(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    offset, segment = points - starts, ends - starts
    projection = np.divide(
        offset, segment, out=np.zeros_like(offset), where=segment != 0
    ).real.clip(0, 1)
    return np.abs(offset - projection * segment)
