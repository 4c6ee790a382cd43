"""Partition-local edge contraction for connected components, run in bounded chunks inside a Spark task."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract an (n, 2) edge array to one edge from each non-root ``node`` to the smallest node in its component."""
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(-1, 2)
    roots = np.arange(nodes.size)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
    )


def contract_edges(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``contract_to_stars`` to a partition in chunks of about ``at_once`` edges.

    Consecutive edges of the same node stay in the same chunk.
    """
    buffer: list[np.ndarray] = []
    for batch in batches:
        edges = np.column_stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        if (
            sum(map(len, buffer)) >= at_once
            and (is_new_node := edges[:, 0] != buffer[-1][-1, 0]).any()
        ):
            split_index = is_new_node.argmax()
            yield contract_to_stars(np.concatenate([*buffer, edges[:split_index]]))
            buffer, edges = [], edges[split_index:]
        buffer.append(edges)
    if buffer:
        yield contract_to_stars(np.concatenate(buffer))
