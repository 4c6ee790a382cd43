"""Connected components, PageRank and shortest paths over edge DataFrames.

Each algorithm checkpoints to shared storage every few iterations to truncate lineage and limit recomputation after
an executor is lost.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from hullmark.primitives import graph_tasks
from hullmark.primitives.skew import AdaptiveLookup, salted_join
from hullmark.session import materialize, scratch_tables

EDGES_PER_TASK = 1_000_000
PAGE_RANK_STEPS_PER_CHECKPOINT = 6
PATH_STEPS_PER_CHECKPOINT = 2

_EXTRAPOLATION_CHECKPOINTS = (3, 5)


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from edges between integer node IDs ``a`` and ``b``.

    Each ``node`` is labelled with the smallest ID in its ``component``; that root node has no row of its own. Tasks
    contract their edges in chunks of about ``EDGES_PER_TASK``, leaving even a high-degree node with one parent per
    chunk. Cross-partition components are resolved as in Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014): a large-star step, then a contraction of each node's parents in place of the small-star step.
    This converges in few iterations even for very long chains and never increases the edge count.
    """
    with scratch_tables(edges.sparkSession, "edges") as checkpoint:
        parents = checkpoint(
            _contract_partitions(
                edges.selectExpr("bigint(a) AS node", "bigint(b) AS parent").dropna()
            )
        )
        while not _is_star_forest(parents):
            parents = checkpoint(
                _contract_partitions(
                    _large_star(parents)
                    .repartition("node")
                    .sortWithinPartitions("node")
                )
            )
        return materialize(
            parents.withColumnRenamed("parent", "component"), "components"
        )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(
        partial(graph_tasks.contract_edges, at_once=EDGES_PER_TASK),
        "node bigint, parent bigint",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_parent) AND count(*) > 1").alias("bad"))
        .filter("bad")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("node", "parent")
    )
    return salted_join(edges, min_parents, ["parent"], "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    ``edges`` must be materialized and have ``source``, ``target`` and ``weight`` columns. The random walk follows an
    edge, chosen by weight, with probability ``damping``. Otherwise, or at a dangling node, it teleports to any node.

    Each iteration is a join and a sum. The teleport mass is held fixed for ``PAGE_RANK_STEPS_PER_CHECKPOINT``
    iterations, which only scales the solution, and is then refreshed with one checkpoint and one aggregation. This
    repeats until the L1 change in scores is at most ``tolerance``. In graphs with nearly closed subgraphs, part of
    the error decays by a factor close to ``damping`` per iteration. Two power extrapolations (Haveliwala et al., 2003)
    cancel most of that error.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_probs = edges.join(out_weights, "source").select(
        "source", "target", damping * col("weight") / col("total")
    )
    with scratch_tables(nodes.sparkSession, "scores") as checkpoint:
        # Zero-weight self-loops keep nodes without incoming edges in every iteration.
        transitions = checkpoint(
            nodes.selectExpr("node", "node AS target", "0D AS share").union(edge_probs)
        )
        teleport_probs = transitions.groupBy("node").agg(
            (1 - F.sum("share")).alias("jump")
        )
        state = teleport_probs.selectExpr("*", "1D AS score", "0D AS before")
        for checkpoint_no in count(1):
            stats = state.selectExpr(
                "count(*)",
                "sum(score)",
                "sum(score * jump)",
                "sum(abs(score - before))",
            )
            n_nodes, total_score, teleport_mass, l1_delta = stats.first()
            scores = state.select("node", (col("score") / total_score).alias("score"))
            if not n_nodes or l1_delta <= tolerance:
                return materialize(scores, "scores")
            for _ in range(PAGE_RANK_STEPS_PER_CHECKPOINT):
                new_score = (
                    expr("sum(score * share)") + teleport_mass / total_score / n_nodes
                )
                scores = (
                    transitions.join(scores, "node")
                    .groupBy(col("target").alias("node"))
                    .agg(new_score.alias("score"))
                )
            state = checkpoint(
                state.select(
                    "node", "jump", (col("score") / total_score).alias("before")
                ).join(scores, "node")
            )
            if checkpoint_no in _EXTRAPOLATION_CHECKPOINTS:
                decay = damping**PAGE_RANK_STEPS_PER_CHECKPOINT
                state = state.withColumn(
                    "score", (col("score") - decay * col("before")) / (1 - decay)
                )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``source`` to every other reachable ``target``.

    Ties are broken by the fewest ``n_links``. ``edges`` must be materialized. Newly improved paths are extended by
    ``PATH_STEPS_PER_CHECKPOINT`` edges between checkpoints, until no path improves.
    """
    paths = edges.filter("source != target").selectExpr(
        "source", "target", "double(cost) AS cost", "1 AS n_links"
    )
    next_hops = AdaptiveLookup(
        paths.selectExpr("source AS target", "target AS next_target", "cost AS step"),
        ["target"],
    )
    with scratch_tables(edges.sparkSession, "routes") as checkpoint:
        frontier = paths
        while not frontier.isEmpty():
            candidates = paths.withColumn("pass_no", lit(0))
            for pass_no in range(1, PATH_STEPS_PER_CHECKPOINT + 1):
                extended = next_hops.join(frontier).filter("source != next_target")
                extended = extended.selectExpr(
                    "source", "next_target", "cost + step", "n_links + 1", str(pass_no)
                )
                frontier = _select_min_cost_paths(extended.toDF(*candidates.columns))
                candidates = candidates.union(frontier)
            best_paths = checkpoint(_select_min_cost_paths(candidates))
            paths, frontier = best_paths.drop("pass_no"), best_paths.filter(
                col("pass_no") == PATH_STEPS_PER_CHECKPOINT
            )
        return materialize(paths, "routes")


def _select_min_cost_paths(candidates: DataFrame) -> DataFrame:
    best_paths = candidates.groupBy("source", "target").agg(
        F.min(struct("cost", "n_links", "pass_no")).alias("best")
    )
    return best_paths.select("source", "target", "best.*")
