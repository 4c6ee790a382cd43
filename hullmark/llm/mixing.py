"""Mix sources to target weights using entropy balancing (Hainmueller, 2012), rounded to integer copy counts.

Among all sampling rates that meet each source's target word count, those closest in relative entropy to sampling every
document once are ``exp(multiplier * size)``, capped at the copy limit, with one multiplier per source. The multipliers
minimise a convex dual. Its gradient and diagonal Hessian are sums over documents, so each Newton step is a single
aggregation over a histogram of sizes. Per-source state stays in DataFrames, so any number of sources is supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    exp,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hullmark.llm.columns import WORD_PATTERN, text_or_empty
from hullmark.llm.ordering import range_partition_and_sort, with_prefix_sums
from hullmark.llm.selection import replicate_rows, row_key
from hullmark.primitives.skew import join_lookup
from hullmark.session import materialize, scratch_tables

TOLERANCE = 1e-5
MARGINAL_DOCS = 64


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a data mix.

    ``weights`` is either a mapping from source to weight, where omitted sources get 0, or a sequence assigned
    cyclically to the sources in code point order, nulls last. The mix has ``scale`` times the corpus word count and
    at most ``max_copies`` copies of any document. Sampling rates are tilted by ``size ** tilt``: 1 affects the fewest
    documents by adjusting long ones the most, and 0 gives all documents in a source the same rate.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_copies: int = 3
    tilt: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.scale, self.tilt) < 0
            or self.max_copies < 1
        ):
            raise ValueError(
                "a mix needs weights, no negative figure, and room for one copy"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan for a mix, with one row per row of ``docs``.

    The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``rate`` and ``copies``.
    Sizes are word counts, ``copies`` is ``rate`` rounded up or down, and ``taken`` is ``size * copies``. A source
    typically misses its target by less than one short document, and at worst by half of its longest. Any shortfall
    due to ``max_copies`` is redistributed to the other sources by weight. The result depends only on the rows and seed.

    A document with no words (e.g. null text) gets one copy and contributes no words. Rows with a null source are
    treated as one source. Duplicate rows are separate documents, ids may be null, and a hash of id and text breaks ties
    between equal rates. Texts are never truncated. Other columns are ignored, and empty input gives an empty result.
    """
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "key.source",
        "rate",
        "copies",
    ]
    return _compute_mix_decisions(docs, config).selectExpr(*columns)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count. Columns are unchanged, so copies share a ``doc_id``."""
    return replicate_rows(docs, _compute_mix_decisions(docs, config), "copies")


def _compute_mix_decisions(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    draw = (
        (shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 12) + 0.5)
        / 2**52
    ).alias("draw")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("key")
    doc_sizes = materialize(
        docs.select(row_key(docs), "doc_id", source_key, size, draw), "sizes"
    )
    histogram = materialize(
        doc_sizes.groupBy("key", "size").agg(count("*").alias("n_docs")), "histogram"
    )
    source_stats = histogram.groupBy("key").agg(
        expr("sum(size * n_docs) AS source_size"),
        expr("sum(n_docs) FILTER (WHERE size > 0) AS n_worded"),
        expr("min(nullif(size, 0)) AS shortest"),
        expr("max(size) AS longest"),
    )
    targets = _with_targets(
        materialize(_with_weights(source_stats, config), "sources"), config
    )
    return _with_copy_counts(doc_sizes, _solve_dual(histogram, targets, config), config)


def _with_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    source_name = col("key.source")
    if isinstance(config.weights, Mapping):
        weights = {
            source: float(weight)
            for source, weight in config.weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(weights)).cast("array<string>"), lit(list(weights.values()))
        )
        default_weight = when(
            source_name.isNull(), float(config.weights.get(None, 0))
        ).otherwise(0.0)
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, source_name), default_weight)
        )
    ranked = with_prefix_sums(
        range_partition_and_sort(sources, source_name.asc_nulls_last()),
        source_no=lit(1),
    )
    cycle = lit([float(weight) for weight in config.weights])
    return ranked.select(
        *sources.columns,
        cycle[(col("source_no") % len(config.weights)).cast("int")].alias("weight"),
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    capacity = col("source_size") * config.max_copies
    weight = col("weight")
    level = 0.0
    while True:
        is_uncapped = weight * level < capacity
        aggs = (
            F.sum("source_size"),
            F.sum(when(~is_uncapped, capacity)),
            F.sum(when(is_uncapped, weight)),
        )
        total, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*aggs).first()
        )
        if (
            not uncapped_weight
            or (next_level := (config.scale * total - capped_words) / uncapped_weight)
            <= level
        ):
            return sources.withColumn("target", least(weight * level, capacity))
        level = next_level


def _sampling_rate(config: MixConfig) -> Column:
    tilted_rate = least(
        exp(col("multiplier") * F.pow("size", config.tilt)),
        lit(float(config.max_copies)),
    )
    is_capped = col("target") >= col("source_size") * config.max_copies
    rate = (
        when(col("size") == 0, 1.0)
        .when(col("target") == 0, 0.0)
        .when(is_capped, float(config.max_copies))
    )
    return rate.otherwise(tilted_rate)


def _solve_dual(
    histogram: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for each source's ``multiplier`` and its word shortfall (``missing``) when all rates are rounded down.

    The root is bracketed by the multipliers that would apply if every document had the source's maximum or minimum
    size. Each iteration narrows the bracket, falling back to bisection when a Newton step would land outside it.
    """

    def multiplier_for(size_expr: str) -> Column:
        return try_divide(
            log(try_divide("target", "source_size")),
            F.pow(expr(size_expr), config.tilt),
        )

    bounds = multiplier_for("shortest"), multiplier_for("longest")
    init = {
        "multiplier": multiplier_for("source_size / n_worded"),
        "low": least(*bounds),
        "high": greatest(*bounds),
    }
    source_cols = ["key", "source_size", "longest", "target"]
    state = targets.withColumns(init).select(*source_cols, *init)
    n_words = col("size") * col("n_docs")
    rate = _sampling_rate(config)
    aggs = (
        (F.sum(n_words * rate) - col("target")).alias("gradient"),
        F.sum(
            when(rate < config.max_copies, n_words * rate * F.pow("size", config.tilt))
        ).alias("hessian"),
        (col("target") - F.sum(n_words * floor(rate))).alias("missing"),
    )
    bracket = {
        "low": expr("if(gradient < 0, multiplier, low)"),
        "high": expr("if(gradient > 0, multiplier, high)"),
    }
    converged = F.abs("gradient") <= TOLERANCE * col("target")
    newton = col("multiplier") - try_divide("gradient", "hessian")
    step = when(converged, col("multiplier")).when(
        (col("low") < newton) & (newton < col("high")), newton
    )
    with scratch_tables(histogram.sparkSession, "newton") as save:
        while True:
            evaluated = save(
                histogram.join(state, "key").groupBy(*state.columns).agg(*aggs)
            )
            if evaluated.filter(~converged).isEmpty():
                return materialize(
                    evaluated.select(*source_cols, "multiplier", "missing"), "dual"
                )
            next_multiplier = step.otherwise(expr("sign(low) * sqrt(low * high)"))
            state = (
                evaluated.withColumns(bracket)
                .withColumn("multiplier", next_multiplier)
                .select(*state.columns)
            )


def _with_copy_counts(
    doc_sizes: DataFrame, multipliers: DataFrame, config: MixConfig
) -> DataFrame:
    """Add ``copies`` by rounding every rate down, then rounding documents up until each source's shortfall is covered.

    Documents are ranked as in Pareto sampling (Rosén, 1997), so the probability of rounding up is close to the
    fractional part of the rate.
    """
    rates = join_lookup(doc_sizes, multipliers, ["key"]).withColumn(
        "rate", _sampling_rate(config)
    )
    pareto_key = expr("try_divide(draw * (1 - rate % 1), (1 - draw) * (rate % 1))")
    sorted_docs = range_partition_and_sort(rates, "key.source", pareto_key, "draw")
    cumulative = with_prefix_sums(
        sorted_docs, ["key"], words_before=expr("if(rate % 1 > 0, size, 0)")
    )
    rounded = cumulative.withColumn(
        "is_up", expr("rate % 1 > 0 AND words_before + size / 2 <= missing")
    )
    with_flips = join_lookup(
        rounded,
        materialize(_find_rounding_flips(rounded), "reversals"),
        ["place"],
        "left",
    )
    return with_flips.withColumn(
        "copies", expr("int(rate) + int(is_up != (is_reversed IS TRUE))")
    )


def _find_rounding_flips(rounded: DataFrame) -> DataFrame:
    """Return the ``place`` of each document whose rounding should flip, since a long one may straddle the cutoff.

    For each source, the ``MARGINAL_DOCS`` documents nearest the cutoff are revisited, longest first. A document is
    flipped if that moves the remaining shortfall closer to the range the shorter documents can cover. A source's
    flips are discarded unless together they reduce its rounding error.
    """

    def accumulate_flips(acc: Column, doc: Column) -> Column:
        def residual(is_up: Column) -> Column:
            return acc["wanted"] - is_up.cast("int") * doc["size"]

        def min_error(is_up: Column) -> Column:
            return greatest(-residual(is_up), residual(is_up) - slack, lit(0))

        slack = acc["spare"] - doc["size"]
        flip = min_error(~doc["is_up"]) < min_error(doc["is_up"])
        flips = when(flip, array_append(acc["places"], doc["place"])).otherwise(
            acc["places"]
        )
        return struct(
            residual(doc["is_up"] != flip).alias("wanted"),
            slack.alias("spare"),
            flips.alias("places"),
        )

    distance = expr("abs(words_before + size / 2 - missing)")
    candidates = (
        rounded.filter(
            (col("rate") % 1 > 0) & (distance <= MARGINAL_DOCS * col("longest"))
        )
        .withColumn(
            "nearness",
            row_number().over(Window.partitionBy("key").orderBy(distance, "place")),
        )
        .filter(col("nearness") <= MARGINAL_DOCS)
        .groupBy("key")
        .agg(
            expr("sort_array(collect_list(struct(size, place, is_up)), false) AS docs"),
            expr("max(missing - words_before) AS wanted"),
            expr("sum(size) AS spare"),
            expr("sum(if(is_up, size, 0)) AS supplied"),
        )
    )
    initial_state = struct(
        "wanted", "spare", array().cast("array<bigint>").alias("places")
    )
    return (
        candidates.withColumn(
            "outcome", aggregate("docs", initial_state, accumulate_flips)
        )
        .filter("abs(outcome.wanted) < abs(wanted - supplied)")
        .selectExpr("explode(outcome.places) AS place", "true AS is_reversed")
    )
