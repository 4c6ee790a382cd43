"""Learn a mapping from the free-text destinations entered by crews to port zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract_all,
    struct,
)

from hullmark.functions.clock import MICROS_PER_DAY, micros_between
from hullmark.functions.text import comparable_name
from hullmark.models.evaluation import ModelResult
from hullmark.operators.zones import find_berth_fixes, build_destination_lookup
from hullmark.primitives.merging import first_row
from hullmark.primitives.sequences import as_of_join
from hullmark.primitives.skew import join_lookup
from hullmark.session import run_concurrently, materialize
from hullmark.sources.positions import TRACK_ORDER
from hullmark.sources.reports import REPORT_ORDER, parse_valid_reports

MIN_CONFIDENCE = 0.25

# Weight of the spelling-based prior, as an equivalent number of voyages.
_SPELLING_PRIOR_WEIGHT = 4

# Captures the suffix starting at each word after the first.
_SUFFIX_PATTERN = r"[^\p{L}\p{N}](?=([\p{L}\p{N}].*))"


def resolve_destinations(
    raw_reports: DataFrame,
    archive: DataFrame,
    zones: DataFrame,
    max_voyage_days: float = 30,
) -> ModelResult:
    """Return one row per destination text with its resolved zone, or null if there is no confident match.

    Each voyage on which a ship declared the text counts as a vote for the zone of its next stop. Most misspellings
    are too rare to resolve this way, so votes are also aggregated by character trigram and shared between texts with
    trigrams in common. ``basis`` records how the text was resolved: by zone ``name``, by ``voyages`` or by
    ``spelling`` alone. The report evaluates the learned mapping on the texts that match a zone name.

    A stop more than ``max_voyage_days`` after a report is assumed to belong to another voyage and is not counted.
    """
    reports = parse_valid_reports(raw_reports, "dest", "speed_kn").withColumn(
        "destination", comparable_name("dest")
    )
    declarations, stops = run_concurrently(
        zones.sparkSession,
        lambda: materialize(
            reports.filter("destination != ''").drop("dest").distinct(), "declared"
        ),
        lambda: materialize(find_berth_fixes(archive, zones), "berths"),
    )
    texts = declarations.groupBy("destination").agg(
        count("*").alias("n_reports"), count_distinct("mmsi").alias("n_ships")
    )
    lookup = build_destination_lookup(zones)
    votes = materialize(
        _count_zone_votes(declarations, stops, max_voyage_days), "votes"
    )
    hints = _compute_fragment_hints(texts.select("destination"), votes).union(
        _compute_suffix_hints(texts.select("destination"), lookup)
    )
    predictions = texts.join(_select_best_zones(votes, hints), "destination", "left")
    matched = predictions.join(
        lookup.withColumnRenamed("zone_name", "named_zone"), "destination", "left"
    )
    mappings = materialize(matched, "meanings")

    is_confident = f"confidence >= {MIN_CONFIDENCE}D"
    rows = mappings.selectExpr(
        "destination",
        f"coalesce(named_zone, if({is_confident}, zone_name, NULL)) AS zone_name",
        f"""CASE WHEN named_zone IS NOT NULL THEN 'name'
                 WHEN {is_confident} THEN if(n_votes > 0, 'voyages', 'spelling') END AS basis""",
        "if(named_zone IS NOT NULL, 1, coalesce(confidence, 0)) AS confidence",
        "n_reports",
        "n_ships",
        "coalesce(n_voyages, 0) AS n_voyages",
    )
    labelled = mappings.filter("named_zone IS NOT NULL AND n_voyages > 0")
    return ModelResult(
        rows,
        labelled.selectExpr(
            "count(*) AS n_names", "avg(int(zone_name = named_zone)) AS agreement"
        ),
    )


def _select_best_zones(votes: DataFrame, hints: DataFrame) -> DataFrame:
    """Select the zone with the highest ``confidence`` per text. The spelling prior weighs less with more voyages."""
    confidence = f"round((n_votes + {_SPELLING_PRIOR_WEIGHT} * least(hint, 1)) / (n_voyages + {_SPELLING_PRIOR_WEIGHT}), 4)"
    candidates = (
        votes.unionByName(hints, allowMissingColumns=True)
        .fillna(0)
        .groupBy("destination", "zone_name")
        .agg(F.sum("n_votes").alias("n_votes"), F.sum("hint").alias("hint"))
        .withColumn(
            "n_voyages", F.sum("n_votes").over(Window.partitionBy("destination"))
        )
        .withColumn("confidence", expr(confidence))
    )
    return first_row(candidates, ["destination"], [desc("confidence"), "zone_name"])


def _count_zone_votes(
    declarations: DataFrame, stops: DataFrame, max_voyage_days: float
) -> DataFrame:
    """Count voyages per text and arrival zone. Skip stationary reports, whose destination may be stale."""
    under_way = declarations.filter("(speed_kn < 1) IS NOT TRUE")
    with_arrival = as_of_join(
        under_way,
        stops,
        ["mmsi"],
        row_order=REPORT_ORDER,
        event_order=TRACK_ORDER,
        name="arrival",
        forward=True,
    )
    return (
        with_arrival.filter(
            micros_between("reported_at", "arrival.polled_at")
            <= max_voyage_days * MICROS_PER_DAY
        )
        .groupBy("destination", "arrival.zone_name")
        .agg(count_distinct("arrival.position_id").alias("n_votes"))
    )


def _compute_fragment_hints(texts: DataFrame, votes: DataFrame) -> DataFrame:
    """Return one row per trigram of each text, with its most frequent zone. A text's hints sum to at most 1."""
    padded = "concat(' ', destination, ' ')"
    trigrams = expr(
        f"explode(transform(sequence(1, length(destination)), start -> substr({padded}, start, 3)))"
    )
    trigram_lookup = (
        votes.withColumn("fragment", trigrams)
        .groupBy("fragment", "zone_name")
        .agg(F.sum("n_votes").alias("n"))
        .groupBy("fragment")
        .agg(
            min_by("zone_name", struct(-col("n"), "zone_name")).alias("zone_name"),
            (F.max("n") / (F.sum("n") + 1)).alias("share"),
        )
    )
    matched = join_lookup(
        texts.withColumn("fragment", trigrams), trigram_lookup, ["fragment"]
    )
    return matched.selectExpr(
        "destination", "zone_name", "share / length(destination) AS hint"
    )


def _compute_suffix_hints(texts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Assign a hint of 1 to the zone with the longest suffix match, as in ``OFF HOUSTON`` or ``NOLA>HOUSTON``."""
    suffixes = texts.withColumn(
        "ending", explode(regexp_extract_all("destination", lit(_SUFFIX_PATTERN), 1))
    )
    matched = join_lookup(
        suffixes, lookup.withColumnRenamed("destination", "ending"), ["ending"]
    )
    longest_match = max_by("zone_name", length("ending")).alias("zone_name")
    return matched.groupBy("destination").agg(longest_match, lit(1.0).alias("hint"))
