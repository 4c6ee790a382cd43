"""Classify ships as oil carriers, LNG carriers or other, using only their numeric particulars."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, get, lit, lower, when

from hullmark.functions.text import trim_whitespace
from hullmark.models.evaluation import TRAIN_TEST_SPLIT_SQL, ModelResult
from hullmark.operators.details import get_latest_particulars
from hullmark.session import materialize

SEGMENTS = ("other", "oil", "lng")

_NUMERIC_COLUMNS = ("year_built", "length_m", "width_m", "draught_m", "dwt", "gt", "nt")

# Ratios separate ship types better than absolute size does. Missing features are imputed as zero.
_FEATURES = (
    "gt",
    "dwt",
    "length_m",
    "year_built",
    "dwt / gt",
    "nt / gt",
    "nt / dwt",
    "length_m / width_m",
    "draught_m / width_m",
    "draught_m / cbrt(gt)",
    "length_m / cbrt(gt)",
)


def classify_ship_segment(
    details: DataFrame, n_trees: int = 12, max_depth: int = 7, seed: int = 1
) -> ModelResult:
    """Predict each ship's segment with a random forest trained on labels derived from the ship type.

    The report is the test set's confusion matrix. If the training set is empty, every prediction is ``other``.
    """
    known_type = when(
        lower(trim_whitespace("ship_type")) != "unknown", lower("ship_type")
    )
    label = """CASE WHEN contains(ship_type, 'lng') THEN 'lng'
                    WHEN contains(ship_type, 'oil') THEN 'oil'
                    WHEN ship_type IS NOT NULL THEN 'other' END"""
    features = ", ".join(
        f"least(coalesce(double({feature}), 0), 1e30)" for feature in _FEATURES
    )
    vessels = get_latest_particulars(
        details.withColumn("ship_type", known_type), ["ship_type"], _NUMERIC_COLUMNS
    ).selectExpr(
        "imo",
        f"if(ship_type IS NULL, 'unlabelled', {TRAIN_TEST_SPLIT_SQL}) AS split",
        f"{label} AS label",
        f"array({features}) AS features",
    )
    vessels = materialize(vessels, "vessels").withColumn(
        "features", array_to_vector(col("features"))
    )

    segments = lit(list(SEGMENTS))
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(SEGMENTS)}}
    label_index = (array_position(segments, col("label")) - 1.0).alias(
        "label", metadata=label_metadata
    )
    training = vessels.filter("split = 'train'").select("features", label_index)
    if training.isEmpty():
        scored = vessels.withColumn("prediction", lit(0))
    else:
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
        )
        scored = forest.fit(training).transform(vessels)
    predicted = get(segments, col("prediction").cast("int")).alias("predicted")
    rows = scored.select("imo", "split", "label", predicted)
    report = (
        rows.filter("split = 'test'")
        .groupBy("label", "predicted")
        .agg(count("*").alias("n_vessels"))
    )
    return ModelResult(rows, report)
