"""Derive oil carrier size classes by clustering the fleet instead of using fixed tonnage thresholds."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, count, expr, lit, ln

from hullmark.models.evaluation import ModelResult
from hullmark.operators.details import get_latest_particulars
from hullmark.session import materialize

log = logging.getLogger(__name__)

MAX_UNEXPLAINED_VARIANCE_RATIO = 0.08
MAX_KMEANS_RUNS = 5

_FEATURE_COLUMNS = ("dwt", "gt", "draught_m")


def cluster_vessels_by_size(details: DataFrame, n_classes: int = 5) -> ModelResult:
    """Cluster oil carriers on log-transformed deadweight, tonnage and draught; ``size_class`` 1 is the smallest.

    The report lists each class's ship count and centroid, expressed as geometric means.
    """
    particulars = get_latest_particulars(
        details, ["ship_type"], positive=_FEATURE_COLUMNS
    )
    carriers = materialize(
        particulars.filter("contains(ship_type, 'Oil')").drop("ship_type").dropna(),
        "carriers",
    )
    features = carriers.withColumn(
        "features", array_to_vector(array(*map(ln, _FEATURE_COLUMNS)))
    )
    total_variance = " + ".join(f"var_pop(ln({col}))" for col in _FEATURE_COLUMNS)

    if total_sum_squares := carriers.selectExpr(
        f"count(*) * ({total_variance})"
    ).first()[0]:
        clustered = _fit_best_kmeans(features, n_classes, total_sum_squares).transform(
            features
        )
        mean_sizes = (
            clustered.groupBy("prediction")
            .agg(expr("avg(ln(dwt))").alias("size"))
            .collect()
        )
        sorted_cluster_ids = [
            row.prediction for row in sorted(mean_sizes, key=lambda row: row.size)
        ]
        size_class = array_position(lit(sorted_cluster_ids), F.col("prediction")).cast(
            "int"
        )
        rows = clustered.select(*carriers.columns, size_class.alias("size_class"))
    else:
        rows = carriers.withColumn("size_class", lit(1))
    centroid_cols = (
        expr(f"exp(avg(ln({col})))").alias(col) for col in _FEATURE_COLUMNS
    )
    return ModelResult(
        rows,
        rows.groupBy("size_class").agg(count("*").alias("n_vessels"), *centroid_cols),
    )


def _fit_best_kmeans(
    features: DataFrame, n_classes: int, total_sum_squares: float
) -> KMeansModel:
    """Fit k-means, retrying on a poor local optimum or empty cluster. Warn and return the best run if none passes."""
    attempts = []
    for seed in range(MAX_KMEANS_RUNS):
        model = KMeans(
            k=n_classes, seed=seed, initSteps=2 + seed, maxIter=100, tol=1e-3
        ).fit(features)
        n_empty = n_classes - sum(size > 0 for size in model.summary.clusterSizes)
        attempts.append((n_empty, model.summary.trainingCost, seed, model))
        if (
            n_empty == 0
            and model.summary.trainingCost
            <= MAX_UNEXPLAINED_VARIANCE_RATIO * total_sum_squares
        ):
            return model
    n_empty, cost, _, model = min(attempts)
    log.warning(
        "the best size classes leave %.1f%% unexplained, with %d empty",
        100 * cost / total_sum_squares,
        n_empty,
    )
    return model
