"""Estimate deadweight from a ship's other particulars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from hullmark.models.evaluation import TRAIN_TEST_SPLIT_SQL, ModelResult
from hullmark.operators.details import get_latest_particulars
from hullmark.primitives.skew import AdaptiveLookup
from hullmark.session import materialize

MIN_PEERS = 3
_MAX_EXPONENT = 700  # keeps exp() within the range of a double

# Peer group keys. Draught and net tonnage are normalized by gross tonnage and binned in steps of about 10%.
_RELATIVE_DRAUGHT_SQL = "round(10 * ln(draught_m / cbrt(gt)))"
_NET_TONNAGE_RATIO_SQL = "round(10 * ln(nt / gt))"
_PEER_GROUPS = {
    "type": "lower(ship_type)",
    "hull": f"concat({_RELATIVE_DRAUGHT_SQL}, '/', {_NET_TONNAGE_RATIO_SQL})",
    "draught": f"string({_RELATIVE_DRAUGHT_SQL})",
    "fleet": "''",
}


def fit_deadweight_regression(details: DataFrame, min_vessels: int = 10) -> DataFrame:
    """Fit ``ln(dwt) = intercept + slope * ln(gt)`` by least squares per ship type, in a single aggregation."""
    vessels = get_latest_particulars(
        details, ["ship_type"], positive=["dwt", "gt"]
    ).dropna()
    fits = (
        vessels.selectExpr("ship_type", "ln(gt) AS x", "ln(dwt) AS y")
        .groupBy("ship_type")
        .agg(
            count("*").alias("n"),
            *(
                expr(f"regr_{statistic}(y, x)").alias(statistic)
                for statistic in ("intercept", "slope", "r2", "syy")
            ),
            expr("min(x) < max(x) AND min(y) < max(y)").alias("varies"),
        )
        .filter(f"varies AND n >= {min_vessels:d}")
    )
    residual_std = "sqrt(try_divide(syy * greatest(1 - r2, 0), n - 2)) AS residual_std"
    return fits.selectExpr("ship_type", "n", "intercept", "slope", "r2", residual_std)


def impute_deadweight(details: DataFrame) -> ModelResult:
    """Predict deadweight for every ship with a gross tonnage, using similar ships in the training set.

    Deadweight is nearly proportional to gross tonnage, with a ratio that depends on the kind of ship. Each ship uses
    the median ratio of its peer group with the lowest spread. That is usually the ship type group, or the hull form
    group if the type is missing or ambiguous. The median is robust to incorrectly parsed tonnages.
    """
    particulars = get_latest_particulars(
        details, ["ship_type"], positive=["gt", "dwt", "nt", "draught_m"]
    )
    split = expr(f"if(dwt IS NULL, 'missing', {TRAIN_TEST_SPLIT_SQL})")
    vessels = materialize(
        particulars.filter("gt IS NOT NULL").withColumn("split", split), "vessels"
    )
    group_keys = {
        name: f"concat('{name}:', {key})" for name, key in _PEER_GROUPS.items()
    }

    quartiles = (
        vessels.filter("split = 'train'")
        .withColumn("ratio", expr("ln(dwt) - ln(gt)"))
        .withColumn(
            "peers",
            expr(f"explode(array_compact(array({', '.join(group_keys.values())})))"),
        )
        .groupBy("peers")
        .agg(
            count("*").alias("n"),
            expr("percentile_approx(ratio, array(0.25, 0.5, 0.75))").alias("q"),
        )
    )
    # Penalize small groups, whose interquartile range can be low by chance.
    uncertainty = f"q[2] - q[0] + if(n < {MIN_PEERS}, 10, 1) / n"
    factors = quartiles.selectExpr(
        "peers", f"struct({uncertainty} AS doubt, q[1] AS ratio) AS factor"
    )
    model = AdaptiveLookup(materialize(factors, "factors"), ["peers"])

    for name, group_key in group_keys.items():
        vessels = model.join(
            vessels.withColumn("peers", expr(group_key)), "left"
        ).withColumnRenamed("factor", name)
    rows = vessels.withColumn(
        "log_dwt", expr(f"ln(gt) + least({', '.join(group_keys)}).ratio")
    ).selectExpr(
        "imo",
        "split",
        "gt",
        "dwt",
        f"exp(signum(log_dwt) * least(abs(log_dwt), {_MAX_EXPONENT})) AS predicted_dwt",
    )
    relative_error = "abs(predicted_dwt - dwt) / dwt"
    report = rows.filter("split = 'test'").selectExpr(
        "count(*) AS n_test",
        f"percentile_approx({relative_error}, 0.5) AS median_relative_error",
        f"percentile_approx({relative_error}, 0.9) AS p90_relative_error",
    )
    return ModelResult(rows, report)
