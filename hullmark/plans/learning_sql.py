"""DuckDB SQL reference implementation of the only closed-form query in ``hullmark.plans.learning``."""

from hullmark.plans.common_sql import VESSELS_CTE

DEADWEIGHT_REGRESSION = f"""WITH {VESSELS_CTE},
points AS (SELECT ship_type, ln(gt) AS x, ln(dwt) AS y FROM vessels WHERE gt IS NOT NULL AND dwt IS NOT NULL),
fits AS (
    SELECT ship_type, count(*) AS n, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, avg(y) AS mean_y
    FROM points GROUP BY ship_type HAVING count(*) >= 10 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1)
SELECT ship_type, n, intercept, slope, 1 - sum((y - intercept - slope * x) ** 2) / sum((y - mean_y) ** 2) AS r2,
       sqrt(sum((y - intercept - slope * x) ** 2) / (n - 2)) AS residual_std
FROM points JOIN fits USING (ship_type) GROUP BY ship_type, n, intercept, slope"""
