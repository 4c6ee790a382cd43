"""DuckDB SQL reference implementations of the queries in ``hullmark.plans.fleet``."""

from hullmark.plans.common_sql import (
    REGISTRY_CTE,
    SEGMENTS_JOIN,
    VESSELS_CTE,
    trim_to_null,
    parse_integer,
    last_non_null,
    parse_number,
    size,
    extract_size_part,
    normalize_name,
    trim,
)

_STATISTICS = """count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x)::DOUBLE AS max"""

TYPED_REGISTRY = f"""WITH {REGISTRY_CTE}
SELECT row_seq, imo, ship_name, ship_type, ship_country_owner, gt, length_m, width_m, ship_details_url_path, remarks
FROM registry"""

FLEET_PROFILE = f"""WITH {REGISTRY_CTE},
large AS (SELECT segment, gt, length_m, width_m FROM registry JOIN {SEGMENTS_JOIN} WHERE length_m < 400 AND gt > 80000)
SELECT segment, metric, {_STATISTICS}
FROM (UNPIVOT large ON gt, length_m, width_m INTO NAME metric VALUE x) GROUP BY ALL"""

CANDIDATES = f"""WITH {REGISTRY_CTE}
SELECT row_seq, CASE WHEN contains(ship_type, 'LNG') THEN 'lng' ELSE 'non_lng' END AS segment,
       imo, ship_type, gt, length_m, width_m, ship_details_url_path
FROM registry WHERE length_m > 200 OR gt > 60000"""

LARGE_WIDTH_PROFILE = f"""WITH {REGISTRY_CTE}
SELECT {_STATISTICS} FROM (SELECT width_m AS x FROM registry WHERE length_m < 400 AND gt > 80000)"""

TONNAGE_SHARE = f"""WITH {REGISTRY_CTE},
sums AS (
    SELECT count(*) FILTER (WHERE length_m > 250 AND gt > 80000) AS n_large,
           coalesce(sum(gt) FILTER (WHERE length_m > 250 AND gt > 80000), 0) AS large, coalesce(sum(gt), 0) AS total
    FROM registry)
SELECT n_large, try_cast(large AS BIGINT) AS large_gt, try_cast(total AS BIGINT) AS total_gt,
       large / nullif(total, 0) AS share
FROM sums"""

GT_CLASS_SUMMARY = f"""WITH {REGISTRY_CTE}
SELECT segment, CASE WHEN gt IS NULL THEN 'unknown' WHEN gt < 120000 THEN 'below' ELSE 'at_or_above' END AS gt_class,
       count(*) AS n_rows, count(DISTINCT {trim("imo")}) AS n_vessels,
       try_cast(coalesce(sum(gt), 0) AS BIGINT) AS total_gt, avg(length_m) AS mean_length_m
FROM registry JOIN {SEGMENTS_JOIN} GROUP BY ALL"""

LARGEST_CARRIERS = f"""WITH {REGISTRY_CTE},
ships AS (
    SELECT {trim("imo")} AS imo, {trim("ship_name")} AS ship_name, ship_type, gt,
           coalesce({trim("ship_country_owner")}, '') AS owner_country
    FROM registry WHERE gt IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY {trim("imo")}))
SELECT segment, owner_country,
       (row_number() OVER (PARTITION BY segment, owner_country ORDER BY gt DESC, imo))::INTEGER AS place,
       imo, ship_name, gt
FROM ships JOIN {SEGMENTS_JOIN} QUALIFY place <= 10"""

CONVERGED_WIDTH_TRIM = f"""WITH RECURSIVE {REGISTRY_CTE},
sized AS (
    SELECT row_seq, coalesce({trim("ship_type")}, '') AS ship_type, width_m FROM registry WHERE width_m IS NOT NULL),
passes AS (
    SELECT *, 0 AS pass_no, false AS dropped FROM sized
    UNION ALL
    SELECT row_seq, ship_type, width_m, pass_no + 1, std > 0 AND width_m >= mean + 6 * std AS drops
    FROM (SELECT *, avg(width_m) OVER same_type AS mean, stddev_samp(width_m) OVER same_type AS std
          FROM passes WHERE NOT dropped WINDOW same_type AS (PARTITION BY ship_type))
    QUALIFY bool_or(drops) OVER (PARTITION BY ship_type))
SELECT row_seq, ship_type, width_m, max(pass_no) FILTER (WHERE dropped) AS dropped_round FROM passes GROUP BY ALL"""

MISSING_IMO_MATCHES = f"""WITH hulls AS (
    SELECT row_seq, {trim_to_null("imo")} AS imo, nullif({normalize_name("ship_name")}, '') AS name,
           {parse_integer(trim("gt"), " t")} AS gt, {size("ship_size", 1)} AS length_m, {size("ship_size", 2)} AS width_m
    FROM registry_raw),
pairs AS (
    SELECT a.row_seq, b.imo, string_split(a.name, '') AS left_name, string_split(b.name, '') AS right_name,
           list_distinct(left_name || right_name) AS alphabet
    FROM hulls a JOIN hulls b USING (gt, length_m, width_m) WHERE a.imo IS NULL AND b.imo IS NOT NULL),
-- DuckDB counts edits in bytes, so each pair's letters are first given one-byte codes.
measured AS (
    SELECT row_seq, imo,
           levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN left_name], ''),
                       array_to_string([chr(list_position(alphabet, c)) FOR c IN right_name], '')) AS edits
    FROM pairs)
SELECT hulls.row_seq, first(measured.imo ORDER BY edits, measured.imo) AS matched_imo, min(edits)::INTEGER AS edits,
       count(DISTINCT measured.imo) AS n_candidates
FROM hulls LEFT JOIN measured ON hulls.row_seq = measured.row_seq AND edits <= 2
WHERE hulls.imo IS NULL GROUP BY 1"""


def _latest_measures_sql(table: str, tonnage_col: str) -> str:
    return f"""(
    SELECT {trim("imo")} AS imo, {last_non_null(parse_integer(trim(tonnage_col), " t"))} AS gt,
           {last_non_null(size("ship_size", 1))} AS length_m, {last_non_null(size("ship_size", 2))} AS width_m
    FROM {table} WHERE {trim("imo")} <> '' GROUP BY 1)"""


RECONCILIATION = f"""
SELECT coalesce(r.imo, d.imo) AS imo,
       CASE WHEN d.imo IS NULL THEN 'registry_only' WHEN r.imo IS NULL THEN 'details_only'
            WHEN r.gt <> d.gt OR r.length_m <> d.length_m OR r.width_m <> d.width_m THEN 'conflict'
            ELSE 'agree' END AS status,
       r.gt AS registry_gt, d.gt AS details_gt, r.length_m AS registry_length_m, d.length_m AS details_length_m,
       r.width_m AS registry_width_m, d.width_m AS details_width_m
FROM {_latest_measures_sql("registry_raw", "gt")} r
FULL JOIN {_latest_measures_sql("details_raw", "gross_tonnage")} d ON r.imo = d.imo"""

_TYPED_DETAILS_CTE = rf"""moving AS (
    SELECT *, regexp_extract({trim("course_speed")}, '^([0-9]+(?:\.[0-9]+)?)[^\pL\pN_.]+([0-9.]+)', ['c', 's']) AS m,
           {parse_number("m['c']")} AS course, {parse_number("m['s']")} AS speed
    FROM details_raw WHERE {trim("imo")} <> ''),
typed AS (
    SELECT row_seq, {trim("imo")} AS imo, {trim_to_null("ship_name")} AS ship_name, {trim_to_null("ship_type")} AS ship_type,
           {trim_to_null("ship_country_owner")} AS owner_country, {trim_to_null("flag")} AS flag,
           {parse_integer(trim("built"))} AS year_built, {parse_number(trim("current_draught"), " m")} AS current_draught_m,
           {parse_number(trim("draught"), " m")} AS draught_m, {parse_number(trim("deadweight"), " t")} AS dwt,
           {parse_number(trim("gross_tonnage"), " t")} AS gt, {parse_number(trim("net_tonnage"), " t")} AS nt,
           CASE WHEN {size("ship_size", 2)} IS NOT NULL THEN {size("ship_size", 1)} END AS length_m,
           CASE WHEN {size("ship_size", 1)} IS NOT NULL THEN {size("ship_size", 2)} END AS width_m,
           CASE WHEN speed IS NOT NULL THEN course END AS course_deg,
           CASE WHEN course IS NOT NULL THEN speed END AS speed_kn
    FROM moving)"""

TYPED_DETAILS = f"WITH {_TYPED_DETAILS_CTE} SELECT * FROM typed"

_MASTER_COLUMNS = "ship_name ship_type owner_country flag year_built draught_m dwt gt nt length_m width_m".split()

VESSEL_MASTER = f"""WITH {_TYPED_DETAILS_CTE}
SELECT imo, {", ".join(f"{last_non_null(col)} AS {col}" for col in _MASTER_COLUMNS)}, max(row_seq) AS last_row_seq
FROM typed GROUP BY imo"""

_PARSE_EXPRESSIONS = {
    "built": parse_integer("cell"),
    "current_draught": parse_number("cell", " m"),
    "draught": parse_number("cell", " m"),
    "deadweight": parse_number("cell", " t"),
    "gross_tonnage": parse_number("cell", " t"),
    "net_tonnage": parse_number("cell", " t"),
    "ship_size": f"({size('cell', 1)} - {size('cell', 2)})",
}

DETAILS_QUALITY = "\nUNION ALL\n".join(
    f"""SELECT '{col}' AS column_name, count(*) - count(cell) AS n_null, count(*) FILTER (WHERE cell = '') AS n_blank,
       count(*) FILTER (WHERE upper(cell) IN ('N/A', 'PREMIUM USERS ONLY')) AS n_placeholder,
       count({parse_expr}) AS n_readable, count(*) - n_null - n_blank - n_placeholder - n_readable AS n_malformed,
       count(DISTINCT imo) - count(DISTINCT imo) FILTER (WHERE {parse_expr} IS NOT NULL) AS n_vessels_without
FROM (SELECT {trim_to_null("imo")} AS imo, {trim(col)} AS cell FROM details_raw)"""
    for col, parse_expr in _PARSE_EXPRESSIONS.items()
)


def _last_value_with_unit_sql(col: str, unit: str) -> str:
    return parse_number(
        trim(
            last_non_null(
                f"(CASE WHEN ends_with({col}, ' {unit}') THEN left({col}, -2) END)"
            )
        )
    )


_SIZE_LIMITS_CTE = rf"""home_flagged AS (
    SELECT *, regexp_extract(course_speed, '^([0-9]+)[^\pL\pN_]+([0-9][0-9.]*)', ['c', 's']) AS m
    FROM details_raw WHERE imo <> '' AND coalesce(ship_country_owner, '') = coalesce(flag, '')),
merged AS (
    SELECT imo, {last_non_null("coalesce(ship_name, '')")} AS ship_name, {last_non_null("coalesce(ship_type, '')")} AS ship_type,
           {last_non_null("coalesce(flag, '')")} AS flag, {parse_integer(trim(last_non_null("nullif(built, '')")))} AS year_built,
           {_last_value_with_unit_sql("current_draught", "m")} AS current_draught_m,
           {_last_value_with_unit_sql("draught", "m")} AS draught_m, {_last_value_with_unit_sql("deadweight", "t")} AS dwt,
           {_last_value_with_unit_sql("gross_tonnage", "t")} AS gt, {_last_value_with_unit_sql("net_tonnage", "t")} AS nt,
           {parse_number(last_non_null("nullif(m.c, '')"))} AS course_deg, {parse_number(last_non_null("nullif(m.s, '')"))} AS speed_kn,
           {parse_integer(last_non_null(extract_size_part("ship_size", 1)))} AS length_m, {parse_integer(last_non_null(extract_size_part("ship_size", 2)))} AS width_m
    FROM home_flagged GROUP BY imo),
widths AS (SELECT avg(width_m) + 6 * stddev_samp(width_m) AS width_limit FROM merged),
lengths AS (
    SELECT avg(length_m) + 6 * stddev_samp(width_m) AS length_limit,
           avg(length_m) + 6 * stddev_samp(length_m) AS corrected_limit
    FROM merged WHERE width_m < (SELECT width_limit FROM widths)),
limited AS (
    SELECT *, (SELECT width_limit FROM widths) AS width_limit, (SELECT length_limit FROM lengths) AS length_limit,
           (SELECT corrected_limit FROM lengths) AS corrected_limit
    FROM merged)"""

CLEAN_VESSELS = f"""WITH {_SIZE_LIMITS_CTE}
SELECT * EXCLUDE (width_limit, length_limit, corrected_limit)
FROM limited WHERE width_m < width_limit AND length_m < length_limit"""


def _outlier_status_sql(length_limit_col: str) -> str:
    return f"""CASE WHEN width_m < width_limit AND length_m < {length_limit_col} THEN 'kept'
            WHEN width_m < width_limit THEN 'too_long' WHEN width_m IS NULL THEN 'no_size' ELSE 'too_wide' END"""


SIZE_OUTLIER_AUDIT = f"""WITH {_SIZE_LIMITS_CTE}
SELECT imo, length_m, width_m, width_limit, length_limit, corrected_limit,
       {_outlier_status_sql("length_limit")} AS verdict, {_outlier_status_sql("corrected_limit")} AS corrected_verdict
FROM limited"""

_ROLLUP_LEVELS = {
    "pair": ("coalesce(owner_country, '')", "coalesce(flag, '')"),
    "owner": ("coalesce(owner_country, '')", "'(all)'"),
    "flag": ("'(all)'", "coalesce(flag, '')"),
    "total": ("'(all)'", "'(all)'"),
}

OWNER_FLAG_TONNAGE = f"WITH {VESSELS_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{level}' AS level, {owner_expr} AS owner_country, {flag_expr} AS flag, count(*) AS n_vessels,
       coalesce(sum(any_gt), 0) AS total_gt, count(*) FILTER (WHERE vessels.owner_country <> vessels.flag) AS n_foreign
FROM vessels GROUP BY 1, 2, 3"""
    for level, (owner_expr, flag_expr) in _ROLLUP_LEVELS.items()
)

FLEET_DELIVERIES = f"""WITH {VESSELS_CTE},
years AS (
    SELECT segment, year_built, count(*) AS n_vessels, coalesce(sum(any_dwt), 0) AS dwt
    FROM vessels JOIN {SEGMENTS_JOIN} WHERE year_built IS NOT NULL GROUP BY ALL)
SELECT *, sum(dwt) OVER (PARTITION BY segment ORDER BY year_built) AS cumulative_dwt,
       cumulative_dwt / nullif(sum(dwt) OVER (PARTITION BY segment), 0) AS cumulative_share
FROM years"""

BARREL_CAPACITY = f"""WITH {VESSELS_CTE}
SELECT imo, ship_type, dwt, dwt * 0.8 AS cargo_t, cargo_t / 0.85 * 6.28981 AS barrels,
       dwt / 0.85 / 0.159 AS barrels_full_dwt, cargo_t / 0.16 AS barrels_heavy, cargo_t / 0.11 AS barrels_light
FROM vessels WHERE dwt IS NOT NULL AND contains(ship_type, 'Oil')"""

CAPACITY_BY_GRADE = f"""WITH {VESSELS_CTE},
fleets AS (
    SELECT coalesce(flag, '') AS flag, count(*) AS n_vessels, sum(dwt * 0.8) AS cargo_t
    FROM vessels WHERE dwt IS NOT NULL AND contains(ship_type, 'Oil') GROUP BY 1)
SELECT flag, grade, n_vessels, cargo_t,
       CASE WHEN density > 0 AND isfinite(density) THEN cargo_t / density * 6.28981 END AS barrels_by_density,
       CASE WHEN tonnes_per_barrel > 0 AND isfinite(tonnes_per_barrel) THEN cargo_t / tonnes_per_barrel END
           AS barrels_by_factor
FROM fleets, cargo_grades"""

FLAG_CHANGES = f"""WITH records AS (
    SELECT {trim("imo")} AS ship, row_seq, {normalize_name("flag")} AS to_flag,
           nullif({normalize_name("ship_name")}, '') AS name, nullif({normalize_name("ship_country_owner")}, '') AS owner
    FROM details_raw WHERE ship <> '' AND to_flag <> ''),
steps AS (
    SELECT ship, lag(to_flag) OVER life AS from_flag, to_flag, lag(name) OVER life <> name AS renamed,
           lag(owner) OVER life <> owner AS sold
    FROM records WINDOW life AS (PARTITION BY ship ORDER BY row_seq))
SELECT from_flag, to_flag, count(*) AS n_changes, count(DISTINCT ship) AS n_vessels,
       count(*) FILTER (WHERE renamed) AS n_renamed, count(*) FILTER (WHERE sold) AS n_sold_abroad
FROM steps WHERE from_flag <> to_flag GROUP BY ALL"""
