"""DuckDB SQL reference implementations of the queries in ``hullmark.plans.tankers``."""

from hullmark.plans.common_sql import (
    FIXES_CTE,
    IS_IN_ZONE,
    REPORTS_CTE,
    IS_STOPPED,
    VESSELS_CTE,
    build_hops_cte,
    hours_between,
    seconds_between,
    normalize_name,
)
from hullmark.plans.tracking_sql import ZONE_VISITS

_IS_LATEST = "row_number() OVER (PARTITION BY mmsi ORDER BY reported_at DESC, report_id DESC) = 1"

TYPED_REPORTS = f"WITH {REPORTS_CTE} SELECT * EXCLUDE (received_at) FROM all_reports"

POSITIONS_WITH_REPORT = f"""WITH {FIXES_CTE}, {REPORTS_CTE},
untied AS (SELECT * FROM reports QUALIFY report_id = max(report_id) OVER (PARTITION BY mmsi, reported_at))
SELECT position_id, fixes.mmsi, polled_at, report_id, imo, dest, draught_m,
       {seconds_between("reported_at", "polled_at")} AS age_s
FROM fixes ASOF LEFT JOIN untied ON fixes.mmsi = untied.mmsi AND polled_at >= reported_at"""

_ETA = """CASE WHEN regexp_full_match(etastamp, '[A-Z][a-z]{2} [0-9]{1,2}, ([01][0-9]|2[0-3]):[0-5][0-9]')
    THEN try_strptime((year(reported_at) + step) || ' ' || etastamp, '%Y %b %d, %H:%M') END"""

EXPECTED_ARRIVALS = f"""WITH {REPORTS_CTE},
latest AS (SELECT mmsi, reported_at, {normalize_name("dest")} AS destination, etastamp FROM reports QUALIFY {_IS_LATEST}),
readings AS (SELECT *, {_ETA} AS eta FROM (SELECT *, unnest([-1, 0, 1]) AS step FROM latest WHERE destination <> ''))
SELECT mmsi, reported_at, destination,
       (SELECT min(zone_name) FROM port_zones WHERE {normalize_name("zone_name")} = destination) AS zone_name, eta
FROM readings
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY abs({seconds_between("reported_at", "eta")}) NULLS LAST, step) = 1"""

ETA_ACCURACY = f"""WITH {REPORTS_CTE}, visits AS ({ZONE_VISITS}),
names AS (SELECT {normalize_name("zone_name")} AS destination, min(zone_name) AS zone_name FROM port_zones GROUP BY 1),
promises AS (
    SELECT report_id, mmsi, reported_at, zone_name, {_ETA} AS eta
    FROM (SELECT *, unnest([-1, 0, 1]) AS step FROM reports) JOIN names ON destination = {normalize_name("dest")}
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY abs({seconds_between("reported_at", "eta")}), step) = 1),
arrivals AS (
    SELECT *, {hours_between("eta", "entered_at")} AS late FROM promises JOIN visits USING (mmsi, zone_name)
    WHERE eta > reported_at AND last_seen_at >= reported_at
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY last_seen_at, first_position_id) = 1)
SELECT {seconds_between("reported_at", "eta")} // 86400 AS days_ahead, count(*) AS n_reports,
       quantile_cont(late, 0.1) AS p10_hours_late, quantile_cont(late, 0.5) AS median_hours_late,
       quantile_cont(late, 0.9) AS p90_hours_late
FROM arrivals WHERE entered_at > reported_at GROUP BY 1"""

SHARED_MMSI_SHIPS = f"""WITH {FIXES_CTE}, {REPORTS_CTE},
named AS (
    SELECT *, {normalize_name("ship_name")} AS name FROM fixes WHERE name <> ''
    QUALIFY count(DISTINCT name) OVER (PARTITION BY mmsi) > 1),
{build_hops_cte("named", "mmsi, name")},
tracks AS (
    SELECT mmsi, name AS ship_name, count(*) AS n_fixes,
           count(*) FILTER (WHERE km > 10 AND km > 92.6 * elapsed) AS n_jumps,
           min(polled_at) AS first_seen_at, max(polled_at) AS last_seen_at
    FROM hops GROUP BY mmsi, name),
imos AS (
    SELECT mmsi, {normalize_name("ship_name")} AS ship_name, last(imo ORDER BY reported_at, report_id) AS imo
    FROM reports WHERE imo NOT IN ('', '0') GROUP BY 1, 2)
SELECT tracks.*, imo FROM tracks LEFT JOIN imos USING (mmsi, ship_name)"""

IDENTITY_GROUPS = f"""WITH RECURSIVE {REPORTS_CTE},
pairs AS MATERIALIZED (SELECT imo, mmsi, count(*) AS n_reports FROM reports WHERE imo NOT IN ('', '0') GROUP BY ALL),
reach AS (
    SELECT mmsi, mmsi AS other FROM pairs
    UNION
    SELECT reach.mmsi, b.mmsi FROM reach JOIN pairs a ON a.mmsi = other JOIN pairs b ON a.imo = b.imo),
grouped AS (SELECT * FROM pairs JOIN (SELECT mmsi, min(other) AS group_id FROM reach GROUP BY mmsi) USING (mmsi))
SELECT *, count(DISTINCT imo) OVER (PARTITION BY group_id) AS n_imos,
       count(DISTINCT mmsi) OVER (PARTITION BY group_id) AS n_mmsis
FROM grouped"""

_CHANGES_CTE = """changes AS (
    SELECT report_id, imo, mmsi, lag(reported_at) OVER ship AS previous_at, reported_at,
           lag(draught_m) OVER ship AS before_m, draught_m AS after_m,
           CASE WHEN after_m > before_m THEN 'load' ELSE 'discharge' END AS direction
    FROM reports WHERE imo NOT IN ('', '0') AND draught_m > 0
    WINDOW ship AS (PARTITION BY imo ORDER BY reported_at, report_id)
    QUALIFY round(abs(after_m - before_m), 3) >= 1)"""

DRAUGHT_CHANGES = f"WITH {REPORTS_CTE}, {_CHANGES_CTE} SELECT * FROM changes"

_DIRECTORY_CTE = f"""{REPORTS_CTE}, {VESSELS_CTE},
radios AS (SELECT mmsi, imo FROM reports WHERE mmsi <> 100000000 AND imo NOT IN ('', '0') QUALIFY {_IS_LATEST}),
directory AS (
    SELECT mmsi, imo, ship_type, dwt, draught_m AS design_draught_m, dwt * 0.8 / 0.85 * 6.28981 AS barrels
    FROM radios JOIN vessels USING (imo) WHERE dwt IS NOT NULL AND contains(ship_type, 'Oil'))"""

TANKER_DIRECTORY = f"WITH {_DIRECTORY_CTE} SELECT * FROM directory"

TANKER_CAPACITY_IN_ZONES = f"""WITH {FIXES_CTE}, {_DIRECTORY_CTE},
present AS (
    SELECT zone_name, day, imo, dwt, barrels, bool_or({IS_STOPPED}) AS stopped
    FROM fixes JOIN directory USING (mmsi) JOIN port_zones ON {IS_IN_ZONE} GROUP BY ALL)
SELECT zone_name, day, count(*) AS n_tankers, count(*) FILTER (WHERE stopped) AS n_stopped, sum(dwt) AS dwt,
       sum(barrels) AS barrels
FROM present GROUP BY ALL"""

_OPERATIONS_CTE = f"""{FIXES_CTE}, {_DIRECTORY_CTE}, {_CHANGES_CTE},
berths AS (SELECT mmsi, polled_at, position_id, zone_name FROM fixes JOIN port_zones ON {IS_IN_ZONE} WHERE {IS_STOPPED}),
placed AS (
    SELECT imo, report_id, reported_at, direction, barrels, coalesce(berths.zone_name, '(unknown)') AS place
    FROM changes JOIN directory USING (mmsi, imo)
    LEFT JOIN berths ON berths.mmsi = changes.mmsi AND polled_at BETWEEN previous_at AND reported_at
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY polled_at DESC, position_id DESC, zone_name) = 1)"""

ZONE_OIL_FLOWS = f"""WITH {_OPERATIONS_CTE}
SELECT place AS zone_name, date_trunc('week', reported_at)::DATE AS week_start,
       count(*) FILTER (WHERE direction = 'load') AS n_loads,
       count(*) FILTER (WHERE direction = 'discharge') AS n_discharges,
       coalesce(sum(barrels) FILTER (WHERE direction = 'load'), 0) AS loaded_barrels,
       coalesce(sum(barrels) FILTER (WHERE direction = 'discharge'), 0) AS discharged_barrels
FROM placed GROUP BY ALL"""

OIL_TRADE_ROUTES = f"""WITH {_OPERATIONS_CTE},
cargoes AS (
    SELECT imo, barrels, lag(place) OVER ship AS load_zone, place AS discharge_zone,
           {seconds_between("lag(reported_at) OVER ship", "reported_at")} / 86400 AS days_laden
    FROM placed WINDOW ship AS (PARTITION BY imo ORDER BY reported_at, report_id)
    QUALIFY direction = 'discharge' AND lag(direction) OVER ship = 'load')
SELECT load_zone, discharge_zone, count(*) AS n_cargoes, count(DISTINCT imo) AS n_tankers, sum(barrels) AS barrels,
       avg(days_laden) AS mean_days_laden
FROM cargoes GROUP BY ALL"""

OIL_ON_WATER = f"""WITH {REPORTS_CTE}, {VESSELS_CTE},
soundings AS (SELECT * FROM reports WHERE imo NOT IN ('', '0') AND draught_m > 0),
standing AS (
    SELECT imo, draught_m AS sounding_m, reported_at::DATE + step::INTEGER AS day
    FROM (SELECT *, unnest(range(7)) AS step FROM soundings)
    QUALIFY row_number() OVER (PARTITION BY imo, day ORDER BY reported_at DESC, report_id DESC) = 1)
SELECT day, count(*) AS n_tankers, count(*) FILTER (WHERE sounding_m >= 0.75 * draught_m) AS n_laden,
       coalesce(sum(dwt * 0.8 / 0.85 * 6.28981) FILTER (WHERE sounding_m >= 0.75 * draught_m), 0) AS barrels
FROM standing JOIN vessels USING (imo)
WHERE dwt > 0 AND draught_m > 0 AND contains(ship_type, 'Oil') AND day <= (SELECT max(reported_at) FROM soundings)
GROUP BY day"""

FLOATING_STORAGE = f"""WITH {FIXES_CTE}, {_DIRECTORY_CTE},
idle AS (
    SELECT mmsi, day FROM fixes LEFT JOIN port_zones ON {IS_IN_ZONE} GROUP BY ALL
    HAVING count(*) FILTER (WHERE {IS_STOPPED}) > 0 AND count(*) FILTER (WHERE speed_raw BETWEEN 10 AND 1022) = 0
       AND count(zone_name) = 0),
runs AS (
    SELECT mmsi, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY mmsi ORDER BY day))::INTEGER AS run FROM idle)
    GROUP BY mmsi, run HAVING count(*) >= 5)
SELECT runs.*, imo, barrels,
       (SELECT max(draught_m) FROM reports
        WHERE reports.mmsi = runs.mmsi AND draught_m > 0 AND reported_at::DATE BETWEEN first_day AND last_day)
           / design_draught_m AS draught_ratio
FROM runs JOIN directory USING (mmsi)"""

_TENURES_CTE = f"""{FIXES_CTE}, {REPORTS_CTE},
naming AS (
    SELECT *, imo IS DISTINCT FROM lag(imo) OVER radio AS starts,
           lead(1) OVER radio IS NULL AND lead(1) OVER ship IS NULL AS is_last_word
    FROM reports WHERE mmsi <> 100000000 AND imo NOT IN ('', '0')
    WINDOW radio AS (PARTITION BY mmsi ORDER BY reported_at, report_id),
           ship AS (PARTITION BY imo ORDER BY reported_at, report_id)),
numbered AS (
    SELECT *, (count_if(starts) OVER (PARTITION BY mmsi ORDER BY reported_at, report_id))::INTEGER AS tenure_no
    FROM naming),
tenures AS (
    SELECT mmsi, tenure_no, imo, min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at,
           count(*) AS n_reports, bool_or(is_last_word) AS is_current
    FROM numbered GROUP BY ALL),
held AS (
    SELECT fixes.*, tenure_no, imo FROM fixes JOIN tenures USING (mmsi)
    WHERE polled_at >= first_reported_at AND (polled_at <= last_reported_at OR is_current)
    QUALIFY tenure_no = max(tenure_no) OVER (PARTITION BY position_id))"""

MMSI_HISTORY = f"""WITH {_TENURES_CTE}
SELECT tenures.*, count(position_id) AS n_fixes, max(polled_at) AS last_fix_at
FROM tenures LEFT JOIN held USING (mmsi, tenure_no) GROUP BY ALL"""

_TANKER_HOPS_CTE = f"""{_TENURES_CTE}, {build_hops_cte("held", "mmsi, tenure_no")}, {VESSELS_CTE},
tanker_hops AS (
    SELECT hops.*, (mmsi, tenure_no) AS tenure, dwt, draught_m AS design_draught_m
    FROM hops JOIN vessels USING (imo) WHERE dwt IS NOT NULL AND contains(ship_type, 'Oil')),
soundings AS (
    SELECT (mmsi, tenure_no) AS sender, reported_at, first(draught_m ORDER BY report_id) AS first_m,
           last(draught_m ORDER BY report_id) AS last_m
    FROM numbered WHERE draught_m > 0 GROUP BY ALL)"""

TRACKED_TANKERS = f"WITH {_TANKER_HOPS_CTE} SELECT imo, count(*) AS n_fixes FROM tanker_hops GROUP BY imo"

TANKER_TONNE_MILES = f"""WITH {_TANKER_HOPS_CTE},
sailed AS (
    SELECT *, km / 1.852 AS miles, last_m >= 0.75 * design_draught_m AS is_laden
    FROM tanker_hops ASOF LEFT JOIN soundings ON tenure = sender AND polled_at >= reported_at
    WHERE elapsed > 0 AND km <= 92.6 * elapsed AND miles >= elapsed)
SELECT day, CASE WHEN is_laden THEN 'laden' WHEN NOT is_laden THEN 'ballast' ELSE 'unknown' END AS load_state,
       count(DISTINCT imo) AS n_tankers, sum(miles) AS nautical_miles, sum(miles) / sum(elapsed) AS mean_speed_kn,
       coalesce(sum(miles * dwt * 0.8) FILTER (WHERE is_laden), 0) AS tonne_miles
FROM sailed GROUP BY ALL"""

DARK_PERIODS = f"""WITH {_TANKER_HOPS_CTE},
berths AS (
    SELECT (mmsi, tenure_no) AS sender, polled_at AS berthed_at FROM held, port_zones WHERE {IS_STOPPED} AND {IS_IN_ZONE})
SELECT mmsi, previous_at AS went_dark_at, polled_at AS reappeared_at, elapsed AS hours, km AS distance_km, imo,
       dwt * 0.8 / 0.85 * 6.28981 AS barrels, earlier.last_m AS before_m, later.first_m AS after_m,
       CASE WHEN EXISTS (FROM berths WHERE berths.sender = tenure
                                       AND berthed_at BETWEEN earlier.reported_at AND later.reported_at) THEN NULL
            WHEN round(after_m - before_m, 3) >= 1 THEN 'load'
            WHEN round(after_m - before_m, 3) <= -1 THEN 'discharge' END AS cargo_change
FROM (SELECT * FROM tanker_hops WHERE elapsed > 24)
ASOF LEFT JOIN soundings earlier ON tenure = earlier.sender AND previous_at >= earlier.reported_at
ASOF LEFT JOIN soundings later ON tenure = later.sender AND polled_at <= later.reported_at"""
