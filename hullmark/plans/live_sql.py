"""DuckDB SQL reference queries for the output tables of ``hullmark.plans.live`` once all input is processed."""

from hullmark.plans.common_sql import (
    FIXES_CTE,
    IS_IN_ZONE,
    RECORDS_CTE,
    REPORTS_CTE,
    IS_STOPPED,
    TRACK_WINDOW,
    trim_to_null,
    last_non_null,
    seconds_between,
)

ZONE_SIGHTINGS = f"""WITH {RECORDS_CTE}
SELECT response_id, line_no, zone_name, mmsi, ship_name, polled_at, lat, lon FROM records JOIN port_zones ON {IS_IN_ZONE}"""

ZONE_HOURLY_COUNTS = f"""WITH {FIXES_CTE}
SELECT zone_name, date_trunc('hour', polled_at) AS hour_start, count(*) AS n_fixes, count(DISTINCT mmsi) AS n_ships,
       count(*) FILTER (WHERE {IS_STOPPED}) AS n_stopped,
       count(*) FILTER (WHERE received_at > polled_at + INTERVAL 1 HOUR) AS n_late
FROM fixes JOIN port_zones ON {IS_IN_ZONE} GROUP BY ALL"""

ZONE_CROSSINGS = f"""WITH {FIXES_CTE}
SELECT position_id, zone_name, mmsi, polled_at, CASE WHEN {IS_IN_ZONE} THEN 'enter' ELSE 'exit' END AS crossing
FROM fixes, port_zones
QUALIFY {IS_IN_ZONE} <> lag({IS_IN_ZONE}, 1, false) OVER (PARTITION BY mmsi, zone_name ORDER BY polled_at, position_id)"""

LATEST_POSITIONS = f"""WITH {FIXES_CTE},
latest AS (SELECT * FROM fixes {TRACK_WINDOW} QUALIFY lead(position_id) OVER track IS NULL),
ships AS (
    SELECT mmsi, {last_non_null(trim_to_null("ship_name"), "polled_at, position_id")} AS ship_name, min(polled_at) AS first_seen_at
    FROM fixes GROUP BY mmsi)
SELECT mmsi, position_id, polled_at, lat, lon, speed_kn, course_deg, ships.ship_name, first_seen_at
FROM latest JOIN ships USING (mmsi)"""

SIGNAL_SESSIONS = f"""WITH {FIXES_CTE},
gaps AS (SELECT *, polled_at > lag(polled_at) OVER track + INTERVAL 12 HOUR AS after_silence FROM fixes {TRACK_WINDOW}),
numbered AS (SELECT *, count(*) FILTER (WHERE after_silence) OVER track AS session_no FROM gaps {TRACK_WINDOW}),
sessions AS (
    SELECT mmsi, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS n_fixes
    FROM numbered GROUP BY mmsi, session_no)
SELECT *, {seconds_between("lag(ended_at) OVER (PARTITION BY mmsi ORDER BY started_at)", "started_at")} AS dark_before_s
FROM sessions"""

DEDUPLICATED_REPORTS = f"""WITH {REPORTS_CTE},
versions AS (SELECT * REPLACE (coalesce(imo, '') AS imo) FROM reports)
SELECT mmsi, imo, reported_at, report_id, dest, draught_m,
       count(*) OVER (PARTITION BY mmsi, imo, reported_at) AS n_versions
FROM versions
QUALIFY row_number() OVER (PARTITION BY mmsi, imo, reported_at ORDER BY received_at DESC, report_id DESC) = 1"""

LOCATED_REPORTS = f"""WITH {FIXES_CTE}, {REPORTS_CTE}
SELECT report_id, reports.mmsi, reported_at, position_id, lat, lon, {seconds_between("reported_at", "polled_at")} AS offset_s
FROM reports LEFT JOIN fixes ON fixes.mmsi = reports.mmsi
    AND polled_at BETWEEN reported_at - INTERVAL 60 MINUTE AND reported_at + INTERVAL 60 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY report_id ORDER BY abs(epoch_us(polled_at) - epoch_us(reported_at)), position_id) = 1"""
