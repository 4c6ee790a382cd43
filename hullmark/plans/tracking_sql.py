"""DuckDB reference SQL for the queries in ``hullmark.plans.tracking``."""

from hullmark.plans.common_sql import (
    FIXES_CTE,
    IS_IN_ZONE,
    RECORDS_CTE,
    IS_STOPPED,
    TRACK_WINDOW,
    build_hops_cte,
    hours_between,
    haversine_km,
    seconds_between,
    to_utc,
)

_URL_CORNERS = " || ".join(
    f"'/{corner}:' || {corner}::VARCHAR::DECIMAL(38, 2)"
    for corner in ("sw_x", "sw_y", "ne_x", "ne_y")
)

ZONE_REQUESTS = f"""
SELECT zone_name, least(x1, x2) AS sw_x, least(y1, y2) AS sw_y, greatest(x1, x2) AS ne_x, greatest(y1, y2) AS ne_y,
       'https://map.example/map/get_data_json' || {_URL_CORNERS} || '/zoom:9/station:0' AS url
FROM port_zones"""

MAP_POSITIONS = f"WITH {RECORDS_CTE} SELECT * EXCLUDE (lat_raw, lon_raw) FROM records"

ZONE_POLL_COVERAGE = f"""WITH {RECORDS_CTE}, requests AS ({ZONE_REQUESTS}),
responses AS (SELECT response_id, url, {to_utc("polled_at")} AS polled, polled::DATE AS day FROM map_responses),
polls AS (
    SELECT zone_name, day, response_id, polled, count(line_no) AS found,
           count(*) FILTER (WHERE NOT (lon BETWEEN sw_x AND ne_x AND lat BETWEEN sw_y AND ne_y)) AS outside
    FROM responses JOIN requests USING (url) LEFT JOIN records USING (response_id) GROUP BY ALL),
calendar AS (SELECT zone_name, day FROM port_zones, (SELECT DISTINCT day FROM responses)),
marks AS (
    SELECT zone_name, day, polled FROM polls WHERE found > 0
    UNION ALL SELECT zone_name, day, unnest([day, day + 1])::TIMESTAMP FROM calendar),
gaps AS (
    SELECT zone_name, day, max({seconds_between("before", "polled")}) AS longest_gap_s
    FROM (SELECT *, lag(polled) OVER (PARTITION BY zone_name, day ORDER BY polled) AS before FROM marks) GROUP BY ALL)
SELECT zone_name, day, count(response_id) AS n_polls, count(*) FILTER (WHERE found > 0) AS n_usable,
       coalesce(sum(found), 0)::BIGINT AS n_records, coalesce(sum(outside), 0)::BIGINT AS n_outside, longest_gap_s
FROM gaps LEFT JOIN polls USING (zone_name, day) GROUP BY ALL"""

ZONE_SNAPSHOT = f"""WITH {RECORDS_CTE},
latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY polled_at DESC, response_id DESC, line_no DESC) = 1)
SELECT zone_name, mmsi, ship_name, polled_at, lat, lon, course_deg, speed_kn FROM latest JOIN port_zones ON {IS_IN_ZONE}"""

POSITION_HISTORY = f"""WITH {FIXES_CTE}, {RECORDS_CTE},
everything AS (
    SELECT *, 'archive' AS origin FROM fixes UNION ALL BY NAME SELECT *, 'response' AS origin FROM records)
SELECT mmsi, polled_at, lat_raw, lon_raw, polled_at::DATE AS day, origin, speed_kn, course_deg FROM everything
QUALIFY row_number() OVER (
    PARTITION BY mmsi, polled_at, lat_raw, lon_raw ORDER BY position_id NULLS LAST, response_id, line_no) = 1"""

POSITIONS_IN_ZONES = f"""WITH {FIXES_CTE}
SELECT position_id, zone_name, mmsi, polled_at, lat, lon FROM fixes JOIN port_zones ON {IS_IN_ZONE}"""

NEAREST_ZONE = f"""WITH {FIXES_CTE},
latest AS (SELECT * FROM fixes {TRACK_WINDOW} QUALIFY lead(position_id) OVER track IS NULL)
SELECT mmsi, polled_at, zone_name, {haversine_km("lat", "lon", "(y1 + y2) / 2", "(x1 + x2) / 2")} AS distance_km,
       CASE WHEN speed_raw BETWEEN 10 AND 1022 THEN distance_km / (speed_raw * 0.1852) END AS hours_to_go
FROM latest LEFT JOIN port_zones ON true
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY distance_km, zone_name) = 1"""

ZONE_DAILY_TRAFFIC = f"""WITH {FIXES_CTE},
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM fixes),
seen AS (
    SELECT zone_name, day, mmsi, min(day) OVER (PARTITION BY zone_name, mmsi) AS first_day
    FROM fixes JOIN port_zones ON {IS_IN_ZONE}),
counts AS (
    SELECT zone_name, day, count(mmsi) AS n_fixes, count(DISTINCT mmsi) AS n_ships,
           count(DISTINCT mmsi) FILTER (WHERE day = first_day) AS n_new_ships
    FROM (SELECT zone_name, day FROM port_zones, days) LEFT JOIN seen USING (zone_name, day) GROUP BY ALL)
SELECT *, avg(n_ships) OVER (PARTITION BY zone_name ORDER BY day ROWS 6 PRECEDING) AS avg_ships_7d FROM counts"""

_VISITS_CTE = f"""{FIXES_CTE},
numbered AS (SELECT *, row_number() OVER track AS fix_no, lead(polled_at) OVER track AS next_at FROM fixes {TRACK_WINDOW}),
runs AS (
    SELECT *, fix_no - row_number() OVER (PARTITION BY mmsi, zone_name ORDER BY fix_no) AS run
    FROM numbered JOIN port_zones ON {IS_IN_ZONE}),
visits AS (
    SELECT zone_name, first(position_id ORDER BY fix_no) AS first_position_id, mmsi, min(polled_at) AS entered_at,
           max(polled_at) AS last_seen_at, last(next_at ORDER BY fix_no) AS left_at, count(*) AS n_fixes
    FROM runs GROUP BY zone_name, mmsi, run)"""

ZONE_VISITS = f"WITH {_VISITS_CTE} SELECT * FROM visits"

ZONE_CONGESTION = f"""WITH {_VISITS_CTE},
calls AS (SELECT *, {hours_between("entered_at", "last_seen_at")} AS stay FROM visits WHERE stay >= 1),
crowds AS (
    SELECT *, (SELECT count(*) FROM calls other WHERE other.zone_name = calls.zone_name
               AND calls.entered_at BETWEEN other.entered_at AND other.last_seen_at) AS present
    FROM calls)
SELECT zone_name, count(*) AS n_calls, count(DISTINCT mmsi) AS n_ships, avg(stay) AS mean_hours,
       quantile_cont(stay, 0.5) AS median_hours, quantile_cont(stay, 0.9) AS p90_hours, max(present) AS peak_calls,
       first(entered_at ORDER BY present DESC, entered_at) AS peak_at
FROM crowds GROUP BY zone_name"""

_LEGS_CTE = f"""{FIXES_CTE},
placed AS (
    SELECT mmsi, polled_at, position_id, min(zone_name) AS zone_name
    FROM fixes JOIN port_zones ON {IS_IN_ZONE} WHERE mmsi <> 100000000 GROUP BY ALL),
legs AS (
    SELECT lag(position_id) OVER track AS position_id, mmsi, lag(zone_name) OVER track AS from_zone,
           zone_name AS to_zone, lag(polled_at) OVER track AS departed_at, polled_at AS arrived_at
    FROM placed {TRACK_WINDOW} QUALIFY from_zone <> to_zone)"""

VOYAGE_LEGS = f"WITH {_LEGS_CTE} SELECT * FROM legs"

ZONE_LEGS = f"""WITH {_LEGS_CTE}
SELECT from_zone, to_zone, count(*) AS n_legs, count(DISTINCT mmsi) AS n_ships,
       median({hours_between("departed_at", "arrived_at")}) AS median_hours
FROM legs GROUP BY ALL"""

FASTEST_ROUTES = f"""WITH RECURSIVE {_LEGS_CTE},
links AS MATERIALIZED (
    SELECT from_zone, to_zone, median(epoch_us(arrived_at) - epoch_us(departed_at)) AS micros
    FROM legs GROUP BY ALL HAVING count(*) >= 3),
chains AS (
    SELECT *, 1 AS n_links FROM links
    UNION ALL
    SELECT chains.from_zone, links.to_zone, min(chains.micros + links.micros), n_links + 1
    FROM chains JOIN links ON chains.to_zone = links.from_zone
    WHERE n_links < (SELECT count(*) FROM port_zones) GROUP BY ALL)
SELECT from_zone, to_zone, min(micros) / 3600e6 AS hours, first(n_links ORDER BY micros, n_links) AS n_links
FROM chains WHERE from_zone <> to_zone GROUP BY ALL"""

SHIP_ENCOUNTERS = f"""WITH {FIXES_CTE},
hourly AS (
    SELECT *, date_trunc('hour', polled_at) AS hour FROM fixes
    QUALIFY row_number() OVER (PARTITION BY mmsi, hour ORDER BY polled_at DESC, position_id DESC) = 1),
still AS (SELECT * FROM hourly WHERE {IS_STOPPED} AND NOT EXISTS (SELECT 1 FROM port_zones WHERE {IS_IN_ZONE})),
pairs AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, hour, {haversine_km("a.lat", "a.lon", "b.lat", "b.lon")} AS km
    FROM still a JOIN still b USING (hour) WHERE a.mmsi < b.mmsi)
SELECT mmsi_a, mmsi_b, count(*) AS n_hours, min(hour) AS first_hour, max(hour) AS last_hour, min(km) AS min_km
FROM pairs WHERE km <= 0.5 GROUP BY ALL"""

_HOPS_CTE = f"{FIXES_CTE}, {build_hops_cte()}"

DAILY_DISTANCE = f"""WITH {_HOPS_CTE}
SELECT mmsi, day, count(*) AS n_fixes, count(*) FILTER (WHERE counts) AS n_hops,
       coalesce(sum(km) FILTER (WHERE counts), 0) AS distance_km,
       coalesce(sum(elapsed) FILTER (WHERE counts), 0) AS hours
FROM (SELECT *, elapsed > 0 AND km / elapsed <= 92.6 AS counts FROM hops) GROUP BY ALL"""

POSITION_JUMPS = f"""WITH {_HOPS_CTE}
SELECT position_id, mmsi, polled_at, previous_id, km AS distance_km, {seconds_between("previous_at", "polled_at")} AS elapsed_s
FROM hops WHERE km > 10 AND km > 92.6 * elapsed"""

NOON_POSITIONS = f"""WITH {FIXES_CTE},
noons AS (
    SELECT DISTINCT mmsi, day + step AS day, (day + step) + INTERVAL 12 HOUR AS noon
    FROM (SELECT mmsi, day, unnest([0, 1, 2]) AS step FROM fixes)),
spans AS (
    SELECT mmsi, polled_at, lat, lon_raw, lead(polled_at) OVER track AS next_at, lead(lat) OVER track - lat AS north,
           lead(lon_raw) OVER track - lon_raw AS east
    FROM fixes {TRACK_WINDOW}),
placed AS (
    SELECT mmsi, day, {hours_between("polled_at", "noon")} / {hours_between("polled_at", "next_at")} AS part,
           lat + coalesce(part * north, 0) AS noon_lat,
           (lon_raw + coalesce(part * CASE WHEN east > 108000000 THEN east - 216000000
                                           WHEN east < -108000000 THEN east + 216000000 ELSE east END, 0)) / 600000
               AS noon_lon,
           CASE WHEN polled_at = noon THEN 0 ELSE {seconds_between("polled_at", "next_at")} END AS gap_s
    FROM noons JOIN spans USING (mmsi)
    WHERE polled_at <= noon AND (next_at > noon OR next_at IS NULL)
      AND (polled_at = noon OR next_at <= polled_at + INTERVAL 48 HOUR))
SELECT mmsi, day, noon_lat AS lat, noon_lon - 360 * floor((noon_lon + 180) / 360) AS lon, gap_s FROM placed"""

TRAFFIC_DENSITY = f"""WITH {FIXES_CTE}
SELECT floor(lat_raw / 150000)::INTEGER AS cell_y, floor(lon_raw / 150000)::INTEGER AS cell_x, count(*) AS n_fixes,
       count(DISTINCT mmsi) AS n_ships, count(*) FILTER (WHERE {IS_STOPPED}) AS n_stopped, avg(speed_kn) AS mean_speed_kn
FROM fixes GROUP BY ALL"""

ANCHORAGE_CLUSTERS = f"""WITH RECURSIVE {FIXES_CTE},
moorings AS MATERIALIZED (
    SELECT DISTINCT floor(lat_raw / 12000)::INTEGER AS cell_y, floor(lon_raw / 12000)::INTEGER AS cell_x, mmsi
    FROM fixes WHERE {IS_STOPPED}),
busy AS MATERIALIZED (SELECT cell_y, cell_x, count(*) AS n_ships FROM moorings GROUP BY ALL HAVING count(*) >= 2),
reach AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM busy
    UNION
    SELECT reach.cell_y, reach.cell_x, busy.cell_y, busy.cell_x
    FROM reach JOIN busy ON busy.cell_y BETWEEN y - 1 AND y + 1 AND busy.cell_x BETWEEN x - 1 AND x + 1),
cells AS (SELECT cell_y, cell_x, min(y) AS cluster_y, first(x ORDER BY y, x) AS cluster_x FROM reach GROUP BY ALL),
clusters AS (
    SELECT cluster_y, cluster_x, count(DISTINCT (cell_y, cell_x)) AS cluster_cells,
           count(DISTINCT mmsi) AS cluster_ships
    FROM cells JOIN moorings USING (cell_y, cell_x) GROUP BY ALL)
SELECT cell_y, cell_x, n_ships, cluster_y, cluster_x, cluster_cells, cluster_ships
FROM busy JOIN cells USING (cell_y, cell_x) JOIN clusters USING (cluster_y, cluster_x)"""

FREQUENT_TRANSMITTERS = """WITH counts AS (
    SELECT make_timestamp(epoch_us(polled_at))::DATE AS day, mmsi, count(*) AS est_rows
    FROM map_positions WHERE mmsi IS NOT NULL GROUP BY ALL)
SELECT day, mmsi, (sum(est_rows) OVER (PARTITION BY day))::BIGINT AS day_rows, est_rows
FROM counts QUALIFY 50 * est_rows >= day_rows"""
