"""Pieces shared by the ``*_sql`` modules.

Those state in plain DuckDB SQL, with no thought for scale, what the queries beside them return. Tests compare the two.
The raw tables are expected as views under their names.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
NUMBER_PATTERN = r"[0-9]+\.?[0-9]*|\.[0-9]+"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def trim_to_null(text: str) -> str:
    return f"nullif({trim(text)}, '')"


def normalize_name(text: str) -> str:
    return f"upper(replace(regexp_replace({trim(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g'), 'ß', 'SS'))"


def parse_integer(text: str, unit: str = "") -> str:
    return f"try_cast(regexp_extract({text}, '^([0-9]+){unit}$', 1) AS BIGINT)"


def parse_number(text: str, unit: str = "") -> str:
    return f"nullif(try_cast(regexp_extract({text}, '^({NUMBER_PATTERN}){unit}$', 1) AS DOUBLE), 'inf')"


def extract_size_part(text: str, side: int) -> str:
    return f"nullif(regexp_extract({text}, '^([0-9]+){WHITESPACE_PATTERN}x{WHITESPACE_PATTERN}([0-9]+)', {side}), '')"


def size(text: str, side: int) -> str:
    return f"try_cast({extract_size_part(trim(text), side)} AS BIGINT)"


def to_utc(time: str) -> str:
    return f"make_timestamp(epoch_us({time}))"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def hours_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    north = f"sin(radians({lat_b} - {lat_a}) / 2) ** 2"
    east = f"cos(radians({lat_a})) * cos(radians({lat_b})) * sin(radians({lon_b} - {lon_a}) / 2) ** 2"
    return f"(2 * 6371 * asin(sqrt(CASE WHEN {north} + {east} > 1 THEN 1 ELSE {north} + {east} END)))"


def last_non_null(value: str, order: str = "row_seq") -> str:
    return f"last({value} ORDER BY {order}) FILTER (WHERE {value} IS NOT NULL)"


REGISTRY_CTE = f"""registry AS (
    SELECT * EXCLUDE (gt, ship_size), {parse_integer(trim("gt"), " t")} AS gt,
           {size("ship_size", 1)} AS length_m, {size("ship_size", 2)} AS width_m
    FROM registry_raw WHERE {trim("imo")} <> '')"""

VESSELS_CTE = f"""vessels AS (
    SELECT {trim("imo")} AS imo,
           {last_non_null(trim_to_null("ship_type"))} AS ship_type,
           {last_non_null(trim_to_null("ship_country_owner"))} AS owner_country,
           {last_non_null(trim_to_null("flag"))} AS flag,
           {last_non_null(f"try_cast(regexp_extract({trim('built')}, '^[0-9]{{4}}$') AS INTEGER)")} AS year_built,
           {last_non_null(parse_number(trim("deadweight"), " t"))} AS any_dwt,
           {last_non_null(parse_number(trim("gross_tonnage"), " t"))} AS any_gt,
           {last_non_null(f"nullif({parse_number(trim('deadweight'), ' t')}, 0)")} AS dwt,
           {last_non_null(f"nullif({parse_number(trim('gross_tonnage'), ' t')}, 0)")} AS gt,
           {last_non_null(f"nullif({parse_number(trim('draught'), ' m')}, 0)")} AS draught_m
    FROM details_raw WHERE {trim("imo")} <> '' GROUP BY 1)"""

SEGMENTS_JOIN = "(VALUES ('oil', 'Oil'), ('lng', 'LNG')) AS segments(segment, word) ON contains(ship_type, word)"

FIXES_CTE = f"""fixes AS (
    SELECT DISTINCT position_id, mmsi, {to_utc("polled_at")} AS polled_at, {to_utc("received_at")} AS received_at,
           {to_utc("polled_at")}::DATE AS day, lat_raw, lon_raw, lat_raw / 600000 AS lat, lon_raw / 600000 AS lon,
           speed_raw, CASE WHEN speed_raw BETWEEN 0 AND 1022 THEN speed_raw / 10 END AS speed_kn,
           CASE WHEN course_raw BETWEEN 0 AND 3599 THEN course_raw / 10 END AS course_deg, ship_name
    FROM map_positions
    WHERE mmsi IS NOT NULL AND abs(lat_raw / 600000) <= 90 AND abs(lon_raw / 600000) <= 180)"""

TRACK_WINDOW = "WINDOW track AS (PARTITION BY mmsi ORDER BY polled_at, position_id)"
IS_IN_ZONE = "(lon BETWEEN least(x1, x2) AND greatest(x1, x2) AND lat BETWEEN least(y1, y2) AND greatest(y1, y2))"
IS_STOPPED = "speed_raw BETWEEN 0 AND 9"


def build_hops_cte(fixes: str = "fixes", track: str = "mmsi") -> str:
    return f"""paired AS (
    SELECT *, lag(position_id) OVER track AS previous_id, lag(polled_at) OVER track AS previous_at,
           lag(lat) OVER track AS previous_lat, lag(lon) OVER track AS previous_lon
    FROM {fixes} WINDOW track AS (PARTITION BY {track} ORDER BY polled_at, position_id)),
hops AS (
    SELECT *, {haversine_km("previous_lat", "previous_lon", "lat", "lon")} AS km, {hours_between("previous_at", "polled_at")} AS elapsed
    FROM paired)"""


def _parse_signed_field(field: int, dtype: str) -> str:
    return f"try_cast(regexp_extract(f[{field}], '^-?[0-9]+$') AS {dtype})"


RECORDS_CTE = rf"""lines AS (
    SELECT response_id, {to_utc("polled_at")} AS polled_at, generate_subscripts(texts, 1)::INTEGER AS line_no,
           string_split(unnest(texts), chr(9)) AS f
    FROM (SELECT *, regexp_split_to_array(response_text, '\r?\n') AS texts FROM map_responses)),
records AS (
    SELECT response_id, line_no, polled_at, {parse_integer("f[6]")} AS mmsi, f[7] AS ship_name,
           {_parse_signed_field(1, "BIGINT")} AS lat_raw, {_parse_signed_field(2, "BIGINT")} AS lon_raw,
           lat_raw / 600000 AS lat, lon_raw / 600000 AS lon,
           CASE WHEN {parse_integer("f[3]")} < 3600 THEN {parse_integer("f[3]")} / 10 END AS course_deg,
           CASE WHEN {parse_integer("f[4]")} < 1023 THEN {parse_integer("f[4]")} / 10 END AS speed_kn,
           {_parse_signed_field(5, "INTEGER")} AS field_5, {_parse_signed_field(8, "INTEGER")} AS field_8
    FROM lines WHERE len(f) = 8 AND abs(lat) <= 90 AND abs(lon) <= 180 AND mmsi IS NOT NULL)"""


def _extract_json_scalar(key: str) -> str:
    return f"(CASE WHEN json_type(body, '$.{key}') NOT IN ('OBJECT', 'ARRAY') THEN body ->> '$.{key}' END)"


def _extract_json_boolean(key: str) -> str:
    return f"CASE WHEN json_type(body, '$.{key}') = 'BOOLEAN' THEN (body ->> '$.{key}') = 'true' END"


REPORTS_CTE = f"""payloads AS MATERIALIZED (
    SELECT DISTINCT report_id, mmsi, received_at, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM vessel_reports),
all_reports AS (
    SELECT report_id, mmsi, {_extract_json_scalar("imo")} AS imo, {_extract_json_scalar("name")} AS ship_name, {_extract_json_scalar("type")} AS ship_type,
           CASE WHEN {parse_integer(_extract_json_scalar("t"))} < 253402300800 THEN make_timestamp({parse_integer(_extract_json_scalar("t"))} * 1000000) END
               AS reported_at,
           {_extract_json_scalar("timestamp")} AS time_text, {_extract_json_scalar("dest")} AS dest, {_extract_json_scalar("etastamp")} AS etastamp,
           {parse_number(_extract_json_scalar("ship_speed"))} AS speed_kn, {parse_number(_extract_json_scalar("ship_course"))} AS course_deg,
           {parse_number(_extract_json_scalar("draught"))} AS draught_m, {parse_integer(_extract_json_scalar("year"))} AS year_built, {parse_integer(_extract_json_scalar("gt"))} AS gt,
           {_extract_json_boolean("sar")} AS sar, {_extract_json_boolean("ff")} AS ff, {parse_integer(_extract_json_scalar("vo"))} AS vo, {_extract_json_scalar("__id")} AS site_id,
           {_extract_json_scalar("pn")} AS pn, {_extract_json_scalar("direct_link")} AS direct_link, received_at
    FROM payloads WHERE json_type(body) = 'OBJECT'),
reports AS (SELECT * FROM all_reports WHERE mmsi IS NOT NULL AND reported_at IS NOT NULL)"""
