"""Builders for small raw test tables. All data is synthetic, and much of it is intentionally malformed."""

import itertools
import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from hullmark.sources.tables import SCHEMAS, table_path

SITE = "https://ships.example"
START = datetime(2023, 12, 26, tzinfo=UTC)
NBSP = "\N{NO-BREAK SPACE}"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name, rows):
    """Build a raw Arrow table from tuples or dicts, filling missing columns with nulls."""
    schema = pa.schema(
        (col, _ARROW_TYPES[dtype])
        for col, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, **tables):
    """Write every raw table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def timestamp_at(hours):
    return START + timedelta(hours=hours)


def make_fix(position_id, mmsi, hours, lat, lon, speed=0, late_hours=0, name="SHIP"):
    return {
        "position_id": position_id,
        "mmsi": mmsi,
        "polled_at": timestamp_at(hours),
        "received_at": timestamp_at(hours + late_hours),
        "lat_raw": None if lat is None else round(lat * 600_000),
        "lon_raw": None if lon is None else round(lon * 600_000),
        "course_raw": (900, 3599, 3600, -1, None)[position_id % 5],
        "speed_raw": speed,
        "ship_name": name,
    }


def report(report_id, mmsi, hours, late_hours=0, **keys):
    return (
        report_id,
        mmsi,
        timestamp_at(hours + late_hours),
        json.dumps({"t": str(int(timestamp_at(hours).timestamp())), **keys}),
    )


def ship_row_html(
    imo,
    name="ASH",
    ship_type="Crude Oil Tanker",
    gt="90,000",
    size="250 / 44",
    country="Velmora",
):
    return (
        f'<tr><td class="v2"><a href="/vessels/details/{imo}"><div class="flag-icon small" title="{country}"></div>'
        f'<div class="slna">{name}</div><div class="slty">{ship_type}</div></a></td><td class="v3">2001</td>'
        f'<td class="v4">{gt}</td><td class="v5">170,000</td><td class="v6">{size}</td></tr>'
    )


def listing_html(rows, total_pages):
    return (
        f'<table class="results"><tbody>{"".join(rows)}</tbody></table>'
        f'<div class="pagination-controls"><span>page 1 / {total_pages}</span></div>'
    )


def listing_page(page_id, type_code, page_no, html, hours=0):
    return (
        page_id,
        f"{SITE}/vessels?type={type_code}&page={page_no}",
        timestamp_at(hours),
        html,
    )


def detail_html(ais_fields=(), master_fields=(), report_time="Jan 3, 2024 07:05 UTC"):
    def render_rows(fields):
        template = '<div class="row param"><span class="name">{}</span><span class="value">{}</span></div>'
        return "".join(
            field if isinstance(field, str) else template.format(*field)
            for field in fields
        )

    time_html = (
        "" if report_time is None else f'<time id="last_report_ts">{report_time}</time>'
    )
    return f'<div id="ais-data">{render_rows(ais_fields)}{time_html}</div><section id="master-data">{render_rows(master_fields)}</section>'


def detail_page(page_id, imo, html, hours=0):
    return page_id, f"{SITE}/vessels/details/{imo}", timestamp_at(hours), html


def registry_row(
    row_seq, imo, ship_type="Crude Oil Tanker", gt="90000 t", size="250 x 44 m", **cells
):
    path = f"/vessels/details/{imo}"
    row = {
        "row_seq": row_seq,
        "imo": imo,
        "ship_type": ship_type,
        "gt": gt,
        "ship_size": size,
    }
    return {**row, "ship_details_url_path": path, **cells}


ZONES = [
    ("Alder", 2.0, 1.0, 0.0, -1.0),
    ("Alder Terminal", 0.5, 0.5, 0.7, 0.3),
    ("alder  terminal", 0.5, 0.5, 0.7, 0.3),
    ("Birch", -3.005, 4.0, -2.0, 5.125),
    ("Dateline", 179.0, -1.0, 180.0, 1.0),
    ("Point", 7.0, 7.0, 7.0, 7.0),
    ("Polar", -200.0, 89.9999, 200.0, 95.0),
    ("Ørsund", 10.0, 10.0, 11.0, 11.0),
    ("Unvisited", 50.0, 50.0, 51.0, 51.0),
]

_IMOS = [str(number) for number in range(101, 125)]
_TYPES = ["Crude Oil Tanker"] * 5 + [
    "LNG Tanker",
    "Oil/LNG Carrier",
    " Crude Oil Tanker",
    "oil barge",
    "Unknown",
    "",
    None,
]
_COUNTRIES = ["Velmora"] * 6 + ["velmora", "Île Brévane", " Velmora", "(all)", "", None]
_BAD_TONNAGES = [
    "",
    None,
    "N/A",
    "n/a",
    "81,200 t",
    "81200.5 t",
    "nan t",
    " t",
    "0 t",
    "-5 t",
    "1e5 t",
    "٩٠ t",
    "9" * 25 + " t",
]
_BAD_SIZES = [
    "",
    None,
    "274x48",
    "274.5 x 48",
    "274  x 48",
    "approx 274 x 48",
    "Premium users only",
    f"{'9' * 25} x 40",
]


def write_edge_case_tables(folder, seed=7):
    """Write tables dominated by boundary values, ties, duplicates and malformed data, with a third of rows on one key."""
    rng = random.Random(seed)
    options = '<option value="7"> A &amp; B </option><optgroup><option value=-1>Any</option></optgroup>'
    options += "<option>x</option>"
    return write_tables(
        folder,
        index_pages=[
            (
                9,
                SITE,
                timestamp_at(0),
                f'<select id="advsearch-ship-type">{options}<option value="7">C{NBSP}</option></select>',
            ),
            (
                2,
                SITE,
                timestamp_at(9),
                "<!-- <select id='advsearch-ship-type'> --><p>Slow down",
            ),
            (3, f"{SITE}/other", timestamp_at(9), f" {NBSP}\n"),
        ],
        listing_pages=list(_generate_listing_pages(rng)),
        detail_pages=list(_generate_detail_pages(rng)),
        crawl_requests=list(enumerate([711, 714, 711, 5, 4242, -1])),
        registry_raw=list(_generate_registry_rows(rng)),
        details_raw=list(_generate_details_rows(rng)),
        export_files=[
            (file_id, f"{file_id}.csv", timestamp_at(0), text)
            for file_id, text in enumerate(_EXPORTS)
        ],
        map_positions=_shuffle_with_duplicates(rng, list(_generate_positions(rng))),
        map_responses=list(_generate_responses(rng)),
        vessel_reports=_shuffle_with_duplicates(rng, list(_generate_reports(rng))),
        port_zones=ZONES,
        cargo_grades=[
            ("a", 0.8, 0.13),
            ("b", None, 0.0),
            ("c", float("nan"), float("inf")),
            ("d", -1.0, None),
        ],
    )


def _shuffle_with_duplicates(rng, rows):
    rows += rng.sample(rows, 30) + [rows[5]] * 40
    return rng.sample(rows, len(rows))


def _random_imo(rng):
    return rng.choice(_IMOS + ["101"] * 14 + ["", " ", None, " 102", f"103{NBSP}"])


def _random_tonnage(rng):
    tonnage = rng.choice(
        [60000, 60001, 80000, 80001, 119999, 120000, rng.randrange(1000, 200000)]
    )
    return rng.choice(
        [f"{tonnage} t"] * 4
        + [f" {tonnage} t\t", f"{tonnage}  t", rng.choice(_BAD_TONNAGES)]
    )


def _random_size(rng):
    length = rng.choice([200, 201, 250, 251, 399, 400, 274])
    width = rng.randrange(40, 50)
    return rng.choice(
        [f"{length} x {width} m"] * 5
        + [f" {length}{NBSP}x\t{width}.5", rng.choice(_BAD_SIZES)]
    )


def _generate_registry_rows(rng):
    names = [
        "ASH GRÜN",
        "ash  grun",
        "ASH GRN",
        "ASHGRÜNE",
        "SASH GRÜNS",
        "ELM",
        "EL",
        "",
        None,
        "Straße",
        "STRASSE",
    ]
    for row_seq in range(0, 900, 3):
        imo = _random_imo(rng)
        path = rng.choice(
            [f"/vessels/details/{imo}"] * 6
            + ["/ports/1", " /vessels/details/101", "/vessels/", None]
        )
        cells = {
            "ship_name": rng.choice(names),
            "ship_country_owner": rng.choice(_COUNTRIES),
            "remarks": 'a,"b"\r\nc',
        }
        yield registry_row(
            row_seq,
            imo,
            rng.choice(_TYPES),
            _random_tonnage(rng),
            _random_size(rng),
            ship_details_url_path=path,
            **cells,
        )
    for row_seq, width in enumerate([400, 4000, 40000], 1000):
        yield registry_row(row_seq, "104", size=f"300 x {width}")
    for row_seq in range(2000, 2040):
        yield registry_row(
            row_seq,
            rng.choice([_random_imo(rng), ""]),
            "Tug",
            "500 t",
            "30 x 9",
            ship_name=rng.choice(names),
        )


def _generate_details_rows(rng):
    course_speeds = [
        "215° / 11.4 kn",
        "215.4° / 9.5 kn",
        "215° / 1.2. kn",
        "215° / .5 kn",
        "215.° / 9",
        "- / 3",
        "9² 4",
        None,
    ]
    draughts = [
        "14.6 m",
        "12 m",
        ".5 m",
        "9. m",
        " 8.1 m",
        "0 m",
        "14,6 m",
        "14.6m",
        ". m",
        "N/A",
        "",
        None,
    ]
    for row_seq in range(0, 1000, 2):
        owner_country = rng.choice(_COUNTRIES)
        yield {
            "row_seq": row_seq,
            "imo": rng.choice(
                [_random_imo(rng), _random_imo(rng), str(rng.randrange(200, 400))]
            ),
            "ship_name": rng.choice(["ASH", " ELM ", "", None]),
            "ship_type": rng.choice(_TYPES),
            "ship_country_owner": owner_country,
            "flag": rng.choice([owner_country, owner_country, rng.choice(_COUNTRIES)]),
            "built": rng.choice(
                ["2001", "1999", "2015 ", "c. 2001", "99", "02001", "", None]
            ),
            "current_draught": rng.choice(draughts),
            "draught": rng.choice(draughts),
            **{
                col: _random_tonnage(rng)
                for col in ("deadweight", "gross_tonnage", "net_tonnage", "gt")
            },
            "course_speed": rng.choice(course_speeds),
            "ship_size": _random_size(rng),
        }
    yield {"row_seq": 5000, "imo": "999", "ship_size": "250 x 9000"}


def _generate_listing_pages(rng):
    def random_ship_row():
        name = rng.choice(
            [
                "ASH",
                f"{NBSP}E<b>L</b>M ",
                "",
                "O&quot;AK, \\ SØN",
                "TWO\r\nLINES",
                "<!-- no -->YEW",
                "#1",
            ]
        )
        gt = rng.choice(["90,000", " 60,001 ", "-", "12.5", "60000", "9" * 25])
        size = rng.choice(
            ["250 / 44", "200/-", "1,200 / 30", "1/2/3", "333", f"201{NBSP}/{NBSP}30"]
        )
        ship_type = rng.choice(["Crude Oil Tanker", "LNG Tanker", ""])
        country = rng.choice(["Velmora", " ", "S&atilde;o"])
        malformed_rows = [
            "<tr><td>advert</td></tr>",
            "<TR><TD CLASS='x v2'><a>no link</a><DIV class=slna>BOX</DIV></TD></TR>",
        ]
        return rng.choice(
            [
                ship_row_html(
                    rng.choice([*_IMOS, "101", ""]), name, ship_type, gt, size, country
                )
            ]
            * 6
            + malformed_rows
        )

    malformed_pages = [
        None,
        "",
        "<p>Slow down",
        '<table class="results"><tr><td>no body',
        '<table class="results"><tbody>',
    ]
    malformed_pages.append(f"<script>{listing_html([ship_row_html(1)], 1)}</script>")
    page_counts = {
        711: ["12"] * 5 + ["1,1", "14"],
        714: ["9"] * 8 + ["many", "2/3"],
        5: ["6"],
        -1: ["2"],
        99: ["45"],
    }
    for page_id in rng.sample(range(1000), 90):
        type_code = rng.choice([711, 711, *page_counts])
        html = rng.choice(
            [
                listing_html(
                    [random_ship_row() for _ in range(rng.randrange(5))],
                    rng.choice(page_counts[type_code]),
                )
            ]
            * 20
            + malformed_pages
        )
        page_no = (
            rng.randrange(38, 44)
            if type_code == 99
            else rng.choice([*range(14), "03", "2&x=1"])
        )
        yield listing_page(page_id, type_code, page_no, html, rng.randrange(0, 288, 12))


def _generate_detail_pages(rng):
    labels = [
        "Flag:",
        "Flag",
        "flag",
        " Flag",
        "Ship type:",
        "Gross Tonnage",
        "Net Tonnage:",
        "Deadweight",
        "Draught:",
    ]
    labels += [
        "Current draught",
        "Built",
        "Size",
        "Crude (bbl)",
        "NT",
        "last_report_ts",
        "IMO",
        "a.b`c",
        "",
    ]
    values = [
        "Velmora",
        "Tezmark",
        f" 12.5 m{NBSP}",
        "900 t",
        "900",
        "N/A",
        "Premium USERS only",
        "",
        "1 <b>t</b>",
    ]
    edge_case_rows = [
        '<div class="row param"><span itemprop="name">Flag:</span><span itemprop="value"> n/a </span></div>',
        '<div class="row  param"><span itemprop="name">Flag</span><span itemprop="value">Ulmaria</span></div>',
        '<div class="row param"><span itemprop="name" class="name">Built:</span><span class="value">1999</span></div>',
        '<div class="row param"><div id="fieldname">Built:</div><div class="half value">1988</div></div>',
        '<div class="row param"><div class="fieldname">Built:</div><div class="value">1977</div></div>',
        '<div class="param row"><span class="name">Flag</span><span class="value">Wrong</span></div>',
    ]
    report_times = [
        "Jan 3, 2024 07:05 UTC",
        " Dec 09, 2023 23:59 UTC<b>x</b>",
        "Feb 30, 2024 07:05 UTC",
        "<b>x</b>",
        "",
        None,
    ]
    report_times += [
        "Jan 3, 2024 24:00 UTC",
        "jan 3, 2024 07:05 UTC",
        "Feb 29, 2024 00:00 UTC",
    ]

    def random_fields():
        return [
            rng.choice([(rng.choice(labels), rng.choice(values))] * 20 + edge_case_rows)
            for _ in range(rng.randrange(12))
        ]

    for page_id in rng.sample(range(1000), 90):
        valid_html = detail_html(
            random_fields(), random_fields(), rng.choice(report_times)
        )
        html = rng.choice(
            [valid_html] * 12
            + [None, " ", '<div id="ais-data"></div>', f"<!--{valid_html}-->"]
        )
        yield detail_page(
            page_id,
            rng.choice(_IMOS[:20] + ["101"] * 10),
            html,
            rng.randrange(0, 288, 12),
        )


def _generate_positions(rng):
    locations = [
        (0, 0),
        (1, 2),
        (0.4, 0.6),
        (4.5, -2.5),
        (0, 180),
        (0, -180),
        (0.2, -179.9),
        (7, 7),
        (10.5, 10.5),
        (90, 9),
    ]
    locations += [
        (20, 20),
        (20.001, 20.001),
        (20.02, 20.02),
        (20.04, 20),
        (-0.01, -0.01),
        (30, 179.999),
        (30, -179.999),
    ]
    locations += [(-89.999, 0), (-89.999, 180), (91, 0), (0, 181), (None, 0), (0, None)]
    ids = iter(rng.sample(range(-500, 5000), 2000))
    for mmsi in [100_000_000] * 6 + [*range(1, 11), None]:
        hours = rng.randrange(3)
        location = rng.choice(locations)
        for _ in range(45):
            hours += rng.choice([0, 0.25, 0.5, 1, 1, 2, 3, 6, 12, 12.25] * 3 + [48, 50])
            location = rng.choice(
                [location, location, rng.choice(locations[:10]), rng.choice(locations)]
            )
            speed = rng.choice([0, 0, 0, 9, 10, 1022, 1023, -1, None])
            late_hours = rng.choice([0, 0, 0, 1, 1.5, 100, 200])
            yield make_fix(
                next(ids),
                mmsi,
                hours,
                *location,
                speed,
                late_hours,
                rng.choice(["ASH", f" ELM{NBSP}", " ", None]),
            )
    for mmsi, location in zip(
        range(11, 17), [locations[10], locations[11], *locations[15:19]]
    ):
        for hours in range(0, 24 * 8, 12):
            yield make_fix(
                next(ids), mmsi, hours, *location, rng.choice([0] * 8 + [1023])
            )


def _generate_responses(rng):
    def random_line():
        lat, lon = rng.choice(
            [
                (0, 0),
                (600000, 1200000),
                (240000, 360000),
                (-5, "-7"),
                (54600000, 0),
                ("+1", 0),
                ("1.0", 0),
            ]
        )
        motion = [
            rng.choice([0, 3599, 3600, "-1", ""]),
            rng.choice([0, 1022, 1023, " 5"]),
            rng.choice([-3, 2**31, "x"]),
        ]
        fields = [
            lat,
            lon,
            *motion,
            rng.choice([1, 1, 2, 3, 4, "-5", "9" * 25]),
            rng.choice(['"A"', "", " B"]),
            "0",
        ]
        return rng.choice(["\t".join(map(str, fields))] * 8 + ["", "71014", "\t" * 8])

    for response_id in range(20):
        text = (
            "".join(
                random_line() + rng.choice(["\n", "\r\n", "\r\r\n"]) for _ in range(8)
            )
            + random_line()
        )
        yield response_id, "https://map.example", timestamp_at(
            rng.choice([0, 1, 2, 400])
        ), rng.choice([text] * 8 + [None, ""])


def _generate_reports(rng):
    ids = itertools.count()
    etas = [
        "Jan 3, 07:00",
        "Dec 30, 23:59",
        "Feb 29, 10:00",
        "Feb 30, 10:00",
        "Jul 1, 00:00",
        "Jan 3, 24:00",
        "-",
        None,
    ]
    for mmsi in [100_000_000] * 8 + [*range(2, 19), None]:
        for _ in range(12):
            imo = str(100 + (mmsi or 0) % 100 + rng.choice([0] * 15 + [1]))
            fields = {
                "imo": rng.choice([imo] * 8 + [int(imo), "", "0", 0, None]),
                "dest": rng.choice(
                    [
                        "ALDER",
                        " alder\tterminal ",
                        "ørsund",
                        "FOR ORDERS",
                        "[X]",
                        " ",
                        None,
                        {"a": 1},
                        True,
                    ]
                ),
                "etastamp": rng.choice(etas),
                "draught": rng.choice(
                    [7.2, 8.2, "9.2", 9.1994, 15, 0, -3.5, "-", None]
                ),
                "sar": rng.choice([True, False, "true", 1]),
                "year": rng.choice(["2001", 2001, 2001.5, "c. 2001"]),
                "T": "5",
            }
            fields = dict(rng.sample(sorted(fields.items()), 6)) | rng.choice(
                [{}] * 20 + [{"t": None}, {"t": "9" * 15}]
            )
            yield report(
                next(ids),
                mmsi,
                rng.randrange(0, 200, rng.choice([1, 25])),
                rng.choice([0, 0, 150]),
                **fields,
            )
    for payload in [
        None,
        "",
        "null",
        "[]",
        '[{"t":"5"}]',
        '{"t":"5"',
        '{"t":"5"} x',
        "{'t':'5'}",
        '{"t":"5"},{"t":"6"}',
        "{}",
    ]:
        yield next(ids), 2, timestamp_at(0), payload


_LONG_CELL = '"' + "x,\n" * 20000 + '"'
_EXPORTS = [
    None,
    "",
    "\r\n\n",
    "Name,GT\r\nASH,5 t\r\n",
    "imo,name",
    "\N{BYTE ORDER MARK}imo,name,gross-tons,length_meters,extra\n101, ASH ,90000,250,x\n\n102\n,,5 t,-,y,surplus\n",
    '\N{BYTE ORDER MARK}"imo",type\r\n"1,2","a ""b""\r\n\r\nc"\r\n""\r\n\\,12" pipe\r\n   \r\n"open',
    "\nSize,Ship type,GT,IMO,Remarks,Flag\n274 x 48 m,Tug,81200 t,103,,X\n274x48,, 81200.5 t ,,"
    + _LONG_CELL
    + ",",
    "IMO,Flag,Gross Tonnage,Size,GT,Ship type,Built,Draught,Net Tonnage,Deadweight\n"
    "104,V,9 t,9 x 8,1 t,,1999 ,.5 m,3 t,4\n",
]
