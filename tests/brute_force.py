"""Pure-Python reference implementations of the page and CSV queries, using the standard library's parsers."""

import csv
import io
import itertools
import re
import statistics
from collections import defaultdict
from datetime import datetime
from functools import cache
from html.parser import HTMLParser

from tests.handmade import SITE
from tests.helpers import read_raw_rows

CUTOFF = datetime(2024, 1, 1)
VESSEL_COLUMNS = (
    "ship_name",
    "ship_type",
    "country",
    "year_built",
    "gt",
    "dwt",
    "length_m",
    "width_m",
)
MAIN_ATTRIBUTES = ("ship_type", "flag", "draught", "nt", "dw")


class Node:
    """An HTML element. A failed lookup returns a falsy node with no attributes, children or text."""

    def __init__(self, tag=None, attrs=()):
        self.tag = tag
        self.attrs = {key: value or "" for key, value in attrs}
        self.children = []
        self.classes = self.attrs.get("class", "").split()

    def __bool__(self):
        return self.tag is not None

    def walk(self, *tags):
        for child in self.children:
            if isinstance(child, Node) and child:
                if child.tag in tags or not tags:
                    yield child
                yield from child.walk(*tags)

    def find(self, tag, css_class=None, **attrs):
        for node in self.walk(*filter(None, [tag])):
            if (
                css_class is None or css_class in node.classes
            ) and attrs.items() <= node.attrs.items():
                return node
        return Node()

    @property
    def text(self):
        parts = (
            child if isinstance(child, str) else child.text or ""
            for child in self.children
        )
        return "".join(parts) if self and self.tag not in ("script", "style") else None


class TreeBuilder(HTMLParser):
    """Build a ``Node`` tree from HTML.

    Paragraphs and list items never hold data, so they are treated as void elements to avoid very deep nesting.
    """

    def __init__(self):
        super().__init__()
        self.open = [Node("document")]

    def handle_starttag(self, tag, attrs):
        self.open[-1].children.append(node := Node(tag, attrs))
        if tag not in ("br", "hr", "img", "input", "link", "meta", "p", "li"):
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        del self.open[max(depths, default=len(self.open)) :]

    def handle_data(self, data):
        self.open[-1].children.append(data)

    def handle_comment(self, data):
        self.open[-1].children.append(Node())


@cache
def parse(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def strip(text):
    return text and text.strip()


def integer(text, unit=""):
    match = re.fullmatch(f"([0-9]+){unit}", strip(text) or "")
    return int(match[1]) if match and int(match[1]) < 2**63 else None


def parse_number(text, unit=""):
    match = re.fullmatch(rf"([0-9]+\.?[0-9]*|\.[0-9]+){unit}", strip(text) or "")
    return float(match[1]) if match else None


def grouped(text):
    digits = (strip(text) or "").replace(",", "")
    return integer(digits) if digits == digits.strip() else None


def size(text):
    match = re.match(r"([0-9]+)\sx\s([0-9]+)", strip(text) or "")
    return {
        "length_m": match and integer(match[1]),
        "width_m": match and integer(match[2]),
    }


def select_columns(row, *cols):
    return {col: row.get(col) for col in cols}


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_last_non_null(rows, cols):
    return {
        col: next((row[col] for row in reversed(rows) if row[col] is not None), None)
        for col in cols
    }


def load_pages(data_dir, kind, before=datetime.max):
    pages = [
        page
        for page in read_raw_rows(data_dir, f"{kind}_pages")
        if page["fetched_at"] < before
    ]
    return sorted(pages, key=lambda page: page["page_id"])


def get_latest_pages(pages):
    return {page["url"]: page for page in pages}


def get_rejection_reason(kind, html):
    page = parse(html)
    required = {
        "index": lambda: {"no_type_list": page.find(None, id="advsearch-ship-type")},
        "listing": lambda: {
            "no_results": page.find("table", "results").find("tbody"),
            "no_pagination": page.find("div", "pagination-controls"),
        },
        "detail": lambda: {
            "no_ais_data": page.find("div", id="ais-data"),
            "no_master_data": page.find("section", id="master-data"),
        },
    }
    return next(
        (
            reason
            for reason, found in {"empty": strip(html), **required[kind]()}.items()
            if not found
        ),
        None,
    )


def parse_listing_rows(page):
    if get_rejection_reason("listing", page["html"]):
        return
    for pos, row in enumerate(
        parse(page["html"]).find("table", "results").find("tbody").walk("tr"), 1
    ):
        cell = row.find("td", "v2")
        path = cell.find("a").attrs.get("href")
        dimensions = (row.find("td", "v6").text or "").split("/")
        yield {
            "pos": pos,
            "imo": path and path.rpartition("/")[2],
            "ship_name": strip(cell.find("div", "slna").text),
            "ship_type": strip(cell.find("div", "slty").text),
            "country": strip(cell.find("div", "flag-icon").attrs.get("title")),
            **{
                col: grouped(row.find("td", css_class).text)
                for col, css_class in zip(VESSEL_COLUMNS[3:], ("v3", "v4", "v5"))
            },
            **dict(
                zip(
                    VESSEL_COLUMNS[6:],
                    map(grouped, dimensions if len(dimensions) == 2 else ["", ""]),
                )
            ),
            "detail_path": path,
        }


def parse_listing_total(page):
    parts = (
        parse(page["html"]).find("div", "pagination-controls").find("span").text or ""
    ).split("/")
    return (
        grouped(parts[1])
        if len(parts) == 2 and not get_rejection_reason("listing", page["html"])
        else None
    )


def group_pages_by_type(pages):
    """Return the latest version of each page, keyed by type code and then by ascending page number."""
    pages_by_type = defaultdict(dict)
    for page in pages:
        if (
            match := re.search(
                r"/vessels\?type=(-?[0-9]+)&page=([0-9]+)\Z", page["url"]
            )
        ) and int(match[2]) > 0:
            pages_by_type[int(match[1])][int(match[2])] = page
    return defaultdict(
        dict,
        {code: dict(sorted(pages.items())) for code, pages in pages_by_type.items()},
    )


def parse_detail_pairs(page):
    """Yield ``(section, form, label, value)`` for each label-value pair on a valid detail page."""

    def normalize_pair(label, value):
        is_placeholder = value.text.strip().upper() in ("N/A", "PREMIUM USERS ONLY")
        return label.text.replace(":", ""), "" if is_placeholder else value.text.strip()

    def find_by_class_or_attr(row, token):
        nodes = row.walk("div", "span")
        attr_values = {
            node: [value for key, value in node.attrs.items() if key != "class"]
            for node in nodes
        }
        return next(
            (
                node
                for node in attr_values
                if token in node.classes or any(token in v for v in attr_values[node])
            ),
            None,
        )

    def find_param_rows(section):
        return [row for row in section.walk("div") if row.classes == ["row", "param"]]

    if get_rejection_reason("detail", page["html"]):
        return
    for row in find_param_rows(parse(page["html"]).find("div", id="ais-data")):
        if all(
            spans := [row.find("span", itemprop=token) for token in ("name", "value")]
        ):
            yield "ais", "itemprop", spans[0].text, spans[1].text.strip()
        elif all(spans := [row.find("span", token) for token in ("name", "value")]):
            yield "ais", "class", *normalize_pair(*spans)
    for row in find_param_rows(parse(page["html"]).find("section", id="master-data")):
        if all(
            nodes := [find_by_class_or_attr(row, token) for token in ("name", "value")]
        ):
            yield "master", None, *normalize_pair(*nodes)


def parse_report_text(page):
    children = parse(page["html"]).find("time", id="last_report_ts").children
    return (
        "".join(itertools.takewhile(lambda child: isinstance(child, str), children))
        or None
    )


def parse_detail_attributes(page):
    if page is None or get_rejection_reason("detail", page["html"]):
        return {}
    attrs = {label: value for _, _, label, value in parse_detail_pairs(page)} | {
        "last_report_ts": parse_report_text(page)
    }
    tonnages = {"NT": attrs.get("Net Tonnage"), "DW": attrs.get("Deadweight")}
    attrs |= {
        label: value and value.removesuffix(" t") for label, value in tonnages.items()
    }
    attrs |= {
        k: v[:-2] if v.endswith(" m") else None
        for k, v in attrs.items()
        if k in ("Draught", "Current draught")
    }
    return select_columns(
        attrs,
        *(
            attrs.keys()
            - {"Net Tonnage", "Deadweight", "Gross Tonnage", "Crude (bbl)", "Size"}
        ),
    )


def vessel_type_catalog(data_dir):
    latest = load_pages(data_dir, "index")[-1:]
    options = [
        option
        for page in latest
        for option in parse(page["html"])
        .find(None, id="advsearch-ship-type")
        .walk("option")
    ]
    names = {
        int(o.attrs["value"]): o.text
        for o in options
        if re.fullmatch("-?[0-9]+", o.attrs.get("value", ""))
    }
    return [
        {"type_code": code, "type_name": names[code], "sort_pos": pos}
        for pos, code in enumerate(sorted(names), 1)
    ]


def extract_listing_rows(data_dir):
    return [
        select_columns(page, "page_id") | ship
        for page in load_pages(data_dir, "listing")
        for ship in parse_listing_rows(page)
    ]


def listing_pagination(data_dir):
    for code, pages in group_pages_by_type(load_pages(data_dir, "listing")).items():
        is_done = False
        for page_no, page in pages.items() if code >= 0 else ():
            if get_rejection_reason("listing", page["html"]) or page_no < 2 or is_done:
                state = (
                    "broken"
                    if get_rejection_reason("listing", page["html"])
                    else "before_start" if page_no < 2 else "after_last"
                )
            else:
                is_done = page_no >= min(parse_listing_total(page) or 0, 40)
                state = "last" if is_done else "kept"
            yield dict(
                type_code=code,
                page_no=page_no,
                page_id=page["page_id"],
                page_last=parse_listing_total(page),
                state=state,
            )


def load_requested_codes(data_dir):
    return sorted(
        {request["type_code"] for request in read_raw_rows(data_dir, "crawl_requests")}
    )


def listing_fetch_backlog(data_dir):
    pages_by_type = group_pages_by_type(load_pages(data_dir, "listing"))
    for code in load_requested_codes(data_dir):
        pages = pages_by_type[code]
        for page_no in range(
            1,
            max([1, *(parse_listing_total(page) or 0 for page in pages.values())]) + 1,
        ):
            if page_no not in pages or get_rejection_reason(
                "listing", pages[page_no]["html"]
            ):
                url = f"{SITE}/vessels?type={code}&page={page_no}"
                reason = "broken" if page_no in pages else "missing"
                yield {
                    "type_code": code,
                    "page_no": page_no,
                    "url": url,
                    "reason": reason,
                }


def build_registry(data_dir, codes=None, before=datetime.max):
    pages_by_type = group_pages_by_type(load_pages(data_dir, "listing", before))
    for code in codes or load_requested_codes(data_dir):
        row_numbers = itertools.count(1)
        for page_no, page in pages_by_type[code].items():
            for ship in parse_listing_rows(page):
                yield {
                    "type_code": code,
                    "page_no": page_no,
                    "pos": ship["pos"],
                    "row_no": next(row_numbers),
                } | ship
            if (
                not get_rejection_reason("listing", page["html"])
                and (parse_listing_total(page) or 0) <= page_no
            ):
                break


def refresh_registry_types(data_dir):
    unchanged_rows = [
        row
        for row in build_registry(data_dir, before=CUTOFF)
        if row["type_code"] not in (711, 714)
    ]
    for row in [*unchanged_rows, *build_registry(data_dir, [711, 714])]:
        yield {
            col: None if row[col] == "" else row[col]
            for col in ("type_code", "page_no", "pos", "imo", *VESSEL_COLUMNS)
        }


def export_listing_files(data_dir):
    text_cols = ("imo", "ship_name", "ship_type", "country")
    numeric_cols = ("year_built", "gt", "dwt", "length_m", "width_m")
    for ship in build_registry(data_dir):
        round_tripped = (
            ship
            | {"layout": "listing"}
            | {col: strip(ship[col]) or None for col in text_cols}
        )
        yield select_columns(
            round_tripped, "type_code", "row_no", "layout", *text_cols, *numeric_cols
        )


def listing_changes(data_dir):
    def build_snapshot(before):
        pages = sorted(
            get_latest_pages(load_pages(data_dir, "listing", before)).values(),
            key=lambda page: page["page_id"],
        )
        return {
            ship["imo"]: ship
            for page in pages
            for ship in parse_listing_rows(page)
            if ship["imo"]
        }

    old = build_snapshot(CUTOFF)
    new = build_snapshot(datetime.max)
    for imo in old | new:
        pairs = {
            col: (old.get(imo, {}).get(col), new.get(imo, {}).get(col))
            for col in ("ship_name", "country", "gt")
        }
        has_changed = any(
            None not in pair and pair[0] != pair[1] for pair in pairs.values()
        )
        if change := (
            "added"
            if imo not in old
            else "removed" if imo not in new else has_changed and "changed"
        ):
            values = {
                f"{prefix}_{col}": value
                for col, pair in pairs.items()
                for prefix, value in zip(("old", "new"), pair)
            }
            yield {"imo": imo, "change": change} | values


def stream_registry_upserts(data_dir):
    listings = [
        page | ship
        for page in load_pages(data_dir, "listing")
        for ship in parse_listing_rows(page)
        if ship["imo"]
    ]
    for imo, rows in group(listings, lambda row: row["imo"]).items():
        times = [row["fetched_at"] for row in rows]
        yield dict(
            imo=imo,
            **get_last_non_null(rows, VESSEL_COLUMNS),
            n_listings=len(rows),
            first_seen=min(times),
            last_seen=max(times),
        )


def extract_ais_params(data_dir, section="ais"):
    for page in load_pages(data_dir, "detail"):
        for pos, (_, form, label, value) in enumerate(
            (pair for pair in parse_detail_pairs(page) if pair[0] == section), 1
        ):
            yield {
                "page_id": page["page_id"],
                "pos": pos,
                "form": form,
                "label": label,
                "value_text": value,
            }


def extract_master_params(data_dir):
    return [
        select_columns(row, "page_id", "pos", "label", "value_text")
        for row in extract_ais_params(data_dir, "master")
    ]


def extract_last_report(data_dir):
    for page in load_pages(data_dir, "detail"):
        if not get_rejection_reason("detail", page["html"]):
            text = parse_report_text(page)
            match = re.fullmatch(
                r"[A-Z][a-z]{2} \d\d?, \d{4} \d\d:\d\d UTC", strip(text) or ""
            )
            try:
                reported_at = match and datetime.strptime(
                    match[0], "%b %d, %Y %H:%M UTC"
                )
            except ValueError:
                reported_at = None
            age_s = reported_at and int(
                (page["fetched_at"] - reported_at).total_seconds()
            )
            yield select_columns(page, "page_id", "url") | {
                "report_text": text,
                "reported_at": reported_at,
                "age_s": age_s,
            }


def detail_page_attributes(data_dir):
    for url, page in get_latest_pages(load_pages(data_dir, "detail")).items():
        for label, value in parse_detail_attributes(page).items():
            yield {
                "url": url,
                "label": label,
                "page_id": page["page_id"],
                "value_text": value,
            }


def detail_attribute_history(data_dir):
    series = defaultdict(list)
    for page in sorted(
        load_pages(data_dir, "detail"), key=lambda page: page["fetched_at"]
    ):
        for label, value in {
            label: value for _, _, label, value in parse_detail_pairs(page)
        }.items():
            if value and label in ("Flag", "Ship type", "Gross Tonnage"):
                series[page["url"], label].append((value, page["fetched_at"]))
    for (url, label), observations in series.items():
        runs = [
            list(run)
            for _, run in itertools.groupby(
                observations, key=lambda observation: observation[0]
            )
        ]
        for version, run in enumerate(runs, 1):
            validity = {
                "valid_from": run[0][1],
                "valid_to": runs[version][0][1] if version < len(runs) else None,
            }
            yield {
                "url": url,
                "label": label,
                "version": version,
                "value_text": run[0][0],
                **validity,
                "n_copies": len(run),
            }


def page_label_census(data_dir):
    valid_pages = [
        page
        for page in load_pages(data_dir, "detail")
        if not get_rejection_reason("detail", page["html"])
    ]
    pairs = [
        (section, label, value, page)
        for page in valid_pages
        for section, _, label, value in parse_detail_pairs(page)
    ]
    for (section, label), label_pairs in group(pairs, lambda pair: pair[:2]).items():
        values = [pair[2] for pair in label_pairs]
        times = {pair[3]["page_id"]: pair[3]["fetched_at"] for pair in label_pairs}
        yield {
            "section": section,
            "label": label,
            "n_pairs": len(values),
            "n_pages": len(times),
            "n_empty": values.count(""),
            "n_values": len(set(values) - {""}),
            "first_seen": min(times.values()),
            "last_seen": max(times.values()),
            "page_share": len(times) / len(valid_pages),
        }


def is_candidate(ship):
    return (ship["length_m"] or 0) > 200 or (ship["gt"] or 0) > 60000


def detail_url(path):
    return SITE + path if path and path.startswith("/vessels") else None


def enriched(data_dir, before=datetime.max):
    pages = get_latest_pages(load_pages(data_dir, "detail", before))
    labels = (
        "Ship type",
        "Flag",
        "Built",
        "Draught",
        "Current draught",
        "NT",
        "DW",
        "last_report_ts",
    )
    for row in sorted(
        read_raw_rows(data_dir, "registry_raw"), key=lambda row: row["row_seq"]
    ):
        ship = row | {"gt": integer(row["gt"], " t"), **size(row["ship_size"])}
        if (
            strip(ship["imo"])
            and is_candidate(ship)
            and "LNG" not in (ship["ship_type"] or "")
        ):
            page = pages.get(url := detail_url(ship["ship_details_url_path"]))
            attrs = parse_detail_attributes(page)
            status = (
                "enriched"
                if attrs
                else "broken" if page else "missing" if url else "no_link"
            )
            overrides = {
                label.lower().replace(" ", "_"): attrs[label]
                for label in labels
                if label in attrs
            }
            yield ship | {
                "url": url,
                "status": status,
                "page_id": page and page["page_id"],
                "attrs": attrs,
            } | overrides


def build_details(data_dir):
    text_cols = (
        "flag",
        "built",
        "draught",
        "current_draught",
        "nt",
        "dw",
        "last_report_ts",
    )
    for ship in enriched(data_dir):
        yield select_columns(
            ship,
            "row_seq",
            "imo",
            "status",
            "ship_type",
            "gt",
            "length_m",
            "width_m",
            *text_cols,
        )


def clean_enriched_details(data_dir):
    text_cols = ("ship_name", "ship_type", "flag")
    size_cols = ("length_m", "width_m")
    float_cols = (
        "current_draught_m",
        "draught_m",
        "dwt",
        "gt",
        "nt",
        "course_deg",
        "speed_kn",
    )
    source_cols = {
        "year_built": "built",
        "current_draught_m": "current_draught",
        "draught_m": "draught",
        "dwt": "dw",
    }
    merged = {}
    for ship in enriched(data_dir):
        if (ship["ship_country_owner"] or "") == (ship.get("flag") or ""):
            if match := re.match(
                r"([0-9]++)\W++([0-9.]++)",
                (ship["attrs"] or {}).get("Course/Speed") or "",
            ):
                ship["course_deg"], ship["speed_kn"] = match.groups()
            raw_values = {
                col: ship.get(source_cols.get(col, col))
                for col in ("year_built", *float_cols, *size_cols)
            }
            non_empty = {
                col: str(value)
                for col, value in raw_values.items()
                if value not in (None, "")
            }
            merged.setdefault(ship["imo"], {}).update(
                non_empty | {col: ship.get(col) or "" for col in text_cols}
            )
    ships = [
        {
            "imo": imo,
            **select_columns(raw_values, *text_cols),
            "year_built": integer(raw_values.get("year_built")),
        }
        | {col: parse_number(raw_values.get(col)) for col in float_cols}
        | {col: integer(raw_values.get(col)) for col in size_cols}
        for imo, raw_values in merged.items()
    ]
    for col in reversed(size_cols):
        values, widths = (
            [ship[field] for ship in ships if ship[field] is not None]
            for field in (col, "width_m")
        )
        outlier_threshold = (
            statistics.mean(values) + 6 * statistics.stdev(widths)
            if values and len(widths) > 1
            else 0
        )
        ships = [
            ship
            for ship in ships
            if ship[col] is not None and ship[col] < outlier_threshold
        ]
    return ships


def build_details_head(data_dir):
    for pos, ship in zip(range(1, 51), enriched(data_dir)):
        yield select_columns(
            ship | {"head_pos": pos},
            "row_seq",
            "head_pos",
            "imo",
            "status",
            *MAIN_ATTRIBUTES,
        )


def resume_build_details(data_dir):
    for first, final in zip(enriched(data_dir, CUTOFF), enriched(data_dir)):
        final |= {
            "first_status": first["status"],
            "redone": first["page_id"] != final["page_id"],
        }
        yield select_columns(
            final,
            "row_seq",
            "imo",
            "first_status",
            "status",
            "page_id",
            "redone",
            *MAIN_ATTRIBUTES,
        )


def detail_fetch_backlog(data_dir):
    for (url, status), ships in group(
        enriched(data_dir), lambda ship: (ship["url"], ship["status"])
    ).items():
        if status in ("missing", "broken"):
            yield {
                "url": url,
                "reason": status,
                "n_rows": len(ships),
                "first_row_seq": ships[0]["row_seq"],
            }


def rebuild_fleet_database(data_dir):
    pages = get_latest_pages(load_pages(data_dir, "detail"))
    for imo, rows in group(build_registry(data_dir), lambda row: row["imo"]).items():
        ship = get_last_non_null(rows, [*VESSEL_COLUMNS, "detail_path"])
        if imo and is_candidate(ship):
            is_lng = "LNG" in (ship["ship_type"] or "")
            attrs = (
                {}
                if is_lng
                else parse_detail_attributes(pages.get(detail_url(ship["detail_path"])))
            )
            yield {
                "imo": imo,
                **select_columns(ship, *VESSEL_COLUMNS),
                "segment": "lng" if is_lng else "non_lng",
                "enriched": bool(attrs),
                "flag": attrs.get("Flag"),
                "nt": parse_number(attrs.get("NT")),
                "draught_m": parse_number(attrs.get("Draught")),
            }


def quarantine_pages(data_dir):
    for kind in ("index", "listing", "detail"):
        latest = get_latest_pages(pages := load_pages(data_dir, kind))
        for page in pages:
            if reason := get_rejection_reason(kind, page["html"]):
                yield dict(
                    kind=kind,
                    **select_columns(page, "page_id", "url"),
                    reason=reason,
                    is_current=latest[page["url"]] is page,
                )


def compact_page_store(data_dir):
    for kind in ("listing", "detail"):
        for *older_copies, page in group(
            load_pages(data_dir, kind), lambda page: page["url"]
        ).values():
            if kind == "detail" or not get_rejection_reason(kind, page["html"]):
                yield {
                    "kind": kind,
                    **select_columns(page, "url", "page_id", "fetched_at"),
                    "html_bytes": (
                        None if page["html"] is None else len(page["html"].encode())
                    ),
                    "n_copies": len(older_copies) + 1,
                    "n_versions": len(
                        {copy["html"] for copy in [*older_copies, page]} - {None}
                    ),
                }


def parse_export_records(data_dir):
    layouts = {
        "details": {"IMO", "Flag", "Gross Tonnage", "Size"},
        "registry": {"IMO", "GT", "Size", "Ship type"},
        "listing": {"imo"},
    }
    for file in read_raw_rows(data_dir, "export_files"):
        text = (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
        header, *records = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        if layout := next(
            (name for name, required in layouts.items() if required <= set(header)),
            None,
        ):
            for row_no, cells in enumerate(records, 1):
                yield file["file_id"], row_no, layout, list(
                    zip(header, cells + [""] * len(header))
                )


def read_vessel_csv(data_dir):
    for file_id, row_no, layout, cells in parse_export_records(data_dir):
        for col_no, (label, cell) in enumerate(cells, 1):
            yield {
                "file_id": file_id,
                "row_no": row_no,
                "col_no": col_no,
                "layout": layout,
                "label": label,
                "cell": cell,
            }


def conform_registry(data_dir):
    for file_id, row_no, layout, cells in parse_export_records(data_dir):
        get_cell = {label: text.strip() or None for label, text in cells}.get
        if layout == "listing":
            numeric_cols = (
                "year-built",
                "gross-tons",
                "dead-weight-tons",
                "length_meters",
                "width_meters",
            )
            values = [
                *map(get_cell, ("imo", "name", "type", "country")),
                *map(integer, map(get_cell, numeric_cols)),
            ]
            ship = dict(zip(("imo", *VESSEL_COLUMNS), values))
        else:
            ship = dict(
                zip(
                    ("imo", *VESSEL_COLUMNS),
                    map(get_cell, ("IMO", "Name", "Ship type", "ship_country_owner")),
                )
            )
            ship |= {"gt": integer(get_cell("GT"), " t"), **size(get_cell("Size"))}
        if layout == "details":
            tonnage_labels = {
                "gt": "Gross Tonnage",
                "dwt": "Deadweight",
                "nt": "Net Tonnage",
            }
            ship |= {
                col: integer(get_cell(label), " t")
                for col, label in tonnage_labels.items()
            }
            ship |= {
                "flag": get_cell("Flag"),
                "year_built": integer(get_cell("Built")),
                "draught_m": parse_number(get_cell("Draught"), " m"),
            }
        yield dict(file_id=file_id, row_no=row_no, layout=layout) | select_columns(
            ship, "imo", *VESSEL_COLUMNS, "flag", "nt", "draught_m"
        )
