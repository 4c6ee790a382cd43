"""Extract raw text fields from the vessel site's HTML pages, inside Spark tasks.

Parsing nested and unclosed HTML elements is the only step that Spark's built-in functions cannot handle. Downstream
steps, such as trimming, casting and aggregation, are left to Spark; see ``hullmark.sources.pages``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Captures a tag's contents. Comments, scripts, styles, declarations and truncated tags contain no elements, so they
# are matched but not captured.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (?![sS](?i:cript|tyle)[\s>]) (/?[a-zA-Z][^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+) >
           | !--.*?(?:-->|\Z)
           | (?i:script[\s>].*?(?:</script\s*>|\Z) | style[\s>].*?(?:</style\s*>|\Z))
           | [a-zA-Z!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ROOT_POSITION = -1
_MAX_CACHED_TAGS = 20_000
_MAX_CACHED_TAG_CHARS = 256
_CHUNKS_PER_BATCH = 2500


def _parse_tag(source: str | None) -> tuple[str | None, str | None, dict]:
    """Parse a tag into ``(start tag name, end tag name, attributes)``. ``source`` is None for non-tag markup."""
    if source is None:
        return None, None, {}
    tokens = _ATTRIBUTE_PATTERN.findall(source)
    name = tokens[0][0].lower()
    if source.startswith("/"):
        return None, name, {}
    attributes = {key.lower(): unescape("".join(value)) for key, *value in tokens[1:]}
    attributes["class"] = attributes.get("class", "").split()
    last_unquoted_value = tokens[-1][-1]
    is_self_closing = name in _VOID_TAGS or (
        source.endswith("/") and not last_unquoted_value.endswith("/")
    )
    return name, name if is_self_closing else None, attributes


class _TagCache(dict):
    """Cache of parsed tags keyed by source text, which repeats across rows and pages. Long tags are not cached."""

    def __missing__(self, source: str | None) -> tuple:
        if source and len(source) > _MAX_CACHED_TAG_CHARS:
            return _parse_tag(source)
        if len(self) > _MAX_CACHED_TAGS:
            self.clear()
        self[source] = _parse_tag(source)
        return self[source]


_TAG_CACHE = _TagCache()


def _find_element_ends(
    start_tags: Sequence[str | None], end_tags: Sequence[str | None]
) -> list[int]:
    """Return the end position of each element, indexed by the position of its start tag.

    An end tag closes the nearest open element with the same name, along with any unclosed descendants. Failed
    lookups are cached, so that a page with many unmatched end tags still takes linear time.
    """
    end_positions = [len(start_tags)] * len(start_tags)
    stack, unmatched_names = [_ROOT_POSITION], set()
    for position, name in enumerate(end_tags):
        if start_tags[position]:
            stack.append(position)
            if unmatched_names:
                unmatched_names.discard(start_tags[position])
        if name is None:
            continue
        if start_tags[stack[-1]] != name:
            if name in unmatched_names or all(
                start_tags[element] != name for element in reversed(stack)
            ):
                unmatched_names.add(name)
                continue
            while start_tags[stack[-1]] != name:
                end_positions[stack.pop()] = position
        end_positions[stack.pop()] = position
    return end_positions


class HtmlPage:
    """A flat index of the elements in an HTML page. Implied elements are not inserted.

    No DOM tree is built: an element is identified by the position of its start tag, and its descendants are the
    positions up to its end. A sentinel position after the last tag represents the document root.
    """

    def __init__(self, html: str):
        tokens = _MARKUP_PATTERN.split(html)
        tags, self._texts = tokens[1::2], tokens[2::2]
        self._names, end_tags, self._attributes = zip(
            *map(_TAG_CACHE.__getitem__, [*tags, None])
        )
        self._ends = _find_element_ends(self._names, end_tags)

    def all(
        self, tags: Sequence[str] | None, within: int = _ROOT_POSITION
    ) -> list[int]:
        """Return the descendants of ``within`` that match ``tags`` (any tag if None), in document order."""
        descendants = enumerate(
            self._names[within + 1 : self._ends[within]], within + 1
        )
        return [
            element
            for element, name in descendants
            if name and (tags is None or name in tags)
        ]

    def first(
        self,
        tag: str,
        within: int | None = _ROOT_POSITION,
        key: str = "",
        value: str = "",
    ) -> int | None:
        """Return the first ``tag`` element whose ``key`` attribute equals ``value`` (or includes it, for ``class``)."""
        if within is not None:
            element = within
            for _ in range(self._names[within + 1 : self._ends[within]].count(tag)):
                element = self._names.index(tag, element + 1)
                attr_value = self._attributes[element].get(key, "")
                if value in attr_value if key == "class" else value == attr_value:
                    return element
        return None

    def by_class(self, tag: str, within: int | None) -> dict[str, int]:
        """Map each class name to the first ``tag`` element with that class."""
        elements = () if within is None else reversed(self.all((tag,), within))
        return {
            name: element
            for element in elements
            for name in self._attributes[element]["class"]
        }

    def attributes(self, element: int | None) -> dict:
        return {} if element is None else self._attributes[element]

    def text(self, element: int | None) -> str | None:
        """Return the unescaped text of an element and its descendants."""
        if element is None:
            return None
        text = "".join(parts := self._texts[element : self._ends[element]])
        return "".join(map(unescape, parts)) if "&" in text else text

    def leading_text(self, element: int | None) -> str | None:
        """Return the element's first child if it is a text node, otherwise None."""
        is_empty = element is None or self._ends[element] == element
        return None if is_empty else unescape(self._texts[element]) or None


class IndexPage(HtmlPage):
    """Parser for the search form, whose drop-down lists the vessel types."""

    def __init__(self, html: str):
        super().__init__(html)
        matches = (
            element
            for element in self.all(None)
            if self.attributes(element).get("id") == "advsearch-ship-type"
        )
        self._types = next(matches, None)
        self.reason = "no_type_list" if self._types is None else None

    def options(self) -> list[tuple]:
        return [
            (self.attributes(opt).get("value"), self.text(opt))
            for opt in self.all(["option"], self._types)
        ]


class ListingPage(HtmlPage):
    """Parser for a page of search results."""

    def __init__(self, html: str):
        super().__init__(html)
        self._results = self.first(
            "tbody", self.first("table", key="class", value="results")
        )
        self._controls = self.first("div", key="class", value="pagination-controls")
        self.reason = (
            "no_results"
            if self._results is None
            else "no_pagination" if self._controls is None else None
        )

    def pagination(self) -> str | None:
        return self.text(self.first("span", self._controls))

    def ships(self) -> list[tuple]:
        return [self._ship(row) for row in self.all(["tr"], self._results)]

    def _ship(self, row: int) -> tuple:
        get_td = self.by_class("td", row).get
        get_div = self.by_class("div", get_td("v2")).get
        return (
            self.attributes(self.first("a", get_td("v2"))).get("href"),
            self.attributes(get_div("flag-icon")).get("title"),
            *map(
                self.text,
                (
                    get_div("slna"),
                    get_div("slty"),
                    get_td("v3"),
                    get_td("v4"),
                    get_td("v5"),
                    get_td("v6"),
                ),
            ),
        )


class DetailPage(HtmlPage):
    """Parser for a ship's detail page, which has a live AIS data section and a master data section."""

    def __init__(self, html: str):
        super().__init__(html)
        self._live = self.first("div", key="id", value="ais-data")
        self._master = self.first("section", key="id", value="master-data")
        self.reason = (
            "no_ais_data"
            if self._live is None
            else "no_master_data" if self._master is None else None
        )

    def report_text(self) -> str | None:
        return self.leading_text(self.first("time", key="id", value="last_report_ts"))

    def params(self) -> list[tuple]:
        pairs = [("ais", *self._live_pair(row)) for row in self._param_rows(self._live)]
        pairs += [
            ("master", "any", *self._master_pair(row))
            for row in self._param_rows(self._master)
        ]
        return [
            (section, attr_name, self.text(label), self.text(value))
            for section, attr_name, label, value in pairs
            if label is not None and value is not None
        ]

    def _param_rows(self, section: int) -> list[int]:
        return [
            row
            for row in self.all(["div"], section)
            if self.attributes(row)["class"] == ["row", "param"]
        ]

    def _live_pair(self, row: int) -> tuple:
        for attr_name in ("itemprop", "class"):
            pair = (
                self.first("span", row, attr_name, "name"),
                self.first("span", row, attr_name, "value"),
            )
            if None not in pair:
                break
        return attr_name, *pair

    def _master_pair(self, row: int) -> tuple:
        """Return the first name and value elements, matched by exact class name or a substring of another attribute."""
        label = value = None
        for element in reversed(self.all(["div", "span"], row)):
            for attr_value in self.attributes(element).values():
                if "name" in attr_value:
                    label = element
                if "value" in attr_value:
                    value = element
        return label, value


def _reassemble_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Reassemble ``html`` chunks into pages, yielding each page's terminator row and full HTML in small batches."""
    chunks = []
    for batch in batches:
        for start in range(0, len(batch), _CHUNKS_PER_BATCH):
            terminator_rows, documents = [], []
            for row, chunk in enumerate(
                batch["html"].slice(start, _CHUNKS_PER_BATCH).to_pylist(), start
            ):
                if chunk:
                    chunks.append(chunk)
                else:
                    terminator_rows.append(row)
                    documents.append(None if chunk is None else "".join(chunks))
                    chunks.clear()
            if documents:
                yield batch.take(terminator_rows), documents


def read_pages(
    batches: Iterator[pa.RecordBatch],
    reader: type[HtmlPage],
    parts: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Parse pages, replacing ``html`` with a rejection ``reason`` and the requested ``parts`` (null if rejected).

    Each page arrives as consecutive chunks, terminated by a row with empty or null ``html``, and produces one row.
    """
    for batch, documents in _reassemble_pages(batches):
        parsed = {name: [] for name in ("reason", "rejected_html", *parts)}
        for html in documents:
            page = reader(html) if html and not html.isspace() else None
            reason = page.reason if page else "empty"
            parsed["reason"].append(reason)
            parsed["rejected_html"].append(html if reason else None)
            for part in parts:
                parsed[part].append(None if reason else getattr(page, part)())
        arrays = [
            (
                pa.array(parsed[col.name], col.type)
                if col.name in parsed
                else batch[col.name]
            )
            for col in schema
        ]
        yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
