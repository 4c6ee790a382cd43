"""Test the page parser against the standard library's HTML parser, using synthetic, malformed markup."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hullmark.sources.markup import DetailPage, ListingPage, HtmlPage
from tests import brute_force
from tests.handmade import detail_html, listing_html, ship_row_html

FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<DIV CLASS='a b'>",
        "</DIV >",
        "<span id=x>",
        "</span>",
        '<td\n class="v2">',
        "</td>",
    ),
    *(
        "<div/>",
        "<span title='a>b' id=\"&amp;\">",
        "<a href=/x/>",
        "</a>",
        "<br>",
        "<img src='x'/>",
        "</table>",
    ),
    *(
        "<!-- <div> -->",
        "<script>'<div>' < 3</script>",
        "<STYLE>td>a{}</STYLE>",
        "<!DOCTYPE html>",
    ),
    *("text", " a < b ", "&nbsp;", "&lt;div&gt;", "&#216;", "\n"),
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_elements_attributes_and_text_match_stdlib_parser(html):
    tags = ("div", "span", "td", "a")
    page = HtmlPage(html)
    actual = [
        (page.attributes(element), page.text(element)) for element in page.all(tags)
    ]
    assert actual == [
        (node.attrs | {"class": node.classes}, node.text)
        for node in brute_force.parse(html).walk(*tags)
    ]


@pytest.mark.parametrize(
    "reader, html",
    [(ListingPage, listing_html([ship_row_html(1)], 9)), (DetailPage, detail_html())],
)
def test_handles_html_truncated_at_any_offset(reader, html):
    reasons = [reader(html[:length]).reason for length in range(len(html) + 1)]
    min_valid_length = reasons.index(None)
    assert html[min_valid_length - 1] == ">" and not any(reasons[min_valid_length:])


@pytest.mark.parametrize(
    "noise", ["<p>x", "<p></b>", "<a b=", "<a b='", "<!--", "<", "<script "]
)
def test_parses_pathological_html_in_linear_time(noise):
    start_time = time.perf_counter()
    assert (
        len(ListingPage(listing_html([ship_row_html(1)], 9) + noise * 100_000).ships())
        == 1
    )
    assert time.perf_counter() - start_time < 5
