"""Test scalar expression edge cases and compare the HTML parser with the standard library's."""

import time
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from formline.functions import markup, text, urls, values
from formline.functions.markup import Each, Selector, parse_page
from tests import brute_force

PARSER_CASES = {
    values.position: {
        "3": 3,
        "007": 7,
        "RT": 26,
        "EX": 26,
        "DSQ": None,
        "+3": None,
        "3\n": None,
        "1234567890": None,
    },
    values.retirement_flag: {"DNF": 1, "DNS": 1, "dnf": 0, "DSQ": 0, None: 0},
    values.lap_seconds: {
        "1:23.456": 83.456,
        "59.9": 59.009,
        "1:23.4": 83.004,
        "83": None,
        "1:31:45.000": None,
    },
    values.session_seconds: {
        "99999:99.999": 6000039.999,
        "DEL": 6000039.999,
        None: 6000039.999,
    },
    values.decimal_number: {
        "12.5": 12.5,
        "-3": -3.0,
        "1.": None,
        ".5": None,
        "1e3": None,
        "NaN": None,
    },
    values.without_null_markers: {"N/A": None, "": None, "na": "na", " NA": " NA"},
    text.stripped: {"\xa0 a b \n": "a b", "\x85": "", "\u200ba": "\u200ba"},
    text.plain_spaces: {"\xa0a\xa0b": " a b"},
    text.without_name_code: {
        "Ann LeeLEE": "Ann Lee",
        "AB": "",
        "A\U0001d419\U0001d419\U0001d419": "A",
    },
}


@pytest.mark.parametrize(
    "function", PARSER_CASES, ids=lambda function: function.__name__
)
def test_text_functions(spark, function):
    input_df = spark.createDataFrame(
        [(value,) for value in PARSER_CASES[function]], "value string"
    )
    assert (
        dict(input_df.select("value", function(col("value"))).collect())
        == PARSER_CASES[function]
    )


def test_qualifying_layout_depends_on_season(spark):
    widths = {1949: 8, 1950: 5, 1982: 5, 1983: 6, 2005: 6, 2006: 8}
    seasons_df = spark.createDataFrame([(season,) for season in widths], "season int")
    assert (
        dict(
            seasons_df.select(
                "season", urls.get_quali_layout(col("season"))["width"]
            ).collect()
        )
        == widths
    )


def test_every_byte_decodes_as_windows_1252(spark):
    raw = text.decode_latin1(col("byte"))
    decoded = when(text.has_undefined_byte(raw), "").otherwise(
        text.decode_windows_1252(raw)
    )
    bytes_df = spark.createDataFrame(
        [(bytes([byte]),) for byte in range(256)], "byte binary"
    )
    for byte, char in bytes_df.select("byte", decoded).collect():
        assert char == bytes(byte).decode("cp1252", "ignore")


HTML_FRAGMENTS = [
    *(
        "<div class='a b'>",
        '<DIV CLASS="a&#32;b">',
        "<div class=a>",
        "<div data-x=\"class='a b' >\">",
        "</div>",
    ),
    *(
        "<p>",
        "<P\n>",
        "</p>",
        "</P >",
        "<td>",
        "</td>",
        "<b>",
        "</b>",
        "<br>",
        "<br/>",
        "</br>",
        "<pre>",
    ),
    *("<a href=/x/>", "<a HREF = 'q?a&amp;b'>", "<a href>", "<a>", "</a>"),
    *(
        "<!-- <p> -->",
        "<!DOCTYPE html>",
        "<script>'</p><p>'</script>",
        "<STYLE>p>a{}</style>",
    ),
    *("text", " 1 < 2 ", "&lt;p&gt;", "&nbsp;", "&am", "p;", "&#x1F3C1;", "\n"),
]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join),
    st.sampled_from([1, 3, 512]),
)
def test_parse_page_matches_reference_parser(html, initial_tag_count):
    fields = {
        "texts": Each(Selector("p")),
        "links": Each(Selector("a"), attribute="href"),
        "sizes": Each(Selector("td"), count="p"),
    }
    container = brute_force.first(html, "div", "a b")
    with patch.object(markup, "_FIRST_TAGS", initial_tag_count):
        parsed = parse_page(html, Selector("div", "a b"), fields)
    assert parsed == (
        container
        and {
            "texts": [element.text for element in container.all("p")],
            "links": [element.attributes.get("href") for element in container.all("a")],
            "sizes": [len(element.all("p")) for element in container.all("td")],
        }
    )


@pytest.mark.parametrize(
    "ending", ["", "<td", "<a href='x", "<!-- rest", "<script>rest"]
)
def test_parse_page_closes_open_tags_in_truncated_html(ending):
    parsed = parse_page(
        f"<div><p>one<p>two{ending}", Selector("div"), {"texts": Each(Selector("p"))}
    )
    assert parsed == {"texts": ["onetwo", "two"]}


@pytest.mark.parametrize(
    "html",
    [
        "<div>" + "<li></b>" * 40_000 + "<p>found",
        "<div><p>found</div>" + "<i>&amp;</i>" * 2_000_000,
    ],
    ids=["unclosed and stray tags", "long after the container"],
)
def test_malformed_and_large_pages_parse_quickly(html):
    start_time = time.thread_time()
    assert parse_page(html, Selector("div"), {"texts": Each(Selector("p"))}) == {
        "texts": ["found"]
    }
    assert time.thread_time() - start_time < 1
