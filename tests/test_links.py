"""Tests for link extraction and URL handling. All pages, including the malformed ones, are synthetic."""

import pytest
from pyspark.sql.functions import col

from spendlens.functions.markup import extract_hrefs, decode_entities, named_entity_map
from spendlens.functions.urls import (
    extract_query_parameter,
    resolve_url,
    extract_authority,
    split_url,
)
from spendlens.operators.links import build_link_manifest
from spendlens.queries.ingestion import source_links, source_manifest
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_column,
    evaluate_expression,
    frame,
    read_table_rows,
)

# Examples from RFC 3986, section 5.4.
RESOLVED_URLS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../../g": "http://a/g",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x",
}


@pytest.mark.parametrize(
    "base, resolved",
    [
        ("http://a/b/c/d;p?q", RESOLVED_URLS),
        (
            "https://a",
            {
                "x//y?": "https://a/x//y?",
                "HTTP://B/x/../%7e?Q": "HTTP://B/%7e?Q",
                "?q": "https://a?q",
            },
        ),
    ],
)
def test_resolves_urls_without_extra_normalization(spark, base, resolved):
    links_df = frame(
        spark,
        "row_id int, base string, link string",
        [(n, base, link) for n, link in enumerate(resolved)],
    )
    parsed_df = links_df.withColumns(
        {"base": split_url("base"), "link": split_url("link")}
    )
    assert collect_column(
        parsed_df.withColumn("url", resolve_url("base", "link")), "url"
    ) == list(resolved.values())


def test_extracts_hrefs_only_from_anchor_tags(spark):
    cases = {
        """<a href="1"><A HREF='2' download><a\nhref = 3 rel=x><a href=4/>""": [
            "1",
            "2",
            "3",
            "4/",
        ],
        """<a title="a > href='no'" data-href="no" hreflang=no href=" 1>2 " href="no">""": [
            "1>2"
        ],
        """<link href=no><abbr href=no><a name=top>href=no</a><p title='<a href=no>'>""": [],
        """<!-- <a href=no> --><!--><a href=1><!-- <a href=no>""": ["1"],
        """<script>"</style><a href=no>"</SCRIPT ><a href=1><style media=x><a href=no></style>""": [
            "1"
        ],
        """a < b <p it's><a download href="it's"><a href="never closed>""": ["it's"],
        "": [],
        None: None,
    }
    assert evaluate_expression(spark, extract_hrefs("x"), cases) == list(cases.values())


def test_large_or_malformed_html_does_not_overflow_or_hang(spark):
    pages = [
        "<a " + "x=1 " * 100_000 + "href=1>",
        "<a <" * 100_000,
        "<!--" + "-" * 500_000,
        "<script>" * 100_000,
    ]
    assert evaluate_expression(spark, extract_hrefs("x"), pages) == [["1"], [], [], []]


def test_decodes_entities_once_and_preserves_bare_ampersands(spark):
    cases = {
        "a&amp;b&#38;c&#x26;d&AMP;e&amp": "a&b&c&d&e&",
        "&quest;type&equals;total&#83pend&#x1F600;": "?type=totalSpend\N{GRINNING FACE}",
        "&amp;amp;&#128;&#163;": "&amp;€£",
        "&lang=en&copy=1&notes&nosuch;&&#;": "&lang=en&copy=1&notes&nosuch;&&#;",
        "&#0;&#xD800;&#99999999999;": "\N{REPLACEMENT CHARACTER}" * 3,
    }
    encoded_df = frame(spark, "row_id int, x string", enumerate(cases)).withColumn(
        "named", named_entity_map(spark)
    )
    assert collect_column(
        encoded_df.withColumn("x", decode_entities("x", col("named"))), "x"
    ) == list(cases.values())


def test_extracts_first_non_empty_query_parameter_value(spark):
    cases = {
        "/d?year=&year&year=19%2F20&year=x": "19/20",
        "/d?year=a+b%zz%=c": "a b%zz%=c",
        "/d?year=%C3%A9%ff": "é\N{REPLACEMENT CHARACTER}",
        "/d?Year=1&myyear=2#&year=3": None,
        "/d#?year=1": None,
    }
    assert evaluate_expression(
        spark, extract_query_parameter("x", "year"), cases
    ) == list(cases.values())


def test_url_authority_ends_at_next_slash(spark):
    assert evaluate_expression(
        spark, extract_authority("x"), ["a://B:1/c", "a://b?x", "a:///b://c", "b/c"]
    ) == ["B:1", "b?x", "", None]


def test_file_names_fall_back_to_link_number(spark):
    links_df = frame(
        spark,
        "source_url string",
        [("c?type=Total+Spend!&year=19%2F20",), ("b?x=1",), ("a?year=*",)],
    )
    expected = [
        "annual_total_spend_19_20.csv",
        "annual_totalspend_file_02.csv",
        "annual_totalspend_unknown.csv",
    ]
    assert (
        collect_column(build_link_manifest(links_df), "source_file", order="link_no")
        == expected
    )


def test_links_and_manifest_match_stdlib_reference(spark, data_dir):
    pages = read_table_rows(data_dir, "index_pages")
    expected = [
        {"source_url": url, "page_count": count}
        for url, count in brute_force.count_pages_per_link(pages).items()
    ]
    assert_same_rows(source_links(spark, data_dir), expected)
    assert_same_rows(
        source_manifest(spark, data_dir), brute_force.build_manifest(pages)
    )
