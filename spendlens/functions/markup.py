"""Extraction of anchor hrefs from HTML."""

from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    unhex,
    when,
)

from spendlens.functions.constants import collection_literal
from spendlens.functions.text import null_if_empty

_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE})*+"

# Match all markup so that anchor-like text inside comments, scripts and other tags is skipped.
# Group 1 captures only an anchor's href. As in a browser, unclosed markup extends to the end of the page.
_MARKUP = "(?is)<(?:{})".format(
    "|".join(
        (
            rf"a[\s/]++(?:(?!href[\s/=>]){_ATTRIBUTE}[\s/]*+)*+href\s*+=\s*+({_ATTRIBUTE_VALUE}){_REST_OF_TAG}>",
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            rf"(script|style)(?=[\s/>]){_REST_OF_TAG}>.*?(?:</\2(?=[\s/>])|\z)",
            rf"/?[a-z]{_REST_OF_TAG}(?:>|.*+)",
            r"[!?][^>]*+",
        )
    )
)

# Inside an attribute, a name with no semicolon is not an entity if followed by '=', as in '&copy=2'.
_ENTITY = r"\A&(#[0-9]++;?+|#[xX][0-9A-Fa-f]++;?+|[A-Za-z0-9]++(?:;|(?!=)))"


def extract_hrefs(html: Column | str) -> Column:
    """Extract a page's distinct anchor hrefs, then unquote and trim them. Entities are not decoded."""
    hrefs = array_distinct(array_remove(regexp_extract_all(html, lit(_MARKUP), 1), ""))
    return transform(
        hrefs,
        lambda href: btrim(
            regexp_replace(href, r"""(?s)\A(["'])(.*)\1\z""", "$2"), lit(" \t\n\f\r")
        ),
    )


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = null_if_empty(regexp_extract(entity, r"\A#0*([0-9]{1,7});?\z", 1))
    hexadecimal = null_if_empty(
        regexp_extract(entity, r"\A#[xX]0*([0-9A-Fa-f]{1,6});?\z", 1)
    )
    code_point = coalesce(decimal, conv(hexadecimal, 16, 10)).cast("int")
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    # HTML interprets numeric references in the C1 control range as Windows-1252.
    cp1252_chars = collection_literal(
        [unescape(f"&#{number};") for number in range(0x80, 0xA0)], "array<string>"
    )
    return coalesce(
        get(cp1252_chars, code_point - 0x80),
        when(is_valid, character),
        lit("\N{REPLACEMENT CHARACTER}"),
    )


def named_entity_map(spark: SparkSession) -> Column:
    """Return a map of HTML's ~2,000 named entities. A scalar subquery, unlike a literal, keeps query plans readable."""
    table = pa.table({"entities": pa.array([html5], pa.map_(pa.string(), pa.string()))})
    return spark.createDataFrame(table).scalar()


def decode_entities(value: Column | str, entity_map: Column) -> Column:
    """Decode the entities in an attribute value using a `named_entity_map` column. Bare ampersands are preserved."""

    def decode_segment(segment: Column) -> Column:
        entity = regexp_extract(segment, _ENTITY, 1)
        character = when(entity.startswith("#"), _decode_numeric_entity(entity)).when(
            entity != "", entity_map[entity]
        )
        return coalesce(
            concat(character, regexp_replace(segment, _ENTITY, "")), segment
        )

    return array_join(transform(split(value, "(?=&)"), decode_segment), "")
