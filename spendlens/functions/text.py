"""String helpers for trimming, slugifying and normalizing headers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, regexp_replace, replace

WHITE_SPACE = r"\p{IsWhite_Space}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_SEPARATORS = "[^A-Za-z0-9]+"


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def trim_white_space(text: Column | str) -> Column:
    """Strip all Unicode whitespace from both ends; Spark's `trim` only strips plain spaces."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def slugify(text: Column) -> Column:
    """Convert text to a slug: runs of ASCII letters and digits, lowercased and joined by single underscores."""
    return lower(btrim(regexp_replace(text, _SEPARATORS, "_"), lit("_")))


def header_key(header: Column) -> Column:
    """Normalize a header so that comparisons ignore case, padding and punctuation."""
    return slugify(lower(replace(header, lit(BYTE_ORDER_MARK))))


def column_key(name: str) -> str:
    """Normalize a DataFrame column name. This is the plain Python equivalent of `header_key`."""
    return "_".join(
        filter(None, re.split(_SEPARATORS, name.replace(BYTE_ORDER_MARK, "").lower()))
    )
