"""Parsing of CSV content stored in a string column, one file per row. Arguments are column names.

Spark's CSV reader applies one schema to all files by position and cannot reject an entire file. Publishers' files
each have their own header, so they are parsed here instead. The regexes never backtrack into a matched field,
which keeps parsing linear in the file length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spendlens.functions.evaluation import let
from spendlens.functions.text import BYTE_ORDER_MARK

# Field values that are parsed as null.
NULL_MARKERS = ("", "N/A", "n/a", "NA", "#N/A", "NULL", "null", "NaN", "nan", "None")

# A quoted field is a sequence of quoted strings; the doubled quote between adjacent strings is an escaped quote.
_QUOTED_STRING = r'(?:"(?>[^"]*)")'
_FIELD = rf'{_QUOTED_STRING}*+(?!")(?>[^,\r\n]*)'
_LEADING_BOMS = rf"(?:\A{BYTE_ORDER_MARK}++)?+"
_BLANK_LINES = r"(?:[ \t]*+(?:[\r\n]|\z))*+"
_NEXT_RECORD = rf"\G{_LEADING_BOMS}{_BLANK_LINES}(?!\z)({_FIELD}(?:,{_FIELD})*+)"
# Matches an entire file. The placeholder is the maximum number of delimiters per record, or empty for no limit.
_WHOLE_FILE = rf"\A{_LEADING_BOMS}(?:{_FIELD}(?:,{_FIELD}){{0,%s}}+(?:[\r\n]++|\z))*+\z"


def is_blank(body: str) -> Column:
    """Check whether a file contains only byte-order marks and blank lines."""
    return expr(rf"{body} rlike r'\A{_LEADING_BOMS}{_BLANK_LINES}\z'")


def has_balanced_quotes(body: str) -> Column:
    """Check whether every quoted field is closed before the end of the file."""
    return expr(f"{body} rlike r'{_WHOLE_FILE % ''}'")


def is_well_formed(body: str, headers: str) -> Column:
    """Check whether a file has balanced quotes and no record with more fields than the `headers` array."""
    return expr(f"{body} rlike format_string(r'{_WHOLE_FILE}', size({headers}) - 1)")


def _split_fields_sql(record: str) -> str:
    return rf"""
        transform(regexp_extract_all(concat(',', {record}), r',({_FIELD})'), field -> case
            when not startswith(field, '"') then field
            when locate('"', field, 2) = length(field) then substr(field, 2, length(field) - 2)
            else concat(
                replace(regexp_extract(field, r'\A"((?:[^"]++|"")*+)'), '""', '"'),
                regexp_replace(field, r'\A{_QUOTED_STRING}++', '')
            )
        end)"""


def header_texts(body: str) -> Column:
    """Parse a file's first record into an array of fields."""
    return expr(_split_fields_sql(f"regexp_extract({body}, r'{_NEXT_RECORD}')"))


def split_records(body: str) -> Column:
    """Split a file into raw record strings, including the header and skipping blank lines."""
    return expr(f"regexp_extract_all({body}, r'{_NEXT_RECORD}')")


def record_line_numbers(body: str) -> Column:
    """Return the 1-based start line of each record from `split_records`. LF, CRLF and a lone CR each end a line."""

    def count_newlines_sql(text: str) -> str:
        return rf"regexp_count({text}, r'\r\n?|\n')"

    # Emit false for each line break and true for each record, in file order.
    newlines_before = f"{count_newlines_sql('passed')} - {count_newlines_sql('record')}"
    newlines_within = count_newlines_sql("record")
    record_flags = f"""flatten(zip_with(
        regexp_extract_all({body}, r'{_NEXT_RECORD}', 0),
        regexp_extract_all({body}, r'{_NEXT_RECORD}'),
        (passed, record) -> concat(array_repeat(false, {newlines_before}), array(true), array_repeat(false, {newlines_within}))))"""
    record_indices = f"array_compact(transform({record_flags}, (is_record, place) -> if(is_record, place, null)))"
    return expr(
        f"transform({record_indices}, (place, records_before) -> place - records_before + 1L)"
    )


def parse_record(record: str) -> Column:
    """Parse a record into an array of fields, converting `NULL_MARKERS` to null."""
    return expr(
        f"transform({_split_fields_sql(record)}, cell -> if(cell in {NULL_MARKERS}, null, cell))"
    )


def label_positions_sql(labels: str) -> str:
    """Return SQL listing each distinct `label` of a string array, in code-point order, with its indices (`places`).

    Uses a single sort to avoid quadratic time on headers with thousands of fields.
    """
    sorted_labels = f"sort_array(transform({labels}, (text, at) -> struct(text as label, at as place)))"
    run_starts = "array_compact(transform(ordered, (one, at) -> if(one.label = get(ordered, at - 1).label, null, at)))"
    run_indices = "sequence(first, coalesce(get(firsts, run + 1), size(ordered)) - 1)"
    group = f"struct(ordered[first].label as label, transform({run_indices}, at -> ordered[at].place) as places)"
    return let(
        "ordered",
        sorted_labels,
        let("firsts", run_starts, f"transform(firsts, (first, run) -> {group})"),
    )


def _rename_headers(headers: str, groups: str, new_names: str) -> Column:
    """Assign `new_names` to the headers at each group's `same.places` indices, ignoring out-of-range indices."""
    indexed_names = f"flatten(transform({groups}, same -> zip_with(same.places, {new_names}, (at, name) -> struct(at, name))))"
    ordered_names = (
        f"sort_array(filter({indexed_names}, one -> one.at < size({headers}))).name"
    )
    return expr(
        f"if(size(array_distinct({headers})) = size({headers}), {headers}, {ordered_names})"
    )


_SUFFIXED_NAMES_SQL = "transform(sequence(1, size(same.places)), number -> concat(same.label, '.', number))"


def suffix_duplicate_headers(headers: str) -> Column:
    """Append '.1', '.2' and so on to the second, third and later occurrence of a header."""
    return _rename_headers(
        headers,
        label_positions_sql(headers),
        f"array_prepend({_SUFFIXED_NAMES_SQL}, same.label)",
    )


def make_headers_unique(headers: str) -> Column:
    """Like `suffix_duplicate_headers`, but skip names already in use: A, A, A.1 become A, A.2, A.1."""
    # A header with a numeric suffix is also added to its base name's group, at an out-of-range index.
    base_names = (
        rf"transform({headers}, header -> regexp_replace(header, r'\.[0-9]++\z', ''))"
    )
    used_names = f"transform(same.places, at -> {headers}[at % size({headers})])"
    available_names = (
        f"array_prepend(array_except({_SUFFIXED_NAMES_SQL}, {used_names}), same.label)"
    )
    return _rename_headers(
        headers,
        label_positions_sql(f"concat({headers}, {base_names})"),
        available_names,
    )
