"""Tests for CSV parsing. All files here, including the malformed ones, are synthetic."""

import time
from collections import defaultdict
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from spendlens.functions.csv_text import (
    NULL_MARKERS,
    suffix_duplicate_headers,
    record_line_numbers,
    make_headers_unique,
)
from spendlens.operators.fetches import (
    parse_file_records,
    get_loaded_files,
    filter_loaded,
    with_load_status,
)
from spendlens.queries.ingestion import union_layouts
from tests.brute_force import made_unique, numbered, read_csv
from tests.helpers import (
    evaluate_expression,
    frame,
    largest_partition_share,
    collect_rows,
)

CSV_FRAGMENTS = [*'aé😀,,""\r\n\t \\', "N/A", "\N{BYTE ORDER MARK}"]


def make_fetches_df(spark, *bodies):
    return frame(spark, "file_id long, body string", enumerate(bodies)).selectExpr(
        "*", "200 as http_status"
    )


def assert_matches_reference_parser(spark, bodies):
    files_df = with_load_status(make_fetches_df(spark, *bodies))
    records_by_file = defaultdict(list)
    for record in sorted(
        collect_rows(parse_file_records(filter_loaded(files_df), ["file_id"])),
        key=lambda row: row["record_no"],
    ):
        records_by_file[record["file_id"]].append(record["cells"])
    for file in collect_rows(files_df):
        status, expected = read_csv(file["body"])
        assert file["status"] == status, file
        if status == "loaded":
            assert file["header_texts"] == expected[0], file
            expected_cells = [
                [None if cell in NULL_MARKERS else cell for cell in record]
                for record in expected[1:]
            ]
            assert records_by_file[file["file_id"]] == expected_cells, file


def test_all_short_files_match_reference_parser(spark):
    bodies = [
        "".join(chars) for size in range(7) for chars in product('a," \n', repeat=size)
    ]
    assert_matches_reference_parser(spark, bodies)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(CSV_FRAGMENTS)).map("".join), min_size=50))
def test_random_files_match_reference_parser(spark, bodies):
    assert_matches_reference_parser(
        spark, [prefix + body for body in bodies for prefix in ("", "a,b,c,d\r\n")]
    )


def test_parses_long_cells_wide_headers_and_many_records_without_truncation(spark):
    bodies = [
        'a\n"' + 'x""\n' * 100_000 + '"',
        "a," * 20_000 + "\nb",
        "a,b\n" * 50_000 + "1,2,3",
        "\n" * 200_000 + "a",
    ]
    assert_matches_reference_parser(spark, bodies)


def test_large_file_is_split_across_partitions_and_keeps_record_numbers(spark):
    body = "".join(f"{i},padding\n" for i in range(100_001))
    records_df = parse_file_records(
        get_loaded_files(make_fetches_df(spark, body, "a\n1")), ["file_id"]
    )
    assert (
        records_df.filter("cells[0] = string(record_no)").count()
        == records_df.count()
        == 100_001
    )
    assert largest_partition_share(records_df) < 0.3


def test_duplicate_headers_get_numeric_suffixes(spark):
    cases = [
        list(headers)
        for size in range(1, 6)
        for headers in product(["A", "A.1", "A.2", "A.1.1", ""], repeat=size)
    ]
    assert evaluate_expression(
        spark, suffix_duplicate_headers("x"), cases, "array<string>"
    ) == list(map(numbered, cases))
    assert evaluate_expression(
        spark, make_headers_unique("x"), cases, "array<string>"
    ) == list(map(made_unique, cases))
    assert made_unique(["A", "A", "A.1"]) == ["A", "A.2", "A.1"]


def test_record_line_numbers_account_for_blank_lines_and_multiline_cells(spark):
    bodies = ['\N{BYTE ORDER MARK}\n a\r\n\r\n"1\r2\n"\r \t\nb\n\rc\n', "a"]
    assert evaluate_expression(spark, record_line_numbers("x"), bodies) == [
        [2, 4, 8, 10],
        [1],
    ]
