import pyarrow as pa
import pytest

from spendlens.operators.cleaning import (
    clean_fields,
    find_suspect_london_status,
    standardize_fields,
    with_year_source,
)
from spendlens.operators.features import NON_NEGATED_LONDON_PATTERN
from spendlens.queries.records import clean_returns
from spendlens.sources.tables import read_output_table, table_path
from tests.helpers import collect_column, frame, collect_rows

# Synthetic row with raw headers as they appear in published files.
RAW_ROW = {
    "\N{BYTE ORDER MARK}\N{BYTE ORDER MARK}MP's name": "\tAda Quill ",
    "Constituency": "Northmoor",
    "Office maximum budget available": "£2,000.00",
    "Subtotal of office running costs": "£450.50",
    "source_url": "https://one.example/d?type=totalSpend&year=23_24",
    "source_file": "downloads/one.csv",
}


def make_raw_df(spark, *rows):
    return frame(spark, pa.schema((name, pa.string()) for name in rows[0]), rows)


def test_standardizes_and_cleans_raw_row(spark):
    assert collect_rows(
        clean_fields(standardize_fields(make_raw_df(spark, RAW_ROW)))
    ) == [
        {
            "mp_name": "Ada Quill",
            "constituency": "Northmoor",
            "office_budget": 2000,
            "office_spend": 450.5,
            "remaining_office_budget": None,
            "source_url": RAW_ROW["source_url"],
            "source_file": RAW_ROW["source_file"],
            "financial_year": "23_24",
            "record_id": "23_24::Ada Quill",
            "total_spend": 450.5,
            "total_budget": 2000,
            "total_remaining_budget": None,
            "uncapped_spend_total": None,
            "has_accommodation_budget": False,
            "has_startup_budget": False,
            "is_london_group": False,
        }
    ]


def test_derives_remaining_budgets_when_enabled(spark):
    (record,) = collect_rows(
        clean_fields(
            standardize_fields(make_raw_df(spark, RAW_ROW)), derive_remaining=True
        )
    )
    assert (
        record["remaining_office_budget"] == record["total_remaining_budget"] == 1549.5
    )


def test_numeric_columns_pass_through_and_non_finite_values_become_null(spark):
    raw_df = frame(
        spark,
        "row_id int, office_spend double",
        [(1, 0.5), (2, -1e3), (3, float("nan")), (4, float("inf"))],
    )
    assert collect_column(clean_fields(standardize_fields(raw_df)), "total_spend") == [
        0.5,
        -1000,
        None,
        None,
    ]


def test_coalesces_aliased_columns_before_parsing(spark):
    raw_df = make_raw_df(
        spark, {"Office spend": "N/A", "Subtotal of office running costs": "£5"}
    )
    assert (
        collect_rows(clean_fields(standardize_fields(raw_df)))[0]["office_spend"]
        is None
    )


def test_financial_year_falls_back_from_column_to_url_to_path(spark):
    rows = [
        (1, "", "?year=20_21", None),
        (2, None, "?year=20_21", "21_22"),
        (3, None, "?year=2_3", "run_01_02/21_22"),
    ]
    raw_df = frame(
        spark,
        "row_id int, financial_year string, source_url string, source_file string",
        rows,
    )
    cleaned_df = clean_fields(with_year_source(raw_df))
    assert collect_column(cleaned_df, "financial_year") == ["", "20_21", "01_02"]
    assert collect_column(cleaned_df, "year_source") == ["column", "url", "file"]


def test_london_pattern_and_reason_columns_are_configurable(spark):
    rows = [(1, "Non-London", None), (2, None, "LONDON")]
    raw_df = frame(
        spark,
        "row_id int, `Reason for budget set` string, `Reason for budget set.1` string",
        rows,
    )
    assert collect_column(
        clean_fields(standardize_fields(raw_df)), "is_london_group"
    ) == [True, False]
    aliases = {
        "reason_for_budget_set": "office_budget_reason",
        "reason_for_budget_set_1": "staffing_budget_reason",
    }
    fields_df = standardize_fields(raw_df, aliases)
    assert collect_column(clean_fields(fields_df), "is_london_group") == [True, False]
    strict_df = clean_fields(
        fields_df,
        london_pattern=NON_NEGATED_LONDON_PATTERN,
        reasons=list(aliases.values()),
    )
    assert collect_column(strict_df, "is_london_group") == [False, True]


def test_flags_negated_and_partial_word_london_matches_as_suspect(spark):
    negated = [
        "Non-London",
        "Non–London",
        "Outside Greater London",
        "Not a London seat",
        "x" * 50_000 + " not London",
    ]
    valid = [
        "London",
        "Greater LONDON area",
        "Not a new member; London seat",
        "London, not rural",
        "Rural",
        None,
    ]
    rows = [(reason, None) for reason in (*negated, *valid, "Londonderry")] + [
        ("Standard", "London weighting")
    ]
    fields_df = frame(
        spark, "office_budget_reason string, staffing_budget_reason string", rows
    )
    issues = {
        row["office_budget_reason"]: row["doubt"]
        for row in collect_rows(find_suspect_london_status(fields_df))
    }
    other_issues = {
        "Londonderry": "only_within_a_word",
        "Standard": "only_in_later_reason",
    }
    assert issues == dict.fromkeys(negated, "only_denied") | other_issues


def test_output_table_preserves_unknown_columns_and_tolerates_missing_ones(
    spark, tmp_path
):
    raw_df = frame(
        spark, "return_id long, notes string, staffing_spend string", [(1, " a ", "7")]
    )
    raw_df.write.parquet(table_path(tmp_path, "raw_returns"))
    (record,) = collect_rows(clean_returns(spark, str(tmp_path), str(tmp_path / "out")))
    assert (record["total_spend"], record["record_id"], record["office_budget"]) == (
        7,
        "unknown::unknown",
        None,
    )
    assert (
        collect_rows(read_output_table(spark, tmp_path / "out", "cleaned_returns"))[0][
            "notes"
        ]
        == " a "
    )
