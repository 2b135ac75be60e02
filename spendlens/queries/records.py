"""Row-level queries that clean `raw_returns` and derive columns from `spend_ledger`."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.distributed.checkpoints import new_work_dir
from spendlens.operators import cleaning, features
from spendlens.queries import inputs
from spendlens.schema import (
    FILE_FIELDS,
    IDENTITY_FIELDS,
    INDICATOR_FIELDS,
    LINEAGE_FIELDS,
    MONEY_FIELDS,
    RATIO_FIELDS,
    REMAINING_FIELDS,
    TOTAL_FIELDS,
)
from spendlens.sources.csv_tables import load_csv, publish_csv
from spendlens.sources.tables import write_output_table, ensure_min_partitions


def clean_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the raw rows, including unmapped columns, and return the stored table's standard columns."""
    standardized = cleaning.add_missing_text_fields(
        ensure_min_partitions(inputs.load_standardized_returns(spark, data_dir))
    )
    cleaned = cleaning.clean_fields(standardized)
    stored = write_output_table(
        cleaned, output_dir or new_work_dir(spark, "clean"), "cleaned_returns"
    )
    standard_columns = (
        *IDENTITY_FIELDS,
        *MONEY_FIELDS,
        "office_budget_reason",
        *TOTAL_FIELDS,
        *INDICATOR_FIELDS,
        *LINEAGE_FIELDS,
    )
    return stored.select("return_id", "record_id", *standard_columns)


def merge_synonym_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with standard field names, coalescing synonymous columns and leaving values unparsed."""
    standardized = cleaning.add_missing_text_fields(
        inputs.load_standardized_returns(spark, data_dir)
    )
    return standardized.select("return_id", *FILE_FIELDS, *LINEAGE_FIELDS)


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw rows into one row per non-empty money cell, with its parsed amount."""
    return cleaning.unpivot_money_fields(
        ensure_min_partitions(inputs.load_standardized_returns(spark, data_dir)),
        ["return_id"],
    )


def unreadable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the money cells that need manual review."""
    return cleaning.find_suspect_amounts(parse_money(spark, data_dir))


def record_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's member name, constituency, financial year, year source and record key."""
    resolved = cleaning.with_identity(
        cleaning.with_year_source(inputs.load_standardized_returns(spark, data_dir))
    )
    return resolved.select(
        "return_id",
        "mp_name",
        "constituency",
        "financial_year",
        "year_source",
        "record_id",
    )


def doubtful_london_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that are likely assigned to the wrong peer group because of their budget reason."""
    suspect_rows = cleaning.find_suspect_london_status(
        cleaning.add_missing_text_fields(
            inputs.load_standardized_returns(spark, data_dir)
        )
    )
    return suspect_rows.select(
        "return_id", "office_budget_reason", "is_london_group", "doubt"
    )


def record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's total spend, budget, remaining budget and uncapped spend."""
    return features.with_totals(inputs.ledger(spark, data_dir)).select(
        "row_id", *TOTAL_FIELDS
    )


def remaining_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's remaining budgets, filling missing values with budget minus spend."""
    filled = features.with_derived_remaining(
        features.with_all_money_fields(inputs.ledger(spark, data_dir))
    )
    return features.with_totals(filled).select(
        "row_id", *REMAINING_FIELDS, "derived_count", "total_remaining_budget"
    )


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's entitlement indicators and the peer group derived from them."""
    records = features.with_peer_groups(
        features.with_indicators(inputs.ledger(spark, data_dir))
    )
    return records.select(
        "row_id", *INDICATOR_FIELDS, *features.PEER_GROUP_DIMENSIONS, "peer_group"
    )


def utilisation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's budget utilisation percentages and its travel and uncapped shares of total spend."""
    return features.with_ratios(
        features.with_totals(inputs.ledger(spark, data_dir))
    ).select("row_id", *RATIO_FIELDS)


def publish_and_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ledger with its totals as CSV and read it back."""
    ledger = features.with_totals(ensure_min_partitions(inputs.ledger(spark, data_dir)))
    path = publish_csv(
        ledger, output_dir or new_work_dir(spark, "publish"), "spend_ledger"
    )
    return load_csv(spark, path, ledger.schema)
