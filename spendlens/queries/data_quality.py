"""Data quality queries for `spend_ledger`."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.distributed.checkpoints import new_work_dir
from spendlens.operators import exceptions, quality
from spendlens.operators.cleaning import with_record_id
from spendlens.operators.features import (
    with_totals_and_indicators,
    build_ledger_features,
)
from spendlens.queries import inputs
from spendlens.schema import MEMBER_YEAR_KEYS
from spendlens.sources.tables import write_output_table


def _build_quality_report(ledger: DataFrame) -> DataFrame:
    """Run the quality checks on published and derived columns, excluding load metadata."""
    return quality.quality_report(
        with_totals_and_indicators(
            with_record_id(ledger.drop("row_id", "published_at"))
        )
    )


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every check that applies to the ledger's schema, write the report and return the stored table."""
    report = _build_quality_report(inputs.ledger(spark, data_dir))
    return write_output_table(
        report, output_dir or new_work_dir(spark, "quality"), "quality_report"
    )


def returns_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks on the cleaned `raw_returns`, including unmapped columns."""
    return quality.quality_report(
        inputs.cleaned_returns(spark, data_dir).drop("return_id")
    )


def top_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most severe findings in the quality report."""
    return quality.worst_findings(_build_quality_report(inputs.ledger(spark, data_dir)))


def qa_exception_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four data quality exception counts for each review window."""
    ledger = inputs.ledger(spark, data_dir)
    return exceptions.count_exceptions_by_window(
        build_ledger_features(ledger), _build_quality_report(ledger)
    )


def exception_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records counted by `qa_exception_counts`, with the checks that each one fails."""
    failed_records = exceptions.filter_exception_records(
        inputs.load_ledger_features(spark, data_dir)
    )
    return failed_records.select(
        "row_id",
        *MEMBER_YEAR_KEYS,
        "source_file",
        *exceptions.COUNT_COLUMN_BY_CHECK,
        "surplus_duplicate"
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (name, year) keys and report whether their records have matching values."""
    return exceptions.find_duplicate_groups(
        inputs.load_ledger_features(spark, data_dir)
    )


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exception counts and exception rate for each source file."""
    return exceptions.count_exceptions_by_source(
        inputs.load_ledger_features(spark, data_dir)
    )


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in missing values per site and money field, which usually indicate schema drift."""
    return quality.missing_field_alerts(inputs.ledger(spark, data_dir))


def reconcile_published_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published totals and remaining budgets that fail reconciliation."""
    return quality.unreconciled_figures(inputs.ledger(spark, data_dir))
