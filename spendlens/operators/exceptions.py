"""Record-level data quality exceptions, and their counts by review window, source file and duplicate key.

Inputs are records with features, see `operators.features`.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from spendlens.operators.quality import is_implausible, surplus_by_year
from spendlens.operators.windows import explode_windows
from spendlens.schema import (
    LINEAGE_FIELDS,
    MEMBER_YEAR_KEYS,
    MONEY_FIELDS,
    MONEY_SUM_TYPE,
    SPEND_FIELDS,
    UTILISATION_FIELDS,
)

# Fields required to review a record, and amounts that should not be negative.
CRITICAL_FIELDS = (
    *MEMBER_YEAR_KEYS,
    "total_spend",
    "overall_utilisation_pct",
    *LINEAGE_FIELDS,
)
NON_NEGATIVE_FIELDS = (
    *(field for field in SPEND_FIELDS if field != "startup_spend"),
    "uncapped_spend_total",
    "total_remaining_budget",
)

# Maps each row-level check to the name of its count column.
COUNT_COLUMN_BY_CHECK = {
    "missing_critical": "missing_critical_count",
    "has_negative": "negative_count",
    "out_of_range": "out_of_range_count",
}
_ANY_EXCEPTION_SQL = " or ".join((*COUNT_COLUMN_BY_CHECK, "surplus_duplicate"))


def with_exception_flags(records: DataFrame) -> DataFrame:
    """Add a non-null boolean column for each of the three row-level checks."""
    existing_columns = set(records.columns)
    return records.withColumns(
        {
            "missing_critical": expr(
                " or ".join(
                    f"{name} is null"
                    for name in CRITICAL_FIELDS
                    if name in existing_columns
                )
            ),
            "has_negative": expr(
                f"(least({', '.join(NON_NEGATIVE_FIELDS)}) < 0) is true"
            ),
            "out_of_range": reduce(
                or_, (is_implausible(col(name)) for name in UTILISATION_FIELDS)
            ).eqNullSafe(True),
        }
    )


def exception_count_aggregates() -> list[Column]:
    """Return aggregates that count the records failing each check in `with_exception_flags`."""
    return [
        count_if(check).alias(count_column)
        for check, count_column in COUNT_COLUMN_BY_CHECK.items()
    ]


def with_duplicate_flag(records: DataFrame) -> DataFrame:
    """Add `surplus_duplicate`: whether a record with a lower `row_id` has the same name and year.

    Each group's minimum `row_id` is joined back on `row_id`. That join key is unique, so a common placeholder name
    cannot cause skew.
    """
    first_row_ids = (
        records.groupBy(*MEMBER_YEAR_KEYS)
        .agg(F.min("row_id").alias("first_row_id"))
        .select("first_row_id")
    )
    joined = records.join(
        first_row_ids.hint("merge"), col("row_id") == col("first_row_id"), "left"
    )
    return joined.withColumn("surplus_duplicate", col("first_row_id").isNull()).drop(
        "first_row_id"
    )


def filter_exception_records(records: DataFrame) -> DataFrame:
    """Return the records that fail at least one of the four checks, with a flag column for each check."""
    return with_duplicate_flag(with_exception_flags(records)).filter(_ANY_EXCEPTION_SQL)


def count_exceptions_by_source(records: DataFrame) -> DataFrame:
    """Count records and each type of exception per `source_url`. Duplicates are detected across all sources."""
    return (
        with_duplicate_flag(with_exception_flags(records))
        .groupBy("source_url")
        .agg(
            expr("count(*) as record_count"),
            *exception_count_aggregates(),
            expr("count_if(surplus_duplicate) as duplicate_count"),
            expr(f"count_if({_ANY_EXCEPTION_SQL}) as exception_count"),
        )
        .withColumn("exception_pct", expr("exception_count / record_count * 100"))
    )


def count_exceptions_by_window(records: DataFrame, report: DataFrame) -> DataFrame:
    """Compute the four data quality counts for each review window, given the records' `quality_report`."""
    exception_counts = (
        with_exception_flags(records)
        .groupBy("financial_year")
        .agg(*exception_count_aggregates())
    )
    yearly_counts = exception_counts.unionByName(
        surplus_by_year(records), allowMissingColumns=True
    )
    window_counts = (
        explode_windows(yearly_counts)
        .groupBy("review_window")
        .agg(
            expr("sum(missing_critical_count) as missing_critical_count"),
            expr("sum(negative_count) as negative_count"),
            expr("sum(surplus) + sum(out_of_range_count) as logic_exception_count"),
        )
    )
    review_check_count = report.selectExpr("count_if(status = 'review')").scalar()
    return window_counts.select(
        "review_window",
        review_check_count.alias("review_check_count"),
        *window_counts.columns[1:],
    )


def find_duplicate_groups(records: DataFrame) -> DataFrame:
    """Return each duplicated name and year, with its record count, distinct versions of the amounts and excess spend."""
    versions = records.groupBy(*MEMBER_YEAR_KEYS, *MONEY_FIELDS, "total_spend").agg(
        expr("count(*) as copies"), expr("min(row_id) as row_id")
    )
    spend_sql = "coalesce(total_spend, 0)"
    return (
        versions.groupBy(*MEMBER_YEAR_KEYS)
        .agg(
            expr("min(row_id) as first_row_id"),
            expr("sum(copies) as record_count"),
            expr("count(*) as version_count"),
            expr(
                f"cast(sum({spend_sql} * copies) - min_by({spend_sql}, row_id) as {MONEY_SUM_TYPE}) as surplus_spend"
            ),
        )
        .filter("record_count > 1")
    )
