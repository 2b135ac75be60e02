"""Compute the six explainable risk flags and the review priority and explanation derived from them.

Flags mark records for manual review; they are not audit findings.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, elt, expr, lit, when

from spendlens.functions.evaluation import with_column_evaluated_once
from spendlens.functions.money import format_fixed_point
from spendlens.operators.peers import (
    PERCENTILE_COLUMN_BY_METRIC,
    ZSCORE_COLUMN_BY_METRIC,
)
from spendlens.settings import DEFAULT_THRESHOLDS, SCORE_TOLERANCE, Thresholds

# Explanation template for each flag, in output order, followed by the fallback for records without flags.
EXPLANATION_TEMPLATES = {
    "high_overall_utilisation_flag": "Overall utilisation of {}% is above the audit threshold.",
    "low_staffing_utilisation_flag": "Staffing utilisation of {}% is materially below the peer benchmark threshold.",
    "high_travel_spend_flag": "Travel spend is in the highest peer-group range and may be worthy of further review.",
    "high_uncapped_spend_flag": "Uncapped spend is elevated relative to the peer group.",
    "accommodation_outlier_flag": "Accommodation spend is a notable variance within the peer group.",
    "high_total_spend_flag": "Overall spend is at the upper end of the peer-group distribution.",
}
NO_FLAG_EXPLANATION = "No notable variance flags were triggered for this record."
_EXPLANATION_METRIC_BY_FLAG = {
    "high_overall_utilisation_flag": "overall_utilisation_pct",
    "low_staffing_utilisation_flag": "staffing_utilisation_pct",
}

FLAGS = tuple(EXPLANATION_TEMPLATES)
# Columns required by `with_explanations`. These are far cheaper to shuffle than the explanation text.
EXPLANATION_INPUTS = (*FLAGS, *_EXPLANATION_METRIC_BY_FLAG.values(), "risk_flag_count")
# In ascending order; `risk_priority_rank` is the 1-based index into this tuple.
PRIORITIES = ("Low", "Medium", "High")

TopRangePredicate = Callable[[str], Column]


def build_flag_conditions(
    thresholds: Thresholds, in_top_range: TopRangePredicate | None = None
) -> dict[str, Column]:
    """Return the boolean condition for each flag.

    By default, `in_top_range` compares a metric's percentile column with its percentile threshold.
    """

    def is_in_top_range(metric: str) -> Column:
        if in_top_range:
            return in_top_range(metric)
        return (
            col(PERCENTILE_COLUMN_BY_METRIC[metric])
            >= thresholds.percentile_levels()[metric]
        )

    def is_outlier(metric: str) -> Column:
        return (
            col(ZSCORE_COLUMN_BY_METRIC[metric])
            >= thresholds.z_score_cutoff - SCORE_TOLERANCE
        )

    # Spark orders NaN above all numbers. Negate both sides so that a NaN upper limit does not match every row.
    is_low_staffing = (
        -col("staffing_utilisation_pct") >= -thresholds.low_staffing_utilisation_pct
    )
    is_material_spend = col("total_spend") >= thresholds.material_spend_threshold_gbp
    return {
        "high_overall_utilisation_flag": col("overall_utilisation_pct")
        >= thresholds.high_utilisation_pct,
        "low_staffing_utilisation_flag": is_low_staffing & (col("staffing_budget") > 0),
        "high_travel_spend_flag": is_in_top_range("travel_spend")
        | is_outlier("travel_spend"),
        "high_uncapped_spend_flag": is_in_top_range("uncapped_spend_total")
        | is_outlier("uncapped_spend_total"),
        "accommodation_outlier_flag": col("has_accommodation_budget")
        & is_outlier("accommodation_spend"),
        "high_total_spend_flag": is_in_top_range("total_spend") & is_material_spend,
    }


def priority_label(rank: Column | str) -> Column:
    """Map a `risk_priority_rank` to its priority label."""
    return elt(rank, *map(lit, PRIORITIES))


def with_flags(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    in_top_range: TopRangePredicate | None = None,
) -> DataFrame:
    """Add the six flags, the flag count and the review priority. Null conditions are treated as false."""
    flags = {
        flag: condition.eqNullSafe(True)
        for flag, condition in build_flag_conditions(thresholds, in_top_range).items()
    }
    is_high = col("risk_flag_count") >= thresholds.high_risk_flag_count
    is_medium = col("risk_flag_count") >= thresholds.medium_risk_flag_count

    def choose_by_priority(low: object, medium: object, high: object) -> Column:
        return when(is_high, high).when(is_medium, medium).otherwise(low)

    return (
        records.withColumns(flags)
        .withColumn(
            "risk_flag_count", expr(" + ".join(f"bigint({flag})" for flag in FLAGS))
        )
        .withColumn("risk_priority", choose_by_priority(*PRIORITIES))
        .withColumn("risk_priority_rank", choose_by_priority(1, 2, 3).cast("long"))
    )


def filter_by_priority(flagged: DataFrame, *priorities: str) -> DataFrame:
    """Return the records that have one of the given priorities."""
    return with_column_evaluated_once(flagged, "risk_priority").filter(
        col("risk_priority").isin(*priorities)
    )


def with_explanations(flagged: DataFrame) -> DataFrame:
    """Add `risk_explanations`, containing one sentence per raised flag."""

    def format_explanation(flag: str) -> Column:
        if flag not in _EXPLANATION_METRIC_BY_FLAG:
            return lit(EXPLANATION_TEMPLATES[flag])
        prefix, suffix = EXPLANATION_TEMPLATES[flag].split("{}")
        return concat(
            lit(prefix),
            format_fixed_point(_EXPLANATION_METRIC_BY_FLAG[flag], 1),
            lit(suffix),
        )

    flag_explanations = concat_ws(
        " ", *(when(col(flag), format_explanation(flag)) for flag in FLAGS)
    )
    explanations = when(col("risk_flag_count") > 0, flag_explanations).otherwise(
        NO_FLAG_EXPLANATION
    )
    return flagged.withColumn("risk_explanations", explanations)
