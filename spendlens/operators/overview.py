"""Dashboard aggregates and top-N lists, each computed for all review windows at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from spendlens.distributed.joins import lookup_join
from spendlens.distributed.ordering import top_n_by_value, with_row_number
from spendlens.functions.money import total_of
from spendlens.operators.windows import ALL, explode_windows, explode_windows_and_groups
from spendlens.schema import CATEGORIES, MONEY_SUM_TYPE, budget_of, spend_of

TOP_RECORD_METRICS = ("travel_spend", "uncapped_spend_total", "overall_utilisation_pct")


def compute_summary_metrics(flagged: DataFrame) -> DataFrame:
    """Compute counts, total spend, mean utilisation (nulls as 0) and the peer group with the most flags per record."""
    group_stats = (
        explode_windows(flagged)
        .groupBy("review_window", "peer_group")
        .agg(
            expr("count(*) as records"),
            expr("count_if(risk_priority = 'High') as high"),
            expr("count_if(risk_priority = 'Medium') as medium"),
            expr("sum(total_spend) as total_spend"),
            expr("sum(coalesce(overall_utilisation_pct, 0)) as utilisation"),
            expr("sum(risk_flag_count) / count(*) as mean_flags"),
        )
    )
    return group_stats.groupBy("review_window").agg(
        expr("sum(records) as record_count"),
        expr("sum(high) as high_count"),
        expr("sum(medium) as medium_count"),
        total_of("total_spend"),
        expr("sum(utilisation) / sum(records) as average_utilisation_pct"),
        expr("min_by(peer_group, struct(-mean_flags, peer_group)) as top_peer_group"),
        expr("max(mean_flags) as top_mean_flag_count"),
    )


def count_by_priority(flagged: DataFrame) -> DataFrame:
    """Count the records with and without an `mp_name` for each priority."""
    return (
        explode_windows(flagged)
        .groupBy("review_window", "risk_priority")
        .agg(
            expr("count(mp_name) as record_count"),
            expr("count_if(mp_name is null) as unnamed_count"),
        )
    )


def compute_spend_histogram(flagged: DataFrame, num_bins: int = 30) -> DataFrame:
    """Count records by priority in equal-width bins between each window's minimum and maximum total spend.

    Binning uses decimal arithmetic, so an amount exactly on a bin edge always falls into the upper bin.
    """
    spends = explode_windows(flagged.filter("total_spend is not null")).select(
        "review_window", "risk_priority", "total_spend"
    )
    spend_ranges = spends.groupBy("review_window").agg(
        expr("min(total_spend) as least"),
        expr("max(total_spend) - min(total_spend) as span"),
    )

    def bin_edge(index_expr: str) -> Column:
        return expr(
            f"double((least * {num_bins} + span * int({index_expr})) * 100) / {num_bins * 100}"
        )

    bin_no = expr(
        f"if(span = 0, 1, least((total_spend - least) * {num_bins} div span + 1, {num_bins})) as bin_no"
    )
    return (
        lookup_join(spends, spend_ranges, ["review_window"])
        .groupBy("review_window", bin_no, "risk_priority", "least", "span")
        .count()
        .select(
            "review_window",
            "bin_no",
            "risk_priority",
            bin_edge("bin_no - 1").alias("bin_low"),
            bin_edge("bin_no").alias("bin_high"),
            col("count").alias("record_count"),
        )
    )


def get_top_records(
    flagged: DataFrame, metrics: Sequence[str] = TOP_RECORD_METRICS, limit: int = 10
) -> DataFrame:
    """Return the top `limit` records for each metric, with nulls last."""
    display_columns = ["row_id", "mp_name", "financial_year", "risk_priority"]
    metric_values = flagged.selectExpr(
        *display_columns, *(f"double({metric}) as {metric}" for metric in metrics)
    )
    candidates = explode_windows(
        metric_values.unpivot(display_columns, list(metrics), "metric", "metric_value")
    )
    top_records = top_n_by_value(
        candidates, ["review_window", "metric"], "metric_value", "row_id", limit
    )
    return top_records.select(
        "review_window", "metric", "place", *display_columns, "metric_value"
    )


def selector_options(records: DataFrame) -> DataFrame:
    """Build the numbered options for the dashboard selectors: all years, and the members in each window."""
    years = records.selectExpr(
        "'year' as option_type",
        f"'{ALL}' as review_window",
        "financial_year as option_value",
    )
    members = explode_windows(records).selectExpr(
        "'member'", "review_window", "mp_name"
    )
    options = years.union(members).filter("option_value is not null").distinct()
    return with_row_number(
        options, ["option_type", "review_window"], ["option_value"], "option_no"
    )


def compute_category_totals(records: DataFrame) -> DataFrame:
    """Aggregate budget, spend and overspend by category, per peer group and across all groups.

    Records are pre-aggregated by year and peer group, so only that small result is exploded for the subtotals.
    """

    def aggregate_category(category: str) -> Column:
        spend = spend_of(category)
        budget = budget_of(category)
        is_overspent = f"{budget} > 0 and {spend} > {budget}"
        return expr(
            f"struct(sum({spend}) as spend, sum({budget}) as budget, count_if({is_overspent}) as overspent, "
            f"sum(if({is_overspent}, {spend} - {budget}, null)) as overspend)"
        ).cast(
            f"struct<spend {MONEY_SUM_TYPE}, budget {MONEY_SUM_TYPE}, overspent bigint, overspend {MONEY_SUM_TYPE}>"
        )

    yearly_totals = records.groupBy("financial_year", "peer_group").agg(
        expr("count(*) as records"),
        *(aggregate_category(category).alias(category) for category in CATEGORIES),
    )
    by_category = yearly_totals.unpivot(
        ["financial_year", "peer_group", "records"],
        list(CATEGORIES),
        "category",
        "sums",
    )
    return (
        explode_windows_and_groups(by_category)
        .groupBy("review_window", "peer_group", "category")
        .agg(
            expr("sum(records) as record_count"),
            expr(f"cast(sum(sums.spend) as {MONEY_SUM_TYPE}) as spend_sum"),
            expr(f"cast(sum(sums.budget) as {MONEY_SUM_TYPE}) as budget_sum"),
            expr("sum(sums.overspent) as overspent_count"),
            expr(
                f"cast(coalesce(sum(sums.overspend), 0) as {MONEY_SUM_TYPE}) as overspend_sum"
            ),
        )
    )
