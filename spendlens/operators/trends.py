"""Compute member and constituency trends over time.

Records are first aggregated to one row per member and year, so each member's window partition has at most one row
per year. This avoids skew from placeholder names that cover much of the ledger.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from spendlens.distributed.checkpoints import Measured, checkpoint_with_stats
from spendlens.distributed.joins import lookup_join
from spendlens.distributed.ordering import with_row_number
from spendlens.functions.money import percentage, total_of
from spendlens.operators.flags import filter_by_priority, priority_label
from spendlens.operators.peers import PEER_KEYS, with_peer_percentiles
from spendlens.schema import MEMBER_YEAR_KEYS, MONEY_TYPE, MONEY_SUM_TYPE


def year_over_year(records: DataFrame) -> DataFrame:
    """Compare each member's yearly total spend with their previous recorded year, deduplicating by lowest `row_id`."""
    member_window = Window.partitionBy("mp_name").orderBy("financial_year")
    return (
        records.dropna(subset=MEMBER_YEAR_KEYS)
        .groupBy(*MEMBER_YEAR_KEYS)
        .agg(
            expr("min(row_id) as row_id"),
            expr("min_by(total_spend, row_id) as total_spend"),
        )
        .withColumns(
            {
                "previous_year": lag("financial_year").over(member_window),
                "previous_spend": lag("total_spend").over(member_window),
                "spend_so_far": F.sum("total_spend").over(member_window),
            }
        )
        .withColumn(
            "spend_change", expr(f"cast(total_spend - previous_spend as {MONEY_TYPE})")
        )
        .withColumn("change_pct", percentage("spend_change", "previous_spend"))
        .selectExpr(
            "* except (spend_so_far)",
            f"cast(coalesce(spend_so_far, 0) as {MONEY_SUM_TYPE}) as cumulative_spend",
        )
    )


def _build_year_index(records: DataFrame) -> Measured:
    """Return the distinct financial years, each with a sequential `year_no`."""
    return checkpoint_with_stats(
        with_row_number(
            records.select("financial_year").dropna().distinct(),
            [],
            ["financial_year"],
            "year_no",
        )
    )


def _get_member_year_priorities(flagged: DataFrame, year_index: Measured) -> DataFrame:
    """Return each member's highest priority `rank` for every year in which they have a record."""
    max_ranks = (
        flagged.dropna(subset=MEMBER_YEAR_KEYS)
        .groupBy(*MEMBER_YEAR_KEYS)
        .agg(F.max("risk_priority_rank").alias("rank"))
    )
    return lookup_join(max_ranks, year_index, ["financial_year"])


def priority_streaks(flagged: DataFrame, min_years: int = 2) -> DataFrame:
    """Find streaks of consecutive years in which a member has a Medium or High priority record."""
    elevated_years = _get_member_year_priorities(
        filter_by_priority(flagged, "Medium", "High"), _build_year_index(flagged)
    )
    # Gaps and islands: `year_no` minus the row number is constant within a streak.
    streak_id = col("year_no") - row_number().over(
        Window.partitionBy("mp_name").orderBy("year_no")
    )
    return (
        elevated_years.withColumn("run", streak_id)
        .groupBy("mp_name", "run")
        .agg(
            expr("min(financial_year) as first_year"),
            expr("max(financial_year) as last_year"),
            expr("count(*) as year_count"),
            count_if(priority_label("rank") == "High").alias("high_year_count"),
        )
        .filter(col("year_count") >= min_years)
        .drop("run")
    )


def priority_transitions(flagged: DataFrame) -> DataFrame:
    """Count members per priority transition between consecutive years, including transitions to and from Absent."""
    year_index = _build_year_index(flagged)
    member_window = Window.partitionBy("mp_name").orderBy("year_no")

    def get_adjacent_year_rank(offset: int) -> Column:
        is_adjacent = (
            lead("year_no", offset).over(member_window) == col("year_no") + offset
        )
        return when(is_adjacent, lead("rank", offset).over(member_window))

    def build_year_lookup(alias: str, offset: int) -> Measured:
        columns = (f"year_no - {offset} as from_no", f"financial_year as {alias}")
        return year_index.narrowed(lambda years: years.selectExpr(*columns))

    def state_label(rank_column: str) -> Column:
        return coalesce(priority_label(rank_column), lit("Absent"))

    # Each member-year emits a transition to the next year, plus one from Absent if the previous year has no record.
    transitions = (
        _get_member_year_priorities(flagged, year_index)
        .withColumns(
            {"before": get_adjacent_year_rank(-1), "after": get_adjacent_year_rank(1)}
        )
        .selectExpr(
            "stack(2, year_no, rank, after, if(before is null, year_no - 1, null), null, rank)"
        )
        .toDF("from_no", "from_rank", "to_rank")
        .groupBy("from_no", "from_rank", "to_rank")
        .count()
    )
    transitions_with_years = lookup_join(
        lookup_join(transitions, build_year_lookup("from_year", 0), ["from_no"]),
        build_year_lookup("to_year", 1),
        ["from_no"],
    )
    return transitions_with_years.select(
        "from_year",
        "to_year",
        state_label("from_rank").alias("from_state"),
        state_label("to_rank").alias("to_state"),
        col("count").alias("member_count"),
        (
            col("count")
            / F.sum("count").over(Window.partitionBy("from_no", "from_rank"))
        ).alias("member_share"),
    )


def summarize_constituencies(flagged: DataFrame) -> DataFrame:
    """Aggregate spend and flags per constituency, to distinguish location effects from individual member effects."""
    required_columns = (
        "constituency",
        "mp_name",
        *PEER_KEYS,
        "risk_priority",
        "high_travel_spend_flag",
        "total_spend",
    )
    ranked = with_peer_percentiles(
        flagged.select("row_id", "travel_spend", *required_columns),
        metrics=["travel_spend"],
    )
    member_stats = (
        ranked.filter("constituency is not null")
        .groupBy("constituency", "mp_name")
        .agg(
            expr("count(*) as records"),
            expr("count_if(risk_priority = 'High') as high"),
            expr("bool_or(high_travel_spend_flag) as travel_flagged"),
            expr("sum(total_spend) as total_spend"),
            expr("sum(travel_spend_peer_percentile) as percentile_sum"),
            expr("count(travel_spend_peer_percentile) as percentile_count"),
        )
    )
    return member_stats.groupBy("constituency").agg(
        expr("sum(records) as record_count"),
        expr("sum(high) as high_count"),
        expr("count(mp_name) as member_count"),
        expr(
            "count_if(travel_flagged and mp_name is not null) as travel_flagged_members"
        ),
        total_of("total_spend"),
        expr(
            "try_divide(sum(percentile_sum), sum(percentile_count)) as mean_travel_percentile"
        ),
    )
