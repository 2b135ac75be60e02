"""Exact ranks and quantiles for very large groups, computed from histograms instead of a full sort.

Values are assigned to ordered buckets (the `band` column). The first pass counts rows per bucket, which gives each
bucket's rank offset. The second pass counts rows per distinct value, in the relevant buckets only. Both passes
aggregate before the shuffle and collapse equal values into one row, so neither a large group nor a very frequent
value causes skew.

Inputs have the grouping `keys` and a non-null `value`. A *rank range* is a row describing one bucket or distinct
value: its row `count`, the number of rows `below` it in the group, and the group's `total` row count.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, when

from spendlens.distributed.joins import lookup_join

GROUP_STATISTICS = ("total", "mean", "stddev", "least", "greatest")


def amount_bucket(amount_col: str) -> Column:
    """Bucket monetary amounts by their signed square root.

    The number of buckets and the distinct amounts per bucket both grow with the square root of the largest amount,
    regardless of row count. Amounts up to a million pounds give 1,000 buckets of at most 200,000 distinct values.
    """
    return expr(f"floor(signum({amount_col}) * sqrt(abs(double({amount_col}))))")


def _ordered_bucket_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("band")


def _full_bucket_window(keys: Sequence[str]) -> WindowSpec:
    return _ordered_bucket_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def compute_bucket_rank_ranges(
    bucket_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each bucket's rank range from its `count`."""
    count_sum = F.sum("count")
    return bucket_counts.withColumns(
        {
            "below": count_sum.over(_ordered_bucket_window(keys)) - col("count"),
            "total": count_sum.over(_full_bucket_window(keys)),
        }
    )


def _compute_value_rank_ranges(
    value_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each value's rank range from its `count` and its bucket's `below` offset."""
    running_window = (
        Window.partitionBy("band", *keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return value_counts.withColumn(
        "below", F.sum("count").over(running_window) + expr("below - count")
    ).drop("band")


def _compute_bucket_stats(bucketed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return bucket rank ranges with `GROUP_STATISTICS`, pooled from per-bucket aggregates to avoid another scan."""
    bucket_stats = bucketed_df.groupBy(*keys, "band").agg(
        expr("count(*) as count"),
        expr("avg(double(value)) as band_mean"),
        expr("var_pop(double(value)) as band_variance"),
        expr("min(value) as least"),
        expr("max(value) as greatest"),
    )
    group_window = _full_bucket_window(keys)
    pooled_stats = compute_bucket_rank_ranges(bucket_stats, keys).withColumns(
        {
            "mean": expr("sum(count * band_mean)").over(group_window) / col("total"),
            "least": F.min("least").over(group_window),
            "greatest": F.max("greatest").over(group_window),
        }
    )
    sum_of_squares = expr(
        "sum(count * (band_variance + pow(band_mean - mean, 2)))"
    ).over(group_window)
    stddev = when(
        expr("least < greatest"), sqrt(sum_of_squares / col("total"))
    ).otherwise(0.0)
    return pooled_stats.withColumn("stddev", stddev)


def select_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    rank_filter: Callable[[DataFrame], DataFrame],
    max_ranks: int | None = None,
) -> DataFrame:
    """Return the rank ranges of the values at the target ranks, with their `GROUP_STATISTICS`.

    `rank_filter` keeps the ranges that contain a target rank. It is applied to buckets, then to the values in them.
    `max_ranks` is an optional upper bound on the number of target ranks across all groups.
    """
    bucketed_df = df.select(*keys, "value", amount_bucket("value").alias("band"))
    passthrough_cols = ("below", *GROUP_STATISTICS)
    target_buckets = (
        rank_filter(_compute_bucket_stats(bucketed_df, keys))
        .select(*keys, "band", *passthrough_cols)
        .distinct()
    )
    value_counts = (
        lookup_join(bucketed_df, target_buckets, ["band", *keys], at_most=max_ranks)
        .groupBy(*keys, "band", "value")
        .agg(
            expr("count(*) as count"),
            *(expr(f"max({column}) as {column}") for column in passthrough_cols),
        )
    )
    return rank_filter(_compute_value_rank_ranges(value_counts, keys))


def contains_rank_sql(rank: str) -> str:
    """Return a SQL predicate testing whether a rank range contains the 1-based SQL expression `rank`."""
    return f"({rank} > below and {rank} <= below + count)"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    fractions: Mapping[str, float],
    max_groups: int | None = None,
) -> DataFrame:
    """Return one row per group with its `GROUP_STATISTICS` and a column for each named quantile.

    Quantiles are linearly interpolated between adjacent values and returned as decimals with a scale of 6.
    """
    ranks = {
        name: f"(1 + cast({fraction} as decimal(7,6)) * (total - 1))"
        for name, fraction in fractions.items()
    }
    predicate = " or ".join(
        contains_rank_sql(f"{round_fn}({rank})")
        for rank in ranks.values()
        for round_fn in ("floor", "ceil")
    )
    max_ranks = max_groups and max_groups * 2 * len(ranks)

    def interpolate_quantile(rank: str) -> Column:
        lower, upper = (
            f"max(if({contains_rank_sql(f'{round_fn}({rank})')}, value, null))"
            for round_fn in ("floor", "ceil")
        )
        return expr(
            f"cast({lower} + ({upper} - {lower}) * max({rank} % 1) as decimal(28,6))"
        )

    return (
        select_order_statistics(
            df, keys, lambda rank_ranges: rank_ranges.filter(predicate), max_ranks
        )
        .groupBy(*keys)
        .agg(
            *(F.max(statistic).alias(statistic) for statistic in GROUP_STATISTICS),
            *(interpolate_quantile(rank).alias(name) for name, rank in ranks.items()),
        )
    )
