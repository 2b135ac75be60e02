"""Exact spend benchmarks per peer group, including statistics that are robust to extreme outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from spendlens.distributed.checkpoints import checkpoint
from spendlens.distributed.distributions import exact_quantiles
from spendlens.functions.constants import collection_literal
from spendlens.operators.features import PEER_GROUPS, peer_group_label
from spendlens.operators.peers import (
    PEER_METRIC_KEYS,
    PEER_KEYS,
    SPEND_METRICS,
    unpivot_metrics,
)
from spendlens.schema import MONEY_TYPE
from spendlens.settings import SCORE_TOLERANCE

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
CLIPPED_METRICS = ("uncapped_spend_total", "travel_spend", "accommodation_spend")
# The median absolute deviation (MAD) of a standard normal distribution; makes robust scores comparable to z-scores.
_MAD_SCALE_FACTOR = 0.6745


def peer_benchmarks(
    records: DataFrame, metrics: Sequence[str] = SPEND_METRICS
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quantiles per peer group and metric."""
    group_stats = exact_quantiles(
        unpivot_metrics(records, metrics),
        PEER_METRIC_KEYS,
        QUANTILES,
        len(PEER_GROUPS) * len(metrics),
    )
    return group_stats.withColumn("peer_group", peer_group_label()).selectExpr(
        "peer_group",
        "metric",
        "total as value_count",
        "mean as mean_value",
        "stddev as stddev_value",
        "least as min_value",
        *(f"double({name}) as {name}" for name in QUANTILES),
        "greatest as max_value",
    )


def robust_outliers(
    records: DataFrame, metrics: Sequence[str] = SPEND_METRICS, threshold: float = 3.5
) -> DataFrame:
    """Return amounts whose modified z-score, based on the peer group's exact median and MAD, is at least `threshold`."""

    def with_median(
        amounts: DataFrame, value_sql: str, output_column: str
    ) -> DataFrame:
        values = amounts.withColumn("value", expr(value_sql))
        medians = exact_quantiles(
            values,
            PEER_METRIC_KEYS,
            {output_column: 0.5},
            len(PEER_GROUPS) * len(metrics),
        )
        # Safe to broadcast: one row per peer group and metric, so at most eight rows per metric.
        return amounts.join(
            broadcast(checkpoint(medians.select(*PEER_METRIC_KEYS, output_column))),
            list(PEER_METRIC_KEYS),
        )

    amounts_with_median = with_median(
        unpivot_metrics(records, metrics, ["row_id", *PEER_KEYS]), "value", "median"
    )
    score = expr(
        f"try_divide({_MAD_SCALE_FACTOR}d * double(value - median), double(mad))"
    )
    return (
        with_median(amounts_with_median, "abs(value - median)", "mad")
        .filter(score >= threshold - SCORE_TOLERANCE)
        .select(
            "row_id",
            "metric",
            peer_group_label(),
            expr("value as amount"),
            expr("double(median) as peer_median"),
            expr("double(mad) as peer_mad"),
            score.alias("robust_score"),
        )
    )


def _compute_clipped_stats(
    value_counts: DataFrame, clip_bounds: Sequence[Mapping[str, Mapping]]
) -> DataFrame:
    """Compute statistics per peer group and metric from value counts, excluding values outside any clip bounds.

    Sums are exact and are centred on the mean before the cast to double, so an excluded extreme value leaves no
    rounding error.
    """
    bounds_lookup = collection_literal(
        clip_bounds, "array<map<string,struct<low double, high double, passes bigint>>>"
    )
    sums = (
        value_counts.withColumn(
            "clip", bounds_lookup[col("peer_group_no")][col("metric")]
        )
        .withColumn(
            "kept", expr("if(value not between clip.low and clip.high, null, value)")
        )
        .groupBy(*PEER_METRIC_KEYS)
        .agg(
            expr("sum(count) as value_count"),
            expr("sum(nvl2(kept, count, 0)) as kept_count"),
            expr("coalesce(max(clip.passes), 0) as round_count"),
            expr("sum(count * kept) as total"),
            expr("sum(count * (kept * kept)) as squares"),
            expr("double(min(kept)) as least"),
            expr("double(max(kept)) as greatest"),
        )
    )
    return sums.selectExpr(
        "*",
        f"cast(total / kept_count as {MONEY_TYPE}) as centre",
        "double(total - kept_count * centre) / kept_count as shift",
        "double(squares - (2 * total - kept_count * centre) * centre) / kept_count as spread",
        "centre + shift as mean_value",
        "sqrt(greatest(spread - shift * shift, 0)) as stddev_value",
    )


def clipped_baselines(
    records: DataFrame,
    metrics: Sequence[str] = CLIPPED_METRICS,
    num_stddevs: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Compute the mean and standard deviation per peer group and metric after sigma clipping.

    Each pass excludes amounts more than `num_stddevs` standard deviations from the mean of the remaining amounts.
    These always form an interval, so only its bounds carry over between passes. Passes run over the distinct amounts
    rather than the records.
    """
    value_counts = checkpoint(
        unpivot_metrics(records, metrics).groupBy(*PEER_METRIC_KEYS, "value").count()
    )
    clip_bounds = [{} for _ in PEER_GROUPS]
    for pass_no in range(1, max_passes + 1):
        converged = True
        for stats in _compute_clipped_stats(value_counts, clip_bounds).collect():
            margin = (num_stddevs + SCORE_TOLERANCE) * stats.stddev_value
            low = max(stats.least, stats.mean_value - margin)
            high = min(stats.greatest, stats.mean_value + margin)
            if (low, high) != (stats.least, stats.greatest):
                clip_bounds[stats.peer_group_no][stats.metric] = {
                    "low": low,
                    "high": high,
                    "passes": pass_no,
                }
                converged = False
        if converged:
            break
    return _compute_clipped_stats(value_counts, clip_bounds).select(
        peer_group_label(),
        "metric",
        "value_count",
        "kept_count",
        "round_count",
        "mean_value",
        "stddev_value",
    )
