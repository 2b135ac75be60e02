"""Single-pass approximations using mergeable sketches, for ledgers where exact results are too expensive."""

import math
from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from spendlens.distributed.checkpoints import checkpoint
from spendlens.functions.constants import collection_literal
from spendlens.operators.features import PEER_GROUPS, peer_group_label
from spendlens.operators.flags import with_flags
from spendlens.operators.peers import (
    PEER_METRIC_KEYS,
    PEER_KEYS,
    PERCENTILE_COLUMN_BY_METRIC,
    SPEND_METRICS,
    join_peer_groups,
    unpivot_metrics,
    moment_aggregates,
    with_zscores_from_moments,
)
from spendlens.operators.windows import explode_windows_and_groups
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000
# Each distribution is summarised by 255 evenly spaced quantiles (knots), so a binary search takes eight steps.
_SEARCH_STEPS = 8
_NUM_KNOTS = 2**_SEARCH_STEPS - 1
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14


def estimate_cutoffs(
    records: DataFrame, levels: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate each percentile level's cutoff per peer group and ranked metric, within a rank error of 0.05 percent."""
    fractions = collection_literal([level / 100 for level in levels], "array<double>")
    cutoffs = percentile_approx("value", fractions, _QUANTILE_ACCURACY)
    return (
        unpivot_metrics(records, list(PERCENTILE_COLUMN_BY_METRIC))
        .groupBy(*PEER_METRIC_KEYS)
        .agg(F.count("*").alias("value_count"), cutoffs.alias("cutoff"))
        .withColumn("level_pct", collection_literal(levels, "array<bigint>"))
        .selectExpr(
            *PEER_METRIC_KEYS, "value_count", "inline(arrays_zip(level_pct, cutoff))"
        )
        .select(peer_group_label(), "metric", "level_pct", "value_count", "cutoff")
    )


def _percentiles_at_knots(knots: Sequence[float], count: int) -> list[dict[str, float]]:
    """Return the percentiles of amounts just `before` and exactly `on` each knot. Tied knots count as half."""

    def to_percentile(knots_below: float) -> float:
        return min(knots_below / _NUM_KNOTS + 0.5 / count, 1.0)

    return [
        {
            "before": to_percentile(index),
            "on": to_percentile((index + bisect_right(knots, knot)) / 2),
        }
        for index, knot in enumerate(knots)
    ]


def _estimate_percentile(metric: str, summaries: Sequence[Row]) -> Column:
    """Binary search the peer group's knots for the first one >= the metric value, and look up the percentile."""
    knots = [None] * len(PEER_GROUPS)
    percentiles = [None] * len(PEER_GROUPS)
    for summary in summaries:
        if count := summary[f"{metric}_count"]:
            knots[summary.peer_group_no] = [*summary[f"{metric}_knots"], math.inf]
            percentiles[summary.peer_group_no] = _percentiles_at_knots(
                knots[summary.peer_group_no], count
            )
    group_knots = collection_literal(knots, "array<array<double>>")[
        col("peer_group_no")
    ]
    group_percentiles = collection_literal(
        percentiles, "array<array<struct<before double, `on` double>>>"
    )[col("peer_group_no")]
    amount = col(metric).cast("double")

    def advance_index(index: Column, step: Column) -> Column:
        return when(group_knots[index + step - 1] < amount, index + step).otherwise(
            index
        )

    def lookup_percentile(index: Column) -> Column:
        knot = group_knots[index]
        knot_percentiles = group_percentiles[index]
        return when(amount == knot, knot_percentiles["on"]).when(
            amount < knot, knot_percentiles["before"]
        )

    steps = collection_literal(
        [2**power for power in reversed(range(_SEARCH_STEPS))], "array<int>"
    )
    return aggregate(steps, lit(0), advance_index, lookup_percentile)


def estimate_scores(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag records using approximate percentiles (within 0.003 + 1/n of the exact values) and exact z-scores.

    Unlike exact percentiles, this takes two scans and does not shuffle the records.
    """
    fractions = collection_literal(
        [(index + 0.5) / _NUM_KNOTS for index in range(_NUM_KNOTS)], "array<double>"
    )
    sketches = {
        f"{metric}_count": F.count(metric) for metric in PERCENTILE_COLUMN_BY_METRIC
    } | {
        f"{metric}_knots": percentile_approx(
            col(metric).cast("double"), fractions, _QUANTILE_ACCURACY
        )
        for metric in PERCENTILE_COLUMN_BY_METRIC
    }
    aggregates = (
        *moment_aggregates(SPEND_METRICS),
        *(sketch.alias(name) for name, sketch in sketches.items()),
    )
    group_stats = checkpoint(records.groupBy(*PEER_KEYS).agg(*aggregates))
    summaries = group_stats.collect()
    ranked = join_peer_groups(records, group_stats.drop(*sketches)).withColumns(
        {
            name: _estimate_percentile(metric, summaries)
            for metric, name in PERCENTILE_COLUMN_BY_METRIC.items()
        }
    )
    return with_flags(with_zscores_from_moments(ranked, SPEND_METRICS), thresholds)


def estimate_coverage(records: DataFrame) -> DataFrame:
    """Estimate distinct member and constituency counts for each review window, per peer group and overall."""
    source_by_estimate = {"member_estimate": "mp_name", "seat_estimate": "constituency"}
    # Hash the values first: the HLL sketch ignores empty strings, which must count as a value here.
    sketches = records.groupBy("financial_year", "peer_group").agg(
        F.count("*").alias("record_count"),
        *(
            expr(
                f"hll_sketch_agg(nvl2({column}, xxhash64({column}), null), {_DISTINCT_SKETCH_BITS}) as {name}"
            )
            for name, column in source_by_estimate.items()
        ),
    )
    return (
        explode_windows_and_groups(sketches)
        .groupBy("review_window", "peer_group")
        .agg(
            F.sum("record_count").alias("record_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in source_by_estimate
            ),
        )
    )
