"""Compute z-scores and exact percentiles within peer groups.

There are only eight peer groups and they are heavily skewed, so a window partitioned by group would process most
records in a single task. Instead, moments are aggregated and joined back, and percentiles are ranked in small buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, posexplode

from spendlens.distributed.joins import lookup_join
from spendlens.distributed.percentiles import with_percentiles
from spendlens.operators.features import PEER_GROUPS

PEER_KEYS = ("peer_group_no",)
PEER_METRIC_KEYS = (*PEER_KEYS, "metric")
PERCENTILE_COLUMN_BY_METRIC = {
    "total_spend": "total_spend_peer_percentile",
    "travel_spend": "travel_spend_peer_percentile",
    "uncapped_spend_total": "uncapped_spend_peer_percentile",
}
ZSCORE_COLUMN_BY_METRIC = {
    metric: f"{metric}_zscore"
    for metric in (
        "total_spend",
        "overall_utilisation_pct",
        "travel_spend",
        "uncapped_spend_total",
        "accommodation_spend",
    )
}
SPEND_METRICS = (*PERCENTILE_COLUMN_BY_METRIC, "accommodation_spend")


def unpivot_metrics(
    records: DataFrame, metrics: Sequence[str], id_columns: Sequence[str] = PEER_KEYS
) -> DataFrame:
    """Unpivot to one row per record and non-null metric, with the `id_columns`, `metric` name and `value`."""
    return records.unpivot(list(id_columns), list(metrics), "metric", "value").filter(
        "value is not null"
    )


def join_peer_groups(records: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Left join a table with one row per peer group. It has at most eight rows, so it is safe to broadcast."""
    return records.join(broadcast(group_stats), list(PEER_KEYS), "left")


def population_stddev(column: str) -> Column:
    """Return a population standard deviation aggregate: exactly 0 if all values are equal, null if there are none."""
    return expr(f"if(min({column}) = max({column}), 0, stddev_pop({column}))")


def moment_aggregates(metrics: Sequence[str]) -> list[Column]:
    """Return the `<metric>_mean` and `<metric>_stddev` aggregates used to compute z-scores."""
    means = [expr(f"avg(double({metric})) as {metric}_mean") for metric in metrics]
    return means + [
        population_stddev(metric).alias(f"{metric}_stddev") for metric in metrics
    ]


def with_zscores_from_moments(records: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Replace the joined moment columns with z-scores. In a zero-variance group, all values score 0, including nulls."""
    zscores = {
        ZSCORE_COLUMN_BY_METRIC[metric]: expr(
            f"if({metric}_stddev > 0, ({metric} - {metric}_mean) / {metric}_stddev, 0)"
        )
        for metric in metrics
    }
    return records.withColumns(zscores).drop(
        *(f"{metric}_{stat}" for metric in metrics for stat in ("mean", "stddev"))
    )


def with_peer_zscores(
    records: DataFrame,
    peer_keys: Sequence[str] = PEER_KEYS,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add z-scores for five metrics, relative to each record's peers in `among` (default: `records`)."""
    metrics = list(ZSCORE_COLUMN_BY_METRIC)
    moments = (
        (records if among is None else among)
        .groupBy(*peer_keys)
        .agg(*moment_aggregates(metrics))
    )
    group_count = len(PEER_GROUPS) if peer_keys == PEER_KEYS else None
    return with_zscores_from_moments(
        lookup_join(records, moments, peer_keys, "left", at_most=group_count), metrics
    )


def peer_percentiles(
    records: DataFrame,
    peer_keys: Sequence[str] = PEER_KEYS,
    metrics: Sequence[str] = tuple(PERCENTILE_COLUMN_BY_METRIC),
    record_key: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Return each record's unique `record_key`, `peer_keys` and exact average-rank percentiles (null for null values).

    Each value is shuffled twice: once into its ranking bucket, and once to regroup by record.
    """
    metric_values = records.select(
        *record_key, *peer_keys, posexplode(array(*metrics)).alias("metric_no", "value")
    )
    max_groups = len(PEER_GROUPS) * len(metrics) if peer_keys == PEER_KEYS else None
    ranked = with_percentiles(
        metric_values, [*peer_keys, "metric_no"], record_key, max_groups
    )
    pivot_exprs = (
        f"max(if(metric_no = {i}, percentile, null)) as {PERCENTILE_COLUMN_BY_METRIC[metric]}"
        for i, metric in enumerate(metrics)
    )
    peer_key_exprs = (f"max({column}) as {column}" for column in peer_keys)
    return ranked.groupBy(*record_key).agg(*map(expr, (*peer_key_exprs, *pivot_exprs)))


def with_peer_percentiles(
    records: DataFrame,
    peer_keys: Sequence[str] = PEER_KEYS,
    metrics: Sequence[str] = tuple(PERCENTILE_COLUMN_BY_METRIC),
    record_key: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Add the percentile columns from `peer_percentiles`.

    The other columns are shuffled only once, for the join. `record_key` must not be null.
    """
    percentiles = peer_percentiles(records, peer_keys, metrics, record_key).drop(
        *peer_keys
    )
    return records.join(percentiles.hint("shuffle_hash"), list(record_key))
