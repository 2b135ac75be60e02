"""Peer baselines: one row per peer group with the statistics needed to compute the flags.

A baseline has a `<metric>_mean` and `<metric>_stddev` for the z-scores, and a `<metric>_cutoff` in place of each
percentile. Percentile rank is monotonic in the amount, so it reaches its level exactly when the amount reaches the
cutoff. Computing the cutoff takes two aggregation passes and no sort. It is null if no amount qualifies.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from spendlens.distributed.checkpoints import checkpoint_with_stats
from spendlens.distributed.distributions import select_order_statistics
from spendlens.distributed.joins import lookup_join
from spendlens.functions.constants import collection_literal
from spendlens.operators.features import PEER_GROUPS
from spendlens.operators.peers import (
    PEER_METRIC_KEYS,
    PEER_KEYS,
    PERCENTILE_COLUMN_BY_METRIC,
    SPEND_METRICS,
    unpivot_metrics,
)

_MIN_AMOUNT = "-9999999999999999.99"


def _reaches_level_sql(rank_sql: str, newcomers: int) -> str:
    return f"({rank_sql}) / (total + {newcomers}) >= level"


def _is_pivot_sql(newcomers: int) -> str:
    """Return a SQL predicate for the first position whose cumulative count reaches the percentile level.

    All greater amounts then qualify and no smaller one does. If the level is null or unreachable, the predicate
    falls back to the last position so that the group's mean and standard deviation are still returned.
    """
    reached_by_end = _reaches_level_sql(f"below + count + {newcomers}", newcomers)
    reached_before = _reaches_level_sql(f"below + {newcomers}", newcomers)
    return f"(below + count = total or {reached_by_end}) and (below > 0 and {reached_before}) is not true"


def _cutoff_sql(newcomers: int) -> str:
    """Return SQL for the cutoff: the pivot's amount if its average rank qualifies, otherwise one penny more.

    A new record can also rank first, below all existing amounts; if even that rank qualifies, every amount does.
    """
    return f"""case
        when {newcomers} > 0 and {_reaches_level_sql("1", newcomers)} then {_MIN_AMOUNT}
        when {_reaches_level_sql(f"below + (count + {newcomers} + 1) / 2", newcomers)} then value
        when {_reaches_level_sql(f"below + count + {newcomers}", newcomers)} then value + 0.01
    end"""


def _compute_baselines(
    records: DataFrame,
    with_level: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = PEER_KEYS,
    newcomers: int = 0,
    max_pivots: int | None = None,
) -> DataFrame:
    amounts = unpivot_metrics(records, SPEND_METRICS)
    pivots = select_order_statistics(
        amounts,
        PEER_METRIC_KEYS,
        lambda df: with_level(df).filter(_is_pivot_sql(newcomers)),
        max_pivots,
    )
    column_specs = [
        (metric, moment, moment)
        for metric in SPEND_METRICS
        for moment in ("mean", "stddev")
    ]
    column_specs += [
        (metric, "cutoff", _cutoff_sql(newcomers))
        for metric in PERCENTILE_COLUMN_BY_METRIC
    ]
    return pivots.groupBy(*keys).agg(
        *(
            expr(
                f"max(if(metric = '{metric}', {value_sql}, null)) as {metric}_{suffix}"
            )
            for metric, suffix, value_sql in column_specs
        )
    )


def peer_baselines(
    records: DataFrame, levels: Mapping[str, float], *, for_newcomers: bool = False
) -> DataFrame:
    """Compute peer baselines, given a percentile level for each ranked metric.

    With `for_newcomers`, the cutoffs apply to a single new record added to its peer group in `records`.
    """
    level = collection_literal(levels, "map<string,double>")[col("metric")]
    return _compute_baselines(
        records,
        lambda df: df.withColumn("level", level),
        newcomers=int(for_newcomers),
        max_pivots=len(PEER_GROUPS) * len(SPEND_METRICS),
    )


def peer_baselines_by_set(records: DataFrame, level_sets: DataFrame) -> DataFrame:
    """Compute peer baselines for every row of `level_sets`, sharing the same scans.

    Each row has a `set_name` and a percentile level for each ranked metric.
    """
    null_levels = {
        metric: lit(None).cast("double")
        for metric in SPEND_METRICS
        if metric not in PERCENTILE_COLUMN_BY_METRIC
    }
    levels = checkpoint_with_stats(
        level_sets.withColumns(null_levels).unpivot(
            "set_name", list(SPEND_METRICS), "metric", "level"
        )
    )
    return _compute_baselines(
        records,
        lambda df: lookup_join(df, levels, ["metric"]),
        keys=[*PEER_KEYS, "set_name"],
    )


def reaches_cutoff(metric: str) -> Column:
    """Return a predicate for whether a record, joined to its baseline, reaches the metric's percentile cutoff."""
    return expr(f"{metric} >= {metric}_cutoff")
