"""Score records against their peers. Inputs must include the feature columns from `operators.features`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from spendlens.distributed.checkpoints import checkpoint
from spendlens.operators.baselines import peer_baselines, reaches_cutoff
from spendlens.operators.flags import with_explanations, with_flags
from spendlens.operators.peers import (
    PEER_KEYS,
    PERCENTILE_COLUMN_BY_METRIC,
    SPEND_METRICS,
    join_peer_groups,
    with_peer_percentiles,
    with_peer_zscores,
    with_zscores_from_moments,
)
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds

# Feature columns required for scoring.
SCORING_INPUTS = (
    *PEER_KEYS,
    *SPEND_METRICS,
    "overall_utilisation_pct",
    "staffing_utilisation_pct",
    "staffing_budget",
    "has_accommodation_budget",
)


def score(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    peers: Sequence[str] = PEER_KEYS,
    record_key: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Build the full analytics table: each record with its z-scores, percentiles, flags, priority and explanation.

    The `peers` columns define the peer groups. `record_key` must be unique and non-null.
    """
    ranked = with_peer_percentiles(records, peers, record_key=record_key)
    return with_explanations(
        with_flags(with_peer_zscores(ranked, peers, among=records), thresholds)
    )


def with_flags_from_baselines(
    records_with_baselines: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Flag records that are already joined to their `peer_baselines` row."""
    flagged = with_flags(
        with_zscores_from_moments(records_with_baselines, SPEND_METRICS),
        thresholds,
        reaches_cutoff,
    )
    return flagged.drop(*(f"{metric}_cutoff" for metric in PERCENTILE_COLUMN_BY_METRIC))


def flag(
    records: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    reusable: bool = False,
) -> DataFrame:
    """Add the same flags and priorities as `score`, without percentile columns and without shuffling the records.

    Set `reusable` to checkpoint the peer baselines eagerly, so that downstream jobs do not recompute them.
    """
    baselines = peer_baselines(records, thresholds.percentile_levels())
    return with_flags_from_baselines(
        join_peer_groups(records, checkpoint(baselines) if reusable else baselines),
        thresholds,
    )


def flag_new_records(
    new_records: DataFrame,
    peers: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Flag each row of `new_records` (batch or streaming) as if it were the only addition to the static `peers`.

    The new row is included in the percentile ranking, but not in the means and standard deviations used for z-scores.
    """
    levels = thresholds.percentile_levels()
    baselines = checkpoint(peer_baselines(peers, levels, for_newcomers=True))
    # A value with no peer values has percentile 1, so fall back to the value itself as the cutoff.
    cutoffs_with_fallback = {
        f"{metric}_cutoff": coalesce(f"{metric}_cutoff", metric)
        for metric, level in levels.items()
        if level <= 1
    }
    return with_flags_from_baselines(
        join_peer_groups(new_records, baselines).withColumns(cutoffs_with_fallback),
        thresholds,
    )


def score_within_years(
    records: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score records against same-year peers only, keeping the priority across all years as `pooled_priority`.

    Budgets rise over time, so pooling all years biases recent records towards the top percentiles.
    """
    flagged = flag(records, thresholds, reusable=True)
    pooled = flagged.select(
        *records.columns, col("risk_priority").alias("pooled_priority")
    )
    return score(pooled, thresholds, peers=(*PEER_KEYS, "financial_year"))
