"""Flag calibration: threshold scenarios, overlap between flags, review hit rates and audit sampling."""

from collections.abc import Mapping
from dataclasses import asdict
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    row_number,
    sha2,
    substring,
)

from spendlens.distributed.checkpoints import checkpoint, checkpoint_with_stats
from spendlens.distributed.distributions import (
    compute_bucket_rank_ranges,
    contains_rank_sql,
)
from spendlens.distributed.joins import broadcast_if_small, lookup_join, null_safe_join
from spendlens.distributed.ordering import max_by_key
from spendlens.functions.constants import collection_literal
from spendlens.operators.baselines import peer_baselines_by_set
from spendlens.operators.features import PEER_GROUPS
from spendlens.operators.flags import FLAGS, PRIORITIES
from spendlens.operators.peers import PEER_KEYS, join_peer_groups
from spendlens.operators.scoring import SCORING_INPUTS, with_flags_from_baselines
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds

STRATUM_COLUMNS = ("financial_year", "peer_group", "risk_priority")
# Audit sampling interval per priority: one in every N records is sampled.
SAMPLING_INTERVALS = {"High": 1, "Medium": 10, "Low": 50}


def _with_current_thresholds(
    threshold_sets: DataFrame, current: Thresholds
) -> DataFrame:
    """Fill missing `Thresholds` fields from `current`, and append `current` as a row with a null `set_name`."""
    all_sets = threshold_sets.unionByName(
        threshold_sets.sparkSession.range(1).select(), allowMissingColumns=True
    )
    existing_columns = set(all_sets.columns)
    threshold_columns = {
        name: coalesce(name, lit(value)) if name in existing_columns else lit(value)
        for name, value in asdict(current).items()
    }
    return all_sets.withColumns(threshold_columns).select(
        "set_name", *threshold_columns
    )


def threshold_scenarios(
    records: DataFrame,
    threshold_sets: DataFrame,
    current: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count flags, priorities and priority changes relative to `current` for each named threshold set.

    `threshold_sets` has a `set_name` and any of the fields of `Thresholds`; the others keep their current values.
    The records are scanned three times, regardless of the number of sets.
    """
    all_sets = _with_current_thresholds(threshold_sets, current)
    # Use columns as threshold values, so the standard rules evaluate each row against the set it is joined to.
    row_thresholds = Thresholds(**{name: col(name) for name in asdict(current)})
    levels = (
        level.alias(metric)
        for metric, level in row_thresholds.percentile_levels().items()
    )
    baselines = checkpoint(
        peer_baselines_by_set(records, all_sets.select("set_name", *levels))
    )

    current_baselines = baselines.filter("set_name is null").drop("set_name")
    current_scores = with_flags_from_baselines(
        join_peer_groups(records, current_baselines), current
    ).select("row_id", *SCORING_INPUTS, col("risk_priority_rank").alias("current_rank"))
    named_sets = all_sets.filter("set_name is not null")
    sets_per_group = named_sets.selectExpr(
        "*", f"explode(sequence(0, {len(PEER_GROUPS) - 1})) as peer_group_no"
    )
    scenario_baselines = null_safe_join(
        sets_per_group, baselines, ["set_name", *PEER_KEYS], "left"
    )
    conditions = {
        **{flag: flag for flag in FLAGS},
        **{
            priority.lower(): f"risk_priority = '{priority}'"
            for priority in reversed(PRIORITIES)
        },
        "raised": "risk_priority_rank > current_rank",
        "lowered": "risk_priority_rank < current_rank",
    }
    counts = (
        with_flags_from_baselines(
            lookup_join(current_scores, scenario_baselines, PEER_KEYS), row_thresholds
        )
        .groupBy("set_name")
        .agg(
            *(
                expr(f"count_if({condition}) as {name}_count")
                for name, condition in conditions.items()
            )
        )
    )
    return threshold_sets.select("set_name").join(counts, "set_name", "left").fillna(0)


def flag_overlap(flagged: DataFrame) -> DataFrame:
    """Count co-occurrences of each pair of flags. Records are pre-aggregated by the 64 possible flag combinations."""

    def count_sql(condition: str) -> str:
        return f"coalesce(sum(if({condition}, count, 0)), 0)"

    pair_structs = ", ".join(
        f"struct('{a}' as flag_a, '{b}' as flag_b, {count_sql(a)} as count_a, {count_sql(b)} as count_b, "
        f"{count_sql(f'{a} and {b}')} as both_count, {count_sql(f'{a} and {b} and is_high')} as high_both_count)"
        for a, b in combinations(sorted(FLAGS), 2)
    )
    combination_counts = flagged.groupBy(
        *FLAGS, expr("risk_priority = 'High' as is_high")
    ).count()
    return (
        combination_counts.agg(expr(f"array({pair_structs}) as pairs"))
        .select(inline("pairs"))
        .withColumn(
            "jaccard", expr("try_divide(both_count, count_a + count_b - both_count)")
        )
    )


def get_latest_labels(outcomes: DataFrame) -> DataFrame:
    """Return each reviewed record's `label`: the `follow_up` value of its latest review that has a decision."""
    decided_reviews = outcomes.dropna(subset=["row_id", "follow_up"])
    return max_by_key(
        decided_reviews, ["row_id"], ["reviewed_at", "review_id"]
    ).selectExpr("row_id", "follow_up as label")


def hit_rates(flagged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the hit rate (precision) and recall of each flag and priority against the review outcomes."""
    signals = {flag: flag for flag in FLAGS} | {
        name: f"risk_priority = '{name}'" for name in reversed(PRIORITIES)
    }
    signal_structs = ", ".join(
        f"struct('{name}' as signal_name, count_if({condition}) as record_count, "
        f"count_if({condition} and label is not null) as labelled_count, count_if({condition} and label) as follow_up_count)"
        for name, condition in signals.items()
    )
    return (
        flagged.join(
            broadcast_if_small(checkpoint_with_stats(get_latest_labels(outcomes))),
            "row_id",
            "left",
        )
        .agg(
            expr(f"array({signal_structs}) as signals"),
            expr("count_if(label) as follow_ups"),
        )
        .select(inline("signals"), "follow_ups")
        .selectExpr(
            "* except (follow_ups)",
            "try_divide(follow_up_count, labelled_count) as hit_rate",
            "try_divide(follow_up_count, follow_ups) as recall",
        )
    )


def draw_audit_sample(
    flagged: DataFrame,
    intervals: Mapping[str, int] = SAMPLING_INTERVALS,
    seed: str = "audit",
) -> DataFrame:
    """Draw a deterministic, exact-size sample stratified by year, peer group and priority, with sampling weights.

    Each stratum's records with the smallest SHA-256 hash of the seed and `row_id` are selected. Counting records per
    hash prefix locates each stratum's cutoff, so only the sample is shuffled.
    """
    hashed = flagged.select(
        "row_id",
        *STRATUM_COLUMNS,
        sha2(concat_ws(":", lit(seed), "row_id"), 256).alias("ticket"),
    )
    bucketed = hashed.withColumn("band", substring("ticket", 1, 3))
    cutoff_buckets = (
        compute_bucket_rank_ranges(
            bucketed.groupBy(*STRATUM_COLUMNS, "band").count(), STRATUM_COLUMNS
        )
        .withColumn(
            "one_in",
            collection_literal(intervals, "map<string,int>")[col("risk_priority")],
        )
        .withColumn("sample_size", expr("(total + one_in - 1) div one_in"))
        .filter(contains_rank_sql("sample_size"))
        .selectExpr(
            *STRATUM_COLUMNS,
            "band as last_band",
            "sample_size - below as from_last_band",
            "total",
            "sample_size",
        )
    )
    return (
        lookup_join(bucketed, cutoff_buckets, STRATUM_COLUMNS)
        .filter("band <= last_band")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*STRATUM_COLUMNS, "band").orderBy("ticket")
            ),
        )
        .filter("band < last_band or place <= from_last_band")
        .selectExpr(
            "row_id",
            *STRATUM_COLUMNS,
            "total as stratum_size",
            "sample_size",
            "total / sample_size as sample_weight",
        )
    )
