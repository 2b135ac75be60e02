"""Queries that score `spend_ledger` records against their peers and evaluate the scoring rules."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.distributed.checkpoints import checkpoint, new_work_dir
from spendlens.operators import (
    benchmarks,
    calibration,
    estimates,
    peers,
    queue,
    scoring,
)
from spendlens.operators.features import peer_group_label, with_features
from spendlens.operators.flags import FLAGS, with_explanations
from spendlens.queries import inputs
from spendlens.schema import MEMBER_YEAR_KEYS, RATIO_FIELDS, TOTAL_FIELDS
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds
from spendlens.sources.tables import read_table, write_output_table

_PERCENTILE_COLUMNS = tuple(peers.PERCENTILE_COLUMN_BY_METRIC.values())
_ZSCORE_COLUMNS = tuple(peers.ZSCORE_COLUMN_BY_METRIC.values())
_RISK_COLUMNS = (*FLAGS, "risk_flag_count", "risk_priority")


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's exact percentile within its peer group for total, travel and uncapped spend."""
    return peers.peer_percentiles(inputs.load_ledger_features(spark, data_dir)).select(
        "row_id", peer_group_label(), *_PERCENTILE_COLUMNS
    )


def peer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's z-score within its peer group for five metrics."""
    return peers.with_peer_zscores(inputs.load_ledger_features(spark, data_dir)).select(
        "row_id", "peer_group", *_ZSCORE_COLUMNS
    )


def risk_flags(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each record's six risk flags and review priority."""
    return inputs.load_flagged_records(spark, data_dir, thresholds).select(
        "row_id", *_RISK_COLUMNS, "risk_priority_rank"
    )


def flag_explanations(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return a human-readable explanation of each record's risk flags."""
    return with_explanations(
        inputs.load_flagged_records(spark, data_dir, thresholds)
    ).select("row_id", "risk_explanations")


def score_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Write the full analytics table, including all input columns, and return the stored table's derived columns."""
    scored = scoring.score(
        inputs.load_ledger_features(spark, data_dir), thresholds, record_key=["row_id"]
    )
    return write_output_table(
        scored, output_dir or new_work_dir(spark, "score"), "scored_records"
    ).select(
        *(
            "row_id",
            *MEMBER_YEAR_KEYS,
            "peer_group",
            *TOTAL_FIELDS,
            *RATIO_FIELDS,
            *_PERCENTILE_COLUMNS,
            *_ZSCORE_COLUMNS,
            *FLAGS,
        ),
        *(
            "risk_flag_count",
            "risk_explanations",
            "risk_priority",
            "risk_priority_rank",
        ),
    )


def review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Rank every record for review, write the queue and return the stored table."""
    ranked = queue.review_queue(
        inputs.load_flagged_records(spark, data_dir, thresholds)
    )
    return write_output_table(
        ranked, output_dir or new_work_dir(spark, "queue"), "review_queue"
    )


def returns_review_queue(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Clean, flag and rank `raw_returns` into a review queue, checkpointing so the text is parsed only once."""
    records = with_features(inputs.cleaned_returns(spark, data_dir))
    scoring_inputs = records.select(
        "return_id",
        *MEMBER_YEAR_KEYS,
        "constituency",
        "peer_group",
        *scoring.SCORING_INPUTS,
    )
    return queue.review_queue(
        scoring.flag(checkpoint(scoring_inputs), thresholds), ["return_id"]
    )


def within_year_scoring(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score each record against peers from the same year, and include its priority pooled across all years."""
    records = inputs.load_ledger_features(spark, data_dir).select(
        "row_id", "financial_year", *scoring.SCORING_INPUTS
    )
    scored = scoring.score_within_years(records, thresholds)
    return scored.select(
        "row_id",
        "financial_year",
        peer_group_label(),
        *_PERCENTILE_COLUMNS,
        *_RISK_COLUMNS,
        "pooled_priority",
    )


def threshold_scenarios(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute flag counts and review workload for each scenario in `threshold_sets`."""
    threshold_sets = read_table(spark, data_dir, "threshold_sets")
    return calibration.threshold_scenarios(
        inputs.load_ledger_features(spark, data_dir), threshold_sets, thresholds
    )


def flag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each pair of flags co-occurs."""
    return calibration.flag_overlap(inputs.load_flagged_records(spark, data_dir))


def flag_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of each flag and priority against the decisions in `review_outcomes`."""
    return calibration.hit_rates(
        inputs.load_flagged_records(spark, data_dir),
        read_table(spark, data_dir, "review_outcomes"),
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample stratified by priority: 100% of High, 10% of Medium and 2% of Low records."""
    return calibration.draw_audit_sample(
        inputs.load_flagged_records(spark, data_dir, reusable=True)
    )


def peer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distribution statistics for four spend metrics per peer group."""
    return benchmarks.peer_benchmarks(inputs.load_ledger_features(spark, data_dir))


def robust_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-spend outliers using each peer group's median and median absolute deviation (MAD)."""
    return benchmarks.robust_outliers(inputs.load_ledger_features(spark, data_dir))


def clipped_peer_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer group's mean and standard deviation after excluding outliers."""
    return benchmarks.clipped_baselines(inputs.load_ledger_features(spark, data_dir))


def approx_peer_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the upper percentile cutoffs for each peer group."""
    return estimates.estimate_cutoffs(inputs.load_ledger_features(spark, data_dir))


def approx_risk_screening(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each record's approximate percentiles and the flags and priority derived from them."""
    scored = estimates.estimate_scores(
        inputs.load_ledger_features(spark, data_dir), thresholds
    )
    return scored.select("row_id", "peer_group", *_PERCENTILE_COLUMNS, *_RISK_COLUMNS)
