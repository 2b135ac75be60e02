"""Queries that build review dashboard tables from `spend_ledger`, covering all review windows and members."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import estimates, overview, profiles, queue
from spendlens.operators.windows import ALL, explode_windows
from spendlens.queries import inputs
from spendlens.sources.tables import read_table


def overview_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics and most flagged peer group for each review window."""
    return overview.compute_summary_metrics(
        inputs.load_flagged_records(spark, data_dir)
    )


def priority_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with and without a member name by review window and priority."""
    return overview.count_by_priority(inputs.load_flagged_records(spark, data_dir))


def spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of total spend for each review window, split by priority."""
    return overview.compute_spend_histogram(
        inputs.load_flagged_records(spark, data_dir)
    )


def selector_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable years and the members in each review window."""
    return overview.selector_options(inputs.ledger(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate budgets, spend and overspends by category, with subtotals over years and peer groups."""
    return overview.compute_category_totals(
        inputs.load_ledger_features(spark, data_dir)
    )


def approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of members and constituencies per review window and peer group."""
    return estimates.estimate_coverage(inputs.load_ledger_features(spark, data_dir))


def top_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 records per review window by travel spend, uncapped spend and overall utilisation."""
    return overview.get_top_records(inputs.load_flagged_records(spark, data_dir))


def top_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 records in each review window's queue, with explanations."""
    return queue.queue_heads(
        inputs.load_flagged_records(spark, data_dir, reusable=True)
    )


def top_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 records by spend per peer group and review window."""
    return profiles.get_top_spenders(inputs.load_flagged_records(spark, data_dir))


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's latest record, explanation and spend rank among peers, per review window."""
    return profiles.build_member_profiles(inputs.load_flagged_records(spark, data_dir))


def requested_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the member profile for each row of `profile_requests`."""
    return profiles.lookup_member_profiles(
        inputs.load_flagged_records(spark, data_dir),
        read_table(spark, data_dir, "profile_requests"),
    )


def member_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's latest metrics with their peer group's averages."""
    return profiles.compare_members_to_peers(
        inputs.load_ledger_features(spark, data_dir)
    )


def member_vs_peers_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare members with their peer group's averages per review window, using only that window's records."""
    return profiles.compare_members_to_peers(
        explode_windows(inputs.load_ledger_features(spark, data_dir)), ["review_window"]
    )


def peer_cohort(
    spark: SparkSession,
    data_dir: str,
    member: str | None = None,
    review_window: str = ALL,
) -> DataFrame:
    """Return the full peer group of `member`, which defaults to the top-ranked member in the review queue."""
    return profiles.get_peer_cohort(
        inputs.load_flagged_records(spark, data_dir, reusable=True),
        member,
        review_window,
    )
