"""Queries that track members and constituencies in `spend_ledger` over time."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import identity, trends
from spendlens.operators.features import with_totals
from spendlens.queries import inputs


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in each member's total spend."""
    return trends.year_over_year(with_totals(inputs.ledger(spark, data_dir)))


def priority_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with Medium or High priority in several consecutive years."""
    return trends.priority_streaks(inputs.load_flagged_records(spark, data_dir))


def priority_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members' priority transitions between consecutive years."""
    return trends.priority_transitions(inputs.load_flagged_records(spark, data_dir))


def constituency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and flags by constituency."""
    return trends.summarize_constituencies(inputs.load_flagged_records(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names within a constituency, which fragment a member's history."""
    return identity.name_variants(inputs.ledger(spark, data_dir))


def member_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record to a member identity across name changes and reissued IDs."""
    return identity.resolve_member_identities(inputs.ledger(spark, data_dir))


def constituency_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each constituency's ancestors across renames, splits and mergers."""
    return identity.find_constituency_ancestors(inputs.ledger(spark, data_dir))
