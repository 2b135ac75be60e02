"""Queries that fit a model on `spend_ledger` and apply it to every record."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.models.anomaly import with_anomaly_scores
from spendlens.models.briefings import WriterFactory, generate_briefings
from spendlens.models.expected_spend import USABLE_RECORD_CONDITION, with_expected_spend
from spendlens.models.follow_up import predict_follow_up
from spendlens.models.peer_clusters import cluster_by_budget
from spendlens.queries import inputs
from spendlens.sources.tables import read_table


def learned_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records by budget and return each record's cluster and rule-based peer group."""
    return cluster_by_budget(inputs.load_ledger_features(spark, data_dir))


def expected_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each record's actual spend with the spend predicted from its budget and other features."""
    predictions = with_expected_spend(
        inputs.load_ledger_features(spark, data_dir).filter(USABLE_RECORD_CONDITION)
    )
    return predictions.select("row_id", "total_spend", "expected_spend", "spend_ratio")


def follow_up_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's follow-up probability using a model trained on `review_outcomes`."""
    outcomes = read_table(spark, data_dir, "review_outcomes")
    return predict_follow_up(
        inputs.load_flagged_records(spark, data_dir, reusable=True), outcomes
    )


def spend_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each record's spending mix relative to its peer group."""
    return with_anomaly_scores(inputs.load_ledger_features(spark, data_dir)).select(
        "row_id", "peer_group", "anomaly_score"
    )


def narrative_summaries(
    spark: SparkSession, data_dir: str, make_writer: WriterFactory | None = None
) -> DataFrame:
    """Generate a short briefing per High priority record, using the language model from `make_writer` or a template."""
    return generate_briefings(inputs.load_flagged_records(spark, data_dir), make_writer)
