"""Queries that run a streaming job until it has processed all available data in an input table.

When rerun with the same `output_dir`, they resume from the checkpoint and process only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from spendlens.distributed.checkpoints import new_work_dir
from spendlens.queries import inputs
from spendlens.sources.tables import read_table_stream
from spendlens.streaming.corrections import LatestCorrections, RiskAlerts
from spendlens.streaming.file_ingest import FileIngest
from spendlens.streaming.monitors import PeerStatistics, RunningTotals, WeeklyQuality


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream and clean `fetched_files`, and return each file's status, record count and total spend."""
    job = FileIngest(
        spark,
        output_dir or new_work_dir(spark, "file-ingest"),
        inputs.aliases(spark, data_dir),
    )
    return job.catch_up(read_table_stream(spark, data_dir, "fetched_files"))


def stream_clean_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream and clean `raw_returns`, and return the running totals by year and peer group."""
    job = RunningTotals(spark, output_dir or new_work_dir(spark, "running-totals"))
    return job.catch_up(read_table_stream(spark, data_dir, "raw_returns"))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream `spend_ledger` and return the data quality exceptions per publication week."""
    job = WeeklyQuality(spark, output_dir or new_work_dir(spark, "weekly-quality"))
    return job.catch_up(read_table_stream(spark, data_dir, "spend_ledger"))


def stream_peer_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream `spend_ledger` and return each peer group's running means and standard deviations."""
    job = PeerStatistics(spark, output_dir or new_work_dir(spark, "peer-statistics"))
    return job.catch_up(read_table_stream(spark, data_dir, "spend_ledger"))


def stream_restatement_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream `restatements` and return the latest correction for each record."""
    job = LatestCorrections(
        spark, output_dir or new_work_dir(spark, "latest-corrections")
    )
    return job.catch_up(read_table_stream(spark, data_dir, "restatements"))


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream `restatements` and return the changes that score as High priority against `spend_ledger`."""
    job = RiskAlerts(
        spark,
        output_dir or new_work_dir(spark, "risk-alerts"),
        inputs.ledger(spark, data_dir),
    )
    return job.catch_up(read_table_stream(spark, data_dir, "restatements"))
