"""Streaming jobs for the corrections feed, which has late events and at-least-once delivery.

Events are deduplicated on `change_id`. With no watermark, the deduplication state grows with the feed, so it is
kept on disk in RocksDB, with changelog checkpointing so that each batch saves only its state changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.distributed.checkpoints import checkpoint
from spendlens.distributed.ordering import max_by_key
from spendlens.operators.features import build_ledger_features
from spendlens.operators.flags import FLAGS, filter_by_priority
from spendlens.operators.restatements import (
    CHANGE_ORDER_COLUMNS,
    summarize_changes,
    filter_invalid_changes,
    valid_changes,
)
from spendlens.operators.scoring import flag_new_records
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds
from spendlens.sources.versioned import BatchTable
from spendlens.streaming.job import StreamJob

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"


class _CorrectionsJob(StreamJob):
    def settings(self) -> dict[str, str]:
        return {
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        }


def _get_latest_per_record(changes: DataFrame) -> DataFrame:
    renamed_df = changes.withColumnRenamed("change_count", "counted")
    return max_by_key(
        renamed_df,
        ["row_id"],
        CHANGE_ORDER_COLUMNS,
        F.sum("counted").alias("change_count"),
    ).drop("counted")


class LatestCorrections(_CorrectionsJob):
    """Tracks the latest change and the change count for each record, and quarantines invalid changes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._latest = BatchTable(
            self.table("latest_corrections"), _get_latest_per_record
        )
        self._quarantine = BatchTable(self.table("quarantine"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["change_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = checkpoint(batch_df)
        self._quarantine.add(filter_invalid_changes(changes), batch_id)
        self._latest.add(
            summarize_changes(changes).selectExpr("*", "1L as change_count"), batch_id
        )

    def result(self) -> DataFrame:
        return self._latest.read()

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid changes with their rejection `reason`."""
        return self._quarantine.read()


class RiskAlerts(_CorrectionsJob):
    """Emits one alert for each upsert that scores High priority against its peer group in a static ledger.

    The ledger is aggregated to eight baseline rows at startup, and only alerts enter the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ledger_df: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.ledger = ledger_df
        self.thresholds = thresholds
        self._alerts = BatchTable(self.table("alerts"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        upserts_df = build_ledger_features(
            valid_changes(stream_df).filter("change_type = 'upsert'")
        )
        alerts_df = filter_by_priority(
            flag_new_records(
                upserts_df, build_ledger_features(self.ledger), self.thresholds
            ),
            "High",
        )
        return alerts_df.select(
            "change_id", "row_id", "peer_group", *FLAGS, "risk_flag_count"
        ).dropDuplicates(["change_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.is_replay("alerts", batch_df, batch_id):
            self._alerts.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()
