"""Streaming ingestion and cleaning of fetched annual files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from spendlens.distributed.checkpoints import checkpoint
from spendlens.functions.money import total_of
from spendlens.operators.fetches import filter_loaded, with_load_status
from spendlens.plans.incremental_load import clean_files
from spendlens.sources.tables import ensure_min_partitions
from spendlens.sources.versioned import BatchTable
from spendlens.streaming.job import StreamJob


class FileIngest(StreamJob):
    """Stateless job that appends cleaned records from successfully loaded files and logs every fetch.

    The column layout is resolved per file, so schema drift does not require a restart.
    """

    def __init__(self, spark: SparkSession, folder: str, aliases_df: DataFrame):
        super().__init__(spark, folder)
        self.aliases = aliases_df
        self._records, self._log = BatchTable(
            self.table("cleaned_records")
        ), BatchTable(self.table("file_log"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = with_load_status(ensure_min_partitions(batch_df))
        records_df = checkpoint(clean_files(filter_loaded(files_df), self.aliases))
        self._records.add(records_df, batch_id)
        file_stats_df = records_df.groupBy("file_id").agg(
            count("*").alias("record_count"), total_of("total_spend")
        )
        log_df = files_df.select("file_id", "status").join(
            file_stats_df.hint("merge"), "file_id", "left"
        )
        self._log.add(log_df.fillna(0), batch_id)

    def result(self) -> DataFrame:
        """Return the load `status`, stored record count and total spend for each fetch."""
        return self._log.read()

    def records(self) -> DataFrame:
        return self._records.read()
