"""Base class for streaming jobs, providing an output directory, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendlens.session import with_settings
from spendlens.sources.filesystem import join_path
from spendlens.sources.versioned import VersionedTable


class StreamJob(ABC):
    """A job that transforms a stream and writes each micro-batch through `foreachBatch`.

    On restart, Spark replays the unfinished batch with the same batch ID. Tables use that ID as their
    version, so every batch is written exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, join_path(self.folder, name))

    def is_replay(self, table_name: str, batch_df: DataFrame, batch_id: int) -> bool:
        """Return whether the batch is already committed. If so, write it to a no-op sink so Spark saves its state."""
        if is_committed := self.table(table_name).has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        return is_committed

    def settings(self) -> dict[str, str]:
        """Return Spark config overrides that apply only to this stream."""
        return {}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch. Safe to call while the job is running."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval`, such as '1 minute'. If omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            with_settings(self.transform(stream_df), self.settings())
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", join_path(self.folder, "progress"))
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, then return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
