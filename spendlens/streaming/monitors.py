"""Streaming aggregations. State size depends on the number of years, weeks or peer groups, not on input volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, trunc

from spendlens.functions.money import total_of
from spendlens.operators.cleaning import clean_fields, standardize_fields
from spendlens.operators.exceptions import (
    exception_count_aggregates,
    with_exception_flags,
)
from spendlens.operators.features import build_ledger_features, with_peer_groups
from spendlens.operators.peers import ZSCORE_COLUMN_BY_METRIC, population_stddev
from spendlens.streaming.job import StreamJob

# Partial aggregation happens before the shuffle, so a few partitions are enough for the final merge.
STATE_PARTITIONS = 8


class MonitorJob(StreamJob):
    """A job that writes a complete snapshot of its aggregate after every batch."""

    output_mode = "complete"

    def settings(self) -> dict[str, str]:
        # A stream's shuffle partition count is fixed at first start, and every partition writes state on every batch.
        conf_key = "spark.sql.shuffle.partitions"
        return {
            conf_key: str(min(int(self.spark.conf.get(conf_key)), STATE_PARTITIONS))
        }

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.is_replay("snapshots", batch_df, batch_id):
            self.table("snapshots").commit(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table("snapshots").latest()


class RunningTotals(MonitorJob):
    """Cleans incoming raw rows and sums spend and budget by financial year and peer group."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sum_exprs = map(
            total_of, ("total_spend", "total_budget", "uncapped_spend_total")
        )
        return (
            with_peer_groups(clean_fields(standardize_fields(stream_df)))
            .fillna({"financial_year": "unknown"})
            .groupBy("financial_year", "peer_group")
            .agg(count("*").alias("record_count"), *sum_exprs)
        )


class WeeklyQuality(MonitorJob):
    """Counts ledger records and data quality exceptions by publication week. Weeks start on Monday."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        week_start = trunc(col("published_at").cast("date"), "week").alias("week_start")
        flagged_df = with_exception_flags(build_ledger_features(stream_df))
        return flagged_df.groupBy(week_start).agg(
            count("*").alias("record_count"), *exception_count_aggregates()
        )


class PeerStatistics(MonitorJob):
    """Tracks the count, mean, standard deviation, min and max of each z-score metric by peer group."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            build_ledger_features(stream_df)
            .unpivot("peer_group", list(ZSCORE_COLUMN_BY_METRIC), "metric", "value")
            .groupBy("peer_group", "metric")
            .agg(
                count("value").alias("value_count"),
                avg("value").alias("mean_value"),
                population_stddev("value").alias("stddev_value"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
        )
