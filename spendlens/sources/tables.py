"""Parquet I/O for input tables, stored as `<folder>/<name>.parquet`, and versioned job outputs."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.filesystem import join_path
from spendlens.sources.versioned import VersionedTable


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half of the cores, ahead of expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def write_output_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a job's output as a new table version and read it back. It supersedes earlier versions once committed."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        VersionedTable(spark, join_path(folder, name)).commit(df)
    )


def read_output_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest committed version of an output table."""
    return VersionedTable(spark, join_path(folder, name)).latest()


def read_table_stream(
    spark: SparkSession, folder: str, name: str, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table's existing and newly added files as a stream."""
    schema = read_table(spark, folder, name).schema
    # A literal path must be a directory, whereas a glob also matches single-file tables.
    glob_pattern = table_path(folder, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(glob_pattern)
    )
