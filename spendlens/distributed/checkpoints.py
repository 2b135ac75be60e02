"""Checkpointing to shared storage, to truncate lineage and let intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from spendlens.functions.text import identifier

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="spendlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no explicit output directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/spendlens/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(
    df: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Checkpoint a DataFrame as compressed Parquet, for wide tables that benefit from column pruning downstream.

    `df` is computed in its own session. The result is read back in `target_session`, which defaults to that session.
    """
    spark = target_session or df.sparkSession
    path = new_work_dir(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its size statistics."""

    frame: DataFrame
    row_count: int
    byte_count: int

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Measured":
        """Apply a transform that only filters rows or drops or renames columns. The statistics become upper bounds."""
        return replace(self, frame=transform(self.frame))


def _field_size_sql(field: StructField) -> str:
    name = identifier(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"8L + 8L * coalesce(octet_length(string({name})), 0)"
    return "8L"


def checkpoint_with_stats(df: DataFrame) -> Measured:
    """Checkpoint a DataFrame, counting its rows and bytes in the same job."""
    observation = Observation()
    row_size_sql = " + ".join(map(_field_size_sql, df.schema.fields))
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            expr("count(*) as row_count"),
            expr(f"coalesce(sum({row_size_sql}), 0) as byte_count"),
        )
    )
    return Measured(checkpointed_df, **observation.get)
