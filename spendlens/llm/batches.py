"""Helpers for running NumPy and Arrow code on size-limited batches within Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.session import with_settings

_BATCH_BYTES = 3 << 20
SLICE_BYTES = 2 << 20
_SLICE_ROWS = 10_000
# Spark scales poorly beyond this many shuffle partitions. Above it, each task processes several chunks sequentially.
MAX_TASKS = 200_000

Columns = Sequence[pa.Array | np.ndarray | list]


def with_small_batch_size(df: DataFrame) -> DataFrame:
    """Use Arrow and Parquet batches of a few megabytes for jobs on `df`. Spark's defaults assume small rows."""
    arrow_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    parquet_key = "spark.sql.parquet.columnarReaderBatchSize"
    return with_settings(df, {arrow_key: str(_BATCH_BYTES), parquet_key: "512"})


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the `text` column in bytes. Triggers a full scan."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def compute_partition_count(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return how many partitions of about `partition_size` hold `total_size`, but at least the default parallelism."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        -(-total_size // partition_size),
    )


def iter_slices(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield all rows in order, in non-empty slices of at most `max_bytes`. An oversized row gets its own slice."""
    if len(batch) > _SLICE_ROWS or (len(batch) > 1 and batch.nbytes > max_bytes):
        midpoint = len(batch) // 2
        yield from iter_slices(batch.slice(0, midpoint), max_bytes)
        yield from iter_slices(batch.slice(midpoint), max_bytes)
    elif len(batch):
        yield batch


def parse_arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow form of a column list in SQL, such as "doc_id long, text string"."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from `columns`, casting each to its type in `schema`."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    func: Callable[..., Columns],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the `output_ddl` columns by calling `func` with one Arrow array per input. Other columns stay in the JVM."""
    schema = parse_arrow_schema(output_ddl)

    @arrow_udf(StructType.fromDDL(output_ddl))
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, slice_bytes):
                yield to_record_batch(func(*chunk.flatten()), schema).to_struct_array()
        # The Python worker is reused and would otherwise hold this memory during other stages.
        pa.default_memory_pool().release_unused()

    result = compute_columns(struct(*input_cols))
    return df.withColumns({name: result[name] for name in schema.names})


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last group."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of each list within `lists.flatten()`. Null lists are treated as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
