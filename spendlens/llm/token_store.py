"""Parquet storage for a tokenized corpus, using list columns and supporting selective reads of tokens or metadata.

`<store>/documents` has one row per document in ascending `doc_id` order, with one file per shard. `<store>/shards` has
one row per shard with its offset in the global token stream; it is written last, so an interrupted write leaves no
readable store. Token ids are dictionary encoded, and the ascending ids and offsets are delta encoded. Row groups and
pages are small and have min/max statistics, so readers can skip the pages they do not need.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct, xxhash64
from pyspark.sql.types import StructType

from spendlens.llm.batches import (
    MAX_TASKS,
    parse_arrow_schema,
    to_list_array,
    list_offsets,
    compute_partition_count,
    to_record_batch,
    iter_slices,
    total_text_bytes,
    sanitize_text,
)
from spendlens.llm.tokenizing import (
    ENCODE_SLICE_BYTES,
    TextEncoder,
    library_ids,
    load_tokenizer,
)
from spendlens.sources.filesystem import join_path

_TOKEN_SCHEMA = "shard_start long, shard_end long, token_ids array<int>"


@dataclass(frozen=True)
class StoreLayout:
    """Target sizes for the input text per file and for Parquet row groups and pages."""

    shard_text_bytes: int = 64 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str | int]:
        # In format version 2, integer columns without a dictionary are delta encoded.
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.enable.dictionary": "true",
            **{
                f"parquet.enable.dictionary#{name}": "false"
                for name in ("doc_id", "shard_start", "shard_end")
            },
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token store at `path`."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        """Return each `shard` with its `first_doc_id`, `last_doc_id`, `n_documents`, `n_tokens` and `tokens_before`."""
        return self.spark.read.parquet(join_path(self.path, "shards"))

    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(join_path(self.path, "documents"))

    def _placed(self, df: DataFrame) -> DataFrame:
        # Spark has size statistics for both sides and shard sizes are bounded, so a broadcast or shuffle join is safe.
        return df.join(
            self.shards().select("shard", "tokens_before"), "shard"
        ).selectExpr(
            "doc_id",
            "tokens_before + shard_start as start",
            "shard_end - shard_start as n_tokens",
            "token_ids",
            *(["metadata"] if "metadata" in df.columns else []),
        )

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its `start` offset in the token stream, `n_tokens`, `token_ids` and any `metadata`.

        Filters on `doc_id` skip row groups and pages, and tokens are read only if `token_ids` is selected.
        """
        return self._placed(self._rows())

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return each `doc_id` overlapping the token range `[start, end)`, with its slice's `start` and `token_ids`."""
        overlapping = self.shards().filter(
            f"greatest(tokens_before, {start}) < least(tokens_before + n_tokens, {end})"
        )
        first_shard, last_shard = overlapping.agg(
            *(agg_fn(struct("shard", "tokens_before")) for agg_fn in (F.min, F.max))
        ).first()
        predicate = "false"
        if first_shard is not None:
            predicate = f"""shard between {first_shard.shard} and {last_shard.shard}
                and (shard > {first_shard.shard} or shard_end > {start - first_shard.tokens_before})
                and (shard < {last_shard.shard} or shard_start < {end - last_shard.tokens_before})"""
        slice_start = f"greatest(start, {start})"
        return self._placed(self._rows().filter(predicate)).selectExpr(
            "doc_id",
            f"{slice_start} as start",
            f"slice(token_ids, {slice_start} - start + 1, least(start + n_tokens, {end}) - {slice_start}) as token_ids",
        )


def _tokenize_partitions(
    sorted_df: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Replace `text` with its token ids and their start and end offsets within the partition."""
    encoder = TextEncoder(partial(library_ids, load_tokenizer(tokenizer_path)))
    schema = parse_arrow_schema(_TOKEN_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_slices(batch, ENCODE_SLICE_BYTES)
        ):
            ids = encoder(chunk["text"])
            offsets = list_offsets(ids)
            stream = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            tokens = to_record_batch(
                [
                    tokens_written + offsets[:-1],
                    tokens_written + offsets[1:],
                    to_list_array(offsets, stream),
                ],
                schema,
            )
            passthrough = chunk.drop_columns("text")
            yield pa.record_batch(
                passthrough.columns + tokens.columns,
                passthrough.column_names + tokens.column_names,
            )
            tokens_written += len(stream)

    return sorted_df.mapInArrow(
        tokenize,
        StructType(
            [*sorted_df.drop("text").schema, *StructType.fromDDL(_TOKEN_SCHEMA)]
        ),
    )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: StoreLayout = StoreLayout(),
) -> TokenStore:
    """Tokenize each full `text`, append `end_id`, and write a new store at `path`, which must not already contain one.

    The `metadata` columns are stored in a struct of that name, and other columns are dropped. A null or empty text is
    stored as `end_id` alone. Null ids sort first; rows that share a `doc_id` are all stored, ordered by a hash of
    their text. An empty input produces an empty store. Texts are shuffled once, before tokenization.
    """
    metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
    df = docs.select("doc_id", sanitize_text().alias("text"), *metadata_cols)
    sort_keys = ["doc_id", xxhash64("text")]
    num_shards = compute_partition_count(
        docs, total_text_bytes(docs), layout.shard_text_bytes
    )
    sorted_df = df.repartitionByRange(min(num_shards, MAX_TASKS), *sort_keys)
    sorted_df = sorted_df.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    tokens = _tokenize_partitions(sorted_df, tokenizer_path, end_id)
    tokens.write.options(**layout.writer_options()).parquet(
        join_path(path, "documents")
    )

    spark = docs.sparkSession
    shards = spark.read.parquet(join_path(path, "documents")).groupBy("shard")
    shards = shards.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.max("shard_end").alias("n_tokens"),
    )
    # An unpartitioned window is safe here because there is only one small row per file.
    tokens_before = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("tokens_before", tokens_before).write.parquet(
        join_path(path, "shards")
    )
    return TokenStore(spark, path)
