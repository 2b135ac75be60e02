"""Distributed duplicate detection for large sets of fixed-width keys, without materializing a row per key.

Each shard sorts its distinct keys, range-partitions them into buckets and shuffles one packed binary value per bucket.
Each bucket returns one duplicate flag per key. A hot key reaches its bucket at most once per shard, and sorting makes
the packing and unpacking order deterministic across task retries.

Keys are rows of a two-dimensional array of uniformly distributed unsigned 64-bit integers.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlens.llm.batches import MAX_TASKS, parse_arrow_schema, to_record_batch
from spendlens.llm.words import buffer_to_binary_array, texts_to_buffer

_PACKED_KEYS_SCHEMA = "shard long, bucket long, packed binary"


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and the index of each input key in that array."""
    order = np.lexsort(keys.T[::-1])
    sorted_keys = keys[order]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = (sorted_keys[1:] != sorted_keys[:-1]).any(axis=1)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_keys[is_new], inverse


def find_duplicate_keys(
    sharded: DataFrame,
    key_fn: Callable[[pa.Table], np.ndarray],
    key_width: int,
    num_buckets: int,
) -> DataFrame:
    """Flag keys that occur in more than one shard, returning packed flags by `shard` for `duplicate_key_mask`.

    `key_fn` extracts the keys from a shard's rows. Each key consists of `key_width` integers.
    """
    schema = parse_arrow_schema(_PACKED_KEYS_SCHEMA)

    def pack_keys(rows: pa.Table) -> pa.Table:
        keys, _ = _unique_with_inverse(key_fn(rows))
        bucket_ids, starts = np.unique(
            (keys[:, 0] >> 32) * num_buckets >> 32, return_index=True
        )
        packed = buffer_to_binary_array(
            keys.ravel().view(np.uint8), np.append(starts, len(keys)) * 8 * key_width
        )
        return pa.table(
            to_record_batch(
                [
                    np.full(len(bucket_ids), rows["shard"][0].as_py()),
                    bucket_ids,
                    packed,
                ],
                schema,
            )
        )

    def flag_duplicates(rows: pa.Table) -> pa.Table:
        shard_ids, bucket_ids, packed = (
            column.combine_chunks() for column in rows.columns
        )
        data, offsets = texts_to_buffer(packed)
        _, inverse = _unique_with_inverse(data.view(np.uint64).reshape(-1, key_width))
        flags = (np.bincount(inverse) > 1)[inverse].view(np.uint8)
        return pa.table(
            to_record_batch(
                [
                    shard_ids,
                    bucket_ids,
                    buffer_to_binary_array(flags, offsets // (8 * key_width)),
                ],
                schema,
            )
        )

    packed_keys = sharded.groupBy("shard").applyInArrow(pack_keys, _PACKED_KEYS_SCHEMA)
    return (
        packed_keys.repartition(min(num_buckets, MAX_TASKS), "bucket")
        .groupBy("bucket")
        .applyInArrow(flag_duplicates, _PACKED_KEYS_SCHEMA)
    )


def duplicate_key_mask(keys: np.ndarray, flags: pa.Table) -> np.ndarray:
    """Return a mask of a shard's keys that are duplicated within or across shards.

    `flags` holds this shard's rows from `find_duplicate_keys`.
    """
    _, inverse = _unique_with_inverse(keys)
    in_other_shard, _ = texts_to_buffer(
        flags.sort_by("bucket")["packed"].combine_chunks()
    )
    return (in_other_shard.view(bool) | (np.bincount(inverse) > 1))[inverse]
