"""Skew-aware joins that check a table's size before broadcasting it and salt hot keys in shuffle joins.

All joins are null-safe: null keys match each other, as they do in `groupBy`.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64

from spendlens.distributed.checkpoints import Measured, checkpoint_with_stats
from spendlens.functions.text import identifier

# A key is hot if its row count exceeds both this threshold and half an average shuffle partition.
HOT_KEY_ROWS = 2_000
# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 20
# Narrow tables known to have at most this many rows are broadcast without a size check.
_SMALL_TABLE_ROWS = 10_000


def fits_broadcast(table: Measured) -> bool:
    """Whether a table is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = table.frame.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return table.byte_count <= int(number) * 1024 ** (
        "",
        "k",
        "m",
        "g",
        "t",
        "p",
    ).index(unit)


def broadcast_if_small(table: Measured) -> DataFrame:
    """Add a broadcast or merge hint based on measured size, as Spark's estimate can be far off. Assumes no hot keys."""
    return table.frame.hint("broadcast" if fits_broadcast(table) else "merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = " and ".join(
        f"{identifier(key)} <=> {identifier(alias)}"
        for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the row `count` per key from a sample. Estimates affect only load balancing, never results."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    return (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("count"))
    )


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> Measured:
    """Return the `_key_hash` of each hot key and its number of salt buckets, `_salts`.

    There are at most two hot keys per shuffle partition, so the result is always safe to broadcast.
    """
    conf = key_counts.sparkSession.conf
    adaptive_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        adaptive_partitions or conf.get("spark.sql.shuffle.partitions")
    )
    threshold = key_counts.selectExpr(
        f"greatest(sum(count) / {2 * num_partitions}, {HOT_KEY_ROWS})"
    ).scalar()
    hot_keys = key_counts.withColumn("_heat", col("count") / threshold).filter(
        "_heat > 1"
    )
    return checkpoint_with_stats(
        hot_keys.groupBy(xxhash64(*keys).alias("_key_hash")).agg(
            expr("ceil(4 * max(_heat)) as _salts")
        )
    )


def with_salt_count(
    df: DataFrame, hot_keys: Measured, keys: Sequence[str]
) -> DataFrame:
    """Add `_salts`, the number of salt buckets for each row's key (1 unless the key is hot)."""
    joined_df = df.join(
        broadcast(hot_keys.frame), xxhash64(*keys) == col("_key_hash"), "left"
    )
    return joined_df.drop("_key_hash").fillna({"_salts": 1})


def _add_salt(
    df: DataFrame, other: DataFrame, on: Sequence[str], hot_keys: Measured, name: str
) -> tuple[DataFrame, DataFrame]:
    """Add salt column `name`, spreading the hot-key rows of `df` across salts and replicating those of `other`."""
    salted_df = with_salt_count(df, hot_keys, on).withColumn(
        name, expr("if(_salts = 1, 0, pmod(xxhash64(*), _salts))")
    )
    replicated_df = with_salt_count(other, hot_keys, on).withColumn(
        name, expr("explode(sequence(0L, _salts - 1))")
    )
    return salted_df.drop("_salts"), replicated_df.drop("_salts")


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    key_counts: DataFrame | None = None,
    many_to_many: bool = False,
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of `df` to avoid skew.

    The salt is a hash of the row's content, so it is deterministic across task retries; rows should include an id
    to spread evenly. Join keys must have the same types on both sides. `key_counts` optionally gives the row `count`
    per key in `df`; without it, an extra scan of `df` estimates the counts. With `many_to_many` (inner joins only),
    the hot keys of `other` are salted as well.
    """
    if many_to_many and how != "inner":
        raise ValueError("Only an inner join can copy the rows of both sides")
    left_hot_keys = find_hot_keys(
        estimate_key_counts(df, on) if key_counts is None else key_counts, on
    )
    right_hot_keys = (
        find_hot_keys(estimate_key_counts(other, on), on) if many_to_many else None
    )
    salt_cols = []
    if left_hot_keys.row_count:
        df, other = _add_salt(df, other, on, left_hot_keys, "_salt")
        salt_cols.append("_salt")
    if right_hot_keys and right_hot_keys.row_count:
        other, df = _add_salt(other, df, on, right_hot_keys, "_other_salt")
        salt_cols.append("_other_salt")
    return null_safe_join(df, other.hint("merge"), [*on, *salt_cols], how).drop(
        *salt_cols
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    *,
    at_most: int | None = None,
    key_counts: DataFrame | None = None,
    many_to_many: bool = False,
) -> DataFrame:
    """Join a lookup table, broadcasting it if it is small enough and falling back to `salted_join` otherwise.

    The size check triggers a job. It is skipped if `at_most`, a known row-count bound for a narrow table, is small.
    """
    if at_most is not None and at_most <= _SMALL_TABLE_ROWS:
        return null_safe_join(df, broadcast(lookup), on, how)
    table = lookup if isinstance(lookup, Measured) else checkpoint_with_stats(lookup)
    if fits_broadcast(table):
        return null_safe_join(df, broadcast(table.frame), on, how)
    return salted_join(
        df, table.frame, on, how, key_counts=key_counts, many_to_many=many_to_many
    )
