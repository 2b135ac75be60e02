"""Top-N selection and row numbering that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from spendlens.distributed.checkpoints import checkpoint, checkpoint_with_stats
from spendlens.distributed.joins import (
    broadcast_if_small,
    estimate_key_counts,
    find_hot_keys,
    lookup_join,
    null_safe_join,
    with_salt_count,
)
from spendlens.functions.text import identifier

Order = Sequence[Column | str]


def max_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` values per key (nulls lowest), plus any extra `aggregates`.

    Partial aggregation leaves one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [column for column in df.columns if column not in keys]
    agg_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row"), *aggregates
    )
    return agg_df.select(*keys, "_row.*", *agg_df.columns[len(keys) + 1 :])


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the group limit within each task before
    the shuffle. Larger limits use range-partitioned row numbering instead.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = df.withColumn(
            output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        numbered_df = with_row_number(df, keys, order_by, output_col)
    return numbered_df.filter(col(output_col) <= limit).withColumn(
        output_col, col(output_col).cast("long")
    )


def top_n_by_value(
    df: DataFrame, keys: Sequence[str], value_col: str, row_key: str, limit: int
) -> DataFrame:
    """Run `top_n_per_group` on large groups, ordered by `value_col` descending (nulls last), then unique `row_key`.

    Spark sorts each task's rows to apply the limit, which costs far more than a scan. To prune the input, a first
    pass hashes rows into buckets and takes each bucket's maximum. At least `limit` rows are at or above the
    `limit`-th largest maximum, so rows below that threshold can be filtered out before sorting.
    """
    bucket_maxima = df.groupBy(*keys, pmod(xxhash64(row_key), lit(4 * limit))).agg(
        F.max(value_col).alias("_floor")
    )
    thresholds = (
        top_n_per_group(bucket_maxima, keys, [desc("_floor")], limit)
        .filter(col("place") == limit)
        .select(*keys, "_floor")
    )
    candidates = lookup_join(df, thresholds, keys, "left").filter(
        f"_floor is null or {identifier(value_col)} >= _floor"
    )
    return top_n_per_group(
        candidates.drop("_floor"), keys, [desc(value_col), row_key], limit
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    group_size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within a few large groups, or across the whole table. `order_by` must have no ties.

    A window would sort each group in one task. Instead, rows are range-partitioned by the sort order and numbered
    within each partition; an offset per partition and group then converts that to the row number in the group.
    Range boundaries are sampled, so the checkpoint is needed to keep rows and offsets consistent after a retry.
    If given, `group_size_col` names an extra column holding the group's row count.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned_df = checkpoint(
        partitioned_df.selectExpr(
            "*",
            "spark_partition_id() as _range",
            "monotonically_increasing_id() as _id",
            "0 as _table",
        )
    )
    partition_stats = partitioned_df.groupBy("_table", *keys, "_range").agg(
        expr("min(_id) as _first"), expr("count(*) as _rows")
    )
    running_window = Window.partitionBy("_table", *keys).orderBy("_range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        *keys,
        "_range",
        (F.sum("_rows").over(running_window) - expr("_rows + _first - 1")).alias(
            "_offset"
        ),
        *(
            [F.sum("_rows").over(group_window).alias(group_size_col)]
            if group_size_col
            else []
        ),
    )
    # Without keys there is one offset per partition. No join key can be hot, as each is confined to one partition.
    offsets = (
        broadcast_if_small(checkpoint_with_stats(offsets))
        if keys
        else broadcast(offsets)
    )
    joined_df = null_safe_join(partitioned_df, offsets, ["_range", *keys])
    return joined_df.withColumn(output_col, expr("_id + _offset")).drop(
        "_table", "_range", "_id", "_offset"
    )


def with_row_number_and_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    offset_cols: dict[str, tuple[str, int]],
) -> DataFrame:
    """Add a 1-based row number and lag/lead columns per key. `order_by` must have no ties.

    `offset_cols` maps each new column to a source column and an offset: -1 for the previous row, 1 for the next.
    Intended for many small groups: these use a window, and only hot keys use range-partitioned numbering.
    """

    def number_by_window(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        lead_cols = {
            new_col: lead(source_col, offset).over(window)
            for new_col, (source_col, offset) in offset_cols.items()
        }
        return input_df.withColumns(
            {output_col: row_number().over(window).cast("long"), **lead_cols}
        )

    def number_by_range(input_df: DataFrame) -> DataFrame:
        result = numbered_df = with_row_number(input_df, keys, order_by, output_col)
        for new_col, (source_col, offset) in offset_cols.items():
            shifted_df = numbered_df.select(
                *keys,
                (col(output_col) - offset).alias(output_col),
                col(source_col).alias(new_col),
            )
            result = null_safe_join(result, shifted_df, [*keys, output_col], "left")
        return result

    hot_keys = find_hot_keys(estimate_key_counts(df, keys), keys)
    if not hot_keys.row_count:
        return number_by_window(df)
    flagged_df = with_salt_count(df, hot_keys, keys)
    regular_df, skewed_df = (
        flagged_df.filter(condition).drop("_salts")
        for condition in ("_salts = 1", "_salts > 1")
    )
    return number_by_window(regular_df).unionByName(number_by_range(skewed_df))
