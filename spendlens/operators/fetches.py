"""Validate download attempts as CSV, parse their records and compare file versions over time.

A fetch has a `file_id`, `source_url`, `fetched_at`, `http_status` and `body`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    is_valid_utf8,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from spendlens.distributed.checkpoints import checkpoint, checkpoint_with_stats
from spendlens.distributed.joins import broadcast_if_small
from spendlens.distributed.ordering import max_by_key, with_row_number_and_offsets
from spendlens.functions import csv_text
from spendlens.functions.evaluation import with_column_evaluated_once

LOADED = "loaded"
# Sort key that orders a URL's fetches from oldest to newest.
FETCH_ORDER_COLUMNS = ("fetched_at", "file_id")
LARGE_FILE_BYTES = 1 << 20
_FETCH_SUCCEEDED_SQL = "(http_status <=> 200 and body is not null)"


def with_header_texts(files: DataFrame) -> DataFrame:
    return files.withColumn("header_texts", csv_text.header_texts("body"))


def with_load_status(fetches: DataFrame) -> DataFrame:
    """Add `header_texts` and `status`, which is `LOADED` if the whole file is valid, or else the failure reason."""
    status = (
        when(~expr(_FETCH_SUCCEEDED_SQL), "not_fetched")
        .when(~is_valid_utf8("body"), "not_utf8")
        .when(csv_text.is_blank("body"), "empty")
        .when(csv_text.is_well_formed("body", "header_texts"), LOADED)
        .when(csv_text.has_balanced_quotes("body"), "long_row")
        .otherwise("open_quote")
    )
    return with_column_evaluated_once(with_header_texts(fetches), "status", status)


def filter_loaded(files: DataFrame) -> DataFrame:
    return files.filter(col("status") == LOADED)


def filter_not_loaded(files: DataFrame) -> DataFrame:
    return files.filter(col("status") != LOADED)


def get_loaded_files(fetches: DataFrame) -> DataFrame:
    """Return the fetches that load successfully, with their `header_texts`."""
    return filter_loaded(with_load_status(fetches))


def parse_file_records(
    files: DataFrame, keep_columns: Sequence[str], *, with_header: bool = False
) -> DataFrame:
    """Parse loaded files into one row per record, with `keep_columns`, a 1-based `record_no` and the parsed `cells`.

    A large file is split into records by a single task, then repartitioned to parallelise the far more expensive cell
    parsing. Records of smaller files are not shuffled. `with_header` includes each file's header as record 0.
    """

    def explode_records(condition: Column) -> DataFrame:
        exploded = posexplode(csv_text.split_records("body")).alias(
            "record_no", "record"
        )
        return (
            files.filter(condition)
            .select(*keep_columns, exploded)
            .filter(col("record_no") >= (0 if with_header else 1))
        )

    is_large = octet_length("body") > LARGE_FILE_BYTES
    # An explicit partition count stops AQE from coalescing partitions by byte size, a poor proxy for parsing cost.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    records = explode_records(~is_large).union(
        explode_records(is_large).repartition(num_partitions, "record_no")
    )
    parsed = with_column_evaluated_once(
        records, "cells", csv_text.parse_record("record")
    )
    return parsed.select(*keep_columns, col("record_no").cast("long"), "cells")


def extract_raw_records(files: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Split loaded files into one row per record, with its `record_no`, starting `line_no` and raw `record_text`."""
    raw_records = arrays_zip(
        csv_text.record_line_numbers("body").alias("line_no"),
        csv_text.split_records("body").alias("text"),
    )
    records = files.select(
        *keep_columns, posexplode(raw_records).alias("place", "printed")
    ).filter("place > 0")
    return records.selectExpr(
        *keep_columns,
        "bigint(place) as record_no",
        "printed.line_no",
        "printed.text as record_text",
    )


def build_load_report(fetches: DataFrame) -> DataFrame:
    """Return each fetch without its `body`, adding its `status` and, for loaded files, column and record counts."""
    is_loaded = col("status") == LOADED
    counts = {
        "column_count": when(is_loaded, size("header_texts")).cast("long"),
        "record_count": when(is_loaded, size(csv_text.split_records("body")) - 1).cast(
            "long"
        ),
    }
    return with_load_status(fetches).withColumns(counts).drop("body", "header_texts")


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each URL's `attempt_count`, with the timestamp and id of its latest successful fetch, if any."""
    success_key = when(expr(_FETCH_SUCCEEDED_SQL), struct(*FETCH_ORDER_COLUMNS))
    attempts_by_url = with_column_evaluated_once(
        fetches, "success", success_key
    ).groupBy("source_url")
    latest_fetches = attempts_by_url.agg(
        count("*").alias("attempt_count"), F.max("success").alias("latest")
    )
    return latest_fetches.select("source_url", "attempt_count", "latest.*")


def link_status() -> Column:
    """Derive a link's download state from the `status` of its selected fetch, which is null if none was attempted."""
    return (
        when(col("status").isNull(), "never_fetched")
        .when(col("status") == "not_fetched", "failed")
        .when(col("status") != LOADED, "rejected")
        .otherwise(LOADED)
    )


def compute_download_coverage(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Report whether each linked or fetched URL's records are included in the audit, or which stage excluded them."""
    selected_fetches = max_by_key(
        build_load_report(fetches).select(
            "source_url", *FETCH_ORDER_COLUMNS, "status", "record_count"
        ),
        ["source_url"],
        [col("status") != "not_fetched", *FETCH_ORDER_COLUMNS],
        count("*").alias("attempt_count"),
    )
    state = when(col("linked").isNull(), "unlinked").otherwise(link_status())
    return selected_fetches.join(
        links.select("source_url", lit(True).alias("linked")), "source_url", "full"
    ).select(
        "source_url",
        expr("coalesce(attempt_count, 0) as attempt_count"),
        expr("if(status != 'not_fetched', file_id, null) as file_id"),
        state.alias("state"),
        expr("if(linked, coalesce(record_count, 0), 0) as record_count"),
    )


def _hash_texts(texts: Column) -> Column:
    return unhex(sha2(to_json(texts), 256))


def _count_record_overlaps(files: DataFrame) -> DataFrame:
    """For each file with a previous version, count records in that version (`before`), this one (`after`) and both (`kept`)."""
    padded_cells = expr(
        "concat(cells, array_repeat(string(null), width - size(cells)))"
    )
    # Each record is used in two comparisons: as the new side for its own file, and as the old side for the next file.
    sides_sql = "stack(2, if(version_no > 1, file_id, null), true, next_file_id, false) as (file_id, later)"
    return (
        parse_file_records(files, ["file_id", "version_no", "next_file_id", "width"])
        .withColumn("record", _hash_texts(padded_cells))
        .selectExpr("record", sides_sql)
        .filter("file_id is not null")
        .groupBy("file_id", "record")
        .agg(expr("count_if(not later) as before"), expr("count_if(later) as after"))
        .groupBy("file_id")
        .agg(
            *map(
                expr,
                (
                    "sum(before) as before",
                    "sum(after) as after",
                    "sum(least(before, after)) as kept",
                ),
            )
        )
    )


def republished_files(fetches: DataFrame) -> DataFrame:
    """Compare each loaded file with the previous version from the same URL, treating records as multisets.

    Only files with a previous or next version are split into records, and only the record hashes are shuffled.
    """
    versions = get_loaded_files(fetches).select(
        "source_url",
        *FETCH_ORDER_COLUMNS,
        _hash_texts(col("header_texts")).alias("header"),
        size("header_texts").alias("width"),
    )
    offset_columns = {
        "previous_file_id": ("file_id", -1),
        "old_header": ("header", -1),
        "next_file_id": ("file_id", 1),
    }
    numbered_versions = with_row_number_and_offsets(
        checkpoint(versions),
        ["source_url"],
        FETCH_ORDER_COLUMNS,
        "version_no",
        offset_columns,
    )
    versions_to_compare = checkpoint_with_stats(
        numbered_versions.filter("coalesce(previous_file_id, next_file_id) is not null")
    )
    overlaps = _count_record_overlaps(
        fetches.select("file_id", "body").join(
            broadcast_if_small(versions_to_compare), "file_id"
        )
    )
    return (
        versions_to_compare.frame.filter("version_no > 1")
        .join(overlaps.hint("merge"), "file_id", "left")
        .selectExpr(
            "file_id",
            "source_url",
            "previous_file_id",
            "header != old_header as header_changed",
            "coalesce(kept, 0) as records_kept",
            "coalesce(after - kept, 0) as records_added",
            "coalesce(before - kept, 0) as records_removed",
        )
    )
