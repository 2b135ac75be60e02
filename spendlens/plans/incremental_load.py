"""Incrementally load the cleaned table, parsing only new downloads on each scheduled run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from spendlens.distributed.checkpoints import checkpoint, checkpoint_with_stats
from spendlens.distributed.joins import broadcast_if_small, lookup_join
from spendlens.distributed.ordering import max_by_key
from spendlens.operators.cleaning import clean_fields, add_missing_text_fields
from spendlens.operators.fetches import (
    FETCH_ORDER_COLUMNS,
    filter_loaded,
    with_header_texts,
    with_load_status,
)
from spendlens.operators.layouts import whole_records, with_layouts
from spendlens.sources.filesystem import join_path
from spendlens.sources.versioned import BatchTable, VersionedTable

_FETCH_LOG_COLUMNS = ("source_url", *FETCH_ORDER_COLUMNS, "status")


def clean_files(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Parse loaded files into cleaned records, including `file_id`, `source_url`, `record_no` and `other_fields`."""
    records = whole_records(with_layouts(files, aliases), ["file_id", "source_url"])
    return clean_fields(add_missing_text_fields(records.drop("cells")))


def _drop_superseded_records(records: DataFrame, log: DataFrame) -> DataFrame:
    superseded_files = log.selectExpr(
        "replaces_file_id as file_id", "true as replaced"
    ).dropna()
    return (
        lookup_join(records, superseded_files, ["file_id"], "left")
        .filter("replaced is null")
        .drop("replaced")
    )


class CleanedFileStore:
    """Store the cleaned records of the latest readable file per URL, along with a log of all processed fetches.

    Each run commits its records together with its log entries, which also identify the files they supersede. A
    republished file's records are therefore replaced atomically, and an interrupted run leaves the store unchanged.
    Superseded records are dropped when runs are compacted.
    """

    def __init__(self, spark: SparkSession, base_dir: str, fan_in: int = 16):
        self._runs = BatchTable(
            VersionedTable(spark, join_path(base_dir, "load_runs")), fan_in=fan_in
        )

    def load(self, fetches: DataFrame, aliases: DataFrame) -> None:
        """Load the fetches that no earlier run has processed.

        New fetches are identified by ID alone, so previously processed file bodies are not shuffled.
        """
        table = self._runs.table
        version = len(table.versions())
        log = self.log() if version else None
        if log is not None:
            new_ids = checkpoint_with_stats(
                fetches.select("file_id").join(
                    log.select("file_id"), "file_id", "left_anti"
                )
            )
            if not new_ids.row_count:
                return
            # IDs mostly increase over time, so a range filter lets the scan skip files from earlier runs.
            in_range = col("file_id").between(
                *new_ids.frame.agg(F.min("file_id"), F.max("file_id")).first()
            )
            fetches = fetches.filter(in_range).join(
                broadcast_if_small(new_ids), "file_id", "left_semi"
            )
        new_fetches = checkpoint(with_load_status(fetches).select(*_FETCH_LOG_COLUMNS))

        all_fetches = new_fetches.withColumn("is_new", lit(True))
        if log is not None:
            all_fetches = all_fetches.unionByName(
                log.select(*_FETCH_LOG_COLUMNS, lit(False).alias("is_new"))
            )
        previous_file_id = F.max(when(~col("is_new"), struct(*FETCH_ORDER_COLUMNS)))[
            "file_id"
        ].alias("replaces_file_id")
        latest = max_by_key(
            filter_loaded(all_fetches),
            ["source_url"],
            FETCH_ORDER_COLUMNS,
            previous_file_id,
        )
        files_to_load = broadcast_if_small(
            checkpoint_with_stats(
                latest.filter("is_new").select("file_id", "replaces_file_id")
            )
        )

        records = clean_files(
            with_header_texts(fetches.join(files_to_load, "file_id", "left_semi")),
            aliases,
        )
        log_entries = new_fetches.join(files_to_load, "file_id", "left")
        if versions_to_compact := self._runs.taken_in_by(version):
            log_entries = log_entries.unionByName(
                table.read(versions_to_compact, "log")
            )
            records = records.unionByName(
                _drop_superseded_records(
                    table.read(versions_to_compact, "records"), log_entries
                )
            )

        def write_version(version_dir: str) -> None:
            records.write.parquet(join_path(version_dir, "records"))
            log_entries.write.parquet(join_path(version_dir, "log"))

        table.commit_with(write_version, version)

    def backfill(self, fetches: DataFrame, aliases: DataFrame, runs: int) -> None:
        """Load a backlog in `runs` equal intervals of fetch time, so a failure loses at most one interval's work."""
        start_time, end_time = fetches.agg(
            F.min("fetched_at"), F.max("fetched_at")
        ).first()
        for run in range(1, runs if start_time else 0):
            cutoff = lit(
                (start_time + (end_time - start_time) * run / runs).isoformat()
            ).cast(fetches.schema["fetched_at"].dataType)
            self.load(fetches.filter(col("fetched_at") <= cutoff), aliases)
        self.load(fetches, aliases)

    def log(self) -> DataFrame:
        """Return every processed fetch with its load `status`, which holds the reason if the file was rejected."""
        return self._runs.read(part="log")

    def records(self) -> DataFrame:
        """Return the cleaned table as of the last completed run."""
        versions = self._runs.current_versions()
        return _drop_superseded_records(
            *(self._runs.table.read(versions, part) for part in ("records", "log"))
        )
