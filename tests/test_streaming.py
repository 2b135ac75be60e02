"""Test each stream with out-of-order input batches and one injected failure between a batch's write and commit."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spendlens.queries.catalog import QUERIES
from spendlens.queries.sql import render_sql
from spendlens.sources.tables import read_table_stream
from spendlens.streaming.corrections import LatestCorrections
from spendlens.streaming.monitors import WeeklyQuality
from tests.helpers import (
    build_arrow_table,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    read_table_rows,
)
from tests.odd_tables import SCHEMAS


def deliver_in_batches(source_dir, live_dir, table_name):
    """Copy the other tables to `live_dir`, then write a third of `table_name` per iteration and yield its row count."""
    shutil.copytree(
        source_dir, live_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    table_dir = Path(live_dir, f"{table_name}.parquet")
    table_dir.mkdir()
    rows = read_table_rows(source_dir, table_name)
    random.Random(0).shuffle(rows)
    for batch_id in range(3):
        pq.write_table(
            build_arrow_table(rows[batch_id::3], SCHEMAS[table_name]),
            table_dir / "_arriving",
        )
        (table_dir / "_arriving").rename(table_dir / f"piece-{batch_id}.parquet")
        yield len(rows[batch_id::3])


@pytest.mark.parametrize(
    "name, input_table, last_written",
    [
        ("stream_file_ingest", "fetched_files", "file_log"),
        ("stream_clean_totals", "raw_returns", "snapshots"),
        ("stream_quality_monitor", "spend_ledger", "snapshots"),
        ("stream_peer_statistics", "spend_ledger", "snapshots"),
        ("stream_restatement_upserts", "restatements", "latest_corrections"),
        ("stream_risk_alerts", "restatements", "alerts"),
    ],
)
def test_stream_processes_input_exactly_once_after_restart(
    spark, odd_dir, tmp_path, stop_at_commit, name, input_table, last_written
):
    def run_stream():
        return QUERIES[name](spark, str(tmp_path / "live"), str(tmp_path / "job"))

    batches = deliver_in_batches(odd_dir, tmp_path / "live", input_table)
    next(batches)
    run_stream()
    next(batches)
    with stop_at_commit(last_written):
        run_stream()
    next(batches)
    run_stream()
    assert_same_rows(run_stream(), connect_duckdb(odd_dir).sql(render_sql(name)))


@pytest.mark.parametrize(
    "name, input_table",
    [
        ("stream_quality_monitor", "spend_ledger"),
        ("stream_restatement_upserts", "restatements"),
        ("stream_risk_alerts", "restatements"),
    ],
)
def test_replaying_batch_missing_from_commit_log_is_idempotent(
    spark, odd_dir, tmp_path, name, input_table
):
    def run_stream():
        return QUERIES[name](spark, str(tmp_path / "live"), str(tmp_path / "job"))

    for batch_id, _ in enumerate(
        deliver_in_batches(odd_dir, tmp_path / "live", input_table)
    ):
        result_df = run_stream()
        if batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (tmp_path / "job" / "progress" / "commits" / commit_file).unlink(
                    missing_ok=True
                )
    assert_same_rows(result_df, connect_duckdb(odd_dir).sql(render_sql(name)))


def test_running_monitor_updates_after_each_batch(spark, odd_dir, tmp_path):
    batches = deliver_in_batches(odd_dir, tmp_path / "live", "spend_ledger")
    expected_count = next(batches)
    monitor = WeeklyQuality(spark, str(tmp_path / "job"))
    query = monitor.start(
        read_table_stream(spark, tmp_path / "live", "spend_ledger"),
        interval="50 milliseconds",
    )
    try:
        for batch_size in batches:
            expected_count += batch_size
            query.processAllAvailable()
            assert (
                sum(week["record_count"] for week in collect_rows(monitor.result()))
                == expected_count
            )
    finally:
        query.stop()


def test_invalid_changes_are_quarantined_once(spark, odd_dir, tmp_path):
    job = LatestCorrections(spark, str(tmp_path))
    job.catch_up(read_table_stream(spark, odd_dir, "restatements"))
    invalid_changes_sql = f"SELECT change_id FROM restatements EXCEPT SELECT change_id FROM ({render_sql('valid_changes')})"
    assert_same_rows(
        job.quarantine().select("change_id"),
        connect_duckdb(odd_dir).sql(invalid_changes_sql),
    )


@pytest.mark.parametrize("name", ["stream_restatement_upserts", "stream_risk_alerts"])
def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_dir, tmp_path, name
):
    original_conf = spark.conf.getAll
    QUERIES[name](spark, odd_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf
