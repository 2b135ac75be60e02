"""Compare the jobs that read index pages and downloads with a brute-force load followed by plain SQL."""

import csv
import hashlib
import io
import json
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from spendlens import cli
from spendlens.functions.csv_text import NULL_MARKERS
from spendlens.operators.cleaning import find_suspect_amounts, unpivot_money_fields
from spendlens.queries.ingestion import (
    audit_cleaned_table,
    audit_evidence,
    audit_publication,
    audit_run,
    download_coverage,
    ingest_publications,
    union_layouts,
)
from spendlens.queries.sql import render_sql
from spendlens.schema import CLEANED_FIELDS
from spendlens.sources.tables import read_output_table
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    read_table_rows,
)


def get_latest_fetches(data_dir):
    fetches = sorted(
        read_table_rows(data_dir, "fetched_files"),
        key=lambda fetch: (fetch["fetched_at"], fetch["file_id"]),
    )
    successful_fetches = (
        fetch
        for fetch in fetches
        if fetch["http_status"] == 200 and fetch["body"] is not None
    )
    return {fetch["source_url"]: fetch for fetch in successful_fetches}


def get_linked_files(data_dir):
    latest = get_latest_fetches(data_dir)
    links = brute_force.build_manifest(read_table_rows(data_dir, "index_pages"))
    return [
        link | latest[link["source_url"]]
        for link in links
        if link["source_url"] in latest
    ]


def test_ingestion_archives_all_files_and_unions_readable_ones(
    spark, data_dir, tmp_path
):
    files = get_linked_files(data_dir)
    expected_cells = []
    loaded_urls = set()
    for file in files:
        status, records = brute_force.read_csv(file["body"])
        if status == "loaded":
            loaded_urls.add(file["source_url"])
        lineage = {"source_url": file["source_url"], "source_file": file["source_file"]}
        for record_no, record in enumerate(records[1:], start=1):
            for header, cell in zip(brute_force.made_unique(records[0]), record):
                if cell not in NULL_MARKERS:
                    expected_cells.append(
                        lineage
                        | {"record_no": record_no, "header": header, "cell": cell}
                    )

    assert_same_rows(
        ingest_publications(spark, data_dir, str(tmp_path)), expected_cells
    )
    archived_bodies = sorted(
        path.read_bytes().decode() for path in tmp_path.glob("archive/*/*")
    )
    assert archived_bodies == sorted(file["body"] for file in files)
    skipped_urls = {
        link["source_url"]
        for link in collect_rows(read_output_table(spark, tmp_path, "skipped_links"))
    }
    assert (
        skipped_urls
        == set(
            brute_force.count_pages_per_link(read_table_rows(data_dir, "index_pages"))
        )
        - loaded_urls
    )


def test_download_coverage_reports_state_of_each_url(spark, data_dir):
    links = brute_force.count_pages_per_link(read_table_rows(data_dir, "index_pages"))
    latest = get_latest_fetches(data_dir)
    attempts = [
        fetch["source_url"] for fetch in read_table_rows(data_dir, "fetched_files")
    ]
    expected = []
    for url in {*links, *attempts}:
        fetch = latest.get(url, {"file_id": None, "body": ""})
        status, records = brute_force.read_csv(fetch["body"])
        checks = {"unlinked": links, "never_fetched": attempts, "failed": latest}
        state = next(
            (
                failure_state
                for failure_state, passing_urls in checks.items()
                if url not in passing_urls
            ),
            None,
        )
        state = state or ("loaded" if status == "loaded" else "rejected")
        expected.append(
            {
                "source_url": url,
                "attempt_count": attempts.count(url),
                "file_id": fetch["file_id"],
                "state": state,
            }
            | {"record_count": len(records) - 1 if state == "loaded" else 0}
        )
    assert_same_rows(download_coverage(spark, data_dir), expected)


def test_cleaned_table_preserves_extra_field_values(spark, filled_dir):
    conn, expected = connect_duckdb(filled_dir), {}
    headers = conn.sql(render_sql("canonical_headers"))
    fields_by_file = dict(
        headers.aggregate("file_id, list(field_name order by column_no)").fetchall()
    )
    for file in get_linked_files(filled_dir):
        for record_no, record in enumerate(
            brute_force.read_csv(file["body"])[1][1:], start=1
        ):
            cells = reversed(list(zip(fields_by_file[file["file_id"]], record)))
            extra = {
                field: cell
                for field, cell in cells
                if field not in CLEANED_FIELDS and cell not in NULL_MARKERS
            }
            expected[file["source_url"], record_no] = sorted(extra.items())
    cleaned_rows = audit_cleaned_table(spark, filled_dir).collect()
    assert {
        (row.source_url, row.record_no): row.other_fields for row in cleaned_rows
    } == expected


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "record_totals" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "record_totals",
            odd_dir,
            "--save-to",
            str(tmp_path / "record_totals.parquet"),
        ]
    )
    assert len(read_table_rows(tmp_path, "record_totals")) == len(
        read_table_rows(odd_dir, "spend_ledger")
    )
