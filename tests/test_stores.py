"""Check that stored tables reach the same state regardless of input batching, ordering, replays or failures."""

import random

import pytest
from spendlens.plans.ledger_store import LedgerStore
from spendlens.queries.sql import render_sql
from spendlens.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    read_table_rows,
)
from tests.odd_tables import table


def split_shuffled_into_thirds(rows):
    random.Random(0).shuffle(rows)
    return rows[::3], rows[1::3], rows[2::3]


@pytest.mark.parametrize(
    "rewrite_at", [0, 0.15, 1], ids=["always rewritten", "sometimes", "never"]
)
def test_merge_result_is_independent_of_batching(
    spark, odd_dir, tmp_path, stop_at_commit, rewrite_at
):
    first_batch, second_batch, third_batch = split_shuffled_into_thirds(
        read_table_rows(odd_dir, "restatements")
    )
    store = LedgerStore(spark, str(tmp_path), rewrite_at)
    store.create(read_table(spark, odd_dir, "spend_ledger"))

    store.merge(table(spark, "restatements", first_batch))
    rows_before_failure = collect_rows(store.records())
    with stop_at_commit("pending_changes"):
        store.merge(table(spark, "restatements", second_batch))
    assert_same_rows(store.records(), rows_before_failure)

    for batch in (second_batch, third_batch + first_batch[:5]):
        store.merge(table(spark, "restatements", batch))
    connection = connect_duckdb(odd_dir)
    assert_same_rows(store.records(), connection.sql(render_sql("merge_restatements")))
    invalid_changes_sql = f"SELECT change_id FROM restatements EXCEPT SELECT change_id FROM ({render_sql('valid_changes')})"
    assert_same_rows(
        store.quarantine().select("change_id"), connection.sql(invalid_changes_sql)
    )
    reasons = {change["reason"] for change in collect_rows(store.quarantine())}
    assert reasons == {"missing_row_id", "missing_issued_at", "unknown_change_type"}


def test_interrupted_rewrite_does_not_lose_changes(
    spark, odd_dir, tmp_path, stop_at_commit
):
    store = LedgerStore(spark, str(tmp_path))
    store.create(read_table(spark, odd_dir, "spend_ledger"))
    with stop_at_commit("ledger"):
        store.merge(read_table(spark, odd_dir, "restatements"))
    assert_same_rows(
        store.records(), connect_duckdb(odd_dir).sql(render_sql("merge_restatements"))
    )
