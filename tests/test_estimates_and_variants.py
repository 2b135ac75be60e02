"""Check approximate queries against their error bounds, and name variants against an all-pairs comparison."""

from collections import Counter, defaultdict
from itertools import combinations

from spendlens.operators.flags import FLAGS
from spendlens.operators.peers import PERCENTILE_COLUMN_BY_METRIC
from spendlens.queries.dashboard import approx_member_counts
from spendlens.queries.members import name_variants
from spendlens.queries.risk import approx_peer_cutoffs, approx_risk_screening
from spendlens.queries.sql import render_sql
from tests.brute_force import edit_distance
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    join_with_sql_scores,
    read_table_rows,
)


def test_approx_cutoffs_are_observed_values_within_rank_error(spark, data_dir):
    amounts = defaultdict(list)
    for row in collect_rows(connect_duckdb(data_dir).sql(render_sql("peer_amounts"))):
        if row["metric"] in PERCENTILE_COLUMN_BY_METRIC:
            amounts[row["peer_group"], row["metric"]].append(row["amount"])
    cutoffs = collect_rows(approx_peer_cutoffs(spark, data_dir))
    assert len(cutoffs) == 4 * len(amounts)
    for row in cutoffs:
        values = sorted(amounts[row["peer_group"], row["metric"]])
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == row["cutoff"]
        ]
        assert row["value_count"] == len(values)
        assert (
            min(abs(rank - len(values) * row["level_pct"] / 100) for rank in ranks)
            <= 0.001 * len(values) + 1
        )


def test_approx_percentiles_are_accurate_monotonic_and_consistent_with_flags(
    spark, data_dir
):
    result_df = approx_risk_screening(spark, data_dir)
    for _, group in join_with_sql_scores(result_df, data_dir).groupby("peer_group"):
        for metric, percentile_col in PERCENTILE_COLUMN_BY_METRIC.items():
            estimates = group[f"{percentile_col}_result"]
            assert (estimates.isna() == group[metric].isna()).all()
            assert not (
                (estimates - group[percentile_col]).abs()
                > 0.003 + 1 / max(group[metric].count(), 1)
            ).any()
            by_amount = estimates.groupby(group[metric]).agg(["min", "max"])
            assert (
                by_amount["min"].equals(by_amount["max"])
                and by_amount["min"].is_monotonic_increasing
            )
            assert by_amount["min"].between(0, 1).all()

    conn = connect_duckdb(data_dir)
    conn.register(
        "estimates",
        result_df.select("row_id", *PERCENTILE_COLUMN_BY_METRIC.values()).toArrow(),
    )
    expected = conn.sql(f"""
        WITH measured AS (
            SELECT * FROM ({render_sql("featured_ledger")})
            JOIN ({render_sql("peer_zscores")}) USING (row_id) JOIN estimates USING (row_id)
        )
        SELECT row_id, {", ".join(FLAGS)}, risk_priority FROM ({render_sql("with_default_flags")})
    """)
    assert_same_rows(result_df.select(*expected.columns), expected)


def test_approx_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT review_window, coalesce(peer_group, 'ALL'), count(*),
            count(DISTINCT mp_name), count(DISTINCT constituency)
        FROM ({render_sql("windowed_ledger")})
        GROUP BY review_window, ROLLUP (peer_group)
    """)
    approx_rows = sorted(approx_member_counts(spark, data_dir).collect())
    for approx_row, exact_row in zip(
        approx_rows, sorted(exact.fetchall()), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert all(
            abs(estimate - count) <= 0.05 * count
            for estimate, count in zip(approx_row[3:], exact_row[3:])
        )


def test_name_variants_finds_all_close_pairs_per_constituency(spark, data_dir):
    name_counts_by_constituency = defaultdict(Counter)
    for record in read_table_rows(data_dir, "spend_ledger"):
        if record["constituency"] and record["mp_name"]:
            name_counts_by_constituency[record["constituency"]][record["mp_name"]] += 1
    expected = [
        {"constituency": constituency, "name_a": a, "name_b": b, "distance": distance}
        | {"records_a": name_counts[a], "records_b": name_counts[b]}
        for constituency, name_counts in name_counts_by_constituency.items()
        for a, b in combinations(sorted(name_counts), 2)
        if (distance := edit_distance(a.lower(), b.lower())) <= 2
    ]
    assert_same_rows(name_variants(spark, data_dir), expected)
