"""Hand-computed cases for peer statistics, flags and the drill-down."""

from dataclasses import replace

import pytest

from spendlens.operators.benchmarks import clipped_baselines
from spendlens.operators.features import build_ledger_features
from spendlens.operators.flags import (
    FLAGS,
    NO_FLAG_EXPLANATION,
    with_explanations,
    with_flags,
)
from spendlens.operators.overview import compute_spend_histogram
from spendlens.operators.peers import PERCENTILE_COLUMN_BY_METRIC
from spendlens.operators.profiles import build_member_profiles, get_peer_cohort
from spendlens.operators.scoring import flag, flag_new_records, score
from spendlens.operators.windows import filter_by_window
from spendlens.queries import inputs
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds
from tests.helpers import assert_same_rows, collect_column, frame, collect_rows
from tests.odd_tables import make_ledger

# Boundary case: every metric is exactly at its threshold.
RECORD_AT_THRESHOLDS = {
    "overall_utilisation_pct": 95,
    "staffing_utilisation_pct": 40,
    "staffing_budget": 100,
    "total_spend": 10_000,
    **dict.fromkeys(PERCENTILE_COLUMN_BY_METRIC.values(), 0.95),
    **dict.fromkeys(
        (
            "travel_spend_zscore",
            "uncapped_spend_total_zscore",
            "accommodation_spend_zscore",
        ),
        2,
    ),
}


def collect_flagged_rows(spark, *records, thresholds=DEFAULT_THRESHOLDS):
    schema = "row_id int, has_accommodation_budget boolean" + "".join(
        f", {name} double" for name in RECORD_AT_THRESHOLDS
    )
    rows = [
        {"row_id": row_id, "has_accommodation_budget": True, **record}
        for row_id, record in enumerate(records)
    ]
    flagged_df = with_explanations(with_flags(frame(spark, schema, rows), thresholds))
    return sorted(collect_rows(flagged_df), key=lambda row: row["row_id"])


def test_thresholds_are_inclusive_and_nulls_are_not_flagged(spark):
    boundary_row, null_row = collect_flagged_rows(spark, RECORD_AT_THRESHOLDS, {})
    assert (
        boundary_row["risk_flag_count"],
        boundary_row["risk_priority"],
        boundary_row["risk_priority_rank"],
    ) == (6, "High", 3)
    assert boundary_row["risk_explanations"].startswith(
        "Overall utilisation of 95.0% is above the audit threshold. Staff"
    )
    assert [null_row[name] for name in FLAGS] == [False] * 6
    assert (null_row["risk_priority"], null_row["risk_explanations"]) == (
        "Low",
        NO_FLAG_EXPLANATION,
    )


def test_each_flag_clears_when_threshold_is_narrowly_missed(spark):
    cases = [
        ({"overall_utilisation_pct": 94.99}, ["high_overall_utilisation_flag"]),
        ({"staffing_utilisation_pct": 40.01}, ["low_staffing_utilisation_flag"]),
        ({"staffing_budget": 0}, ["low_staffing_utilisation_flag"]),
        (
            {"travel_spend_peer_percentile": 0.94, "uncapped_spend_total_zscore": None},
            [],
        ),
        (
            {"travel_spend_peer_percentile": 0.94, "travel_spend_zscore": 1.99},
            ["high_travel_spend_flag"],
        ),
        (
            {"uncapped_spend_peer_percentile": None, "uncapped_spend_total_zscore": -3},
            ["high_uncapped_spend_flag"],
        ),
        ({"accommodation_spend_zscore": 2 - 1e-10}, []),
        ({"accommodation_spend_zscore": 2 - 1e-8}, ["accommodation_outlier_flag"]),
        ({"has_accommodation_budget": False}, ["accommodation_outlier_flag"]),
        ({"total_spend": 9_999.99}, ["high_total_spend_flag"]),
        ({"total_spend_peer_percentile": 0.949}, ["high_total_spend_flag"]),
    ]
    records = collect_flagged_rows(
        spark, *(RECORD_AT_THRESHOLDS | overrides for overrides, _ in cases)
    )
    assert [[name for name in FLAGS if not record[name]] for record in records] == [
        cleared_flags for _, cleared_flags in cases
    ]


def test_priority_is_derived_from_flag_count(spark):
    one_flag = {"overall_utilisation_pct": 99}
    two_flags = one_flag | {"travel_spend_zscore": 3}
    records = ({}, one_flag, two_flags, two_flags | {"accommodation_spend_zscore": 3})
    assert [row["risk_priority"] for row in collect_flagged_rows(spark, *records)] == [
        "Low",
        "Low",
        "Medium",
        "High",
    ]
    strict_rows = collect_flagged_rows(
        spark, *records, thresholds=Thresholds(high_risk_flag_count=1)
    )
    assert [row["risk_priority"] for row in strict_rows] == [
        "Low",
        "High",
        "High",
        "High",
    ]


def test_percentiles_average_ties_and_zscores_are_zero_without_variance(spark):
    cases = [
        (
            [10, 20, 20, 40, None],
            [0.25, 0.625, 0.625, 1, None],
            [-1.147079, -0.229416, -0.229416, 1.605910, None],
        ),
        ([0.1, 0.1, 0.1, None], [2 / 3] * 3 + [None], [0] * 4),
        ([7], [1], [0]),
        ([None, None], [None, None], [0, 0]),
        ([0, 0, 0, 0, 10], [0.5] * 4 + [1], [-0.5] * 4 + [2]),
    ]
    records = (
        {"mp_id": group_id, "travel_spend": amount}
        for group_id, case in enumerate(cases)
        for amount in case[0]
    )
    scored_df = score(
        build_ledger_features(make_ledger(spark, *records)), peers=["mp_id"]
    )
    assert collect_column(scored_df, "travel_spend_peer_percentile") == [
        value for case in cases for value in case[1]
    ]
    assert collect_column(scored_df, "travel_spend_zscore") == pytest.approx(
        [z for case in cases for z in case[2]], abs=1e-6
    )


@pytest.mark.parametrize("levels", [(0.5, 0.625, 1.0), (0.0, 1.5, float("nan"))])
def test_cutoff_based_flags_match_percentile_based_flags(spark, odd_dir, levels):
    threshold_names = (
        "high_total_spend_percentile",
        "high_travel_spend_percentile",
        "high_uncapped_spend_percentile",
    )
    thresholds = replace(
        DEFAULT_THRESHOLDS, z_score_cutoff=2.5, **dict(zip(threshold_names, levels))
    )
    features_df = inputs.load_ledger_features(spark, odd_dir)
    assert_same_rows(
        *(
            transform(features_df, thresholds).select("row_id", *FLAGS)
            for transform in (flag, score)
        )
    )


def test_new_record_is_ranked_against_existing_peers(spark):
    # With 19 peers, the 95th percentile is rank 19 of 20, so a new amount must be strictly greater than the 18th.
    peers_df = build_ledger_features(
        make_ledger(spark, *({"travel_spend": amount} for amount in range(1, 20)))
    )
    record_without_peers = {"travel_spend": -1, "startup_budget": 1}
    new_records_df = make_ledger(
        spark, {"travel_spend": 18}, {"travel_spend": 18.01}, {}, record_without_peers
    )
    flagged_df = flag_new_records(build_ledger_features(new_records_df), peers_df)
    assert collect_column(flagged_df, "high_travel_spend_flag") == [
        False,
        True,
        False,
        True,
    ]


@pytest.fixture(scope="module")
def careers(spark):
    records = [
        ("a", "23_24", 900, 0),
        ("a", "24_25", 100, 0),
        ("b", "24_25", 500, 0),
        ("b", "23_24", 400, 1),
    ]
    fields = ("mp_name", "financial_year", "office_spend", "startup_budget")
    return flag(
        build_ledger_features(
            make_ledger(spark, *(dict(zip(fields, record)) for record in records))
        ),
        reusable=True,
    )


def test_profile_uses_latest_record_and_best_rank(careers):
    (profile,) = collect_rows(
        build_member_profiles(careers).filter("review_window = 'ALL' and mp_name = 'a'")
    )
    assert (profile["total_spend"], profile["peer_rank"], profile["peer_count"]) == (
        100,
        1,
        3,
    )


@pytest.mark.parametrize(
    "member, window, ids",
    [
        ("b", "ALL", [1, 3, 2]),
        ("b", "23_24", [4]),
        ("B", "ALL", []),
        ("a", "10_11", []),
    ],
)
def test_selects_peer_cohort_by_member_and_window(careers, member, window, ids):
    assert (
        collect_column(
            get_peer_cohort(careers, member, window), "row_id", order="place"
        )
        == ids
    )


def test_window_filter_is_noop_without_window_or_year_column(careers):
    assert filter_by_window(careers, None) is filter_by_window(careers, "") is careers
    assert filter_by_window(careers.drop("financial_year"), "23_24").count() == 4


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    rows = [(None, "Low", amount) for amount in (0, 0.06, 0.07, 0.29, 0.3)]
    spend_df = frame(
        spark,
        "financial_year string, risk_priority string, total_spend decimal(18,2)",
        rows,
    )
    bins = {
        row["bin_no"]: (row["bin_low"], row["record_count"])
        for row in collect_rows(compute_spend_histogram(spend_df))
    }
    assert bins == {1: (0, 1), 7: (0.06, 1), 8: (0.07, 1), 30: (0.29, 2)}


def test_iterative_clipping_removes_one_masked_outlier_per_pass(spark):
    amounts = [0.01] * 30 + [0.1 * 6**power for power in range(13)]
    features_df = build_ledger_features(
        make_ledger(spark, *({"travel_spend": round(amount, 2)} for amount in amounts))
    )
    (unconverged,) = collect_rows(clipped_baselines(features_df, ["travel_spend"]))
    assert (unconverged["round_count"], unconverged["kept_count"]) == (10, 33)
    (converged,) = collect_rows(
        clipped_baselines(features_df, ["travel_spend"], max_passes=20)
    )
    assert (
        converged["round_count"],
        converged["mean_value"],
        converged["stddev_value"],
    ) == (13, 0.01, 0)
