"""Validate fitted models against NumPy reference computations and held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from spendlens.models.anomaly import SPEND_FEATURES
from spendlens.models.briefings import DISCLAIMER, generate_briefings
from spendlens.models.expected_spend import with_expected_spend
from spendlens.models.follow_up import predict_follow_up
from spendlens.models.peer_clusters import cluster_by_budget
from spendlens.operators.features import build_ledger_features
from spendlens.operators.scoring import flag
from spendlens.queries import inputs, learning
from spendlens.queries.sql import render_sql
from spendlens.schema import CAPPED_CATEGORIES, INDICATOR_FIELDS, budget_of
from spendlens.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    collect_column,
    connect_duckdb,
    collect_rows,
    join_with_sql_scores,
)
from tests.odd_tables import make_ledger, table


def squared_distances_to_means(points, labels):
    """Return the squared distance from each point to each label's centroid."""
    centroids = points.groupby(labels).mean()
    return centroids.apply(
        lambda centroid: ((points - centroid) ** 2).sum(axis=1), axis=1
    ).T


def test_clusters_converge_and_fit_better_than_rule_based_groups(spark, filled_dir):
    records = join_with_sql_scores(
        learning.learned_peer_groups(spark, filled_dir), filled_dir
    )
    budgets = records[list(map(budget_of, CAPPED_CATEGORIES))].fillna(0)
    points = ((budgets - budgets.mean()) / budgets.std(ddof=0)).fillna(0)
    sq_distances = squared_distances_to_means(points, records.cluster_id).to_numpy()
    assigned_sq_distances = sq_distances[records.index, records.cluster_id]

    assert set(records.cluster_id) == set(range(8))
    np.testing.assert_allclose(
        records.distance, np.sqrt(assigned_sq_distances), atol=1e-9
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= ((points - points.groupby(records.peer_group).transform("mean")) ** 2)
        .sum()
        .sum()
    )


def test_clusters_do_not_depend_on_partitioning(spark, odd_dir):
    features_df = inputs.load_ledger_features(spark, odd_dir)
    assert_same_rows(
        cluster_by_budget(features_df.repartition(7)), cluster_by_budget(features_df)
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 9])
def test_assigns_one_cluster_per_distinct_point_up_to_k(spark, distinct_points):
    records = (
        {"office_budget": point**2 / 10, "office_budget_reason": reason}
        for point in range(distinct_points)
        for reason in (None, None, "London")
    )
    cluster_ids = collect_column(
        cluster_by_budget(build_ledger_features(make_ledger(spark, *records))),
        "cluster_id",
    )
    assert set(cluster_ids) == set(range(min(distinct_points, 8)))
    assert cluster_ids[::3] == cluster_ids[1::3] == cluster_ids[2::3]


def test_expected_spend_matches_least_squares_fit(spark, filled_dir):
    records = join_with_sql_scores(
        learning.expected_spend_model(spark, filled_dir), filled_dir
    )
    is_valid = records.total_spend.notna() & (records.total_budget > 0)
    assert (records.expected_spend.notna() == is_valid).all()
    records = records[is_valid]
    design_matrix = records[list(INDICATOR_FIELDS)].assign(
        one=1, budget=records.total_budget / records.total_budget.max()
    )
    weights = np.linalg.lstsq(design_matrix.astype(float), records.total_spend)[0]
    np.testing.assert_allclose(
        records.expected_spend, design_matrix.astype(float) @ weights, rtol=1e-8
    )
    ratios = (records.total_spend / records.expected_spend).filter(
        records.expected_spend > 0
    )
    np.testing.assert_allclose(records.spend_ratio, ratios)


@pytest.mark.parametrize(
    "records, expected",
    [
        ([], []),
        ([(0, None, 5), (5, None, None)], [None, None]),
        ([(0.1, None, 1), (0.1, None, 2), (0.1, None, 6)], [3, 3, 3]),
        ([(10, None, 1), (10, None, 3), (10, 5, 8)], [2, 2, 8]),
    ],
    ids=["no records", "none usable", "constant budget", "budget repeats an indicator"],
)
def test_expected_spend_handles_degenerate_input(spark, records, expected):
    fields = ("office_budget", "accommodation_budget", "office_spend")
    ledger_df = make_ledger(spark, *(dict(zip(fields, record)) for record in records))
    assert collect_column(
        with_expected_spend(build_ledger_features(ledger_df)), "expected_spend"
    ) == pytest.approx(expected)


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, data_dir):
    records = join_with_sql_scores(
        learning.spend_anomaly_scores(spark, data_dir), data_dir
    )
    for _, group in records.groupby("peer_group"):
        amounts = group[list(SPEND_FEATURES)].fillna(0).to_numpy()
        deviations = amounts - amounts.mean(axis=0)
        covariance = deviations.T @ deviations / len(group) + np.eye(
            len(SPEND_FEATURES)
        )
        expected = (deviations * np.linalg.solve(covariance, deviations.T).T).sum(
            axis=1
        )
        np.testing.assert_allclose(group.anomaly_score, expected, rtol=1e-7, atol=1e-9)


def area_under_curve(scores, labels):
    positive_count = labels.sum()
    return (
        (scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2)
        / positive_count
        / (~labels).sum()
    )


def test_follow_up_model_outperforms_flag_count_baseline(spark, sample_dir):
    predictions_df = learning.follow_up_model(spark, sample_dir)
    assert_same_rows(
        predictions_df.select("row_id", "label").dropna(),
        connect_duckdb(sample_dir).sql(render_sql("review_labels")),
    )
    records = join_with_sql_scores(predictions_df, sample_dir)
    train, test = (
        records[records.data_split == split].astype({"label": bool})
        for split in ("train", "test")
    )
    assert records.probability.between(0, 1).all()
    assert train.financial_year.dropna().max() < "22_23" == test.financial_year.min()
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=0.002)
    assert (
        area_under_curve(test.probability, test.label)
        > area_under_curve(test.risk_flag_count, test.label) + 0.05
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir):
    flagged_df = inputs.load_flagged_records(spark, odd_dir, reusable=True)
    outcomes_df = read_table(spark, odd_dir, "review_outcomes")
    predictions_df = predict_follow_up(flagged_df, outcomes_df)
    is_held_out = col("row_id").isin(
        collect_column(predictions_df.filter("data_split = 'test'"), "row_id")
    )
    flipped_df = outcomes_df.withColumn("follow_up", col("follow_up") != is_held_out)
    assert_same_rows(
        predict_follow_up(flagged_df, flipped_df).drop("label"),
        predictions_df.drop("label"),
    )


@pytest.fixture(scope="module")
def three_records(spark):
    # Fictional members; only the first is High priority.
    records = [
        ("Ada Quill", 20_000, 19_000, 5_000),
        ("Bo", 20_000, 9_000, 1_000),
        (None, 20_000, 8_000, 0),
    ]
    fields = ("mp_name", "office_budget", "office_spend", "travel_spend")
    return flag(
        build_ledger_features(
            make_ledger(spark, *(dict(zip(fields, record)) for record in records))
        ),
        reusable=True,
    )


@pytest.mark.parametrize(
    "labels, mean",
    [([], 0.5), ([True], 1), ([False, False], 0), ([True, False, False], 1 / 3)],
)
def test_follow_up_model_handles_few_labels(spark, three_records, labels, mean):
    outcomes_df = table(
        spark,
        "review_outcomes",
        [(n, n, None, label) for n, label in enumerate(labels, start=1)],
    )
    probabilities = collect_column(
        predict_follow_up(three_records, outcomes_df), "probability"
    )
    assert np.mean(probabilities) == pytest.approx(mean, abs=0.01)


def test_generates_briefing_for_each_high_priority_record(spark, data_dir):
    records = join_with_sql_scores(
        learning.narrative_summaries(spark, data_dir), data_dir
    )
    assert (records.briefing.notna() == (records.risk_priority == "High")).all()
    for record in records.dropna(subset="briefing").itertuples():
        assert record.briefing.endswith(f"{record.risk_explanations} {DISCLAIMER}")


def test_briefing_includes_record_values_and_model_outputs(three_records):
    (briefing,) = collect_column(generate_briefings(three_records), "briefing")
    assert briefing.startswith(
        "The undated record of Ada Quill raised 4 flags. It shows spend of £24,000 against budgets of £20,000. "
        "Records with the same budgets and circumstances usually spend about £14,000. "
        "It differs most from its peers in office spend, at £19,000 against their average of £12,000. Overall"
    )


# Mock LLM outputs; all but the first are deliberately unfit to publish.
@pytest.mark.parametrize(
    "wording, accepted",
    [
        ("£24,000 spent, 4 flags.", True),
        ("£42,000 spent.", False),
        ("This is fraud.", False),
        (None, False),
    ],
)
def test_llm_rewrite_is_used_only_if_it_passes_validation(
    three_records, wording, accepted
):
    (row,) = collect_rows(
        generate_briefings(
            three_records, lambda: lambda drafts: [wording] * len(drafts)
        )
    )
    assert row["briefing"].startswith(wording if accepted else "The undated record")
    assert row["briefing"].endswith(DISCLAIMER)
    assert row["worded_by"] == ("model" if accepted else "template")


def test_narrative_summaries_passes_drafts_to_custom_writer(spark, odd_dir):
    rows = collect_rows(
        learning.narrative_summaries(
            spark, odd_dir, lambda: lambda drafts: ["Worth a look."] * len(drafts)
        )
    )
    assert {(row["briefing"], row["worded_by"]) for row in rows} == {
        (f"Worth a look. {DISCLAIMER}", "model")
    }
