"""Test queries on a synthetic seven-record ledger with hand-computed expected values.

Record  Name  Year   Peers   Total  Utilisation  Travel  Flags
1       Ada   22_23  rural     100          100       4  utilisation
2       Ada   23_24  rural      50           50       4
3       Bo    23_24  rural     200          200      50  utilisation, travel, uncapped: High
4       -     23_24  rural      50            -       -
5       Ada   23_24  rural     -10          -10       -
6       ''    -      rural       -            -       -
7       Bo    22_23  London     30            -      30  travel, uncapped: Medium
"""

from datetime import datetime

import pytest

from spendlens.queries.catalog import QUERIES
from tests.helpers import collect_rows
from tests.odd_tables import write_tables

RURAL, LONDON = (
    f"returning_mp|{region}|without_accommodation"
    for region in ("non_london", "london")
)
EARLY, LATE = "22_23", "23_24"
FIELDS = "row_id mp_name financial_year office_budget office_spend travel_spend office_budget_reason".split()
RECORDS = [
    (1, "Ada", EARLY, 100, 96, 4, None),
    (2, "Ada", LATE, 100, 46, 4, None),
    (3, "Bo", LATE, 100, 150, 50, None),
    (4, None, LATE, None, 50, None, None),
    (5, "Ada", LATE, 100, -10, None, None),
    (6, "", None, None, None, None, None),
    (7, "Bo", EARLY, None, None, 30, "London"),
]
MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Provide a function that runs a query on the example and returns sorted rows of the given columns (default: all)."""
    ledger = [
        dict(zip(FIELDS, record), source_url="url", source_file="file")
        for record in RECORDS
    ]
    requests = [
        (1, "Ada", None),
        (1, "Ada", None),
        (2, "Ada", LATE),
        (3, "Bo", EARLY),
        (4, "", ""),
    ]
    requests += [(5, "ada", None), (6, "Ada", "all"), (7, None, None)]
    # Record 3's withdrawal takes precedence over its upsert with the same timestamp; record 7 is restated unchanged.
    changes = [(1, "upsert", ledger[2]), (2, "withdraw", {"row_id": 3})]
    changes += [(3, "upsert", ledger[6]), (3, "upsert", ledger[6]), (4, "?", ledger[0])]
    reviews = [
        (1, 7, MAY, False),
        (2, 1, MAY, True),
        (3, 1, JULY, False),
        (4, 2, None, True),
        (5, 4, MAY, None),
    ]
    reviews += [(6, 3, MAY, True), (7, 2, JULY, None)]
    tables = {
        "spend_ledger": ledger,
        "profile_requests": [
            dict(zip(("request_id", "mp_name", "review_window"), row))
            for row in requests
        ],
        "restatements": [
            dict(values, change_id=change_id, change_type=change_type, issued_at=JUNE)
            for change_id, change_type, values in changes
        ],
        "review_outcomes": [
            dict(zip(("review_id", "row_id", "reviewed_at", "follow_up"), row))
            for row in reviews
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("example"), tables)

    def run_query(query_name, columns="*", where="true"):
        result_df = (
            QUERIES[query_name](spark, data_dir).filter(where).select(*columns.split())
        )
        return sorted(tuple(row.values()) for row in collect_rows(result_df))

    return run_query


def places(*rankings):
    """Expand each `(*keys, row_ids)` tuple into `(*keys, rank, row_id)` rows, with ranks starting at 1."""
    return [
        (*keys, rank, row_id)
        for *keys, row_ids in rankings
        for rank, row_id in enumerate(row_ids, start=1)
    ]


def test_overview_treats_null_utilisation_as_zero(ask):
    assert ask("overview_summary") == [
        (EARLY, 2, 0, 1, 130, 50, LONDON, 2),
        (LATE, 4, 1, 0, 290, 60, RURAL, 0.75),
        ("ALL", 7, 1, 1, 420, pytest.approx(340 / 7), LONDON, 2),
    ]


def test_priority_distribution_counts_null_names_separately(ask):
    assert ask("priority_distribution") == [
        *(
            (EARLY, "Low", 1, 0),
            (EARLY, "Medium", 1, 0),
            (LATE, "High", 1, 0),
            (LATE, "Low", 2, 1),
        ),
        *(("ALL", "High", 1, 0), ("ALL", "Low", 4, 1), ("ALL", "Medium", 1, 0)),
    ]


def test_selector_options_include_empty_name_and_exclude_nulls(ask):
    assert ask(
        "selector_options", "option_type review_window option_no option_value"
    ) == places(
        ("member", EARLY, ["Ada", "Bo"]),
        ("member", LATE, ["Ada", "Bo"]),
        ("member", "ALL", ["", "Ada", "Bo"]),
        ("year", "ALL", [EARLY, LATE]),
    )


def test_qa_exception_counts(ask):
    # 32 columns contain nulls and two contain negative amounts, plus one duplicate and one out-of-range office utilisation.
    assert ask("qa_exception_counts") == [
        (EARLY, 36, 1, 0, 0),
        (LATE, 36, 1, 1, 3),
        ("ALL", 36, 3, 1, 3),
    ]


def test_top_n_breaks_ties_by_row_id_and_sorts_nulls_last(ask):
    assert ask(
        "top_by_metric", "metric place row_id", "review_window = 'ALL'"
    ) == places(
        ("overall_utilisation_pct", [3, 1, 2, 5, 4, 6, 7]),
        ("travel_spend", [3, 7, 1, 2, 4, 5, 6]),
        ("uncapped_spend_total", [3, 7, 1, 2, 4, 5, 6]),
    )
    assert ask("top_peers", "review_window peer_group place row_id") == places(
        (EARLY, LONDON, [7]),
        (EARLY, RURAL, [1]),
        (LATE, RURAL, [3, 2, 4, 5]),
        ("ALL", LONDON, [7]),
        ("ALL", RURAL, [3, 1, 2, 4, 5, 6]),
    )


def test_review_queue_preserves_global_ranks_within_each_year(ask):
    assert ask("top_review_queue", "review_window review_rank row_id") == [
        *(
            (EARLY, 2, 7),
            (EARLY, 3, 1),
            (LATE, 1, 3),
            (LATE, 4, 2),
            (LATE, 5, 4),
            (LATE, 6, 5),
        ),
        *places(("ALL", [3, 7, 1, 2, 4, 5, 6])),
    ]


def test_member_vs_peers_averages_ignore_nulls(ask):
    metrics = (
        "overall_utilisation_pct",
        "total_spend",
        "travel_spend",
        "uncapped_spend_total",
    )
    averages = (340 / 4, 390 / 5, 58 / 3, 58 / 3)
    latest_by_member = {
        "": (6, [None] * 4),
        "Ada": (2, [50, 50, 4, 4]),
        "Bo": (3, [200, 200, 50, 50]),
    }
    assert ask("member_vs_peers") == [
        (name, metric, row_id, RURAL, value, pytest.approx(average))
        for name, (row_id, values) in latest_by_member.items()
        for metric, value, average in zip(metrics, values, averages)
    ]


def test_requested_profiles_use_best_rank_per_member(ask):
    assert ask("requested_profiles") == [
        (1, "ALL", "Ada", 2, LATE, RURAL, "Low", 50, 2, 6),
        (2, LATE, "Ada", 2, LATE, RURAL, "Low", 50, 2, 4),
        (3, EARLY, "Bo", 7, EARLY, LONDON, "Medium", 30, 1, 1),
        (4, "ALL", "", 6, None, RURAL, "Low", None, 6, 6),
    ]


def test_year_over_year_spend_and_priority_trends(ask):
    assert ask("year_over_year") == [
        ("Ada", EARLY, 1, 100, None, None, None, None, 100),
        ("Ada", LATE, 2, 50, EARLY, 100, -50, -50, 150),
        ("Bo", EARLY, 7, 30, None, None, None, None, 30),
        ("Bo", LATE, 3, 200, EARLY, 30, 170, pytest.approx(170 / 30 * 100), 230),
    ]
    assert ask("priority_streaks") == [("Bo", EARLY, LATE, 2, 1)]
    assert ask("priority_transitions") == [
        (EARLY, LATE, "Low", "Low", 1, 1),
        (EARLY, LATE, "Medium", "High", 1, 1),
    ]


def test_flag_overlap_and_hit_rates(ask):
    overall = "high_overall_utilisation_flag"
    travel = "high_travel_spend_flag"
    uncapped = "high_uncapped_spend_flag"
    assert ask("flag_overlap", where="both_count > 0") == [
        (overall, travel, 2, 2, 1, 1, 1 / 3),
        (overall, uncapped, 2, 2, 1, 1, 1 / 3),
        (travel, uncapped, 2, 2, 2, 1, 1),
    ]
    assert ask("flag_hit_rates", where="record_count > 0") == [
        *(
            ("High", 1, 1, 1, 1, 0.5),
            ("Low", 5, 2, 1, 0.5, 0.5),
            ("Medium", 1, 1, 0, 0, 0),
        ),
        *((flag, 2, 2, 1, 0.5, 0.5) for flag in (overall, travel, uncapped)),
    ]


def test_restatement_history_handles_timestamp_ties_and_duplicates(ask):
    columns = "row_id version_no change_id valid_from valid_to is_current total_spend"
    assert ask("restatement_history", columns, "row_id in (1, 3, 7)") == [
        (1, 0, None, None, None, True, 100),
        *(
            (3, 0, None, None, JUNE, False, 200),
            (3, 1, 1, JUNE, JUNE, False, 200),
            (3, 2, 2, JUNE, None, False, None),
        ),
        *((7, 0, None, None, JUNE, False, 30), (7, 1, 3, JUNE, None, True, 30)),
    ]
    assert ask("rescore_after_restatements") == [
        (3, "withdrawn", "High", None, 3, None)
    ]


def test_worklist_reopens_records_restated_after_review(ask):
    assert ask(
        "audit_worklist", "place row_id state review_rank review_id change_id"
    ) == [
        (1, 7, "reopened", 1, 1, 3),
        (2, 2, "follow_up", 3, 4, None),
        (3, 4, "in_review", 4, None, None),
    ]
