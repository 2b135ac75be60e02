"""Compare every query that can be expressed in plain SQL with its reference SQL in DuckDB.

On small inputs, runtime is dominated by the latency of short sequential jobs, so the selected cases run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from spendlens.queries import sql
from spendlens.queries.catalog import QUERIES
from tests.helpers import as_if_huge, assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = [
    name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()
]
QUERIES_WITH_LOOKUPS = [
    "canonical_headers",
    "layout_drift",
    "republished_files",
    "score_records",
    "threshold_scenarios",
    "review_sample",
    "top_by_metric",
    "requested_profiles",
    "priority_transitions",
    "member_identity_groups",
    "constituency_lineage",
    "merge_restatements",
    "restatement_history",
]


def compare_selected_cases(request, spark):
    """Run the comparison for each selected test that uses the requesting fixture and return the completed futures."""

    def compare(query_name, data_dir):
        assert_same_rows(
            QUERIES[query_name](spark, data_dir),
            connect_duckdb(data_dir).sql(sql.render_sql(query_name)),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(f"{case['tables']}_dir")
        for case in cases
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                compare, case["name"], data_dirs[case["tables"]]
            )
            for case in cases
        }


@pytest.fixture(scope="module")
def comparisons(request, spark):
    return compare_selected_cases(request, spark)


@pytest.fixture(scope="module")
def comparisons_at_scale(request, spark):
    with as_if_huge(spark):
        return compare_selected_cases(request, spark)


@pytest.mark.parametrize("tables", ["odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_salted_shuffles_match_reference_sql(comparisons_at_scale, name, tables):
    comparisons_at_scale[name, tables].result()


@pytest.mark.parametrize(
    "other",
    [
        [],
        [{"a": 1, "b": 0.5001}],
        [{"a": 1, "b": None}],
        [{"a": 1, "c": 0.5}],
        [{"a": 1, "b": 0.5}] * 2,
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1, "b": 0.5}], other)
