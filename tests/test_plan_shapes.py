"""Check the jobs' physical plans for patterns that would not scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from spendlens.queries.catalog import QUERIES


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, plan_of, monkeypatch):
    """Like `plan_of`, but also capture the plan of every intermediate checkpoint and write."""

    def patch_with_explain(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            get_df(self).explain("formatted")
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_with_explain(type(spark.range(0)), "checkpoint", lambda df: df)
    for method_name in ("parquet", "csv"):
        patch_with_explain(DataFrameWriter, method_name, lambda writer: writer._df)
    return plan_of


def get_shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.mark.parametrize(
    "name",
    [
        "record_identity",
        "record_totals",
        "peer_groups",
        "utilisation_ratios",
        "reconcile_published_figures",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["risk_flags", "peer_zscores", "overview_summary", "category_rollup"]
)
def test_flags_and_summaries_shuffle_only_aggregates(plan_of, name):
    shuffled_columns = get_shuffled_columns(plan_of(name))
    assert shuffled_columns and not shuffled_columns & {
        "row_id",
        "total_spend",
        "office_spend",
    }


@pytest.mark.parametrize("name", ["top_peers", "top_by_metric"])
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "source_links",
        "union_layouts",
        "parse_money",
        "flag_explanations",
        "name_variants",
    ],
)
def test_text_queries_avoid_python_udfs_and_cross_joins(plan_of, name):
    assert not re.search(
        r"\n\(\d+\) \w*(Python|Arrow|Pandas|CartesianProduct|NestedLoop)", plan_of(name)
    )


def test_scan_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of("peer_groups"))
    assert set(re.findall(r"(\w+):", read_schema)) == {
        *("row_id", "accommodation_budget", "startup_budget", "startup_spend"),
        *("office_budget_reason", "staffing_budget_reason"),
    }


def test_review_queue_is_not_ranked_in_single_partition(all_plans_of):
    plans = all_plans_of("review_queue")
    assert "rangepartitioning" in plans and "SinglePartition" not in plans


def test_peer_percentiles_shuffle_records_twice(all_plans_of, at_scale):
    plans = all_plans_of("peer_percentiles")
    assert plans.count("== Physical Plan ==") == 1
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[row_id#", plans)) == 2
