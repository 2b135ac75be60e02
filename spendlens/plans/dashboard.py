"""Build the summary tables for the review dashboard from an audit's published outputs."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import exceptions, overview, profiles, quality, queue
from spendlens.operators.windows import explode_windows
from spendlens.sources.csv_tables import load_all, publish_all
from spendlens.sources.tables import write_output_table


def build_dashboard_tables(
    scored: DataFrame, report: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Yield (name, DataFrame) pairs for the overview, risk review and member pages.

    The tables cover all review windows and reuse the existing scores.
    """
    yield "selector_options", overview.selector_options(scored)
    yield "overview_summary", overview.compute_summary_metrics(scored)
    yield "priority_distribution", overview.count_by_priority(scored)
    yield "spend_histogram", overview.compute_spend_histogram(scored)
    yield "top_quality_issues", quality.worst_findings(report)

    yield "qa_exception_counts", exceptions.count_exceptions_by_window(scored, report)
    yield "top_by_metric", overview.get_top_records(scored)
    yield "top_review_queue", queue.queue_heads(scored)

    yield "member_profiles", profiles.build_member_profiles(scored)
    yield "member_vs_peers_by_window", profiles.compare_members_to_peers(
        explode_windows(scored), ["review_window"]
    )
    yield "top_peers", profiles.get_top_spenders(scored)


def publish_dashboard(
    spark: SparkSession, audit_dir: str, output_dir: str
) -> dict[str, str]:
    """Publish the dashboard tables for the audit in `audit_dir` as CSV and return their paths.

    The scored records are also written to `output_dir` as `drill_down_records`, in Parquet so that readers can use
    column pruning and predicate pushdown.
    """
    scored, report = load_all(
        spark, audit_dir, {"scored_records": None, "quality_report": None}
    ).values()
    if not (scored.columns and report.columns):
        raise FileNotFoundError(f"No audit has been published in {audit_dir}")
    scored = write_output_table(scored, output_dir, "drill_down_records")
    return publish_all(spark, build_dashboard_tables(scored, report), output_dir)
