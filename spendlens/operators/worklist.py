"""Build the worklist of open reviews by joining reviewer decisions to the corrected ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from spendlens.distributed.checkpoints import (
    checkpoint,
    checkpoint_to_parquet,
    checkpoint_with_stats,
)
from spendlens.distributed.joins import broadcast_if_small
from spendlens.distributed.ordering import with_row_number
from spendlens.operators.features import build_ledger_features
from spendlens.operators.queue import review_queue
from spendlens.operators.restatements import (
    ledger_to_changes,
    merge_changes,
    get_latest_changes,
)
from spendlens.operators.scoring import SCORING_INPUTS, flag
from spendlens.schema import MEMBER_YEAR_KEYS
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds

_RECORD_VERSION_FIELDS = ("row_id", "change_id", "issued_at")


def _get_latest_decisions(outcomes: DataFrame) -> DataFrame:
    """Return the latest decision for each reviewed record, or nulls if no review has reached a decision."""
    decision = when(
        col("follow_up").isNotNull(), struct("reviewed_at", "review_id", "follow_up")
    )
    latest = (
        outcomes.filter("row_id is not null")
        .groupBy("row_id")
        .agg(F.max(decision).alias("decision"))
    )
    return latest.selectExpr("row_id", "true as reviewed", "decision.*")


def build_worklist(
    ledger: DataFrame,
    changes: DataFrame,
    outcomes: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the corrected records that need attention, with their review `state` and queue position (`place`).

    A record is 'reopened' if it was restated after its latest decision, or if that decision has no timestamp and the
    record has been restated. The other states are 'follow_up', 'in_review' and, for High and Medium priority,
    'unreviewed'. Cleared records are excluded.
    """
    merged = merge_changes(
        ledger_to_changes(ledger), checkpoint(get_latest_changes(changes))
    )
    records = build_ledger_features(merged.filter("change_type != 'withdraw'"))
    records = checkpoint_to_parquet(
        records.select(*_RECORD_VERSION_FIELDS, *MEMBER_YEAR_KEYS, *SCORING_INPUTS)
    )
    queue = review_queue(flag(records, thresholds), _RECORD_VERSION_FIELDS)

    restated_after_review = (
        "change_id is not null and (reviewed_at is null or reviewed_at < issued_at)"
    )
    state = (
        when(expr(f"follow_up is not null and {restated_after_review}"), "reopened")
        .when(col("follow_up"), "follow_up")
        .when(~col("follow_up"), None)
        .when(col("reviewed"), "in_review")
        .when(col("risk_priority") != "Low", "unreviewed")
    )
    output_columns = (
        "review_rank",
        *MEMBER_YEAR_KEYS,
        "risk_priority",
        "total_spend",
        "risk_explanations",
        "review_id",
        "change_id",
    )
    joined = queue.join(
        broadcast_if_small(checkpoint_with_stats(_get_latest_decisions(outcomes))),
        "row_id",
        "left",
    )
    open_items = joined.select("row_id", state.alias("state"), *output_columns).filter(
        "state is not null"
    )
    return with_row_number(open_items, [], ["review_rank"], "place").select(
        "row_id", "place", "state", *output_columns
    )
