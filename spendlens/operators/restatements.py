"""Apply publishers' corrections to the ledger as a change data capture (CDC) feed.

Each change has a `change_id` (shared by duplicate deliveries), the target `row_id`, a `change_type`, an `issued_at`
timestamp and the full updated record. Results do not depend on the order in which changes arrive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from spendlens.distributed.checkpoints import checkpoint, checkpoint_with_stats
from spendlens.distributed.joins import broadcast_if_small
from spendlens.distributed.ordering import max_by_key, with_row_number_and_offsets
from spendlens.functions.evaluation import with_column_evaluated_once
from spendlens.operators.features import build_ledger_features, with_totals
from spendlens.operators.scoring import SCORING_INPUTS, flag
from spendlens.schema import LEDGER_FIELDS, MONEY_SUM_TYPE
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds

# Sort key for changes to the same record; the change with the greatest key takes precedence.
CHANGE_ORDER_COLUMNS = ("issued_at", "change_id")
_CHANGE_METADATA_FIELDS = ("row_id", "change_id", "change_type", "issued_at")
_SUMMARY_FIELDS = ("mp_name", "financial_year", "total_spend")


def _invalid_reason() -> Column:
    return (
        when(col("row_id").isNull(), "missing_row_id")
        .when(col("issued_at").isNull(), "missing_issued_at")
        .when(
            expr("(change_type in ('upsert', 'withdraw')) is not true"),
            "unknown_change_type",
        )
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(_invalid_reason().isNull())


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, with the rejection `reason`."""
    return changes.withColumn("reason", _invalid_reason()).filter("reason is not null")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each record."""
    return max_by_key(valid_changes(changes), ["row_id"], CHANGE_ORDER_COLUMNS)


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Project valid changes to their metadata plus name, year and total spend, which are null for withdrawals."""
    summary_exprs = (
        f"if(change_type = 'withdraw', null, {field}) as {field}"
        for field in _SUMMARY_FIELDS
    )
    return with_totals(valid_changes(changes)).selectExpr(
        *_CHANGE_METADATA_FIELDS, *summary_exprs
    )


def ledger_to_changes(ledger: DataFrame) -> DataFrame:
    """Convert ledger records to the change schema, as original versions that any actual change supersedes."""
    return ledger.selectExpr(
        "row_id",
        "bigint(null) as change_id",
        "'original' as change_type",
        "cast(null as timestamp_ntz) as issued_at",
        *LEDGER_FIELDS,
    )


def _summarize_ledger(ledger: DataFrame) -> DataFrame:
    return with_totals(ledger_to_changes(ledger)).select(
        *_CHANGE_METADATA_FIELDS, *_SUMMARY_FIELDS
    )


def merge_changes(target: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Upsert materialized `get_latest_changes` output into `ledger_to_changes` output or a previous merge result.

    Withdrawals are kept as tombstones so that a late-arriving older upsert cannot restore the record;
    `get_active_records` filters them out. `target` is not shuffled as long as the changed IDs can be broadcast.
    """

    def drop_superseded(
        df: DataFrame, other: DataFrame, comparison_op: str
    ) -> DataFrame:
        other_versions = checkpoint_with_stats(
            other.select("row_id", *CHANGE_ORDER_COLUMNS).toDF(
                "row_id", "rival_at", "rival_id"
            )
        )
        joined = df.join(broadcast_if_small(other_versions), "row_id", "left")
        return joined.filter(
            f"rival_id is null or (issued_at, change_id) {comparison_op} (rival_at, rival_id)"
        )

    latest_changes = latest_changes.selectExpr(
        *(f"cast({name} as {sql_type}) as {name}" for name, sql_type in target.dtypes)
    )
    unchanged_rows = drop_superseded(target, latest_changes, ">=")
    applied_changes = drop_superseded(
        latest_changes, target.filter("change_id is not null"), ">"
    )
    return unchanged_rows.unionByName(applied_changes).select(*target.columns)


def get_active_records(merged: DataFrame) -> DataFrame:
    """Return the non-withdrawn records of a merged table, each with its last applied `change_id`, if any."""
    return merged.filter("change_type != 'withdraw'").drop("change_type", "issued_at")


def build_record_history(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a validity period per version: the ledger record as version 0, then its changes.

    Only the changes are sorted. Ledger records get `valid_to` from a join to their earliest change.
    """
    distinct_changes = checkpoint(summarize_changes(changes).distinct())
    change_versions = with_row_number_and_offsets(
        distinct_changes,
        ["row_id"],
        CHANGE_ORDER_COLUMNS,
        "version_no",
        {"valid_to": ("issued_at", 1)},
    )
    first_changes = checkpoint_with_stats(
        distinct_changes.groupBy("row_id").agg(F.min("issued_at").alias("valid_to"))
    )
    original_versions = (
        _summarize_ledger(ledger)
        .selectExpr("*", "0L as version_no")
        .join(broadcast_if_small(first_changes), "row_id", "left")
    )
    return original_versions.unionByName(change_versions).selectExpr(
        "row_id",
        "version_no",
        "change_id",
        "change_type",
        "issued_at as valid_from",
        "valid_to",
        "valid_to is null and change_type != 'withdraw' as is_current",
        *_SUMMARY_FIELDS,
    )


def compute_yearly_impact(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each year's record count and total spend before and after applying the changes."""
    before = _summarize_ledger(ledger)
    after = merge_changes(
        before, checkpoint(get_latest_changes(summarize_changes(changes)))
    )
    combined = get_active_records(
        before.selectExpr("*", "false as corrected").union(
            after.selectExpr("*", "true")
        )
    )

    def sum_spend_if(condition: str) -> str:
        return f"cast(coalesce(sum(if({condition}, total_spend, null)), 0) as {MONEY_SUM_TYPE})"

    yearly_totals = combined.groupBy("financial_year").agg(
        expr("count_if(not corrected) as records_before"),
        expr("count_if(corrected) as records_after"),
        expr("count(change_id) as records_restated"),
        expr(f"{sum_spend_if('not corrected')} as spend_before"),
        expr(f"{sum_spend_if('corrected')} as spend_after"),
    )
    return yearly_totals.selectExpr(
        "*", f"cast(spend_after - spend_before as {MONEY_SUM_TYPE}) as spend_change"
    )


def find_priority_changes(
    ledger: DataFrame, changes: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the records that changes add, withdraw or reprioritize, either directly or by shifting peer baselines.

    A single full outer join pairs each record's old and new scoring inputs; both scoring passes reuse the result.
    """
    inputs_expr = f"struct({', '.join(SCORING_INPUTS)})"
    corrected_inputs = build_ledger_features(valid_changes(changes)).selectExpr(
        *_CHANGE_METADATA_FIELDS, f"{inputs_expr} as corrected"
    )
    paired = checkpoint(
        build_ledger_features(ledger)
        .selectExpr("row_id", f"{inputs_expr} as old")
        .join(
            max_by_key(corrected_inputs, ["row_id"], CHANGE_ORDER_COLUMNS),
            "row_id",
            "full",
        )
        .selectExpr(
            "row_id",
            "change_type",
            "old",
            "case when change_type is null then old when change_type = 'upsert' then corrected end as new",
        )
    )
    for side in ("old", "new"):
        # The missing side of an added or withdrawn record has null amounts, so it does not affect peer baselines.
        paired = flag(paired.select("*", f"{side}.*"), thresholds).selectExpr(
            *paired.columns,
            f"nvl2({side}, risk_priority, null) as {side}_priority",
            f"nvl2({side}, risk_flag_count, null) as {side}_flag_count",
        )
    cause = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "withdrawn")
        .when(col("change_type").isNotNull(), "restated")
        .otherwise("peers_moved")
    )
    compared = with_column_evaluated_once(
        paired, "moved", expr("old_priority is distinct from new_priority")
    )
    return compared.filter("moved").select(
        "row_id",
        cause.alias("cause"),
        "old_priority",
        "new_priority",
        "old_flag_count",
        "new_flag_count",
    )
