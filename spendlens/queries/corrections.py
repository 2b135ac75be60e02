"""Queries that apply `restatements` to `spend_ledger`."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.distributed.checkpoints import new_work_dir
from spendlens.operators.restatements import (
    find_priority_changes,
    build_record_history,
    compute_yearly_impact,
)
from spendlens.operators.worklist import build_worklist
from spendlens.plans.ledger_store import LedgerStore
from spendlens.queries import inputs
from spendlens.settings import DEFAULT_THRESHOLDS, Thresholds
from spendlens.sources.tables import read_table, write_output_table


def merge_restatements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger, merge the corrections into it, and return the stored table."""
    store = LedgerStore(spark, output_dir or new_work_dir(spark, "ledger"))
    store.create(inputs.ledger(spark, data_dir))
    store.merge(read_table(spark, data_dir, "restatements"))
    return store.records()


def restatement_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every record version with its validity period (SCD Type 2) and return the stored table."""
    history = build_record_history(
        inputs.ledger(spark, data_dir), read_table(spark, data_dir, "restatements")
    )
    return write_output_table(
        history, output_dir or new_work_dir(spark, "history"), "record_history"
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of the corrections on each year's record count and total spend."""
    return compute_yearly_impact(
        inputs.ledger(spark, data_dir), read_table(spark, data_dir, "restatements")
    )


def rescore_after_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose priority changes after applying the corrections, with the cause."""
    return find_priority_changes(
        inputs.ledger(spark, data_dir), read_table(spark, data_dir, "restatements")
    )


def audit_worklist(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the corrected records that still need review according to `review_outcomes`, with their queue position."""
    changes, outcomes = (
        read_table(spark, data_dir, name)
        for name in ("restatements", "review_outcomes")
    )
    return build_worklist(inputs.ledger(spark, data_dir), changes, outcomes, thresholds)
