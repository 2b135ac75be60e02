"""Merge-on-read storage for the ledger and publishers' corrections."""

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.restatements import (
    ledger_to_changes,
    filter_invalid_changes,
    get_active_records,
    merge_changes,
    get_latest_changes,
)
from spendlens.sources.filesystem import join_path
from spendlens.sources.versioned import BatchTable, VersionedTable


class LedgerStore:
    """Store the corrected ledger and a quarantine table of invalid changes.

    To avoid rewriting a large ledger for a small feed, changes are stored separately and merged on read. They are
    compacted into a new ledger version once their count exceeds the fraction `rewrite_threshold` of its records. Every
    write creates a new version and merges are idempotent, so an interrupted merge can safely be retried.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rewrite_threshold: float = 0.05
    ):
        self._ledger = VersionedTable(spark, join_path(base_dir, "ledger"))
        self._pending = VersionedTable(spark, join_path(base_dir, "pending_changes"))
        self._quarantine = BatchTable(
            VersionedTable(spark, join_path(base_dir, "quarantine"))
        )
        self._rewrite_at = rewrite_threshold

    def create(self, ledger: DataFrame) -> None:
        """Write the originally published ledger as version 0, unless that version already exists."""
        self._ledger.commit(ledger_to_changes(ledger), version=0)

    def merge(self, changes: DataFrame) -> None:
        """Merge a change feed and quarantine any invalid changes that are not already quarantined."""
        invalid_changes = filter_invalid_changes(changes).distinct()
        if self._quarantine.current_versions():
            invalid_changes = invalid_changes.join(
                self.quarantine().select("change_id"), "change_id", "left_anti"
            )
        self._quarantine.add(invalid_changes)

        if self._pending.versions():
            changes = changes.unionByName(self._pending.latest())
        self._pending.commit(get_latest_changes(changes))

        pending = self._pending.latest()
        ledger = self._ledger.latest()
        if pending.count() > self._rewrite_at * ledger.count():
            self._ledger.commit(merge_changes(ledger, pending))
            self._pending.commit(pending.limit(0))

    def records(self) -> DataFrame:
        """Return the active ledger records with all merged changes applied."""
        # Read pending changes first: compaction between the two reads can then only reapply a change, which is harmless.
        pending = self._pending.latest() if self._pending.versions() else None
        ledger = self._ledger.latest()
        return get_active_records(
            ledger
            if pending is None or pending.isEmpty()
            else merge_changes(ledger, pending)
        )

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid changes with their rejection `reason`."""
        return self._quarantine.read()
