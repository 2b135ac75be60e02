"""Versioned tables that remain readable if a run fails mid-write. Concurrent writers are not supported."""

import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.filesystem import (
    join_path,
    create_file,
    exists,
    move_folder,
    read_file,
)

log = logging.getLogger(__name__)

CURRENT_DIR_NAME = "current"
_VERSION_FILE = "_version"


@dataclass(frozen=True)
class VersionedTable:
    """A table of immutable versions, numbered consecutively from 0. Data is never overwritten or deleted.

    Each write attempt uses its own directory and is committed by creating a marker file that points to it.
    Cleanup of superseded versions and failed attempts is left to the storage retention policy.
    """

    spark: SparkSession
    path: str

    def _marker(self, version: int) -> str:
        return join_path(self.path, f"_committed/{version}")

    def has(self, version: int) -> bool:
        return exists(self.spark, self._marker(version))

    def versions(self) -> range:
        """Find the committed versions by binary search, since a stream accumulates too many to list on every batch."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return range(
            bisect_left(
                range(upper_bound), True, key=lambda version: not self.has(version)
            )
        )

    def location(self, version: int) -> str:
        """Return the data directory of a committed version."""
        return join_path(self.path, read_file(self.spark, self._marker(version)))

    def commit_with(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> str:
        """Call `write_fn` on a new directory, commit it as `version` (default: the next) and return its path.

        Idempotent: committing an existing version is a no-op.
        """
        next_version = len(self.versions())
        version = next_version if version is None else version
        if version > next_version:
            raise ValueError(
                f"{self.path} needs version {next_version} before version {version}"
            )
        if version == next_version:
            attempt_dir = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
            write_fn(join_path(self.path, attempt_dir))
            create_file(self.spark, self._marker(version), attempt_dir)
            log.info("Committed version %d of %s", version, self.path)
        return self.location(version)

    def commit(self, frame: DataFrame, version: int | None = None) -> str:
        """Commit a DataFrame as Parquet."""
        return self.commit_with(frame.write.parquet, version)

    def read(self, versions: Sequence[int] | None = None, part: str = "") -> DataFrame:
        """Read the union of the given Parquet versions (default: all). `part` selects a subdirectory of each."""
        versions = self.versions() if versions is None else versions
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        return self.spark.read.parquet(
            *(join_path(self.location(version), part) for version in versions)
        )

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read(self.versions()[-1:])


@dataclass(frozen=True)
class BatchTable:
    """A table of numbered batches that uses tiered compaction to limit the number of versions a reader opens.

    Every `fan_in`-th version compacts the last `fan_in` batches, every `fan_in ** 2`-th version the last `fan_in ** 2`,
    and so on, so `fan_in` must not change once the table exists. After a year at one batch per minute, a reader opens
    at most 75 versions and no row has been written more than five times. The optional `merge` function reduces rows to
    one per key, and its result must not depend on batch boundaries.
    """

    table: VersionedTable
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 16

    def _batches_in(self, version: int) -> int:
        num_batches = 1
        while (version + 1) % (num_batches * self.fan_in) == 0:
            num_batches *= self.fan_in
        return num_batches

    def _versions_holding(self, batch_ids: range) -> list[int]:
        versions, version = [], batch_ids.stop - 1
        while version in batch_ids:
            versions.append(version)
            version -= self._batches_in(version)
        return versions

    def current_versions(self) -> list[int]:
        """Return the versions that together contain every batch exactly once."""
        return self._versions_holding(self.table.versions())

    def taken_in_by(self, version: int) -> list[int]:
        """Return the earlier versions that are compacted into `version`."""
        return self._versions_holding(
            range(version + 1 - self._batches_in(version), version)
        )

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch as `batch_id` (default: the next). IDs start at 0, and adding an existing ID is a no-op."""
        batch_id = len(self.table.versions()) if batch_id is None else batch_id
        if versions_to_compact := self.taken_in_by(batch_id):
            df = df.unionByName(self.table.read(versions_to_compact))
        self.table.commit(self.merge(df) if self.merge else df, batch_id)

    def read(self, part: str = "") -> DataFrame:
        versions = self.current_versions()
        df = self.table.read(versions, part)
        return self.merge(df) if self.merge and len(versions) > 1 else df


@dataclass(frozen=True)
class Publication:
    """A set of outputs that are replaced together and exposed to consumers at the stable path `<path>/current`.

    Each run is written and committed as a version under `_runs`. The previous run is then moved from `current` back to
    its version directory, where it is retained, and the new run is moved to `current`. If any step fails, `latest`
    still resolves to a complete run. Requires a filesystem with atomic directory renames.
    """

    spark: SparkSession
    path: str

    @property
    def _runs(self) -> VersionedTable:
        return VersionedTable(self.spark, join_path(self.path, "_runs"))

    @property
    def current(self) -> str:
        return join_path(self.path, CURRENT_DIR_NAME)

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` on a new directory and promote it to `current`."""
        version = len(self._runs.versions())
        version_file = join_path(self.current, _VERSION_FILE)
        current_exists = exists(self.spark, self.current)
        if current_exists and not exists(self.spark, version_file):
            raise FileExistsError(
                f"{self.current} holds something other than a published run"
            )

        def write_with_version_file(folder: str) -> None:
            write_fn(folder)
            create_file(self.spark, join_path(folder, _VERSION_FILE), str(version))

        run_dir = self._runs.commit_with(write_with_version_file, version)
        if current_exists:
            move_folder(
                self.spark,
                self.current,
                self._runs.location(int(read_file(self.spark, version_file))),
            )
        move_folder(self.spark, run_dir, self.current)
        return self.current

    def latest(self) -> str | None:
        """Return the directory of the latest committed run, or None if there is none."""
        if not (versions := self._runs.versions()):
            return None
        run_dir = self._runs.location(versions[-1])
        return run_dir if exists(self.spark, run_dir) else self.current
