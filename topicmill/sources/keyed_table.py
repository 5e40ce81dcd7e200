"""A versioned Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from topicmill.sources import filesystem
from topicmill.sources.sinks import stage_and_commit_tables

FIRST_VERSION = 0

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus versioned change sets.

    An upsert writes only the incoming rows. A version is committed once its manifest is written
    and is then immutable, so readers see either the old or the new table even if a writer fails.
    Concurrent writers are not supported. Superseded versions are retained.

    Attributes:
        merge: reduces the existing and incoming rows for each key to one row. Must be
            independent of row order.
        compact_after: the number of change sets that triggers compaction into a new snapshot.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 32

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        latest_versions = (self._newest(prefix) for prefix in (_SNAPSHOT, _CHANGES))
        return max(
            (version for version in latest_versions if version is not None),
            default=None,
        )

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as the first version, unless the table already exists."""
        if self.version() is None:
            self._commit(df, _SNAPSHOT, FIRST_VERSION)

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert rows with unique keys as ``version``. Return False if already at or past it."""
        current_version = self.version()
        if current_version is not None and current_version >= version:
            return False
        self._commit(df, _CHANGES, version)
        if (
            len(self._change_numbers(self._newest(_SNAPSHOT), version))
            >= self.compact_after
        ):
            self._commit(self.read(version), _SNAPSHOT, version)
        return True

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Only changed keys are merged."""
        snapshot_version = self._newest(_SNAPSHOT, version)
        change_versions = self._change_numbers(snapshot_version, version)
        changes_df = self._scan(_CHANGES, change_versions)
        if snapshot_version is None:
            return self._merged(changes_df) if len(change_versions) > 1 else changes_df
        snapshot_df = self._scan(_SNAPSHOT, [snapshot_version])
        if not change_versions:
            return snapshot_df
        join_keys = list(self.keys)
        to_merge_df = snapshot_df.join(changes_df, join_keys, "left_semi").unionByName(
            changes_df
        )
        unchanged_df = snapshot_df.join(changes_df, join_keys, "left_anti").select(
            snapshot_df.columns
        )
        return unchanged_df.unionByName(self._merged(to_merge_df))

    def changed_keys(self, after_version: int, max_version: int) -> DataFrame:
        """Return the keys written in ``(after_version, max_version]``, possibly with duplicates."""
        return self._scan(
            _CHANGES, self._change_numbers(after_version, max_version)
        ).select(*self.keys)

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df).select(df.columns)

    def _path(self, prefix: str, version: int) -> str:
        return filesystem.numbered_folder_path(self.folder, prefix, version)

    def _newest(self, prefix: str, max_version: int | None = None) -> int | None:
        return filesystem.find_latest_complete_number(
            self.spark, self.folder, prefix, max_version
        )

    def _change_numbers(
        self, after_version: int | None, max_version: int | None
    ) -> list[int]:
        return [
            version
            for version in filesystem.list_folder_numbers(
                self.spark, self.folder, _CHANGES
            )
            if (after_version is None or version > after_version)
            and (max_version is None or version <= max_version)
            and filesystem.is_complete(self.spark, self._path(_CHANGES, version))
        ]

    def _scan(self, prefix: str, versions: list[int]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(self._path(prefix, v) for v in versions)
        )

    def _commit(self, df: DataFrame, prefix: str, version: int) -> None:
        path = self._path(prefix, version)
        stage_and_commit_tables({path.rpartition("/")[2]: df}, self.folder)
        filesystem.write_manifest(
            self.spark, path, {"version": version, "keys": self.keys}
        )
