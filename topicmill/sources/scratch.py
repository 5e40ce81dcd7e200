"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkFiles, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from topicmill.errors import InvalidSettings
from topicmill.session import default_options
from topicmill.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Cached terms and vectors are several times larger than their source files.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def _get_configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )


def set_default_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    """Set the session's checkpoint directory, unless one is already configured."""
    if not _get_configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(folder)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured on a cluster.

    Local mode falls back to Spark's own temporary directory, which lasts until the session ends.
    """
    if folder := _get_configured_checkpoint_dir(spark):
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise InvalidSettings(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def _make_unique_path(spark: SparkSession, label: str) -> str:
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/topicmill/{label}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, requested: str | None, job: str) -> str:
    """Return the requested folder if given, otherwise a unique path named after the job."""
    return requested or _make_unique_path(spark, job)


def scratch_folder(spark: SparkSession) -> filesystem.TemporaryFolder:
    """Create a temporary folder on shared storage that is deleted on application exit."""
    return filesystem.TemporaryFolder(spark, _make_unique_path(spark, "scratch"))


class ScratchTable:
    """A DataFrame materialized once to shared storage and read back as ``rows``."""

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        spark = rows.sparkSession
        self._folder = scratch_folder(spark)
        self.path = f"{self._folder.path}/{label}"
        rows.write.options(**(write_options or {})).parquet(self.path)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    def size_in_bytes(self) -> int:
        """Return the total size of the table's files."""
        return filesystem.size_in_bytes(self.rows.sparkSession, self._folder.path)

    def discard(self) -> None:
        """Delete the table's files before application exit. ``rows`` can no longer be read."""
        self._folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to a table kept until application exit."""
    return ScratchTable(rows, label).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit.

    Within the context, files are read in small splits unless the session sets a split size.
    An already cached DataFrame is left unchanged.
    """
    if rows.is_cached:
        yield rows
        return
    with default_options(rows.sparkSession, _SMALL_SPLIT_CONF):
        rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            yield rows
        finally:
            rows.unpersist()
