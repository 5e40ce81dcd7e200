"""Writers for result tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from topicmill.errors import InvalidInput
from topicmill.sources import filesystem

# These options preserve whitespace, quotes and line breaks, so CSV tables round-trip unchanged.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}


def write_table(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a table to a job's folder, replacing any previous run's table, and read it back."""
    return write_tables({name: df}, folder, file_format)[name]


def write_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "parquet",
    manifest: dict[str, Any] | None = None,
) -> dict[str, DataFrame]:
    """Write a set of related tables, then the folder's ``manifest``, and read the tables back.

    If any write fails, the previous run's output stays readable. An empty marker file identifies
    each table as job output; an existing path without one is rejected rather than overwritten.
    """
    spark = next(iter(tables.values())).sparkSession
    for name in tables:
        path = f"{folder}/{name}"
        marker_path = f"{folder}/_{name}.table"
        if not filesystem.exists(spark, marker_path):
            if filesystem.exists(spark, path):
                raise InvalidInput(
                    f"{path} exists, but is not the table of an earlier run"
                )
            filesystem.write_text(spark, marker_path, "")
    stage_and_commit_tables(tables, folder, file_format, manifest)
    options = _FORMAT_OPTIONS.get(file_format, {})
    return {
        name: spark.read.load(f"{folder}/{name}", file_format, df.schema, **options)
        for name, df in tables.items()
    }


def stage_and_commit_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "parquet",
    manifest: dict[str, Any] | None = None,
) -> None:
    """Write tables to a staging folder and move them into place once all writes succeed.

    Existing data at the target paths is moved to ``_superseded`` rather than deleted.
    """
    spark = next(iter(tables.values())).sparkSession
    run_id = uuid.uuid4().hex
    staging = filesystem.TemporaryFolder(spark, f"{folder}/_staging-{run_id}")
    try:
        for name, df in tables.items():
            options = _FORMAT_OPTIONS.get(file_format, {})
            df.write.save(f"{staging.path}/{name}", file_format, **options)
        if manifest is not None:
            filesystem.mark_incomplete(spark, folder)
        for name in tables:
            if filesystem.exists(spark, f"{folder}/{name}"):
                filesystem.move(
                    spark, f"{folder}/{name}", f"{folder}/_superseded/{run_id}/{name}"
                )
            filesystem.move(spark, f"{staging.path}/{name}", f"{folder}/{name}")
        if manifest is not None:
            filesystem.write_manifest(spark, folder, manifest)
    finally:
        staging.remove()
