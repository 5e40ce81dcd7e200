"""Helpers for running SQL in DuckDB, comparing tables and inspecting query plans."""

from __future__ import annotations

import inspect
import io
import math
import os
from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from functools import partial
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from topicmill.operators.bounded import create_local_df
from topicmill.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over a collection's tables and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(sql))


def run_concurrently(
    jobs: dict[Hashable, Callable[[], DataFrame]],
) -> dict[Hashable, Future]:
    """Run small jobs concurrently to speed up tests. Each future holds a table or an exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=job: job().toArrow())
            for name, job in jobs.items()
        }


class JobResults:
    """Results and output directories of jobs run concurrently on one collection."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_root: Path, jobs: list
    ) -> None:
        def bind_args(job: Callable) -> Callable[[], DataFrame]:
            has_output = "output_dir" in inspect.signature(job).parameters
            return partial(
                job, spark, data_dir, *([str(self.folder(job))] if has_output else [])
            )

        self._root = output_root
        self._results = run_concurrently({job: bind_args(job) for job in jobs})

    def rows(self, job: Callable) -> pd.DataFrame:
        """Return the job's result as a pandas DataFrame, or re-raise its exception."""
        return self._results[job].result().to_pandas()

    def folder(self, job: Callable) -> Path:
        """Return the job's output directory."""
        return self._root / job.__name__


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=repr)


def evaluate_column_function(
    spark: SparkSession, func: Callable[[Column], Column], texts: list
) -> list:
    """Apply a column function to each input string and collect the results."""
    df = create_local_df(spark, [{"text": text} for text in texts], "text STRING")
    return [row[0] for row in df.select(func(df.text)).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_options = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.set(name, value)


def _normalise_type(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list<{_normalise_type(dtype.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast("int64") if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and within a float tolerance."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    actual_schema = [
        (field.name, _normalise_type(field.type)) for field in actual_table.schema
    ]
    expected_schema = [
        (field.name, _normalise_type(field.type)) for field in expected_table.schema
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} != {expected_table.num_rows} rows"


def _close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-8, abs_tol=1e-11)
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_close, ours, theirs))
    return ours == theirs
