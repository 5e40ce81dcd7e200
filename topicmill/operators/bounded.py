"""Collect and broadcast helpers that enforce size limits."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.errors import TooManyRows
from topicmill.sources.scratch import ScratchTable

MAX_BROADCAST_BYTES = 8 << 20
MAX_LOCAL_CELLS = 1 << 24
_SALTS = 32


def fits_in_memory(cells: int) -> bool:
    """Return whether this many 8-byte values can safely be collected or broadcast."""
    return cells <= MAX_LOCAL_CELLS


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as settings or class names; raise if it exceeds ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyRows(f"there are more than {limit} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a lookup table (``inner`` or ``left``) on a potentially skewed join key.

    The lookup table is materialized to measure its size, and broadcast if small enough. Otherwise
    the join key is salted using ``spread_by``, so no single task receives all rows for a key.
    """
    materialized = ScratchTable(lookup, "lookup")
    if materialized.size_in_bytes() <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(materialized.rows), list(on), how)
    salted = rows.withColumn("salt", pmod(F.hash(spread_by), lit(_SALTS)))
    replicated = materialized.rows.withColumn(
        "salt", explode(sequence(lit(0), lit(_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")
