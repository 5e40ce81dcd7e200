"""Spark helpers shared by the operators: materialized tables, skew-aware joins and sampling."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import cache, cached_property
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    create_map,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)

from topicmill.llm import sieve
from topicmill.llm.texts import CHUNK_BYTES, chunk_slices
from topicmill.operators.bounded import MAX_BROADCAST_BYTES
from topicmill.sources.scratch import ScratchTable

MAX_BROADCAST_ROWS = 300_000
MAX_HOT_GROUPS = 10_000
_DRAW_RESOLUTION = 1 << 52

TextFunction = Callable[[pa.Array], pa.Array]


class MaterializedTable(ScratchTable):
    """A scratch table that records ``n_rows`` and other metrics (``figures``) during the write."""

    def __init__(self, df: DataFrame, label: str, **metrics: Column) -> None:
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        super().__init__(
            df.observe(observation, count("*").alias("n_rows"), *metric_columns), label
        )
        self.figures = observation.get
        self.n_rows = self.figures["n_rows"]

    @cached_property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return (
            self.n_rows <= MAX_BROADCAST_ROWS
            and self.size_in_bytes() <= MAX_BROADCAST_BYTES
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows


class WorkerSingleton:
    """An object created once per worker process and reused by all tasks of a stage.

    ``make`` is broadcast with its data and code, so executors do not need the library installed.
    """

    def __init__(self, spark: SparkSession, make: Callable[[], object]) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"make": cloudpickle.dumps(make)}
        )

    @property
    def value(self) -> Any:
        """The worker's instance, created on first access inside a task."""
        state = self._broadcast.value
        if "made" not in state:
            state["made"] = cloudpickle.loads(state["make"])()
        return state["made"]

    def destroy(self) -> None:
        """Destroy the broadcast and all its copies. Tasks cannot use the object afterwards."""
        self._broadcast.destroy()


def group_size() -> Column:
    """Return the ``group_size`` aggregate that ``skew_join`` expects in its groups table."""
    return count("*").alias("group_size")


def skew_join(
    df: DataFrame, groups: MaterializedTable, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-group aggregates (``inner`` or ``left``), handling skewed join keys.

    Hot groups use a broadcast join. A group is hot if it holds more than ``1 / MAX_HOT_GROUPS``
    of the rows, so at most ``MAX_HOT_GROUPS`` groups can be hot.
    """
    if groups.is_small:
        return df.join(broadcast(groups.rows), on, how)
    total_rows = groups.rows.agg(F.sum("group_size")).first()[0] or 0
    is_hot = col("group_size") > total_rows // MAX_HOT_GROUPS
    hot_groups = broadcast(groups.rows.where(is_hot))
    cold_joined = df.join(hot_groups, on, "left_anti").join(
        groups.rows.where(~is_hot), on, how
    )
    return df.join(hot_groups, on).unionByName(cold_joined)


def join_wide_rows(
    df: DataFrame, table: MaterializedTable, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a lookup table (``inner``, ``left`` or ``left_anti``).

    A small table is broadcast. For a larger one, a Bloom filter of its join keys is broadcast so
    that only likely matches are shuffled. All rows are shuffled only if the table exceeds the
    Bloom filter's capacity.
    """
    if table.is_small or table.n_rows > sieve.CAPACITY:
        return df.join(table.for_join(), on, how)
    candidates, unmatched = sieve.split_by_bloom_filter(
        df, table.rows, on, table.n_rows
    )
    joined = candidates.join(table.rows, on, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, dropping other columns to avoid name collisions."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, with all columns, for operators that look up documents by id.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last is
    kept. Texts are shuffled only if there are duplicate ids.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    if not valid_docs.groupBy("doc_id").count().where(col("count") > 1).count():
        return valid_docs
    row_hash = xxhash64(to_json(struct("*")))
    window = Window.partitionBy("doc_id").orderBy(desc("text"), row_hash)
    rank_col = f"rank_{uuid.uuid4().hex}"
    ranked = valid_docs.withColumn(rank_col, row_number().over(window))
    return ranked.where(col(rank_col) == 1).drop(rank_col)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, preserving column order."""
    excluded_ids = MaterializedTable(excluded.select("doc_id"), "unwanted")
    wrapped = docs.select("doc_id", struct("*").alias("row"))
    return join_wide_rows(wrapped, excluded_ids, ["doc_id"], "left_anti").select(
        "row.*"
    )


def uniform_draw(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_DRAW_RESOLUTION)) / _DRAW_RESOLUTION


def stratified_sample(
    docs: DataFrame, stratum: Column, sizes: Mapping, limit: int
) -> DataFrame:
    """Sample at most ``limit`` rows per stratum by hashing ``doc_id``, given stratum ``sizes``.

    Each stratum is downsampled to about twice the limit before the shuffle.
    """
    rates = [
        (lit(name), lit((2 * limit + 20) / size))
        for name, size in sizes.items()
        if size
    ]
    if not rates:
        return docs.limit(0)
    sample_key = uniform_draw("doc_id", lit("sample"))
    downsampled = docs.where(
        sample_key < try_element_at(create_map(*chain(*rates)), stratum)
    )
    rank = row_number().over(Window.partitionBy(stratum).orderBy(sample_key, "text"))
    return (
        downsampled.withColumn("place", rank).where(col("place") <= limit).drop("place")
    )


def release_memory() -> None:
    """Return freed memory to the OS, so reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    # PyArrow only releases its default pool, whichever pool is called. NumPy uses libc's allocator.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def map_text_batches(
    text: Column,
    make_mapper: Callable[[], TextFunction],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text by applying a function to chunks of about ``chunk_bytes``.

    ``make_mapper`` creates that function once per non-empty task. Invalid UTF-8 is replaced with
    U+FFFD before the function is called.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_mapper = cache(make_mapper)
        for texts in batches:
            yield from (
                get_mapper()(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)
            )
        release_memory()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(map_batches, result_type).asNondeterministic()(
        make_valid_utf8(text)
    )
