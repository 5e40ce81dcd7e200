"""Term-topic matrices, with one row per vocabulary term and one column per topic."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, desc, lit, posexplode

from topicmill.functions.arrays import unrolled_array
from topicmill.operators.arrow import to_list_array, to_matrix
from topicmill.operators.bounded import fits_in_memory, create_local_df
from topicmill.operators.ranking import top_per_group
from topicmill.operators.vocabulary import Vocabulary
from topicmill.sources.scratch import materialize

ROW_SCHEMA = "term_id INT, weights ARRAY<DOUBLE>"
_TOP_TERMS_SCHEMA = "topic INT, rank INT, term_id INT, weight DOUBLE"

RowFunction = Callable[..., np.ndarray]


class TermMatrix:
    """A distributed matrix of any size, backed by a DataFrame of ``term_id, weights``."""

    def __init__(self, table: DataFrame, n_terms: int, width: int) -> None:
        self.spark, self.table = table.sparkSession, table
        self.n_terms, self.width = n_terms, width

    @cached_property
    def totals(self) -> np.ndarray:
        """The sum of each column."""
        return np.array(self.table.agg(summed_weights(self.width)).first()[0])

    def apply(self, func: RowFunction, *others: TermMatrix) -> TermMatrix:
        """Apply ``func`` to the matrices aligned on ``term_id``. It must treat rows independently."""
        matrices = [self, *others]
        widths = [matrix.width for matrix in matrices]
        joined_df = self.table.toDF("term_id", "weights_0")
        for i, other in enumerate(others, 1):
            joined_df = joined_df.join(
                other.table.toDF("term_id", f"weights_{i}"), "term_id"
            )

        def apply_to_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                term_ids, *columns = batch.columns
                yield to_record_batch(term_ids, func(*map(to_matrix, columns, widths)))

        output_width = func(*(np.ones((1, width)) for width in widths)).shape[1]
        result_df = materialize(
            joined_df.mapInArrow(apply_to_batches, ROW_SCHEMA), "matrix"
        )
        return TermMatrix(result_df, self.n_terms, output_width)

    def release(self) -> None:
        """Destroy any broadcast of this matrix. Results that depend on it must be consumed first."""

    def cells(self) -> DataFrame:
        """Return the matrix in long format: ``term_id, topic, weight``."""
        return self.table.select(
            "term_id", posexplode("weights").alias("topic", "weight")
        )

    def leaders(self, n: int) -> DataFrame:
        """Return ``topic, rank, term_id, weight`` for each topic's top ``n`` terms by weight."""
        top_terms = top_per_group(
            self.cells(), ["topic"], [desc("weight"), "term_id"], n
        )
        return top_terms.select("topic", "rank", "term_id", "weight")


class SmallTermMatrix(TermMatrix):
    """A matrix known to fit in driver memory, so no Spark job is needed between passes."""

    def __init__(self, spark: SparkSession, values: np.ndarray) -> None:
        self.spark = spark
        self.values = np.ascontiguousarray(values)
        self.n_terms, self.width = values.shape

    @cached_property
    def table(self) -> DataFrame:
        """The matrix as a DataFrame of ``term_id, weights``."""
        arrow_table = pa.table(to_record_batch(np.arange(self.n_terms), self.values))
        return self.spark.createDataFrame(arrow_table)

    @cached_property
    def broadcast(self) -> Broadcast:
        """The matrix values as a cached broadcast variable."""
        return self.spark.sparkContext.broadcast(self.values)

    def release(self) -> None:
        if "broadcast" in vars(self):
            self.broadcast.destroy()
            del self.broadcast

    @cached_property
    def totals(self) -> np.ndarray:
        return self.values.sum(axis=0)

    def apply(self, func: RowFunction, *others: TermMatrix) -> TermMatrix:
        if not all(isinstance(other, SmallTermMatrix) for other in others):
            return super().apply(func, *others)
        return SmallTermMatrix(
            self.spark, func(self.values, *(other.values for other in others))
        )

    def leaders(self, n: int) -> DataFrame:
        top_ids = np.argsort(-self.values, axis=0, kind="stable")[:n]
        rows = [
            {
                "topic": topic,
                "rank": i + 1,
                "term_id": term_id,
                "weight": self.values[term_id, topic],
            }
            for (topic, i), term_id in np.ndenumerate(top_ids.T)
        ]
        return create_local_df(self.spark, rows, _TOP_TERMS_SCHEMA)


def sum_rows(
    partial_rows: DataFrame,
    n_terms: int,
    width: int,
    max_rows_per_term: int | None = None,
) -> TermMatrix:
    """Sum ``weights`` by ``term_id`` into a matrix, filling missing terms with zeros.

    The aggregation runs in Spark unless ``max_rows_per_term`` guarantees that all rows fit in driver
    memory, in which case they are summed locally to avoid a shuffle.
    """
    spark = partial_rows.sparkSession
    n_cells = n_terms * width
    if not fits_in_memory(n_cells):
        zeros = spark.range(n_terms).select(
            col("id").cast("int").alias("term_id"),
            array_repeat(lit(0.0), width).alias("weights"),
        )
        summed = (
            partial_rows.unionByName(zeros)
            .groupBy("term_id")
            .agg(summed_weights(width))
        )
        return TermMatrix(materialize(summed, "matrix"), n_terms, width)
    if max_rows_per_term is None or not fits_in_memory(n_cells * max_rows_per_term):
        partial_rows = partial_rows.groupBy("term_id").agg(summed_weights(width))
    arrow_table = partial_rows.toArrow()
    term_ids = arrow_table["term_id"].to_numpy()
    weights = to_matrix(arrow_table["weights"], width)
    columns = [np.bincount(term_ids, column, n_terms) for column in weights.T]
    return SmallTermMatrix(spark, np.column_stack(columns).astype(float))


def summed_weights(width: int) -> Column:
    """Return an aggregate expression that sums ``weights`` arrays element-wise."""
    return unrolled_array("sum(weights[{i}])", width).alias("weights")


def build_term_matrix(
    vocabulary: Vocabulary, width: int, init_fn: RowFunction
) -> TermMatrix:
    """Build a matrix over the vocabulary, with rows given by ``init_fn(term_ids, frequencies)``."""

    def build_rows(terms: pa.RecordBatch | pa.Table) -> np.ndarray:
        return init_fn(terms["term_id"].to_numpy(), terms["tf"].to_numpy())

    def build_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(terms["term_id"], build_rows(terms)) for terms in batches
        )

    if vocabulary.local is not None and fits_in_memory(vocabulary.size * width):
        return SmallTermMatrix(
            vocabulary.table.sparkSession, build_rows(vocabulary.local)
        )
    weights_df = vocabulary.table.select("term_id", "tf").mapInArrow(
        build_batches, ROW_SCHEMA
    )
    return sum_rows(weights_df, vocabulary.size, width, max_rows_per_term=1)


def to_record_batch(
    term_ids: np.ndarray | pa.Array, values: np.ndarray
) -> pa.RecordBatch:
    """Convert matrix rows to an Arrow record batch of ``term_id, weights``."""
    return pa.record_batch(
        {"term_id": pa.array(term_ids, pa.int32()), "weights": to_list_array(values)}
    )
