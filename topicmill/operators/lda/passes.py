"""Term-topic and document-topic count passes over a vector table, for training and inference.

Both take a list of term-factor matrices. Each document is initialized from its ``topic_counts``
column, or uniformly if there is none. It is updated once with each matrix before the last, then
refined with the last one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    ifnull,
    inline_outer,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from topicmill.operators.arrow import (
    flatten_lists,
    list_lengths,
    to_list_array,
    to_matrix,
)
from topicmill.operators.lda.kernels import (
    DocumentBatch,
    InferenceSettings,
    infer_document_counts,
    term_counts,
)
from topicmill.operators.lda.matrix import (
    ROW_SCHEMA,
    SmallTermMatrix,
    TermMatrix,
    sum_rows,
    to_record_batch,
)
from topicmill.operators.vectors import zipped_entries

VECTOR_COLUMNS = ("term_ids", "counts")
_RESULT_FIELDS = [
    StructField("topic_counts", ArrayType(DoubleType())),
    StructField("log_likelihood", DoubleType()),
]

# Below this many vector entries, a task's startup overhead exceeds its compute time.
MIN_ENTRIES_PER_TASK = 40_000
_MAX_TERM_SALTS = 1024


def expected_term_counts(
    vectors: DataFrame,
    factors: Sequence[TermMatrix],
    settings: InferenceSettings,
    n_entries: int,
) -> TermMatrix:
    """Compute the expected term-topic counts, summed over all documents.

    Each task pre-aggregates its documents, so its output does not grow with the document count.
    ``n_entries`` is the approximate number of vector entries and only caps the number of tasks.
    """
    n_terms = factors[-1].n_terms
    width = factors[-1].width
    if not _can_broadcast(factors):
        return sum_rows(
            _joined_partial_counts(vectors, factors, settings), n_terms, width
        )
    broadcasts = [matrix.broadcast for matrix in factors]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = [broadcast.value for broadcast in broadcasts]
        total = np.zeros((n_terms, width))
        for batch in batches:
            total += term_counts(read_batch(batch, width), matrices, settings)
        nonzero_term_ids = np.flatnonzero(total.any(axis=1))
        yield to_record_batch(nonzero_term_ids, total[nonzero_term_ids])

    n_tasks = max(1, math.ceil(n_entries / MIN_ENTRIES_PER_TASK))
    input_cols = [
        name for name in vectors.columns if name in (*VECTOR_COLUMNS, "topic_counts")
    ]
    partial_counts_df = (
        vectors.select(input_cols)
        .coalesce(n_tasks)
        .mapInArrow(aggregate_partition, ROW_SCHEMA)
    )
    return sum_rows(partial_counts_df, n_terms, width, max_rows_per_term=n_tasks)


def with_topic_counts(
    vectors: DataFrame,
    factors: Sequence[TermMatrix],
    settings: InferenceSettings,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols`` plus each document's inferred ``topic_counts`` and ``log_likelihood``."""
    input_df, unpack = _with_factors(vectors, factors)
    schema = StructType(
        [*(vectors.schema[name] for name in keep_cols), *_RESULT_FIELDS]
    )
    passthrough_cols = list(keep_cols)
    output_cols = schema.names

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, log_likelihoods = infer_document_counts(*unpack(batch), settings)
            results = [to_list_array(counts), pa.array(log_likelihoods)]
            yield pa.record_batch(
                batch.select(passthrough_cols).columns + results, names=output_cols
            )

    return input_df.mapInArrow(infer_partition, schema)


def with_shares(
    vectors: DataFrame,
    factors: TermMatrix,
    settings: InferenceSettings,
    keep_vectors: bool = False,
) -> DataFrame:
    """Add ``shares``, each document's topic distribution given fixed topics. Shares sum to 1."""
    keep_cols = [
        name for name in vectors.columns if keep_vectors or name not in VECTOR_COLUMNS
    ]
    total = col("n_tokens") + factors.width * settings.smoothing
    shares = transform(
        "topic_counts", lambda count: (count + settings.smoothing) / total
    )
    return with_topic_counts(vectors, [factors], settings, keep_cols).select(
        *keep_cols, shares.alias("shares")
    )


def read_batch(rows: pa.RecordBatch | pa.Table, width: int) -> DocumentBatch:
    """Convert Arrow rows to a ``DocumentBatch``, including ``topic_counts`` if present."""
    initial_counts = (
        to_matrix(rows["topic_counts"], width)
        if "topic_counts" in rows.schema.names
        else None
    )
    term_ids = rows["term_ids"]
    counts = rows["counts"]
    return DocumentBatch(
        list_lengths(term_ids),
        flatten_lists(term_ids),
        flatten_lists(counts),
        initial_counts,
    )


def _can_broadcast(factors: Sequence[TermMatrix]) -> bool:
    return all(isinstance(matrix, SmallTermMatrix) for matrix in factors)


def _with_factors(
    vectors: DataFrame, factors: Sequence[TermMatrix]
) -> tuple[
    DataFrame, Callable[[pa.RecordBatch], tuple[DocumentBatch, list[np.ndarray]]]
]:
    """Broadcast or join the factors, returning a DataFrame and a function to unpack its batches."""
    width = factors[-1].width
    n_matrices = len(factors)
    if _can_broadcast(factors):
        broadcasts = [matrix.broadcast for matrix in factors]
        return vectors, lambda rows: (
            read_batch(rows, width),
            [broadcast.value for broadcast in broadcasts],
        )

    def unpack_joined(rows: pa.RecordBatch) -> tuple[DocumentBatch, list[np.ndarray]]:
        batch = read_batch(rows, width)
        _, first_indices, local_term_ids = np.unique(
            batch.terms, return_index=True, return_inverse=True
        )
        distinct_rows = to_matrix(rows["factors"], width * n_matrices)[first_indices]
        matrices = [
            np.ascontiguousarray(block)
            for block in np.hsplit(distinct_rows, n_matrices)
        ]
        return replace(batch, terms=local_term_ids), matrices

    return _join_factors(vectors, factors), unpack_joined


def _join_factors(vectors: DataFrame, factors: Sequence[TermMatrix]) -> DataFrame:
    """Attach each document's term factors with a salted join, for models too large to broadcast."""
    first, *others = factors
    stacked_factors = (
        first.apply(lambda *rows: np.hstack(rows), *others) if others else first
    )
    passthrough_cols = [name for name in vectors.columns if name not in VECTOR_COLUMNS]
    entry = when(col("term_id").isNotNull(), struct("term_id", "n", "weights"))
    # Term IDs are ordered by descending frequency, so lower IDs get more salts to reduce join skew.
    n_salts = ceil(_MAX_TERM_SALTS / (col("term_id") + 1))
    salted_factors_df = stacked_factors.table.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    salt = pmod(xxhash64(*passthrough_cols), ifnull(n_salts, lit(_MAX_TERM_SALTS)))
    return (
        vectors.select(*passthrough_cols, inline_outer(zipped_entries()))
        .withColumn("salt", salt)
        .join(salted_factors_df, ["term_id", "salt"], "left")
        .groupBy(*passthrough_cols)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            *passthrough_cols,
            col("entries.term_id").alias("term_ids"),
            col("entries.n").alias("counts"),
            flatten("entries.weights").alias("factors"),
        )
    )


def _joined_partial_counts(
    vectors: DataFrame, factors: Sequence[TermMatrix], settings: InferenceSettings
) -> DataFrame:
    joined_df, unpack = _with_factors(vectors, factors)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_term_ids = np.unique(flatten_lists(batch["term_ids"]))
            yield to_record_batch(
                distinct_term_ids, term_counts(*unpack(batch), settings)
            )

    return joined_df.mapInArrow(aggregate_batches, ROW_SCHEMA)
