"""Intermediate document storage for large training runs, with one serialized batch per row.

Spark treats each batch as a single binary value instead of encoding every term. This makes it
cheaper to persist the document-topic counts after each pass than to recompute them in the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from topicmill.operators.arrow import flatten_lists, to_list_array
from topicmill.operators.lda.kernels import (
    InferenceSettings,
    infer_document_counts,
    compute_expected_counts,
)
from topicmill.operators.lda.matrix import SmallTermMatrix
from topicmill.operators.lda.passes import VECTOR_COLUMNS, read_batch
from topicmill.sources.scratch import ScratchTable

# Each task's partial sums are split into parts of this many cells, which downstream tasks aggregate.
_CELLS_PER_PART = 1 << 14
_PACKED_SCHEMA = pa.schema(
    {"batch": pa.binary(), "part": pa.int64(), "sums": pa.binary()}
)
# Small row groups give the next pass evenly sized partitions and keep its memory usage low.
_WRITE_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def _pack(rows: pa.RecordBatch, topic_counts: np.ndarray) -> pa.RecordBatch:
    """Serialize a batch and its new ``topic_counts`` into one row, downcasting integer vectors."""
    columns = dict(zip(rows.schema.names, rows.columns)) | {
        "topic_counts": to_list_array(topic_counts)
    }
    for name in VECTOR_COLUMNS:
        if pa.types.is_signed_integer(columns[name].type.value_type):
            min_dtype = np.min_scalar_type(
                pc.max(flatten_lists(columns[name])).as_py() or 0
            )
            columns[name] = columns[name].cast(pa.list_(pa.from_numpy_dtype(min_dtype)))
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return pa.RecordBatch.from_pylist(
        [{"batch": sink.getvalue().to_pybytes()}], _PACKED_SCHEMA
    )


def _unpack(stored: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in stored:
        for payload in rows["batch"]:
            yield from pa.ipc.open_stream(payload.as_py())


def _sum_parts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for row in (row for batch in rows for row in batch.to_pylist()):
        totals[row["part"]] = totals.get(row["part"], 0) + np.frombuffer(row["sums"])
    for part, sums in totals.items():
        yield pa.record_batch({"part": [part], "sums": [sums.tobytes()]})


@dataclass(frozen=True)
class PackedPass:
    """Output of one E-step: packed documents matching ``schema`` and per-task term-topic sums."""

    table: ScratchTable
    schema: StructType
    width: int

    @classmethod
    def run(
        cls,
        source: DataFrame | PackedPass,
        factors: Sequence[SmallTermMatrix],
        settings: InferenceSettings,
    ) -> PackedPass:
        """Run an E-step over a vector table or the documents of a previous pass."""
        broadcasts = [matrix.broadcast for matrix in factors]
        shape = factors[-1].values.shape
        input_df, decode = (
            (source._batches(), _unpack) if isinstance(source, cls) else (source, iter)
        )

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matrices = [broadcast.value for broadcast in broadcasts]
            total = np.zeros(shape)
            for batch in decode(batches):
                term_counts, topic_counts = compute_expected_counts(
                    read_batch(batch, shape[1]), matrices, settings
                )
                total += term_counts
                yield _pack(batch, topic_counts)
            parts = np.split(
                total.ravel(), range(_CELLS_PER_PART, total.size, _CELLS_PER_PART)
            )
            partial_sums = [
                {"part": index, "sums": part.tobytes()}
                for index, part in enumerate(parts)
            ]
            yield pa.RecordBatch.from_pylist(partial_sums, _PACKED_SCHEMA)

        packed_df = input_df.mapInArrow(run_e_step, from_arrow_schema(_PACKED_SCHEMA))
        fields = [field for field in source.schema if field.name != "topic_counts"]
        schema = StructType(
            [*fields, StructField("topic_counts", ArrayType(DoubleType()))]
        )
        return cls(
            ScratchTable(packed_df, "documents", _WRITE_OPTIONS), schema, shape[1]
        )

    def term_counts(self) -> SmallTermMatrix:
        """Aggregate the partial sums into a term-topic count matrix."""
        parts_df = self.table.rows.where(col("part").isNotNull()).select("part", "sums")
        totals = (
            parts_df.repartition("part")
            .mapInArrow(_sum_parts, parts_df.schema)
            .toArrow()
        )
        cells = np.concatenate(
            [*map(np.frombuffer, totals.sort_by("part")["sums"].to_pylist())]
        )
        return SmallTermMatrix(parts_df.sparkSession, cells.reshape(-1, self.width))

    def vectors(self) -> DataFrame:
        """Unpack the batches into one row per document, including its ``topic_counts``."""
        arrow_schema = to_arrow_schema(self.schema)

        def unpack_and_cast(
            stored: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.select(arrow_schema.names).cast(arrow_schema)
                for batch in _unpack(stored)
            )

        return self._batches().mapInArrow(unpack_and_cast, self.schema)

    def log_likelihood(
        self, probabilities: SmallTermMatrix, settings: InferenceSettings
    ) -> float:
        """Return the total log-likelihood of the documents given their topic counts."""
        broadcast = probabilities.broadcast
        width = self.width

        def sum_log_likelihoods(
            stored: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _unpack(stored):
                _, log_likelihoods = infer_document_counts(
                    read_batch(batch, width), [broadcast.value], settings
                )
                yield pa.record_batch({"total": [log_likelihoods.sum()]})

        return (
            self._batches()
            .mapInArrow(sum_log_likelihoods, "total DOUBLE")
            .agg(F.sum("total"))
            .first()[0]
        )

    def _batches(self) -> DataFrame:
        return self.table.rows.select("batch").where(col("batch").isNotNull())
