"""Vocabulary selection and term id assignment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc

from topicmill.errors import InvalidSettings
from topicmill.operators import bounded
from topicmill.operators.ranking import assign_dense_ids, top_per_group
from topicmill.operators.terms import count_terms_by
from topicmill.settings import UNLIMITED, VocabularyLimits
from topicmill.sources import filesystem
from topicmill.sources.sinks import write_tables

# A vocabulary of up to this many terms is broadcast. A larger one stays distributed and is joined.
MAX_BROADCAST_TERMS = 1 << 18

VOCABULARY_SCHEMA = "term_id INT, term STRING, tf BIGINT, df BIGINT"


@dataclass(frozen=True)
class Vocabulary:
    """Terms indexed from 0 in descending order of frequency.

    Attributes:
        table: ``term_id, term, tf, df`` and any other columns from the term statistics.
        size: the number of terms.
        local: a driver-side copy in ``term_id`` order, or None if too large to broadcast.
    """

    table: DataFrame
    size: int
    local: pa.Table | None

    @classmethod
    def from_table(cls, table: DataFrame, size: int) -> Vocabulary:
        """Create a vocabulary from a DataFrame of ``size`` indexed terms."""
        if size > MAX_BROADCAST_TERMS:
            return cls(table, size, None)
        return cls.from_arrow(table.sparkSession, table.toArrow().sort_by("term_id"))

    @classmethod
    def from_arrow(cls, spark: SparkSession, rows: pa.Table) -> Vocabulary:
        """Create a vocabulary from an Arrow table sorted by ``term_id``."""
        return cls(spark.createDataFrame(rows).coalesce(1), rows.num_rows, rows)

    def save(self, folder: str) -> None:
        """Write the vocabulary to a folder."""
        write_tables({"terms": self.table}, folder, manifest={"vocab_size": self.size})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vocabulary:
        """Load a vocabulary written by ``save``, or from a saved model or classifier."""
        size = filesystem.require_manifest(spark, folder, "vocab_size", "vocabulary")[
            "vocab_size"
        ]
        return cls.from_table(
            spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{folder}/terms"), size
        )

    def lookup(self, *columns: Column | str) -> DataFrame:
        """Select columns for a lookup join, with a broadcast hint if the vocabulary is small."""
        lookup_table = self.table.select(*columns)
        return lookup_table if self.local is None else broadcast(lookup_table)

    def total(self, column: str) -> int:
        """Return the sum of ``tf`` (occurrences) or ``df`` (document-term pairs)."""
        if self.local is not None:
            return int(self.local[column].to_numpy().sum())
        return self.table.agg(F.sum(column)).first()[0]


def frequency_order() -> list[Column]:
    """Order by descending frequency, breaking ties by term so ids do not depend on partitioning."""
    return [desc("tf"), asc("term")]


def filter_terms_by_df(
    stats: DataFrame, n_docs: int | Column, limits: VocabularyLimits
) -> DataFrame:
    """Keep the terms within the inclusive document-frequency bounds."""
    max_df = limits.max_df * n_docs if limits.max_df < 1 else limits.max_df
    return stats.where(col("df").between(limits.min_df, max_df))


def build_vocabulary(
    stats: DataFrame, n_docs: int, limits: VocabularyLimits
) -> Vocabulary:
    """Build a vocabulary from the most frequent terms within the document-frequency bounds."""
    eligible = filter_terms_by_df(stats, n_docs, limits)
    if limits.size != UNLIMITED and limits.size <= MAX_BROADCAST_TERMS:
        top_terms = eligible.orderBy(*frequency_order()).limit(limits.size).toArrow()
        term_ids = pa.array(np.arange(top_terms.num_rows, dtype=np.int32))
        return Vocabulary.from_arrow(
            stats.sparkSession, top_terms.add_column(0, "term_id", term_ids)
        )
    indexed = assign_dense_ids(eligible, frequency_order(), "term_id")
    if limits.size != UNLIMITED:
        indexed = indexed.where(col("term_id") < limits.size)
    table = indexed.withColumn("term_id", col("term_id").cast("int"))
    return Vocabulary.from_table(table, table.count())


def build_group_vocabularies(
    documents: DataFrame, group_cols: Sequence[str], limits: VocabularyLimits
) -> DataFrame:
    """Build a vocabulary per group of tokenized documents: ``term_id, term, tf, df, n_docs``."""
    if limits.size == UNLIMITED:
        raise InvalidSettings("vocabularies per group need a limited size")
    stats, doc_counts = count_terms_by(documents, group_cols, limits.min_df)
    stats_with_counts = bounded.lookup_join(
        stats, doc_counts, group_cols, spread_by="term"
    )
    eligible = filter_terms_by_df(stats_with_counts, col("n_docs"), limits)
    top_terms = top_per_group(eligible, group_cols, frequency_order(), limits.size)
    return top_terms.select(
        *group_cols, (col("rank") - 1).alias("term_id"), "term", "tf", "df", "n_docs"
    )
