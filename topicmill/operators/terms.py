"""Document tokenization and term statistics.

A document table has a ``text`` column plus the key columns that identify each row. Operators pass
the key columns through.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    get,
    posexplode_outer,
    sort_array,
)

from topicmill.functions.text import remove_stopwords, split_raw_tokens
from topicmill.operators.stopwords import english_stopwords
from topicmill.sources.scratch import materialize

# Real terms are never empty. This is appended once per document, so its df is the document count.
_DOC_COUNT_SENTINEL = ""


def drop_missing_text(documents: DataFrame) -> DataFrame:
    """Drop documents whose text is null. Empty strings are kept."""
    return documents.where(col("text").isNotNull())


def with_terms(documents: DataFrame, extra_stopwords: Iterable[str] = ()) -> DataFrame:
    """Replace ``text`` with ``terms``: tokens excluding English and extra (lower-case) stop words."""
    tokenized = documents.withColumn("terms", split_raw_tokens("text")).drop("text")
    stopwords = english_stopwords().union(extra_stopwords)
    return tokenized.withColumn("terms", remove_stopwords("terms", stopwords))


def term_occurrences(
    documents: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``term`` occurrence, with ``is_first`` marking its first in a document.

    Sorting each document's terms makes duplicates adjacent, so document frequencies need neither
    a distinct count nor a shuffle by document.
    """
    # An inner explode would make Spark filter on the array first and so tokenize every text twice.
    occurrences = documents.select(
        *passthrough_cols, sort_array("terms").alias("terms")
    ).select(
        *passthrough_cols, "terms", posexplode_outer("terms").alias("position", "term")
    )
    is_first = ~col("term").eqNullSafe(get("terms", col("position") - 1))
    non_null_terms = occurrences.where(col("term").isNotNull())
    return non_null_terms.select(*passthrough_cols, "term", is_first.alias("is_first"))


def frequency_aggregates() -> list[Column]:
    """Return the term (``tf``) and document (``df``) frequency aggregates for ``term_occurrences``."""
    return [count("*").alias("tf"), count_if("is_first").alias("df")]


def term_stats(documents: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``term, tf, df`` for every term, optionally grouped by ``group_cols``.

    With map-side partial aggregation, a frequent term costs only one shuffled row per task.
    """
    return (
        term_occurrences(documents, group_cols)
        .groupBy(*group_cols, "term")
        .agg(*frequency_aggregates())
    )


def term_and_document_counts(
    documents: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``term_stats`` plus one sentinel row per group, whose ``df`` is its document count."""
    return term_stats(
        documents.withColumn("terms", array_append("terms", _DOC_COUNT_SENTINEL)),
        group_cols,
    )


def count_terms_by(
    documents: DataFrame, group_cols: Sequence[str], min_df: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``term_stats`` with ``df >= min_df`` and each group's ``n_docs`` in one pass."""
    counts = _materialize_counts(documents, group_cols, min_df)
    doc_counts = counts.where(~is_term()).select(*group_cols, col("df").alias("n_docs"))
    return counts.where(is_term()), doc_counts


def count_terms(documents: DataFrame, min_df: int = 1) -> tuple[DataFrame, int]:
    """Materialize ``term_stats`` with ``df >= min_df`` and count the documents in one pass."""
    return split_term_and_document_counts(_materialize_counts(documents, (), min_df))


def _materialize_counts(
    documents: DataFrame, group_cols: Sequence[str], min_df: int
) -> DataFrame:
    counts = term_and_document_counts(documents, group_cols)
    return materialize(counts.where(~is_term() | (col("df") >= min_df)), "term_stats")


def is_term() -> Column:
    """Return a predicate that excludes the sentinel rows of ``term_and_document_counts``."""
    return col("term") != _DOC_COUNT_SENTINEL


def split_term_and_document_counts(counts: DataFrame) -> tuple[DataFrame, int]:
    """Split ungrouped ``term_and_document_counts`` into term statistics and the document count."""
    return counts.where(is_term()), sum(
        row.df for row in counts.where(~is_term()).collect()
    )
