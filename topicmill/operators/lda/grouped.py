"""Fit a separate EM model for each group of documents, regardless of group size.

Each small group is fitted within a single task. Larger groups are fitted jointly as one distributed
model, in which each group has a disjoint range of term ids. Both paths use the same initialization
and update steps.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, transform

from topicmill.errors import InvalidSettings
from topicmill.functions.arrays import unrolled_array
from topicmill.operators.arrow import to_matrix
from topicmill.operators.bounded import lookup_join
from topicmill.operators.lda.em import EmTrainer, random_split, smoothed_columns
from topicmill.operators.lda.kernels import (
    InferenceSettings,
    infer_document_counts,
    term_counts,
)
from topicmill.operators.lda.matrix import (
    TermMatrix,
    build_term_matrix,
    sum_rows,
    summed_weights,
)
from topicmill.operators.lda.model import TOP_TERMS
from topicmill.operators.lda.passes import read_batch
from topicmill.operators.ranking import assign_dense_ids
from topicmill.operators.terms import drop_missing_text, with_terms
from topicmill.operators.vectors import count_vectors_by_join
from topicmill.operators.vocabulary import Vocabulary, build_group_vocabularies
from topicmill.settings import EM, LdaSettings, VocabularyLimits, validate_top_n
from topicmill.sources.scratch import cached, materialize

# Maximum number of vector entries in a group that is fitted in a single task (about 25 MB).
MAX_ENTRIES_PER_TASK = 2_000_000


def fit_topics_per_group(
    documents: DataFrame,
    group_col: str,
    limits: VocabularyLimits,
    settings: LdaSettings,
    top_n: int = TOP_TERMS,
) -> DataFrame:
    """Fit topics per group and return their top terms, omitting groups with an empty vocabulary.

    Documents are grouped by ``group_col``, which must be a string column.
    """
    if settings.algorithm != EM:
        raise InvalidSettings("topics per group are fitted by em only")
    validate_top_n(top_n, settings.k)
    terms, vectors = _prepare_groups(documents, group_col, limits)
    task = _GroupTask(group_col, settings, top_n)
    is_small = col("n_entries") <= MAX_ENTRIES_PER_TASK
    small_terms = terms.where(is_small)
    large_terms = terms.where(~is_small)
    if large_terms.isEmpty():
        return _fit_groups_separately(vectors, small_terms, task)
    small_vectors = lookup_join(
        vectors,
        _distinct_groups(small_terms).select(group_col),
        [group_col],
        spread_by="spread",
    )
    fitted_terms = _fit_groups_jointly(
        vectors, large_terms, group_col, limits.size, settings
    )
    large_top_terms = fitted_terms.groupBy(group_col).applyInArrow(
        lambda rows: task.describe(rows), task.schema
    )
    return _fit_groups_separately(small_vectors, small_terms, task).unionByName(
        large_top_terms
    )


def _prepare_groups(
    documents: DataFrame, group_col: str, limits: VocabularyLimits
) -> tuple[DataFrame, DataFrame]:
    """Materialize each group's vocabulary (with size statistics) and non-empty count vectors."""
    window = Window.partitionBy(group_col)
    sizes = {
        "vocab_size": count("*").over(window),
        "n_entries": F.sum("df").over(window),
    }
    salt = F.hash(*documents.drop("text").columns)
    with cached(with_terms(drop_missing_text(documents))) as tokenized:
        terms = materialize(
            build_group_vocabularies(tokenized, [group_col], limits).withColumns(sizes),
            "terms",
        )
        vectors = (
            count_vectors_by_join(tokenized, terms.select(group_col, "term", "term_id"))
            .where(size("term_ids") > 0)
            .drop("n_tokens", "n_unknown")
            .withColumn("spread", salt)
        )
        return terms, materialize(vectors, "vectors")


def _distinct_groups(terms: DataFrame) -> DataFrame:
    """Return one row per group, relying on each vocabulary having exactly one term with id 0."""
    return terms.where(col("term_id") == 0)


@dataclass(frozen=True)
class _GroupTask:
    """Per-group fitting and top-term extraction for use with ``applyInArrow``."""

    by: str
    settings: LdaSettings
    top_n: int

    @property
    def schema(self) -> str:
        return (
            f"`{self.by}` STRING, topic INT, rank INT, term STRING, weight DOUBLE, "
            "topic_tokens DOUBLE, n_docs BIGINT, vocab_size BIGINT"
        )

    def fit(self, vectors: pa.Table, terms: pa.Table) -> pa.Table:
        """Fit a model to the group's vectors and return each topic's top terms."""
        settings = self.settings
        terms = terms.sort_by("term_id")
        inference = InferenceSettings(settings.doc_prior - 1)
        batch = read_batch(vectors, settings.k)
        term_ids = terms["term_id"].to_numpy()
        frequencies = terms["tf"].to_numpy()
        counts = random_split(term_ids, frequencies, settings.k, settings.seed)
        for _ in range(settings.max_iterations):
            factors = smoothed_columns(
                counts, counts.sum(axis=0), len(counts), settings.term_prior
            )
            counts = term_counts(batch, [factors], inference)
            topic_counts, _ = infer_document_counts(
                batch, [factors], replace(inference, max_steps=1)
            )
            batch = replace(batch, start=topic_counts)
        return self._top_terms(terms, counts)

    def describe(self, terms: pa.Table) -> pa.Table:
        """Return each topic's top terms from the group's fitted counts in ``weights``."""
        terms = terms.sort_by("term_id")
        return self._top_terms(terms, to_matrix(terms["weights"], self.settings.k))

    def _top_terms(self, terms: pa.Table, counts: np.ndarray) -> pa.Table:
        top_indices = np.argsort(-counts, axis=0, kind="stable")[: self.top_n]
        positions, topics = np.indices(top_indices.shape, np.int32).reshape(2, -1)
        top_terms = terms.take(top_indices.ravel())
        totals = counts.sum(axis=0)[topics]
        return pa.table(
            {
                **{
                    name: top_terms[name]
                    for name in (self.by, "term", "n_docs", "vocab_size")
                },
                "topic": topics,
                "rank": positions + 1,
                "weight": counts[top_indices.ravel(), topics] / totals,
                "topic_tokens": totals,
            }
        )


def _fit_groups_separately(
    vectors: DataFrame, terms: DataFrame, task: _GroupTask
) -> DataFrame:
    # Repartition explicitly to prevent AQE coalescing: fitting is CPU-heavy for its input size.
    group_col = task.by
    n_partitions = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_vectors = (
        vectors.select(group_col, "term_ids", "counts")
        .repartition(n_partitions, group_col)
        .groupBy(group_col)
    )
    return grouped_vectors.cogroup(
        terms.repartition(n_partitions, group_col).groupBy(group_col)
    ).applyInArrow(
        lambda group_vectors, group_terms: task.fit(group_vectors, group_terms),
        task.schema,
    )


def _fit_groups_jointly(
    vectors: DataFrame,
    terms: DataFrame,
    group_col: str,
    stride: int,
    settings: LdaSettings,
) -> DataFrame:
    """Return the terms with jointly fitted counts as ``weights``, using ``stride`` ids per group."""
    groups = assign_dense_ids(
        _distinct_groups(terms).select(group_col, "vocab_size", "n_entries"),
        [group_col],
        "slot",
    )
    groups = groups.withColumn("offset", (col("slot") * stride).cast("int"))
    n_groups, n_entries = groups.agg(count("*"), F.sum("n_entries")).first()
    offsets = groups.select(group_col, "offset")
    offset = col("offset")
    terms = terms.join(offsets, group_col).withColumn(
        "term_id", col("term_id") + offset
    )
    vectors = lookup_join(vectors, offsets, [group_col], spread_by="spread").withColumn(
        "term_ids", transform("term_ids", lambda term_id: term_id + offset)
    )
    # Range partitioning limits the groups (and output rows) per task but still splits large groups.
    vectors = vectors.repartitionByRange("offset", "spread")
    sizes = materialize(groups.select("offset", "vocab_size"), "groups")

    def init_counts(term_ids: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        return random_split(term_ids % stride, frequencies, settings.k, settings.seed)

    trainer = EmTrainer(
        materialize(vectors.drop("offset"), "stacked_vectors"),
        n_entries,
        build_term_matrix(
            Vocabulary(terms, n_groups * stride, local=None), settings.k, init_counts
        ),
        settings.doc_prior,
        lambda counts: _probabilities_per_group(
            counts, sizes, stride, settings.term_prior
        ),
    )
    return terms.join(
        trainer.run_to(settings.max_iterations).term_counts.table, "term_id"
    )


def _probabilities_per_group(
    counts: TermMatrix, sizes: DataFrame, stride: int, prior: float
) -> TermMatrix:
    """Compute the equivalent of ``smoothed_columns`` within each group's range of term ids."""
    counts_df = counts.table.withColumn(
        "offset", col("term_id") - col("term_id") % stride
    )
    totals = counts_df.groupBy("offset").agg(
        summed_weights(counts.width).alias("totals")
    )
    smoothed = unrolled_array(
        "(weights[{i}] + extra) / (totals[{i}] + vocab_size * extra)", counts.width
    )
    probabilities = (
        counts_df.join(totals.join(sizes, "offset"), "offset")
        .withColumn("extra", lit(prior - 1))
        .select("term_id", smoothed.alias("weights"))
    )
    return sum_rows(probabilities, counts.n_terms, counts.width, max_rows_per_term=1)
