"""Guided LDA: one topic per known code, so topics are labelled and need no random initialization."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, transform

from topicmill.operators.codes import code_array
from topicmill.operators.corpus import Corpus
from topicmill.operators.lda.em import EmTrainer, term_probabilities
from topicmill.operators.lda.kernels import InferenceSettings
from topicmill.operators.lda.matrix import TermMatrix, sum_rows
from topicmill.operators.lda.passes import with_shares
from topicmill.operators.vectors import explode_vectors
from topicmill.settings import EM_DOC_PSEUDO_COUNT, EM_TERM_PRIOR


def fit_from_codes(corpus: Corpus, codes: list[str], iterations: int) -> TermMatrix:
    """Run EM, initializing each document from its ``code``, or uniformly if the code is null."""
    uniform_share = 1 / len(codes)
    trainer = EmTrainer(
        corpus.vectors.withColumn(
            "topic_counts", _allocate_by_code(col("n_tokens"), codes, uniform_share)
        ),
        corpus.n_nonzero,
        _term_counts_by_code(corpus, codes, uniform_share),
        doc_prior=1 + EM_DOC_PSEUDO_COUNT / len(codes),
        to_probabilities=partial(term_probabilities, prior=EM_TERM_PRIOR),
    )
    return trainer.run_to(iterations).term_counts


def infer_code_mixtures(
    corpus: Corpus, codes: list[str], vectors: DataFrame, iterations: int
) -> DataFrame:
    """Add each vector's code mixture as ``shares``, using fixed topics derived from ``corpus``."""
    probabilities = term_probabilities(
        _term_counts_by_code(corpus, codes, 0.0), EM_TERM_PRIOR
    )
    inference = InferenceSettings(
        smoothing=EM_DOC_PSEUDO_COUNT / len(codes), max_steps=iterations
    )
    return with_shares(vectors, probabilities, inference)


def _term_counts_by_code(
    corpus: Corpus, codes: list[str], uncoded_share: float
) -> TermMatrix:
    partial_counts = (
        explode_vectors(corpus.vectors, ["code"])
        .groupBy("term_id", "code")
        .agg(F.sum("n").alias("n"))
        .select(
            "term_id",
            _allocate_by_code(col("n"), codes, uncoded_share).alias("weights"),
        )
    )
    return sum_rows(
        partial_counts,
        corpus.vocabulary.size,
        len(codes),
        max_rows_per_term=len(codes) + 1,
    )


def _allocate_by_code(count: Column, codes: list[str], uncoded_share: float) -> Column:
    def allocate(code: Column) -> Column:
        return count * coalesce(
            (col("code") == code).cast("double"), lit(uncoded_share)
        )

    return transform(code_array(codes), allocate)
