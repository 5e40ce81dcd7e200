"""Warm-start training: refresh an existing model's topics or extend it with new ones."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from topicmill.operators.corpus import Corpus
from topicmill.operators.lda.em import EmTrainer, random_split, term_probabilities
from topicmill.operators.lda.kernels import MAX_INFERENCE_STEPS, InferenceSettings
from topicmill.operators.lda.matrix import TermMatrix, build_term_matrix, sum_rows
from topicmill.operators.lda.model import TopicModel
from topicmill.operators.lda.passes import expected_term_counts, with_shares
from topicmill.operators.vocabulary import Vocabulary
from topicmill.settings import DEFAULT_EM, LdaSettings
from topicmill.sources.scratch import cached

# When initializing new topics, counts of terms already in the frozen model are scaled by this factor.
_KNOWN_TERM_SHARE = 0.01


def _align_weights_to_vocabulary(
    model: TopicModel, vocabulary: Vocabulary
) -> TermMatrix:
    """Reindex a model's term weights to ``vocabulary``, with zeros for terms not in the model."""
    weights_df = model.weight_lookup().drop("term_id")
    aligned_df = vocabulary.table.join(weights_df, "term").select("term_id", "weights")
    return sum_rows(aligned_df, vocabulary.size, model.settings.k, max_rows_per_term=1)


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    filled = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    return filled / filled.sum(axis=1, keepdims=True)


def refresh_topics(
    base_model: TopicModel, corpus: Corpus, settings: LdaSettings = DEFAULT_EM
) -> TopicModel:
    """Fit a corpus with EM, warm-starting from ``base_model`` to preserve its topic IDs.

    Each count is initially distributed across topics in proportion to the term's weights in the
    base model, or uniformly if the term is new.
    """
    vocabulary = corpus.require_terms().vocabulary
    settings = replace(settings, k=base_model.settings.k)
    responsibilities = _align_weights_to_vocabulary(base_model, vocabulary).apply(
        _normalize_rows
    )
    frequencies = build_term_matrix(
        vocabulary, 1, lambda _, tf: tf[:, None].astype(float)
    )
    trainer = EmTrainer(
        corpus.vectors,
        corpus.n_nonzero,
        responsibilities.apply(np.multiply, frequencies),
        settings.doc_prior,
        partial(term_probabilities, prior=settings.term_prior),
        first_split=responsibilities,
    )
    term_counts = trainer.run_to(settings.max_iterations).term_counts
    return TopicModel(vocabulary, term_counts, settings, corpus.extra_stopwords)


def add_topics(
    frozen_model: TopicModel, corpus: Corpus, settings: LdaSettings
) -> tuple[TopicModel, DataFrame]:
    """Fit ``settings.k`` new topics with EM while keeping the existing topics frozen.

    New topics are initialized mainly on terms missing from the frozen model, and only pick up
    other terms where the frozen topics fit poorly. The corpus vocabulary must include the frozen
    model's vocabulary.

    Returns:
        The combined model and the topic distribution of each document in the corpus.
    """
    vocabulary = corpus.vocabulary
    prior = settings.term_prior
    frozen_weights = _align_weights_to_vocabulary(frozen_model, vocabulary)
    random_counts = build_term_matrix(
        vocabulary, settings.k, partial(random_split, k=settings.k, seed=settings.seed)
    )
    new_topic_counts = random_counts.apply(
        lambda rows, frozen: rows
        * np.where(frozen.any(axis=1), _KNOWN_TERM_SHARE, 1)[:, None],
        frozen_weights,
    )

    def combine_topics(counts: TermMatrix) -> TermMatrix:
        return frozen_weights.apply(
            lambda *rows: np.hstack(rows), term_probabilities(counts, prior)
        )

    tolerance = settings.schedule.tolerance
    inference_settings = InferenceSettings(
        settings.doc_prior - 1, max_steps=MAX_INFERENCE_STEPS, tolerance=tolerance
    )
    n_frozen = frozen_weights.width
    with cached(corpus.vectors) as vectors:
        for _ in range(settings.max_iterations):
            weights = combine_topics(new_topic_counts)
            expected_counts = expected_term_counts(
                vectors, [weights], inference_settings, corpus.n_nonzero
            )
            new_topic_counts = expected_counts.apply(lambda rows: rows[:, n_frozen:])
            weights.release()
    weights = combine_topics(new_topic_counts)
    model = TopicModel(vocabulary, weights, replace(settings, k=weights.width))
    return model, with_shares(corpus.vectors, weights, inference_settings)
