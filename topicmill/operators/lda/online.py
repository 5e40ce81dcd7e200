"""Online variational Bayes (Hoffman, Blei and Bach, 2010), with fixed priors."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from topicmill.operators.corpus import Corpus
from topicmill.operators.lda.kernels import (
    MAX_INFERENCE_STEPS,
    InferenceSettings,
    digamma,
    shifted_exp,
    uniform_draws,
)
from topicmill.operators.lda.matrix import TermMatrix, build_term_matrix
from topicmill.operators.lda.passes import expected_term_counts
from topicmill.operators.vocabulary import Vocabulary
from topicmill.settings import LdaSettings
from topicmill.sources.scratch import cached

_INIT_STDDEV = 0.1
_HASH_RING_SIZE = 1 << 32


def variational_inference_settings(
    doc_prior: float, tolerance: float
) -> InferenceSettings:
    """Return the settings for inferring a document's posterior with the topics held fixed."""
    return InferenceSettings(
        doc_prior, variational=True, max_steps=MAX_INFERENCE_STEPS, tolerance=tolerance
    )


def geometric_means(posterior: TermMatrix) -> TermMatrix:
    """Compute the term factors ``exp(E[ln p])`` under each topic's Dirichlet posterior."""
    digamma_totals = digamma(posterior.totals)
    return posterior.apply(lambda rows: shifted_exp(digamma(rows) - digamma_totals))


def init_random_posterior(vocabulary: Vocabulary, settings: LdaSettings) -> TermMatrix:
    """Initialize the posterior with random values close to 1 that depend only on the seed."""

    def sample_weights(term_ids: np.ndarray, _frequencies: np.ndarray) -> np.ndarray:
        draws = uniform_draws(term_ids, settings.k, settings.seed)
        return 1 + _INIT_STDDEV * math.sqrt(12) * (draws - 0.5)

    return build_term_matrix(vocabulary, settings.k, sample_weights)


def in_mini_batch(
    keys: Sequence[str], batch_index: int, fraction: float, seed: int
) -> Column:
    """Return a predicate that selects the documents in mini-batch ``batch_index`` (zero-based).

    Mini-batches are consecutive ranges on a hash ring, so every document is sampled once before
    any is repeated, and a retried task selects the same documents.
    """
    range_size = math.ceil(fraction * _HASH_RING_SIZE)
    ring_position = pmod(xxhash64(lit(seed), *keys), _HASH_RING_SIZE)
    return (
        pmod(
            ring_position - (batch_index * range_size) % _HASH_RING_SIZE,
            _HASH_RING_SIZE,
        )
        < range_size
    )


def posterior_counts(
    posterior: TermMatrix, vectors: DataFrame, settings: LdaSettings, n_entries: int
) -> TermMatrix:
    """Compute the expected term-topic counts of ``vectors`` under the topic posterior."""
    inference_settings = variational_inference_settings(
        settings.doc_prior, settings.schedule.tolerance
    )
    factors = geometric_means(posterior)
    counts = expected_term_counts(vectors, [factors], inference_settings, n_entries)
    factors.release()
    return counts


def update_posterior(
    posterior: TermMatrix, vectors: DataFrame, settings: LdaSettings, n_entries: int
) -> TermMatrix:
    """Return the posterior with the expected counts of new documents added.

    This is streaming variational Bayes (Broderick et al., 2013): each batch contributes in
    proportion to its size. Every iteration recomputes the batch's expected counts using the
    updated posterior from the previous iteration.
    """
    updated = posterior
    for _ in range(settings.max_iterations):
        updated = posterior.apply(
            np.add, posterior_counts(updated, vectors, settings, n_entries)
        )
    return updated


class OnlineTrainer:
    """Online LDA trainer. ``term_counts`` holds the posterior parameters, including the prior."""

    def __init__(self, corpus: Corpus, settings: LdaSettings) -> None:
        self.iteration = 0
        self.term_counts = init_random_posterior(corpus.vocabulary, settings)
        self._corpus, self._settings = corpus, settings

    def run_to(self, iteration: int) -> OnlineTrainer:
        """Train on successive mini-batches until the given iteration count is reached."""
        with cached(self._corpus.vectors):
            while self.iteration < iteration:
                self._step()
        return self

    def _step(self) -> None:
        """Update the topics from one mini-batch scaled to corpus size, unless it has no terms."""
        corpus, settings = self._corpus, self._settings
        fraction = settings.schedule.fraction(corpus.n_docs)
        is_in_batch = in_mini_batch(
            corpus.keys, self.iteration, fraction, settings.seed
        )
        batch_df = corpus.vectors.where(is_in_batch) if fraction < 1 else corpus.vectors
        counts = posterior_counts(
            self.term_counts, batch_df, settings, corpus.n_nonzero
        )
        self.iteration += 1
        if counts.totals.any():
            step_size = settings.schedule.step_size(self.iteration)
            prior = settings.term_prior
            scale = corpus.n_docs / math.ceil(fraction * corpus.n_docs)
            self.term_counts = self.term_counts.apply(
                lambda old, new: (1 - step_size) * old
                + step_size * (prior + scale * new),
                counts,
            )
