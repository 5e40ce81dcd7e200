"""MAP estimation of LDA topics using expectation-maximisation (Asuncion et al., 2009).

Given the expected counts per term (W), document (D) and topic (T), each iteration reallocates every
count across topics in proportion to ``(W + beta - 1) * (D + alpha - 1) / (T + V * (beta - 1))``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.bounded import fits_in_memory
from topicmill.operators.corpus import Corpus
from topicmill.operators.lda.kernels import InferenceSettings, uniform_draws
from topicmill.operators.lda.matrix import (
    SmallTermMatrix,
    TermMatrix,
    build_term_matrix,
)
from topicmill.operators.lda.packed import PackedPass
from topicmill.operators.lda.passes import expected_term_counts, with_topic_counts
from topicmill.settings import LdaSettings
from topicmill.sources.scratch import ScratchTable, cached
from topicmill.sources.sinks import write_table

# Beyond this many iterations, recomputing document-topic counts costs more than materializing them.
MAX_REPLAYED_ITERATIONS = 10
# Beyond this many vector entries, recomputing costs more than materializing on every iteration.
MAX_REPLAYED_ENTRIES = 3_000_000


def smoothed_columns(
    counts: np.ndarray, totals: np.ndarray, size: int, prior: float
) -> np.ndarray:
    """Convert rows of expected counts to smoothed term probabilities, given vocabulary ``size``."""
    return (counts + (prior - 1)) / (totals + size * (prior - 1))


def term_probabilities(counts: TermMatrix, prior: float) -> TermMatrix:
    """Return the MAP estimate of each topic's term distribution."""
    totals, vocab_size = counts.totals, counts.n_terms
    return counts.apply(lambda rows: smoothed_columns(rows, totals, vocab_size, prior))


def random_split(
    term_ids: np.ndarray, frequencies: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Split each term's frequency across ``k`` topics, sampling uniformly from the simplex."""
    samples = -np.log(uniform_draws(term_ids, k, seed))
    return samples * (frequencies / samples.sum(axis=1))[:, None]


class EmTrainer:
    """Stateful EM trainer for LDA.

    For a small corpus, only the term-topic counts are updated on every iteration. Each task
    recomputes its document-topic counts by replaying the iterations since they were last stored.
    For a large corpus, the pass that aggregates term-topic counts also stores the document-topic
    counts. In both cases, losing an executor only requires retrying its running tasks.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_entries: int,
        term_counts: TermMatrix,
        doc_prior: float,
        to_probabilities: Callable[[TermMatrix], TermMatrix],
        first_split: TermMatrix | None = None,
    ) -> None:
        """Initialize from ``term_counts`` and the vectors' ``topic_counts`` (uniform if absent).

        If ``first_split`` is given, the documents are first updated once using those term factors.
        """
        self.iteration = 0
        self.term_counts = term_counts
        self._vectors = vectors
        self._n_entries = n_entries
        self._rule = InferenceSettings(smoothing=doc_prior - 1)
        self._to_probabilities = to_probabilities
        self._since_stored: list[TermMatrix] = (
            [] if first_split is None else [first_split]
        )
        self._in_use: list[TermMatrix] = []
        self._scratch: ScratchTable | None = None
        self._packed: PackedPass | None = None

    @classmethod
    def from_random_start(cls, corpus: Corpus, settings: LdaSettings) -> EmTrainer:
        """Create a trainer whose random initialization depends only on the vocabulary and seed."""
        init_fn = partial(random_split, k=settings.k, seed=settings.seed)
        initial_counts = build_term_matrix(corpus.vocabulary, settings.k, init_fn)
        smooth_fn = partial(term_probabilities, prior=settings.term_prior)
        return cls(
            corpus.vectors,
            corpus.n_nonzero,
            initial_counts,
            settings.doc_prior,
            smooth_fn,
        )

    def run_to(self, iteration: int) -> EmTrainer:
        """Train until a total of ``iteration`` iterations have completed."""
        is_large = self._n_entries > MAX_REPLAYED_ENTRIES
        while self.iteration < iteration:
            if is_large and isinstance(self.term_counts, SmallTermMatrix):
                self._step_and_store()
                continue
            if not self._can_replay_one_more():
                self.store_documents()
            with cached(self._vectors):
                while self.iteration < iteration and self._can_replay_one_more():
                    self._step()
        self._release()
        return self

    def documents(self, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return ``keep_cols`` and each document's current ``topic_counts`` and ``log_likelihood``.

        Consume the result before resuming training or calling ``log_likelihood()``.
        """
        if not self._since_stored and "log_likelihood" in self._vectors.columns:
            return self._vectors.select(*keep_cols, "topic_counts", "log_likelihood")
        self._in_use = [*self._since_stored, self._to_probabilities(self.term_counts)]
        return with_topic_counts(self._vectors, self._in_use, self._rule, keep_cols)

    def log_likelihood(self) -> float:
        """Return the total log-probability of all tokens under their documents' topic mixtures."""
        if self._packed is None:
            total = self.documents().agg(F.sum("log_likelihood")).first()[0]
        else:
            self._in_use = [self._to_probabilities(self.term_counts)]
            total = self._packed.log_likelihood(self._in_use[0], self._rule)
        self._release()
        return total

    def store_documents(self, checkpoint_dir: str | None = None) -> None:
        """Write document-topic counts to a checkpoint or scratch table and continue from it."""
        if checkpoint_dir is None and self._packed is not None:
            return
        documents_df = self.documents(
            self._vectors.drop("topic_counts", "log_likelihood").columns
        )
        previous_scratch, self._scratch = self._scratch, None
        if checkpoint_dir is None:
            self._scratch = ScratchTable(documents_df, "documents")
            self._rebase(self._scratch.rows)
        else:
            self._rebase(write_table(documents_df, checkpoint_dir, "documents"))
        if previous_scratch is not None:
            previous_scratch.discard()

    def restore_documents(self, checkpoint_dir: str) -> None:
        """Restore the document-topic counts from a checkpoint."""
        self._rebase(
            self._vectors.sparkSession.read.parquet(f"{checkpoint_dir}/documents")
        )

    def _step(self) -> None:
        self._since_stored.append(self._to_probabilities(self.term_counts))
        self.term_counts = expected_term_counts(
            self._vectors, self._since_stored, self._rule, self._n_entries
        )
        self.iteration += 1

    def _step_and_store(self) -> None:
        self._since_stored.append(self._to_probabilities(self.term_counts))
        source = self._packed or self._vectors.drop("log_likelihood")
        pass_result = PackedPass.run(source, self._since_stored, self._rule)
        self.term_counts = pass_result.term_counts()
        self.iteration += 1
        self._rebase(pass_result.vectors(), pass_result)
        previous_scratch, self._scratch = self._scratch, pass_result.table
        if previous_scratch is not None:
            previous_scratch.discard()

    def _can_replay_one_more(self) -> bool:
        depth = len(self._since_stored) + 1
        n_cells = depth * self.term_counts.n_terms * self.term_counts.width
        return depth == 1 or (
            depth <= MAX_REPLAYED_ITERATIONS and fits_in_memory(n_cells)
        )

    def _rebase(self, stored_df: DataFrame, packed: PackedPass | None = None) -> None:
        self._release()
        self._vectors, self._packed, self._since_stored = stored_df, packed, []

    def _release(self) -> None:
        for matrix in (*self._since_stored, *self._in_use):
            matrix.release()
