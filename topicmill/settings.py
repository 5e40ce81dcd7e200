"""Run settings. Each class validates its fields on construction, so instances are always valid."""

from __future__ import annotations

import math
from dataclasses import dataclass

from topicmill.errors import InvalidSettings

AUTOMATIC = -1
UNLIMITED = -1
DISABLED = -1

EM = "em"
ONLINE = "online"

# Default EM priors, matching MLlib: 50 / k + 1 for documents and 1.1 for terms.
EM_DOC_PSEUDO_COUNT = 50
EM_TERM_PRIOR = 1.1

# A document's mixture has converged once the mean change in its topic counts is below this.
MIXTURE_TOLERANCE = 1e-3
# The top-terms report is capped because it is broadcast and printed. Model exports have all terms.
MAX_REPORT_ROWS = 1 << 20


def _require(condition: bool, name: str, constraint: str, value: object) -> None:
    if not condition:
        raise InvalidSettings(f"{name} must be {constraint}, not {value!r}")


def validate_top_n(top_n: int, k: int) -> None:
    """Raise InvalidSettings if ``top_n`` yields an empty or oversized report for ``k`` topics."""
    max_top_n = MAX_REPORT_ROWS // k
    _require(1 <= top_n <= max_top_n, "top_n", f"from 1 to {max_top_n}", top_n)


@dataclass(frozen=True)
class VocabularyLimits:
    """Size and document frequency limits for a vocabulary.

    Attributes:
        size: the maximum number of terms, by descending frequency; -1 is unlimited.
        min_df: the minimum number of documents a term must occur in.
        max_df: the maximum document frequency of a term. Values below 1 are a fraction of the
            corpus and other values are a count, so 1.0 means one document.
    """

    size: int = 10_000
    min_df: int = 5
    max_df: float = 0.8

    def __post_init__(self) -> None:
        _require(
            self.size > 0 or self.size == UNLIMITED,
            "vocab_size",
            "positive or -1",
            self.size,
        )
        _require(self.min_df >= 0, "min_df", "0 or more", self.min_df)
        _require(
            0 <= self.max_df < math.inf, "max_df", "finite and 0 or more", self.max_df
        )


TOPIC_VOCABULARY = VocabularyLimits()
COMPACT_VOCABULARY = VocabularyLimits(size=2000, min_df=2, max_df=0.9)


@dataclass(frozen=True)
class OnlineSchedule:
    """Mini-batch sampling and learning rate schedule for online LDA.

    Attributes:
        offset, decay: the step size at iteration t is ``(offset + t) ** -decay``.
        batch_fraction, extra_docs: a mini-batch contains this fraction of the corpus plus this
            many documents, which avoids empty batches on a small corpus.
        tolerance: a document's mixture has converged when its topic counts change by less than this.
    """

    offset: float = 1024.0
    decay: float = 0.51
    batch_fraction: float = 0.05
    extra_docs: int = 1
    tolerance: float = MIXTURE_TOLERANCE

    def __post_init__(self) -> None:
        _require(
            0 <= self.offset < math.inf, "offset", "finite and 0 or more", self.offset
        )
        _require(0 <= self.decay <= 1, "decay", "from 0 to 1", self.decay)
        _require(
            0 < self.batch_fraction <= 1,
            "batch_fraction",
            "in (0, 1]",
            self.batch_fraction,
        )
        _require(self.extra_docs >= 0, "extra_docs", "0 or more", self.extra_docs)
        _require(self.tolerance > 0, "tolerance", "positive", self.tolerance)

    def fraction(self, n_docs: int) -> float:
        """Return the mini-batch sampling fraction for a corpus of ``n_docs`` documents."""
        return min(1.0, self.batch_fraction + self.extra_docs / n_docs)

    def step_size(self, iteration: int) -> float:
        """Return the learning rate for a 1-based iteration."""
        return (self.offset + iteration) ** -self.decay


@dataclass(frozen=True)
class LdaSettings:
    """Training parameters for an LDA topic model.

    Attributes:
        algorithm: ``em`` (expectation-maximization) or ``online`` (variational Bayes); case-insensitive.
        k: the number of topics.
        max_iterations: the number of iterations; there is no early stopping.
        doc_concentration: the Dirichlet prior on a document's topics; -1 is automatic.
        topic_concentration: the Dirichlet prior on a topic's terms; -1 is automatic.
        checkpoint_interval: iterations between checkpoints, if the run has a checkpoint directory;
            -1 disables checkpointing.
        seed: makes initialization and mini-batch sampling deterministic, regardless of partitioning.
        schedule: used by the online algorithm only.
    """

    algorithm: str = EM
    k: int = 20
    max_iterations: int = 10
    doc_concentration: float = AUTOMATIC
    topic_concentration: float = AUTOMATIC
    checkpoint_interval: int = 10
    seed: int = 42
    schedule: OnlineSchedule = OnlineSchedule()

    def __post_init__(self) -> None:
        algorithm = self.algorithm.lower()
        interval = self.checkpoint_interval
        _require(
            algorithm in (EM, ONLINE), "algorithm", "'em' or 'online'", self.algorithm
        )
        object.__setattr__(self, "algorithm", algorithm)
        _require(self.k >= 2, "k", "2 or more", self.k)
        _require(
            self.max_iterations >= 0, "max_iterations", "0 or more", self.max_iterations
        )
        _require(
            interval > 0 or interval == DISABLED,
            "checkpoint_interval",
            "positive or -1",
            interval,
        )
        lower_bound = 1 if algorithm == EM else 0
        for name in ("doc_concentration", "topic_concentration"):
            value = getattr(self, name)
            constraint = f"-1, or finite and above {lower_bound} for {algorithm}"
            _require(
                value == AUTOMATIC or lower_bound < value < math.inf,
                name,
                constraint,
                value,
            )

    @property
    def doc_prior(self) -> float:
        """``doc_concentration``, with -1 resolved to the algorithm's default."""
        if self.doc_concentration != AUTOMATIC:
            return float(self.doc_concentration)
        return EM_DOC_PSEUDO_COUNT / self.k + 1 if self.algorithm == EM else 1 / self.k

    @property
    def term_prior(self) -> float:
        """``topic_concentration``, with -1 resolved to the algorithm's default."""
        if self.topic_concentration != AUTOMATIC:
            return float(self.topic_concentration)
        return EM_TERM_PRIOR if self.algorithm == EM else 1 / self.k


DEFAULT_EM = LdaSettings()
DEFAULT_ONLINE = LdaSettings(algorithm=ONLINE)

# For jobs that consume document mixtures, which are poorly separated after ten default iterations.
# Every iteration uses the full corpus, so documents are weighted equally at any corpus size.
WELL_SEPARATED_LDA = LdaSettings(
    algorithm=ONLINE,
    schedule=OnlineSchedule(decay=0.0, batch_fraction=1.0, extra_docs=0, tolerance=0.1),
)
