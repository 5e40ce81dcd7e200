"""NumPy kernels that process one batch of documents within a task.

Every algorithm allocates a term's count across topics in proportion to the product of a term factor
and a document factor. The algorithms differ only in how those factors are computed.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pandas.util import hash_array

# A block of this many terms and their factors fits in one core's CPU cache. Refinement uses
# larger blocks because most documents converge and are removed after a few steps.
_SLOTS_PER_BLOCK = 2048
_SLOTS_PER_REFINED_BLOCK = 32_768
_SLOTS_PER_SUM = 65_536
_MIN_DIVISOR = 1e-200

# Far more steps than a document needs to converge. Reaching this limit emits a warning.
MAX_INFERENCE_STEPS = 100_000


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma for positive inputs using its recurrence relation and asymptotic series."""
    shifted = x + 6
    inv_sq = 1 / (shifted * shifted)
    series = inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq * (1 / 252 - inv_sq / 240)))
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - sum(1 / (x + step) for step in range(6))
    )


def uniform_draws(term_ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Return a row of uniform values in (0, 1) per term, hash-based so that all tasks agree."""
    cell_ids = term_ids.astype(np.int64)[:, None] * width + np.arange(width)
    hashes = hash_array(hash_array(cell_ids.ravel()) ^ hash_array(np.array([seed])))
    return ((hashes >> np.uint64(12)) + 0.5).reshape(cell_ids.shape) / 2.0**52


def shifted_exp(log_values: np.ndarray) -> np.ndarray:
    """Exponentiate each row, scaled to a maximum of 1. Only within-row ratios affect allocation."""
    return np.exp(log_values - log_values.max(axis=1, keepdims=True))


@dataclass(frozen=True)
class InferenceSettings:
    """Settings for computing document factors from topic counts, and for stopping inference.

    Attributes:
        smoothing: pseudo-count added to every topic's count.
        variational: use the geometric mean under the Dirichlet posterior instead of its mode.
        max_steps: maximum number of refinement steps using the latest term factors.
        tolerance: a document converges once the mean absolute change in its counts is below this.
    """

    smoothing: float
    variational: bool = False
    max_steps: int = 0
    tolerance: float = 0.0

    def doc_factors(self, topic_counts: np.ndarray) -> np.ndarray:
        """Return one row of factors per document."""
        smoothed = topic_counts + self.smoothing
        return shifted_exp(digamma(smoothed)) if self.variational else smoothed


@dataclass(frozen=True)
class DocumentBatch:
    """A batch of sparse document vectors, concatenated into flat arrays.

    Attributes:
        lengths: the number of distinct terms in each document.
        terms, counts: each term's row index in the factor matrices, and its count.
        start: the initial topic counts; uniform across topics by default.
    """

    lengths: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    start: np.ndarray | None = None


@dataclass(frozen=True)
class _PaddedBlock:
    """Documents of similar length, padded to equal-width rows for batched matrix multiplication."""

    terms: np.ndarray
    counts: np.ndarray


def _factor_dot_products(
    term_factors: np.ndarray, doc_factors: np.ndarray
) -> np.ndarray:
    """Return the dot product of term and document factors for every term in every document."""
    return (term_factors @ doc_factors[:, :, None])[:, :, 0] + _MIN_DIVISOR


def _sum_by_doc(ratios: np.ndarray, term_factors: np.ndarray) -> np.ndarray:
    return (ratios[:, None, :] @ term_factors)[:, 0]


def _compute_topic_counts(
    counts: np.ndarray, term_factors: np.ndarray, doc_factors: np.ndarray
) -> np.ndarray:
    """Allocate term counts across topics and sum them per document.

    Documents are processed in small chunks so they are still in CPU cache for the second product.
    """
    sums = np.empty(doc_factors.shape)
    chunk_size = -(-_SLOTS_PER_BLOCK // counts.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(counts), chunk_size)
    ):
        ratios = counts[chunk] / _factor_dot_products(
            term_factors[chunk], doc_factors[chunk]
        )
        sums[chunk] = _sum_by_doc(ratios, term_factors[chunk])
    return doc_factors * sums


def _iter_padded_blocks(
    batch: DocumentBatch, n_slots: int
) -> Iterator[tuple[np.ndarray, _PaddedBlock]]:
    """Yield indices and padded blocks of non-empty documents, about ``n_slots`` entries at a time.

    Documents are bucketed by ascending length, so padding always less than doubles their length.
    """
    nonempty = np.flatnonzero(batch.lengths)
    if len(nonempty) == 0:
        return
    nonempty = nonempty[np.argsort(batch.lengths[nonempty], kind="stable")]
    lengths = batch.lengths[nonempty]
    offsets = np.cumsum(batch.lengths) - batch.lengths
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(lengths) // n_slots + np.frexp(lengths)[1]))
        + 1
    )
    for doc_idx in np.split(nonempty, boundaries):
        slots = np.arange(batch.lengths[doc_idx[-1]])
        entry_idx = offsets[doc_idx, None] + slots
        is_valid = slots < batch.lengths[doc_idx, None]
        counts = np.where(is_valid, batch.counts.take(entry_idx, mode="clip"), 0.0)
        yield doc_idx, _PaddedBlock(
            batch.terms.take(entry_idx, mode="clip").astype(np.intp), counts
        )


def _refine_topic_counts(
    counts: np.ndarray,
    term_factors: np.ndarray,
    topic_counts: np.ndarray,
    settings: InferenceSettings,
) -> np.ndarray:
    """Refine topic counts, checking convergence per document so results are independent of batching.

    Removing converged documents copies the remaining factors, so it is deferred until many converge.
    """
    doc_idx = np.arange(len(topic_counts))
    is_active = np.ones(len(topic_counts), bool)
    # Products are faster along the term axis than the topic axis, which justifies one copy.
    factors_by_topic = term_factors.swapaxes(1, 2)
    if settings.max_steps > 1:
        factors_by_topic = factors_by_topic.copy()
    for _ in range(settings.max_steps):
        previous = topic_counts[doc_idx]
        updated = _compute_topic_counts(
            counts, factors_by_topic.swapaxes(1, 2), settings.doc_factors(previous)
        )
        topic_counts[doc_idx[is_active]] = updated[is_active]
        is_active &= np.abs(updated - previous).mean(axis=1) >= settings.tolerance
        n_active = np.count_nonzero(is_active)
        if not n_active:
            return topic_counts
        if 4 * n_active <= 3 * len(doc_idx):
            counts = counts[is_active]
            factors_by_topic = factors_by_topic[is_active]
            doc_idx = doc_idx[is_active]
            is_active = is_active[is_active]
    if settings.tolerance:
        warnings.warn(
            f"{is_active.sum()} documents' mixtures did not converge", stacklevel=2
        )
    return topic_counts


def _infer_mixtures(
    batch: DocumentBatch, factors: Sequence[np.ndarray], settings: InferenceSettings
) -> Iterator[tuple[np.ndarray, _PaddedBlock, np.ndarray, np.ndarray]]:
    """Replay one update per earlier term factor matrix, then refine using the latest one."""
    *earlier_factors, latest_factors = factors
    k = latest_factors.shape[1]
    n_slots = _SLOTS_PER_REFINED_BLOCK if settings.tolerance else _SLOTS_PER_BLOCK
    for doc_idx, block in _iter_padded_blocks(batch, n_slots):
        if batch.start is None:
            topic_counts = np.outer(block.counts.sum(axis=1), np.full(k, 1 / k))
        else:
            topic_counts = batch.start[doc_idx]
        for matrix in earlier_factors:
            doc_factors = settings.doc_factors(topic_counts)
            topic_counts = _compute_topic_counts(
                block.counts, matrix.take(block.terms, 0), doc_factors
            )
        term_factors = latest_factors.take(block.terms, 0)
        yield doc_idx, block, term_factors, _refine_topic_counts(
            block.counts, term_factors, topic_counts, settings
        )


def _accumulate_term_sums(
    sums: np.ndarray, blocks: list[tuple[np.ndarray, ...]]
) -> None:
    """Accumulate ``(terms, ratios, doc_factors)`` blocks in place into topic-by-term ``sums``."""
    terms, ratios, doc_factors = zip(*blocks)
    widths = np.concatenate([np.full(*block_terms.shape) for block_terms in terms])
    terms, ratios = np.concatenate(terms, axis=None), np.concatenate(ratios, axis=None)
    for topic_sums, topic_factors in zip(sums, np.concatenate(doc_factors).T):
        weights = topic_factors.repeat(widths)
        weights *= ratios
        topic_sums += np.bincount(terms, weights, len(topic_sums))


def compute_expected_counts(
    batch: DocumentBatch, factors: Sequence[np.ndarray], settings: InferenceSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected term-topic and document-topic counts under the latest factors."""
    n_terms, k = factors[-1].shape
    term_sums = np.zeros((k, n_terms))
    doc_counts = np.zeros((len(batch.lengths), k))
    buffer, n_slots = [], 0
    for doc_idx, block, term_factors, topic_counts in _infer_mixtures(
        batch, factors, settings
    ):
        doc_factors = settings.doc_factors(topic_counts)
        ratios = block.counts / _factor_dot_products(term_factors, doc_factors)
        doc_counts[doc_idx] = doc_factors * _sum_by_doc(ratios, term_factors)
        buffer.append((block.terms, ratios, doc_factors))
        n_slots += ratios.size
        if n_slots >= max(_SLOTS_PER_SUM, 4 * n_terms):
            _accumulate_term_sums(term_sums, buffer)
            buffer, n_slots = [], 0
    if buffer:
        _accumulate_term_sums(term_sums, buffer)
    return factors[-1] * term_sums.T, doc_counts


def term_counts(
    batch: DocumentBatch, factors: Sequence[np.ndarray], settings: InferenceSettings
) -> np.ndarray:
    """Return the expected term-topic counts under the latest factors."""
    return compute_expected_counts(batch, factors, settings)[0]


def infer_document_counts(
    batch: DocumentBatch, factors: Sequence[np.ndarray], settings: InferenceSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-document topic counts and, if the factors are probabilities, log-likelihoods."""
    counts = np.zeros((len(batch.lengths), factors[-1].shape[1]))
    log_likelihoods = np.zeros(len(batch.lengths))
    for doc_idx, block, term_factors, topic_counts in _infer_mixtures(
        batch, factors, settings
    ):
        smoothed = topic_counts + settings.smoothing
        shares = smoothed / smoothed.sum(axis=1, keepdims=True)
        term_log_likelihoods = block.counts * np.log(
            _factor_dot_products(term_factors, shares)
        )
        counts[doc_idx], log_likelihoods[doc_idx] = (
            topic_counts,
            term_log_likelihoods.sum(axis=1),
        )
    return counts, np.minimum(log_likelihoods, 0.0)
