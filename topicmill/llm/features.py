"""Sparse counts of hashed features and their corpus-wide document frequencies."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from topicmill.llm.texts import (
    NON_PUNCTUATION_MASK,
    WordBatch,
    lengths_to_bounds,
    bounds_to_run_ids,
    chunk_slices,
)

# Small enough for a chunk's features to be sorted within the CPU cache.
FEATURE_CHUNK_BYTES = 256 << 10
# Number of bits of a word's hash used as its term id.
TERM_BITS = 44


@dataclass(frozen=True)
class FeatureCounts:
    """Each text's sorted, distinct ``features`` and their ``counts``, delimited by ``bounds``."""

    features: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, bits: int, n_texts: int) -> FeatureCounts:
        """Count packed keys with a feature in the low ``bits`` and a text index in the high bits."""
        unique_keys, counts = np.unique(keys, return_counts=True)
        bounds = np.searchsorted(
            unique_keys >> bits, np.arange(n_texts + 1, dtype=keys.dtype)
        )
        return cls((unique_keys & ((1 << bits) - 1)).astype(np.int64), counts, bounds)

    @classmethod
    def joined(cls, batches: list[FeatureCounts]) -> FeatureCounts:
        """Concatenate the feature counts of several batches of texts."""
        columns = zip(
            *(
                (batch.features, batch.counts, np.diff(batch.bounds))
                for batch in batches
            )
        )
        features, counts, lengths = map(np.concatenate, columns)
        return cls(features, counts, lengths_to_bounds(lengths))


def hash_terms(words: WordBatch) -> np.ndarray:
    """Hash each word to a term id of ``TERM_BITS`` bits."""
    return (words.hashes() >> (64 - TERM_BITS)).view(np.int64)


def count_terms(texts: pa.Array) -> FeatureCounts:
    """Compute the term frequencies of each text."""
    words = WordBatch(texts, NON_PUNCTUATION_MASK)
    return FeatureCounts.of(
        (bounds_to_run_ids(words.bounds) << TERM_BITS) | hash_terms(words),
        TERM_BITS,
        len(texts),
    )


@dataclass(frozen=True)
class CorpusFrequencies:
    """Document and feature occurrence totals, and document frequency (``df``) per hash bucket."""

    n_docs: int
    n_occurrences: int
    df: np.ndarray


def corpus_frequencies(
    docs: DataFrame, count_features: Callable[[pa.Array], FeatureCounts], n_buckets: int
) -> CorpusFrequencies:
    """Compute corpus totals and per-bucket document frequencies.

    Each task emits at most one row per bucket, and the driver collects at most one per bucket.
    """
    docs_slot = n_buckets
    occurrences_slot = n_buckets + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets + 2, np.int64)
        for texts in (batch["text"] for batch in batches):
            totals[docs_slot] += len(texts)
            for chunk in chunk_slices(texts, FEATURE_CHUNK_BYTES):
                feature_counts = count_features(texts[chunk])
                totals[occurrences_slot] += feature_counts.counts.sum()
                np.add.at(totals, feature_counts.features % n_buckets, 1)
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": slots.astype(np.int32), "n": totals[slots]})

    texts = docs.select(make_valid_utf8("text").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "slot INT, n BIGINT")
    slot_counts = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_buckets + 2, np.int64)
    totals[slot_counts["slot"].to_numpy()] = slot_counts["n"].to_numpy()
    return CorpusFrequencies(
        int(totals[docs_slot]), int(totals[occurrences_slot]), totals[:n_buckets]
    )
