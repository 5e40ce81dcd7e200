"""Okapi BM25 scoring with corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from topicmill.llm.features import FEATURE_CHUNK_BYTES
from topicmill.llm.frames import map_text_batches
from topicmill.llm.texts import (
    NON_PUNCTUATION_MASK,
    WordBatch,
    lengths_to_bounds,
    flatten_bytes,
    from_narrow_bytes,
    bounds_to_run_ids,
    concat_ranges,
    chunk_slices,
    to_narrow_bytes,
)

K1, B = 1.2, 0.75
# Terms matching more than this fraction of query-document pairs use a dense matrix product.
_DENSE_THRESHOLD = 1 / 512
_TERMS_AT_ONCE, _PAIRS_AT_ONCE = 512, 1 << 16
# Frequencies are aggregated by term range. Each range holds about this many shards' worth of terms.
_SHARDS_PER_RANGE = 4


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists (``docs`` and ``weights``) for sorted ``terms``, delimited by ``bounds``."""

    terms: np.ndarray
    bounds: np.ndarray
    docs: np.ndarray
    weights: np.ndarray
    n_docs: int

    @classmethod
    def of(cls, terms: np.ndarray, lengths: np.ndarray) -> InvertedIndex:
        """Index documents of ``lengths`` terms each, using term frequencies as weights."""
        terms, docs = _sort_by_term(terms, lengths)
        is_term_start = _run_boundary_mask(terms)
        starts = np.flatnonzero(is_term_start | _run_boundary_mask(docs))
        bounds = np.flatnonzero(is_term_start[starts])
        counts = np.diff(starts).astype(np.float32)
        return cls(
            terms[is_term_start[:-1]], bounds, docs[starts[:-1]], counts, len(lengths)
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> InvertedIndex:
        """Tokenise and index ``texts``, using each word's 64-bit hash as its term."""
        chunks = (
            WordBatch(texts[s], NON_PUNCTUATION_MASK)
            for s in chunk_slices(texts, FEATURE_CHUNK_BYTES)
        )
        columns = zip(*((w.hashes().view(np.int64), np.diff(w.bounds)) for w in chunks))
        return cls.of(*map(np.concatenate, columns))

    def as_queries(self) -> InvertedIndex:
        """Return the same posting lists with compact dtypes and all weights set to 1."""
        docs = self.docs.astype(np.min_scalar_type(self.n_docs))
        return replace(self, docs=docs, weights=np.ones(len(docs), np.uint8))

    def only(self, doc_mask: np.ndarray) -> tuple[InvertedIndex, np.ndarray]:
        """Filter the index to the documents selected by ``doc_mask`` and renumber them.

        Returns the filtered index and the original indices of the remaining terms.
        """
        selected = np.flatnonzero(doc_mask.take(self.docs))
        new_doc_ids = np.cumsum(doc_mask) - 1
        term_idx = bounds_to_run_ids(self.bounds).take(selected)
        bounds = np.flatnonzero(
            np.diff(term_idx, prepend=-1, append=len(self.terms)) != 0
        )
        term_idx = term_idx[bounds[:-1]]
        postings = new_doc_ids.take(self.docs.take(selected)), self.weights.take(
            selected
        )
        return (
            InvertedIndex(self.terms[term_idx], bounds, *postings, doc_mask.sum()),
            term_idx,
        )

    def terms_by_document(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's distinct terms as a flat array, with per-document bounds."""
        terms = np.repeat(self.terms, np.diff(self.bounds))[np.argsort(self.docs)]
        return terms, lengths_to_bounds(np.bincount(self.docs, minlength=self.n_docs))

    def scores(self, queries: InvertedIndex) -> np.ndarray:
        """Return a query-by-document matrix of weights summed over each query's distinct terms."""
        term_idx, query_term_idx = _intersect_indices(self.terms, queries.terms)
        sizes = np.diff(self.bounds)[term_idx]
        n_pairs = sizes * np.diff(queries.bounds)[query_term_idx]
        scores = np.zeros((queries.n_docs, self.n_docs), np.float32)
        is_dense = n_pairs > _DENSE_THRESHOLD * scores.size

        dense = np.flatnonzero(is_dense)
        sparse = np.flatnonzero(~is_dense)
        for batch in np.split(dense, range(_TERMS_AT_ONCE, len(dense), _TERMS_AT_ONCE)):
            scores += np.minimum(
                queries._matrix(query_term_idx[batch]), 1
            ).T @ self._matrix(term_idx[batch])
        split_points = np.flatnonzero(
            np.diff(np.cumsum(n_pairs[sparse]) // _PAIRS_AT_ONCE)
        )
        for batch in np.split(sparse, split_points):
            batch_idx, query_postings = queries._postings(query_term_idx[batch])
            lengths = sizes[batch][batch_idx]
            postings = concat_ranges(self.bounds[term_idx[batch]][batch_idx], lengths)
            row_offsets = np.repeat(
                queries.docs[query_postings] * np.int64(self.n_docs), lengths
            )
            np.add.at(
                scores.ravel(),
                row_offsets + self.docs[postings],
                self.weights[postings],
            )
        return scores

    def _postings(self, term_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each posting of the given terms, return its index in ``term_idx`` and its offset."""
        sizes = self.bounds[term_idx + 1] - self.bounds[term_idx]
        return bounds_to_run_ids(lengths_to_bounds(sizes)), concat_ranges(
            self.bounds[term_idx], sizes
        )

    def _matrix(self, term_idx: np.ndarray) -> np.ndarray:
        rows, postings = self._postings(term_idx)
        matrix = np.zeros((len(term_idx), self.n_docs), np.float32)
        matrix.ravel()[rows * self.n_docs + self.docs[postings]] = self.weights[
            postings
        ]
        return matrix


def _sort_by_term(
    terms: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term and document of each occurrence, sorted by term and then by document."""
    order = np.argsort(terms, kind="stable")
    docs = np.arange(len(lengths), dtype=np.int32)
    docs = np.repeat(docs, lengths).take(order)
    return terms.take(order), docs


def _run_boundary_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values and the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary


def _intersect_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the common terms in each of two sorted arrays."""
    if len(left) > len(right):
        return _intersect_indices(right, left)[::-1]
    positions = np.searchsorted(right, left)
    matched = np.flatnonzero(right.take(positions, mode="clip") == left)
    return matched, positions[matched]


def _encode_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [to_narrow_bytes(values[a:b]) for a, b in pairwise(bounds)], pa.binary()
    )


def _decode_runs(runs: pa.ChunkedArray) -> np.ndarray:
    decoded = map(from_narrow_bytes, runs.to_pylist())
    return np.concatenate([np.zeros(0, np.int64), *decoded], dtype=np.int64)


def global_document_frequencies(shards: GroupedData, n_shards: int) -> DataFrame:
    """Compute the corpus-wide document frequency of each shard's terms.

    Counts are pre-aggregated per shard, so each term has at most one entry per shard. The result
    has columns ``shard, term_range, df``. Each row covers one range of a shard's terms and holds
    their frequencies in term order, without the terms themselves.
    """
    n_ranges = -(-n_shards // _SHARDS_PER_RANGE)

    def count_shard_frequencies(shard: pa.Table) -> pa.Table:
        index = InvertedIndex.of_texts(shard["text"].combine_chunks())
        range_ids = ((index.terms >> 32) + (1 << 31)) * n_ranges >> 32
        term_ranges, sizes = np.unique(range_ids, return_counts=True)
        bounds = lengths_to_bounds(sizes)
        terms = [index.terms[a:b].astype("<i8").tobytes() for a, b in pairwise(bounds)]
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(term_ranges)),
                "term_range": term_ranges,
                "terms": pa.array(terms, pa.binary()),
                "n": _encode_runs(np.diff(index.bounds), bounds),
            }
        )

    def sum_frequencies(rows: pa.Table) -> pa.Table:
        terms, byte_bounds = flatten_bytes(rows["terms"].combine_chunks())
        _, inverse = np.unique(np.frombuffer(terms, "<i8"), return_inverse=True)
        doc_freqs = _encode_runs(
            np.bincount(inverse, _decode_runs(rows["n"]))[inverse], byte_bounds // 8
        )
        return rows.select(["shard", "term_range"]).append_column("df", doc_freqs)

    key_schema = "shard BIGINT, term_range BIGINT"
    shard_counts = shards.applyInArrow(
        count_shard_frequencies, f"{key_schema}, terms BINARY, n BINARY"
    )
    return shard_counts.groupBy("term_range").applyInArrow(
        sum_frequencies, f"{key_schema}, df BINARY"
    )


def decode_document_frequencies(frequency_rows: pa.Table) -> np.ndarray:
    """Decode one shard's ``global_document_frequencies`` rows into an array in term order."""
    return _decode_runs(frequency_rows.sort_by("term_range")["df"])


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(WordBatch(texts, NON_PUNCTUATION_MASK).bounds))


@dataclass(frozen=True)
class Bm25Statistics:
    """Corpus-wide statistics that make scores comparable across shards."""

    n_docs: int
    mean_length: float

    @classmethod
    def fit(cls, docs: DataFrame) -> Bm25Statistics:
        """Compute the document count and mean document length of the corpus."""
        lengths = docs.select(
            map_text_batches(col("text"), lambda: _count_words, "BIGINT").alias("n")
        )
        n_docs, n_words = lengths.agg(count("*"), F.sum("n")).first()
        return cls(n_docs, (n_words or 1) / max(n_docs, 1))

    def weigh(self, index: InvertedIndex, doc_freqs: np.ndarray) -> InvertedIndex:
        """Return the index with term frequencies replaced by BM25 weights.

        ``doc_freqs`` holds the corpus-wide document frequency of each term in the index.
        """
        term_freqs = index.weights
        doc_freqs = doc_freqs.astype(np.int64)
        idf = np.log1p((self.n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        lengths = np.bincount(index.docs, term_freqs, index.n_docs)
        length_norm = K1 * (1 - B + B * lengths / self.mean_length)
        saturated_tf = term_freqs / (term_freqs + length_norm[index.docs]) * (K1 + 1)
        weights = np.repeat(idf, np.diff(index.bounds)) * saturated_tf
        return replace(index, weights=weights.astype(np.float32))
