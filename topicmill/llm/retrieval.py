"""Exact top-k search over a sharded index: run every query on every shard and merge the top hits.

Documents have zero-based ordinals across all shards. A hit is packed into one integer, with the
score in the upper 32 bits and the complement of the ordinal in the lower 32 bits. A larger hit
therefore has a higher score or, on a tie, a smaller ordinal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicmill.llm.bm25 import Bm25Statistics, InvertedIndex
from topicmill.llm.frames import WorkerSingleton, release_memory
from topicmill.llm.texts import (
    as_lists,
    lengths_to_bounds,
    from_narrow_bytes,
    to_narrow_bytes,
)
from topicmill.session import default_options

# Above either limit, hits are merged on the executors before being collected to the driver.
MAX_COLLECTED_HITS = 1 << 20
MAX_COLLECTED_TASKS = 8
_QUERIES_AT_ONCE = 512
_HITS_AT_ONCE = 1 << 16
_HITS_PER_ROW = 1 << 14
_HITS_SCHEMA = "first_query BIGINT, hits BINARY"
# Without this, shuffle files from every search accumulate until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_NO_HIT, _NUMBER_MASK = -1, (1 << 32) - 1
_INDEX_ARRAY_NAMES = ("terms", "list_sizes", "docs", "counts", "df")

INDEX_SCHEMA = ", ".join(f"{name} BINARY" for name in _INDEX_ARRAY_NAMES)
# Write one index shard per file, since shards in the same file would be searched by the same task.
SHARD_WRITE_OPTIONS = {"maxRecordsPerFile": "1"}

Ranking = tuple[np.ndarray, np.ndarray]


def encode_index_row(index: InvertedIndex, doc_freqs: np.ndarray) -> dict[str, bytes]:
    """Encode a shard's term counts and global document frequencies as an ``INDEX_SCHEMA`` row.

    Weights are computed on read, since a weight takes four bytes while most counts take one.
    """
    encoded_arrays = map(
        to_narrow_bytes, (np.diff(index.bounds), index.docs, index.weights, doc_freqs)
    )
    return dict(
        zip(_INDEX_ARRAY_NAMES, (index.terms.astype("<i8").tobytes(), *encoded_arrays))
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch],
    spans: dict[int, slice],
    doc_mask: np.ndarray,
    statistics: Bm25Statistics | None = None,
) -> Iterator[tuple[np.ndarray, InvertedIndex]]:
    """Yield each shard's ordinals and index filtered by ``doc_mask``, skipping empty results.

    If ``statistics`` is omitted, the index weights are raw term counts.
    """
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            shard_mask = doc_mask[spans[shard]]
            if shard_mask.any():
                terms, *encoded_arrays = (
                    batch[name][row].as_py() for name in _INDEX_ARRAY_NAMES
                )
                sizes, docs, counts, doc_freqs = map(from_narrow_bytes, encoded_arrays)
                postings = lengths_to_bounds(sizes), docs.astype(np.intp), counts
                full_index = InvertedIndex(
                    np.frombuffer(terms, "<i8"), *postings, len(shard_mask)
                )
                index, selected_terms = full_index.only(shard_mask)
                if statistics is not None:
                    index = statistics.weigh(index, doc_freqs[selected_terms])
                yield spans[shard].start + np.flatnonzero(shard_mask), index


def update_top_hits(
    top_hits: np.ndarray, scores: np.ndarray, ordinals: np.ndarray
) -> None:
    """Merge the scores for a set of documents into each query's row of ``top_hits``, in place.

    Hits use twice the memory of scores, so rows are merged in small batches, and only with the
    documents that could displace one of their current hits.
    """
    depth = top_hits.shape[1]
    low_bits = _NUMBER_MASK - ordinals
    batch_size = max(1, _HITS_AT_ONCE // (depth + len(ordinals)))
    for rows in (
        slice(start, start + batch_size)
        for start in range(0, len(top_hits), batch_size)
    ):
        score_bits = scores[rows].view(np.int32)
        thresholds = (top_hits[rows].min(1, keepdims=True) - low_bits.max()) >> 32
        candidates = np.flatnonzero((score_bits > thresholds.astype(np.int32)).any(0))
        hits = np.hstack([top_hits[rows], score_bits.take(candidates, 1)])
        hits[:, depth:] <<= 32
        hits[:, depth:] |= low_bits[candidates]
        hits.partition(len(candidates))
        top_hits[rows] = hits[:, -depth:]


def _encode_hit_row(first_query: int, hits: np.ndarray) -> pa.RecordBatch:
    """Encode the hits for a block of consecutive queries as one ``_HITS_SCHEMA`` row."""
    return pa.record_batch(
        {"first_query": [first_query], "hits": [hits.astype("<i8").tobytes()]}
    )


def _merge_hits(batches: Iterable[pa.RecordBatch], depth: int) -> dict[int, np.ndarray]:
    """Incrementally merge rows by ``first_query``, keeping the top ``depth`` hits per query."""
    top_hits = {}
    for batch in batches:
        for first_query, packed in zip(batch["first_query"].to_pylist(), batch["hits"]):
            hits = np.frombuffer(packed.as_buffer(), "<i8").reshape(-1, depth)
            if first_query in top_hits:
                hits = np.partition(np.hstack([top_hits[first_query], hits]), depth)[
                    :, depth:
                ].copy()
            top_hits[first_query] = hits
    return top_hits


def _index_queries(seeds: pa.Table) -> list[InvertedIndex]:
    """Build a query index from the terms of each block of seeds, in ascending ordinal order."""
    term_lists = seeds.sort_by("seed")["terms"].combine_chunks()
    blocks = (
        term_lists[start:][:_QUERIES_AT_ONCE]
        for start in range(0, len(term_lists), _QUERIES_AT_ONCE)
    )
    indexes = (
        InvertedIndex.of(b.flatten().to_numpy(), np.diff(b.offsets)) for b in blocks
    )
    return [index.as_queries() for index in indexes]


class ShardedIndex:
    """An index stored as ``shard`` and ``INDEX_SCHEMA`` columns, with each shard's ordinal range."""

    def __init__(
        self, shards: DataFrame, spans: dict[int, slice], statistics: Bm25Statistics
    ) -> None:
        self._spark = shards.sparkSession
        self._spans = spans
        self._statistics = statistics
        self._n_tasks = self._spark.sparkContext.defaultParallelism
        self._shards = shards.select("shard", *_INDEX_ARRAY_NAMES).coalesce(
            self._n_tasks
        )

    def search(
        self, seeds: np.ndarray, is_candidate: np.ndarray, depth: int
    ) -> dict[int, Ranking]:
        """Return the ordinals and scores of each seed's top ``depth`` candidates, best first."""
        with self._even_tasks():
            request = self._request(seeds, is_candidate)
        spans = self._spans
        statistics = self._statistics
        queries_per_row = max(1, _HITS_PER_ROW // depth)
        release_memory()

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries, doc_mask = request.value
            top_hits = [np.full((block.n_docs, depth), _NO_HIT) for block in queries]
            for ordinals, index in _read_shards(batches, spans, doc_mask, statistics):
                for block_hits, block in zip(top_hits, queries):
                    update_top_hits(block_hits, index.scores(block), ordinals)
            top_hits = np.vstack(top_hits)
            yield from (
                _encode_hit_row(i, top_hits[i : i + queries_per_row])
                for i in range(0, len(top_hits), queries_per_row)
            )
            release_memory()

        hits_df = self._shards.mapInArrow(search_shards, _HITS_SCHEMA)
        with self._even_tasks():
            blocks = self._collect(hits_df, len(seeds), depth)
            sorted_seeds = sorted(seeds.tolist())
        request.destroy()
        rankings = {}
        for first_query, hits in blocks.items():
            for seed, row in zip(
                sorted_seeds[first_query : first_query + queries_per_row], hits
            ):
                ranked = np.sort(row[row != _NO_HIT])[::-1]
                rankings[seed] = ~ranked & _NUMBER_MASK, (ranked >> 32).astype(
                    np.int32
                ).view(np.float32)
        return rankings

    def _even_tasks(self) -> AbstractContextManager[None]:
        """Read each shard file as its own split to balance load, since tasks get equal split counts."""
        n_splits = str(len(self._spans))
        return default_options(
            self._spark, {"spark.sql.files.minPartitionNum": n_splits}
        )

    def _collect(
        self, hits_df: DataFrame, n_queries: int, depth: int
    ) -> dict[int, np.ndarray]:
        """Collect the top hits across tasks. The collected size is bounded regardless of task count."""

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from (
                _encode_hit_row(*block) for block in _merge_hits(batches, depth).items()
            )

        n_hits = self._n_tasks * n_queries * depth
        if n_hits <= MAX_COLLECTED_HITS and self._n_tasks <= MAX_COLLECTED_TASKS:
            return _merge_hits(hits_df.toArrow().to_batches(), depth)
        with default_options(self._spark, _SHUFFLE_CLEANUP_CONF):
            merged_df = hits_df.repartition(self._n_tasks, "first_query").mapInArrow(
                merge_partition, _HITS_SCHEMA
            )
            return _merge_hits(merged_df.toArrow().to_batches(), depth)

    def _request(self, seeds: np.ndarray, is_candidate: np.ndarray) -> WorkerSingleton:
        """Broadcast the candidate mask and an index of the seeds, which is smaller than their terms."""
        spans = self._spans
        is_seed = np.zeros(len(is_candidate), bool)
        is_seed[seeds] = True
        seed_mask = WorkerSingleton(self._spark, lambda: is_seed)
        release_memory()

        def read_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            release_memory()
            for ordinals, index in _read_shards(batches, spans, seed_mask.value):
                terms = as_lists(*index.terms_by_document())
                yield pa.record_batch({"seed": ordinals, "terms": terms})

        seed_terms = self._shards.mapInArrow(
            read_terms, "seed BIGINT, terms ARRAY<BIGINT>"
        ).toArrow()
        seed_mask.destroy()
        queries = _index_queries(seed_terms)
        return WorkerSingleton(self._spark, lambda: (queries, is_candidate))
