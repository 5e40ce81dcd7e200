"""Pack documents into training sequences, each holding a seed and its BM25 nearest neighbours."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from topicmill.errors import InvalidSettings
from topicmill.llm.bm25 import (
    Bm25Statistics,
    InvertedIndex,
    decode_document_frequencies,
    global_document_frequencies,
)
from topicmill.llm.frames import (
    WorkerSingleton,
    MaterializedTable,
    select_id_and_text,
    release_memory,
    deduplicate_by_id,
)
from topicmill.llm.retrieval import (
    SHARD_WRITE_OPTIONS,
    INDEX_SCHEMA,
    ShardedIndex,
    encode_index_row,
)
from topicmill.llm.texts import ROW_BYTES, as_binaries, lengths_to_bounds, chunk_slices
from topicmill.llm.tokenizer import Tokenizer
from topicmill.operators.ranking import assign_offsets
from topicmill.sources.scratch import ScratchTable, materialize

SHARD_BYTES = 4 << 20
# Per-search limits on total hits and seed text size. Remaining seeds are deferred to the next search.
SEARCH_HITS, SEARCH_BYTES = 1 << 20, 16 << 20
# Initial number of hits requested per seed. A seed that exhausts its hits is retried.
FIRST_DEPTH = 256
# Keep one window open at a time per this many documents.
_DOCUMENTS_PER_SEED = 32
_PIECE_BATCH_SIZE = 100_000
_SEQUENCES_PER_SHARD = 1 << 32
_PLACEMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "score": pa.float64(),
    }
)
_PIECES_SCHEMA = _PLACEMENTS_SCHEMA.append(pa.field("ids", pa.binary()))
_DOC_STATS_COLUMNS = ["doc_ids", "sizes", "n_tokens"]


class _PackingState:
    """Tracks the windows filled so far and each document's unplaced token count (``left``)."""

    def __init__(self, doc_stats: pa.Table, window: int, shard_bytes: int) -> None:
        self._doc_ids, self.sizes, self._n_tokens = (
            doc_stats[name].combine_chunks().flatten().to_numpy()
            for name in _DOC_STATS_COLUMNS
        )
        self._window = window
        self._shard_bytes = shard_bytes
        self._sequence_id, self._placed_bytes = -1, 0
        self.left = self._n_tokens.copy()
        self._places = array("q")
        self._scores = array("d")
        self.offer_all()

    @property
    def n_pieces(self) -> int:
        """Number of buffered pieces not yet returned by ``take_pieces``."""
        return len(self._scores)

    def offer_all(self) -> None:
        """Mark every document with unplaced tokens as unused, making it a candidate again."""
        self.is_unused = self.left > 0
        self.n_unused = int(self.is_unused.sum())

    def fill(self, seed: int, docs: np.ndarray, scores: np.ndarray) -> int | None:
        """Place a seed and its top-ranked unused neighbours, and return the last document placed.

        If the ranking is too short to identify those neighbours, place nothing and return None.
        """
        unused_ranks = np.flatnonzero(self.is_unused[docs] & (docs != seed))
        capacity = -self.left[seed] % self._window
        n_needed = np.searchsorted(
            lengths_to_bounds(self.left[docs[unused_ranks]]), capacity
        )
        if len(unused_ranks) < min(n_needed, self.n_unused - int(self.is_unused[seed])):
            return None
        doc = seed
        offset = 0
        selected = unused_ranks[:n_needed]
        while self.left[seed]:
            shard_start_id = (
                self._placed_bytes // self._shard_bytes * _SEQUENCES_PER_SHARD
            )
            self._sequence_id = max(self._sequence_id + 1, shard_start_id)
            offset = self._place(seed, 0, np.nan)
        for doc, score in zip(docs[selected].tolist(), scores[selected].tolist()):
            offset = self._place(doc, offset, score)
        return doc

    def take_pieces(self) -> pa.Table:
        """Return the pieces placed since the last call and clear the buffer."""
        placements = np.asarray(self._places).reshape(self.n_pieces, -1)
        scores = pa.array(np.asarray(self._scores), mask=np.isnan(self._scores))
        self._places, self._scores = array("q"), array("d")
        return pa.table([*placements.T, scores], schema=_PLACEMENTS_SCHEMA)

    def _place(self, doc: int, offset: int, score: float) -> int:
        remaining = int(self.left[doc])
        total = int(self._n_tokens[doc])
        length = min(remaining, self._window - offset)
        position = (self._sequence_id, offset)
        self._places.extend(
            (int(self._doc_ids[doc]), total - remaining, length, total, *position)
        )
        self._scores.append(score)
        self._placed_bytes += int(self.sizes[doc]) if remaining == total else 0
        self.n_unused -= int(self.is_unused[doc])
        self.left[doc], self.is_unused[doc] = remaining - length, False
        return offset + length


def _plan_next_search(
    state: _PackingState, max_seeds: int, depth: int
) -> tuple[np.ndarray, int]:
    """Return the next batch of seeds and the number of hits to request per seed.

    Seeds are the remainders of documents that overflowed their window, followed by unused documents
    in order. If few documents remain, request all hits for all seeds.
    """
    remainders = np.flatnonzero((state.left > 0) & ~state.is_unused)
    seeds = np.concatenate([remainders, np.flatnonzero(state.is_unused)])
    if len(seeds) ** 2 <= SEARCH_HITS and state.sizes[seeds].sum() <= SEARCH_BYTES:
        return seeds, state.n_unused
    depth = min(depth, state.n_unused)
    seeds = seeds[: max(1, min(max_seeds, SEARCH_HITS // depth))]
    return seeds[lengths_to_bounds(state.sizes[seeds])[:-1] < SEARCH_BYTES], depth


def _fill_windows(index: ShardedIndex, state: _PackingState) -> Iterator[pa.Table]:
    """Yield all piece placements. Seeds are searched in batches but placed one at a time."""
    while state.n_unused:
        max_seeds = state.n_unused // _DOCUMENTS_PER_SEED
        depth = FIRST_DEPTH
        while state.n_unused:
            seeds, n_hits = _plan_next_search(state, max_seeds, depth)
            rankings = index.search(seeds, state.is_unused, n_hits)
            n_deferred = 0
            for seed in seeds.tolist():
                while seed in rankings and state.left[seed] and state.n_unused:
                    seed = state.fill(seed, *rankings.pop(seed))
                n_deferred += seed is None
            if 4 * n_deferred > len(seeds):
                depth *= 2
            elif not n_deferred:
                depth = max(depth // 2, FIRST_DEPTH)
            if state.n_pieces >= _PIECE_BATCH_SIZE or not state.left.any():
                yield state.take_pieces()
        state.offer_all()


def _assign_shards(docs: DataFrame, shard_bytes: int) -> MaterializedTable:
    """Range-partition documents by id into shards of roughly ``shard_bytes`` each."""
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_BYTES
    doc_sizes = materialize(docs.select("doc_id", size.alias("size")), "sizes")
    doc_offsets = assign_offsets(doc_sizes, ["doc_id"], "offset", "size")
    shard = expr(f"offset DIV {shard_bytes}").alias("shard")
    return MaterializedTable(
        doc_offsets.select("doc_id", "size", shard), "shards", last=F.max("shard")
    )


def _index_shards(
    docs: DataFrame, shards: MaterializedTable, tokenizer: WorkerSingleton
) -> ScratchTable:
    """Build one row per shard with its index and ``_DOC_STATS_COLUMNS``, in ascending id order."""

    def build_shard_index(shard: pa.Table, frequencies: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        texts = shard["text"].combine_chunks()
        n_tokens = [
            np.diff(tokenizer.value.encode(texts[chunk])[1]) + 1
            for chunk in chunk_slices(texts)
        ]
        doc_stats = (
            shard["doc_id"].to_numpy(),
            shard["size"].to_numpy(),
            np.concatenate(n_tokens),
        )
        release_memory()
        encoded_index = encode_index_row(
            InvertedIndex.of_texts(texts), decode_document_frequencies(frequencies)
        )
        row = {
            "shard": shard["shard"][0].as_py(),
            **dict(zip(_DOC_STATS_COLUMNS, doc_stats)),
        }
        release_memory()
        return pa.Table.from_pylist([row | encoded_index])

    stats_schema = ", ".join(f"{name} ARRAY<BIGINT>" for name in _DOC_STATS_COLUMNS)
    grouped = docs.join(shards.for_join(), "doc_id").groupBy("shard")
    global_frequencies = global_document_frequencies(
        grouped, shards.figures["last"] + 1
    )
    cogrouped = grouped.cogroup(global_frequencies.groupBy("shard"))
    schema = f"shard BIGINT, {stats_schema}, {INDEX_SCHEMA}"
    return ScratchTable(
        cogrouped.applyInArrow(build_shard_index, schema), "index", SHARD_WRITE_OPTIONS
    )


def _place_pieces(
    index_df: DataFrame, statistics: Bm25Statistics, window: int, shard_bytes: int
) -> MaterializedTable:
    """Return one row per ``doc_id``, with its ordered piece placements in ``places``."""
    doc_stats = index_df.select("shard", *_DOC_STATS_COLUMNS).toArrow().sort_by("shard")
    bounds = pairwise(doc_stats["doc_ids"].combine_chunks().offsets.to_pylist())
    spans = {
        shard: slice(*endpoints)
        for shard, endpoints in zip(doc_stats["shard"].to_pylist(), bounds)
    }
    index = ShardedIndex(index_df, spans, statistics)
    batches = _fill_windows(index, _PackingState(doc_stats, window, shard_bytes))
    batch_dfs = [
        materialize(index_df.sparkSession.createDataFrame(batch), "pieces")
        for batch in batches
    ]
    placements = sort_array(collect_list(struct(*_PLACEMENTS_SCHEMA.names))).alias(
        "places"
    )
    return MaterializedTable(
        reduce(DataFrame.union, batch_dfs).groupBy("doc_id").agg(placements), "places"
    )


def pack_by_retrieval(
    docs: DataFrame,
    definition: str,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``window`` tokens.

    Each seed is scored against every unused document, so the cost is quadratic in corpus size.
    The seed is followed by the top-scoring documents not used by a sequence with a smaller id. Once
    all documents are used, the remainders of those that overflowed their windows are packed
    together in the same way. A sequence is shorter than ``window`` only if no candidates remained.
    The result is independent of input partitioning.

    The index is stored in shards covering ``shard_bytes`` of text each, and the upper 32 bits of the
    sequence id partition the output into shards of about the same size. Neither limits the search.

    Returns one row per document piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, its BM25
    ``score`` (null for the seed, at offset 0) and its token ``ids`` as little-endian uint32 values.

    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Score ties
    are broken by the smaller id. Input is deduplicated with ``deduplicate_by_id``, other columns are
    ignored, and empty input returns no rows.
    """
    if window < 1 or shard_bytes < 1:
        raise InvalidSettings("window and shard_bytes must be positive")
    spark = docs.sparkSession
    docs = deduplicate_by_id(select_id_and_text(docs))
    docs = docs.withColumn("text", make_valid_utf8("text"))
    schema = from_arrow_schema(_PIECES_SCHEMA)
    shards = _assign_shards(docs, shard_bytes)
    if not shards.n_rows:
        return spark.createDataFrame([], schema)
    tokenizer = WorkerSingleton(spark, lambda: Tokenizer(definition))
    index_table = _index_shards(docs, shards, tokenizer)
    doc_placements = _place_pieces(
        index_table.rows, Bm25Statistics.fit(docs), window, shard_bytes
    )
    index_table.discard()

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            ids, _ = tokenizer.value.encode_documents(rows["text"], end_id)
            placements = rows["places"].flatten()
            pieces = as_binaries(
                ids,
                ids.itemsize * lengths_to_bounds(placements.field("length").to_numpy()),
            )
            yield pa.record_batch(
                [*placements.flatten(), pieces.cast(pa.binary())], schema=_PIECES_SCHEMA
            )

    return docs.join(doc_placements.for_join(), "doc_id").mapInArrow(
        tokenize_and_split, schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with ordered ``doc_ids``, ``offsets`` and concatenated ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )
