"""Detect and remove benchmark text in training documents, using one FM-index per shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from topicmill.llm.fm_index import NO_SYMBOL, FmIndex, RankedBits
from topicmill.llm.frames import (
    WorkerSingleton,
    MaterializedTable,
    select_id_and_text,
    join_wide_rows,
    deduplicate_by_id,
)
from topicmill.llm.texts import (
    NON_PUNCTUATION_MASK,
    WordBatch,
    as_lists,
    lengths_to_bounds,
    concat_ranges,
    chunk_slices,
)
from topicmill.operators.ranking import assign_offsets
from topicmill.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20

# Word separator characters, consistent with NON_PUNCTUATION_MASK.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_DOCUMENT_END, _FIRST_WORD = 1, 2
_SHARD_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, n_words ARRAY<BIGINT>, vocabulary BINARY, "
    "levels ARRAY<BINARY>, is_sampled BINARY, samples BINARY"
)
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
_MATCHES_SCHEMA = (
    f"doc_id BIGINT, n_words BIGINT, spans {_SPANS_TYPE}, item_ids ARRAY<STRING>"
)

Batches = Iterator[pa.RecordBatch]


def index_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build one FM-index row per shard of about ``shard_bytes`` of whole documents.

    Sharding needs no shuffle. The result can be persisted and searched against later benchmarks
    without the original texts.
    """
    build = partial(_build_shards, shard_bytes=shard_bytes)
    return deduplicate_by_id(select_id_and_text(docs)).mapInArrow(build, _SHARD_SCHEMA)


def _build_shards(batches: Batches, shard_bytes: int = SHARD_BYTES) -> Batches:
    for batch in batches:
        yield from (
            _index_shard(batch[chunk])
            for chunk in chunk_slices(batch["text"], shard_bytes)
        )


def _iter_stored_shards(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _index_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = WordBatch(docs["text"], NON_PUNCTUATION_MASK)
    encoded = words.spellings().dictionary_encode()
    symbols = encoded.indices.to_numpy() + _FIRST_WORD
    index = FmIndex.build(np.insert(symbols, words.bounds[1:], _DOCUMENT_END))
    vocabulary = encoded.dictionary.cast(pa.binary())
    return pa.record_batch(
        {
            "doc_ids": [docs["doc_id"].to_numpy()],
            "n_words": [np.diff(words.bounds)],
            "vocabulary": pc.binary_join(
                as_lists(vocabulary, [0, len(vocabulary)]), b" "
            ),
            "levels": [[level.packed for level in index.levels]],
            "is_sampled": [index.is_sampled.packed],
            "samples": [index.samples.tobytes()],
        }
    )


class _BenchmarkWindows:
    """The distinct word windows (n-grams) of a benchmark block, mapped to their source items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = WordBatch(items["text"].combine_chunks(), NON_PUNCTUATION_MASK)
        encoded = words.spellings().dictionary_encode()
        n_words = np.diff(words.bounds)
        n_windows = np.where(
            n_words < window_words, np.sign(n_words), n_words - window_words + 1
        )
        item_idx = np.repeat(np.arange(len(items)), n_windows)
        positions = concat_ranges(words.bounds[:-1], n_windows)[:, None] + np.arange(
            window_words
        )
        in_bounds = positions < words.bounds[item_idx + 1, None]
        phrases = np.where(
            in_bounds,
            encoded.indices.to_numpy().take(positions, mode="clip"),
            NO_SYMBOL,
        )
        self._phrases, window_idx, self._n_items = np.unique(
            phrases, axis=0, return_inverse=True, return_counts=True
        )
        self._items = item_idx[np.argsort(window_idx.ravel())]
        self._first_item = lengths_to_bounds(self._n_items)
        self._vocabulary = encoded.dictionary.cast(pa.binary())
        self._item_ids = items["item_id"].combine_chunks()

    def find(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        """Return the merged match spans and matching item ids for each document in a shard."""
        n_words = shard["n_words"].flatten()
        doc_bounds = lengths_to_bounds(n_words.to_numpy() + 1)
        windows, starts = self._occurrences(shard, doc_bounds[-1])
        match_docs = np.searchsorted(doc_bounds, starts, side="right") - 1
        doc_range = np.arange(len(doc_bounds))

        max_ends = np.maximum.accumulate(
            starts + (self._phrases[windows] != NO_SYMBOL).sum(axis=1)
        )
        span_start_idx = np.flatnonzero(starts > np.append(-1, max_ends[:-1]))
        ends = np.maximum.reduceat(max_ends, span_start_idx)
        doc_offsets = doc_bounds[match_docs[span_start_idx]]
        spans = pa.StructArray.from_arrays(
            [starts[span_start_idx] - doc_offsets, ends - doc_offsets], ["start", "end"]
        )

        docs, windows = np.unique([match_docs, windows], axis=1)
        items = self._items[
            concat_ranges(self._first_item[windows], self._n_items[windows])
        ]
        docs, items = np.unique(
            [np.repeat(docs, self._n_items[windows]), items], axis=1
        )
        return pa.record_batch(
            {
                "doc_id": shard["doc_ids"].flatten(),
                "n_words": n_words,
                "spans": as_lists(
                    spans, np.searchsorted(match_docs[span_start_idx], doc_range)
                ),
                "item_ids": as_lists(
                    self._item_ids.take(items), np.searchsorted(docs, doc_range)
                ),
            }
        )

    def _occurrences(
        self, shard: pa.RecordBatch, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and position of every match in the shard, sorted by position."""
        serialized = shard.select(["levels", "is_sampled", "samples"]).to_pylist()[0]
        index = FmIndex(
            length + 1,
            [RankedBits(level) for level in serialized["levels"]],
            RankedBits(serialized["is_sampled"]),
            np.frombuffer(serialized["samples"], "<u4"),
        )
        vocabulary = pc.split_pattern(shard["vocabulary"], " ").flatten()
        shard_symbols = pc.add(
            pc.index_in(self._vocabulary, vocabulary), _FIRST_WORD
        ).fill_null(0)
        phrases = np.append(shard_symbols.to_numpy(), NO_SYMBOL)[self._phrases]
        candidates = np.flatnonzero(phrases.all(axis=1))
        range_starts, counts = index.search(phrases[candidates])
        positions = index.locate(concat_ranges(range_starts, counts))
        order = np.argsort(positions)
        return np.repeat(candidates, counts)[order], positions[order]


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks that exceed ``block_bytes`` by at most one item."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    size = octet_length(concat_ws(" ", "item_id", "text", lit("")))
    with_sizes = items.withColumn("size", size)
    total_bytes = with_sizes.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    with_offsets = materialize(
        assign_offsets(with_sizes, ["item_id", "text"], "offset", "size"), "items"
    )
    starts = range(0, total_bytes, block_bytes)
    return [
        with_offsets.where(col("offset").between(start, start + block_bytes - 1))
        for start in starts
    ]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Sorting starts and ends separately preserves gaps."""
    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    null_padding = array(lit(None).cast("bigint"))
    pairs = arrays_zip(concat(null_padding, ends).alias("end"), starts.alias("start"))
    gaps = F.filter(
        pairs, lambda pair: coalesce(pair["end"] < pair["start"], lit(True))
    )
    return arrays_zip(
        array_compact(gaps["start"]).alias("start"),
        array_compact(gaps["end"]).alias("end"),
    )


def search_shards(
    shards: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like ``find_overlap``, but search a table previously built by ``index_shards``.

    The benchmark is broadcast in blocks of about ``block_bytes``, and each block is searched
    against every shard.
    """
    return _search(shards, _split_benchmark(benchmark, block_bytes), window_words)


def _search(
    df: DataFrame,
    blocks: list[DataFrame],
    window_words: int,
    iter_shards: Callable[[Batches], Batches] = _iter_stored_shards,
) -> DataFrame:
    def search_block(items: DataFrame) -> DataFrame:
        windows = WorkerSingleton(
            df.sparkSession, partial(_BenchmarkWindows, items.toArrow(), window_words)
        )
        return df.mapInArrow(
            lambda batches: map(windows.value.find, iter_shards(batches)),
            _MATCHES_SCHEMA,
        )

    matches = reduce(DataFrame.union, map(search_block, blocks))
    matches_by_doc = matches.groupBy("doc_id", "n_words").agg(
        flatten(collect_list("spans")).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
    merged = matches_by_doc.withColumns(
        {"spans": _merge_spans(col("spans")), "item_ids": array_compact("item_ids")}
    )
    zero = lit(0).cast("bigint")
    return merged.withColumn(
        "n_hit",
        aggregate("spans", zero, lambda acc, span: acc + span["end"] - span["start"]),
    )


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find n-gram overlap between documents and a benchmark with columns ``item_id, text``.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case.
    Every window of ``window_words`` consecutive words in an item is searched, and shorter items
    are searched in full. The result has ``doc_id, n_words``, the merged ``spans`` of matched words
    (zero-based, ``end`` exclusive), the sorted ``item_ids`` as strings, and ``n_hit``, the number
    of words in the spans.

    Null and empty texts in either input have no words. A very long document gets its own shard.
    Documents are deduplicated with ``deduplicate_by_id``. Rows that share an ``item_id`` count as
    one item. Items with a null id still match but are omitted from ``item_ids``. Other columns are
    ignored. An empty corpus yields no rows, and an empty benchmark yields no matches.
    """
    blocks = _split_benchmark(benchmark, BLOCK_BYTES)
    if len(blocks) > 1:
        return _search(materialize(index_shards(docs), "shards"), blocks, window_words)
    # With a single block, search each index on the worker that built it instead of storing it.
    return _search(
        deduplicate_by_id(select_id_and_text(docs)), blocks, window_words, _build_shards
    )


def remove_overlap_spans(docs: DataFrame, overlap: DataFrame) -> DataFrame:
    """Remove the words matched by ``find_overlap``, along with their trailing separators.

    All rows and other columns are preserved, and texts without a match are unchanged.
    """
    contaminated = MaterializedTable(
        overlap.where(col("n_hit") > 0).select("doc_id", "spans"), "hit"
    )
    text, spans = col("row.text"), col("spans")
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))

    def join_unmatched_words(words: Column) -> Column:
        segments = zip_with(
            starts,
            ends,
            lambda a, b: F.slice(words, (a + 1).cast("int"), (b - a).cast("int")),
        )
        return array_join(flatten(segments), "")

    # Wrap in a one-element array so the text is tokenised once rather than once per span.
    words = array(
        regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)
    )
    leading_separators = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    cleaned_text = concat(leading_separators, transform(words, join_unmatched_words)[0])
    joined = join_wide_rows(
        docs.select("doc_id", struct("*").alias("row")),
        contaminated,
        ["doc_id"],
        "left",
    )
    cleaned_row = col("row").withField(
        "text", when(spans.isNull(), text).otherwise(cleaned_text)
    )
    return joined.select(cleaned_row.alias("row")).select("row.*")
