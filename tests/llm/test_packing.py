"""Tests for retrieval packing: each token is packed once, and neighbours match brute-force BM25."""

import math
import platform
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from mmap import PAGESIZE
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    read_column_by_id,
    documents,
    random_words,
    reference_token_ids,
)
from tests.support import collect_sorted
from topicmill.llm import packing, queries, retrieval
from topicmill.llm.bm25 import Bm25Statistics, InvertedIndex
from topicmill.llm.frames import release_memory
from topicmill.llm.packing import assemble_sequences, pack_by_retrieval
from topicmill.sources.scratch import ScratchTable


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece[group_key], piece[sort_key])):
        groups[piece[group_key]].append(piece)
    return groups


def assert_valid_layout(pieces, texts, definition, max_length):
    """Assert pieces cover documents and sequences without gaps or overlaps; return sequence lengths."""
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, token_ids in zip(
        texts, reference_token_ids(definition, texts.values())
    ):
        expected_ids, group = np.array([*token_ids, 1], "<u4"), pieces_by_doc[doc_id]
        boundaries = [*(piece.start for piece in group), len(expected_ids)]
        assert boundaries == list(
            accumulate((piece.length for piece in group), initial=0)
        )
        for piece in group:
            checksum = zlib.crc32(piece.ids) if "ids" in piece else piece.ids_crc32
            assert checksum == zlib.crc32(expected_ids[piece.start :][: piece.length])
            assert piece.doc_tokens == len(expected_ids) and piece.length > 0
    lengths = []
    for group in group_pieces(pieces, "sequence_id", "offset").values():
        *offsets, length = accumulate((piece.length for piece in group), initial=0)
        assert [piece.offset for piece in group] == offsets and length <= max_length
        lengths.append(length)
    return lengths


def make_topic_texts(n_docs, n_topics):
    """Generate texts that mix common words with words from topic ``doc_id % n_topics``."""
    rng = random.Random(5)
    common_words = random_words("common", 10)
    topic_words = [random_words(topic, 12) for topic in range(n_topics)]
    return {
        doc_id: " ".join(
            rng.choices(common_words, k=rng.randint(3, 15))
            + rng.choices(
                topic_words[doc_id % n_topics], [12, *[1] * 11], k=rng.randint(8, 20)
            )
        )
        for doc_id in range(n_docs)
    }


def assert_matches_brute_force(pieces, texts):
    """Assert each neighbour is the top BM25 hit among unused documents, or unfinished ones if none remain."""
    term_counts = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    idf = {
        term: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))
        for term, n in doc_freq.items()
    }
    mean_length = sum(terms.total() for terms in term_counts.values()) / len(
        term_counts
    )

    def bm25(seed_id, candidate_id):
        length_norm = 1.2 * (
            0.25 + 0.75 * term_counts[candidate_id].total() / mean_length
        )
        shared_terms = (
            (term, tf)
            for term, tf in term_counts[candidate_id].items()
            if term in term_counts[seed_id]
        )
        return sum(
            idf[term] * 2.2 * tf / (tf + length_norm) for term, tf in shared_terms
        )

    unused_ids, unfinished_ids = set(), set(texts)
    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        seed_id, unused_ids = sequence[0].doc_id, unused_ids or set(unfinished_ids)
        for piece in sequence:
            if piece.offset:
                assert piece.doc_id in unused_ids
                assert piece.score == pytest.approx(
                    bm25(seed_id, piece.doc_id), rel=1e-5
                )
                assert piece.score == pytest.approx(
                    max(bm25(seed_id, doc_id) for doc_id in unused_ids), rel=1e-5
                )
            unused_ids.discard(piece.doc_id)
            if piece.start + piece.length == piece.doc_tokens:
                unfinished_ids.remove(piece.doc_id)


def test_packed_sequences_are_valid_and_nearly_full(spark, small_dir, byte_bpe):
    pieces = queries.packed_sequences(spark, small_dir).collect()
    lengths = assert_valid_layout(pieces, read_column_by_id(small_dir), byte_bpe, 2048)
    assert sum(lengths) > 0.99 * 2048 * len(lengths)


def test_each_neighbour_is_best_unused_match_for_seed(spark, byte_bpe):
    texts = make_topic_texts(120, 30)
    term_counts = {doc_id: Counter(text.split()) for doc_id, text in texts.items()}
    doc_freq = Counter(term for terms in term_counts.values() for term in terms)
    mean_length = sum(terms.total() for terms in term_counts.values()) / len(
        term_counts
    )

    def bm25(seed_id, candidate_id):
        length_norm = 1.2 * (
            0.25 + 0.75 * term_counts[candidate_id].total() / mean_length
        )
        return sum(
            math.log(1 + (len(texts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * 2.2
            * tf
            / (tf + length_norm)
            for term, tf in term_counts[candidate_id].items()
            if term in term_counts[seed_id]
        )

    pieces = pack_by_retrieval(
        documents(spark, texts.items()), byte_bpe, 1, 200
    ).collect()
    unused_ids = set(texts)
    for seed, *neighbours in group_pieces(pieces, "sequence_id", "offset").values():
        unused_ids.discard(seed.doc_id)
        assert seed.score is None
        for piece in neighbours:
            assert piece.score == pytest.approx(
                bm25(seed.doc_id, piece.doc_id), rel=1e-5
            )
            assert piece.score == pytest.approx(
                max(bm25(seed.doc_id, doc_id) for doc_id in unused_ids), rel=1e-5
            )
            unused_ids.remove(piece.doc_id)


def test_neighbours_come_from_all_shards(spark, byte_bpe):
    texts = make_topic_texts(120, 30)
    docs_df = documents(spark, texts.items())
    pieces = pack_by_retrieval(docs_df, byte_bpe, 1, 200, shard_bytes=2000).collect()
    assert_matches_brute_force(pieces, texts)
    assert set(assert_valid_layout(pieces, texts, byte_bpe, 200)[:-1]) == {200}


def test_shards_are_balanced_across_search_tasks(spark, byte_bpe, monkeypatch):
    distributions = []
    original_collect = retrieval.ShardedIndex._collect

    def collect_spy(index, *args):
        partition_ids = index._shards.select(spark_partition_id()).collect()
        distributions.append(list(Counter(partition_ids).values()))
        return original_collect(index, *args)

    monkeypatch.setattr(retrieval.ShardedIndex, "_collect", collect_spy)
    docs_df = documents(spark, make_topic_texts(120, 30).items())
    pack_by_retrieval(docs_df, byte_bpe, 1, 200, shard_bytes=1000)
    assert distributions
    for shards_per_task in distributions:
        assert len(shards_per_task) == min(
            spark.sparkContext.defaultParallelism, sum(shards_per_task)
        )
        assert max(shards_per_task) - min(shards_per_task) <= 1


def test_searches_again_when_seed_exhausts_hits(spark, byte_bpe, monkeypatch):
    monkeypatch.setattr(packing, "SEARCH_HITS", 1000)
    monkeypatch.setattr(packing, "FIRST_DEPTH", 8)
    monkeypatch.setattr(retrieval, "MAX_COLLECTED_TASKS", 0)
    texts = make_topic_texts(130, 10) | dict.fromkeys(range(-40, 0), "one hot text")
    docs_df = documents(spark, texts.items())
    pieces = pack_by_retrieval(docs_df, byte_bpe, 1, 600, shard_bytes=5000).collect()
    assert_matches_brute_force(pieces, texts)
    assert (
        sum(
            length < 600 for length in assert_valid_layout(pieces, texts, byte_bpe, 600)
        )
        <= 2
    )


@pytest.mark.parametrize("shard_bytes", [packing.SHARD_BYTES, 200_000])
def test_document_frequencies_are_exact_for_many_rare_terms(
    spark, byte_bpe, shard_bytes
):
    texts = {
        n: " ".join(f"w{5000 * n + pos}" for pos in range(10_000)) for n in range(10)
    }
    docs_df = documents(spark, texts.items())
    pieces = pack_by_retrieval(docs_df, byte_bpe, 1, shard_bytes=shard_bytes).collect()
    assert any(piece.score for piece in pieces)
    assert_matches_brute_force(pieces, texts)


def test_stored_index_uses_under_four_bytes_per_posting(spark, byte_bpe, monkeypatch):
    sizes, original_discard = [], ScratchTable.discard
    monkeypatch.setattr(
        ScratchTable,
        "discard",
        lambda table: sizes.append(table.size_in_bytes()) or original_discard(table),
    )
    rng = random.Random(3)
    words = [f"w{n}" for n in range(2000)]
    texts = {
        n: " ".join(rng.choices(words, k=rng.randint(100, 400))) for n in range(400)
    }
    pack_by_retrieval(documents(spark, texts.items()), byte_bpe, 1)
    assert max(sizes) < 4 * sum(len(set(text.split())) for text in texts.values())


def test_large_term_frequencies_do_not_overflow(spark, byte_bpe):
    texts = {n: "a " * count + "b" for n, count in enumerate([1, 255, 256, 65_536, 3])}
    docs_df = documents(spark, texts.items())
    pieces = pack_by_retrieval(docs_df, byte_bpe, 1, 100_000, shard_bytes=500).collect()
    assert_matches_brute_force(pieces, texts)


def test_update_top_hits_has_low_memory_overhead():
    scores = np.random.default_rng(1).integers(0, 5000, (512, 8000)).astype(np.float32)
    top_hits = np.full((512, 16), -1)
    tracemalloc.start()
    retrieval.update_top_hits(top_hits, scores, np.arange(8000))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < scores.nbytes / 8
    doc_indices = ~np.sort(top_hits)[:, ::-1] & 0xFFFFFFFF
    assert (doc_indices == np.argsort(-scores, kind="stable")[:, :16]).all()


def test_large_search_collects_only_top_hits(spark, monkeypatch):
    n_shards, shard_size, top_k = 8, 512, 256
    tf_index = InvertedIndex.of_texts(
        pa.array([f"w{n % 16}" for n in range(shard_size)])
    )
    row = retrieval.encode_index_row(tf_index, n_shards * np.diff(tf_index.bounds))
    shards_table = pa.Table.from_pylist([{"shard": n} | row for n in range(n_shards)])
    shards_df = spark.createDataFrame(shards_table).repartition(n_shards)
    shard_slices = {
        n: slice(n * shard_size, (n + 1) * shard_size) for n in range(n_shards)
    }
    doc_indices = np.arange(n_shards * shard_size)
    collected_sizes = []
    original_to_arrow = type(shards_df).toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        collected_sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(shards_df), "toArrow", to_arrow_spy)
    index = retrieval.ShardedIndex(
        shards_df, shard_slices, Bm25Statistics(len(doc_indices), 1.0)
    )
    rankings = index.search(doc_indices, np.ones(len(doc_indices), bool), top_k)
    assert all(
        np.array_equal(rankings[seed][0], doc_indices[seed % 16 :: 16])
        for seed in doc_indices
    )
    assert max(collected_sizes) < 9 * len(doc_indices) * top_k


def test_loading_search_request_uses_little_worker_memory(spark):
    n_docs, n_terms = 512, 1000
    texts = [" ".join(f"w{n + pos}" for pos in range(n_terms)) for n in range(n_docs)]
    tf_index = InvertedIndex.of_texts(pa.array(texts))
    row = {"shard": 0} | retrieval.encode_index_row(tf_index, np.diff(tf_index.bounds))
    shards_df = spark.createDataFrame(pa.Table.from_pylist([row]))
    index = retrieval.ShardedIndex(
        shards_df, {0: slice(0, n_docs)}, Bm25Statistics(n_docs, n_terms)
    )
    request = index._request(np.arange(n_docs), np.ones(n_docs, bool))
    tracemalloc.start()
    [block], _ = request.value
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(block.terms, tf_index.terms) and np.array_equal(
        block.docs, tf_index.docs
    )
    assert peak < 12 * n_docs * n_terms


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap can be trimmed"
)
def test_release_memory_trims_fragmented_heap():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * PAGESIZE

    arrays = [np.ones(50_000, np.uint8) for _ in range(2000)]
    rss_before = get_rss_bytes()
    arrays[:] = arrays[19::20]
    release_memory()
    assert rss_before - get_rss_bytes() > 60_000_000


def test_buffered_pieces_have_low_memory_overhead():
    doc_stats = pa.table(
        {"doc_ids": [[1 << 40]], "sizes": [[1000]], "n_tokens": [[20_000_000]]}
    )
    state = packing._PackingState(doc_stats, 1000, packing.SHARD_BYTES)
    tracemalloc.start()
    state.fill(0, np.zeros(0, int), np.zeros(0))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    pieces = state.take_pieces()
    assert pieces["start"].to_pylist() == list(range(0, 20_000_000, 1000))
    assert pieces["score"].null_count == len(pieces)
    assert peak < 80 * len(pieces)


def test_bm25_weights_are_computed_only_for_unused_documents(monkeypatch):
    tf_index = InvertedIndex.of_texts(pa.array(make_topic_texts(100, 10).values()))
    doc_freq = np.diff(tf_index.bounds)
    statistics = Bm25Statistics(100, 20.0)
    is_unused = np.arange(100) % 25 == 3
    expected = statistics.weigh(tf_index, doc_freq).weights[is_unused[tf_index.docs]]
    docs_per_call = []
    original_weigh = Bm25Statistics.weigh
    monkeypatch.setattr(
        Bm25Statistics,
        "weigh",
        lambda self, shard, doc_freq: docs_per_call.append(shard.n_docs)
        or original_weigh(self, shard, doc_freq),
    )
    batches = pa.Table.from_pylist(
        [{"shard": 0} | retrieval.encode_index_row(tf_index, doc_freq)]
    ).to_batches()
    [(doc_indices, index)] = retrieval._read_shards(
        batches, {0: slice(0, 100)}, is_unused, statistics
    )
    assert doc_indices.tolist() == [3, 28, 53, 78] and np.array_equal(
        index.weights, expected
    )
    assert docs_per_call == [4]


def test_ties_break_by_lowest_doc_index_regardless_of_shard_order():
    rng = np.random.default_rng(2)
    top_hits = np.full((3, 10), -1)
    scores = (rng.integers(0, 3, (3, 400)) * [[0], [1], [2]]).astype(np.float32)
    for doc_indices in rng.permutation(np.arange(400).reshape(50, 8)):
        retrieval.update_top_hits(top_hits, scores[:, doc_indices], doc_indices)
    doc_indices = ~np.sort(top_hits)[:, ::-1] & 0xFFFFFFFF
    assert (doc_indices == np.argsort(-scores, kind="stable")[:, :10]).all()


def test_sharding_colocates_topics_and_splits_duplicates(
    spark, byte_bpe, as_if_large, no_coalescing
):
    texts = make_topic_texts(400, 20) | dict.fromkeys(range(1000, 1200), "one hot text")
    docs_df = documents(spark, texts.items())
    packed_df = pack_by_retrieval(docs_df, byte_bpe, 1, 256, shard_bytes=20_000)
    pieces = packed_df.collect()
    assert_valid_layout(pieces, texts, byte_bpe, 256)
    assert (
        len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id >= 1000}) > 2
    )
    sequences = group_pieces(
        [p for p in pieces if p.doc_id < 1000], "sequence_id", "offset"
    ).values()
    is_same_topic = [
        (p.doc_id - seed.doc_id) % 20 == 0
        for seed, *neighbours in sequences
        for p in neighbours
    ]
    assert np.mean(is_same_topic) > 0.75
    repacked_df = pack_by_retrieval(
        docs_df.repartition(7), byte_bpe, 1, 256, shard_bytes=20_000
    )
    assert collect_sorted(repacked_df) == collect_sorted(packed_df)


def test_packs_and_assembles_edge_case_rows(spark, byte_bpe):
    packed_df = pack_by_retrieval(documents(spark, EDGE_CASE_ROWS), byte_bpe, 1)
    pieces = packed_df.collect()
    assert_valid_layout(pieces, EDGE_CASE_DOCUMENTS, byte_bpe, 2048)
    expected = {
        sequence_id: b"".join(piece.ids for piece in sequence)
        for sequence_id, sequence in group_pieces(
            pieces, "sequence_id", "offset"
        ).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_handles_corpus_without_words(spark, byte_bpe, texts):
    pieces = pack_by_retrieval(documents(spark, texts.items()), byte_bpe, 1).collect()
    assert_valid_layout(pieces, texts, byte_bpe, 2048)
