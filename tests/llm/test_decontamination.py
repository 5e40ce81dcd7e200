"""Tests for the FM-index and benchmark overlap, checked against brute-force search."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    read_column_by_id,
    documents,
    random_text,
    table,
)
from topicmill.llm import decontamination, queries
from topicmill.llm.decontamination import (
    remove_overlap_spans,
    find_overlap,
    index_shards,
    search_shards,
)
from topicmill.llm.fm_index import NO_SYMBOL, FmIndex

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlap(texts, items, window_words=10):
    """Return each document's word count, matched word positions and matched item ids."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_words, 0) + 1 if words else 0):
            items_by_ngram[words[start : start + window_words]].add(item_id)
    lengths = set(map(len, items_by_ngram))
    overlap = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(match_id) for match_id in item_ids if match_id is not None
                    )
        overlap[doc_id] = (len(words), sorted(hit_positions), sorted(matched_ids))
    return overlap


def expand_overlap_spans(overlap_df):
    overlap = {}
    for doc_id, row in collect_by_id(overlap_df).items():
        hit_positions = [
            pos for span in row.spans for pos in range(span.start, span.end)
        ]
        assert all(
            left.end < right.start for left, right in zip(row.spans, row.spans[1:])
        )
        assert row.n_hit == len(hit_positions)
        overlap[doc_id] = (row.n_words, hit_positions, row.item_ids)
    return overlap


@settings(max_examples=200, deadline=None, database=None)
@given(
    text=st.lists(st.integers(1, 5), min_size=1, max_size=200),
    phrase=st.lists(st.integers(1, 9), min_size=1, max_size=3),
)
def test_fm_index_locates_every_occurrence(text, phrase):
    index = FmIndex.build(np.array(text))
    (first,), (count,) = index.search(np.array([[*phrase, NO_SYMBOL]]))
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_benchmark_overlap_matches_reference(spark, small_dir):
    expected = reference_overlap(
        read_column_by_id(small_dir), read_column_by_id(small_dir, "benchmark").items()
    )
    actual = collect_by_id(queries.benchmark_overlap(spark, small_dir))
    assert len(actual) == len(expected) and any(
        row.contaminated for row in actual.values()
    )
    for doc_id, (n_words, hit_positions, item_ids) in expected.items():
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc_id][1:6] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )


def test_multi_block_search_of_stored_shards_matches_reference(spark, tmp_path):
    rng = random.Random(3)
    texts = {n: " ".join(rng.choices("abcd", k=rng.randrange(60))) for n in range(60)}
    items = [
        (n, " ".join(rng.choices("abcde", k=rng.randrange(3, 9)))) for n in range(25)
    ]
    index_shards(documents(spark, texts.items()), 2000).write.parquet(
        f"{tmp_path}/shards"
    )
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    assert shards_df.count() > 6
    overlap_df = search_shards(
        shards_df, table(spark, items, ITEMS_SCHEMA), window_words=4, block_bytes=100
    )
    assert expand_overlap_spans(overlap_df) == reference_overlap(texts, items, 4)


EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (3, "TWO, words"),
    (3, "TWO, words"),
    (10, "two words"),
    (None, "greater"),
    (4, "words two"),
    (5, random_text("long", 25)),
    (6, "中文"),
]


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, [(1, None)], []])
def test_handles_edge_case_rows(spark, items):
    overlap_df = find_overlap(
        documents(spark, EDGE_CASE_ROWS), table(spark, items, ITEMS_SCHEMA)
    )
    assert expand_overlap_spans(overlap_df) == reference_overlap(
        EDGE_CASE_DOCUMENTS, items
    )


def test_handles_benchmark_larger_than_one_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 150)
    overlap_df = find_overlap(
        documents(spark, EDGE_CASE_ROWS), table(spark, EDGE_CASE_ITEMS, ITEMS_SCHEMA)
    )
    assert expand_overlap_spans(overlap_df) == reference_overlap(
        EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    overlap_df = find_overlap(
        documents(spark, rows), table(spark, EDGE_CASE_ITEMS, ITEMS_SCHEMA)
    )
    assert expand_overlap_spans(overlap_df) == reference_overlap(
        dict(rows), EDGE_CASE_ITEMS
    )


def test_removes_only_overlap_spans(spark):
    rows = [
        (1, "- Keep One, two; THREE! and one two three"),
        (2, "one, two"),
        (3, None),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_overlap_spans(
        docs_df,
        find_overlap(docs_df, table(spark, [(1, "one two three")], ITEMS_SCHEMA)),
    )
    assert cleaned_df.columns == docs_df.columns
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(cleaned_df).items()
    } == dict(rows) | {1: "- Keep and "}
