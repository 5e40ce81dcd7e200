"""Tests for near-duplicate groups and connected components, checked against all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    read_column_by_id,
    documents,
    random_words,
    random_text,
    table,
)
from topicmill.llm import near_duplicates, queries
from topicmill.llm.components import connected_components
from topicmill.llm.minhash import MinHash
from topicmill.llm.near_duplicates import group_near_duplicates


def get_shingles(text):
    words = tuple((text or "").encode().lower().split())
    return (
        {words[start : start + 5] for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_groups(texts):
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.75
    ]
    roots = reference_components(shingles, edges)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def as_tuples(groups_df):
    return {doc_id: tuple(row) for doc_id, row in collect_by_id(groups_df).items()}


def test_connected_components_handle_chain_hub_and_degenerate_edges(spark, as_if_large):
    chain = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 200)),
        (-3, 40),
        (40, -3),
    ]
    components = connected_components(
        table(spark, [*edges, (50, 50), (None, 7)], "a LONG, b LONG")
    )
    roots = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, components.rows.collect())) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    words = random_words(2, 1004)
    pair = pa.array([" ".join(words[:804]), " ".join(words[200:])])
    first, second = MinHash().sketch(pair).field("signature").to_pylist()
    similarity = np.mean(np.frombuffer(first, "<u2") == np.frombuffer(second, "<u2"))
    assert similarity == pytest.approx(0.6, abs=0.1)


def test_near_duplicate_groups_match_reference(spark, small_dir):
    expected = reference_groups(read_column_by_id(small_dir))
    assert as_tuples(queries.near_duplicate_groups(spark, small_dir)) == expected
    assert not all(is_kept for *_, is_kept in expected.values())


def test_finds_all_duplicates_in_large_mixed_buckets(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    rng = random.Random(4)
    base_words = random_words("base", 120)

    def make_variant(n_edits):
        edit_positions = set(rng.sample(range(len(base_words)), n_edits))
        return " ".join(
            f"w{rng.random()}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )

    texts = [make_variant(rng.randint(2, 4)) for _ in range(150)]
    texts += [
        random_text("notice", 60) + " " + random_text(n, 5 + n % 40) for n in range(80)
    ]
    texts += [random_text("copy", 30)] * 100
    texts += [
        " ".join(random_words("drift", 200)[start:][:100])
        for start in range(0, 100, 10)
    ]
    # Sharing 75 of 100 shingles is exactly at the Jaccard threshold, and 74 is just below it.
    texts += [
        random_text("at", 104),
        random_text("at", 79),
        random_text("below", 104),
        random_text("below", 78),
    ]
    texts_by_id = dict(zip(rng.sample(range(10_000), len(texts)), texts))
    assert as_tuples(
        group_near_duplicates(documents(spark, texts_by_id.items()))
    ) == reference_groups(texts_by_id)


def test_shared_boilerplate_skips_tiled_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 1)
    monkeypatch.delattr(near_duplicates, "_block_tiles")
    texts = {
        n: random_text("notice", 60) + " " + random_text(n, 15) for n in range(200)
    }
    assert as_tuples(
        group_near_duplicates(documents(spark, texts.items()))
    ) == reference_groups(texts)


def test_handles_edge_case_rows(spark):
    actual = as_tuples(group_near_duplicates(documents(spark, EDGE_CASE_ROWS)))
    assert actual == reference_groups(EDGE_CASE_DOCUMENTS)
    assert actual[5] == (5, 1, 4, False) and actual[2] == (2, 0, 2, True)


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
