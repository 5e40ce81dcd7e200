"""Test encoding, prefix counts and the token store against the tokenizers library."""

import json
import tracemalloc
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    collect_by_id,
    read_column_by_id,
    documents,
    reference_token_ids,
    random_text,
)
from topicmill.errors import InvalidInput, InvalidSettings
from topicmill.llm import prefix_counts, queries, tokenizer
from topicmill.llm.prefix_counts import PrefixCounter, with_prefix_counts
from topicmill.llm.token_store import TokenStore, write_token_store
from topicmill.sources import filesystem

FRAGMENTS = [
    *"a s t ll re THE ing é İ ß Σ 中 한 ᄀ ᅡ ᆨ क़ 1 23 ½ ' ! , = <| |> \U0001f642".split(),
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        "\x00",
        "\u200b",
    ],
    *["\u0301", "\u0323", "\u0338", "<|endoftext|>", "<|startoftext|>", "aaaaaaaaaaaa"],
]
TEXTS = st.one_of(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), st.text()
)


@pytest.fixture(scope="module")
def counter(definition):
    return PrefixCounter(definition)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(counter, texts):
    ids, offsets = counter.tokenizer.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [counter.tokenizer.encode_whole(text) for text in texts]


@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_counts_match_encoding_each_prefix(counter, texts):
    encode = counter.tokenizer.encode_whole
    expected = [[len(encode(prefix)) for prefix in accumulate(text)] for text in texts]
    assert counter(pa.array(texts)).to_pylist() == expected


def test_full_cache_does_not_affect_encoding(counter, monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_MEMO_BYTES", 0)
    for text in (random_text(1, 50), random_text(1, 80)):
        ids, _ = counter.tokenizer.encode(pa.array([text]))
        assert ids.tolist() == counter.tokenizer.encode_whole(text)


def test_lookup_memory_does_not_scale_with_cache_size():
    cache = tokenizer.PieceCache()
    n_pieces = 200_000
    misses = []
    pieces = pa.array([b"%d" % n for n in range(n_pieces)], pa.large_binary())
    cache.look_up(pieces, lambda piece: [int(piece)])
    lookup_keys = pa.array([b"199999", b"-1", b"7", b"54321"], pa.large_binary())
    tracemalloc.start()
    actual = cache.look_up(
        lookup_keys, lambda piece: misses.append(piece) or [int(piece)]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.frombuffer(b"".join(actual.to_pylist()), np.int32).tolist() == [
        199999,
        -1,
        7,
        54321,
    ]
    assert misses == ["-1"] and peak_bytes < n_pieces


def test_rejects_tokenizer_incompatible_with_piecewise_encoding(byte_bpe, tmp_path):
    config = json.loads(byte_bpe)
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(InvalidSettings):
        tokenizer.read_tokenizer_definition("spaced.json", str(tmp_path))


def test_stored_prefix_counts_are_queryable_without_tokenizer(
    spark, definition, tmp_path
):
    text = "Internationalization isn't\n\n  straightforward, 2024!"
    expected = [0, *map(len, reference_token_ids(definition, list(accumulate(text))))]
    assert expected != sorted(expected)
    with_prefix_counts(documents(spark, [(1, text)]), definition).write.parquet(
        f"{tmp_path}/t"
    )
    counts, n = col("prefix_counts"), col("n")
    df = spark.read.parquet(f"{tmp_path}/t").withColumn(
        "n", explode(lit(list(range(70))))
    )
    result_df = df.select(
        n,
        prefix_counts.tokens_in_prefix(counts, n),
        prefix_counts.truncate("text", counts, n),
    )
    for limit, n_tokens, truncated in result_df.collect():
        assert n_tokens == expected[min(limit, len(text))]
        assert (
            truncated
            == text[: max(end for end, count in enumerate(expected) if count <= limit)]
        )


def test_prefix_counts_handle_edge_case_rows(spark, definition):
    counts_df = with_prefix_counts(documents(spark, EDGE_CASE_ROWS), definition)
    actual = counts_df.select(
        "doc_id", prefix_counts.total_tokens(col("prefix_counts")), "score"
    )
    encodings = reference_token_ids(definition, [text for _, text in EDGE_CASE_ROWS])
    expected = [
        (doc_id, len(ids), "extra")
        for (doc_id, _), ids in zip(EDGE_CASE_ROWS, encodings)
    ]
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)
    assert with_prefix_counts(documents(spark, []), definition).collect() == []


def test_document_token_counts_match_reference(spark, small_dir, word_bpe):
    texts = read_column_by_id(small_dir)
    actual = collect_by_id(queries.token_counts(spark, small_dir))
    assert len(actual) == len(texts)
    for (doc_id, text), ids in zip(
        texts.items(), reference_token_ids(word_bpe, texts.values())
    ):
        assert actual[doc_id][1:4] == (len(text.encode()), len(ids), len(ids) > 2048)
    truncated = [
        texts[n][: row.n_chars_fitting] for n, row in actual.items() if row.over_limit
    ]
    assert truncated and all(
        2040 < len(ids) <= 2048 for ids in reference_token_ids(word_bpe, truncated)
    )


def test_stored_token_ids_match_reference(
    spark, small_dir, word_bpe, tmp_path, no_coalescing
):
    texts = dict(sorted(read_column_by_id(small_dir).items()))
    actual = collect_by_id(queries.stored_token_ids(spark, small_dir, str(tmp_path)))
    start = 0
    for doc_id, ids in zip(texts, reference_token_ids(word_bpe, texts.values())):
        checksum = zlib.crc32(np.array([*ids, 1], "<u4"))
        assert tuple(actual.pop(doc_id)) == (doc_id, start, len(ids) + 1, checksum)
        start += len(ids) + 1
    assert not actual

    index_rows = (
        TokenStore(spark, str(tmp_path)).index.orderBy("file", "offset").collect()
    )
    assert [row.doc_id for row in index_rows] == list(texts)
    assert len({row.file for row in index_rows}) > 1
    zstd_dict = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.bin").read_bytes()
    )
    short_docs = [row for row in index_rows if row.n_tokens < 200]
    frames = [
        (tmp_path / "frames" / r.file).read_bytes()[r.offset :][: r.size]
        for r in short_docs
    ]
    decompressed = [
        zstandard.ZstdDecompressor(zstd_dict).decompress(frame) for frame in frames
    ]
    assert [len(ids) for ids in decompressed] == [
        2 * row.n_tokens for row in short_docs
    ]
    assert sum(map(len, frames)) < 0.92 * sum(
        len(zstandard.compress(ids)) for ids in decompressed
    )


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_store_round_trips_edge_case_rows(spark, byte_bpe, tmp_path, end_id):
    store = write_token_store(
        documents(spark, EDGE_CASE_ROWS), f"{tmp_path}/a b", byte_bpe, end_id
    )
    actual = {
        n: np.frombuffer(row.ids, "<u4").tolist()
        for n, row in collect_by_id(store.read()).items()
    }
    encodings = reference_token_ids(byte_bpe, EDGE_CASE_DOCUMENTS.values())
    assert actual == {
        doc_id: [*ids, end_id] for doc_id, ids in zip(EDGE_CASE_DOCUMENTS, encodings)
    }
    assert store.facts["n_tokens"] == sum(map(len, actual.values()))
    assert list(collect_by_id(store.read(col("doc_id") == 5))) == [5]


def test_empty_store_rejects_overwrite_and_corrupt_dictionary(
    spark, byte_bpe, tmp_path
):
    empty_df = documents(spark, [])
    assert (
        write_token_store(empty_df, str(tmp_path), byte_bpe, 1).read().collect() == []
    )
    with pytest.raises(InvalidInput, match="not empty"):
        write_token_store(empty_df, str(tmp_path), byte_bpe, 1)
    # Simulate a corrupt compression dictionary.
    filesystem.write_bytes(spark, f"{tmp_path}/dictionary.bin", b"something else")
    with pytest.raises(InvalidInput, match="dictionary"):
        TokenStore(spark, str(tmp_path))
