"""Tests for streaming exact deduplication: SQL parity, restart recovery and hash collisions."""

import pytest
from pyspark.sql.functions import length

from tests.llm.support import EDGE_CASE_ROWS, documents, run_sql
from tests.support import assert_same_table, collect_sorted
from topicmill.llm import exact_duplicates, queries, queries_sql
from topicmill.llm.exact_duplicates import deduplicate_stream, deduplicate_table

COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def append_documents(spark, source_dir, rows):
    documents(spark, rows).write.parquet(source_dir, mode="append")


def test_exact_duplicate_groups_match_sql(spark, small_dir):
    expected = run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, small_dir)
    assert_same_table(queries.exact_duplicate_groups(spark, small_dir), expected)


def test_state_persists_across_crash_and_new_files(spark, tmp_path, monkeypatch):
    source_dir = f"{tmp_path}/new files"
    state_dir = f"{tmp_path}/state"
    append_documents(spark, source_dir, [(5, "a b"), (6, "c")])
    assert deduplicate_stream(spark, source_dir, state_dir).count() == 2
    append_documents(spark, source_dir, [(1, "a\n\nb"), (7, "c"), (8, "c "), (9, "C")])

    def append_then_fail(*args, original_append=exact_duplicates.append_batch):
        original_append(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(exact_duplicates, "append_batch", append_then_fail)
        deduplicate_stream(spark, source_dir, state_dir)
    assert collect_sorted(
        deduplicate_stream(spark, source_dir, state_dir).select(*COLUMNS, "first_id")
    ) == [
        (1, 1, 2, True, 5),
        (5, 1, 2, False, 5),
        (6, 6, 2, True, 6),
        (7, 6, 2, False, 6),
        (8, 8, 1, True, 8),
        (9, 9, 1, True, 9),
    ]
    assert list(tmp_path.glob("state/stream_checkpoint/state/0/*/2.changelog"))


def test_handles_hash_collisions_and_hot_key(spark, tmp_path, as_if_large):
    def hash_by_length(text):
        return length(text).cast("string").cast("binary")

    source_dir = f"{tmp_path}/source"
    state_dir = f"{tmp_path}/state"
    append_documents(spark, source_dir, [(1, "cat"), (2, "dog")])
    deduplicate_stream(spark, source_dir, state_dir, hash_by_length)
    append_documents(
        spark,
        source_dir,
        [(3, "dog"), (4, "owl"), *((n, "cat") for n in range(5, 304))],
    )
    result_df = deduplicate_stream(spark, source_dir, state_dir, hash_by_length).select(
        COLUMNS
    )
    expected = [(1, 1, 300, True), (2, 2, 2, True), (3, 2, 2, False), (4, 4, 1, True)]
    assert sorted(collect_sorted(result_df)) == expected + [
        (n, 1, 300, False) for n in range(5, 304)
    ]


def test_hash_match_raises_when_original_document_is_missing(spark, tmp_path):
    source_dir = f"{tmp_path}/source"
    state_dir = f"{tmp_path}/state"
    append_documents(spark, source_dir, [(1, "cat")])
    deduplicate_stream(spark, source_dir, state_dir)
    documents(spark, [(2, "cat")]).write.parquet(source_dir, mode="overwrite")
    with pytest.raises(Exception, match="has lost documents"):
        deduplicate_stream(spark, source_dir, state_dir)


def test_handles_edge_case_rows(spark):
    assert sorted(
        collect_sorted(
            deduplicate_table(documents(spark, EDGE_CASE_ROWS)).select(COLUMNS)
        )
    ) == [
        (-7, -7, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 3, False),
        (4, 4, 3, True),
        (5, 4, 3, False),
        (6, 6, 1, True),
        (6, 6, 1, True),
        (9, 9, 1, True),
        (2**62, 2**62, 1, True),
    ]


def test_handles_empty_input(spark):
    assert deduplicate_table(documents(spark, [])).collect() == []
