"""Tests that broadcast, Bloom filter and shuffle joins of documents return the same rows."""

from collections import Counter

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, table
from topicmill.llm import sieve
from topicmill.llm.frames import MaterializedTable, join_wide_rows, exclude_documents


@pytest.fixture(params=["broadcast", "filter", "shuffle"])
def any_size(request, monkeypatch):
    if request.param != "broadcast":
        request.getfixturevalue("as_if_large")
    if request.param == "shuffle":
        monkeypatch.setattr(sieve, "CAPACITY", -1)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr(
        "CAST(id AS INT) AS key", "id AS block", "0 AS bitmap"
    )
    keys_df = spark.range(0, 200_000, 10).toDF("key")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, keys_df, ["key"], 20_000
    )
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert candidates_df.where("key % 10 = 0").count() == 20_000
    assert (
        candidates_df.count()
        == 200_000 - unmatched_df.count()
        < 20_000 + 0.04 * 180_000
    )


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 1)
    keys_df = spark.range(-20_000, 20_000)
    assert sieve.split_by_bloom_filter(keys_df, keys_df, ["id"], 40_000)[1].isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_every_join_strategy_matches_plain_join(spark, any_size, how):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    facts = [(4, "a"), (4, "b"), (-7, None), (2**62, "c"), (None, "d"), (77, "e")]
    facts_table = MaterializedTable(
        table(spark, facts, "doc_id BIGINT, fact STRING"), "facts"
    )
    actual_df = join_wide_rows(docs_df, facts_table, ["doc_id"], how)
    expected_df = docs_df.join(facts_table.rows, "doc_id", how)
    assert actual_df.columns == expected_df.columns and Counter(
        actual_df.collect()
    ) == Counter(expected_df.collect())


@pytest.mark.parametrize("unwanted", [[], [4, 9]])
def test_exclude_documents_preserves_column_order(spark, any_size, unwanted):
    docs_df = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "text", "score AS row", "doc_id", "1 AS `a.b`"
    )
    filtered_df = exclude_documents(
        docs_df, table(spark, [(doc_id,) for doc_id in unwanted], "doc_id BIGINT")
    )
    expected = [row for row in docs_df.collect() if row.doc_id not in unwanted]
    assert filtered_df.dtypes == docs_df.dtypes and Counter(
        filtered_df.collect()
    ) == Counter(expected)
