"""Tests for large-scale operator code paths, forced by low thresholds and checked by brute force."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.support import physical_plan, collect_sorted
from topicmill.errors import TooManyRows
from topicmill.operators import bounded, cooccurrence, neighbours
from topicmill.operators.ranking import (
    assign_ids_and_coverage,
    assign_offsets,
    top_per_group,
)
from topicmill.plans import inputs
from topicmill.sources.scratch import materialize


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame of 30,000 rows, about a third of which have key 0."""
    return spark.range(30_000).select(
        "id", expr("if(id % 3 = 0, 0, id % 50)").alias("key")
    )


def test_lookup_join_is_salted_when_too_large_to_broadcast(
    spark, lopsided, monkeypatch, no_coalescing
):
    lookup_df = spark.range(50).select(
        col("id").alias("key"), (col("id") * 2).alias("twice")
    )
    assert "Broadcast" in physical_plan(
        bounded.lookup_join(lopsided, lookup_df, ["key"], "id")
    )
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    joined_df = bounded.lookup_join(lopsided, lookup_df, ["key"], "id")
    assert "Broadcast" not in physical_plan(joined_df)
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows if row.twice == 2 * row.key) == list(
        range(30_000)
    )
    assert max(Counter(row.task for row in rows).values()) < 8000


def test_collect_bounded_raises_above_row_limit(lopsided):
    with pytest.raises(TooManyRows):
        bounded.collect_bounded(lopsided, 100, "rows")


@pytest.mark.parametrize("n", [3, 2000])
def test_top_per_group_with_hot_key(lopsided, n):
    top_df = (
        top_per_group(lopsided, ["key"], [desc("id")], n)
        .where("key = 0")
        .orderBy("rank")
    )
    expected = [
        row_id
        for row_id in range(29_999, -1, -1)
        if row_id % 3 == 0 or row_id % 50 == 0
    ]
    assert [row.id for row in top_df.collect()] == expected[:n]


def test_ids_and_running_totals_span_partitions(lopsided, no_coalescing):
    numbered_df = assign_ids_and_coverage(
        lopsided, ["key", desc("id")], "place", weight="id"
    )
    rows = numbered_df.orderBy("key", desc("id")).collect()
    assert [row.place for row in rows] == list(range(30_000))
    weights = np.array([row.id for row in rows])
    assert np.allclose([row.coverage for row in rows], weights.cumsum() / weights.sum())
    assert "SinglePartition" not in physical_plan(numbered_df)


def test_offsets_span_partitions(lopsided, no_coalescing):
    rows = (
        assign_offsets(lopsided, ["key", "id"], "offset", "id")
        .orderBy("key", "id")
        .collect()
    )
    assert [row.offset + row.id for row in rows] == list(
        np.cumsum([row.id for row in rows])
    )


def test_pair_counts_on_large_partition_grid(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(cooccurrence, "CELLS_PER_TASK", 60)
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 100)
    corpus = inputs.build_abstract_corpus(spark, awkward_dir)
    pair_counts = Counter(
        p for row in corpus.vectors.collect() for p in combinations(row.term_ids, 2)
    )
    expected = {(*pair, count) for pair, count in pair_counts.items() if count >= 5}
    assert set(collect_sorted(cooccurrence.count_term_pairs(corpus, 5))) == expected


@pytest.mark.parametrize(
    "n_docs, rows_per_group", [(0, 9), (1, 9), (3, 9), (3000, 10**5), (900, 40)]
)
def test_nearest_mixtures(spark, monkeypatch, n_docs, rows_per_group):
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", min(2000, rows_per_group * 2))
    monkeypatch.setattr(neighbours, "ROWS_PER_GROUP", rows_per_group)
    shares = np.random.default_rng(1).dirichlet([0.3] * 6, n_docs)
    shares[::3] = shares[:1]
    rows = list(enumerate(shares.tolist()))
    mixtures_df = spark.createDataFrame(rows, "doc_id BIGINT, shares ARRAY<DOUBLE>")
    actual_df = neighbours.find_nearest_mixtures(
        materialize(mixtures_df, "mixtures"), 6, 5
    )

    similarities = np.around(np.sqrt(shares) @ np.sqrt(shares).T, 11)
    np.fill_diagonal(similarities, -1)
    nearest = np.argsort(-similarities, kind="stable")[:, : min(5, n_docs - 1)]
    expected = {
        (doc_id, i + 1, neighbour_id)
        for (doc_id, i), neighbour_id in np.ndenumerate(nearest)
    }
    assert set(collect_sorted(actual_df.drop("similarity"))) == expected
