"""Exact nearest-neighbour search over topic mixtures, without an all-pairs comparison.

The square roots of a mixture's shares form a point on the unit sphere, and the similarity of two
mixtures is the dot product of their points. A k-d tree built from a sample partitions the sphere
into cells. Each point first searches its own cell to bound the search radius, then searches only
the cells within that radius. The sample affects the partitioning, but not the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
)

from topicmill.operators import bounded
from topicmill.operators.arrow import to_list_array, to_matrix
from topicmill.operators.kd_tree import (
    NO_SIMILARITY,
    POINTS_PER_LEAF,
    RESOLUTION,
    KdTree,
    find_most_similar,
)
from topicmill.operators.ranking import top_per_group
from topicmill.sources.scratch import materialize

POINTS_PER_CELL = 1 << 15
# Target rows per salt bucket. A cell's candidates are salted by "part", its queries by "shift".
ROWS_PER_GROUP = 1 << 17
_SAMPLES_PER_CELL = 64
_MIN_SAMPLES_PER_CELL = 4

_CANDIDATES_SCHEMA = (
    "point_id BIGINT, related_ids ARRAY<BIGINT>, similarities ARRAY<DOUBLE>"
)
_LOCAL_CANDIDATES_SCHEMA = f"{_CANDIDATES_SCHEMA}, point ARRAY<DOUBLE>, floor DOUBLE, home INT, cells ARRAY<INT>"


def find_nearest_mixtures(mixtures: DataFrame, n_dims: int, n: int) -> DataFrame:
    """Return ``doc_id, rank, related_id, similarity`` for each document's ``n`` nearest neighbours.

    ``mixtures`` is a materialized table of ``doc_id, shares``. Ties go to the smaller id, so only
    the first ``n + 1`` documents with identical shares are included in the search.
    """
    representatives = top_per_group(
        mixtures.select("doc_id", "shares"), ["shares"], ["doc_id"], n + 1
    )
    representatives = materialize(
        representatives.withColumnRenamed("doc_id", "point_id"), "points"
    )
    points = representatives.select(
        "point_id", transform("shares", sqrt).alias("point")
    )

    tree = _build_cell_tree(points, n_dims)
    cell_points = materialize(_with_cells(points, tree, n_dims), "cells")
    local_matches = materialize(
        _search_local_partition(cell_points, tree, n_dims, n + 1), "home_matches"
    )
    remote_matches = _search_neighbouring_partitions(
        local_matches, cell_points, n_dims, n + 1
    )
    top_matches = _merge_top_matches(
        remote_matches.unionByName(local_matches.select(remote_matches.columns)), n + 1
    )

    mixture_matches = materialize(
        representatives.where(col("rank") == 1).join(top_matches, "point_id"), "answers"
    )
    neighbours = F.slice(
        F.filter("matches", lambda match: match.related_id != col("doc_id")), 1, n
    )
    rank = (col("position") + 1).alias("rank")
    # Only duplicates beyond a mixture's first n + 1 can cause skew, so only their join is salted.
    matched_docs = representatives.join(
        mixture_matches.select("shares", "matches"), "shares"
    )
    matched_docs = matched_docs.withColumnRenamed("point_id", "doc_id")
    overflow_docs = mixtures.join(
        representatives, col("doc_id") == col("point_id"), "left_anti"
    )
    overflow_matches = matched_docs.where(col("rank") == n + 1).select(
        "shares", "matches"
    )
    return (
        bounded.lookup_join(
            overflow_docs, overflow_matches, ["shares"], spread_by="doc_id"
        )
        .select("doc_id", "matches")
        .union(matched_docs.select("doc_id", "matches"))
        .select("doc_id", posexplode(neighbours).alias("position", "match"))
        .select("doc_id", rank, "match.related_id", "match.similarity")
    )


def _build_cell_tree(points: DataFrame, n_dims: int) -> KdTree:
    """Build a k-d tree from a bounded sample, sized for the row count and cluster parallelism."""
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_points = points.count()
    n_cells = max(
        math.ceil(n_points / POINTS_PER_CELL),
        min(parallelism, n_points // POINTS_PER_LEAF),
        1,
    )
    sample_size = min(n_cells * _SAMPLES_PER_CELL, bounded.MAX_LOCAL_CELLS // n_dims)
    sample = (
        points.sample(min(1.0, sample_size / max(n_points, 1)), seed=0)
        .limit(sample_size)
        .toArrow()
    )
    leaf_size = max(sample_size // n_cells, _MIN_SAMPLES_PER_CELL)
    return KdTree.grow(to_matrix(sample["point"], n_dims), leaf_size)


def _with_cells(points: DataFrame, tree: KdTree, n_dims: int) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.leaves_of(to_matrix(batch["point"], n_dims))
            yield batch.append_column("cell", pa.array(cells))

    return points.mapInArrow(
        assign_cells, "point_id BIGINT, point ARRAY<DOUBLE>, cell INT"
    )


def _search_local_partition(
    cell_points: DataFrame, tree: KdTree, n_dims: int, n: int
) -> DataFrame:
    """Find each point's top matches in its own cell partition, and the ``cells`` to search next."""

    def search(group: pa.Table) -> pa.Table:
        matches = _search_neighbours(
            group, np.full(len(group), NO_SIMILARITY), group, n_dims, n
        )
        thresholds = to_matrix(matches["similarities"], n)[:, -1]
        rows_by_cell = list(
            tree.reachable(to_matrix(group["point"], n_dims), thresholds)
        )
        routing_cols = {
            "floor": thresholds,
            "home": group["cell"],
            "cells": _invert_cell_index(rows_by_cell, len(group)),
        }
        return pa.table({**matches, "point": group["point"], **routing_cols})

    return (
        _with_cell_partitions(cell_points)
        .groupBy("cell", "part")
        .applyInArrow(search, _LOCAL_CANDIDATES_SCHEMA)
    )


def _search_neighbouring_partitions(
    local_matches: DataFrame, cell_points: DataFrame, n_dims: int, n: int
) -> DataFrame:
    """Find each point's top matches in every other partition of the cells in its search radius."""

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        active_queries = queries if len(candidates) else queries.slice(length=0)
        return pa.table(
            _search_neighbours(
                active_queries,
                active_queries["floor"].to_numpy(),
                candidates,
                n_dims,
                n,
            )
        )

    probes = local_matches.select(
        "point_id", "point", "floor", "home", explode("cells").alias("cell")
    )
    query_bucket_counts = _groups_per_cell(probes, "n_shifts")
    group_cols = ["cell", "part", "shift"]
    queries = (
        probes.join(query_bucket_counts, "cell")
        .join(_groups_per_cell(cell_points, "n_parts"), "cell")
        .withColumns(
            {"shift": _hash_bucket("n_shifts"), "part": _explode_buckets("n_parts")}
        )
        .where((col("cell") != col("home")) | (col("part") != _hash_bucket("n_parts")))
        .select(*group_cols, "point_id", "point", "floor")
    )
    candidates = (
        _with_cell_partitions(cell_points)
        .join(query_bucket_counts, "cell")
        .withColumn("shift", _explode_buckets("n_shifts"))
        .select(*group_cols, "point_id", "point")
    )
    return (
        queries.groupBy(group_cols)
        .cogroup(candidates.groupBy(group_cols))
        .applyInArrow(search, _CANDIDATES_SCHEMA)
    )


def _search_neighbours(
    queries: pa.Table, thresholds: np.ndarray, candidates: pa.Table, n_dims: int, n: int
) -> dict[str, pa.Array]:
    candidates = candidates.sort_by("point_id")
    query_points = to_matrix(queries["point"], n_dims)
    candidate_points = to_matrix(candidates["point"], n_dims)
    indices, similarities = find_most_similar(
        query_points, thresholds, candidate_points, n
    )
    return {
        "point_id": queries["point_id"],
        "related_ids": to_list_array(candidates["point_id"].to_numpy()[indices]),
        "similarities": to_list_array(similarities),
    }


def _invert_cell_index(
    rows_by_cell: list[tuple[int, np.ndarray]], n_rows: int
) -> pa.ListArray:
    """Invert a cell-to-rows mapping into a list of cells for each row."""
    rows = np.concatenate(
        [np.empty(0, np.intp), *(indices for _, indices in rows_by_cell)]
    )
    cells = np.repeat(
        [cell for cell, _ in rows_by_cell],
        [len(indices) for _, indices in rows_by_cell],
    )
    order = np.argsort(rows)
    offsets = np.searchsorted(rows[order], np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), cells[order].astype(np.int32)
    )


def _with_cell_partitions(cell_points: DataFrame) -> DataFrame:
    with_counts = cell_points.join(_groups_per_cell(cell_points, "n_parts"), "cell")
    return with_counts.withColumn("part", _hash_bucket("n_parts"))


def _groups_per_cell(df: DataFrame, output_col: str) -> DataFrame:
    """Count the salt buckets needed per cell. The tree's sample size bounds the broadcast."""
    n_buckets = ceil(count("*") / ROWS_PER_GROUP).cast("int")
    return broadcast(df.groupBy("cell").agg(n_buckets.alias(output_col)))


def _hash_bucket(bucket_count_col: str) -> Column:
    return pmod(F.hash("point_id"), col(bucket_count_col))


def _explode_buckets(bucket_count_col: str) -> Column:
    return explode(sequence(lit(0), col(bucket_count_col) - 1))


def _merge_top_matches(partial_matches: DataFrame, n: int) -> DataFrame:
    """Merge per-partition results into ``point_id, matches``, keeping the top ``n`` in order."""
    pairs = inline(arrays_zip("related_ids", "similarities")).alias(
        "related_id", "similarity"
    )
    rounded_similarity = least(
        rint(col("similarity") / RESOLUTION) * RESOLUTION, lit(1.0)
    )
    candidates = (
        partial_matches.select("point_id", pairs)
        .where(col("similarity") > NO_SIMILARITY)
        .withColumn("similarity", rounded_similarity)
    )
    top_matches = top_per_group(
        candidates, ["point_id"], [desc("similarity"), "related_id"], n
    )
    matches = sort_array(collect_list(struct("rank", "related_id", "similarity")))
    return top_matches.groupBy("point_id").agg(matches.alias("matches"))
