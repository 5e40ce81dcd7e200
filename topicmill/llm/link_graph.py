"""Personalised PageRank over hosts, in pure Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    create_map,
    element_at,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from topicmill.errors import InvalidSettings
from topicmill.llm.frames import MaterializedTable, skew_join

# Salt the join key of hosts with more outgoing links than this to limit skew.
LINKS_PER_SLICE = 50_000

_NODE_KEY = ["walk", "host"]


def personalised_pagerank(
    links: DataFrame,
    seeds: DataFrame,
    walks: Sequence[str],
    damping: float,
    tolerance: float,
    scale: float = 1.0,
) -> DataFrame:
    """Compute PageRank for several random walks at once and return ``walk, host, rank``.

    ``links`` has distinct rows of ``walk, host, target``, and ``seeds`` has ``walk, host, weight``.
    A walk follows a link with probability ``damping``. Otherwise, or at a dangling node, it
    teleports to a seed chosen in proportion to its weight. Its ranks sum to 1, or 0 without seeds.

    Iteration stops when both the L1 change in ranks and the largest single change times ``scale``
    are below ``tolerance``. ``scale`` is the caller's rank-to-score factor. The L1 change is at
    most ``damping`` times that of the previous iteration, so no iteration limit is needed.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise InvalidSettings("damping must be in [0, 1), and tolerance positive")
    sources = links.select(
        *_NODE_KEY, lit(0.0).alias("weight"), lit(1).alias("n_links")
    )
    by_node = sources.union(seeds.select(*_NODE_KEY, "weight", lit(0))).groupBy(
        *_NODE_KEY
    )
    nodes = by_node.agg(
        F.sum("weight").alias("weight"), F.sum("n_links").alias("group_size")
    )
    hosts = MaterializedTable(nodes, "hosts", **_sums_by_walk(col("weight"), walks))
    salt = pmod(xxhash64("target"), _n_slices()).alias("slice")
    salted = MaterializedTable(
        skew_join(links, hosts, _NODE_KEY).select(*_NODE_KEY, salt, "target"), "links"
    )

    def materialize_ranks(df: DataFrame) -> MaterializedTable:
        non_dangling_mass = _sums_by_walk(
            when(col("group_size") > 0, col("rank")), walks
        )
        residual = greatest(F.sum("change"), F.max("change") * scale)
        return MaterializedTable(df, "ranks", change=residual, **non_dangling_mass)

    seed_prob = coalesce(try_divide("weight", _lookup_walk_sum(hosts, walks)), lit(0.0))
    ranks = materialize_ranks(
        hosts.rows.withColumns(
            {"seed": seed_prob, "rank": seed_prob, "change": seed_prob}
        )
    )
    while (ranks.figures["change"] or 0) >= tolerance:
        teleport_mass = 1 - damping * _lookup_walk_sum(ranks, walks)
        new_rank = damping * col("inflow") + teleport_mass * col("seed")
        updates = {"change": F.abs(new_rank - col("rank")), "rank": new_rank}
        previous = ranks
        ranks = materialize_ranks(_with_inflow(ranks, salted.rows).withColumns(updates))
        previous.discard()
    salted.discard()
    return ranks.rows.select(*_NODE_KEY, "rank")


def _n_slices() -> Column:
    return ceil(col("group_size") / LINKS_PER_SLICE)


def _sums_by_walk(value: Column, walks: Sequence[str]) -> dict[str, Column]:
    return {walk: F.sum(when(col("walk") == walk, value)) for walk in walks}


def _lookup_walk_sum(table: MaterializedTable, walks: Sequence[str]) -> Column:
    sums = [(lit(walk), lit(table.figures[walk] or 0.0)) for walk in walks]
    return element_at(create_map(*chain(*sums)), col("walk"))


def _with_inflow(ranks: MaterializedTable, links: DataFrame) -> DataFrame:
    """Split each host's rank evenly over its outgoing links and sum it per target as ``inflow``."""
    contribs = ranks.rows.where((col("group_size") > 0) & (col("rank") > 0)).select(
        *_NODE_KEY,
        (col("rank") / col("group_size")).alias("inflow"),
        explode(sequence(lit(0), _n_slices() - 1)).alias("slice"),
    )
    joined = links.join(
        broadcast(contribs) if ranks.is_small else contribs, [*_NODE_KEY, "slice"]
    )
    inflows = joined.select("walk", col("target").alias("host"), "inflow")
    by_node = (
        ranks.rows.drop("inflow")
        .unionByName(inflows, allowMissingColumns=True)
        .groupBy(*_NODE_KEY)
    )
    sum_columns = ("group_size", "seed", "rank", "inflow")
    return by_node.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in sum_columns)
    )
