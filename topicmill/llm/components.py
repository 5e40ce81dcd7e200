"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least

from topicmill.llm.frames import MaterializedTable, group_size, skew_join


def _select_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.select(src.alias("node"), dst.alias("root"))
    return edges.where(col("node") != col("root"))


def _smallest_neighbours(edges: DataFrame) -> MaterializedTable:
    """Find each node's smallest neighbour and count the nodes that have not converged.

    At convergence every component is a star, so a node with a smaller neighbour has degree 1.
    """
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("lowest"), group_size()
    )
    n_unconverged = count_if((col("lowest") < col("node")) & (col("group_size") > 1))
    return MaterializedTable(min_neighbours, "neighbours", n_tangled=n_unconverged)


def connected_components(pairs: DataFrame) -> MaterializedTable:
    """Given edges ``a, b``, map each ``node`` to its ``root``, the smallest node in its component.

    Root nodes have no row. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    Minima are aggregated and joined back, so no task has to collect an entire neighbourhood.
    """
    edges = MaterializedTable(
        _select_edges(pairs, greatest("a", "b"), least("a", "b")).distinct(), "edges"
    )
    node = col("node")
    root = col("root")
    lowest = col("lowest")
    while True:
        reversed_edges = _select_edges(edges.rows, root, node)
        minima = _smallest_neighbours(edges.rows.union(reversed_edges))
        if not minima.figures["n_tangled"]:
            minima.discard()
            return edges
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        rewired = _select_edges(
            skew_join(reversed_edges, minima, ["node"]), root, least(node, lowest)
        )
        large_star = MaterializedTable(rewired, "large_star")
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        star_minima = _smallest_neighbours(large_star.rows)
        rewired = _select_edges(
            skew_join(large_star.rows, star_minima, ["node"]), root, lowest
        )
        small_star = MaterializedTable(
            rewired.union(_select_edges(star_minima.rows, node, lowest)).distinct(),
            "small_star",
        )
        for table in (edges, minima, large_star, star_minima):
            table.discard()
        edges = small_star
