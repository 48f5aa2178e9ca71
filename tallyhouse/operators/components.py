"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014).

Both steps only rewire edges, so the graph never grows, and a chain converges in a number of iterations
logarithmic in its length. Neighbours are reduced with a min aggregate and never collected into an array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keys import aggregate_for_skew_join
from tallyhouse.scratch import make_iteration_materializer


def build_edges_by_keys(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build edges between nodes that match on all ``keys``, ignoring rows with a null key.

    Each node points to the smallest node in its group, so a group of n nodes produces n - 1 edges.
    """
    nodes = df.select(F.col(node_col).alias("node"), *keys).dropna()
    groups = aggregate_for_skew_join(
        nodes, keys, F.min("node").alias("parent"), F.count("*").alias("_nodes")
    )
    return (
        nodes.join(groups.filter("_nodes > 1"), list(keys))
        .filter("node > parent")
        .select("node", "parent")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, as ``root``. Root nodes get no row of their own.

    Every input edge must point from a ``node`` to a smaller ``parent``.
    """
    checkpoint = make_iteration_materializer(edges.sparkSession)
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)).distinct())
    return edges.select("node", F.col("parent").alias("root"))


def update_components(roots: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Merge ``new_edges`` into a ``find_connected_components`` result, recomputing only the affected components."""
    endpoints = new_edges.join(roots, "node", "left").join(
        roots.toDF("parent", "parent_root"), "parent", "left"
    )
    src_root = F.coalesce("root", "node")
    dst_root = F.coalesce("parent_root", "parent")
    root_edges = endpoints.filter(src_root != dst_root).select(
        F.greatest(src_root, dst_root).alias("node"),
        F.least(src_root, dst_root).alias("parent"),
    )
    merged_roots = find_connected_components(root_edges)
    remapped = roots.join(merged_roots.toDF("root", "top"), "root", "left")
    return merged_roots.union(remapped.select("node", F.coalesce("top", "root")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(has_parent) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: rewire each edge to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: link each node and its other parents to its smallest parent."""
    return edges.join(_get_min_parents(edges), "node").selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], F.min("parent").alias("smallest"))
