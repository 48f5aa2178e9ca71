"""Weighted PageRank over items, where the edge weight is the number of baskets that contain both items.

Small baskets are expanded into weighted edges. A large basket is modeled as a single intermediate node (a pool):
each member receives the sum of the other members' shares. This gives the same scores with only one row per member.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import Baskets, symmetrize_pairs, count_pairs
from tallyhouse.operators.keys import aggregate_for_skew_join
from tallyhouse.scratch import make_iteration_materializer, materialize

# Planning time grows with the number of iterations in one query.
ITERATIONS_PER_QUERY = 5


def compute_pagerank(baskets: Baskets, damping: float, iterations: int) -> DataFrame:
    """Return ``neighbours``, ``total_weight`` and ``score`` for every ``item`` that shares a basket with another."""
    edges = materialize(
        symmetrize_pairs(count_pairs(baskets.listed_pairs())).withColumnRenamed(
            "shared", "weight"
        )
    )
    # Each link sends an item's share to a ``target``, which is either another item or a pool.
    weights = edges.drop("other")
    links = edges.selectExpr("item", "false AS is_pool", "other AS target", "weight")
    pool_members = None if baskets.large is None else baskets.large.filter("size > 1")
    if pool_members is not None:
        weights = weights.union(pool_members.selectExpr("item", "size - 1"))
        # Each member receives the pool total, so a self-loop of weight -1 cancels its own contribution.
        links = links.union(
            pool_members.selectExpr(
                "item", "stack(2, true, basket, 1, false, item, -1)"
            )
        )
    items = materialize(
        weights.groupBy("item").agg(F.sum("weight").alias("total_weight"))
    )
    num_items = max(items.count(), 1)
    # Partition the links once so iterations only shuffle shares. Lost blocks are recomputed from the materialized edges.
    links = links.repartition("item").persist(StorageLevel.MEMORY_AND_DISK)

    # An item's share is its score per unit of edge weight.
    shares = items.select(
        "item", (1 / num_items / F.col("total_weight")).alias("share")
    )
    next_share = (
        ((1 - damping) / num_items + damping * F.sum("received"))
        / F.sum("total_weight")
    ).alias("share")
    materialize_iteration = make_iteration_materializer(edges.sparkSession)
    for iteration in range(1, iterations + 1):
        contribs = links.join(shares.hint("shuffle_hash"), "item").selectExpr(
            "is_pool", "target", "weight * share AS received"
        )
        received = (
            contribs.selectExpr("target AS item", "received")
            if pool_members is None
            else _distribute_scores(contribs, pool_members)
        )
        shares = (
            received.unionByName(items, allowMissingColumns=True)
            .groupBy("item")
            .agg(next_share)
        )
        if iteration % ITERATIONS_PER_QUERY == 0 or iteration == iterations:
            shares = materialize_iteration(shares)
    links.unpersist()
    ranked = baskets.partners(edges).join(items, "item").join(shares, "item")
    return ranked.selectExpr(
        "item",
        "partners AS neighbours",
        "total_weight",
        "share * total_weight AS score",
    )


def _distribute_scores(contribs: DataFrame, pool_members: DataFrame) -> DataFrame:
    totals = aggregate_for_skew_join(
        contribs, ["is_pool", "target"], F.sum("received").alias("received")
    )
    recipients = pool_members.selectExpr("true AS is_pool", "basket AS target", "item")
    return totals.join(recipients, ["is_pool", "target"], "left").selectExpr(
        "ifnull(item, target) AS item", "received"
    )
