"""Product recommendations based on each customer's affinity to product clusters.

Clusters are learned by label propagation on the bipartite customer-product purchase graph, which increases its
modularity (Barber, "Modularity and community detection in bipartite networks", 2007). A product's score is the
customer's affinity to its cluster times its share of the cluster's sales. No product pairs are generated and no
customer is scored against the whole catalogue, so the cost is linear in the number of purchases.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.layers.sales import Sales, filter_known_customers
from tallyhouse.operators.keys import aggregate_for_skew_join
from tallyhouse.operators.ordering import SlicedWindows, top_n_per_group
from tallyhouse.scratch import make_iteration_materializer, materialize

NUM_ITERATIONS = 4
# Smoothing prior: pseudo-purchases added to every customer, distributed by global product popularity.
PRIOR_PURCHASES = 15


def recommend(
    sales: Sales, customers: DataFrame, cutoff: date, top_k: int
) -> DataFrame:
    """Rank the ``top_k`` products per customer, among those bought before ``cutoff`` only by other customers."""
    history = replace(
        sales, orders=filter_known_customers(sales.orders, customers)
    ).before(cutoff)
    paid_items = history.with_product(history.items).join(
        history.paid_orders("customer_id"), "order_id"
    )
    purchases = materialize(paid_items.select("customer_id", "product_id").distinct())
    num_purchases = max(purchases.count(), 1)
    products = cluster_products(purchases, num_purchases)
    affinities = materialize(
        _count_label_edges(purchases, products, "product_id", "customer_id")
    )

    # Scores follow popularity within a cluster, and across all clusters the customer has not bought from. So it is
    # enough to read a prefix of each ranked list: ``top_k`` plus the number of its products already purchased.
    list_entries = products.selectExpr(
        "*", "stack(2, false, label, true, 0L) AS (is_shop, list)"
    )
    ranked = SlicedWindows(["is_shop", "list"]).with_running_totals(
        list_entries, [F.desc("degree"), "product_id"], {"place": F.lit(1)}
    )
    ranked = materialize(ranked.select("is_shop", "list", "place", *products.columns))
    list_affinities = affinities.selectExpr(
        "*",
        "stack(2, false, label, ties / volume, true, 0L, 0D) AS (is_shop, list, affinity)",
    )
    rank_limits = materialize(
        list_affinities.groupBy("customer_id", "is_shop", "list", "affinity").agg(
            (F.sum("ties") + top_k).alias("places")
        )
    )
    score = F.expr(f"degree * (affinity + {PRIOR_PURCHASES} / {num_purchases})")
    # If a list reaches its rank limit, the score there is a lower bound: ``top_k`` new products score at least as high.
    boundary_products = rank_limits.join(
        ranked.withColumnRenamed("place", "places"), ["is_shop", "list", "places"]
    )
    score_thresholds = aggregate_for_skew_join(
        boundary_products, ["customer_id"], F.max(score).alias("assured")
    )
    # Explode the ranks in two steps to keep arrays small for marketplace accounts.
    candidates = (
        rank_limits.join(score_thresholds.hint("merge"), "customer_id", "left")
        .selectExpr("*", "explode(sequence(1L, places, 1000L)) AS first")
        .selectExpr(
            "*", "explode(sequence(first, least(first + 999, places))) AS place"
        )
        .join(ranked, ["is_shop", "list", "place"])
        .withColumn("score", score)
        .filter("assured IS NULL OR score >= assured")
    )
    # Force sort-merge joins, or Spark would estimate sizes from the compressed files and broadcast millions of rows.
    cluster_candidates = candidates.filter("NOT is_shop").join(
        purchases.hint("merge"), ["customer_id", "product_id"], "left_anti"
    )
    global_candidates = candidates.filter("is_shop").join(
        affinities.hint("merge"), ["customer_id", "label"], "left_anti"
    )
    recommendations = top_n_per_group(
        cluster_candidates.unionByName(global_candidates),
        ["customer_id"],
        [F.desc("score"), "product_id"],
        top_k,
    )
    return recommendations.select("customer_id", "position", "product_id")


def cluster_products(purchases: DataFrame, num_purchases: int) -> DataFrame:
    """Return each ``product_id`` with its number of buyers as ``degree`` and its cluster ``label``."""
    products = aggregate_for_skew_join(
        purchases, ["product_id"], F.count("*").alias("degree")
    ).withColumn("label", F.col("product_id"))
    checkpoint = make_iteration_materializer(purchases.sparkSession)
    products = checkpoint(products)
    for _ in range(NUM_ITERATIONS):
        customers = checkpoint(
            _assign_labels(
                _count_label_edges(purchases, products, "product_id", "customer_id"),
                "customer_id",
                num_purchases,
            )
        )
        products = checkpoint(
            _assign_labels(
                _count_label_edges(purchases, customers, "customer_id", "product_id"),
                "product_id",
                num_purchases,
            )
        )
    return products


def _count_label_edges(
    purchases: DataFrame, node_labels: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Count edges per ``target_col`` node and ``label`` as ``ties``, with the label's total degree as ``volume``."""
    volumes = aggregate_for_skew_join(
        node_labels, ["label"], F.sum("degree").alias("volume")
    )
    return (
        purchases.join(node_labels, source_col)
        .groupBy(target_col, "label")
        .agg(F.count("*").alias("ties"))
        .join(volumes, "label")
    )


def _assign_labels(
    edge_counts: DataFrame, node_col: str, num_purchases: int
) -> DataFrame:
    """Assign each node the label with the highest modularity gain (observed minus expected edges)."""
    with_degree = edge_counts.join(
        aggregate_for_skew_join(edge_counts, [node_col], F.sum("ties").alias("degree")),
        node_col,
    )
    modularity_gain = F.col("ties") - F.col("volume") / num_purchases * F.col("degree")
    return with_degree.groupBy(node_col, "degree").agg(
        F.min(F.struct(-modularity_gain, "label"))["label"].alias("label")
    )
