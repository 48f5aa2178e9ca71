"""Market basket analysis. A basket is the set of distinct products in one paid order, regardless of quantity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.layers.sales import Sales
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.ids import join_packed
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.pagerank import compute_pagerank


def get_paid_baskets(sales: Sales) -> Baskets:
    def get_paid_product_lines(lines: DataFrame) -> DataFrame:
        # Join orders last so that each order's lines are already in one partition for the aggregation.
        return join_packed(sales.with_product(lines), sales.paid_orders(), "order_id")

    return Baskets.of(
        sales.items.select("order_id", "variant_id"),
        "order_id",
        "product_id",
        get_paid_product_lines,
    )


def bought_together(sales: Sales, min_baskets: int) -> DataFrame:
    """Return product pairs with their lift: the ratio of observed co-occurrence to that expected by chance."""
    baskets = get_paid_baskets(sales)
    support = baskets.support()
    total_baskets = baskets.count().scalar().cast("double")
    return (
        baskets.pairs(min_baskets)
        .toDF("product_a", "product_b", "baskets_both")
        .join(support.toDF("product_a", "baskets_a"), "product_a")
        .join(support.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "baskets_both", "baskets_a", "baskets_b")
        .withColumn(
            "lift",
            F.col("baskets_both")
            * total_baskets
            / F.expr("double(baskets_a) * baskets_b"),
        )
    )


def copurchase_rank(sales: Sales, damping: float, iterations: int) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return compute_pagerank(
        get_paid_baskets(sales), damping, iterations
    ).withColumnRenamed("item", "product_id")


def bundle_candidates(sales: Sales, min_baskets: int) -> DataFrame:
    """Return the frequent itemsets, of any size, that appear in at least ``min_baskets`` baskets."""
    return find_frequent_itemsets(get_paid_baskets(sales), min_baskets).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS product_ids",
        "size(items) AS set_size",
        "baskets",
    )
