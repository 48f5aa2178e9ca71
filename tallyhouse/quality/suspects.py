"""Anomaly detection for rows that pass every check but are likely wrong: duplicate orders and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import multiply_price, safe_divide
from tallyhouse.operators.keys import aggregate_for_skew_join
from tallyhouse.operators.ordering import GroupWindows, apply_per_group
from tallyhouse.scratch import materialize


def duplicate_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders with the same customer and timestamp as an order with a lower id, the ``original_id``.

    ``same_total`` and ``same_lines`` distinguish a double submission from a separate order by a high-volume account.
    """
    keys = ["customer_id", "order_date"]
    groups = aggregate_for_skew_join(
        orders,
        keys,
        F.min("order_id").alias("original_id"),
        F.count("*").alias("orders"),
    )
    # Materialize so that Spark knows these are small before it decides whether to shuffle a large table for the join.
    candidates = materialize(
        orders.join(materialize(groups.filter("orders > 1")), keys)
    )
    # Summing hashes fingerprints an order's line items, regardless of row order and for any number of items.
    fingerprint = F.sum(
        F.xxhash64("variant_id", "quantity", "unit_price").cast("decimal(20,0)")
    ).alias("content")
    order_fingerprints = (
        items.join(candidates, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(fingerprint)
    )
    fingerprinted = materialize(candidates.join(order_fingerprints, "order_id", "left"))
    originals = fingerprinted.filter("order_id = original_id").selectExpr(
        "original_id", "total_amount AS original_total", "content AS original_content"
    )
    return (
        fingerprinted.filter("order_id > original_id")
        .join(originals, "original_id")
        .selectExpr(
            "order_id",
            "original_id",
            *keys,
            "status",
            "total_amount",
            "total_amount <=> original_total AS same_total",
            "content <=> original_content AS same_lines",
        )
    )


def find_price_outliers(items: DataFrame, factor: int) -> DataFrame:
    """Return line items priced at least ``factor`` times above or below their variant's median price.

    ``usual_price`` is the exact lower median of the variant's positive prices, so it is robust to outliers. Every
    line item is compared with it, so a price of 0 or less is always reported, even if its variant has no median.
    ``excess`` is the line item's revenue minus its revenue at the median price.
    """
    price_points = materialize(
        items.groupBy("variant_id", "unit_price").agg(F.count("*").alias("lines"))
    )

    def is_outlier(price: str) -> str:
        return f"{price} >= usual_price * {factor} OR {price} * {factor} <= ifnull(usual_price, 0)"

    price_stats = apply_per_group(price_points, ["variant_id"], _compute_price_stats)
    # Join only variants with outliers back to the line items. Materialize them so that Spark knows the set is small.
    outlier_variants = materialize(
        price_stats.filter(f"{is_outlier('lowest')} OR {is_outlier('highest')}")
    )
    return (
        items.join(outlier_variants, "variant_id")
        .filter(is_outlier("unit_price"))
        .select(
            "order_item_id",
            "order_id",
            "variant_id",
            "unit_price",
            "usual_price",
            safe_divide("unit_price", "usual_price").alias("price_ratio"),
            multiply_price(
                "quantity", F.col("unit_price") - F.col("usual_price")
            ).alias("excess"),
        )
    )


def _compute_price_stats(price_points: DataFrame, windows: GroupWindows) -> DataFrame:
    return (
        windows.with_middle(
            price_points, ["unit_price"], F.expr("if(unit_price > 0, lines, 0)")
        )
        .groupBy("variant_id")
        .agg(
            F.expr(
                "min(unit_price) FILTER (WHERE is_middle AND unit_price > 0) AS usual_price"
            ),
            F.min("unit_price").alias("lowest"),
            F.max("unit_price").alias("highest"),
        )
    )
