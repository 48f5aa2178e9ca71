"""Approximate metrics based on sketches. One fixed-size sketch per group is shuffled instead of the raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.functions.dates import utc_day, utc_month
from tallyhouse.functions.shop import is_paid
from tallyhouse.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    sketch_merge_group,
    merged,
)
from tallyhouse.layers.sales import Sales
from tallyhouse.operators.calendar import aggregate_lagged_days

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

TRAILING_DAYS = (7, 30)

# Maximum number of items that Spark's frequent-items sketch can track.
MAX_TRACKED_ITEMS = 1_000_000


def category_buyers(sales: Sales) -> DataFrame:
    """Estimate distinct buyers by month and category. Totals, marked by null, merge sketches to avoid double counting."""
    category_sketches = (
        sales.items.join(
            sales.paid_orders("customer_id", utc_month("order_date").alias("month")),
            "order_id",
        )
        .join(sales.stored_catalog("category"), "variant_id")
        .groupBy("month", "category")
        .agg(
            F.count("*").alias("lines"), distinct_sketch("customer_id").alias("buyers")
        )
    )
    return category_sketches.cube("month", "category").agg(
        F.sum("lines").alias("line_count"),
        distinct_estimate(merged("buyers")).alias("buyers_estimate"),
    )


def rolling_buyers(orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers over trailing windows by merging daily sketches, so orders are scanned only once."""
    orders_by_day = orders.filter(is_paid()).groupBy(
        utc_day("order_date").alias("sale_date")
    )
    daily_sketches = orders_by_day.agg(
        F.count("*").alias("orders"), distinct_sketch("customer_id").alias("buyers")
    )
    paid_orders = zero_if_null(
        F.expr("sum(orders) FILTER (WHERE days_back = 0)")
    ).alias("paid_orders")
    buyer_estimates = [
        distinct_estimate(
            merged(F.when(F.col("days_back") < days, F.col("buyers")))
        ).alias(f"buyers_{days}d")
        for days in TRAILING_DAYS
    ]
    return aggregate_lagged_days(
        daily_sketches,
        "sale_date",
        range(max(TRAILING_DAYS)),
        paid_orders,
        *buyer_estimates,
    ).drop("day_number")


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the monthly median and upper quantiles of paid order totals. Each estimate is an observed value."""
    quantiles = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.filter(is_paid() & F.col("total_amount").isNotNull())
        .groupBy(utc_month("order_date").alias("month"))
        .agg(
            F.count("*").alias("priced_orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("total_amount").alias("max_value"),
        )
    )


def frequent_variants(items: DataFrame, min_share: float) -> DataFrame:
    """Return every variant on at least ``min_share`` of all order lines, and none below half that share.

    A sketch tracking n items has a count error below 4/n of all rows, for any distribution. It is sized to bound
    the error at a quarter of ``min_share``, so a threshold at three quarters separates the two groups.
    """
    sketch_size = round(16 / min_share) if 0 < min_share <= 1 else 0
    if not 0 < sketch_size <= MAX_TRACKED_ITEMS:
        raise ValueError(
            f"min_share must lie between {16 / MAX_TRACKED_ITEMS} and 1, not {min_share}"
        )
    partial_sketches = items.groupBy(sketch_merge_group()).agg(
        F.count("*").alias("lines"),
        F.expr(f"approx_top_k_accumulate(variant_id, {sketch_size}) AS sketch"),
    )
    # Group by a constant so that empty input produces no rows instead of an untyped sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("lines").alias("total_lines"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
    )
    estimated_counts = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {sketch_size})) AS (variant_id, lines_estimate)",
        "total_lines",
    )
    return estimated_counts.filter(
        F.col("lines_estimate") >= F.col("total_lines") * (0.75 * min_share)
    )
