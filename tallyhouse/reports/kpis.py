"""Key performance indicators (KPIs) for the shop, computed from paid orders only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    MONEY_TYPE,
    to_money,
    zero_if_null,
    multiply_price,
    safe_divide,
    sum_money,
)
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.shop import is_paid
from tallyhouse.layers.marts import with_margin
from tallyhouse.layers.sales import (
    Sales,
    filter_known_customers,
    aggregate_purchases_by_customer,
    roll_up,
    aggregate_units_and_revenue,
)
from tallyhouse.operators.ordering import top_n


def average_order_value(orders: DataFrame) -> DataFrame:
    """Compute the daily average order value. Orders with a null total are excluded from the average."""
    return (
        orders.filter(is_paid())
        .groupBy(utc_day("order_date").alias("sale_date"))
        .agg(
            F.count("*").alias("paid_orders"),
            F.count("total_amount").alias("priced_orders"),
            F.sum("total_amount").cast(MONEY_TYPE).alias("revenue"),
        )
        .withColumn("aov", safe_divide("revenue", "priced_orders"))
    )


def units_per_order(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the average units per order for each day, excluding orders without lines."""
    order_units = items.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    return (
        orders.filter(is_paid())
        .join(order_units, "order_id")
        .groupBy(utc_day("order_date").alias("sale_date"))
        .agg(F.count("*").alias("orders_with_items"), F.sum("units").alias("units"))
        .withColumn("units_per_order", safe_divide("units", "orders_with_items"))
    )


def top_skus(variant_sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top SKUs by revenue. Variants that share a SKU are aggregated together."""
    return top_n(
        roll_up(variant_sales, "variant_sku"),
        [F.desc("revenue"), F.asc("variant_sku")],
        count,
    )


def repeat_purchase_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of buyers with more than one paid order."""
    buyers = filter_known_customers(aggregate_purchases_by_customer(orders), customers)
    buyer_counts = buyers.selectExpr(
        "count_if(paid_orders > 1) AS repeat_customers", "count(*) AS buyers"
    )
    return buyer_counts.withColumn(
        "rate", safe_divide("repeat_customers", "buyers", if_zero=0)
    )


def profit_monthly(sales: Sales) -> DataFrame:
    """Compute monthly revenue, cost, profit and margin. Cost uses current manufacturing prices."""
    return with_margin(
        sales.by_month_and_variant()
        .groupBy("month")
        .agg(
            F.sum("items_sold").alias("items_sold"),
            sum_money("revenue").alias("revenue"),
            sum_money(multiply_price("items_sold", "manufacturing_price")).alias(
                "cost"
            ),
        )
    )


def with_lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add lifetime paid orders, revenue, and first and last order dates to every customer, including non-buyers."""
    enriched = customers.join(
        aggregate_purchases_by_customer(orders), "customer_id", "left"
    )
    return enriched.withColumns(
        {"paid_orders": zero_if_null("paid_orders"), "revenue": to_money("revenue")}
    )


def lifetime_values(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return with_lifetime_value(customers.select("customer_id"), orders)


def category_daily(sales: Sales) -> DataFrame:
    """Aggregate units and revenue for each day and category with at least one sale."""
    lines = sales.paid_lines(utc_day("order_date").alias("sale_date"))
    return aggregate_units_and_revenue(
        lines.join(sales.stored_catalog("category"), "variant_id"),
        "sale_date",
        "category",
    )
