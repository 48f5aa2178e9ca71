"""Mart transformations. Stored tables have no guaranteed row order; sort on read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    MONEY_TYPE,
    subtract_money,
    multiply_price,
    safe_divide,
)
from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.shop import age_group, is_paid
from tallyhouse.layers import staging
from tallyhouse.layers.sales import catalog, roll_up, aggregate_units_and_revenue
from tallyhouse.operators.ids import count_by_parent, prefilter_by_id_ranges
from tallyhouse.operators.ordering import with_position


def sales_daily(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate daily order and line counts across all statuses, and revenue from paid orders.

    Revenue stays null on a day that has only paid orders with null totals, so the null check fails
    instead of the day being reported as having no sales.
    """
    dated_orders = orders.withColumn("sale_date", utc_day("order_date"))
    revenue = F.when(is_paid(), F.col("total_amount")).otherwise(0)
    return (
        dated_orders.groupBy("sale_date")
        .agg(
            F.count("*").alias("orders_count"),
            F.sum(revenue).cast(MONEY_TYPE).alias("revenue"),
        )
        .join(
            count_by_parent(items, dated_orders, "order_id", "sale_date"),
            "sale_date",
            "left",
        )
        .selectExpr(
            "sale_date", "orders_count", "coalesce(count, 0) AS items_count", "revenue"
        )
    )


def sales_on_some_days(
    orders: DataFrame, items: DataFrame, wanted: Column
) -> DataFrame:
    """Compute ``sales_daily`` for orders matching ``wanted``, pruning lines by order ID range to avoid a full scan."""
    filtered_orders = orders.filter(wanted)
    return sales_daily(
        filtered_orders,
        prefilter_by_id_ranges(items, "order_id", filtered_orders.select("order_id")),
    )


def product_performance(variant_sales: DataFrame) -> DataFrame:
    """Aggregate units, revenue and average price for each product with paid sales."""
    product_sales = roll_up(variant_sales, "product_id", "product_name", "category")
    product_metrics = product_sales.withColumn(
        "avg_item_price", safe_divide("revenue", "items_sold", if_zero=0)
    )
    return product_metrics.withColumnRenamed("revenue", "gross_revenue")


def variant_profitability(variant_sales: DataFrame) -> DataFrame:
    """Compute revenue, cost (at the current manufacturing price), profit and margin per variant with paid sales."""
    return with_margin(
        variant_sales.withColumn(
            "cost", multiply_price("items_sold", "manufacturing_price")
        )
    ).select(
        "product_name",
        "variant_id",
        "variant_sku",
        "product_id",
        "items_sold",
        "revenue",
        "cost",
        "profit",
        "margin_pct",
        (F.col("selling_price") < F.col("manufacturing_price")).alias(
            "selling_price_below_cost"
        ),
    )


def with_margin(df: DataFrame) -> DataFrame:
    """Add ``profit`` and ``margin_pct``. Despite its name, ``margin_pct`` is a fraction: 0.8, not 80."""
    profit_df = df.withColumn("profit", subtract_money("revenue", "cost"))
    return profit_df.withColumn(
        "margin_pct", safe_divide("profit", "revenue", if_zero=0)
    )


def customers_by_age(customers: DataFrame) -> DataFrame:
    return customers.groupBy(age_group().alias("age_group")).agg(
        F.count("*").alias("total_customers")
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    return customers.groupBy("country").agg(F.count("*").alias("total_customers"))


def revenue_by_product(
    raw_items: DataFrame, raw_variants: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Aggregate units and revenue per product from raw amounts, including unpaid orders."""
    return roll_up(
        _aggregate_raw_sales_by_variant(raw_items, raw_variants, raw_products),
        "product_id",
        "product_name",
    )


def revenue_by_category(
    raw_items: DataFrame, raw_variants: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Aggregate units and revenue per category, including unpaid orders. ``position`` is the revenue rank."""
    category_sales = roll_up(
        _aggregate_raw_sales_by_variant(raw_items, raw_variants, raw_products),
        "category",
    )
    ranked_df = with_position(category_sales, [F.desc("revenue"), F.asc("category")])
    return ranked_df.withColumn("position", F.col("position").cast("int"))


def revenue_by_product_variant(variant_sales: DataFrame) -> DataFrame:
    """Return units and revenue for each variant with paid sales."""
    return variant_sales.select(
        "variant_id", "variant_sku", "product_name", "items_sold", "revenue"
    )


def _aggregate_raw_sales_by_variant(
    raw_items: DataFrame, raw_variants: DataFrame, raw_products: DataFrame
) -> DataFrame:
    catalog_df = catalog(
        raw_variants.withColumnRenamed("id", "variant_id"),
        staging.products(raw_products),
    )
    return aggregate_units_and_revenue(raw_items, "variant_id").join(
        catalog_df, "variant_id"
    )
