"""Sales joins and aggregations shared by marts and reports.

Joining order items to orders is the only join between two large tables, so it uses packed order IDs. Where it reduces
the row count, items are pre-aggregated by variant before the catalog join, which removes the skew from best-selling
variants. Elsewhere, adaptive query execution splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money
from tallyhouse.functions.dates import utc_midnight, utc_month
from tallyhouse.functions.shop import is_paid
from tallyhouse.operators.ids import join_packed
from tallyhouse.scratch import materialize

SALES_TABLES = ("stg.orders", "stg.order_items", "stg.product_variants", "stg.products")


@dataclass(frozen=True)
class Sales:
    """The four staging tables that hold sales data."""

    orders: DataFrame
    items: DataFrame
    variants: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, load_table: Callable[[str], DataFrame]) -> Sales:
        return cls(*map(load_table, SALES_TABLES))

    def before(self, cutoff_date: date) -> Sales:
        """Return a copy filtered to orders placed before ``cutoff_date``."""
        return replace(
            self,
            orders=self.orders.filter(F.col("order_date") < utc_midnight(cutoff_date)),
        )

    def paid_orders(self, *columns: Column | str) -> DataFrame:
        return self.orders.filter(is_paid()).select("order_id", *columns)

    def paid_lines(self, *period_columns: Column) -> DataFrame:
        """Return paid order items with ``period_columns``, such as the order day. May include unknown variants."""
        return join_packed(self.items, self.paid_orders(*period_columns), "order_id")

    def catalog(self) -> DataFrame:
        return catalog(self.variants, self.products)

    def stored_catalog(self, *columns: str) -> DataFrame:
        """Materialize selected catalog columns for a join with unaggregated order items.

        If Spark sees that the result is small, it broadcasts it and avoids shuffling the items.
        """
        return materialize(self.catalog().select("variant_id", *columns))

    def with_product(self, items: DataFrame) -> DataFrame:
        """Add ``product_id`` to ``items``, dropping rows with no matching variant."""
        return items.join(
            self.variants.select("variant_id", "product_id"), "variant_id"
        )

    def by_variant(self) -> DataFrame:
        """Return ``items_sold`` and ``revenue`` from paid orders per variant, joined to the catalog."""
        return aggregate_units_and_revenue(self.paid_lines(), "variant_id").join(
            self.catalog(), "variant_id"
        )

    def by_month_and_variant(self) -> DataFrame:
        """Return ``items_sold`` and ``revenue`` from paid orders per ``month`` and variant, joined to the catalog."""
        monthly_sales = aggregate_units_and_revenue(
            self.paid_lines(utc_month("order_date").alias("month")),
            "month",
            "variant_id",
        )
        return monthly_sales.join(self.catalog(), "variant_id")


def catalog(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join variants to products to add ``product_name`` and ``category``."""
    return variants.join(
        products.select("product_id", F.col("name").alias("product_name"), "category"),
        "product_id",
    )


def aggregate_units_and_revenue(items: DataFrame, *keys: str) -> DataFrame:
    return items.groupBy(*keys).agg(
        F.sum("quantity").alias("items_sold"), sum_money("total_price").alias("revenue")
    )


def roll_up(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``items_sold`` and ``revenue`` to a coarser grain."""
    return sales.groupBy(*keys).agg(
        F.sum("items_sold").alias("items_sold"), sum_money("revenue").alias("revenue")
    )


def aggregate_purchases_by_customer(orders: DataFrame) -> DataFrame:
    """Return paid order count, revenue, and first and last order dates per customer, including unknown customers."""
    return (
        orders.filter(is_paid())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("paid_orders"),
            sum_money("total_amount").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def filter_known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep rows whose ``customer_id`` exists in the staged ``customers`` table."""
    return df.join(customers, "customer_id", "left_semi")
