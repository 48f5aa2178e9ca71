"""Single-table jobs that overwrite a table, validate the output and return it.

Each job reads the export in ``data_dir`` and writes to ``warehouse_dir``, defaulting to a scratch warehouse in
the cluster's shared folder. Check results are stored in the warehouse's run history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layers.facts import publish_line_facts
from tallyhouse.layers.history import build_status_history
from tallyhouse.layers.sales import Sales
from tallyhouse.plans.assets import ASSETS, derive_tables, open_tables
from tallyhouse.plans.run import Run
from tallyhouse.sources.export import Export
from tallyhouse.sources.warehouse import Warehouse


def _build_table(
    name: str, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build one asset directly from the export, without persisting intermediate tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    Run.begin(warehouse, kind="table").start(
        [ASSETS[name]], derive_tables(Export(spark, data_dir))
    )
    return warehouse.read(name)


def stg_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage customers that have an email, trimming whitespace and filling in missing country and age."""
    return _build_table("stg.customers", spark, data_dir, warehouse_dir)


def stg_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage products, renaming columns to match the warehouse schema."""
    return _build_table("stg.products", spark, data_dir, warehouse_dir)


def stg_product_variants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage variants with a matching product, clamping negative prices and stock to zero."""
    return _build_table("stg.product_variants", spark, data_dir, warehouse_dir)


def stg_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage orders, clamping negative totals to zero."""
    return _build_table("stg.orders", spark, data_dir, warehouse_dir)


def stg_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage order lines, clamping negative prices to zero."""
    return _build_table("stg.order_items", spark, data_dir, warehouse_dir)


def mart_sales_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate order count, line count and paid revenue per day."""
    return _build_table("mart.sales_daily", spark, data_dir, warehouse_dir)


def mart_product_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate units, revenue and average price per product from paid orders."""
    return _build_table("mart.product_performance", spark, data_dir, warehouse_dir)


def mart_variant_profitability(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute revenue, cost, profit and margin per variant, flagging list prices below cost."""
    return _build_table("mart.variant_profitability", spark, data_dir, warehouse_dir)


def mart_customers_by_age(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count customers per age group."""
    return _build_table("mart.customers_by_age", spark, data_dir, warehouse_dir)


def mart_customers_by_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count customers per country."""
    return _build_table("mart.customers_by_country", spark, data_dir, warehouse_dir)


def revenue_by_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate units and revenue per product from the raw tables, including unpaid orders."""
    return _build_table("mart.revenue_by_product", spark, data_dir, warehouse_dir)


def revenue_by_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank categories by revenue from the raw tables, including unpaid orders."""
    return _build_table("mart.revenue_by_category", spark, data_dir, warehouse_dir)


def revenue_by_product_variant(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate units and revenue per variant from paid orders."""
    return _build_table(
        "mart.revenue_by_product_variant", spark, data_dir, warehouse_dir
    )


def order_line_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Publish order lines enriched with order, product and customer data, optionally overwriting only one ``month``."""
    read_table = open_tables(spark, data_dir)
    return publish_line_facts(
        Sales.of(read_table),
        read_table("stg.customers"),
        Warehouse(spark, warehouse_dir),
        month,
    )


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the order status history (SCD Type 2) from the order change feed."""
    history = build_status_history(Export(spark, data_dir).read("order_changes"))
    return (
        Warehouse(spark, warehouse_dir)
        .table("mart.order_status_history")
        .replace(history)
    )
