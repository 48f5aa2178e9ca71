"""Denormalized order line fact table, so dashboards and self-service queries need no joins."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import multiply_price
from tallyhouse.functions.dates import Interval, utc_day
from tallyhouse.functions.shop import age_group, is_paid
from tallyhouse.layers.sales import Sales
from tallyhouse.sources.warehouse import Warehouse


def build_line_facts(sales: Sales, customers: DataFrame) -> DataFrame:
    """Build one fact row per line with a matching order. Unmatched variants or customers yield null columns.

    Customers are joined to orders first, since there are fewer orders than lines. Each lookup has a unique
    right-side join key and ends in its own shuffle, the plan shape Spark needs for skew join optimization.
    """
    customer_dim = customers.select(
        "customer_id", "country", age_group().alias("age_group")
    )
    orders = sales.orders.withColumn("sale_date", utc_day("order_date")).join(
        customer_dim, "customer_id", "left"
    )
    catalog = sales.stored_catalog(
        "variant_sku", "product_id", "category", "manufacturing_price"
    )
    return (
        sales.items.join(orders, "order_id")
        .join(catalog, "variant_id", "left")
        .select(
            "order_item_id",
            "order_id",
            "sale_date",
            "status",
            is_paid().alias("is_paid"),
            "customer_id",
            "country",
            "age_group",
            "variant_id",
            "variant_sku",
            "product_id",
            "category",
            "quantity",
            F.col("total_price").alias("revenue"),
            multiply_price("quantity", "manufacturing_price").alias("cost"),
        )
    )


def publish_line_facts(
    sales: Sales, customers: DataFrame, warehouse: Warehouse, month: str | None = None
) -> DataFrame:
    """Overwrite the fact table, or only the partition for ``month`` (e.g. "2024-11").

    The table is partitioned by ``sale_month``, so a filter like ``sale_month = 202411`` prunes all other partitions.
    """
    if month is not None:
        sales = replace(
            sales,
            orders=sales.orders.filter(Interval.month(month).contains("order_date")),
        )
    facts = build_line_facts(sales, customers).withColumn(
        "sale_month", F.year("sale_date") * 100 + F.month("sale_date")
    )
    table = warehouse.table("mart.order_line_facts").create(
        facts.schema, partition_by="sale_month"
    )
    if month is None:
        table.replace(facts)
    else:
        partition_keys = warehouse.spark.range(1).select(
            F.lit(int(month.replace("-", ""))).alias("sale_month")
        )
        table.merged(facts, "sale_month", deleting=partition_keys).publish()
    return table.read().drop("sale_month")
