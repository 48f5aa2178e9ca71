"""Transform raw tables into staging tables: rename keys, fill nulls and clip negative amounts to zero.

Staging only corrects issues with an unambiguous fix. All others pass through to the data quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import non_negative

UNKNOWN_COUNTRY = "Unknown"


def customers(raw_customers: DataFrame) -> DataFrame:
    """Stage customers with a non-null email, dropping the name columns."""
    return raw_customers.filter("email IS NOT NULL").select(
        F.col("id").alias("customer_id"),
        F.trim("email").alias("email"),
        F.coalesce(F.trim("country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        F.coalesce("age", F.lit(0)).alias("age"),
        "created_at",
        "updated_at",
    )


def products(raw_products: DataFrame) -> DataFrame:
    return raw_products.withColumnRenamed("id", "product_id")


def product_variants(raw_variants: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Stage variants that have a matching product. A null ``is_active`` defaults to true."""
    matched_df = raw_variants.join(staged_products, "product_id", "left_semi").select(
        *raw_variants.columns
    )
    clipped_df = _clip_negatives(
        matched_df, "manufacturing_price", "selling_price", "stock_quantity"
    )
    return clipped_df.withColumn(
        "is_active", F.coalesce("is_active", F.lit(True))
    ).withColumnRenamed("id", "variant_id")


def orders(raw_orders: DataFrame) -> DataFrame:
    """Stage all orders, clipping negative totals to zero and preserving null totals."""
    selected_df = raw_orders.select(
        "id", "customer_id", "order_date", "status", "total_amount"
    )
    return _clip_negatives(selected_df, "total_amount").withColumnRenamed(
        "id", "order_id"
    )


def order_items(raw_items: DataFrame) -> DataFrame:
    """Stage all order items. Each price column is clipped at zero independently; ``quantity`` is unchanged."""
    selected_df = raw_items.select(
        "id",
        "order_id",
        "variant_id",
        "quantity",
        "unit_price",
        "total_price",
        "created_at",
    )
    return _clip_negatives(selected_df, "unit_price", "total_price").withColumnRenamed(
        "id", "order_item_id"
    )


def _clip_negatives(df: DataFrame, *columns: str) -> DataFrame:
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {column: non_negative(column, dtypes[column]) for column in columns}
    )
