"""Line and order total calculations, and row count summaries for loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import multiply_price, to_stored_total
from tallyhouse.functions.dates import Interval
from tallyhouse.layers import staging
from tallyhouse.operators.ids import prefilter_by_id_ranges
from tallyhouse.operators.keys import union_all
from tallyhouse.quality.rules import with_line_totals
from tallyhouse.quality.sizes import count_invalid_by_category
from tallyhouse.sources.export import Source
from tallyhouse.sources.tables import StagedChange, Table


def with_line_total(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "total_price", to_stored_total(multiply_price("quantity", "unit_price"))
    )


def with_recomputed_total(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Set each order's total to the sum of its lines and add a ``changed`` flag. Orders without lines keep theirs."""
    total = F.coalesce(to_stored_total("line_total"), "total_amount")
    column_updates = {
        "changed": ~total.eqNullSafe(F.col("total_amount")),
        "total_amount": total,
    }
    return (
        with_line_totals(orders, items)
        .withColumns(column_updates)
        .select(*orders.columns, "changed")
    )


def recompute_totals(orders: Table, items: DataFrame, window: Interval) -> StagedChange:
    """Correct the stored totals of the orders in ``window``. Merged rows are marked as ``changed``."""
    orders_in_window = orders.read().filter(window.contains("order_date"))
    lines = prefilter_by_id_ranges(items, "order_id", orders_in_window.select("id"))
    return orders.merged(
        with_recomputed_total(orders_in_window, lines).filter("changed"), "id"
    ).publish()


def summarize_load(source: Source, window: Interval) -> DataFrame:
    """Count all customers and catalogue rows, the orders and lines in ``window``, and invalid sizes per category."""
    products = source.read("products")
    variants = source.read("product_variants")
    orders = (
        source.read("orders")
        .filter(window.contains("order_date"))
        .selectExpr("id AS order_id")
    )
    line_counts = (
        prefilter_by_id_ranges(source.read("order_items"), "order_id", orders)
        .groupBy("order_id")
        .count()
    )
    measures = {
        "customers": (source.read("customers"), "count(*)"),
        "products": (products, "count(*)"),
        "variants": (variants, "count(*)"),
        "orders": (orders, "count(*)"),
        "items": (
            line_counts.join(orders, "order_id", "left_semi"),
            "coalesce(sum(count), 0)",
        ),
    }
    counts = [
        df.selectExpr(
            f"'{measure}' AS measure",
            "string(NULL) AS category",
            f"{count_expr} AS value",
        )
        for measure, (df, count_expr) in measures.items()
    ]
    invalid_sizes = count_invalid_by_category(variants, staging.products(products))
    return union_all(
        [
            *counts,
            invalid_sizes.selectExpr(
                "'invalid_sizes' AS measure", "category", "invalid AS value"
            ),
        ]
    )


def summarize_deletion(
    table_name: str, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return one row with a table's deleted and remaining row counts."""
    combined_df = before_df.selectExpr("false AS is_left").union(
        after_df.selectExpr("true")
    )
    return combined_df.selectExpr(
        f"'{table_name}' AS table_name",
        "count_if(NOT is_left) - count_if(is_left) AS rows_deleted",
        "count_if(is_left) AS rows_left",
    )
