"""Product performance reports: top sellers, ABC classification, price realization and stock cover."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    zero_if_null,
    multiply_price,
    safe_divide,
    sum_money,
)
from tallyhouse.functions.dates import utc_day
from tallyhouse.layers.sales import Sales, roll_up
from tallyhouse.operators.ordering import (
    SlicedWindows,
    GroupWindows,
    apply_per_group,
    top_n_per_group,
)
from tallyhouse.scratch import materialize

# A product gets the first class whose percentage exceeds the cumulative revenue share of higher-ranked products.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def monthly_top_products(sales: Sales, count: int) -> DataFrame:
    """Return the top products by revenue per month and category, with revenue share and previous month's rank."""
    keys = ["month", "category"]
    monthly_sales = materialize(
        roll_up(sales.by_month_and_variant(), *keys, "product_id")
    )
    top_products = materialize(
        top_n_per_group(
            monthly_sales, keys, [F.desc("revenue"), F.asc("product_id")], count
        )
    )
    totals = monthly_sales.groupBy(*keys).agg(F.sum("revenue").alias("total"))

    # Only the top products need a previous rank, so count the products at or above each to avoid a full ranking.
    previous_sales = monthly_sales.select(
        F.add_months("month", 1).alias("month"), "category", "product_id", "revenue"
    )
    previous_ranks = (
        previous_sales.join(top_products, [*keys, "product_id"], "left_semi")
        .join(previous_sales.toDF(*keys, "rival_id", "rival_revenue"), keys)
        .filter(
            "rival_revenue > revenue OR (rival_revenue = revenue AND rival_id <= product_id)"
        )
        .groupBy(*keys, "product_id")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    shares = top_products.join(totals, keys).withColumn(
        "revenue_share", safe_divide("revenue", "total", if_zero=0)
    )
    return shares.join(previous_ranks, [*keys, "product_id"], "left").select(
        *keys,
        "position",
        "product_id",
        "items_sold",
        "revenue",
        "revenue_share",
        "previous_position",
    )


def abc_classes(sales: Sales) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative revenue share of higher-ranked products."""
    sort_order = [F.desc("revenue"), F.asc("product_id")]
    products = roll_up(sales.by_variant(), "product_id").drop("items_sold")
    running_totals = {"position": F.lit(1), "so_far": F.col("revenue")}
    preceding_revenue_x100 = (F.col("so_far") - F.col("revenue")) * 100
    total_revenue = F.col("so_far_overall")
    abc_class = F.when(
        preceding_revenue_x100 < total_revenue * CLASS_A_PERCENT, "A"
    ).when(preceding_revenue_x100 < total_revenue * CLASS_B_PERCENT, "B")
    return (
        SlicedWindows([])
        .with_running_totals(products, sort_order, running_totals)
        .select(
            "product_id",
            "revenue",
            "position",
            safe_divide("so_far", total_revenue, if_zero=0).alias("cumulative_share"),
            abc_class.otherwise("C").alias("abc_class"),
        )
    )


def price_realization(sales: Sales) -> DataFrame:
    """Compare each product's realized prices with its list price and cost, excluding returns."""
    price_points = (
        sales.paid_lines()
        .filter("quantity > 0")
        .groupBy("variant_id", "unit_price")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue"),
        )
    )
    prices = sales.variants.select(
        "variant_id", "product_id", "selling_price", "manufacturing_price"
    )
    return apply_per_group(
        materialize(price_points.join(prices, "variant_id")),
        ["product_id"],
        _aggregate_realized_prices,
    )


def _aggregate_realized_prices(
    price_points: DataFrame, windows: GroupWindows
) -> DataFrame:
    revenue = sum_money("revenue")
    list_value = sum_money(multiply_price("units", "selling_price"))
    return (
        windows.with_middle(price_points, ["unit_price", "variant_id"], F.col("lines"))
        .groupBy("product_id")
        .agg(
            F.sum("lines").alias("line_count"),
            revenue.alias("revenue"),
            list_value.alias("list_value"),
            safe_divide(revenue, list_value).alias("realization"),
            F.expr("sum(if(unit_price < selling_price, lines, 0)) AS discounted_lines"),
            F.expr(
                "sum(if(unit_price < manufacturing_price, lines, 0)) AS lines_below_cost"
            ),
            F.expr(
                "double(avg(unit_price) FILTER (WHERE is_middle)) AS median_unit_price"
            ),
        )
    )


def stock_cover(sales: Sales, start_date: date, end_date: date) -> DataFrame:
    """Compute days of stock cover per active variant, based on its sales rate from ``start_date`` to ``end_date``."""
    sale_date = F.col("sale_date")
    num_days = (end_date - start_date).days + 1
    period_quantity = F.when(sale_date.between(start_date, end_date), F.col("quantity"))
    lines = sales.paid_lines(utc_day("order_date").alias("sale_date")).filter(
        "quantity > 0"
    )
    variant_sales = lines.groupBy("variant_id").agg(
        F.sum(period_quantity).alias("units"), F.max(sale_date).alias("last_sold_day")
    )
    return (
        sales.variants.filter("is_active")
        .join(variant_sales, "variant_id", "left")
        .select(
            "variant_id",
            "stock_quantity",
            multiply_price("stock_quantity", "manufacturing_price").alias(
                "stock_value"
            ),
            zero_if_null("units").alias("recent_units"),
            safe_divide(
                F.col("stock_quantity").cast("bigint") * num_days, "units"
            ).alias("days_of_cover"),
            "last_sold_day",
        )
    )
