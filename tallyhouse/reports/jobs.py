"""Read-only reporting jobs.

``data_dir`` points to either a warehouse, whose tables are read directly, or an export, which is staged on the fly.
Reports that use the order change feed require an export.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.layers.sales import Sales
from tallyhouse.plans.assets import open_tables
from tallyhouse.reports import (
    baskets,
    bridges,
    customers,
    estimates,
    fulfillment,
    identity,
    kpis,
    products,
    revenue,
)
from tallyhouse.sources.export import SNAPSHOT_DATE, Export


def kpi_aov_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily average order value (AOV) of paid orders."""
    return kpis.average_order_value(_load_orders(spark, data_dir))


def kpi_units_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average units per paid order for each day."""
    load_table = open_tables(spark, data_dir)
    return kpis.units_per_order(load_table("stg.orders"), load_table("stg.order_items"))


def kpi_top_skus(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the variant SKUs with the highest paid revenue."""
    return kpis.top_skus(_load_sales(spark, data_dir).by_variant(), count)


def kpi_repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of buyers with more than one paid order."""
    return kpis.repeat_purchase_rate(*_load_customers_and_orders(spark, data_dir))


def kpi_profit_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, cost, profit and margin."""
    return kpis.profit_monthly(_load_sales(spark, data_dir))


def kpi_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime value to date: paid orders, revenue, and first and last order dates."""
    return kpis.lifetime_values(*_load_customers_and_orders(spark, data_dir))


def kpi_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid units and revenue by day and category."""
    return kpis.category_daily(_load_sales(spark, data_dir))


def revenue_dashboard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with trailing sums, month-to-date revenue and the prior-year value."""
    return revenue.revenue_trend(_load_orders(spark, data_dir))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose revenue is an outlier for their weekday, such as outages and spikes."""
    return revenue.revenue_anomalies(_load_orders(spark, data_dir))


def order_status_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order counts by status, with the cancellation rate."""
    return revenue.status_monthly(_load_orders(spark, data_dir))


def reconcile_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily revenue between the sales mart and the product marts."""
    return revenue.revenue_reconciliation(_load_sales(spark, data_dir))


def revenue_restatement_monthly(
    spark: SparkSession, data_dir: str, copied_at: str = SNAPSHOT_DATE
) -> DataFrame:
    """Restate monthly revenue using the changes since the last full snapshot, broken down by cause."""
    export = Export(spark, data_dir)
    return bridges.restatement(
        export.read("orders"), export.read("order_changes"), parse_timestamp(copied_at)
    )


def profit_bridge_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's month-over-month profit change into volume, price and assortment effects."""
    return bridges.profit_bridge(_load_sales(spark, data_dir))


def order_fulfillment_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid, shipped and cancelled orders by creation week, with the mean hours to payment and shipment."""
    return fulfillment.weekly_funnel(Export(spark, data_dir).read("order_changes"))


def order_backlog_daily(
    spark: SparkSession, data_dir: str, copied_at: str = SNAPSHOT_DATE
) -> DataFrame:
    """Count the orders awaiting payment and those awaiting shipment at the end of each day."""
    export = Export(spark, data_dir)
    return fulfillment.daily_backlog(
        export.read("orders"), export.read("order_changes"), parse_timestamp(copied_at)
    )


def segment_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, buyers and revenue by country and age group, with all subtotals."""
    return customers.segment_cube(*_load_customers_and_orders(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return customers.rfm_scores(*_load_customers_and_orders(spark, data_dir))


def cohort_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue by first-purchase cohort."""
    return customers.cohort_retention(*_load_customers_and_orders(spark, data_dir))


def customer_lifecycle_monthly(
    spark: SparkSession, data_dir: str, lapse_months: int = 3
) -> DataFrame:
    """Count each month's new, retained, won-back and lapsed customers, and the resulting active customer base."""
    if lapse_months < 1:
        raise ValueError(f"lapse_months must be at least 1, not {lapse_months}")
    return customers.customer_lifecycle(
        *_load_customers_and_orders(spark, data_dir), lapse_months
    )


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between purchases for each repeat customer."""
    return customers.purchase_intervals(*_load_customers_and_orders(spark, data_dir))


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that belong to the same person, matching on email or on name, country and age."""
    return identity.account_clusters(open_tables(spark, data_dir)("raw.customers"))


def person_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value per person across accounts, flagging repeat buyers with at most one order per account."""
    load_table = open_tables(spark, data_dir)
    return identity.lifetime_value_by_person(
        load_table("raw.customers"), load_table("stg.orders")
    )


def product_dashboard_top(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top products per month and category, with their revenue share and previous month's rank."""
    return products.monthly_top_products(_load_sales(spark, data_dir), count)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share."""
    return products.abc_classes(_load_sales(spark, data_dir))


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's realized prices with its list price and cost."""
    return products.price_realization(_load_sales(spark, data_dir))


def stock_cover_days(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-10-01",
    end: str = "2024-12-31",
) -> DataFrame:
    """Return days of stock cover for each active variant, based on its sales rate from ``start`` to ``end``."""
    return products.stock_cover(
        _load_sales(spark, data_dir), date.fromisoformat(start), date.fromisoformat(end)
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Return pairs of products bought in the same order, with their lift."""
    return baskets.bought_together(_load_sales(spark, data_dir), min_baskets)


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Rank products by their PageRank in the co-purchase graph."""
    return baskets.copurchase_rank(_load_sales(spark, data_dir), damping, iterations)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 20
) -> DataFrame:
    """Return all frequent product itemsets as bundle candidates."""
    return baskets.bundle_candidates(_load_sales(spark, data_dir), min_baskets)


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and category, without double counting in the totals."""
    return estimates.category_buyers(_load_sales(spark, data_dir))


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over the trailing 7 and 30 days for each day."""
    return estimates.rolling_buyers(_load_orders(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of paid order value for each month."""
    return estimates.order_value_quantiles(_load_orders(spark, data_dir))


def approx_frequent_variants(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the variants that appear on a large share of all order lines, with approximate counts."""
    return estimates.frequent_variants(
        open_tables(spark, data_dir)("stg.order_items"), min_share
    )


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)("stg.orders")


def _load_sales(spark: SparkSession, data_dir: str) -> Sales:
    return Sales.of(open_tables(spark, data_dir))


def _load_customers_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    load_table = open_tables(spark, data_dir)
    return load_table("stg.customers"), load_table("stg.orders")
