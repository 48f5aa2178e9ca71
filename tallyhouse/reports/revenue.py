"""Revenue and order volume reports: trends, anomaly detection and reconciliation between marts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    subtract_money,
    zero_if_null,
    safe_divide,
    sum_money,
)
from tallyhouse.functions.dates import utc_day, utc_month
from tallyhouse.functions.shop import ORDER_STATUSES, is_paid
from tallyhouse.layers.sales import Sales
from tallyhouse.operators.calendar import aggregate_lagged_days

# Exactly 52 weeks, so that year-over-year comparisons use the same weekday.
DAYS_TO_LAST_YEAR = 364

# Number of preceding weeks in each day's same-weekday baseline.
HISTORY_WEEKS = 8
# An anomaly must differ from the baseline by more than both limits: median absolute deviations and share of baseline.
MAX_DEVIATIONS, MAX_SHARE = 5, Decimal("0.25")


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return revenue for every calendar day, with trailing 7- and 28-day, month-to-date and prior-year values."""
    days_back = F.col("days_back")
    series = aggregate_lagged_days(
        _aggregate_daily(orders),
        "sale_date",
        [*range(31), DAYS_TO_LAST_YEAR],
        zero_if_null(F.sum(F.when(days_back == 0, F.col("orders_count")))).alias(
            "orders_count"
        ),
        _revenue_where(days_back == 0).alias("revenue"),
        _revenue_where(days_back < 7).alias("revenue_7d"),
        _revenue_where(days_back < 28).alias("revenue_28d"),
        _revenue_where(days_back < F.dayofmonth("sale_date")).alias("month_to_date"),
        _revenue_where(days_back == DAYS_TO_LAST_YEAR).alias("revenue_last_year"),
    )
    prior_year_revenue = F.when(
        F.col("day_number") >= DAYS_TO_LAST_YEAR, F.col("revenue_last_year")
    )
    return series.withColumn("revenue_last_year", prior_year_revenue).drop("day_number")


def revenue_anomalies(orders: DataFrame) -> DataFrame:
    """Flag daily revenue outliers against the same-weekday median. Medians stop one outage from masking the next."""
    lags = range(0, 7 * HISTORY_WEEKS + 1, 7)
    # Use a lower precision than money sums to leave room for the extra digits from two exact medians.
    current_revenue, *lagged_revenues = (
        _revenue_where(F.col("days_back") == lag).cast("decimal(28,2)") for lag in lags
    )
    series = aggregate_lagged_days(
        _aggregate_daily(orders),
        "sale_date",
        lags,
        current_revenue.alias("revenue"),
        F.array(*lagged_revenues).alias("history"),
    )
    expected = F.col("expected")
    abs_error = F.abs(F.col("revenue") - F.col("expected"))
    return (
        series.filter(F.col("day_number") >= lags[-1])
        .withColumn("expected", _median(F.col("history")))
        .withColumn(
            "deviation",
            _median(F.transform("history", lambda revenue: F.abs(revenue - expected))),
        )
        .withColumn(
            "is_anomaly",
            (abs_error > F.col("deviation") * MAX_DEVIATIONS)
            & (abs_error > expected * MAX_SHARE),
        )
        .selectExpr(
            "sale_date",
            "CAST(revenue AS decimal(38,2))",
            "CAST(expected AS decimal(38,4))",
            "CAST(deviation AS decimal(38,4))",
            "is_anomaly",
        )
    )


def status_monthly(orders: DataFrame) -> DataFrame:
    """Return monthly order counts by status, with the cancellation rate."""
    status = F.col("status")
    return (
        orders.groupBy(utc_month("order_date").alias("month"))
        .agg(
            F.count("*").alias("orders_count"),
            *(F.count_if(status == name).alias(name) for name in ORDER_STATUSES),
            F.count_if(~status.isin(*ORDER_STATUSES)).alias("other_status"),
        )
        .withColumn("cancel_rate", safe_divide("cancelled", "orders_count"))
    )


def revenue_reconciliation(sales: Sales) -> DataFrame:
    """Reconcile daily paid order totals with the revenue in the product marts.

    ``header_gap`` comes from order totals that differ from the sum of their lines, and ``orphan_gap`` from lines
    whose variant or product is missing from the catalog.
    """
    catalog_variants = sales.variants.selectExpr("variant_id", "true AS in_catalog")
    line_totals = (
        sales.items.join(catalog_variants, "variant_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("total_price").alias("lines"),
            F.expr("sum(total_price) FILTER (WHERE in_catalog) AS known_lines"),
        )
    )
    return (
        sales.orders.filter(is_paid())
        .join(line_totals, "order_id", "left")
        .groupBy(utc_day("order_date").alias("sale_date"))
        .agg(
            sum_money("total_amount").alias("order_revenue"),
            sum_money("lines").alias("line_revenue"),
            sum_money("known_lines").alias("catalog_revenue"),
            subtract_money(sum_money("total_amount"), sum_money("lines")).alias(
                "header_gap"
            ),
            subtract_money(sum_money("lines"), sum_money("known_lines")).alias(
                "orphan_gap"
            ),
            F.count_if(F.col("lines").isNull()).alias("orders_without_lines"),
        )
    )


def _aggregate_daily(orders: DataFrame) -> DataFrame:
    return orders.groupBy(utc_day("order_date").alias("sale_date")).agg(
        F.count("*").alias("orders_count"),
        sum_money(F.when(is_paid(), F.col("total_amount"))).alias("revenue"),
    )


def _revenue_where(condition: Column) -> Column:
    return sum_money(F.when(condition, F.col("revenue")))


def _median(history: Column) -> Column:
    sorted_values = F.sort_array(history)
    return (
        sorted_values[(HISTORY_WEEKS - 1) // 2] + sorted_values[HISTORY_WEEKS // 2]
    ) * Decimal("0.5")
