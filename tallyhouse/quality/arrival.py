"""Reliability checks for incremental loads: late-arriving orders and change feed completeness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import safe_divide, sum_money
from tallyhouse.functions.dates import utc_day, utc_month
from tallyhouse.functions.shop import VERSION_ORDER, is_paid
from tallyhouse.operators.keys import get_latest_records


def compute_entry_delays(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Compute the monthly distribution of days from order date until an order and all its line items were entered.

    ``share_complete`` is the cumulative share of the month's orders that are fully entered within that delay.
    """
    last_line_times = raw_items.groupBy(F.col("order_id").alias("id")).agg(
        F.max("created_at").alias("last_line_at")
    )
    delay_days = F.date_diff(
        utc_day(F.greatest("created_at", "last_line_at")), utc_day("order_date")
    )
    revenue = F.when(is_paid() & (F.col("total_amount") > 0), F.col("total_amount"))
    delays = (
        raw_orders.join(last_line_times, "id", "left")
        .groupBy(
            utc_month("order_date").alias("month"),
            F.greatest(delay_days, F.lit(0)).alias("days_late"),
        )
        .agg(F.count("*").alias("orders_count"), sum_money(revenue).alias("revenue"))
    )
    # Each window partition holds only one row per day of delay.
    window = Window.partitionBy("month")
    order_count = F.sum("orders_count")
    return delays.withColumn(
        "share_complete",
        safe_divide(
            order_count.over(window.orderBy("days_late")), order_count.over(window)
        ),
    )


def reconcile_feed_with_snapshot(
    raw_orders: DataFrame, changes: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Replay the change feed up to the snapshot time and count discrepancies by day of last update.

    Orders last updated before the feed's first change are not expected in the feed and are excluded.
    """
    prior_changes = changes.filter(F.col("updated_at") < snapshot_at)
    payload = F.struct(*raw_orders.drop("id").columns)
    replayed = get_latest_records(prior_changes, "id", VERSION_ORDER).select(
        "id", payload.alias("fed")
    )
    joined = raw_orders.select("id", payload.alias("copied")).join(
        replayed, "id", "full"
    )
    changed_at = F.greatest("copied.updated_at", "fed.updated_at")
    return (
        joined.filter(changed_at >= prior_changes.agg(F.min("updated_at")).scalar())
        .groupBy(utc_day(changed_at).alias("change_day"))
        .agg(
            F.count("*").alias("orders_count"),
            F.expr("count_if(fed IS NULL) AS missing_from_feed"),
            F.expr("count_if(copied IS NULL) AS missing_from_copy"),
            F.expr("count_if(fed <> copied) AS differing"),
        )
        .withColumn(
            "passed", F.expr("missing_from_feed + missing_from_copy + differing = 0")
        )
    )
