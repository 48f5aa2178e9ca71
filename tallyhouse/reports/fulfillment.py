"""Order fulfillment funnel and backlog reports, built from the order change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_HOUR, micros_between, utc_day
from tallyhouse.functions.shop import OPEN_STATUSES, is_paid
from tallyhouse.layers.history import build_status_history
from tallyhouse.scratch import materialize


def weekly_funnel(changes: DataFrame) -> DataFrame:
    """Count the orders reaching each funnel step by creation week, with the mean hours to payment and shipment.

    Orders created before the first update in the change feed are excluded because their history is incomplete.
    """
    status = F.col("status")

    def first_update_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("updated_at")))

    def mean_hours_between(start: str, end: str) -> Column:
        return (
            F.avg(F.when(F.col(start) <= F.col(end), micros_between(start, end)))
            / MICROS_PER_HOUR
        )

    orders = changes.groupBy("id").agg(
        F.min("created_at").alias("entered_at"),
        first_update_where(is_paid()).alias("paid_at"),
        first_update_where(status == "shipped").alias("shipped_at"),
        first_update_where(status == "cancelled").alias("cancelled_at"),
    )
    return (
        orders.filter(F.col("entered_at") >= changes.agg(F.min("updated_at")).scalar())
        .groupBy(F.trunc(utc_day("entered_at"), "week").alias("week"))
        .agg(
            *(
                F.count(f"{step}_at").alias(step)
                for step in ("entered", "paid", "shipped", "cancelled")
            ),
            F.expr("count_if(cancelled_at > paid_at) AS cancelled_after_payment"),
            mean_hours_between("entered_at", "paid_at").alias("hours_to_pay"),
            mean_hours_between("paid_at", "shipped_at").alias("hours_to_ship"),
        )
    )


def daily_backlog(
    orders: DataFrame, changes: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Count entries, exits and the end-of-day backlog per open status for each day of the change feed.

    The snapshot supplies orders that were open before the feed began, and the prior status for later corrections.
    It takes precedence over all changes before ``snapshot_at``, so the backlog at that time matches the snapshot.
    Each status interval emits one entry and one exit event, which avoids a row for every day an order is open.
    """
    pre_snapshot_updates = (
        changes.filter(F.col("updated_at") < snapshot_at)
        .groupBy("id")
        .agg(F.max("updated_at").alias("last_write"))
    )
    snapshot = orders.join(pre_snapshot_updates, "id", "left").selectExpr(
        "id",
        "status",
        "greatest(updated_at, last_write) AS updated_at",
        f"{2**63 - 1} AS change_id",
    )
    history = build_status_history(
        materialize(changes.select(*snapshot.columns).union(snapshot))
    )
    transitions = history.selectExpr(
        "status",
        "stack(2, valid_from, 1, 0, valid_to, 0, 1) AS (moved_at, entered, exited)",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("entered", "exited")]
    daily_counts = (
        transitions.dropna()
        .groupBy(utc_day("moved_at").alias("day"), "status")
        .agg(*sum_exprs)
    )
    date_range = changes.agg(
        F.sequence(utc_day(F.min("updated_at")), utc_day(F.max("updated_at"))).alias(
            "days"
        )
    )
    date_spine = date_range.selectExpr("explode(days) AS day")
    zero_counts = date_spine.select(
        "day", F.explode(F.lit(list(OPEN_STATUSES))), F.lit(0), F.lit(0)
    )
    filled_counts = (
        daily_counts.filter(F.col("status").isin(*OPEN_STATUSES))
        .union(zero_counts)
        .groupBy("day", "status")
        .agg(*sum_exprs)
    )
    # Each window partition has one row per day.
    status_window = Window.partitionBy("status").orderBy("day")
    return filled_counts.withColumn(
        "open_orders", F.sum(F.col("entered") - F.col("exited")).over(status_window)
    ).join(date_spine, "day")
