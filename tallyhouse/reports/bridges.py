"""Bridge reports that break down the change in a metric by cause. The components always sum exactly to the change."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import (
    MONEY_TYPE,
    subtract_money,
    to_money,
    multiply_price,
    sum_money,
)
from tallyhouse.functions.dates import utc_month
from tallyhouse.functions.shop import PAID_STATUSES, VERSION_ORDER
from tallyhouse.layers.sales import Sales
from tallyhouse.operators.keys import get_superseding_records
from tallyhouse.scratch import materialize

RESTATEMENT_CAUSES = ("new_orders", "status_changes", "repricing", "redating")


def restatement(
    raw_orders: DataFrame, changes: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Bridge monthly paid revenue from ``reported`` to ``restated`` using the changes since a full snapshot.

    Changes to an order are attributed in sequence: status first, then total, then order date.
    """
    changed_orders = get_superseding_records(
        raw_orders,
        changes.filter(F.col("updated_at") >= snapshot_at),
        "id",
        VERSION_ORDER,
    )
    old_revenue = _revenue_contribution("replaced.status", "replaced.total_amount")
    status_adjusted = _revenue_contribution("status", "replaced.total_amount")
    revenue = _revenue_contribution("status", "total_amount")
    is_new = F.col("replaced.id").isNull()

    def build_adjustment(date_col: str, **amounts: Column) -> Column:
        effects = (
            amounts.get(cause, F.lit(0)).cast(MONEY_TYPE).alias(cause)
            for cause in RESTATEMENT_CAUSES
        )
        return F.struct(utc_month(date_col).alias("month"), *effects)

    old_month_effects = {
        "status_changes": status_adjusted - old_revenue,
        "repricing": revenue - status_adjusted,
        "redating": -revenue,
    }
    new_month_effects = {
        "new_orders": F.when(is_new, revenue),
        "redating": F.when(~is_new, revenue),
    }
    adjustments = changed_orders.select(
        F.inline(
            F.array(
                build_adjustment("replaced.order_date", **old_month_effects),
                build_adjustment("order_date", **new_month_effects),
            )
        )
    )
    reported = raw_orders.select(utc_month("order_date"), revenue).toDF(
        "month", "reported"
    )
    amount_cols = ["reported", *RESTATEMENT_CAUSES]
    return (
        reported.unionByName(
            adjustments.filter("month IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("month")
        .agg(*(sum_money(name).alias(name) for name in amount_cols))
        .withColumn("restated", F.expr(" + ".join(amount_cols)))
    )


def profit_bridge(sales: Sales) -> DataFrame:
    """Break down each category's month-over-month profit change into volume, price and assortment effects.

    For a variant sold in both months, ``volume_effect`` is the change in units times the previous month's unit
    profit, rounded to cents, and ``price_effect`` is the remainder. All other variants make up ``assortment_effect``.
    """
    profit = subtract_money(
        "revenue", multiply_price("items_sold", "manufacturing_price")
    ).alias("profit")
    variant_sales = sales.by_month_and_variant()
    monthly_profit = materialize(
        variant_sales.select("month", "category", "variant_id", "items_sold", profit)
    )
    previous_profit = (
        monthly_profit.filter(
            F.col("month") < monthly_profit.agg(F.max("month")).scalar()
        )
        .withColumn("month", F.add_months("month", 1))
        .withColumnsRenamed({"items_sold": "sold_before", "profit": "profit_before"})
    )
    sold_in_both_months = F.expr("items_sold > 0 AND sold_before > 0")
    volume_cents = F.expr(
        "rint(rint(profit_before * 100D) * (items_sold - sold_before) / sold_before)"
    )
    profit_change = subtract_money(sum_money("profit"), sum_money("profit_before"))
    volume_effect = to_money(
        F.sum(F.when(sold_in_both_months, volume_cents.cast("decimal(24,0)")))
        * Decimal("0.01")
    )
    like_for_like_change = sum_money(
        F.when(sold_in_both_months, F.col("profit") - F.col("profit_before"))
    )
    return (
        monthly_profit.join(
            previous_profit, ["month", "category", "variant_id"], "full"
        )
        .groupBy("month", "category")
        .agg(
            sum_money("profit_before").alias("profit_before"),
            volume_effect.alias("volume_effect"),
            subtract_money(like_for_like_change, volume_effect).alias("price_effect"),
            subtract_money(profit_change, like_for_like_change).alias(
                "assortment_effect"
            ),
            sum_money("profit").alias("profit"),
        )
    )


def _revenue_contribution(status_col: str, total_col: str) -> Column:
    """Return a raw order's total if the order is paid and the total is positive, otherwise 0."""
    return F.when(
        F.col(status_col).isin(*PAID_STATUSES) & (F.col(total_col) > 0),
        F.col(total_col),
    ).otherwise(0)
