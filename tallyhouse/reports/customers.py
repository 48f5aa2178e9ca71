"""Customer segmentation, retention and purchase frequency reports. Only paid orders of staged customers count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import MONEY_TYPE, safe_divide, sum_money
from tallyhouse.functions.dates import (
    MICROS_PER_DAY,
    micros_between,
    calendar_months_between,
    utc_day,
    utc_month,
)
from tallyhouse.functions.shop import age_group, is_paid
from tallyhouse.layers.sales import (
    filter_known_customers,
    aggregate_purchases_by_customer,
)
from tallyhouse.operators.ordering import SlicedWindows, GroupWindows, apply_per_group
from tallyhouse.reports.kpis import with_lifetime_value
from tallyhouse.scratch import materialize

TOP_SCORE = 5


def segment_cube(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate customers, buyers and revenue by country and age group. A null dimension marks a subtotal."""
    count_exprs = {
        "customers": F.count("*"),
        "buyers": F.count_if(F.col("paid_orders") >= 1),
        "repeat_customers": F.count_if(F.col("paid_orders") >= 2),
        "paid_orders": F.sum("paid_orders"),
    }
    revenue = sum_money("revenue").alias("revenue")
    segments = with_lifetime_value(customers, orders).groupBy(
        "country", age_group().alias("age_group")
    )
    # Pre-aggregate by segment, because the cube expands each input row into four.
    segment_totals = segments.agg(
        *(expr.alias(name) for name, expr in count_exprs.items()), revenue
    )
    return segment_totals.cube("country", "age_group").agg(
        *(F.sum(name).alias(name) for name in count_exprs), revenue
    )


def rfm_scores(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to 5, based on the share of buyers ranked lower."""
    buyers = filter_known_customers(
        aggregate_purchases_by_customer(orders), customers
    ).withColumn("last_order_day", utc_day("last_order_date"))
    buyers = materialize(
        buyers.select("customer_id", "last_order_day", "paid_orders", "revenue")
    )
    measures = {
        "recency_score": F.unix_date("last_order_day"),
        "frequency_score": F.col("paid_orders"),
        "monetary_score": F.col("revenue"),
    }
    scores = dict.fromkeys(measures, F.lit(1))
    for name, score, threshold in sorted(_score_thresholds(buyers, measures).collect()):
        scores[name] = F.when(measures[name] >= threshold, score).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)


def _score_thresholds(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Return the exact minimum value for each score, with at most five rows per measure."""
    values = df.select(
        *(value.cast(MONEY_TYPE).alias(name) for name, value in measures.items())
    )
    value_counts = (
        values.unpivot([], None, "measure", "value").groupBy("measure", "value").count()
    )
    cumulative_counts = SlicedWindows(["measure"]).with_running_totals(
        value_counts, ["value"], {"seen": F.col("count")}
    )
    score = F.expr(f"1 + {TOP_SCORE} * (seen - count) div seen_overall")
    return cumulative_counts.groupBy("measure", score).agg(F.min("value"))


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue by first-purchase cohort, omitting months with no purchases."""
    customer_months = orders.filter(is_paid()).groupBy(
        "customer_id", utc_month("order_date").alias("month")
    )
    monthly_activity = filter_known_customers(
        customer_months.agg(F.sum("total_amount").alias("revenue")), customers
    )
    # In both windows, each partition has at most one row per month.
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        monthly_activity.withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            "revenue",
            safe_divide(F.sum("revenue").over(cohort_window), "cohort_size").alias(
                "cumulative_value"
            ),
        )
    )


def customer_lifecycle(
    customers: DataFrame, orders: DataFrame, lapse_months: int
) -> DataFrame:
    """Count customers by month and lifecycle state. Customers are ``active`` if they bought within ``lapse_months``.

    Each month's buyers are ``new``, ``retained`` if still active, or otherwise ``won_back``. A customer counts as
    ``lapsed`` in the month their active period expires. The series ends at the last month with a purchase.
    """
    customer_months = (
        orders.filter(is_paid())
        .select("customer_id", utc_month("order_date").alias("month"))
        .distinct()
    )
    # Each window partition has at most one row per month.
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month = F.col("month")
    gaps = {
        "since": calendar_months_between(F.lag(month).over(customer_window), month),
        "until": calendar_months_between(month, F.lead(month).over(customer_window)),
    }
    # Pre-aggregate equivalent customer-months before exploding them into one row per month they affect.
    activity_groups = (
        filter_known_customers(customer_months, customers)
        .withColumns(gaps)
        .groupBy(
            "month",
            F.expr(f"since <= {lapse_months} AS was_active"),
            F.expr(f"least(until - 1, {lapse_months}) AS reach"),
        )
    )
    exploded = activity_groups.count().withColumn(
        "later", F.explode(F.sequence(F.lit(0), "reach"))
    )
    state_conditions = {
        "new": "later = 0 AND was_active IS NULL",
        "retained": "later = 0 AND was_active",
        "won_back": "later = 0 AND NOT was_active",
        "lapsed": f"later = {lapse_months}",
        "active": f"later < {lapse_months}",
    }
    count_exprs = (
        F.expr(f"sum(if({condition}, count, 0))").alias(name)
        for name, condition in state_conditions.items()
    )
    series = materialize(
        exploded.groupBy(F.add_months("month", "later").alias("month")).agg(
            *count_exprs
        )
    )
    return series.filter(
        month
        <= series.filter("new + retained + won_back > 0").agg(F.max("month")).scalar()
    )


def purchase_intervals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each repeat customer's first, mean, exact median and maximum interval between orders, in days."""
    paid = orders.filter(is_paid()).select("customer_id", "order_date", "order_id")
    return filter_known_customers(
        apply_per_group(paid, ["customer_id"], _aggregate_purchase_intervals), customers
    )


def _aggregate_purchase_intervals(paid: DataFrame, windows: GroupWindows) -> DataFrame:
    lagged_orders = windows.with_previous(
        paid, ["order_date", "order_id"], "order_date", "previous"
    )
    gaps = lagged_orders.filter("previous IS NOT NULL").withColumn(
        "gap", micros_between("previous", "order_date")
    )
    stats_in_micros = {
        "first_gap_days": micros_between(F.min("previous"), F.min("order_date")),
        "mean_gap_days": F.sum("gap") / F.count("*"),
        "median_gap_days": F.avg(F.when(F.col("is_middle"), F.col("gap"))),
        "max_gap_days": F.max("gap"),
    }
    stats_in_days = [
        (micros / MICROS_PER_DAY).alias(name)
        for name, micros in stats_in_micros.items()
    ]
    gaps_with_median_flag = windows.with_middle(gaps, ["gap", "order_id"], F.lit(1))
    return gaps_with_median_flag.groupBy("customer_id").agg(
        (F.count("*") + 1).alias("paid_orders"), *stats_in_days
    )
