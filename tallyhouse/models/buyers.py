"""Repeat-purchase and revenue predictions for existing customers in the quarter after a cutoff date.

Training examples are built by shifting the cutoff back one quarter at a time. Each point-in-time *snapshot* holds
a customer's features as of that date, labelled with their orders in the following three months. Snapshots from
the same quarter of previous years let the model learn seasonality.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money
from tallyhouse.functions.dates import utc_midnight, utc_day
from tallyhouse.functions.shop import is_paid
from tallyhouse.layers.sales import filter_known_customers
from tallyhouse.scratch import materialize

QUARTER_DAYS = 91
# Exponential decay time constants: an order's weight drops by a factor of e over this many days.
SHORT_MEMORY_DAYS, LONG_MEMORY_DAYS = 30, 180
# Added to customer tenure so that a first order yesterday does not imply a rate of one order per day.
TENURE_SMOOTHING_DAYS = 30

# Expected orders per quarter at the customer's recent order rate; always strictly positive.
ORDER_RATE_EXPR = (
    f"1e-6 + {QUARTER_DAYS} * long_memory / {LONG_MEMORY_DAYS}"
    f" / (1 - exp(-(tenure + {TENURE_SMOOTHING_DAYS}) / {LONG_MEMORY_DAYS}))"
)

# No feature grows with order volume, so the model does not extrapolate for marketplace accounts. Each is scaled
# so that customers with the same rounded values can be binned into one training example.
FEATURES = {
    "silence": f"4 * log1p((recency - 1) * past_orders / (tenure + {TENURE_SMOOTHING_DAYS}))",
    "inexperience": "10 / past_orders",
    "newness": f"10 * {TENURE_SMOOTHING_DAYS} / (tenure + {TENURE_SMOOTHING_DAYS})",
    "momentum": "10 * short_memory / (long_memory + 1)",
    "same_season": "double(quarters_back % 4 = 0)",
}

# Pseudo-observations with an unchanged order rate, added to every fit. This prior dominates when history is sparse.
PRIOR_BUYERS = 20
# Number of orders at which a customer's average order value has the same weight as the global average.
ORDER_VALUE_PRIOR = 10


def predict_repeat_propensity(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the ``probability`` that each customer orders again, using logistic regression."""
    scored = _fit_and_score(
        build_snapshots(customers, orders, cutoff),
        family="binomial",
        features={"log_pace": "4 * ln(pace)", **FEATURES},
        label="int(later_orders > 0)",
        weight="1",
        prior="0.001 + 0.998 * (1 - exp(-pace))",
    )
    return scored.select(
        "customer_id", "past_orders", F.round("prediction", 6).alias("probability")
    )


def forecast_customer_value(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Compute ``predicted_revenue`` as expected orders times the customer's smoothed average order value.

    Expected orders come from a Poisson regression that uses the recent order rate as exposure.
    """
    snapshots = build_snapshots(customers, orders, cutoff)
    scored = _fit_and_score(
        snapshots,
        family="poisson",
        features=FEATURES,
        label="later_orders / pace",
        weight="pace",
        prior="1D",
    )
    global_avg = (
        snapshots.filter("quarters_back = 0")
        .selectExpr("double(sum(past_revenue)) / sum(past_orders)")
        .scalar()
    )
    order_value = (F.col("past_revenue") + global_avg * ORDER_VALUE_PRIOR) / (
        F.col("past_orders") + ORDER_VALUE_PRIOR
    )
    predicted_revenue = F.round(F.col("pace") * F.col("prediction") * order_value, 4)
    return scored.select(
        "customer_id", "past_revenue", predicted_revenue.alias("predicted_revenue")
    )


def build_snapshots(customers: DataFrame, orders: DataFrame, cutoff: date) -> DataFrame:
    """Build one snapshot row per customer and ``quarters_back``, using only orders before ``cutoff``.

    ``past_revenue`` is summed only for the snapshot at the cutoff itself.
    """

    def days_before_cutoff(quarters: str) -> Column:
        return F.expr(
            f"datediff(DATE '{cutoff}', add_months(DATE '{cutoff}', -3 * ({quarters})))"
        )

    max_quarters = f"int(months_between(DATE '{cutoff}', day) / 3) + 1"
    history = (
        orders.filter(is_paid() & (F.col("order_date") < utc_midnight(cutoff)))
        .withColumn("day", utc_day("order_date"))
        .selectExpr(
            "*",
            f"datediff(DATE '{cutoff}', day) AS placed",
            f"explode(sequence(0, {max_quarters})) AS quarters_back",
        )
        # The snapshot date and the end of its label window, both in days before the cutoff.
        .withColumns(
            {
                "taken": days_before_cutoff("quarters_back"),
                "quarter_end": days_before_cutoff("quarters_back - 1"),
            }
        )
        .filter("placed > quarter_end")
        # Null for orders in the label window, so they do not leak into the features.
        .withColumn("age", F.expr("if(placed > taken, placed - taken, NULL)"))
    )
    snapshots = history.groupBy("customer_id", "quarters_back").agg(
        F.count("age").alias("past_orders"),
        sum_money(F.expr("if(quarters_back = 0, total_amount, NULL)")).alias(
            "past_revenue"
        ),
        F.min("age").alias("recency"),
        F.max("age").alias("tenure"),
        F.sum(F.exp(F.col("age") / -SHORT_MEMORY_DAYS)).alias("short_memory"),
        F.sum(F.exp(F.col("age") / -LONG_MEMORY_DAYS)).alias("long_memory"),
        F.count_if(F.col("age").isNull()).alias("later_orders"),
    )
    return materialize(
        filter_known_customers(
            snapshots.filter("past_orders > 0"), customers
        ).withColumn("pace", F.expr(ORDER_RATE_EXPR))
    )


def _fit_and_score(
    snapshots: DataFrame,
    family: str,
    features: dict[str, str],
    label: str,
    weight: str,
    prior: str,
) -> DataFrame:
    """Fit a GLM on historical snapshots and return the cutoff snapshots with a ``prediction`` column.

    Similar snapshots are binned into one weighted example. This yields a few thousand examples regardless of
    customer count, so the snapshots are scanned once rather than on every solver iteration.
    """
    features_df = snapshots.withColumns(
        {name: F.expr(formula) for name, formula in features.items()}
    )
    feature_vector = array_to_vector(F.array(*features))
    scoring_df = features_df.filter("quarters_back = 0")
    if not (num_customers := scoring_df.count()):
        return scoring_df.withColumn("prediction", F.expr(prior))
    training_df = materialize(
        features_df.selectExpr(
            "*",
            f"if(quarters_back > 0, {label}, {prior}) AS label",
            f"if(quarters_back > 0, {weight}, {PRIOR_BUYERS / num_customers}D) AS share",
        )
        .groupBy(*(F.rint(name).alias(f"rounded_{name}") for name in features))
        .agg(
            *(
                F.expr(f"sum(share * {name}) / sum(share) AS {name}")
                for name in ("label", *features)
            ),
            F.expr("sum(share) AS weight"),
        )
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-3, tol=1e-3
    )
    return regression.fit(training_df.withColumn("features", feature_vector)).transform(
        scoring_df.withColumn("features", feature_vector)
    )
