"""Daily demand forecast per category, modelled as level times weekday factor times seasonal factor.

Weekday and seasonal factors are estimated across all categories, where the signal is strongest, and the level is
estimated per category. All three use the full history. They average square-root-transformed units to dampen
outliers, because one wholesale order can double a day's sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.layers.sales import Sales
from tallyhouse.reports.kpis import category_daily
from tallyhouse.scratch import materialize

BASELINE_DAYS = 28
# Exponential decay time constant: a day's weight in the level drops by a factor of e over this many days.
MEMORY_DAYS = 14
# Exactly 52 weeks, so that year-over-year comparisons align on the weekday.
YEAR_DAYS = 364
# Smoothing units added to each daily total, which shrink the factors towards 1 when sales are sparse.
PRIOR_UNITS = 10


def forecast_demand(sales: Sales, cutoff: date, horizon_days: int) -> DataFrame:
    """Forecast units per category and day starting at ``cutoff``, with the recent daily mean as ``baseline``."""
    daily_sales = category_daily(sales.before(cutoff)).withColumn(
        "day", F.date_diff("sale_date", F.lit(cutoff))
    )
    history = materialize(daily_sales.select("category", "day", "items_sold"))
    daily_series = materialize(_build_daily_series(history))
    weekday_factors = daily_series.select("weekday", "weekday_factor").distinct()
    horizon = _compute_category_levels(history, daily_series).selectExpr(
        "*", f"explode(sequence(0, {horizon_days - 1})) AS day"
    )
    return (
        horizon.withColumns({"weekday": F.expr("day % 7"), "week": F.expr("day div 7")})
        .join(weekday_factors, "weekday", "left")
        .join(_compute_seasonal_factors(daily_series, horizon_days), "week", "left")
        .fillna(1.0, ["weekday_factor", "seasonal_factor"])
        .withColumn(
            "forecast", F.expr("pow(level * weekday_factor * seasonal_factor, 2)")
        )
        .select(
            "category",
            F.date_add(F.lit(cutoff), "day").alias("sale_date"),
            "baseline",
            "forecast",
        )
    )


def _build_daily_series(history: DataFrame) -> DataFrame:
    """Build a gap-filled daily series across all categories, ending just before the cutoff (day 0).

    ``adjusted`` is the square root of the smoothed units, divided by the day's ``weekday_factor``.
    """
    day_range = history.selectExpr("sequence(min(day), -1) AS days")
    date_spine = day_range.selectExpr("explode(days) AS day", "0 AS items_sold")
    sqrt_units = F.sqrt(F.greatest(F.sum("items_sold"), F.lit(0)) + PRIOR_UNITS).alias(
        "root"
    )
    daily_totals = (
        date_spine.union(history.drop("category"))
        .groupBy("day", F.expr("pmod(day, 7) AS weekday"))
        .agg(sqrt_units)
    )
    weekday_means = daily_totals.groupBy("weekday").agg(F.avg("root").alias("mean"))
    factors = weekday_means.select(
        "weekday",
        (F.col("mean") / daily_totals.agg(F.avg("root")).scalar()).alias(
            "weekday_factor"
        ),
    )
    return daily_totals.join(factors, "weekday").withColumn(
        "adjusted", F.col("root") / F.col("weekday_factor")
    )


def _compute_seasonal_factors(daily_series: DataFrame, horizon_days: int) -> DataFrame:
    """Compute each forecast week's ratio to the level at the cutoff date, pooled over all previous years."""
    year_offsets = (
        f"explode(sequence(0, ({horizon_days - 1} - day) div {YEAR_DAYS})) AS years"
    )
    prior_years = (
        daily_series.selectExpr("*", year_offsets)
        .filter("years > 0")
        .withColumn("day", F.expr(f"day + years * {YEAR_DAYS}"))
    )
    weight = F.exp(F.col("day") / MEMORY_DAYS)
    level = F.sum(weight * F.col("adjusted")) / F.sum(weight)
    levels = prior_years.filter("day < 0").groupBy("years").agg(level.alias("level"))
    by_week = (
        prior_years.filter("day >= 0")
        .join(levels, "years")
        .groupBy(F.expr("day div 7 AS week"))
    )
    return by_week.agg((F.sum("adjusted") / F.sum("level")).alias("seasonal_factor"))


def _compute_category_levels(history: DataFrame, daily_series: DataFrame) -> DataFrame:
    """Compute each category's mean ``baseline`` and exponentially weighted ``level``. Days without sales count as 0."""
    weight = F.exp(F.col("day") / MEMORY_DAYS)
    category_totals = (
        history.join(daily_series, "day")
        .groupBy("category")
        .agg(
            F.expr(
                f"sum(if(day >= -{BASELINE_DAYS}, items_sold, 0)) / {BASELINE_DAYS} AS baseline"
            ),
            F.sum(
                weight * F.expr("sqrt(greatest(items_sold, 0)) / weekday_factor")
            ).alias("weighted"),
        )
    )
    return category_totals.select(
        "category",
        "baseline",
        (F.col("weighted") / daily_series.agg(F.sum(weight)).scalar()).alias("level"),
    )
