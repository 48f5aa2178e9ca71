"""Operators for daily time series, whose size depends on the date range rather than the data volume."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize


def aggregate_lagged_days(
    daily_df: DataFrame, date_col: str, lags: Iterable[int], *aggregates: Column
) -> DataFrame:
    """Aggregate the rows from ``lags`` days earlier for every date in the input range, including missing dates.

    Aggregates can read each row's lag from ``days_back``, and the result has a zero-based ``day_number``. Each
    row is exploded to its target dates, which avoids an unpartitioned window over the whole series.
    """
    daily_df = materialize(daily_df)
    date_range = daily_df.agg(
        F.sequence(F.min(date_col), F.max(date_col)).alias("days")
    )
    date_spine = date_range.select(F.posexplode("days").alias("day_number", date_col))
    lagged = daily_df.withColumn(
        "days_back", F.expr(f"explode(array({', '.join(map(str, lags))}))")
    )
    shifted = lagged.withColumn(
        date_col, F.date_add(date_col, "days_back")
    ).unionByName(date_spine, allowMissingColumns=True)
    return (
        shifted.groupBy(date_col)
        .agg(F.max("day_number").alias("day_number"), *aggregates)
        .filter("day_number IS NOT NULL")
    )
