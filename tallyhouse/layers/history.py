"""Order status history (SCD Type 2) built from the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.shop import VERSION_ORDER
from tallyhouse.operators.ordering import GroupWindows, apply_per_group


def build_status_history(changes: DataFrame) -> DataFrame:
    """Collapse an order's consecutive changes with the same status into one row, valid until the next status."""
    return apply_per_group(
        changes.select("id", "status", *VERSION_ORDER), ["id"], _aggregate_status_runs
    )


def _aggregate_status_runs(changes: DataFrame, windows: GroupWindows) -> DataFrame:
    lagged_df = windows.with_previous(
        changes.distinct(), VERSION_ORDER, "status", "previous_status"
    )
    status_changed = ~F.col("status").eqNullSafe(F.col("previous_status"))
    runs_df = windows.with_running_totals(
        lagged_df, VERSION_ORDER, {"run": status_changed.cast("int")}
    )
    # Emit each change for its own run and the previous one, since a status transition also closes the previous run.
    stacked_df = runs_df.select(
        "id",
        "updated_at",
        (status_changed & (F.col("run") > 1)).alias("ends_a_run"),
        F.expr(
            "stack(2, run, status, true, run - 1, previous_status, false) AS (version, status, is_own)"
        ),
    )
    return (
        stacked_df.filter("is_own OR ends_a_run")
        .groupBy(
            F.col("id").alias("order_id"),
            F.col("version").cast("int").alias("version"),
            "status",
        )
        .agg(
            F.expr("min(updated_at) FILTER (WHERE is_own) AS valid_from"),
            F.expr("min(updated_at) FILTER (WHERE NOT is_own) AS valid_to"),
            F.count_if("is_own").alias("changes"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )
