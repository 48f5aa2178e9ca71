"""Streaming sales aggregates: daily revenue from order changes and hourly demand from line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.amounts import STORED_TOTAL_TYPE, non_negative, zero_if_null
from tallyhouse.functions.dates import utc_day, utc_hour
from tallyhouse.functions.shop import VERSION_ORDER, is_paid
from tallyhouse.operators.keys import get_latest_records, get_superseding_records
from tallyhouse.scratch import materialize
from tallyhouse.streaming.runner import MicroBatch, StreamRunner

DAILY_SALES_SCHEMA = (
    "sale_date date, orders_count bigint, paid_orders bigint, revenue decimal(38,2)"
)
HOURLY_DEMAND_SCHEMA = "hour_start timestamp, category string, line_count bigint, units bigint, amount decimal(38,2)"


def live_sales_daily(changes: DataFrame, runner: StreamRunner) -> DataFrame:
    """Count every order once, in its newest version, in ``live.sales_daily``.

    A newer version first takes back what the one before it added, which may have been on another day.
    """
    contributions = changes.select(
        "id",
        *VERSION_ORDER,
        utc_day("order_date").alias("sale_date"),
        is_paid().cast("int").alias("paid_orders"),
        zero_if_null(
            F.when(is_paid(), non_negative("total_amount", STORED_TOTAL_TYPE))
        ).alias("revenue"),
    )
    daily_sales = runner.warehouse.table("live.sales_daily").create(
        StructType.fromDDL(DAILY_SALES_SCHEMA)
    )
    state = runner.warehouse.table("state.counted_versions").create(
        contributions.schema
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(state):
            return
        previous = state.read_near(batch.rows, "id").join(
            batch.rows.select("id").distinct(), "id"
        )
        staged = state.appended(
            get_superseding_records(
                get_latest_records(previous, "id", VERSION_ORDER),
                batch.rows,
                "id",
                VERSION_ORDER,
            )
        )
        superseded = staged.rows.select("replaced.*").filter("id IS NOT NULL")
        batch.add_up(
            daily_sales,
            _apply_sign(staged.rows, 1).union(_apply_sign(superseded, -1)),
            ["sale_date"],
        )
        # Commit state last: a replay must see the same previous versions until the totals include this batch.
        staged.publish(batch=batch.id)

    runner.run("sales_daily", contributions, process_batch)
    return daily_sales.read()


def _apply_sign(contributions: DataFrame, sign: int) -> DataFrame:
    return contributions.selectExpr(
        "sale_date",
        f"{sign} AS orders_count",
        f"{sign} * paid_orders AS paid_orders",
        f"{sign} * revenue AS revenue",
    )


def live_category_hourly(
    items: DataFrame, catalog: DataFrame, runner: StreamRunner
) -> DataFrame:
    """Add staged lines of any status to ``live.category_hourly``. Those not in ``catalog`` have no category."""
    hourly_demand = runner.warehouse.table("live.category_hourly").create(
        StructType.fromDDL(HOURLY_DEMAND_SCHEMA)
    )
    # Materialize the lookup once to avoid recomputing it for every batch.
    categories = materialize(catalog.select("variant_id", "category"))

    def process_batch(batch: MicroBatch) -> None:
        batch.add_up(
            hourly_demand,
            batch.rows.join(categories, "variant_id", "left"),
            ["hour_start", "category"],
        )

    lines = items.withColumn("hour_start", utc_hour("created_at")).selectExpr(
        "hour_start",
        "variant_id",
        "1 AS line_count",
        "quantity AS units",
        "total_price AS amount",
    )
    runner.run("category_hourly", lines, process_batch)
    return hourly_demand.read()
