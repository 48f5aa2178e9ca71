"""Streaming join of orders and their line items, which may arrive in either order."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.amounts import to_money, zero_if_null
from tallyhouse.functions.dates import MICROS_PER_HOUR, micros_between
from tallyhouse.operators.ids import pack_ids, with_membership
from tallyhouse.scratch import materialized
from tallyhouse.session import run_concurrently
from tallyhouse.settings import MATCHED_ROWS_PER_TASK
from tallyhouse.streaming.runner import MicroBatch, StreamRunner

PARTITIONS = "spark.sql.shuffle.partitions"
COALESCING = "spark.sql.adaptive.coalescePartitions.enabled"
VERDICT_SCHEMA = """
    order_id bigint, entered_at timestamp, total_amount decimal(12,2),
    lines_in_time bigint, line_total decimal(38,2), total_matches boolean
"""


def match_orders_with_lines(
    orders: DataFrame, items: DataFrame, runner: StreamRunner, within_hours: float
) -> DataFrame:
    """Keep in ``live.order_verdicts`` whether each total equals the lines entered soon enough after the order.

    An order has a verdict from the moment it arrives, and later lines revise it. Only a line that comes
    before its order is stored, until that order picks it up.
    """
    headers = orders.selectExpr(
        "id AS order_id", "created_at AS entered_at", "total_amount"
    )
    lines = items.select("order_id", "created_at", "total_price")
    verdicts = runner.warehouse.table("live.order_verdicts").create(
        StructType.fromDDL(VERDICT_SCHEMA)
    )
    early_lines = runner.warehouse.table("state.early_lines").create(lines.schema)

    def buffer_early_lines(
        batch: MicroBatch, new_lines: DataFrame, known_orders: DataFrame
    ) -> None:
        with materialized(pack_ids(known_orders, "order_id")) as known_ids:
            flagged_lines = with_membership(
                new_lines, "order_id", known_ids, "has_order"
            )
            batch.append(
                early_lines, flagged_lines.filter("NOT has_order").drop("has_order")
            )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(verdicts):
            return
        _tune_shuffle_partitions(batch, runner.warehouse.spark)
        new_orders = batch.rows.filter("is_order").select(*headers.columns)
        new_lines = batch.rows.filter("NOT is_order").select(*lines.columns)
        known_orders = verdicts.read_near(batch.rows, "order_id").unionByName(
            new_orders, allowMissingColumns=True
        )
        had_buffered_lines = bool(early_lines.version.folders)
        matched_lines = early_lines.read_near(new_orders, "order_id").join(
            new_orders, "order_id", "left_semi"
        )
        events = batch.rows.select("is_order", *lines.columns).unionByName(
            matched_lines, allowMissingColumns=True
        )
        staged_verdicts, _ = run_concurrently(
            runner.warehouse.spark,
            lambda: verdicts.merged(
                _update_verdicts(known_orders, events, within_hours), "order_id"
            ),
            lambda: buffer_early_lines(batch, new_lines, known_orders),
        )
        staged_verdicts.publish(batch=batch.id)
        # Evict matched lines only after the verdicts commit. Any left behind by a failure are never matched again.
        if had_buffered_lines:
            early_lines.deleted(
                matched_lines.select("order_id").distinct(), "order_id"
            ).publish()

    orders_and_lines = headers.withColumn("is_order", F.lit(True)).unionByName(
        lines.withColumn("is_order", F.lit(False)), allowMissingColumns=True
    )
    runner.run("match_orders_with_lines", orders_and_lines, process_batch)
    return verdicts.read().drop("entered_at", "total_amount")


def _tune_shuffle_partitions(batch: MicroBatch, spark: SparkSession) -> None:
    """Scale shuffle partitions to the batch's row count. Only the stream's cloned session is modified.

    Spark would size partitions by shuffle bytes, but these rows need many times that space to sort and aggregate.
    """
    num_partitions = ceil(batch.rows.count() / MATCHED_ROWS_PER_TASK.of(spark))
    stream_session = batch.rows.sparkSession
    stream_session.conf.set(
        PARTITIONS, max(num_partitions, int(spark.conf.get(PARTITIONS)))
    )
    stream_session.conf.set(
        COALESCING, "false" if num_partitions > 1 else spark.conf.get(COALESCING)
    )


def _update_verdicts(
    known_orders: DataFrame, events: DataFrame, within_hours: float
) -> DataFrame:
    """Return updated verdicts for orders whose header or on-time lines appear in ``events``."""
    in_window = micros_between("entered_at", "created_at").between(
        0, round(within_hours * MICROS_PER_HOUR)
    )
    return (
        events.join(known_orders, "order_id")
        .filter(F.col("is_order") | in_window)
        .groupBy(*known_orders.columns)
        .agg(
            F.count("created_at").alias("more"),
            F.sum("total_price").alias("more_total"),
        )
        .withColumn("lines_in_time", zero_if_null("lines_in_time") + F.col("more"))
        .withColumn(
            "line_total",
            to_money(zero_if_null("line_total") + zero_if_null("more_total")),
        )
        .withColumn(
            "total_matches", F.col("total_amount").eqNullSafe(F.col("line_total"))
        )
        .select(*known_orders.columns)
    )
