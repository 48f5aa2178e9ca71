"""Streaming data quality checks on the order feed, run on arrival rather than after the next warehouse run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tallyhouse.functions.dates import MICROS_PER_HOUR, micros_between, utc_day
from tallyhouse.functions.shop import ORDER_STATUSES
from tallyhouse.quality.quarantine import concat_matching_labels
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import build_schema
from tallyhouse.streaming.runner import MicroBatch, StreamRunner, get_new_records


def monitor_quality(
    changes: DataFrame, runner: StreamRunner, late_after_hours: float
) -> DataFrame:
    """Count bad and late changes per day of delivery in ``live.feed_quality``, and quarantine the bad ones.

    A change that is delivered again adds to ``rows_received`` and to nothing else.
    """
    violations = _violation_conditions()
    metric_conditions = {
        "changes": F.lit(True),
        **violations,
        "bad_changes": F.col("reasons") != "",
        "late_changes": micros_between("updated_at", "extracted_at")
        > round(late_after_hours * MICROS_PER_HOUR),
    }
    checked_changes = changes.withColumn("reasons", concat_matching_labels(violations))
    schema = build_schema(
        extract_day=DateType(),
        rows_received=LongType(),
        **dict.fromkeys(metric_conditions, LongType()),
    )
    metrics = runner.warehouse.table("live.feed_quality").create(schema)
    quarantine = runner.warehouse.table("quarantine.order_changes").create(
        checked_changes.schema
    )
    seen_ids = runner.warehouse.table("state.checked_changes").create(
        build_schema(change_id=LongType())
    )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(seen_ids):
            return
        flags = (
            condition.cast("int").alias(name)
            for name, condition in metric_conditions.items()
        )
        flagged_changes = batch.rows.select(
            "change_id", utc_day("extracted_at").alias("extract_day"), *flags
        )
        staged_changes, _ = run_concurrently(
            runner.warehouse.spark,
            lambda: seen_ids.appended(
                get_new_records(flagged_changes, seen_ids, "change_id")
            ),
            lambda: batch.append_new(
                quarantine, batch.rows.filter("reasons <> ''"), "change_id"
            ),
        )
        received = flagged_changes.selectExpr("extract_day", "1 AS rows_received")
        batch.add_up(
            metrics,
            received.unionByName(staged_changes.rows, allowMissingColumns=True),
            ["extract_day"],
        )
        # Commit state last: a replay of this batch must see the same changes as new until the metrics include them.
        staged_changes.publish(batch=batch.id)

    runner.run("monitor_quality", checked_changes, process_batch)
    return metrics.read()


def _violation_conditions() -> dict[str, Column]:
    return {
        "null_totals": F.col("total_amount").isNull(),
        "negative_totals": F.col("total_amount") < 0,
        "bad_statuses": ~F.col("status").isin(*ORDER_STATUSES),
        "bad_customers": F.col("customer_id") <= 0,
    }
