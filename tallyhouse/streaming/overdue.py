"""Alerts for orders that stay pending too long, based on the latest event time seen rather than processing time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MICROS_PER_HOUR, micros_between
from tallyhouse.session import run_concurrently
from tallyhouse.streaming.runner import MicroBatch, StreamRunner


def alert_on_overdue_orders(
    changes: DataFrame, runner: StreamRunner, allowed_hours: float
) -> DataFrame:
    """Keep in ``live.overdue_orders`` the orders that did not leave 'pending' within the time allowed.

    Each batch reviews the orders that it mentions, and those whose deadline its changes move the clock past.
    A late change that shows an order was resolved in time therefore withdraws the alert.
    """
    status_events = changes.selectExpr(
        "id AS order_id",
        "if(status = 'pending', updated_at, NULL) AS pending_since",
        "if(status <> 'pending', updated_at, NULL) AS resolved_at",
    )
    alerts = runner.warehouse.table("live.overdue_orders").create(status_events.schema)
    milestones = runner.warehouse.table("state.order_milestones").create(
        status_events.schema
    )
    allowed_micros = round(allowed_hours * MICROS_PER_HOUR)
    pending_since = F.col("pending_since")

    def process_batch(batch: MicroBatch) -> None:
        max_event_time, _ = run_concurrently(
            runner.warehouse.spark,
            lambda: batch.rows.selectExpr(
                "max(unix_micros(coalesce(pending_since, resolved_at)))"
            ).first()[0],
            lambda: batch.append(milestones, _get_earliest_timestamps(batch.rows)),
        )
        if max_event_time is None or batch.is_in(alerts):
            return
        # An order is due if it became pending at or before ``cutoff``.
        candidates, cutoff, previous_cutoff = (
            batch.rows,
            max_event_time - allowed_micros,
            alerts.notes.get("due_up_to"),
        )
        if previous_cutoff is not None:
            cutoff = max(cutoff, previous_cutoff)
            newly_due = pending_since.between(
                *(
                    F.timestamp_micros(F.lit(bound))
                    for bound in (previous_cutoff, cutoff)
                )
            )
            candidates = candidates.union(milestones.read().filter(newly_due))
        order_ids = candidates.select("order_id").distinct()
        is_due = pending_since <= F.timestamp_micros(F.lit(cutoff))
        resolved_on_time = F.coalesce(
            micros_between(pending_since, "resolved_at") <= allowed_micros, F.lit(False)
        )
        order_times = _get_earliest_timestamps(
            milestones.read_near(candidates, "order_id").join(order_ids, "order_id")
        )
        existing_alerts = alerts.read_near(candidates, "order_id").join(
            order_ids, "order_id", "left_semi"
        )
        staged_alerts = alerts.merged(
            order_times.filter(is_due & ~resolved_on_time),
            "order_id",
            deleting=existing_alerts,
        )
        staged_alerts.publish(batch=batch.id, due_up_to=cutoff)

    runner.run("overdue_orders", status_events, process_batch)
    return alerts.read()


def _get_earliest_timestamps(status_events: DataFrame) -> DataFrame:
    return status_events.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in ("pending_since", "resolved_at"))
    )
