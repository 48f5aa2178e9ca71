"""Ingest the order change feed into the raw layer, as an append-only change log and as a current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tallyhouse.operators.keys import get_superseding_records
from tallyhouse.sources.schemas import ID, SCHEMAS
from tallyhouse.streaming.runner import MicroBatch, StreamRunner

LIVE_ORDERS_SCHEMA = StructType([*SCHEMAS["orders"], StructField("last_change_id", ID)])


def land_changes(changes: DataFrame, runner: StreamRunner) -> DataFrame:
    """Append each change to ``raw.order_changes`` once, however often and however late it is delivered."""
    change_log = runner.warehouse.table("raw.order_changes").create(changes.schema)
    runner.run(
        "land_changes",
        changes,
        lambda batch: batch.append_new(change_log, batch.rows, "change_id"),
    )
    return change_log.read()


def merge_changes(
    changes: DataFrame, orders_path: str, runner: StreamRunner
) -> DataFrame:
    """Keep the newest version of each order in ``raw.live_orders``, which starts as the files at ``orders_path``.

    A row remembers the change that wrote it, so an older version that arrives later cannot overwrite it.
    """
    orders = runner.warehouse.table("raw.live_orders").adopt(
        orders_path, LIVE_ORDERS_SCHEMA
    )

    def upsert_batch(batch: MicroBatch) -> None:
        upserts = get_superseding_records(
            orders.read_near(batch.rows, "id"),
            batch.rows,
            "id",
            ["updated_at", "last_change_id"],
        )
        batch.merge(orders, upserts.drop("replaced"), "id")

    order_versions = changes.withColumnRenamed("change_id", "last_change_id").select(
        *LIVE_ORDERS_SCHEMA.names
    )
    runner.run("merge_changes", order_versions, upsert_batch)
    return orders.read()
