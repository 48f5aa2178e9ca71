"""Change feed (CDC) ingestion by delivery time, so that late-arriving changes are not missed.

Each run reads deliveries from the table's watermark (inclusive) to its cut-off (exclusive). The watermark and run
number are stored in the raw table's ``notes`` and committed atomically with its rows. Each row records the change
that wrote it, so a late-arriving version never overwrites a newer one.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import micros_to_datetime, parse_timestamp
from tallyhouse.functions.shop import VERSION_ORDER
from tallyhouse.operators.ids import pack_ids, exclude_packed_ids
from tallyhouse.operators.keys import get_latest_records, get_superseding_records
from tallyhouse.scratch import materialize, materialized
from tallyhouse.sources.export import Export
from tallyhouse.sources.schemas import COUNT, ID, INSTANT, build_schema
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

# Default cut-offs that split the deliveries into runs.
CUT_OFFS = ("2025-01-11", "2025-01-21")

FEEDS = {"orders": "order_changes", "order_items": "order_item_changes"}
# Metadata about the change that last wrote a raw row. Unlike orders, lines have no update timestamp of their own.
ORDER_METADATA_SCHEMA = build_schema(last_change_id=ID, last_run=COUNT)
LINE_METADATA_SCHEMA = build_schema(
    last_change_id=ID, last_run=COUNT, last_updated_at=INSTANT
)


def ingest_order_deliveries(
    orders: Table, export: Export, cut_off: str | None = None
) -> None:
    """Merge the order changes delivered before ``cut_off``, or all available changes if it is omitted."""
    changes, notes = _read_deliveries(
        orders.add_columns(ORDER_METADATA_SCHEMA), export, "orders", cut_off
    )
    latest_changes = get_superseding_records(
        orders.read_near(changes, "id"), changes, "id", ["updated_at", "last_change_id"]
    )
    orders.merged(
        _filter_unapplied_changes(latest_changes).select(*orders.schema.names), "id"
    ).publish(**notes)


def ingest_line_deliveries(
    lines: Table, warehouse: Warehouse, export: Export, cut_off: str | None = None
) -> None:
    """Merge the line changes delivered before ``cut_off``, skipping those written before the table's snapshot.

    Deletes are kept as tombstones in ``state.deleted_lines`` and take precedence over late-arriving older versions.
    """
    version_columns = ["last_updated_at", "last_change_id"]
    delivered, notes = _read_deliveries(
        lines.add_columns(LINE_METADATA_SCHEMA), export, "order_items", cut_off
    )
    changes = delivered.filter(
        F.col("updated_at") >= _get_extracted_at(lines, export)
    ).withColumnRenamed("updated_at", version_columns[0])
    change_metadata = changes.select("id", *version_columns, "is_deleted")
    tombstone_table = warehouse.table("state.deleted_lines").create(
        change_metadata.schema
    )
    tombstones = tombstone_table.read_near(changes, "id").join(
        changes, "id", "left_semi"
    )
    versions = changes.unionByName(tombstones, allowMissingColumns=True)
    with materialized(
        _filter_unapplied_changes(
            get_superseding_records(
                lines.read_near(changes, "id"), versions, "id", version_columns
            )
        )
    ) as net_changes:
        # Write tombstones first, because appending them again on a retry is harmless.
        tombstone_table.append(
            net_changes.filter("is_deleted").select(*change_metadata.columns)
        )
        upserts = net_changes.filter("NOT is_deleted").select(*lines.schema.names)
        lines.merged(
            upserts, "id", deleting=net_changes.filter("is_deleted AND was_stored")
        ).publish(**notes)


@dataclass(frozen=True)
class ReplayedExport:
    """The shop's current state: the ``export`` snapshot with all changes delivered since then applied.

    Each feed is replayed once, when its table is first read. Create a new instance to pick up later deliveries.
    """

    export: Export
    _replayed: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def extracted_at(self) -> str:
        return self.export.extracted_at

    def read(self, table: str) -> DataFrame:
        if table not in FEEDS:
            return self.export.read(table)
        if table not in self._replayed:
            self._replayed[table] = self._replay(table)
        return self._replayed[table]

    def _replay(self, table: str) -> DataFrame:
        snapshot = self.export.read(table)
        snapshot_time = parse_timestamp(self.extracted_at)
        changes = self.export.read(FEEDS[table]).filter(
            F.col("extracted_at") >= snapshot_time
        )
        if table == "orders":
            net_changes = upserts = materialize(
                get_superseding_records(snapshot, changes, "id", VERSION_ORDER).select(
                    *snapshot.columns
                )
            )
        else:
            latest_changes = get_latest_records(
                changes.filter(F.col("updated_at") >= snapshot_time),
                "id",
                VERSION_ORDER,
            )
            net_changes = materialize(
                latest_changes.select(*snapshot.columns, "is_deleted")
            )
            upserts = net_changes.filter("NOT is_deleted")
        unchanged = exclude_packed_ids(
            snapshot, "id", materialize(pack_ids(net_changes, "id"))
        )
        return unchanged.unionByName(upserts.select(*snapshot.columns))


def _read_deliveries(
    table: Table, export: Export, name: str, cut_off: str | None
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the changes for this run and the table metadata to commit with them."""
    watermark = (
        parse_timestamp(table.notes["delivered_up_to"])
        if "runs" in table.notes
        else _get_extracted_at(table, export)
    )
    changes = export.read(FEEDS[name]).filter(F.col("extracted_at") >= watermark)
    if cut_off:
        new_watermark = max(watermark, parse_timestamp(cut_off))
        changes = changes.filter(F.col("extracted_at") < new_watermark)
    else:
        # The next run reads the latest extract again, since it may not have arrived in full.
        (latest_micros,) = changes.agg(F.unix_micros(F.max("extracted_at"))).first()
        new_watermark = (
            watermark if latest_micros is None else micros_to_datetime(latest_micros)
        )
    run_count = table.notes.get("runs", 0)
    tagged_changes = changes.withColumnRenamed(
        "change_id", "last_change_id"
    ).withColumn("last_run", F.lit(run_count + 1))
    is_rerun = cut_off is not None and new_watermark == watermark
    return tagged_changes, {
        "delivered_up_to": new_watermark.isoformat(),
        "runs": run_count if is_rerun else run_count + 1,
    }


def _get_extracted_at(table: Table, export: Export) -> datetime:
    return parse_timestamp(table.notes.get("extracted_at", export.extracted_at))


def _filter_unapplied_changes(changes: DataFrame) -> DataFrame:
    unapplied = changes.filter("NOT last_change_id <=> replaced.last_change_id")
    return unapplied.withColumn("was_stored", F.col("replaced.id").isNotNull()).drop(
        "replaced"
    )
