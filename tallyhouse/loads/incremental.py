"""Incremental ingestion based on each row's last-modified timestamp.

The watermark is stored in the raw table's ``notes`` and committed atomically with the merged rows, so a failure
at any point loses no data. A row timestamped after its own extract never advances the watermark,
since later runs would then skip everything written before that timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Interval, micros_to_datetime, parse_timestamp
from tallyhouse.functions.shop import VERSION_ORDER
from tallyhouse.operators.keys import get_superseding_records, union_all
from tallyhouse.scratch import materialized
from tallyhouse.session import parallel_map
from tallyhouse.sources.export import Source
from tallyhouse.sources.schemas import SHOP_TABLES
from tallyhouse.sources.tables import StagedChange, Table
from tallyhouse.sources.warehouse import Warehouse


def ingest_changes(
    table: Table, changes: DataFrame, snapshot_time: str
) -> StagedChange:
    """Merge the feed's changes written since the last ingest, or since ``snapshot_time`` on the first run.

    Merged rows have an ``action``: 'inserted' or 'updated'.
    """
    watermark = table.notes.get("last_ingest_time")
    recent_changes = changes.filter(
        Interval.parse(watermark or snapshot_time, None).contains("updated_at")
    )
    columns = [column for column in table.schema.names if column in changes.columns]
    upserts = get_superseding_records(
        table.read_near(recent_changes, "id").select(*columns),
        recent_changes,
        "id",
        VERSION_ORDER,
    )
    if watermark:
        # Rows at the watermark are re-read in case more share that timestamp. Skip those already merged.
        upserts = upserts.filter(
            (F.col("updated_at") > parse_timestamp(watermark))
            | (F.struct(*columns) != F.col("replaced"))
        )
    action_expr = "if(replaced.id IS NULL, 'inserted', 'updated') AS action"
    change = table.merged(
        table.completed(upserts.selectExpr(*columns, "extracted_at", action_expr)), "id"
    )
    new_watermark = _get_max_timestamp(
        change.rows.filter("updated_at <= extracted_at"), "updated_at"
    )
    return change.publish(last_ingest_time=new_watermark or watermark or snapshot_time)


def ingest_increment(warehouse: Warehouse, source: Source) -> DataFrame:
    """Upsert the rows written since the last full load or ingest into all five raw tables, and return row counts.

    A table with no recorded full extract time, such as one loaded for a single interval, is compared with the
    whole source. Rows deleted from the source remain until the next full load.
    """
    extracted_at = source.extracted_at

    def ingest_table(name: str) -> DataFrame:
        table = warehouse.table(f"raw.{name}")
        source_df = source.read(name)
        timestamp_column = (
            "updated_at" if "updated_at" in source_df.columns else "created_at"
        )
        if last_extracted_at := table.notes.get("extracted_at"):
            watermark = _get_max_timestamp(
                table.read().filter(
                    F.col(timestamp_column) <= parse_timestamp(last_extracted_at)
                ),
                timestamp_column,
            )
            source_df = source_df.filter(
                Interval.parse(watermark, None).contains(timestamp_column)
            )
        with materialized(source_df) as recent_df:
            existing_df = table.read_near(recent_df, "id").select(
                "id", F.struct(*source_df.columns).alias("stored")
            )
            upserts = recent_df.join(existing_df, "id", "left").filter(
                ~F.struct(*source_df.columns).eqNullSafe(F.col("stored"))
            )
            action_expr = "if(stored IS NULL, 'inserted', 'updated') AS action"
            change = table.merged(
                table.completed(upserts.selectExpr(*source_df.columns, action_expr)),
                "id",
            )
        labelled_df = change.publish(extracted_at=extracted_at).labelled(
            "action", kept_as="kept"
        )
        return labelled_df.selectExpr(
            f"'{table.name}' AS asset",
            *(
                f"count_if(action = '{action}') AS rows_{action}"
                for action in ("inserted", "updated", "kept")
            ),
        )

    *parent_tables, lines_table = SHOP_TABLES
    # As in a full load, ingest the lines last so that no ingested order is missing its lines.
    return union_all(
        [
            *parallel_map(warehouse.spark, ingest_table, parent_tables),
            ingest_table(lines_table),
        ]
    )


def _get_max_timestamp(df: DataFrame, column: str) -> str | None:
    (micros,) = df.agg(F.unix_micros(F.max(column))).first()
    return None if micros is None else micros_to_datetime(micros).isoformat()
