"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random

import pytest

from tallyhouse.definitions import load_query
from tallyhouse.jobs import JOBS
from tallyhouse.streaming.jobs import (
    stream_order_line_match,
    stream_overdue_orders,
    stream_quality_monitor,
)
from tallyhouse.streaming.runner import MicroBatch
from tests.awkward_shop import build_edge_case_tables
from tests.comparison import query_duckdb, assert_same_rows
from tests.exports import change, append_export_file, line, order, write_export
from tests.failures import stopped_before

# Source tables and sink tables for each stream.
STREAMS = {
    "stream_land_changes": (["order_changes"], ["raw.order_changes"]),
    "stream_order_upserts": (["order_changes"], ["raw.live_orders"]),
    "stream_sales_daily": (
        ["order_changes"],
        ["live.sales_daily", "state.counted_versions"],
    ),
    "stream_category_hourly": (["order_items"], ["live.category_hourly"]),
    "stream_order_line_match": (
        ["orders", "order_items"],
        ["state.early_lines", "live.order_verdicts"],
    ),
    "stream_quality_monitor": (
        ["order_changes"],
        ["live.feed_quality", "state.checked_changes"],
    ),
    "stream_overdue_orders": (
        ["order_changes"],
        ["state.order_milestones", "live.overdue_orders"],
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_data_and_failure_at_each_write(
    spark, warehouse, tmp_path, name
):
    (sources, sinks), tables, rng = (
        STREAMS[name],
        build_edge_case_tables(),
        random.Random(name),
    )
    feeds = {table: rng.sample(tables[table], len(tables[table])) for table in sources}
    export = write_export(
        tmp_path / "export",
        **{table: tables[table] for table in tables if table not in feeds},
    )
    for batch_index in range(4):
        for table, rows in feeds.items():
            append_export_file(export, table, rows[batch_index::4])
        for table in sinks if batch_index == 2 else []:
            with stopped_before(table, warehouse.table(table).version.number + 1):
                JOBS[name](spark, export, warehouse.folder)
        assert_same_rows(
            JOBS[name](spark, export, warehouse.folder),
            query_duckdb(export, load_query(name)),
        )


@pytest.mark.parametrize(
    "name", ["stream_order_upserts", "stream_order_line_match", "stream_overdue_orders"]
)
def test_single_row_batch_has_low_write_amplification(spark, warehouse, tmp_path, name):
    ids = range(10**12, 10**12 + 20_000)
    changes = [
        change(row_id, row_id, "2025-01-01", status="pending") for row_id in ids
    ] + [change(1, 1, "2025-01-09")]
    export = write_export(
        tmp_path / "export", orders=list(map(order, ids)), order_changes=changes
    )
    JOBS[name](spark, export, warehouse.folder)
    size_before = warehouse.files.size(warehouse.folder)
    append_export_file(export, "order_changes", [change(2, ids[7], "2025-01-01T01:00")])
    append_export_file(export, "order_items", [line(1, ids[7])])
    JOBS[name](spark, export, warehouse.folder)
    assert (
        0
        < warehouse.files.size(warehouse.folder) - size_before
        < 20_000
        < size_before / 4
    )


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, warehouse):
    table = warehouse.table("raw.numbers")
    MicroBatch(spark.range(3), id=5).append(table, spark.range(3))
    with pytest.raises(RuntimeError, match="checkpoint"):
        MicroBatch(spark.range(9), id=0).append(table, spark.range(9))


def test_alert_fires_as_event_time_advances_and_is_retracted_by_late_change(
    spark, warehouse, tmp_path
):
    export = write_export(tmp_path / "export")

    def ingest_and_get_alerts(row):
        append_export_file(export, "order_changes", [row])
        return [
            alert.order_id
            for alert in stream_overdue_orders(
                spark, export, warehouse.folder
            ).collect()
        ]

    assert ingest_and_get_alerts(change(1, 1, "2025-01-01", status="pending")) == []
    assert ingest_and_get_alerts(change(3, 2, "2025-01-02")) == [1]
    assert ingest_and_get_alerts(change(2, 1, "2025-01-01T05:00")) == []


def test_line_is_buffered_only_until_its_order_arrives(spark, warehouse, tmp_path):
    export = write_export(tmp_path / "export", order_items=[line(1, 1), line(2, 2)])
    assert stream_order_line_match(spark, export, warehouse.folder).collect() == []
    append_export_file(export, "orders", [order(1)])
    assert stream_order_line_match(spark, export, warehouse.folder).collect() == [
        (1, 1, 10, True)
    ]
    assert [row.order_id for row in warehouse.read("state.early_lines").collect()] == [
        2
    ]


def test_order_line_match_parallelism_scales_with_batch_size(
    spark, warehouse, tmp_path, configure
):
    configure(
        {"spark.tallyhouse.matchedRowsPerTask": 200, "spark.sql.shuffle.partitions": 2}
    )
    ids = range(1, 1001)
    export = write_export(
        tmp_path / "export",
        orders=list(map(order, ids)),
        order_items=[line(n, n) for n in ids],
    )
    assert sorted(
        stream_order_line_match(spark, export, warehouse.folder).collect()
    ) == [(n, 1, 10, True) for n in ids]
    written_df = spark.read.parquet(
        *warehouse.table("live.order_verdicts").version.merges
    )
    assert (
        max(
            row_count
            for _, row_count in written_df.groupBy("_metadata.file_name")
            .count()
            .collect()
        )
        < 200
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_invalid_change_is_quarantined_once_with_all_reasons(
    spark, warehouse, tmp_path
):
    export = write_export(tmp_path / "export")
    rows = [
        change(1, 1, "2025-01-01", total_amount=-1, customer_id=0),
        change(2, 2, "2025-01-01"),
    ]
    for _ in range(2):
        append_export_file(export, "order_changes", rows * 2)
        counts = stream_quality_monitor(spark, export, warehouse.folder).first()
    assert (counts.rows_received, counts.changes, counts.bad_changes) == (8, 2, 1)
    (quarantined_row,) = warehouse.read("quarantine.order_changes").collect()
    assert (quarantined_row.change_id, quarantined_row.reasons) == (
        1,
        "bad_customers,negative_totals",
    )
