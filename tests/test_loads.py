"""Tests that loads are idempotent, restartable and avoid unnecessary rewrites."""

import random
from datetime import date

import pytest

from tallyhouse.definitions import load_query
from tallyhouse.layers.refresh import refresh_sales_daily
from tallyhouse.loads import jobs
from tallyhouse.loads.incremental import ingest_changes
from tallyhouse.operators.upsert import build_upsert_rows
from tallyhouse.plans.jobs import warehouse_run_window
from tallyhouse.sources.export import Export
from tallyhouse.sources.schemas import SHOP_TABLES
from tallyhouse.sources.warehouse import Warehouse
from tests.comparison import query_duckdb, assert_same_rows
from tests.exports import (
    change,
    customer,
    append_export_file,
    line,
    order,
    build_valid_tables,
    write_export,
)
from tests.failures import stopped_before


@pytest.fixture(scope="module")
def loaded_once(spark, awkward_shop):
    warehouse = Warehouse(spark)
    jobs.source_load_run(spark, awkward_shop, warehouse.folder)
    return warehouse


def test_upsert_matches_row_by_row_reference(spark):
    rng = random.Random(1)
    target_rows = [
        (row_id, rng.choice([None, *"abcd"]), -1, -1) for row_id in range(10)
    ]
    batch = [
        (seq, rng.choice("cdefgh"), rng.choice([None, seq]), seq) for seq in range(40)
    ]
    table = {row[0]: row for row in target_rows}
    expected = {}
    for next_id, (_, key, mutable, fixed) in enumerate(batch, start=10):
        if all(row[1] != key for row in table.values()):
            table[next_id] = (next_id, key, mutable, fixed)
        for row_id, row in table.items():
            if row[1] == key:
                expected[row_id] = (
                    row_id,
                    key,
                    mutable,
                    row[3],
                    "updated" if row_id < 10 else "inserted",
                )
    actual_df = build_upsert_rows(
        spark.createDataFrame(
            target_rows, "id bigint, key string, mutable int, fixed int"
        ),
        spark.createDataFrame(
            rng.sample(batch, len(batch)), "seq int, key string, mutable int, fixed int"
        ),
        key="key",
        updates=["mutable"],
        sequence="seq",
    )
    assert sorted(actual_df.collect()) == sorted(expected.values())


def test_new_ids_do_not_overflow_with_large_sequence_gaps(spark):
    target_df = spark.createDataFrame(
        [(2**62, "a", 0)], "id bigint, key string, value int"
    )
    batch_df = spark.createDataFrame(
        [(-(2**62), "b", 1), (2**62, "c", 2)], "seq bigint, key string, value int"
    )
    actual_df = build_upsert_rows(
        target_df, batch_df, key="key", updates=["value"], sequence="seq"
    )
    assert sorted(actual_df.collect()) == [
        (2**62 + 1, "b", 1, "inserted"),
        (2**62 + 2, "c", 2, "inserted"),
    ]


def test_load_is_restartable_and_idempotent(
    spark, awkward_shop, warehouse, loaded_once
):
    # The last two failures occur after deleting the old lines, and between writing the new orders and their lines.
    for table, version in (
        ("shop.product_variants", 2),
        ("shop.orders", 2),
        ("shop.order_items", 4),
    ):
        with stopped_before(table, version):
            jobs.source_load_run(spark, awkward_shop, warehouse.folder)
    for _ in range(2):
        jobs.source_load_run(spark, awkward_shop, warehouse.folder)
        for table in SHOP_TABLES:
            assert_same_rows(
                warehouse.read(f"shop.{table}"), loaded_once.read(f"shop.{table}")
            )


def test_new_rows_skip_ids_referenced_by_orphans(spark, tmp_path):
    tables = build_valid_tables()
    tables["orders"].append(order(3, customer_id=3))
    batch = [{**tables["customers"][0], "email": "new@example.com"}]
    export = write_export(
        tmp_path,
        **tables,
        customer_batch=batch,
        order_batch=[order(9, 4, "2024-11-05")],
    )
    warehouse = Warehouse(spark)
    jobs.source_load_run(spark, export, warehouse.folder)
    assert sorted(row.id for row in warehouse.read("shop.customers").collect()) == [
        1,
        2,
        5,
    ]


def test_outlier_foreign_key_is_quarantined_without_affecting_new_ids(
    spark, warehouse, tmp_path
):
    batches = {
        "customer_batch": [customer(7)],
        "order_batch": [order(9, 2**63 - 1, "2024-11-05")],
    }
    jobs.source_load_run(
        spark,
        write_export(tmp_path / "export", **build_valid_tables(), **batches),
        warehouse.folder,
    )
    assert sorted(row.id for row in warehouse.read("shop.customers").collect()) == [
        1,
        2,
        3,
    ]
    assert warehouse.read("quarantine.order_batch").select(
        "id", "reason"
    ).collect() == [(9, "unknown_parent")]


def test_quarantined_rows_retain_original_values(loaded_once):
    quarantined = {
        row.batch_seq: row
        for row in loaded_once.read("quarantine.customer_batch").collect()
    }
    assert {seq: (row.reason, row.copies) for seq, row in quarantined.items()} == {
        3: ("negative_age", 2),
        7: ("null_value", 1),
    }
    assert (quarantined[3].email, quarantined[3].age) == ("p1@example.com", -1)


def test_next_reload_does_not_repeat_completed_cascade_delete(
    spark, warehouse, tmp_path
):
    batches = {
        "order_batch": [order(5, 1, "2024-11-05")],
        "order_item_batch": [line(5, 5)],
    }
    export = write_export(tmp_path / "export", **build_valid_tables(), **batches)
    jobs.window_reload_items(spark, export, warehouse.folder)
    items_df = jobs.window_reload_items(
        spark, export, warehouse.folder, "2024-08-01", "2024-08-31"
    )
    assert sorted(row.id for row in items_df.collect()) == [1, 5]


def test_amount_overflow_fails_reload_before_modifying_tables(
    spark, warehouse, tmp_path
):
    batches = {
        "order_batch": [order(5, 1, "2024-11-05")],
        "order_item_batch": [line(5, 5, quantity=10**9)],
    }
    export = write_export(tmp_path / "export", **build_valid_tables(), **batches)
    with pytest.raises(Exception, match="does not fit"):
        jobs.window_reload_orders(spark, export, warehouse.folder)
    assert (
        warehouse.read("shop.orders").count(),
        warehouse.read("shop.order_items").count(),
    ) == (2, 2)


def test_failed_reload_loses_no_rows_when_another_window_is_reloaded(
    spark, warehouse, tmp_path
):
    batches = {
        "order_batch": [order(5, 1, "2024-08-05")],
        "order_item_batch": [line(5, 5, quantity=10**9)],
    }
    export = write_export(tmp_path / "export", **build_valid_tables(), **batches)
    with pytest.raises(Exception, match="does not fit"):
        jobs.window_reload_orders(
            spark, export, warehouse.folder, "2024-08-01", "2024-08-31"
        )
    jobs.window_reload_orders(
        spark, export, warehouse.folder, "2024-09-01", "2024-09-30"
    )
    assert (
        warehouse.read("shop.orders").count(),
        warehouse.read("shop.order_items").count(),
    ) == (2, 2)


def test_delete_interrupted_between_lines_and_orders_can_be_retried(
    spark, warehouse, tmp_path
):
    export = write_export(tmp_path / "export", **build_valid_tables())
    with stopped_before("shop.orders", version=2):
        jobs.delete_order_window(
            spark, export, warehouse.folder, "2024-08-01", "2024-08-01"
        )
    jobs.delete_order_window(
        spark, export, warehouse.folder, "2024-08-01", "2024-08-01"
    )
    assert [
        [row.id for row in warehouse.read(f"shop.{name}").collect()]
        for name in SHOP_TABLES[3:]
    ] == [[1], [1]]


def test_recompute_order_totals_is_idempotent(spark, awkward_shop, warehouse):
    first_df = jobs.recompute_order_totals(spark, awkward_shop, warehouse.folder)
    second_df = jobs.recompute_order_totals(spark, awkward_shop, warehouse.folder)
    assert second_df.filter("changed").isEmpty()
    assert_same_rows(second_df.drop("changed"), first_df.drop("changed"))


def test_watermark_commits_with_merge_and_mart_catches_up(
    spark, awkward_shop, warehouse
):
    with stopped_before("raw.orders", version=2):
        jobs.sales_daily_incremental_refresh(spark, awkward_shop, warehouse.folder)
    assert "last_ingest_time" not in warehouse.table("raw.orders").notes
    with stopped_before("mart.sales_daily", version=2):
        jobs.sales_daily_incremental_refresh(spark, awkward_shop, warehouse.folder)
    assert (
        warehouse.table("raw.orders").notes["last_ingest_time"]
        == "2025-01-10T00:00:00+00:00"
    )

    mart_df = jobs.sales_daily_incremental_refresh(
        spark, awkward_shop, warehouse.folder
    )
    expected_mart = query_duckdb(
        awkward_shop, load_query("sales_daily_incremental_refresh")
    )
    assert_same_rows(mart_df.drop("refreshed"), expected_mart.drop_columns("refreshed"))
    expected_orders = query_duckdb(
        awkward_shop, load_query("ingest_incremental_orders")
    )
    assert_same_rows(
        warehouse.read("raw.orders"), expected_orders.drop_columns("action")
    )


def test_incremental_ingest_misses_no_rows_after_windowed_copy_or_future_dated_row(
    spark, warehouse, tmp_path
):
    tables = build_valid_tables()
    tables["customers"].append(customer(3, updated_at="2099-01-01"))
    tables["orders"].append(order(3, 1, "2024-01-15"))
    export = Export(spark, write_export(tmp_path / "export", **tables))
    warehouse_run_window(spark, export.folder, warehouse.folder)
    for customer_id, day in ((4, "2025-01-02"), (5, "2025-01-03")):
        append_export_file(
            export.folder, "customers", [customer(customer_id, updated_at=day)]
        )
        jobs.ingest_raw_increment(spark, export.folder, warehouse.folder, copied_at=day)
    for table in SHOP_TABLES:
        assert_same_rows(warehouse.read(f"raw.{table}"), export.read(table))


def test_future_dated_change_does_not_block_subsequent_changes(
    spark, warehouse, tmp_path
):
    export = write_export(
        tmp_path / "export",
        order_changes=[change(1, 1, "2099-01-01", extracted_at="2025-01-02")],
    )
    jobs.ingest_incremental_orders(spark, export, warehouse.folder)
    append_export_file(export, "order_changes", [change(2, 2, "2025-01-03")])
    assert jobs.ingest_incremental_orders(spark, export, warehouse.folder).count() == 2


def test_refresh_recomputes_affected_days_or_all_days_after_overwrite(
    spark, warehouse, tmp_path
):
    export = Export(spark, write_export(tmp_path / "export", **build_valid_tables()))
    orders = export.seed(warehouse.table("raw.orders"), "orders")
    items = export.seed(warehouse.table("raw.order_items"), "order_items")
    mart = warehouse.table("mart.sales_daily")
    assert refresh_sales_daily(mart, orders, items) is None
    assert refresh_sales_daily(mart, orders, items) == []

    append_export_file(
        export.folder,
        "order_changes",
        [change(1, 1, "2025-01-02", order_date="2024-05-07")],
    )
    ingest_changes(orders, export.read("order_changes"), "2025-01-01")
    assert refresh_sales_daily(mart, orders, items) == [
        date(2024, 5, 5),
        date(2024, 5, 7),
    ]
    assert sorted(row.sale_date for row in mart.read().collect()) == [
        date(2024, 5, 7),
        date(2024, 8, 1),
    ]

    ingest_changes(orders, export.read("order_changes"), "2025-01-01")
    items.merged(items.read().limit(0), "id").publish()
    assert refresh_sales_daily(mart, orders, items) == []
    items.deleted(items.read().filter("id = 2"), "id").publish()
    assert refresh_sales_daily(mart, orders, items) == [date(2024, 8, 1)]

    orders.replace(export.read("orders"))
    assert refresh_sales_daily(mart, orders, items) is None


def test_append_preserves_files_from_previous_run(spark, awkward_shop, warehouse):
    first_df = jobs.sales_daily_append(
        spark, awkward_shop, warehouse.folder, periods=["/"]
    )
    second_df = jobs.sales_daily_append(
        spark, awkward_shop, warehouse.folder, periods=["/"]
    )
    assert set(first_df.inputFiles()) < set(second_df.inputFiles())
    assert_same_rows(second_df, first_df.union(first_df))
