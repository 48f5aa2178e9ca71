"""Test that incremental runs and backfills match a full rebuild, even when interrupted or rerun."""

from datetime import date

import duckdb
import pytest

from tallyhouse.definitions import load_query
from tallyhouse.loads.deliveries import ReplayedExport
from tallyhouse.plans import jobs
from tallyhouse.plans.assets import TABLE_KEYS, WAREHOUSE_ASSETS
from tallyhouse.plans.increments import ORDER_TABLES, run_backfill, run_increment
from tallyhouse.plans.run import FAILED, PASSED, SKIPPED, run_warehouse
from tallyhouse.sources.export import EXPORT_NAMES, Export
from tests.comparison import query_duckdb, assert_same_rows
from tests.exports import (
    change,
    line,
    line_change,
    order,
    build_valid_tables,
    write_export,
)
from tests.failures import stopped_before

FEEDS = [
    ("orders", "order_changes", "ingest_orders_by_delivery"),
    ("order_items", "order_item_changes", "ingest_line_changes"),
]


def assert_matches_full_rebuild(warehouse, export):
    for name in TABLE_KEYS:
        rebuild_sql = f"""
            WITH shop_orders AS ({load_query("ingest_orders_by_delivery")}), shop_order_items AS (
                SELECT * EXCLUDE (last_change_id, last_run) FROM ({load_query("ingest_line_changes")})
            )
            SELECT * FROM ({load_query(name.replace(".", "_"))})
        """
        assert_same_rows(warehouse.read(name), query_duckdb(export, rebuild_sql))


class ReferenceWarehouse:
    """DuckDB reference warehouse that stores raw tables and recomputes derived tables from SQL on every read."""

    def __init__(self, export):
        self.sql = duckdb.connect(config={"threads": 2}).execute
        self.sql("SET TimeZone = 'UTC'")
        for table in (*EXPORT_NAMES.values(), "order_changes", "order_item_changes"):
            self.sql(f"CREATE TABLE {table} AS FROM '{export}/{table}.parquet'")

    def replay(self, prefix, cutoff="infinity"):
        """Replay changes extracted before ``cutoff`` into ``<prefix>_orders`` and ``<prefix>_order_items``."""
        for table, feed, job in FEEDS:
            feed_cte = (
                f"WITH {feed} AS (FROM main.{feed} WHERE extracted_at < '{cutoff}')"
            )
            merge_sql = (
                f"SELECT * EXCLUDE (last_change_id, last_run) FROM ({load_query(job)})"
            )
            self.sql(f"CREATE TABLE {prefix}_{table} AS {feed_cte} {merge_sql}")

    def rows(self, asset):
        layer, _, table = asset.name.partition(".")
        cursor = self.sql(
            f"FROM {EXPORT_NAMES[table]}"
            if layer == "raw"
            else load_query(f"{layer}_{table}")
        )
        rows = (
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        )
        return {row[asset.key]: row for row in rows}

    def failed_checks(self, with_clause=""):
        return dict(
            self.sql(
                f"{with_clause} SELECT asset, checks_failed FROM ({load_query('asset_outcomes')})"
            ).fetchall()
        )

    def values(self, query):
        return {value for (value,) in self.sql(query).fetchall()}


def compute_control_totals(rows):
    amount_columns = ("total_amount", "total_price", "revenue", "gross_revenue")
    return len(rows), sum(
        row.get(column) or 0 for row in rows.values() for column in amount_columns
    )


@pytest.fixture
def export(tmp_path):
    """Write an export where May order 1 moves to June, August order 2 loses its line, December order 3 has no total."""
    orders = [
        change(1, 1, "2025-01-02", order_date="2024-06-01", total_amount=30),
        change(2, 3, "2025-01-22", order_date="2024-12-24", total_amount=None),
    ]
    lines = [
        line_change(1, 1, "2025-01-02", quantity=3),
        line_change(2, 2, "2025-01-12", is_deleted=True),
    ]
    return write_export(
        tmp_path / "export",
        **build_valid_tables(),
        order_changes=orders,
        order_item_changes=lines,
    )


def test_next_increment_recovers_from_interrupted_run(spark, warehouse, awkward_shop):
    export = Export(spark, awkward_shop)
    run_warehouse(warehouse, export, gated=False)
    with stopped_before("stg.order_items", version=2):
        run_increment(warehouse, export, "2025-01-11")
    run_increment(warehouse, export)
    assert_matches_full_rebuild(warehouse, awkward_shop)


def test_increments_report_change_counts_and_skip_unaffected_tables(
    spark, warehouse, export
):
    report = jobs.warehouse_run_incremental(spark, export, warehouse.folder).collect()
    assert len(report) == 45
    assert {row[:2]: row[2:] for row in report if any(row[2:5])} == {
        **{(1, name): (0, 1, 0, 2, 40, 0) for name in ORDER_TABLES},
        (1, "mart.sales_daily"): (1, 0, 1, 2, 40, 0),
        (1, "mart.product_performance"): (0, 1, 0, 2, 40, 0),
        (1, "mart.variant_profitability"): (0, 1, 0, 2, 40, 0),
        (2, "raw.order_items"): (0, 0, 1, 1, 30, 0),
        (2, "stg.order_items"): (0, 0, 1, 1, 30, 0),
        (2, "mart.sales_daily"): (0, 1, 0, 2, 40, 0),
        (2, "mart.product_performance"): (0, 0, 1, 1, 30, 0),
        (2, "mart.variant_profitability"): (0, 0, 1, 1, 30, 0),
        (3, "raw.orders"): (1, 0, 0, 3, 40, 0),
        (3, "stg.orders"): (1, 0, 0, 3, 40, 1),
        (3, "mart.sales_daily"): (1, 0, 0, 3, 40, 1),
    }
    assert {
        warehouse.table(name).version.number
        for name in warehouse.table_names()
        if "customers" in name
    } == {1}


def test_backfills_replace_and_validate_only_their_interval(spark, warehouse, export):
    periods = ["2024-12-01/2024-12-31", "2024-05-01/2024-05-31"]
    rows = jobs.warehouse_run_backfill(
        spark, export, warehouse.folder, periods
    ).collect()
    report = {row[:2]: row[2:] for row in rows}
    assert [report[run, "stg.orders"] for run in (1, 2)] == [
        (FAILED, 3, 20, 1),
        (PASSED, 3, 40, 0),
    ]
    assert [report[run, "stg.order_items"] for run in (1, 2)] == [
        (PASSED, 2, 20, 0),
        (PASSED, 2, 40, 0),
    ]
    for mart in ("mart.sales_daily", "mart.product_performance"):
        assert [report[run, mart] for run in (1, 2)] == [
            (SKIPPED, 2, 20, 0),
            (PASSED, 2, 40, 0),
        ]


def test_retried_backfill_handles_order_moved_out_of_interval(
    spark, warehouse, tmp_path
):
    run_warehouse(
        warehouse,
        Export(spark, write_export(tmp_path / "older", **build_valid_tables())),
    )
    updated_tables = {
        "orders": [order(1, 1, "2024-06-01")],
        "order_items": [line(1, 2), line(3, 1)],
    }
    updated_export = Export(
        spark, write_export(tmp_path / "newer", **build_valid_tables() | updated_tables)
    )
    with stopped_before("mart.sales_daily", version=2):
        run_backfill(warehouse, updated_export, "2024-05-05", "2024-05-05")
    run_backfill(warehouse, updated_export, "2024-05-05", "2024-05-05")
    daily_sales = sorted(warehouse.read("mart.sales_daily").collect())
    assert daily_sales == [(date(2024, 6, 1), 1, 1, 10), (date(2024, 8, 1), 1, 2, 10)]


def test_increments_report_differences_between_full_rebuilds(spark, medium_shop):
    reference = ReferenceWarehouse(medium_shop)
    expected = []
    for run, cutoff in enumerate(("2025-01-11", "2025-01-21", "infinity"), 1):
        reference.replay(f"run{run}", cutoff)
    for run in (1, 2, 3):
        before = {asset.name: reference.rows(asset) for asset in WAREHOUSE_ASSETS}
        for table, *_ in FEEDS:
            reference.sql(
                f"CREATE OR REPLACE TABLE shop_{table} AS FROM run{run}_{table}"
            )
        failures = reference.failed_checks()
        for asset in WAREHOUSE_ASSETS:
            old_rows, new_rows = before[asset.name], reference.rows(asset)
            updated_count = sum(
                old_rows.get(key, row) != row for key, row in new_rows.items()
            )
            change_counts = (
                len(new_rows.keys() - old_rows),
                updated_count,
                len(old_rows.keys() - new_rows),
            )
            expected.append(
                (
                    run,
                    asset.name,
                    *change_counts,
                    *compute_control_totals(new_rows),
                    failures[asset.name],
                )
            )
    assert sorted(
        jobs.warehouse_run_incremental(spark, medium_shop).collect()
    ) == sorted(expected)


def test_backfills_match_delete_insert_reference(spark, medium_shop):
    reference = ReferenceWarehouse(medium_shop)
    expected = []
    reference.replay("source")
    stored = {asset.name: reference.rows(asset) for asset in WAREHOUSE_ASSETS}
    periods = (
        "'2024-05-01' AND '2024-05-31'",
        "'2025-01-01' AND '2025-01-01'",
        "'2024-12-01' AND '2024-12-31'",
    )
    for run, period in enumerate(periods, 1):
        date_filter = f"order_date::DATE BETWEEN {period}"
        for table, predicate in (
            ("orders", date_filter),
            ("order_items", "order_id IN (SELECT id FROM taken_orders)"),
        ):
            union_sql = f"(FROM shop_{table} UNION FROM source_{table})"
            affected_sql = f"FROM {union_sql} WHERE id IN (SELECT id FROM {union_sql} WHERE {predicate})"
            reference.sql(f"CREATE OR REPLACE TABLE taken_{table} AS {affected_sql}")
            reference.sql(
                f"DELETE FROM shop_{table} WHERE id IN (SELECT id FROM taken_{table})"
            )
            reference.sql(
                f"INSERT INTO shop_{table} FROM source_{table} SEMI JOIN taken_{table} USING (id)"
            )
        parent_orders_sql = (
            "FROM shop_orders WHERE id IN (SELECT order_id FROM taken_order_items)"
        )
        affected_days = reference.values(
            f"SELECT order_date::DATE FROM (FROM taken_orders UNION {parent_orders_sql})"
        )
        period_failures = reference.failed_checks(f"""
            WITH shop_orders AS (FROM main.shop_orders WHERE {date_filter}),
                 shop_order_items AS (FROM main.shop_order_items WHERE order_id IN (SELECT id FROM shop_orders))
        """)
        failures = reference.failed_checks() | {
            name: period_failures[name] for name in (*ORDER_TABLES, "mart.sales_daily")
        }
        statuses = {}
        for asset in WAREHOUSE_ASSETS:
            name, rows = asset.name, reference.rows(asset)
            if name == "mart.sales_daily":
                unaffected_rows = {
                    day: row
                    for day, row in stored[name].items()
                    if day not in affected_days
                }
                rows = unaffected_rows | {
                    day: rows[day] for day in affected_days & rows.keys()
                }
            if all(
                statuses.get(upstream, PASSED) == PASSED
                for upstream in asset.inputs + asset.after
            ):
                stored[name], statuses[name] = rows, (
                    FAILED if failures[name] else PASSED
                )
            else:
                statuses[name], failures[name] = SKIPPED, 0
            expected.append(
                (
                    run,
                    name,
                    statuses[name],
                    *compute_control_totals(stored[name]),
                    failures[name],
                )
            )
    assert sorted(jobs.warehouse_run_backfill(spark, medium_shop).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(("table", "feed", "job"), FEEDS)
def test_change_feed_is_replayed_once_across_repeated_reads(
    spark, random_shop, table, feed, job
):
    source = ReplayedExport(Export(spark, random_shop))
    df = source.read(table)
    assert not any(feed in file for file in df.inputFiles())
    assert set(source.read(table).inputFiles()) == set(df.inputFiles())
    assert_same_rows(
        df,
        query_duckdb(
            random_shop, f"SELECT {', '.join(df.columns)} FROM ({load_query(job)})"
        ),
    )
