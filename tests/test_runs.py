"""Tests for quality-gated runs: which assets are built or skipped, and how interrupted runs resume."""

import re

import pytest

from tallyhouse.definitions import load_query
from tallyhouse.jobs import JOBS
from tallyhouse.layers.jobs import order_line_facts, stg_orders
from tallyhouse.layers.sales import SALES_TABLES
from tallyhouse.plans.assets import VARIANT_SALES, WAREHOUSE_ASSETS, select_assets
from tallyhouse.plans.jobs import (
    warehouse_run_chaos,
    warehouse_run_resume,
    warehouse_run_window,
)
from tallyhouse.plans.run import FAILED, PASSED, SKIPPED, Run, run_warehouse
from tallyhouse.quality.declared import DeclaredCheck
from tallyhouse.reports.jobs import kpi_profit_monthly
from tallyhouse.sources.catalog import run_sql
from tallyhouse.sources.export import Export
from tests.comparison import query_duckdb, assert_same_rows
from tests.exports import (
    append_export_file,
    line,
    order,
    product,
    build_valid_tables,
    variant,
    write_export,
)
from tests.failures import stopped_before


@pytest.fixture
def export(spark, tmp_path):
    return Export(spark, write_export(tmp_path / "export", **build_valid_tables()))


def get_non_passing_assets(report_df):
    return {
        row.asset: row.status for row in report_df.collect() if row.status != PASSED
    }


def get_table_versions(warehouse):
    return {
        name: warehouse.table(name).version.number for name in warehouse.table_names()
    }


def test_assets_are_listed_after_their_dependencies():
    names = [asset.name for asset in WAREHOUSE_ASSETS]
    for position, asset in enumerate(WAREHOUSE_ASSETS):
        dependencies = set(asset.inputs + asset.after) - {VARIANT_SALES}
        assert all(
            name.startswith("source.") or name in names[:position]
            for name in dependencies
        )
        assert VARIANT_SALES not in asset.inputs or dependencies >= set(SALES_TABLES)


def test_invalid_variant_size_skips_only_product_marts(warehouse, export):
    clean_run = run_warehouse(warehouse, export)
    assert get_non_passing_assets(clean_run.report()) == {}
    assert clean_run.check_results().count() == 70

    append_export_file(export.folder, "product_variants", [variant(3, 2, size="M")])
    failed_run = run_warehouse(warehouse, export)
    skipped = {"mart.product_performance", "mart.variant_profitability"}
    assert get_non_passing_assets(failed_run.report()) == {
        "stg.product_variants": FAILED
    } | dict.fromkeys(skipped, SKIPPED)
    assert {
        name for name, version in get_table_versions(warehouse).items() if version == 1
    } == skipped
    (failure,) = failed_run.check_results().filter("NOT passed").collect()
    assert (failure.check_name, failure.actual, failure.expected) == (
        "variant_sizes",
        1,
        0,
    )


def test_size_check_catches_every_variant_corrupted_by_chaos_run(spark, export):
    assert (
        get_non_passing_assets(warehouse_run_chaos(spark, export.folder, percent=0))
        == {}
    )
    report_df = warehouse_run_chaos(spark, export.folder, percent=100)
    assert sorted(get_non_passing_assets(report_df).values()) == [
        FAILED,
        SKIPPED,
        SKIPPED,
    ]
    assert report_df.filter("asset = 'stg.product_variants'").first().violations == 2


def test_quarantine_mode_builds_marts_from_valid_rows(warehouse, export):
    expected = {
        mart: query_duckdb(export.folder, load_query(f"mart_{mart}"))
        for mart in ("sales_daily", "product_performance")
    }
    append_export_file(export.folder, "product_variants", [variant(3, 2, size="M")])
    append_export_file(export.folder, "orders", [order(3, total_amount=None)])
    append_export_file(export.folder, "order_items", [line(3, quantity=-1)])
    assert (
        get_non_passing_assets(
            run_warehouse(warehouse, export, quarantine=True).report()
        )
        == {}
    )
    for mart, rows in expected.items():
        assert_same_rows(warehouse.read(f"mart.{mart}"), rows)
    assert [
        row.failed_checks for row in warehouse.read("quarantine.orders").collect()
    ] == ["total_amount:not_null"]


def test_single_layer_runs_and_reports_read_stored_tables(spark, warehouse, export):
    run_warehouse(warehouse, export, layer="raw")
    expected = query_duckdb(export.folder, load_query("kpi_profit_monthly"))
    append_export_file(export.folder, "order_items", [line(9)])
    run_warehouse(warehouse, layer="staging")
    assert {name.partition(".")[0] for name in warehouse.table_names()} == {
        "raw",
        "stg",
    }
    assert_same_rows(kpi_profit_monthly(spark, warehouse.folder), expected)


def test_invalid_order_fails_run_only_when_inside_interval(spark, export):
    append_export_file(
        export.folder, "orders", [order(3, 1, "2024-07-01", total_amount=None)]
    )
    assert get_non_passing_assets(warehouse_run_window(spark, export.folder)) == {}
    assert (
        get_non_passing_assets(
            warehouse_run_window(spark, export.folder, all_time=True)
        )["stg.orders"]
        == FAILED
    )


def test_resumed_run_builds_only_missing_assets_for_same_interval(
    spark, warehouse, export
):
    with stopped_before("raw.order_items", version=1):
        run_warehouse(warehouse, export, end="2024-06-30")
    assert warehouse.table("raw.order_items").unused_folders()
    finished = set(get_table_versions(warehouse))
    assert {"stg.orders", "mart.customers_by_age"} <= finished
    assert not {"raw.order_items", "stg.order_items", "mart.sales_daily"} & finished

    for _ in range(2):
        report = {
            row.asset: row
            for row in warehouse_run_resume(
                spark, export.folder, warehouse.folder
            ).collect()
        }
        assert get_table_versions(warehouse) == {
            asset.name: 1 for asset in WAREHOUSE_ASSETS
        }
        assert all(
            row.built_in_start == (1 if name in finished else 2)
            for name, row in report.items()
        )
        assert report["stg.order_items"].row_count == 1


def test_single_table_build_records_check_results(spark, warehouse, awkward_shop):
    stg_orders(spark, awkward_shop, warehouse.folder)
    results = Run.latest(warehouse).check_results().collect()
    assert len(results) == 9
    failed = {
        (row.column_name, row.check_name): row.actual
        for row in results
        if not row.passed
    }
    assert failed == {
        ("customer_id", "positive"): 1,
        ("status", "accepted_values"): 4,
        ("total_amount", "not_null"): 3,
    }


def test_facts_support_monthly_partition_pruning_and_overwrite(
    spark, warehouse, export
):
    order_line_facts(spark, export.folder, warehouse.folder)
    files = set(warehouse.read("mart.order_line_facts").inputFiles())
    may_df = warehouse.read("mart.order_line_facts").filter("sale_month = 202405")
    assert re.search(
        r"PartitionFilters: \[.*= 202405",
        may_df._jdf.queryExecution().executedPlan().toString(),
    )
    append_export_file(export.folder, "order_items", [line(3, 1), line(4, 2)])
    facts_df = order_line_facts(spark, export.folder, warehouse.folder, month="2024-08")
    assert sorted(row.order_item_id for row in facts_df.collect()) == [1, 2, 4]
    assert {file.split("/")[-2] for file in set(facts_df.inputFiles()) ^ files} == {
        "sale_month=202408"
    }


def test_invalid_run_arguments_are_rejected(warehouse):
    with pytest.raises(LookupError, match="mart.missing"):
        select_assets(names=["mart.missing"])
    with pytest.raises(LookupError, match="gold"):
        select_assets("gold")
    with pytest.raises(ValueError, match="without a source"):
        run_warehouse(warehouse, layer="raw")


def test_product_quarantine_cascades_to_variants(warehouse, export):
    append_export_file(export.folder, "products", [product(3, sku="SKU-0001-AA")])
    run_warehouse(warehouse, export, quarantine=True)
    quarantined_df = warehouse.read("quarantine.product_variants").select(
        "variant_id", "failed_checks"
    )
    assert quarantined_df.collect() == [(1, "product_id:quarantined_parent")]
    assert [
        row.variant_id for row in warehouse.read("stg.product_variants").collect()
    ] == [2]


def test_inspection_jobs_do_not_publish_skipped_assets(spark, warehouse, awkward_shop):
    run_warehouse(warehouse, Export(spark, awkward_shop))
    versions_before = get_table_versions(warehouse)
    assert "mart.sales_daily" not in versions_before
    for name in ("preview_marts", "adhoc_sql_layers"):
        assert_same_rows(
            JOBS[name](spark, awkward_shop, warehouse.folder),
            query_duckdb(awkward_shop, load_query(name)),
        )
    for name in ("check_mart_columns", "check_custom_rules"):
        assert_same_rows(
            JOBS[name](spark, warehouse.folder),
            query_duckdb(awkward_shop, load_query(name)),
        )
    assert get_table_versions(warehouse) == versions_before
    assert run_sql(warehouse, "SHOW TABLES IN stg").count() == 5


def test_declared_checks_contribute_to_asset_status(spark, warehouse, export):
    checks = [
        DeclaredCheck(
            "two_days",
            "mart.sales_daily",
            "SELECT count(*) FROM mart.sales_daily;",
            expected=2,
        ),
        DeclaredCheck(
            "all_young",
            "stg.customers",
            "SELECT count(*) FROM stg.customers WHERE age > 50",
        ),
        DeclaredCheck(
            "fraction", "stg.products", "SELECT avg(product_id) FROM stg.products"
        ),
        DeclaredCheck("no_query", "stg.products", "DROP VIEW stg.products"),
    ]
    names = [asset.name for asset in WAREHOUSE_ASSETS] + [
        "mart.kpi_customer_ltv",
        "mart.kpi_aov_daily",
    ]
    run = run_warehouse(warehouse, export, names=names, checks=checks)
    results = {
        row.check_name: (row.actual, row.passed, bool(row.error))
        for row in run.check_results().collect()
    }
    expected = [
        (2, True, False),
        (1, False, False),
        (None, False, True),
        (None, False, True),
    ]
    assert [results[check.check_name] for check in checks] == expected
    assert [run.status_of(name) for name in ("stg.customers", *names[-2:])] == [
        FAILED,
        SKIPPED,
        PASSED,
    ]
