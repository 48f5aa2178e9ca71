"""Data quality jobs that validate the shop's data and list the failing rows.

``data_dir`` points to an export or a warehouse. Jobs that write output use ``warehouse_dir``, which defaults to a
scratch warehouse in the cluster's shared directory.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.operators.keys import union_all
from tallyhouse.plans.assets import (
    WAREHOUSE_ASSETS,
    Asset,
    open_tables,
    select_assets,
    get_or_build_tables,
)
from tallyhouse.quality import arrival, declared, rules, sizes, suspects
from tallyhouse.quality.profile import column_profile
from tallyhouse.quality.quarantine import split_table
from tallyhouse.scratch import materialize
from tallyhouse.session import parallel_map
from tallyhouse.sources.export import SNAPSHOT_DATE, EXPORT_NAMES, Export
from tallyhouse.sources.warehouse import Warehouse


def check_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the column checks that the staging tables inherit from the glossary."""
    table_rules = {asset.name: asset.rules for asset in select_assets("staging")}
    return rules.check_tables(open_tables(spark, data_dir), table_rules).drop(
        "rows_checked"
    )


def check_mart_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the column checks declared on the marts."""
    tables = open_tables(spark, data_dir, building=select_assets("mart"))
    table_rules = {
        asset.name: asset.rules for asset in select_assets("mart") if asset.rules
    }
    # Materialize each mart to avoid recomputation: it is scanned once per unique column, plus once more.
    marts = dict(
        zip(
            table_rules,
            parallel_map(spark, lambda name: materialize(tables(name)), table_rules),
        )
    )
    return rules.check_tables(marts.__getitem__, table_rules)


def check_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every custom check, comparing each count with its expected value."""
    tables = open_tables(spark, data_dir)
    results = union_all(
        check.run(tables) for asset in WAREHOUSE_ASSETS for check in asset.custom_checks
    )
    return results.drop("column_name", "rows_checked")


def check_declared_sql(
    spark: SparkSession,
    data_dir: str,
    checks_file: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the SQL checks in ``checks_file`` and record their results and errors in ``audit.declared_checks``."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse_tables = {name: warehouse.table(name) for name in warehouse.table_names()}
    tables = warehouse_tables | get_or_build_tables(
        WAREHOUSE_ASSETS, warehouse, Export(spark, data_dir)
    )
    results = declared.run_checks(
        spark, declared.read_checks(spark, checks_file), tables.values()
    )
    schema = "check_name string, table_name string, actual bigint, expected bigint, passed boolean, error string"
    results_df = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(results)), f"array<struct<{schema}>>"))
    )
    status = "CASE WHEN error IS NOT NULL THEN 'ERROR' WHEN passed THEN 'PASS' ELSE 'FAILED' END"
    audit_df = warehouse.table("audit.declared_checks").replace(
        results_df.withColumn("status", F.expr(status))
    )
    return audit_df.drop("passed", "error")


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that order totals are non-negative, match their line items, and are zero when cancelled."""
    tables = open_tables(spark, data_dir)
    return rules.validate_business_rules(
        tables("raw.orders"), tables("raw.order_items")
    )


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose total differs from the sum of their line items, with the difference."""
    tables = open_tables(spark, data_dir)
    return rules.find_total_mismatches(tables("raw.orders"), tables("raw.order_items"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows in the raw tables for each of the four foreign keys."""
    tables = open_tables(spark, data_dir)
    return rules.validate_foreign_keys(
        {table: tables(f"raw.{table}") for table in EXPORT_NAMES}, labels=EXPORT_NAMES
    )


def check_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw tables still satisfy the constraints of the source schema."""
    tables = open_tables(spark, data_dir)
    results = rules.check_tables(
        lambda table: tables(f"raw.{table}"), rules.SOURCE_CONSTRAINTS
    )
    return results.replace(EXPORT_NAMES, subset=["table_name"]).drop("rows_checked")


def check_formats_and_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate SKU formats, email formats and age ranges in the staging tables."""
    return rules.check_tables(open_tables(spark, data_dir), rules.FORMAT_RULES).drop(
        "rows_checked"
    )


def check_feed_against_copy(
    spark: SparkSession, data_dir: str, copied_at: str = SNAPSHOT_DATE
) -> DataFrame:
    """Check that replaying an export's order change feed reproduces its orders snapshot."""
    export = Export(spark, data_dir)
    return arrival.reconcile_feed_with_snapshot(
        export.read("orders"), export.read("order_changes"), parse_timestamp(copied_at)
    )


def order_entry_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many days orders take to be fully entered, to size the lookback window for reloads."""
    tables = open_tables(spark, data_dir)
    return arrival.compute_entry_delays(tables("raw.orders"), tables("raw.order_items"))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List suspected duplicate orders, and whether their totals and line items match the original."""
    tables = open_tables(spark, data_dir)
    return suspects.duplicate_orders(tables("stg.orders"), tables("stg.order_items"))


def line_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5
) -> DataFrame:
    """List line items priced at least ``factor`` times above or below their variant's median, e.g. decimal errors."""
    raw_items = open_tables(spark, data_dir)("raw.order_items").withColumnRenamed(
        "id", "order_item_id"
    )
    return suspects.find_price_outliers(raw_items, factor)


def bad_variant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variants that fail the size check, so that they can be corrected."""
    tables = open_tables(spark, data_dir)
    variants = tables("raw.product_variants").withColumnRenamed("id", "variant_id")
    return sizes.find_invalid_variants(variants, tables("stg.products"))


def invalid_sizes_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the variants with an invalid size in each category."""
    tables = open_tables(spark, data_dir)
    return sizes.count_invalid_by_category(
        tables("raw.product_variants"), tables("stg.products")
    )


def inject_size_chaos(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    percent: float = 5,
    seed: int = 42,
) -> DataFrame:
    """Write a copy of the variants with invalid sizes in a deterministic sample, to test the size check."""
    tables = open_tables(spark, data_dir)
    corrupted = sizes.inject_invalid_sizes(
        tables("raw.product_variants"), tables("stg.products"), percent, seed
    )
    written = (
        Warehouse(spark, warehouse_dir)
        .table("chaos.product_variants")
        .replace(corrupted)
    )
    return written.select(
        F.col("id").alias("variant_id"), "category", "old_size", "size", "injected"
    )


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split each staging table into clean and quarantined rows, and list each quarantined row's failed checks."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def quarantine_asset(asset: Asset) -> DataFrame:
        quarantined = split_table(
            asset.flag(*map(tables, asset.inputs)),
            asset.name.removeprefix("stg."),
            warehouse,
        )
        return quarantined.select(
            F.lit(asset.name).alias("table_name"),
            quarantined[0].alias("row_id"),
            "failed_checks",
        )

    return union_all(parallel_map(spark, quarantine_asset, select_assets("staging")))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: row count, null count and approximate distinct count."""
    tables = open_tables(spark, data_dir)
    return union_all(
        column_profile(label, tables(f"raw.{table}"))
        for table, label in EXPORT_NAMES.items()
    )
