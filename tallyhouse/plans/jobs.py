"""Jobs that build the whole warehouse or a single layer and report the results.

Each job reads the export in ``data_dir`` and writes to ``warehouse_dir``, which defaults to a temporary warehouse
in the cluster's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import MONEY_TYPE, sum_money
from tallyhouse.loads.deliveries import CUT_OFFS, ReplayedExport
from tallyhouse.operators.keys import union_all
from tallyhouse.plans import figures
from tallyhouse.plans.assets import (
    ASSETS,
    TABLE_KEYS,
    KPI_ASSETS,
    Asset,
    derive_tables,
    select_assets,
    get_or_build_tables,
)
from tallyhouse.plans.increments import run_backfill, run_increment
from tallyhouse.plans.run import Run, resume_run, run_warehouse
from tallyhouse.quality.declared import read_checks
from tallyhouse.quality.sizes import FaultInjectingSource
from tallyhouse.sources.catalog import tables_by_name
from tallyhouse.sources.export import Export
from tallyhouse.sources.schemas import SHOP_TABLES
from tallyhouse.sources.warehouse import Warehouse

# Default date range for windowed runs.
QUARTER_START = "2024-04-01"
QUARTER_END = "2024-06-30"

# Reconciles paid revenue per UTC month across layers. Raw includes negative totals; staging and mart match.
REVENUE_BY_LAYER_SQL = """
    WITH figures AS (
        SELECT date_from_unix_date(int(floor(unix_seconds(order_date) / 86400))) AS day, 'raw' AS layer, 1 AS counted,
               if(status IN ('paid', 'shipped'), total_amount, NULL) AS amount
        FROM raw.orders
        UNION ALL
        SELECT date_from_unix_date(int(floor(unix_seconds(order_date) / 86400))), 'staging', 1, total_amount
        FROM stg.orders WHERE status IN ('paid', 'shipped')
        UNION ALL
        SELECT sale_date, 'mart', items_count, revenue FROM mart.sales_daily
    )
    SELECT trunc(day, 'month') AS month,
           coalesce(sum(counted) FILTER (WHERE layer = 'raw'), 0) AS raw_orders,
           coalesce(sum(amount) FILTER (WHERE layer = 'raw'), 0) AS raw_paid_total,
           coalesce(sum(counted) FILTER (WHERE layer = 'staging'), 0) AS paid_orders,
           coalesce(sum(amount) FILTER (WHERE layer = 'staging'), 0) AS staged_paid_total,
           coalesce(sum(amount) FILTER (WHERE layer = 'mart'), 0) AS mart_revenue,
           coalesce(sum(counted) FILTER (WHERE layer = 'mart'), 0) AS mart_items
    FROM figures
    GROUP BY month
"""


def warehouse_run_gated(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    checks_file: str | None = None,
) -> DataFrame:
    """Build all fifteen assets for all dates, skipping those downstream of a table that fails its checks."""
    checks = read_checks(spark, checks_file) if checks_file else []
    return run_warehouse(
        Warehouse(spark, warehouse_dir), Export(spark, data_dir), checks=checks
    ).report()


def warehouse_run_window(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: str = QUARTER_START,
    end: str = QUARTER_END,
    all_time: bool = False,
) -> DataFrame:
    """Run a gated build for orders placed from ``start`` to ``end``, or for all dates if ``all_time`` is set."""
    window = {} if all_time else {"start": start, "end": end}
    return run_warehouse(
        Warehouse(spark, warehouse_dir), Export(spark, data_dir), **window
    ).report()


def warehouse_run_quarantined(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse with invalid rows quarantined, so the marts are built from valid rows only."""
    return run_warehouse(
        Warehouse(spark, warehouse_dir), Export(spark, data_dir), quarantine=True
    ).report()


def warehouse_run_chaos(
    spark: SparkSession, data_dir: str, percent: float = 5, seed: int = 42
) -> DataFrame:
    """Inject invalid sizes, build a temporary warehouse from them, and report which assets the checks block.

    The run covers all dates. ``violations_before`` counts an asset's violations in the original data, and
    ``violations_injected`` counts the rest. Sizes only affect variants, so only that table is checked twice.
    """
    export = Export(spark, data_dir)
    variants = ASSETS["stg.product_variants"]
    outcomes = (
        run_warehouse(Warehouse(spark), FaultInjectingSource(export, percent, seed))
        .outcomes()
        .drop("start")
    )
    baseline = variants.check(derive_tables(export)).agg(F.sum("actual")).scalar()
    was_checked = (F.col("asset") == variants.name) & (F.col("checks_run") > 0)
    report = outcomes.withColumn(
        "violations_before",
        F.when(was_checked, baseline).otherwise(F.col("violations")),
    )
    return report.withColumn(
        "violations_injected", F.col("violations") - F.col("violations_before")
    )


def warehouse_run_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_offs: Sequence[str] = CUT_OFFS,
) -> DataFrame:
    """Load the feeds into all three layers, with one run per cut-off and one for the remainder, and count changes."""
    export = Export(spark, data_dir)
    warehouse = _bootstrap_warehouse(
        Warehouse(spark, warehouse_dir), export, select_assets()
    )
    reports = [
        figures.with_change_counts(run_increment(warehouse, export, cut_off))
        for cut_off in (*cut_offs, None)
    ]
    count_cols = [f"rows_{action}" for action in figures.ACTIONS]
    return _union_with_run_number(reports).select(
        "run", "asset", *count_cols, "row_count", "control_total", "checks_failed"
    )


def warehouse_run_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    periods: Sequence[str] = (
        "2024-05-01/2024-05-31",
        "2025-01-01/2025-01-01",
        "2024-12-01/2024-12-31",
    ),
) -> DataFrame:
    """Run a gated backfill per ``start/end`` period, replacing only that period's orders with their latest state."""
    export = Export(spark, data_dir)
    warehouse = _bootstrap_warehouse(
        Warehouse(spark, warehouse_dir), export, select_assets()
    )
    source = ReplayedExport(export)
    reports = [
        figures.with_control_totals(run_backfill(warehouse, source, *period.split("/")))
        for period in periods
    ]
    return _union_with_run_number(reports).select(
        "run", "asset", "status", "row_count", "control_total", "checks_failed"
    )


def product_marts_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest both feeds and recompute only the affected rows of the two product marts."""
    marts = ["mart.product_performance", "mart.variant_profitability"]
    inputs = [
        f"{layer}.{table}"
        for layer in ("raw", "stg")
        for table in SHOP_TABLES
        if table != "customers"
    ]
    export = Export(spark, data_dir)
    assets = select_assets(names=inputs + marts)
    warehouse = _bootstrap_warehouse(Warehouse(spark, warehouse_dir), export, assets)
    run = run_increment(warehouse, export, assets=assets)

    def read_with_actions(mart: str) -> DataFrame:
        table = warehouse.table(mart)
        key = TABLE_KEYS[mart]
        revenue_col = figures.MART_TOTALS[mart]
        changes = figures.get_row_changes(
            table, run.request["versions"].get(mart), key, ["items_sold", revenue_col]
        )
        df = table.read().join(changes, key, "left").fillna("kept", ["action"])
        return df.withColumns(
            {"mart": F.lit(mart), "row_id": F.col(key), "revenue": F.col(revenue_col)}
        )

    products, variants = map(read_with_actions, marts)
    dimensions = [
        "mart",
        "row_id",
        "product_id",
        "product_name",
        "category",
        "variant_sku",
    ]
    measures = [
        "items_sold",
        "revenue",
        "avg_item_price",
        "cost",
        "profit",
        "margin_pct",
        "selling_price_below_cost",
    ]
    return products.unionByName(variants, allowMissingColumns=True).select(
        *dimensions, *measures, "action"
    )


def warehouse_run_resume(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Resume the warehouse's latest run and report which attempt built each asset."""
    run = resume_run(
        Run.latest(Warehouse(spark, warehouse_dir)), Export(spark, data_dir)
    )
    return run.outcomes().selectExpr(
        "asset", "start AS built_in_start", "row_count", "checks_failed"
    )


def build_staging_layer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build only the staging layer, seeding any missing raw tables from the export's files."""
    warehouse = Warehouse(spark, warehouse_dir)
    _seed_raw_layer(warehouse, Export(spark, data_dir))
    run = run_warehouse(warehouse, layer="staging")
    rows_in = _aggregate_per_asset(
        warehouse,
        {a.name: (a.inputs[0], F.count("*")) for a in select_assets("staging")},
        "rows_in",
    )
    return (
        run.outcomes()
        .join(rows_in, "asset")
        .selectExpr(
            "asset",
            "status",
            "rows_in",
            "row_count AS rows_out",
            "checks_run",
            "checks_failed",
            "violations",
        )
    )


def build_mart_layer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build only the mart layer from persisted staging tables and report a control total for each mart."""
    run = _run_on_staging(
        select_assets("mart"), Warehouse(spark, warehouse_dir), Export(spark, data_dir)
    )
    totals = {
        mart: (mart, sum_money(column)) for mart, column in figures.MART_TOTALS.items()
    }
    joined = run.outcomes().join(
        _aggregate_per_asset(run.warehouse, totals, "control_total"), "asset"
    )
    return joined.select(
        "asset", "status", "row_count", "control_total", "checks_run", "checks_failed"
    )


def build_kpi_layer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and validate the seven KPI marts for use by SQL queries and dashboards."""
    run = _run_on_staging(
        KPI_ASSETS, Warehouse(spark, warehouse_dir), Export(spark, data_dir)
    )
    report = figures.with_control_totals(run)
    return report.select(
        "asset", "status", "row_count", "control_total", "checks_run", "checks_failed"
    )


def preview_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, rows: int = 10
) -> DataFrame:
    """Return the sales mart's earliest days and the top rows of the other four. Does not modify the warehouse."""
    mart_tables = get_or_build_tables(
        select_assets("mart"), Warehouse(spark, warehouse_dir), Export(spark, data_dir)
    )
    return union_all(
        figures.preview_table(mart_tables[mart], rows).select(
            F.lit(mart).alias("mart"),
            "position",
            F.col(TABLE_KEYS[mart]).cast("string").alias("row_key"),
            F.col(column).cast(MONEY_TYPE).alias("value"),
        )
        for mart, column in figures.MART_RANKING_COLUMNS.items()
    )


def adhoc_sql_layers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sql: str = REVENUE_BY_LAYER_SQL,
) -> DataFrame:
    """Run ``sql`` against the raw, staging and mart tables. The default query reconciles paid revenue across them.

    Does not modify the warehouse. Any of the fifteen tables that are missing are built temporarily for this query.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    existing = {name: warehouse.table(name) for name in warehouse.table_names()}
    with tables_by_name(
        spark,
        (
            existing
            | get_or_build_tables(select_assets(), warehouse, Export(spark, data_dir))
        ).values(),
    ):
        return spark.sql(sql)


def _seed_raw_layer(warehouse: Warehouse, export: Export) -> None:
    for table in SHOP_TABLES:
        export.seed(warehouse.table(f"raw.{table}"), table)


def _bootstrap_warehouse(
    warehouse: Warehouse, export: Export, assets: Sequence[Asset]
) -> Warehouse:
    """If any raw table is missing, build all missing assets from the export in a single ungated run."""
    if (
        warehouse.files.exists(warehouse.runs_folder)
        and (latest := Run.latest(warehouse)).request["kind"] == "full"
    ):
        resume_run(latest, export)
    missing = [asset for asset in assets if not warehouse.table(asset.name).exists]
    if any(asset.layer == "raw" for asset in missing):
        run_warehouse(
            warehouse, export, names=[asset.name for asset in missing], gated=False
        )
    return warehouse


def _run_on_staging(
    assets: Sequence[Asset], warehouse: Warehouse, export: Export
) -> Run:
    staging_tables = get_or_build_tables(select_assets("staging"), warehouse, export)
    return Run.begin(warehouse, kind="marts").start(
        assets, lambda name: staging_tables[name].read()
    )


def _union_with_run_number(reports: list[DataFrame]) -> DataFrame:
    return union_all(
        report.withColumn("run", F.lit(run_number))
        for run_number, report in enumerate(reports, 1)
    )


def _aggregate_per_asset(
    warehouse: Warehouse, aggregates: dict[str, tuple[str, Column]], name: str
) -> DataFrame:
    """Return one row per asset, with the aggregate over its specified warehouse table in column ``name``."""
    return union_all(
        warehouse.read(table).agg(F.lit(asset).alias("asset"), aggregate.alias(name))
        for asset, (table, aggregate) in aggregates.items()
    )
