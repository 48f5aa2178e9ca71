"""Jobs that load batches and changes into stored tables and return the resulting table.

Each job reads the export in ``data_dir`` and writes to ``warehouse_dir``, which defaults to a scratch warehouse in
the cluster's shared directory. Tables missing from the warehouse are seeded from the export.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Interval, is_in_dates
from tallyhouse.layers import marts
from tallyhouse.layers.refresh import refresh_sales_daily
from tallyhouse.loads.deliveries import (
    CUT_OFFS,
    ingest_line_deliveries,
    ingest_order_deliveries,
)
from tallyhouse.loads.incremental import ingest_changes, ingest_increment
from tallyhouse.loads.shop import BATCH_TABLES, LoadedShop, ShopLoader
from tallyhouse.loads.totals import summarize_deletion, summarize_load, recompute_totals
from tallyhouse.operators.keys import union_all
from tallyhouse.plans.assets import ASSETS, appending, derive_tables
from tallyhouse.plans.run import Run
from tallyhouse.sources.export import SNAPSHOT_DATE, Export
from tallyhouse.sources.warehouse import Warehouse

# Default date window that the order batches replace.
WINDOW_START = "2024-11-01"
WINDOW_END = "2024-11-30"


def source_load_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
) -> DataFrame:
    """Upsert customers and catalogue, reload the orders from ``start`` to ``end``, and report the counts."""
    loader = _create_shop_loader(spark, data_dir, warehouse_dir)
    window = Interval.parse(start, end)
    loader.run(window)
    return summarize_load(LoadedShop(loader.warehouse), window)


def load_batch_rejects(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
) -> DataFrame:
    """Dry-run the load: quarantine and list the batch rows it would reject, without loading anything."""
    rejected_by_table = _create_shop_loader(spark, data_dir, warehouse_dir).dry_run(
        Interval.parse(start, end)
    )
    return union_all(
        df.select(
            F.lit(BATCH_TABLES[name]).alias("batch"),
            df[0].alias("row_id"),
            "reason",
            "copies",
        )
        for name, df in rejected_by_table.items()
    )


def upsert_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the customer batch into the customer table by email."""
    return _upsert(_create_shop_loader(spark, data_dir, warehouse_dir), "customers")


def upsert_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the product batch into the product table by SKU."""
    return _upsert(_create_shop_loader(spark, data_dir, warehouse_dir), "products")


def upsert_variants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the variant batch by variant SKU. An existing variant keeps its product and its active flag."""
    return _upsert(
        _create_shop_loader(spark, data_dir, warehouse_dir), "product_variants"
    )


def window_reload_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
) -> DataFrame:
    """Replace the orders from ``start`` to ``end``, and their lines, with the batches; return the orders."""
    reload = (
        _create_shop_loader(spark, data_dir, warehouse_dir)
        .prepare_reload(Interval.parse(start, end))
        .publish()
    )
    return reload.orders.labelled("origin", kept_as="kept")


def window_reload_items(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
) -> DataFrame:
    """Replace the orders from ``start`` to ``end``, and their lines, with the batches; return the lines."""
    reload = (
        _create_shop_loader(spark, data_dir, warehouse_dir)
        .prepare_reload(Interval.parse(start, end))
        .publish()
    )
    return reload.lines.labelled("origin", kept_as="kept")


def delete_order_window(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
) -> DataFrame:
    """Undo a load: delete the orders from ``start`` to ``end`` and their lines; count deleted and remaining rows."""
    loader = _create_shop_loader(spark, data_dir, warehouse_dir)
    tables_before = {name: loader.read(name) for name in ("orders", "order_items")}
    loader.delete_window(Interval.parse(start, end))
    return union_all(
        summarize_deletion(name, df, loader.read(name))
        for name, df in tables_before.items()
    )


def recompute_order_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: str = "2024-01-01",
    end: str = "2024-12-31",
) -> DataFrame:
    """Reset the totals of the orders from ``start`` to ``end`` to the sum of their lines."""
    loader = _create_shop_loader(spark, data_dir, warehouse_dir)
    change = recompute_totals(
        loader.table("orders"), loader.read("order_items"), Interval.parse(start, end)
    )
    return change.labelled("changed", kept_as=False)


def ingest_raw_increment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    copied_at: str = SNAPSHOT_DATE,
) -> DataFrame:
    """Update an existing raw layer from a newer export, loading only the rows written since the previous one."""
    return ingest_increment(
        Warehouse(spark, warehouse_dir), Export(spark, data_dir, copied_at)
    )


def ingest_orders_by_delivery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_offs: Sequence[str] = CUT_OFFS,
) -> DataFrame:
    """Merge the order feed into the raw orders by delivery time, with one run per cut-off and one for the rest."""
    export = Export(spark, data_dir)
    orders = export.seed(Warehouse(spark, warehouse_dir).table("raw.orders"), "orders")
    for cut_off in (*cut_offs, None):
        ingest_order_deliveries(orders, export, cut_off)
    return orders.read()


def ingest_line_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_offs: Sequence[str] = CUT_OFFS,
) -> DataFrame:
    """Merge the line feed into the raw lines in the same runs as orders. Stale versions never restore deleted lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    export = Export(spark, data_dir)
    lines = export.seed(warehouse.table("raw.order_items"), "order_items")
    for cut_off in (*cut_offs, None):
        ingest_line_deliveries(lines, warehouse, export, cut_off)
    return lines.read().drop("last_updated_at")


def ingest_incremental_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    copied_at: str = SNAPSHOT_DATE,
) -> DataFrame:
    """Update the raw order table with only the rows changed since the last ingest."""
    export = Export(spark, data_dir)
    orders = export.seed(Warehouse(spark, warehouse_dir).table("raw.orders"), "orders")
    return ingest_changes(orders, export.read("order_changes"), copied_at).labelled(
        "action", kept_as="kept"
    )


def sales_daily_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    copied_at: str = SNAPSHOT_DATE,
) -> DataFrame:
    """Ingest the changed orders and recompute the sales mart only for their old and new order dates."""
    warehouse = Warehouse(spark, warehouse_dir)
    export = Export(spark, data_dir)
    orders = export.seed(warehouse.table("raw.orders"), "orders")
    items = export.seed(warehouse.table("raw.order_items"), "order_items")
    mart = warehouse.table("mart.sales_daily")
    # Builds the mart on the first run. After that it is a no-op, unless a previous run was interrupted.
    refresh_sales_daily(mart, orders, items)
    ingest_changes(orders, export.read("order_changes"), copied_at)
    refreshed_dates = refresh_sales_daily(mart, orders, items)
    return mart.read().withColumn(
        "refreshed", is_in_dates("sale_date", refreshed_dates)
    )


def sales_daily_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    periods: Sequence[str] = ("/2024-12-07", "2024-12-01/"),
) -> DataFrame:
    """Load the sales mart in append mode, with one quality-checked run per ``start/end`` period.

    Either bound may be omitted. Nothing is overwritten, so a day covered by two runs appears twice.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = derive_tables(Export(spark, data_dir))
    for period in periods:
        interval = Interval.parse(*period.split("/"))
        build_period_sales = partial(
            marts.sales_on_some_days, wanted=interval.contains("order_date")
        )
        mart = replace(
            ASSETS["mart.sales_daily"], transform=build_period_sales, write=appending
        )
        Run.begin(warehouse, kind="append", period=period).start([mart], tables)
    return warehouse.read("mart.sales_daily")


def _create_shop_loader(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> ShopLoader:
    return ShopLoader(Warehouse(spark, warehouse_dir), Export(spark, data_dir))


def _upsert(loader: ShopLoader, name: str) -> DataFrame:
    merged_df = loader.prepare_upsert(name).publish().labelled("action", kept_as="kept")
    value_columns = merged_df.drop("id", "action").columns
    return merged_df.selectExpr(
        "id", "if(action = 'inserted', NULL, id) AS prior_id", "action", *value_columns
    )
