"""Incremental runs for new deliveries and backfills for one interval, on a warehouse that retains its history.

Both only override how an asset is written and which of its rows are checked. Execution order, the quality gate
and run records work as in any other run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Interval
from tallyhouse.layers import refresh, staging
from tallyhouse.loads.deliveries import ingest_line_deliveries, ingest_order_deliveries
from tallyhouse.operators.ids import filter_by_ids
from tallyhouse.plans.assets import (
    VARIANT_SALES,
    WAREHOUSE_ASSETS,
    Asset,
    TableResolver,
    with_lineage_tracking,
)
from tallyhouse.plans.run import SKIPPED, Run
from tallyhouse.scratch import materialize
from tallyhouse.sources.export import Export, Source
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

ORDER_TABLES = ("raw.orders", "raw.order_items", "stg.orders", "stg.order_items")


def run_increment(
    warehouse: Warehouse,
    export: Export,
    cut_off: str | None = None,
    assets: Sequence[Asset] = WAREHOUSE_ASSETS,
) -> Run:
    """Merge feed deliveries from before ``cut_off`` and refresh the affected downstream tables.

    Checks are non-blocking and nothing is quarantined, so each table matches what an ungated run would build.
    """
    catalog_cache, lock = {}, Lock()

    def get_cached_catalog(lineage: refresh.Lineage) -> tuple[DataFrame, DataFrame]:
        """Return the affected catalog, computed once for all marts last built from the same input versions."""
        with lock:
            if (cache_key := repr(lineage.table.notes["inputs"])) not in catalog_cache:
                catalog_cache[cache_key] = refresh.get_affected_catalog(lineage)
            return catalog_cache[cache_key]

    def write_incremental(asset: Asset, table: Table, tables: TableResolver) -> None:
        lineage = asset.lineage(table, warehouse)
        if asset.name == "raw.orders":
            ingest_order_deliveries(table, export, cut_off)
        elif asset.name == "raw.order_items":
            ingest_line_deliveries(table, warehouse, export, cut_off)
        elif lineage.is_current():
            return
        elif not lineage.is_current(but_for_merges_into=ORDER_TABLES):
            table.replace(asset.build(tables), **lineage.notes)
        elif asset.layer == "staging":
            refresh.refresh_staging_table(lineage, asset.transform)
        elif VARIANT_SALES in asset.inputs:
            variants, variant_sales = get_cached_catalog(lineage)
            table.merged(
                asset.transform(variant_sales), asset.key, deleting=variants
            ).publish(**lineage.notes)
        else:
            refresh.refresh_sales_daily(table, *lineage.inputs.values())

    incremental_assets = [replace(asset, write=write_incremental) for asset in assets]
    return Run.begin(warehouse, kind="increment", cut_off=cut_off).start(
        incremental_assets, warehouse.read, gated=False
    )


def run_backfill(warehouse: Warehouse, source: Source, start: str, end: str) -> Run:
    """Run a gated backfill that replaces only the orders placed from ``start`` to ``end`` and their line items.

    The scope covers orders dated in the interval in either the source or the warehouse, and their line items in either.
    Only the interval's orders, line items and days are checked. Customers and the catalog are fully reloaded.
    """
    run = Run.begin(warehouse, kind="backfill", start=start, end=end)
    interval = Interval.parse(start, end)
    period = f"{start}/{end}"
    state_table = warehouse.table("state.backfill_scope")
    scope = _persist_pending_scope(
        state_table, period, _get_backfill_scope(warehouse, source, interval)
    )

    def replace_scoped_rows(asset: Asset, table: Table, tables: TableResolver) -> None:
        ids = scope.filter(F.col("kind") == asset.name.partition(".")[2]).select("id")
        df = asset.transform(filter_by_ids(tables(asset.inputs[0]), "id", ids))
        table.merged(
            table.completed(df), asset.key, deleting=ids.toDF(asset.key)
        ).publish()

    def recompute_days(asset: Asset, table: Table, tables: TableResolver) -> None:
        days = {day for (day,) in scope.select("sale_date").dropna().collect()} | set(
            interval.days()
        )
        table.replace(
            refresh.with_days_recomputed(
                table.read(), *map(tables, asset.inputs), days
            ),
            **table.notes,
        )

    def get_rows_to_check(name: str, tables: TableResolver) -> DataFrame:
        if name == "mart.sales_daily":
            return tables(name).filter(
                F.col("sale_date").between(interval.start.date(), interval.end.date())
            )
        orders = tables("stg.orders").filter(interval.contains("order_date"))
        return (
            orders
            if name == "stg.orders"
            else filter_by_ids(tables(name), "order_id", orders.select("order_id"))
        )

    overrides = {name: {"write": replace_scoped_rows} for name in ORDER_TABLES}
    overrides["mart.sales_daily"] = (
        {"write": recompute_days} if warehouse.table("mart.sales_daily").exists else {}
    )
    for name in ("stg.orders", "stg.order_items", "mart.sales_daily"):
        overrides[name]["checked_rows"] = partial(get_rows_to_check, name)
    assets = [
        replace(asset, **overrides.get(asset.name, {}))
        for asset in with_lineage_tracking(WAREHOUSE_ASSETS, warehouse, source)
    ]
    run.start(assets, run.upstream(source))
    if run.status_of("mart.sales_daily") != SKIPPED:
        state_table.deleted(scope.select("period").distinct(), "period").publish()
    return run


def _get_backfill_scope(
    warehouse: Warehouse, source: Source, interval: Interval
) -> DataFrame:
    """Return the ``id`` and ``kind`` of each order and line item to backfill, plus each old and new ``sale_date``."""

    def union_source_and_raw(table: str) -> DataFrame:
        source_df = source.read(table)
        return source_df.union(
            warehouse.read(f"raw.{table}").select(*source_df.columns)
        )

    orders = union_source_and_raw("orders")
    lines = union_source_and_raw("order_items")
    order_ids = materialize(
        orders.filter(interval.contains("order_date")).select("id").distinct()
    )
    line_ids = materialize(
        filter_by_ids(lines, "order_id", order_ids).select("id").distinct()
    )
    parent_order_ids = filter_by_ids(lines, "id", line_ids).select("order_id")
    existing_orders = staging.orders(warehouse.read("raw.orders"))
    affected_days = refresh.get_affected_days(
        filter_by_ids(orders, "id", order_ids), parent_order_ids, existing_orders
    )
    ids = order_ids.withColumn("kind", F.lit("orders")).union(
        line_ids.withColumn("kind", F.lit("order_items"))
    )
    return ids.unionByName(affected_days, allowMissingColumns=True)


def _persist_pending_scope(
    state_table: Table, period: str, scope: DataFrame
) -> DataFrame:
    """Persist and return ``scope`` combined with that of earlier attempts that never reached the sales mart.

    Call this before any table changes: a retry would otherwise miss raw orders that have moved out of the interval.
    """
    new_scope = scope.withColumn("period", F.lit(period))
    matches_period = F.col("period") == period
    previous_scope = state_table.create(new_scope.schema).read().filter(matches_period)
    return (
        state_table.merged(new_scope.unionByName(previous_scope).distinct(), "period")
        .publish()
        .rows
    )
