"""Entry points for streaming jobs that consume a feed and keep a table up to date.

Each job streams the export files in ``data_dir`` and writes to ``warehouse_dir``, which defaults to a temporary
warehouse in the cluster's checkpoint directory. It resumes from its last checkpoint in that warehouse, processes
the files that have arrived since, and returns its table. If ``every`` is set to a trigger interval such as
"1 minute", it keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layers import staging
from tallyhouse.layers.sales import catalog
from tallyhouse.sources.export import Export
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.landing import land_changes, merge_changes
from tallyhouse.streaming.matching import match_orders_with_lines
from tallyhouse.streaming.monitor import monitor_quality
from tallyhouse.streaming.overdue import alert_on_overdue_orders
from tallyhouse.streaming.runner import StreamRunner
from tallyhouse.streaming.sales import live_category_hourly, live_sales_daily


def stream_land_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest the order change feed into the raw layer, storing each change exactly once."""
    return land_changes(
        _changes(spark, data_dir), _create_runner(spark, warehouse_dir, every)
    )


def stream_order_upserts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the order change feed into a raw order table."""
    export = Export(spark, data_dir)
    return merge_changes(
        export.stream("order_changes"),
        export.path("orders"),
        _create_runner(spark, warehouse_dir, every),
    )


def stream_sales_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily order counts and paid revenue as orders are paid, cancelled, repriced or redated."""
    return live_sales_daily(
        _changes(spark, data_dir), _create_runner(spark, warehouse_dir, every)
    )


def stream_category_hourly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate demand by hour and category as order lines arrive."""
    export = Export(spark, data_dir)
    variants = export.read("product_variants").withColumnRenamed("id", "variant_id")
    product_catalog = catalog(variants, staging.products(export.read("products")))
    order_lines = staging.order_items(export.stream("order_items"))
    return live_category_hourly(
        order_lines, product_catalog, _create_runner(spark, warehouse_dir, every)
    )


def stream_order_line_match(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
    within_hours: float = 1,
) -> DataFrame:
    """Join the order and order line streams to detect mismatched totals early."""
    export = Export(spark, data_dir)
    runner = _create_runner(spark, warehouse_dir, every)
    return match_orders_with_lines(
        export.stream("orders"), export.stream("order_items"), runner, within_hours
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
    late_after_hours: float = 24,
) -> DataFrame:
    """Run data quality checks on the order change feed and count invalid and late rows per arrival day."""
    return monitor_quality(
        _changes(spark, data_dir),
        _create_runner(spark, warehouse_dir, every),
        late_after_hours,
    )


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
    allowed_hours: float = 24,
) -> DataFrame:
    """Emit an alert for each order that is still pending after ``allowed_hours``."""
    return alert_on_overdue_orders(
        _changes(spark, data_dir),
        _create_runner(spark, warehouse_dir, every),
        allowed_hours,
    )


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Export(spark, data_dir).stream("order_changes")


def _create_runner(
    spark: SparkSession, warehouse_dir: str | None, every: str | None
) -> StreamRunner:
    return StreamRunner(Warehouse(spark, warehouse_dir), every)
