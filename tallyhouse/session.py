"""SparkSession configuration and helpers for submitting jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Results do not depend on any of these settings.
SQL_DEFAULTS = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # These tables compress to about 100,000 rows per megabyte, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Skip the pre-write sort when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Sketches are aggregated by day or by month and category, which exceeds the default of 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Spark 4.1 assumes a union of co-partitioned inputs preserves their partitioning. A downstream join then fails
    # if AQE repartitions one of the inputs, and every table with merges is read as such a union.
    "spark.sql.unionOutputPartitioning": "false",
    # The default, INT96, has no statistics, so timestamp filters could never skip a row group.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes that every micro-batch reuses; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Streaming queries run in cloned sessions, which would otherwise each recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_sql_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` to the session without overriding explicitly set values."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to a few items, one thread each, so that short Spark jobs share the cluster."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run a few independent actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)
