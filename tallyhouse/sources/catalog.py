"""SQL over stored tables, which appear in Spark's catalog as ``raw.orders``, ``mart.sales_daily`` and so on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.scratch import create_scratch_dir
from tallyhouse.session import parallel_map
from tallyhouse.sources.tables import DELETED, SEQUENCE, Table, empty_relation_sql
from tallyhouse.sources.warehouse import Warehouse

# All threads share one catalog, so their view names would collide without a lock.
_CATALOG_LOCK = Lock()


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL statement that can reference any table in the warehouse."""
    with tables_by_name(warehouse.spark, map(warehouse.table, warehouse.table_names())):
        return warehouse.spark.sql(query)


@contextmanager
def tables_by_name(spark: SparkSession, tables: Iterable[Table]) -> Iterator[None]:
    """Register each table as a view and drop the views on exit. DataFrames defined in the block remain valid.

    An existing view or table with the same name is never replaced; Spark raises an error instead.
    """
    tables = list(tables)
    with _CATALOG_LOCK, ExitStack() as cleanup:

        def register_view(table: Table) -> None:
            spark.sql(f"CREATE VIEW {table.name} AS {_build_view_sql(spark, table)}")
            cleanup.callback(spark.sql, f"DROP VIEW {table.name}")

        for layer in {table.name.partition(".")[0] for table in tables}:
            if not spark.catalog.databaseExists(layer):
                spark.sql(
                    f"CREATE DATABASE `{layer}` LOCATION '{create_scratch_dir(spark)}'"
                )
                cleanup.callback(_drop_if_empty, spark, layer)
        parallel_map(spark, register_view, tables)
        yield


def _drop_if_empty(spark: SparkSession, database: str) -> None:
    if spark.sql(f"SHOW TABLES IN `{database}`").filter("NOT isTemporary").isEmpty():
        spark.sql(f"DROP DATABASE `{database}`")


def _build_view_sql(spark: SparkSession, table: Table) -> str:
    """Build the SQL equivalent of ``Table.read``, since a permanent view cannot be created from a DataFrame."""
    version = table.version
    column_names = table.schema.names

    def build_scan(folders: list[str], *metadata_columns: str) -> str:
        # Read the table's own folders in a single glob scan, unless their partitions or columns may differ.
        managed_folders = [
            folder.rpartition("/")[2]
            for folder in folders
            if folder.startswith(f"{table.folder}/")
        ]
        if (
            len(managed_folders) == len(folders)
            and not version.partition_by
            and not version.added_columns
        ):
            folders = [f"{table.folder}/data/{{{','.join(managed_folders)}}}"]
        return f"({' UNION ALL '.join(build_select(folder, metadata_columns) for folder in folders)})"

    def build_select(folder: str, metadata_columns: tuple[str, ...]) -> str:
        stored_columns = (
            spark.read.parquet(folder).columns
            if version.added_columns
            else column_names
        )
        columns = (
            f"`{name}`" if name in stored_columns else f"NULL AS `{name}`"
            for name in column_names
        )
        return (
            f"SELECT {', '.join([*columns, *metadata_columns])} FROM parquet.`{folder}`"
        )

    relations = [build_scan(version.folders)] if version.folders else []
    if version.merges:
        key = f"`{version.key}`"
        merge_scan = build_scan(version.merges, DELETED, SEQUENCE)
        latest_per_key = f"(SELECT {key}, max({SEQUENCE}) AS {SEQUENCE} FROM {merge_scan} GROUP BY {key})"
        relations = [
            f"{rel} LEFT ANTI JOIN {latest_per_key} USING ({key})" for rel in relations
        ]
        relations.append(
            f"{merge_scan} LEFT SEMI JOIN {latest_per_key} USING ({key}, {SEQUENCE}) WHERE NOT {DELETED}"
        )
    projection = ", ".join(f"`{name}`" for name in column_names)
    return " UNION ALL ".join(
        [
            empty_relation_sql(table.schema),
            *(f"SELECT {projection} FROM {rel}" for rel in relations),
        ]
    )
