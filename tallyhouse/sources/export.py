"""Read a Parquet export of the shop: one file or folder per table, named ``<table>.parquet``."""

from __future__ import annotations

import re
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import apply_sql_defaults
from tallyhouse.settings import BYTES_PER_BATCH
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import Table

# Export file names of the five operational tables. Change feeds and batches use their table names.
EXPORT_NAMES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "product_variants": "shop_variants",
    "orders": "shop_orders",
    "order_items": "shop_order_items",
}

# Default extraction time of the five operational tables.
SNAPSHOT_DATE = "2025-01-01"


class Source(Protocol):
    """Interface for reading the shop's tables with their declared schemas."""

    @property
    def extracted_at(self) -> str:
        """The timestamp up to which the tables are complete."""

    def read(self, table: str) -> DataFrame: ...


class Export:
    def __init__(
        self, spark: SparkSession, folder: str, extracted_at: str = SNAPSHOT_DATE
    ) -> None:
        self.spark = apply_sql_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self.extracted_at = extracted_at

    def path(self, table: str) -> str:
        return f"{self.folder}/{EXPORT_NAMES.get(table, table)}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and newly arriving files."""
        max_batch_bytes = BYTES_PER_BATCH.of(self.spark)
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # The streaming file source requires a directory or a glob, and only a glob also matches a single file.
        return reader.parquet(re.sub(r"\.parquet\Z", "{.parquet}", self.path(table)))

    def seed(self, target: Table, table: str) -> Table:
        """Initialize ``target`` from an exported table if it does not exist yet. No data is copied."""
        return target.adopt(
            self.path(table), SCHEMAS[table], extracted_at=self.extracted_at
        )
