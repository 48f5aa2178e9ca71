"""Read the operational database over JDBC through a named connection.

Connections are defined as Spark settings, so that credentials stay in the cluster configuration::

    spark.tallyhouse.connection.shop.url       jdbc:postgresql://db.example.com/shop
    spark.tallyhouse.connection.shop.user      warehouse
    spark.tallyhouse.connection.shop.password  ...
    spark.tallyhouse.connection.shop.schema    public

``schema`` names the database schema, and ``numPartitions`` limits concurrent reads per table. All other
keys are passed through to Spark's JDBC source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import SCHEMAS, SHOP_TABLES

CONNECTION_PREFIX = "spark.tallyhouse.connection."

# Without a fetch size, some JDBC drivers buffer the entire result set in memory.
DEFAULT_OPTIONS = {"fetchsize": "10000", "numPartitions": "32"}


def list_connection_names(spark: SparkSession) -> list[str]:
    keys = (
        key.removeprefix(CONNECTION_PREFIX)
        for key in spark.conf.getAll
        if key.startswith(CONNECTION_PREFIX)
    )
    return sorted(key.removesuffix(".url") for key in keys if key.endswith(".url"))


@dataclass(frozen=True)
class Database:
    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    schema: str | None = None

    @classmethod
    def named(cls, spark: SparkSession, connection: str) -> Database:
        prefix = f"{CONNECTION_PREFIX}{connection}."
        options = {
            key.removeprefix(prefix): spark.conf.get(key)
            for key in spark.conf.getAll
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise LookupError(
                f"There is no connection {connection!r}: set {prefix}url."
            )
        schema = options.pop("schema", None)
        return cls(spark, DEFAULT_OPTIONS | options, schema)

    @property
    def extracted_at(self) -> str:
        return datetime.now(UTC).isoformat()

    def read(self, table: str) -> DataFrame:
        """Read the table in evenly sized partitions by id range and cast it to its declared schema."""
        key = next(
            f'"{name}"'
            for name in self._reader(table).load().columns
            if name.lower() == "id"
        )
        bounds = self._cuts(table, key)
        lower = ["1 = 1", *(f"{key} > {b}" for b in bounds)]
        upper = [*(f"{key} <= {b}" for b in bounds), "1 = 1"]
        predicates = [f"{low} AND {high}" for low, high in zip(lower, upper)]
        options = dict(self.options)
        df = self.spark.read.jdbc(
            options.pop("url"),
            self._qualified(table),
            predicates=predicates,
            properties=options,
        )
        return df.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table])
        )

    def missing_columns(self) -> list[str]:
        """Test the connection and return the declared columns missing from the database, as ``table.column``."""
        actual = {
            table: {name.lower() for name in self._reader(table).load().columns}
            for table in SHOP_TABLES
        }
        return [
            f"{table}.{name}"
            for table in SHOP_TABLES
            for name in SCHEMAS[table].names
            if name not in actual[table]
        ]

    def _cuts(self, table: str, key: str) -> list[int]:
        """Return id quantiles from the database's index as partition bounds. An outlier id would skew equal strides."""

        def fetch_values(query: str) -> list[int]:
            return [
                value
                for (value,) in self._reader(table)
                .option("dbtable", f"({query}) answer")
                .load()
                .collect()
            ]

        (row_count,) = fetch_values(
            f"SELECT COUNT(*) AS counted FROM {self._qualified(table)}"
        )
        ordered_sql = f"SELECT {key} AS cut FROM {self._qualified(table)} ORDER BY {key} OFFSET 0 ROWS"
        numbered_sql = (
            f"SELECT cut, ROW_NUMBER() OVER () AS place FROM ({ordered_sql}) ordered"
        )
        partition_size = row_count // int(self.options["numPartitions"]) + 1
        return sorted(
            fetch_values(
                f"SELECT cut FROM ({numbered_sql}) numbered WHERE MOD(place, {partition_size}) = 0"
            )
        )

    def _reader(self, table: str) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options)
            .option("dbtable", self._qualified(table))
        )

    def _qualified(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table
