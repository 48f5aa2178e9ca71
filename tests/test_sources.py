"""Tests for database and text dump sources, and for SQL queries over the warehouse."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from tallyhouse.sources.catalog import run_sql
from tallyhouse.sources.database import (
    CONNECTION_PREFIX,
    Database,
    list_connection_names,
)
from tallyhouse.sources.export import Export
from tallyhouse.sources.schemas import SHOP_TABLES
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def database_url(spark, awkward_shop):
    """Load the shop tables into Derby, which ships with Spark and runs in-process without opening a port."""
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    for table in SHOP_TABLES:
        Export(spark, awkward_shop).read(table).write.jdbc(
            f"{url};create=true", f"sales.{table}"
        )
    return url


@pytest.fixture
def connection(configure, database_url):
    options = {"url": database_url, "schema": "sales", "numPartitions": 3}
    configure(
        {f"{CONNECTION_PREFIX}shop.{key}": value for key, value in options.items()}
    )
    return "shop"


def test_connection_supports_listing_validation_and_partitioned_reads(
    spark, connection
):
    database = Database.named(spark, connection)
    assert list_connection_names(spark) == [connection]
    assert database.missing_columns() == []
    partition_sizes = [
        row["count"]
        for row in database.read("orders")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        len(partition_sizes) == 3 and max(partition_sizes) - min(partition_sizes) <= 3
    )
    assert "jdbc" not in repr(database)


def test_unknown_connection_error_names_missing_config_key(spark):
    with pytest.raises(LookupError, match="spark.tallyhouse.connection.other.url"):
        Database.named(spark, "other")


def test_sql_reads_current_version_of_every_table_type(spark, warehouse):
    def make_numbers_df(start, stop):
        return spark.range(start, stop).selectExpr("id", "int(id % 3) AS remainder")

    schema = make_numbers_df(0, 0).schema
    warehouse.table("mart.nothing").create(schema)
    partitioned = warehouse.table("mart.partitioned").create(
        schema, partition_by="remainder"
    )
    partitioned.replace(make_numbers_df(0, 6))
    for start in (9, 10):
        partitioned.merged(make_numbers_df(start, start + 1), "remainder").publish()
    merged = warehouse.table("raw.numbers")
    for start in (0, 3):
        merged.append(make_numbers_df(start, start + 3))
    merged.deleted(make_numbers_df(0, 2), "id").publish()
    labelled_df = make_numbers_df(5, 7).selectExpr("*", "'new' AS label")
    merged.add_columns(labelled_df.schema).merged(labelled_df, "id").publish()
    for name in warehouse.table_names():
        assert_same_rows(
            run_sql(warehouse, f"SELECT * FROM {name.upper()}"), warehouse.read(name)
        )
    assert [
        row.tableName for row in run_sql(warehouse, "SHOW TABLES IN mart").collect()
    ] == ["nothing", "partitioned"]
    assert not spark.catalog.databaseExists("mart")
