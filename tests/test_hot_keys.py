"""Test that skew handling spreads hot keys across tasks without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.definitions import load_query
from tallyhouse.jobs import JOBS
from tallyhouse.layers.facts import build_line_facts
from tallyhouse.layers.sales import Sales
from tallyhouse.operators.keys import aggregate_for_skew_join
from tallyhouse.operators.ordering import (
    SLICE,
    SlicedWindows,
    apply_per_group,
    with_position,
)
from tallyhouse.plans.assets import open_tables
from tallyhouse.settings import HOT_GROUP_ROWS
from tests.comparison import query_duckdb, assert_same_rows

SLICING_JOBS = [
    "order_status_history",
    "purchase_intervals",
    "price_realization",
    "customer_rfm_scores",
    "product_abc_classes",
    "line_price_outliers",
]
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def thin_slices(configure):
    configure(
        {HOT_GROUP_ROWS.key: 2, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )


@pytest.mark.parametrize("name", SLICING_JOBS)
def test_sliced_job_matches_sql_definition(spark, thin_slices, awkward_shop, name):
    assert_same_rows(
        JOBS[name](spark, awkward_shop), query_duckdb(awkward_shop, load_query(name))
    )


def test_only_hot_groups_are_split_into_balanced_slices(spark, thin_slices):
    df = spark.range(2400).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")

    def assign_slices(groups, windows):
        is_sliced = isinstance(windows, SlicedWindows)
        return (
            windows.sliced(groups, ["id"])
            if is_sliced
            else groups.withColumn(SLICE, F.lit(None))
        )

    slice_sizes = dict(
        apply_per_group(df, ["key"], assign_slices).groupBy(SLICE).count().collect()
    )
    assert slice_sizes.pop(None) == 1600
    assert max(slice_sizes.values()) < 200


def test_row_numbers_are_consecutive_across_slices(spark, thin_slices):
    numbered = with_position(spark.range(100), [F.desc("id")])
    assert dict(numbered.collect()) == {row_id: 100 - row_id for row_id in range(100)}


def test_line_facts_use_skew_joins_for_hot_variant_and_customer(
    spark, configure, large_shop
):
    configure(AGGRESSIVE_SKEW_JOIN_CONF | {"spark.sql.shuffle.partitions": 32})
    read_table = open_tables(spark, large_shop)
    # Repartition because Spark splits a skewed partition only by map task, and each table is a single file.
    facts = build_line_facts(
        Sales.of(lambda name: read_table(name).repartition(8)),
        read_table("stg.customers"),
    )
    checksum = facts.agg(F.bit_xor(F.xxhash64(*facts.columns)))
    checksum.collect()
    plan = checksum._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"\(skew=true\) \[([a-z_]+)", plan)) == {
        "variant_id",
        "customer_id",
    }


def test_aggregated_lookup_allows_skew_join(spark, configure):
    configure(AGGRESSIVE_SKEW_JOIN_CONF)
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, id) AS key"
    )
    joined = df.join(
        aggregate_for_skew_join(df, ["key"], F.count("*").alias("rows")), "key"
    )
    assert joined.toArrow().num_rows == 40_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
