"""Approximate distinct counts using HyperLogLog sketches, which are fixed-size and merge without double counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
LOG2_REGISTERS = 14

MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values of any type. Hashing first also ensures empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), LOG2_REGISTERS
    )


def merged(sketch: Column | str) -> Column:
    """Aggregate HLL sketches into their union."""
    return F.hll_union_agg(sketch)


def distinct_estimate(sketch: Column | str) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))


def sketch_merge_group() -> Column:
    """Return a grouping key for pre-aggregating table-wide sketches, so no single task merges every partial sketch."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
