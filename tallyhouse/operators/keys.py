"""Key-based operators: hot key detection, aggregation for skew joins and latest-record deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def find_hot_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame | None:
    """Return the keys with more than ``limit`` rows, or None. The result is materialized so Spark knows it is small."""
    hot_keys = materialize(
        df.groupBy(*keys).count().filter(F.col("count") > limit).drop("count")
    )
    return None if hot_keys.isEmpty() else hot_keys


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` while keeping a downstream join eligible for skew optimization.

    Spark splits a skewed join only if both sides come directly from a shuffle, but it would reuse a plain
    aggregate's partitioning. Also grouping by a hash of the key hides that partitioning without changing the groups.
    """
    return (
        df.groupBy(*keys, F.xxhash64(*keys).alias("_hash"))
        .agg(*aggregates)
        .drop("_hash")
    )


def get_latest_records(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, as ordered by ``order_by``.

    This uses an aggregate, so frequently updated keys are reduced map-side before the shuffle.
    """
    value_cols = [column for column in df.columns if column != key]
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(key, "_row.*").select(*df.columns)


def get_superseding_records(
    target: DataFrame, updates: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest update for each key, unless the existing row in ``target`` is newer.

    The added ``replaced`` struct holds the existing row, with all fields null for a new key. Rows are compared on
    the ``order_by`` columns present in ``target``. Nulls sort first and the update wins ties.
    """

    def build_target_struct(columns: Sequence[str]) -> Column:
        return F.struct(
            *(F.col(f"_stored_{column}").alias(column) for column in columns)
        )

    compare_cols = [column for column in order_by if column in target.columns]
    existing = target.selectExpr(
        key, *(f"`{column}` AS `_stored_{column}`" for column in target.columns)
    )
    superseding = (
        get_latest_records(updates, key, order_by)
        .join(existing, key, "left")
        .filter(F.struct(*compare_cols) >= build_target_struct(compare_cols))
    )
    # Build the struct after the join so that unused target columns are pruned from the scan and shuffle.
    return superseding.select(
        *updates.columns, build_target_struct(target.columns).alias("replaced")
    )
