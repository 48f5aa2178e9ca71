"""Bitmask and range optimizations for mostly sequential IDs. Sparse IDs get no speedup, but results stay exact.

A set of IDs is packed into one bitmask per block of 64, which greatly reduces the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.operators.keys import aggregate_for_skew_join
from tallyhouse.scratch import materialize

# Maximum number of ID range predicates pushed down to a scan.
MAX_RANGES = 64
BITMASK_SCHEMA = "_block bigint, _mask bigint"


def count_duplicates(rows: DataFrame, column: str, **conditions: str) -> DataFrame:
    """Return one row with the total count (``rows``), duplicate count (``repeats``) and a count per SQL condition.

    The duplicate count is the number of non-null values in ``column`` minus the number of distinct values.
    """
    quoted_col = f"`{column}`"
    if isinstance(rows.schema[column].dataType, IntegralType):
        group_key = _block(column)
        distinct_count = f"bit_count(bit_or({_bit_expr(column)}))"
    else:
        group_key = quoted_col
        distinct_count = f"least(count({quoted_col}), 1)"
    count_exprs = {
        "rows": "count(*)",
        "repeats": f"count({quoted_col}) - {distinct_count}",
    }
    count_exprs |= {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    group_counts = rows.groupBy(F.expr(f"{group_key} AS _group")).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    return group_counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_exprs)
    )


def pack_ids(table: DataFrame, key: str, *group_cols: str) -> DataFrame:
    """Pack the IDs in ``key`` into bitmasks, grouped by ``group_cols``.

    Once Spark knows their size, the masks can be broadcast even if the table far exceeds the broadcast threshold.
    """
    ids = table.selectExpr(
        f"{_block(key)} AS _block", f"{_bit_expr(key)} AS _bit", *group_cols
    )
    return aggregate_for_skew_join(
        ids, ["_block", *group_cols], F.expr("bit_or(_bit) AS _mask")
    )


def with_membership(
    rows: DataFrame, column: str, masks: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the ID in ``column`` is present in ``masks``."""
    return rows.join(masks, _is_in_mask(column), "left").selectExpr(
        *rows.columns, f"_mask IS NOT NULL AS {flag_col}"
    )


def exclude_packed_ids(rows: DataFrame, column: str, masks: DataFrame) -> DataFrame:
    """Return the rows whose ID in ``column`` is not present in ``masks``."""
    return rows.join(masks, _is_in_mask(column), "left_anti")


def filter_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` is in ``ids``. The IDs are read once and materialized as masks of known size."""
    masks = materialize(pack_ids(ids.toDF("id"), "id"))
    ranges = [
        (start * 64, end * 64 + 63)
        for start, end in _compute_id_ranges(masks.select("_block"))
    ]
    return _filter_by_ranges(rows, column, ranges).join(
        masks, _is_in_mask(column), "left_semi"
    )


def join_packed(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join via bitmasks to a ``lookup`` with a unique ID ``key`` and other columns that rarely vary by ID."""
    masks = pack_ids(lookup, key, *lookup.drop(key).columns)
    return rows.join(masks, _is_in_mask(key)).drop("_block", "_mask")


def count_by_parent(
    rows: DataFrame, lookup: DataFrame, key: str, group_col: str
) -> DataFrame:
    """Count ``rows`` per ``group_col`` of ``lookup``, matching on ``key`` as ``join_packed`` does.

    IDs are pre-aggregated before the shuffle. Adaptive query execution would not split a hot key, because rows
    that contain only the ID compress to almost nothing.
    """
    key_counts = (
        rows.groupBy(key)
        .count()
        .join(pack_ids(lookup, key, group_col), _is_in_mask(key))
    )
    return key_counts.groupBy(group_col).agg(F.sum("count").alias("count"))


def prefilter_by_id_ranges(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` falls within a small set of ranges covering all ``ids``.

    Applied before a join on those IDs, this lets Parquet skip row groups without changing the result. An old ID
    among recent ones gets its own range, which avoids scanning everything in between.
    """
    return _filter_by_ranges(rows, column, _compute_id_ranges(ids))


def _compute_id_ranges(ids: DataFrame) -> list[tuple[int, int]]:
    ids = ids.toDF("id").dropna()
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return []
    bucket_bits = ((max_id - min_id) // (MAX_RANGES - 1)).bit_length()
    buckets = sorted(
        ids.groupBy(F.shiftright("id", bucket_bits))
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    ranges: list[tuple[int, int]] = []
    for _, start, end in buckets:
        # Merge nearby ranges: skipping a narrow gap is not worth an extra predicate on every scanned row.
        if ranges and start - ranges[-1][1] <= 1 + 2**bucket_bits // 4:
            start, _ = ranges.pop()
        ranges.append((start, end))
    return ranges


def _filter_by_ranges(
    rows: DataFrame, column: str, ranges: list[tuple[int, int]]
) -> DataFrame:
    if not ranges:
        return rows.limit(0)
    return rows.filter(
        " OR ".join(
            f"`{column}` >= {start}L AND `{column}` <= {end}L" for start, end in ranges
        )
    )


def _is_in_mask(column: str) -> Column:
    return F.expr(f"_block = {_block(column)} AND _mask & {_bit_expr(column)} <> 0")


def _block(column: str) -> str:
    return f"shiftright(`{column}`, 6)"


def _bit_expr(column: str) -> str:
    return f"shiftleft(1L, int(`{column}` & 63))"
