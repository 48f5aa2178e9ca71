"""Validate a batch against the operational schema's constraints before it is loaded.

A database would reject a whole batch for one bad row. Here each row gets a ``reason``: the first constraint
it violates, or null if it is valid. ``copies`` is the number of identical batch rows it represents.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Interval
from tallyhouse.operators.ids import pack_ids, with_membership


def validate_customers(batch: DataFrame) -> DataFrame:
    return _with_reject_reason(
        batch, _with_single_copy_count(batch), negative_age=F.col("age") < 0
    )


def validate_products(batch: DataFrame) -> DataFrame:
    return _with_reject_reason(batch, _with_single_copy_count(batch))


def validate_variants(batch: DataFrame, products: DataFrame) -> DataFrame:
    flagged_df = _with_exists_flag(
        _with_single_copy_count(batch), "product_id", products, "has_product"
    )
    return _with_reject_reason(
        batch,
        flagged_df,
        optional=("color", "size"),
        unknown_parent=~F.col("has_product"),
    )


def validate_orders(
    batch: DataFrame, window: Interval, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Validate the orders that will replace those in ``window``. IDs of the replaced orders may be reused."""
    flagged_df = _with_exists_flag(
        _deduplicate_with_counts(batch), "customer_id", customers, "has_customer"
    )
    return _with_reject_reason(
        batch,
        _with_exists_flag(
            flagged_df, "id", orders.filter(~window.contains("order_date")), "is_taken"
        ),
        outside_window=~window.contains("order_date"),
        unknown_parent=~F.col("has_customer"),
        id_taken=F.col("is_taken"),
    )


def validate_lines(
    batch: DataFrame,
    new_orders: DataFrame,
    remaining_lines: DataFrame,
    variants: DataFrame,
) -> DataFrame:
    """Validate the lines of ``new_orders``. ID conflicts are checked only against ``remaining_lines``."""
    flagged_df = _with_exists_flag(
        _deduplicate_with_counts(batch), "order_id", new_orders, "has_order"
    )
    flagged_df = _with_exists_flag(flagged_df, "variant_id", variants, "has_variant")
    return _with_reject_reason(
        batch,
        _with_exists_flag(flagged_df, "id", remaining_lines, "is_taken"),
        unknown_parent=~(F.col("has_order") & F.col("has_variant")),
        id_taken=F.col("is_taken"),
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("reason", "copies")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the deduplicated rejected rows, with their occurrence counts in ``copies``."""
    rejected_df = validated_df.filter("reason IS NOT NULL")
    return rejected_df.groupBy(*rejected_df.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )


def _with_single_copy_count(batch: DataFrame) -> DataFrame:
    """Set ``copies`` to 1. An upsert keeps one row per key anyway, so the deduplication shuffle can be skipped."""
    return batch.withColumn("copies", F.lit(1))


def _deduplicate_with_counts(batch: DataFrame) -> DataFrame:
    return batch.groupBy(*batch.columns).agg(F.count("*").alias("copies"))


def _with_exists_flag(
    df: DataFrame, column: str, reference_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, indicating whether ``column`` matches an ID in ``reference_df``."""
    return with_membership(df, column, pack_ids(reference_df, "id"), flag_column)


def _with_reject_reason(
    batch: DataFrame,
    flagged_df: DataFrame,
    optional: Collection[str] = (),
    **violations: Column,
) -> DataFrame:
    required = [column for column in batch.columns if column not in optional]
    reason = F.when(
        F.expr(" OR ".join(f"{column} IS NULL" for column in required)), "null_value"
    )
    for name, condition in violations.items():
        reason = reason.when(condition, name)
    return flagged_df.select(*batch.columns, reason.alias("reason"), "copies")
