"""Validation beyond the declared column checks: business rules, foreign keys, source constraints and formats."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import subtract_money, sum_money
from tallyhouse.operators.ids import pack_ids, with_membership
from tallyhouse.operators.keys import union_all
from tallyhouse.quality.checks import (
    NOT_NULL,
    UNIQUE,
    ColumnRules,
    check_columns,
    derived_from,
    in_range,
    matches,
)
from tallyhouse.session import parallel_map

# (child table, foreign key column, parent table whose id it references)
FOREIGN_KEYS = (
    ("product_variants", "product_id", "products"),
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "variant_id", "product_variants"),
)

# Constraints enforced by the source schema, which the raw tables should therefore still satisfy.
SOURCE_CONSTRAINTS: dict[str, ColumnRules] = {
    "customers": {
        "email": (NOT_NULL, UNIQUE),
        "country": (NOT_NULL,),
        "age": (NOT_NULL, in_range(low=0)),
    },
    "products": {"sku": (UNIQUE,)},
    "product_variants": {"variant_sku": (UNIQUE,), "is_active": (NOT_NULL,)},
    "order_items": {"total_price": (derived_from("quantity * unit_price"),)},
}

# A non-empty local part, one @, then a domain with an interior dot. The lookahead keeps matching linear-time.
EMAIL_PATTERN = r"[^@ \t\r\n]+@(?=[^@ \t\r\n]+\z)[^@][^.]*\.[^@]+"

# Non-blocking format and range checks: they are monitored but do not fail a run.
FORMAT_RULES: dict[str, ColumnRules] = {
    "stg.products": {"sku": (matches(r"SKU-[0-9]{4}-[A-Z]{2}"),)},
    "stg.product_variants": {"variant_sku": (matches(r"VAR-[0-9]{4}-[A-Z]{2}"),)},
    "stg.customers": {"email": (matches(EMAIL_PATTERN),), "age": (in_range(0, 100),)},
}


def check_tables(
    tables: Callable[[str], DataFrame], rules: Mapping[str, ColumnRules]
) -> DataFrame:
    """Run column rules over several tables in one job, reporting each rule's failure count as ``violations``."""
    results = union_all(
        check_columns(name, tables(name), column_rules)
        for name, column_rules in rules.items()
    )
    return results.drop("expected").withColumnRenamed("actual", "violations")


def with_line_totals(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``line_total``, both null for orders without line items."""
    line_totals = raw_items.groupBy(F.col("order_id").alias("id")).agg(
        F.count("*").alias("line_count"), sum_money("total_price").alias("line_total")
    )
    return raw_orders.join(line_totals, "id", "left")


def find_total_mismatches(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Return orders that have line items but whose total is null or differs from the sum of those items."""
    return (
        with_line_totals(raw_orders, raw_items)
        .filter(F.col("line_count").isNotNull() & _total_differs())
        .select(
            F.col("id").alias("order_id"),
            "status",
            "total_amount",
            "line_count",
            "line_total",
            subtract_money("total_amount", "line_total").alias("difference"),
        )
    )


def validate_business_rules(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Check in one pass that order totals are non-negative, match their line items and are zero when cancelled."""
    total = F.col("total_amount")
    # Rule name -> (filter for the orders it applies to, violation condition).
    rules = {
        "total_non_negative": (F.lit(True), total < 0),
        "total_matches_items": (F.col("line_count").isNotNull(), _total_differs()),
        "cancelled_total_zero": (F.col("status") == "cancelled", total != 0),
    }
    counts = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(applies).alias("rows_checked"),
            F.count_if(applies & is_violation).alias("violations"),
        )
        for name, (applies, is_violation) in rules.items()
    ]
    results = with_line_totals(raw_orders, raw_items).agg(
        F.array(*counts).alias("rules")
    )
    return results.select(F.inline("rules")).withColumn(
        "passed", F.col("violations") == 0
    )


def count_orphans(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return one row with the counts of child rows, orphaned rows and distinct missing parent keys."""
    flagged = with_membership(
        child.groupBy(column).count(), column, pack_ids(parent, "id"), "has_parent"
    )
    counts = flagged.groupBy(F.expr(f"if(has_parent, NULL, {column}) AS missing")).agg(
        F.sum("count").alias("count")
    )
    return counts.selectExpr(
        "coalesce(sum(count), 0) AS rows_checked",
        "coalesce(sum(count) FILTER (WHERE missing IS NOT NULL), 0) AS violations",
        "count(missing) AS missing_keys",
    )


def validate_foreign_keys(
    tables: Mapping[str, DataFrame], labels: Mapping[str, str]
) -> DataFrame:
    """Check every foreign key between the five raw ``tables``. ``labels`` maps them to their names in the result."""

    def check_foreign_key(foreign_key: tuple[str, str, str]) -> DataFrame:
        child, column, parent = foreign_key
        return count_orphans(tables[child], column, tables[parent]).select(
            F.lit(labels[child]).alias("child_table"),
            F.lit(column).alias("column_name"),
            F.lit(labels[parent]).alias("parent_table"),
            "*",
        )

    results = union_all(
        parallel_map(tables["orders"].sparkSession, check_foreign_key, FOREIGN_KEYS)
    )
    return results.withColumn("passed", F.col("violations") == 0)


def _total_differs() -> Column:
    return ~F.col("total_amount").eqNullSafe(F.col("line_total"))
