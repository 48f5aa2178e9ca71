"""Incremental refresh of staging tables and marts from the changes merged into their inputs.

Each table commits the input versions it was built from together with its data. A refresh finds the keys affected
by later merges and recomputes only those from the current inputs. Nothing is double counted, so refreshes are
idempotent, and the next refresh catches up after a skipped or interrupted one.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import is_in_dates, is_on_utc_days, utc_day
from tallyhouse.functions.shop import is_paid
from tallyhouse.layers import marts, staging
from tallyhouse.layers.sales import SALES_TABLES, Sales
from tallyhouse.operators.ids import filter_by_ids
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import Table


@dataclass(frozen=True)
class Lineage:
    """A table and its persisted upstream ``inputs``, keyed by name."""

    table: Table
    inputs: dict[str, Table]

    @classmethod
    def of(cls, table: Table, inputs: Iterable[Table]) -> Lineage:
        return cls(table, {source.name: source for source in inputs})

    @property
    def notes(self) -> dict[str, dict[str, int]]:
        """The current input versions, to be stored as table metadata on refresh."""
        return {
            "inputs": {
                name: source.version.number for name, source in self.inputs.items()
            }
        }

    def is_current(self, but_for_merges_into: Collection[str] = ()) -> bool:
        merges_by_input = {
            name: source.merges_since(self._seen(name))
            for name, source in self.inputs.items()
        }
        return all(
            merges == [] or merges and name in but_for_merges_into
            for name, merges in merges_by_input.items()
        )

    def touched(self, name: str) -> DataFrame:
        """Return the before and after images of rows merged into an input since the last refresh."""
        return self.inputs[name].states_since(self._seen(name))

    def _seen(self, name: str) -> int | None:
        return self.table.notes.get("inputs", {}).get(name)


def refresh_staging_table(
    lineage: Lineage, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Incrementally refresh a staging table in which each row derives from a single raw row."""
    (raw_table,) = lineage.inputs.values()
    last_version = lineage.table.notes["inputs"][raw_table.name]
    changed_keys = raw_table.keys_since(last_version)
    staged_df = transform(raw_table.rows_since(last_version))
    merge_key = staged_df.columns[0]
    lineage.table.merged(
        staged_df, merge_key, deleting=changed_keys.toDF(merge_key)
    ).publish(**lineage.notes)


def refresh_sales_daily(mart: Table, orders: Table, items: Table) -> list[date] | None:
    """Refresh the daily sales mart from raw or staging tables and return the recomputed dates.

    If an input has been overwritten since the last refresh, do a full rebuild and return None.
    """
    lineage = Lineage.of(mart, [orders, items])
    is_raw = orders.name.startswith("raw.")

    def stage_if_raw(
        orders_df: DataFrame, items_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return (
            (staging.orders(orders_df), staging.order_items(items_df))
            if is_raw
            else (orders_df, items_df)
        )

    staged_inputs = stage_if_raw(orders.read(), items.read())
    if lineage.is_current():
        return []
    if not lineage.is_current(but_for_merges_into=lineage.inputs):
        mart.replace(marts.sales_daily(*staged_inputs), **lineage.notes)
        return None
    affected_days_df = get_affected_days(
        *stage_if_raw(lineage.touched(orders.name), lineage.touched(items.name)),
        staged_inputs[0],
    )
    days = sorted(day for (day,) in affected_days_df.collect())
    mart.replace(
        with_days_recomputed(mart.read(), *staged_inputs, days), **lineage.notes
    )
    return days


def get_affected_days(
    changed_orders: DataFrame, changed_items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the distinct ``sale_date`` values of changed orders and of orders that have or had a changed line."""
    parent_orders = filter_by_ids(orders, "order_id", changed_items.select("order_id"))
    order_dates = changed_orders.select("order_date").union(
        parent_orders.select("order_date")
    )
    return (
        order_dates.select(utc_day("order_date").alias("sale_date")).dropna().distinct()
    )


def with_days_recomputed(
    mart: DataFrame, orders: DataFrame, items: DataFrame, days: Collection[date]
) -> DataFrame:
    """Return the daily sales mart with ``days`` recomputed. It has only one row per day, so it is rewritten in full."""
    recomputed_df = marts.sales_on_some_days(
        orders, items, is_on_utc_days("order_date", days)
    )
    return mart.filter(~is_in_dates("sale_date", days)).unionByName(recomputed_df)


def get_affected_catalog(lineage: Lineage) -> tuple[DataFrame, DataFrame]:
    """Return all variants of products whose paid lines may have changed, and their ``Sales.by_variant`` totals."""
    sales = Sales(*(lineage.inputs[name].read() for name in SALES_TABLES))
    changed_paid_order_ids = (
        lineage.touched("stg.orders").filter(is_paid()).select("order_id")
    )
    paid_order_items = filter_by_ids(sales.items, "order_id", changed_paid_order_ids)
    variant_ids = paid_order_items.select("variant_id").union(
        lineage.touched("stg.order_items").select("variant_id")
    )
    product_ids = filter_by_ids(sales.variants, "variant_id", variant_ids).select(
        "product_id"
    )
    variants = materialize(filter_by_ids(sales.variants, "product_id", product_ids))
    items = filter_by_ids(sales.items, "variant_id", variants.select("variant_id"))
    return variants, materialize(
        Sales(sales.orders, items, variants, sales.products).by_variant()
    )
