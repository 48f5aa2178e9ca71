"""Load the shop's operational tables: upsert customers and catalogue, and reload a window of orders.

Every step validates its batch and writes the rejected rows to ``quarantine.<batch>``. All new rows are staged
before any are published, so a batch that fails the job leaves the tables unchanged. Steps are idempotent, so
an interrupted load can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import to_stored_total
from tallyhouse.functions.dates import Interval
from tallyhouse.loads import screening
from tallyhouse.loads.totals import with_line_total, with_recomputed_total
from tallyhouse.operators.upsert import build_upsert_rows
from tallyhouse.quality.rules import FOREIGN_KEYS
from tallyhouse.scratch import materialize
from tallyhouse.session import parallel_map, run_concurrently
from tallyhouse.sources.export import Export
from tallyhouse.sources.tables import StagedChange, Table
from tallyhouse.sources.warehouse import Warehouse

# The source batch for each table.
BATCH_TABLES = {
    "customers": "customer_batch",
    "products": "product_batch",
    "product_variants": "variant_batch",
    "orders": "order_batch",
    "order_items": "order_item_batch",
}

# The business key of each upserted table, and the columns that a batch may update in an existing row.
UPSERT_SPECS = {
    "customers": ("email", ("full_name", "country", "age", "updated_at")),
    "products": ("sku", ("name", "category", "updated_at")),
    "product_variants": (
        "variant_sku",
        (
            "color",
            "size",
            "manufacturing_price",
            "selling_price",
            "stock_quantity",
            "updated_at",
        ),
    ),
}


@dataclass(frozen=True)
class ReloadResult:
    """A reload's staged changes to ``orders`` and their lines. New rows have ``origin`` set to 'loaded'."""

    old_lines: StagedChange
    orders: StagedChange
    lines: StagedChange

    def publish(self) -> ReloadResult:
        """Publish line deletes, then orders, then new lines, so that an interruption never leaves orphaned lines."""
        for change in (self.old_lines, self.orders, self.lines):
            change.publish()
        return self


@dataclass(frozen=True)
class LoadedShop:
    """Exposes a warehouse's loaded ``shop`` tables as the source for its raw layer."""

    warehouse: Warehouse

    @property
    def extracted_at(self) -> str:
        return datetime.now(UTC).isoformat()

    def read(self, table: str) -> DataFrame:
        return self.warehouse.read(f"shop.{table}")


class ShopLoader:
    """Loads the batches of an export into ``shop.<table>``. Missing tables are seeded from that export."""

    def __init__(self, warehouse: Warehouse, export: Export) -> None:
        self.warehouse = warehouse
        self.export = export

    def table(self, name: str) -> Table:
        return self.export.seed(self.warehouse.table(f"shop.{name}"), name)

    def read(self, name: str) -> DataFrame:
        table = self.warehouse.table(f"shop.{name}")
        return table.read() if table.exists else self.export.read(name)

    def run(self, window: Interval) -> None:
        """Load all five batches, parent tables before child tables.

        New rows are never assigned an ID that a foreign key already references, so the steps are independent
        and can be staged concurrently.
        """
        upsert_tasks = [
            partial(self.prepare_upsert, name, self._references_to(name))
            for name in UPSERT_SPECS
        ]
        for change in run_concurrently(
            self.warehouse.spark, *upsert_tasks, partial(self.prepare_reload, window)
        ):
            change.publish()

    def dry_run(self, window: Interval) -> dict[str, DataFrame]:
        """Quarantine and return the rows of each table's batch that ``run`` would reject, without loading anything."""
        orders, affected_order_ids = self._screen_orders(window)
        lines = self._screen_lines(
            orders,
            self.read("order_items").join(affected_order_ids, "order_id", "left_anti"),
        )
        validated_batches = {name: self._screen(name) for name in UPSERT_SPECS} | {
            "orders": orders,
            "order_items": lines,
        }
        rejected_dfs = parallel_map(
            self.warehouse.spark,
            lambda name: self._set_aside(name, validated_batches[name]),
            validated_batches,
        )
        return dict(zip(validated_batches, rejected_dfs))

    def prepare_upsert(
        self, name: str, reserved_ids: Sequence[DataFrame] = ()
    ) -> StagedChange:
        """Stage an upsert of a table's batch by business key. Merged rows have an ``action`` column."""
        table, validated_df, (key, update_columns) = (
            self.table(name),
            self._screen(name),
            UPSERT_SPECS[name],
        )

        def stage_merge() -> StagedChange:
            upserts = build_upsert_rows(
                table.read(),
                screening.get_accepted_rows(validated_df),
                key,
                update_columns,
                "batch_seq",
                reserved_ids,
            )
            return table.merged(upserts, "id")

        change, _ = run_concurrently(
            self.warehouse.spark,
            stage_merge,
            lambda: self._set_aside(name, validated_df),
        )
        return change

    def prepare_reload(self, window: Interval) -> ReloadResult:
        """Stage a reload of the orders in ``window`` and their lines from the batches, recomputing order totals."""
        orders = self.table("orders")
        items = self.table("order_items")
        validated_orders, affected_order_ids = self._screen_orders(window)
        remaining_lines = items.read().join(affected_order_ids, "order_id", "left_anti")
        old_lines, validated_lines, _ = run_concurrently(
            self.warehouse.spark,
            lambda: items.deleted(self._lines_of(affected_order_ids), "id"),
            lambda: materialize(self._screen_lines(validated_orders, remaining_lines)),
            lambda: self._set_aside("orders", validated_orders),
        )
        origin = F.lit("loaded")
        lines = with_line_total(screening.get_accepted_rows(validated_lines))
        accepted_orders = screening.get_accepted_rows(validated_orders).withColumn(
            "total_amount", to_stored_total(F.lit(0))
        )
        orders_with_totals = with_recomputed_total(accepted_orders, lines).withColumn(
            "origin", origin
        )
        new_orders, new_lines, _ = run_concurrently(
            self.warehouse.spark,
            lambda: orders.merged(
                orders_with_totals,
                "id",
                deleting=orders.read().filter(window.contains("order_date")),
            ),
            lambda: items.merged(lines.withColumn("origin", origin), "id"),
            lambda: self._set_aside("order_items", validated_lines),
        )
        return ReloadResult(old_lines, new_orders, new_lines)

    def delete_window(self, window: Interval) -> None:
        """Delete the orders in ``window``, removing their lines first."""
        order_deletes = self.table("orders").deleted(
            self._order_ids_in(window).toDF("id"), "id"
        )
        self.table("order_items").deleted(
            self._lines_of(order_deletes.rows.selectExpr("id AS order_id")), "id"
        ).publish()
        order_deletes.publish()

    def _lines_of(self, order_ids: DataFrame) -> DataFrame:
        return self.read("order_items").join(order_ids, "order_id", "left_semi")

    def _screen(self, name: str) -> DataFrame:
        """Validate the batch for an upserted table."""
        batch = self.export.read(BATCH_TABLES[name])
        if name == "product_variants":
            return screening.validate_variants(batch, self.read("products"))
        return (
            screening.validate_customers(batch)
            if name == "customers"
            else screening.validate_products(batch)
        )

    def _screen_orders(self, window: Interval) -> tuple[DataFrame, DataFrame]:
        """Return the validated order batch and every ``order_id`` whose existing lines must be deleted."""
        batch = self.export.read("order_batch")
        existing_orders = self.read("orders")
        validated_orders, deleted_order_ids = run_concurrently(
            self.warehouse.spark,
            lambda: materialize(
                screening.validate_orders(
                    batch, window, existing_orders, self.read("customers")
                )
            ),
            lambda: self._order_ids_in(window),
        )
        return validated_orders, deleted_order_ids.union(
            screening.get_accepted_rows(validated_orders).select("id")
        )

    def _screen_lines(
        self, validated_orders: DataFrame, remaining_lines: DataFrame
    ) -> DataFrame:
        batch = self.export.read("order_item_batch")
        new_orders = screening.get_accepted_rows(validated_orders)
        return screening.validate_lines(
            batch, new_orders, remaining_lines, self.read("product_variants")
        )

    def _order_ids_in(self, window: Interval) -> DataFrame:
        """Materialize the order IDs in ``window``, so Spark knows their size and can avoid shuffling all lines."""
        return materialize(
            self.read("orders")
            .filter(window.contains("order_date"))
            .selectExpr("id AS order_id")
        )

    def _set_aside(self, name: str, validated_df: DataFrame) -> DataFrame:
        """Quarantine the rejected rows of a table's batch, with all their columns and the reject reason."""
        return self.warehouse.table(f"quarantine.{BATCH_TABLES[name]}").replace(
            screening.get_rejected_rows(validated_df)
        )

    def _references_to(self, name: str) -> list[DataFrame]:
        """Return the IDs referenced by existing and incoming rows. Reusing one would link orphans to the new row."""
        return [
            df.select(F.col(column).alias("id"))
            for child, column, parent in FOREIGN_KEYS
            if parent == name
            for df in (self.read(child), self.export.read(BATCH_TABLES[child]))
        ]
