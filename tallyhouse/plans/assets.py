"""Asset definitions for every warehouse table: inputs, transforms and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import Interval
from tallyhouse.layers import marts, staging
from tallyhouse.layers.refresh import Lineage
from tallyhouse.layers.sales import SALES_TABLES, Sales
from tallyhouse.operators.ids import join_packed, prefilter_by_id_ranges
from tallyhouse.operators.keys import union_all
from tallyhouse.quality import sizes
from tallyhouse.quality.checks import (
    ColumnRules,
    CustomCheck,
    check_columns,
    count_repeated,
    count_where,
)
from tallyhouse.quality.declared import DeclaredCheck
from tallyhouse.quality.glossary import KEY, inherit_rules, require_columns
from tallyhouse.quality.quarantine import (
    get_invalid_rows,
    with_failed_checks,
    with_quarantined_parent,
)
from tallyhouse.reports import kpis
from tallyhouse.scratch import materialize
from tallyhouse.session import parallel_map
from tallyhouse.sources.export import Export, Source
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

# Resolves a table name such as "stg.orders". Names like "source.orders" refer to the operational source system.
TableResolver = Callable[[str], DataFrame]

LAYER_BY_PREFIX = {"raw": "raw", "stg": "staging", "mart": "mart"}

# Paid sales per variant: an intermediate result shared by all product marts, not a warehouse table.
VARIANT_SALES = "step.variant_sales"

TABLE_KEYS = {
    "stg.customers": "customer_id",
    "stg.products": "product_id",
    "stg.product_variants": "variant_id",
    "stg.orders": "order_id",
    "stg.order_items": "order_item_id",
    "mart.sales_daily": "sale_date",
    "mart.product_performance": "product_id",
    "mart.variant_profitability": "variant_id",
    "mart.customers_by_age": "age_group",
    "mart.customers_by_country": "country",
}


def replacing(asset: Asset, table: Table, tables: TableResolver) -> None:
    table.replace(asset.build(tables))


def appending(asset: Asset, table: Table, tables: TableResolver) -> None:
    table.append(asset.build(tables))


@dataclass(frozen=True)
class Asset:
    """A table that is built by applying ``transform`` to ``inputs`` and persisted by ``write``.

    ``after`` lists additional upstream dependencies. Checks run on ``checked_rows`` if set, otherwise on all rows.
    """

    name: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    after: tuple[str, ...] = ()
    rules: ColumnRules = field(default_factory=dict)
    custom_checks: tuple[CustomCheck, ...] = ()
    declared_checks: tuple[DeclaredCheck, ...] = ()
    write: Callable[[Asset, Table, TableResolver], None] = replacing
    checked_rows: Callable[[TableResolver], DataFrame] | None = None

    @property
    def key(self) -> str:
        """The primary key column of a regular asset."""
        return "id" if self.layer == "raw" else TABLE_KEYS[self.name]

    @property
    def layer(self) -> str:
        prefix = self.name.partition(".")[0]
        return LAYER_BY_PREFIX.get(prefix, prefix)

    def build(self, tables: TableResolver) -> DataFrame:
        return self.transform(*map(tables, self.inputs))

    def check(self, tables: TableResolver) -> DataFrame | None:
        """Return the results of the column and custom checks, or None if the asset has neither."""
        if not self.rules and not self.custom_checks:
            return None
        df = self.checked_rows(tables) if self.checked_rows else tables(self.name)
        results = [
            check.run(lambda name: df if name == self.name else tables(name))
            for check in self.custom_checks
        ]
        return union_all(
            [*results, check_columns(self.name, df, self.rules)]
            if self.rules
            else results
        )

    def lineage(self, table: Table, warehouse: Warehouse) -> Lineage:
        """Return the lineage linking ``table`` to its upstream warehouse tables."""
        names = SALES_TABLES if VARIANT_SALES in self.inputs else self.inputs
        return Lineage.of(
            table,
            (warehouse.table(name) for name in names if not name.startswith("source.")),
        )

    def flag(self, *inputs: DataFrame) -> DataFrame:
        """Apply ``transform`` to ``inputs`` and annotate each row with its ``failed_checks``."""
        df = self.transform(*inputs)
        tables = dict(zip(self.inputs, inputs)) | {self.name: df}
        invalid_ids_by_check = {
            f"{check.column}:{check.name}": check.culprits(
                *(tables[name] for name in check.inputs)
            )
            for check in self.custom_checks
            if check.culprits
        }
        return with_failed_checks(df, self.rules, invalid_ids_by_check)


def _raw_asset(table: str, after: tuple[str, ...] = ()) -> Asset:
    return Asset(f"raw.{table}", lambda df: df, (f"source.{table}",), after)


def _product_mart_asset(
    name: str, transform: Callable[[DataFrame], DataFrame], **checks: object
) -> Asset:
    return Asset(name, transform, (VARIANT_SALES,), after=SALES_TABLES, **checks)


def _kpi_asset(
    name: str,
    transform: Callable[..., DataFrame],
    inputs: tuple[str, ...],
    key: str,
    values: str,
) -> Asset:
    """Define a KPI mart whose ``key`` columns must be unique and non-null, and whose ``values`` must be non-null."""
    table, keys = f"mart.kpi_{name}", key.split()
    unique_checks = (
        (CustomCheck(table, "unique_key", (table,), count_repeated(keys)),)
        if keys
        else ()
    )
    after = SALES_TABLES if VARIANT_SALES in inputs else ()
    return Asset(
        table,
        transform,
        inputs,
        after,
        require_columns(*keys, *values.split()),
        unique_checks,
    )


def _wrap_sales_report(
    report: Callable[[Sales], DataFrame],
) -> Callable[..., DataFrame]:
    return lambda *staging_dfs: report(Sales(*staging_dfs))


BUYER_TABLES = ("stg.customers", "stg.orders")
RAW_CATALOG_TABLES = ("raw.order_items", "raw.product_variants", "raw.products")

# The assets of a regular run, in dependency order.
WAREHOUSE_ASSETS = (
    _raw_asset("customers"),
    _raw_asset("products"),
    _raw_asset("product_variants"),
    _raw_asset("orders"),
    # The source changes during extraction, so copy orders first to ensure none is missing its line items.
    _raw_asset("order_items", after=("raw.orders",)),
    Asset(
        "stg.customers",
        staging.customers,
        ("raw.customers",),
        rules=inherit_rules("customer", "created", "updated"),
    ),
    Asset(
        "stg.products",
        staging.products,
        ("raw.products",),
        rules=inherit_rules("product", "created", "updated"),
    ),
    Asset(
        "stg.orders",
        staging.orders,
        ("raw.orders",),
        after=("raw.customers",),
        rules=inherit_rules("order"),
    ),
    Asset(
        "stg.order_items",
        staging.order_items,
        ("raw.order_items",),
        rules=inherit_rules("order_item", "created"),
    ),
    Asset(
        "stg.product_variants",
        staging.product_variants,
        ("raw.product_variants", "stg.products"),
        rules=inherit_rules("variant", "created", "updated"),
        custom_checks=(
            CustomCheck(
                "stg.product_variants",
                "variant_sizes",
                ("stg.product_variants", "stg.products"),
                sizes.count_invalid,
                column="size",
                culprits=sizes.invalid_ids,
            ),
        ),
    ),
    Asset(
        "mart.sales_daily",
        marts.sales_daily,
        ("stg.orders", "stg.order_items"),
        rules=require_columns("sale_date", "orders_count", "items_count", "revenue"),
        custom_checks=(
            CustomCheck(
                "mart.sales_daily",
                "revenue_non_negative",
                ("mart.sales_daily",),
                count_where("revenue < 0"),
            ),
        ),
    ),
    _product_mart_asset(
        "mart.product_performance",
        marts.product_performance,
        rules=require_columns(
            "product_id",
            "product_name",
            "category",
            "items_sold",
            "gross_revenue",
            "avg_item_price",
        ),
        custom_checks=(
            CustomCheck(
                "mart.product_performance",
                "no_negative_prices",
                ("mart.product_performance",),
                count_where("least(avg_item_price, gross_revenue) < 0"),
            ),
        ),
    ),
    _product_mart_asset(
        "mart.variant_profitability",
        marts.variant_profitability,
        rules={
            "variant_id": KEY,
            **require_columns(
                "variant_sku",
                "product_id",
                "items_sold",
                "revenue",
                "cost",
                "profit",
                "margin_pct",
            ),
        },
    ),
    Asset("mart.customers_by_age", marts.customers_by_age, ("stg.customers",)),
    Asset("mart.customers_by_country", marts.customers_by_country, ("stg.customers",)),
)

# Marts that are built only when selected by name.
OPTIONAL_ASSETS = (
    Asset("mart.revenue_by_product", marts.revenue_by_product, RAW_CATALOG_TABLES),
    Asset("mart.revenue_by_category", marts.revenue_by_category, RAW_CATALOG_TABLES),
    _product_mart_asset(
        "mart.revenue_by_product_variant", marts.revenue_by_product_variant
    ),
)

KPI_ASSETS = (
    _kpi_asset(
        "aov_daily",
        kpis.average_order_value,
        ("stg.orders",),
        "sale_date",
        "paid_orders priced_orders revenue aov",
    ),
    _kpi_asset(
        "units_per_order",
        kpis.units_per_order,
        ("stg.orders", "stg.order_items"),
        "sale_date",
        "orders_with_items units units_per_order",
    ),
    _kpi_asset(
        "top_skus",
        kpis.top_skus,
        (VARIANT_SALES,),
        "position",
        "variant_sku items_sold revenue",
    ),
    _kpi_asset(
        "repeat_purchase_rate",
        kpis.repeat_purchase_rate,
        BUYER_TABLES,
        "",
        "repeat_customers buyers rate",
    ),
    _kpi_asset(
        "profit_monthly",
        _wrap_sales_report(kpis.profit_monthly),
        SALES_TABLES,
        "month",
        "items_sold revenue cost profit margin_pct",
    ),
    _kpi_asset(
        "customer_ltv",
        kpis.lifetime_values,
        BUYER_TABLES,
        "customer_id",
        "paid_orders revenue",
    ),
    _kpi_asset(
        "category_daily",
        _wrap_sales_report(kpis.category_daily),
        SALES_TABLES,
        "sale_date category",
        "items_sold revenue",
    ),
)

ASSETS = {
    asset.name: asset for asset in WAREHOUSE_ASSETS + OPTIONAL_ASSETS + KPI_ASSETS
}


def select_assets(layer: str | None = None, names: Sequence[str] = ()) -> list[Asset]:
    """Select assets by ``names`` if given, otherwise by ``layer``. Defaults to all assets of a regular run."""
    if unknown := set(names) - set(ASSETS):
        raise LookupError(f"Unknown assets: {', '.join(sorted(unknown))}")
    if names:
        return [asset for asset in ASSETS.values() if asset.name in names]
    if layer not in (None, *LAYER_BY_PREFIX.values()):
        raise LookupError(f"Unknown layer: {layer}")
    return [asset for asset in WAREHOUSE_ASSETS if layer in (None, asset.layer)]


def with_lineage_tracking(
    assets: Iterable[Asset], warehouse: Warehouse, source: Source | None
) -> list[Asset]:
    """Return copies of the assets that record lineage on write, so incremental runs can continue from that state."""

    def write_with_lineage(asset: Asset, table: Table, tables: TableResolver) -> None:
        if asset.layer == "raw":
            table.replace(asset.build(tables), extracted_at=source.extracted_at)
        else:
            table.replace(asset.build(tables), **asset.lineage(table, warehouse).notes)

    return [replace(asset, write=write_with_lineage) for asset in assets]


def restrict_to_interval(
    interval: Interval | None, assets: Iterable[Asset]
) -> list[Asset]:
    """Restrict extraction to the orders placed in ``interval`` and their line items. None means no restriction."""
    if interval is None:
        return list(assets)

    def filter_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
        order_ids = orders.selectExpr("id AS order_id")
        return join_packed(
            prefilter_by_id_ranges(items, "order_id", order_ids), order_ids, "order_id"
        )

    # Write these two without an extraction timestamp so a later ingest does not treat them as complete.
    overrides = {
        "raw.orders": {
            "transform": lambda orders: orders.filter(interval.contains("order_date")),
            "write": replacing,
        },
        "raw.order_items": {
            "transform": filter_order_items,
            "inputs": ("source.order_items", "raw.orders"),
            "write": replacing,
        },
    }
    return [replace(asset, **overrides.get(asset.name, {})) for asset in assets]


def with_quarantine(assets: Iterable[Asset]) -> list[Asset]:
    """Return the assets with rows that fail staging checks routed to ``quarantine.<table>``.

    Rows are validated once, when building the quarantine table, and the rest are staged. A variant cannot be staged
    without its product, so it is quarantined with it. Line items can be staged without their order, so they stay.
    """

    def split_staging_asset(asset: Asset) -> list[Asset]:
        quarantine_name = asset.name.replace("stg.", "quarantine.")

        def get_invalid_variants(
            variants: DataFrame, products: DataFrame, invalid_products: DataFrame
        ) -> DataFrame:
            flagged = asset.flag(
                variants, products.unionByName(invalid_products.drop("failed_checks"))
            )
            return get_invalid_rows(
                with_quarantined_parent(flagged, invalid_products, "product_id")
            )

        def get_valid_rows(*inputs: DataFrame) -> DataFrame:
            df = asset.transform(*inputs[:-1]).filter(F.col(asset.key).isNotNull())
            return df.join(inputs[-1], asset.key, "left_anti")

        quarantine_asset = Asset(
            quarantine_name,
            lambda *inputs: get_invalid_rows(asset.flag(*inputs)),
            asset.inputs,
            asset.after,
        )
        if asset.name == "stg.product_variants":
            quarantine_asset = replace(
                quarantine_asset,
                transform=get_invalid_variants,
                inputs=(*asset.inputs, "quarantine.products"),
            )
        return [
            quarantine_asset,
            replace(
                asset,
                transform=get_valid_rows,
                inputs=(*asset.inputs, quarantine_name),
                write=replacing,
            ),
        ]

    return [
        part
        for asset in assets
        for part in (
            split_staging_asset(asset) if asset.layer == "staging" else [asset]
        )
    ]


def with_variant_sales(
    tables: TableResolver, building: Iterable[Asset]
) -> TableResolver:
    """Extend ``tables`` to resolve ``VARIANT_SALES``, materializing it once if several assets in ``building`` read it."""
    is_shared = sum(VARIANT_SALES in asset.inputs for asset in building) > 1
    lock = Lock()

    @cache
    def get_variant_sales() -> DataFrame:
        df = Sales.of(tables).by_variant()
        return materialize(df) if is_shared else df

    def resolve_table(name: str) -> DataFrame:
        if name != VARIANT_SALES:
            return tables(name)
        with lock:
            return get_variant_sales()

    return resolve_table


def derive_tables(
    source: Source | None,
    building: Iterable[Asset] = (),
    warehouse: Warehouse | None = None,
) -> TableResolver:
    """Return a resolver that derives assets as lazy DataFrames, for callers that do not need them persisted.

    Tables are read from ``warehouse`` if they exist there, and otherwise derived from ``source``. Assets listed
    in ``building`` share their common intermediate results.
    """

    @cache
    def derive_table(name: str) -> DataFrame:
        prefix, _, table = name.partition(".")
        if prefix == "source":
            return source.read(table)
        if warehouse and (
            warehouse.table(name).exists or prefix == "raw" and source is None
        ):
            return warehouse.read(name)
        return ASSETS[name].build(tables)

    tables = with_variant_sales(derive_table, building)
    return tables


def open_tables(
    spark: SparkSession, folder: str, building: Iterable[Asset] = ()
) -> TableResolver:
    """Return a resolver for the warehouse or export in ``folder``. Missing tables are derived on demand."""
    warehouse = Warehouse(spark, folder)
    if warehouse.files.exists(warehouse.runs_folder):
        return derive_tables(None, building, warehouse)
    return derive_tables(Export(spark, folder), building)


def get_or_build_tables(
    assets: Iterable[Asset], warehouse: Warehouse, export: Export
) -> dict[str, Table]:
    """Return each asset's table by name, building missing tables without checks in a temporary warehouse.

    This keeps data that a run's quality gate has blocked out of the real warehouse.
    """
    tables = {asset.name: warehouse.table(asset.name) for asset in assets}
    missing = [ASSETS[name] for name, table in tables.items() if not table.exists]
    temp_warehouse = Warehouse(warehouse.spark)
    resolve_table = derive_tables(export, missing, warehouse)

    def build_temp_table(asset: Asset) -> Table:
        table = temp_warehouse.table(asset.name)
        if asset.layer == "raw":
            return export.seed(table, asset.name.removeprefix("raw."))
        table.replace(resolve_table(asset.name))
        return table

    return tables | {
        table.name: table
        for table in parallel_map(warehouse.spark, build_temp_table, missing)
    }
