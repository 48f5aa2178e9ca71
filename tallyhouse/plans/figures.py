"""Run metrics for warehouse tables: row counts, control totals and change counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money
from tallyhouse.loads.deliveries import LINE_METADATA_SCHEMA
from tallyhouse.operators.ids import filter_by_ids
from tallyhouse.operators.keys import union_all
from tallyhouse.operators.ordering import top_n
from tallyhouse.plans.assets import ASSETS
from tallyhouse.plans.run import Run
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import Table

# Each mart's control total column, and the column its preview is ranked by. The daily mart is previewed by date.
MART_TOTALS = {
    "mart.sales_daily": "revenue",
    "mart.product_performance": "gross_revenue",
    "mart.variant_profitability": "revenue",
    "mart.customers_by_age": "total_customers",
    "mart.customers_by_country": "total_customers",
}
MART_RANKING_COLUMNS = MART_TOTALS | {"mart.variant_profitability": "profit"}

# A table's control total is the sum of the first of these columns found in its schema.
CONTROL_COLUMNS = (
    "total_amount",
    "total_price",
    "revenue",
    "gross_revenue",
    "units",
    "repeat_customers",
)
ACTIONS = ("inserted", "updated", "deleted")


def preview_table(table: Table, limit: int) -> DataFrame:
    """Return the top rows of a ranked mart, or the first rows of any other table sorted by all columns."""
    is_ranked = table.name in MART_RANKING_COLUMNS and table.name != "mart.sales_daily"
    sort_cols = (
        [F.desc(MART_RANKING_COLUMNS[table.name]), ASSETS[table.name].key]
        if is_ranked
        else table.schema.names
    )
    return top_n(table.read(), sort_cols, limit)


def with_control_totals(run: Run) -> DataFrame:
    """Return the run's outcomes with each table's full ``row_count`` and ``control_total``, even if not rebuilt."""

    def compute_totals(name: str) -> DataFrame:
        table = run.warehouse.table(name)
        df = table.read()
        control_col = next(
            (F.col(column) for column in CONTROL_COLUMNS if column in df.columns),
            F.lit(0),
        )
        metrics = df.agg(F.lit(name), F.count("*"), sum_money(control_col)).toDF(
            "asset", "row_count", "control_total"
        )
        return _materialize_if_merged(table, metrics)

    totals = [
        compute_totals(name)
        for name in run.finished()
        if run.warehouse.table(name).exists
    ]
    return (
        run.outcomes()
        .drop("row_count")
        .join(materialize(union_all(totals)), "asset", "left")
    )


def with_change_counts(run: Run) -> DataFrame:
    """Extend ``with_control_totals`` with the number of rows the run inserted, updated and deleted per table."""

    def count_changes(name: str) -> DataFrame:
        table = run.warehouse.table(name)
        key = ASSETS[name].key
        changes = get_row_changes(
            table, run.request["versions"].get(name), key, table.schema.names
        )
        count_exprs = (
            F.count_if(F.col("action") == action).alias(f"rows_{action}")
            for action in ACTIONS
        )
        return _materialize_if_merged(
            table, changes.agg(F.lit(name).alias("asset"), *count_exprs)
        )

    change_counts = materialize(union_all(map(count_changes, run.finished())))
    return (
        with_control_totals(run)
        .join(change_counts, "asset", "left")
        .fillna(0, change_counts.columns[1:])
    )


def get_row_changes(
    table: Table, since_version: int | None, key: str, columns: list[str]
) -> DataFrame:
    """Return the ``key`` and ``action`` of each row whose ``columns`` differ from those at ``since_version``.

    If the table has only been changed by merges, only the merged keys are compared.
    """
    after = table.read()
    before = table.as_of(since_version).read() if since_version else after.limit(0)
    if (merges := table.merges_since(since_version)) == []:
        return after.select(key, F.lit("kept").alias("action")).limit(0)
    if merges:
        before = filter_by_ids(before, key, table.keys_since(since_version))
        after = table.rows_since(since_version)
    values = F.struct(
        *(column for column in columns if column not in LINE_METADATA_SCHEMA.names)
    )
    joined = before.select(key, values.alias("old")).join(
        after.select(key, values.alias("new")), key, "full"
    )
    action = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS action"
    return joined.filter("NOT old <=> new").selectExpr(key, action)


def _materialize_if_merged(table: Table, metrics: DataFrame) -> DataFrame:
    """Materialize ``metrics`` if the table has merges, so that no single query holds every table's broadcasts."""
    return materialize(metrics) if table.version.merges else metrics
