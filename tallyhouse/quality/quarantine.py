"""Quarantine invalid rows instead of failing the whole table, so that clean rows remain available downstream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ids import count_duplicates
from tallyhouse.operators.keys import find_hot_keys
from tallyhouse.quality.checks import UNIQUE, ColumnRules
from tallyhouse.scratch import materialized
from tallyhouse.session import parallel_map, run_concurrently
from tallyhouse.sources.warehouse import Warehouse


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, in code point order, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(conditions[label], label) for label in sorted(conditions))
    )


def with_failed_checks(
    df: DataFrame, rules: ColumnRules, failing_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``failed_checks``, which lists each row's violations as ``column:check``.

    ``failing_keys`` maps additional labels to the distinct keys of the rows they apply to. All rows that share a
    value in a unique column are flagged, including the first, since there is no way to tell which one is correct.
    """
    rule_pairs = [
        (column, rule)
        for column, column_rules in rules.items()
        for rule in column_rules
    ]
    violations = {
        f"{column}:{rule.name}": F.expr(rule.broken_by(column))
        for column, rule in rule_pairs
        if rule != UNIQUE
    }
    unique_columns = [column for column, rule in rule_pairs if rule == UNIQUE]
    duplicate_values = parallel_map(
        df.sparkSession,
        lambda column: _find_duplicate_values(df, column),
        unique_columns,
    )
    duplicate_keys = {
        f"{column}:{UNIQUE.name}": values
        for column, values in zip(unique_columns, duplicate_values)
        if values is not None
    }
    flagged = df
    for label, keys in (duplicate_keys | dict(failing_keys)).items():
        flagged = flagged.join(
            keys.withColumn(label, F.lit(True)), keys.columns, "left"
        )
        violations[label] = F.col(label)
    return flagged.select(
        *df.columns, concat_matching_labels(violations).alias("failed_checks")
    )


def with_quarantined_parent(
    flagged: DataFrame, quarantined_parents: DataFrame, column: str
) -> DataFrame:
    """Add ``column:quarantined_parent`` to the ``failed_checks`` of the rows that refer to one of ``bad_parents``."""
    reasons = quarantined_parents.select(
        column, F.lit(f"{column}:quarantined_parent").alias("reason")
    ).distinct()
    labels = F.sort_array(
        F.array_append(
            F.array_remove(F.split("failed_checks", ","), ""), F.col("reason")
        )
    )
    return flagged.join(reasons, column, "left").withColumn(
        "failed_checks", F.concat_ws(",", labels)
    )[flagged.columns]


def get_clean_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter("failed_checks = ''").drop("failed_checks")


def get_invalid_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter("failed_checks <> ''")


def split_table(flagged: DataFrame, table: str, warehouse: Warehouse) -> DataFrame:
    """Write ``clean.<table>`` and ``quarantine.<table>``, and return the quarantined rows."""
    with materialized(flagged) as materialized_df:
        _, quarantined = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(f"clean.{table}").replace(
                get_clean_rows(materialized_df)
            ),
            lambda: warehouse.table(f"quarantine.{table}").replace(
                get_invalid_rows(materialized_df)
            ),
        )
    return quarantined


def _find_duplicate_values(df: DataFrame, column: str) -> DataFrame | None:
    """Return the duplicate values, or None. Count first, since that is much cheaper and there are usually none."""
    (counts,) = count_duplicates(df, column).collect()
    return find_hot_keys(df, [column], limit=1) if counts.repeats else None
