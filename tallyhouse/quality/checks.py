"""Column checks and custom checks.

Every check returns one row: ``table_name``, ``column_name``, ``check_name``, ``rows_checked``, ``actual``,
``expected`` and ``passed``. Failures are reported as rows rather than raised, so one never masks the others.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from numbers import Number

from pyspark.sql import DataFrame

from tallyhouse.operators.ids import count_duplicates
from tallyhouse.operators.keys import union_all


@dataclass(frozen=True)
class Rule:
    """A column constraint. ``breach`` is a SQL fragment that, appended to the column name, matches invalid values.

    Most conditions evaluate to null for a null value, which does not count as a violation.
    """

    name: str
    breach: str | None

    def broken_by(self, column: str) -> str:
        return f"`{column}` {self.breach}"


# Maps each column of a table to its rules.
ColumnRules = Mapping[str, Sequence[Rule]]

NOT_NULL = Rule("not_null", "IS NULL")
POSITIVE = Rule("positive", "<= 0")
# The only rule that cannot be evaluated row by row.
UNIQUE = Rule("unique", None)


def in_range(low: object = None, high: object = None) -> Rule:
    """Require values to be within an inclusive range. Either bound may be omitted, but not both."""
    if low is None and high is None:
        raise ValueError("A range needs at least one end.")
    if high is None:
        return Rule("range", f"< {_sql_literal(low)}")
    if low is None:
        return Rule("range", f"> {_sql_literal(high)}")
    return Rule("range", f"NOT BETWEEN {_sql_literal(low)} AND {_sql_literal(high)}")


def accepted_values(*values: object) -> Rule:
    return Rule("accepted_values", f"NOT IN ({', '.join(map(_sql_literal, values))})")


def matches(pattern: str) -> Rule:
    """Require the entire value to match ``pattern``. Unlike ``$``, the end anchor rejects a trailing newline."""
    return Rule("regex", "NOT RLIKE " + _sql_literal(rf"\A(?:{pattern})\z"))


def derived_from(expression: str) -> Rule:
    """Require the value to equal a SQL expression over the same row."""
    return Rule("derived", f"<> ({expression})")


def check_columns(table_name: str, df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Count violations of every rule, with one scan per unique column. Row-level rules share the first scan."""
    rule_pairs = [
        (column, rule)
        for column, column_rules in rules.items()
        for rule in column_rules
    ]
    row_rules = {
        f"breaches{index}": pair
        for index, pair in enumerate(rule_pairs)
        if pair[1] != UNIQUE
    }
    conditions = {
        name: rule.broken_by(column) for name, (column, rule) in row_rules.items()
    }
    result_exprs = [
        _check_result_sql(table_name, column, rule.name, "rows", name)
        for name, (column, rule) in row_rules.items()
    ]
    results = []
    for column in (column for column, rule in rule_pairs if rule == UNIQUE):
        result_exprs.append(
            _check_result_sql(table_name, column, UNIQUE.name, "rows", "repeats")
        )
        results.append(
            _explode_results(count_duplicates(df, column, **conditions), result_exprs)
        )
        conditions, result_exprs = {}, []
    if result_exprs:
        counts = (
            f"count_if({condition}) AS {name}" for name, condition in conditions.items()
        )
        results.append(
            _explode_results(df.selectExpr("count(*) AS rows", *counts), result_exprs)
        )
    return union_all(results)


@dataclass(frozen=True)
class CustomCheck:
    """A check that compares a scalar query over the ``inputs`` tables with an expected value.

    If a failure can be traced to individual rows, ``culprits`` is a query over the same tables that returns their
    keys, and ``column`` names the invalid column.
    """

    table_name: str
    name: str
    inputs: tuple[str, ...]
    query: Callable[..., DataFrame]
    expected: int = 0
    column: str | None = None
    culprits: Callable[..., DataFrame] | None = None

    def run(self, tables: Callable[[str], DataFrame]) -> DataFrame:
        """Run the check. Unless the query returns exactly one row, ``actual`` is null and the check fails."""
        query_result = self.query(*map(tables, self.inputs)).toDF("answer")
        actual = "if(count(*) = 1, max(answer), NULL)"
        return _explode_results(
            query_result,
            [
                _check_result_sql(
                    self.table_name,
                    self.column,
                    self.name,
                    "NULL",
                    actual,
                    self.expected,
                )
            ],
        )


def count_where(condition: str) -> Callable[[DataFrame], DataFrame]:
    """Build a custom check query that counts the rows matching a SQL condition."""
    return lambda df: df.filter(condition).selectExpr("count(*)")


def count_repeated(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Build a custom check query that counts duplicate rows by ``keys``, excluding each first occurrence."""
    return (
        lambda df: df.groupBy(*keys).count().selectExpr("coalesce(sum(count - 1), 0)")
    )


def _check_result_sql(
    table: str,
    column: str | None,
    check: str,
    rows_checked: str,
    actual: str,
    expected: int = 0,
) -> str:
    """Build the SQL struct for one check result. ``rows_checked`` and ``actual`` are SQL expressions."""
    return f"""struct(
        {_sql_literal(table)} AS table_name, string({_sql_literal(column)}) AS column_name, {_sql_literal(check)} AS check_name,
        bigint({rows_checked}) AS rows_checked, bigint({actual}) AS actual, bigint({expected}) AS expected,
        {actual} <=> {expected} AS passed
    )"""


def _explode_results(df: DataFrame, result_exprs: Sequence[str]) -> DataFrame:
    return df.selectExpr(f"inline(array({', '.join(result_exprs)}))")


def _sql_literal(value: object) -> str:
    """Render a SQL literal: NULL for None, numbers unquoted, and anything else, such as a date, as a string."""
    if value is None:
        return "NULL"
    if isinstance(value, Number):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
