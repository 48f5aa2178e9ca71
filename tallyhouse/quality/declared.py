"""User-defined SQL checks, declared in a TOML file::

    [[check]]
    check_name = "no_future_orders"
    table_name = "stg.orders"
    sql = "SELECT count(*) FROM stg.orders WHERE order_date > now()"
    expected = 0

``expected`` is optional and defaults to 0.
"""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from numbers import Number
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyhouse.files import HadoopFileSystem
from tallyhouse.session import parallel_map
from tallyhouse.sources.catalog import tables_by_name
from tallyhouse.sources.tables import Table


@dataclass(frozen=True)
class DeclaredCheck:
    check_name: str
    table_name: str
    sql: str
    expected: int = 0

    def result(self, spark: SparkSession) -> dict[str, Any]:
        """Run the check. If the SQL fails or does not return one integer, ``error`` is set and ``actual`` is None."""
        try:
            actual, error = self._answer(spark), None
        except (PySparkException, Py4JJavaError, ValueError) as exc:
            actual, error = None, str(exc).strip().partition("\n")[0]
        metadata = {
            "table_name": self.table_name,
            "check_name": self.check_name,
            "expected": self.expected,
        }
        return metadata | {
            "actual": actual,
            "passed": actual == self.expected,
            "error": error,
        }

    def _answer(self, spark: SparkSession) -> int:
        # Wrapping the SQL in a subquery keeps it read-only: DDL and DML statements fail to parse.
        rows = spark.sql(f"SELECT * FROM (\n{self.sql.strip().rstrip(';')}\n)").take(2)
        if len(rows) != 1 or len(rows[0]) != 1:
            raise ValueError("The query must return exactly one value.")
        ((value,),) = rows
        if (
            isinstance(value, bool)
            or not isinstance(value, Number)
            or not -(2**63) <= value < 2**63
            or value % 1
        ):
            raise ValueError(f"The query must return a whole number, not {value!r}.")
        return int(value)


def read_checks(spark: SparkSession, path: str) -> list[DeclaredCheck]:
    """Read check definitions from a TOML file on any file system that Spark can access."""
    return [
        DeclaredCheck(**entry)
        for entry in tomllib.loads(HadoopFileSystem(spark, path).read_text(path)).get(
            "check", []
        )
    ]


def run_checks(
    spark: SparkSession, checks: Sequence[DeclaredCheck], tables: Iterable[Table]
) -> list[dict[str, Any]]:
    """Run every check against ``tables`` and return the results. A failing check does not stop the others."""
    with tables_by_name(spark, tables):
        return parallel_map(spark, lambda check: check.result(spark), checks)
