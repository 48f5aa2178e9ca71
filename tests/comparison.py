"""Helpers for comparing Spark results with reference SQL queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query_duckdb(export_dir: str | Path, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB over the tables of an export."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(export_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def query_rows(export_dir: str | Path, sql: str) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in query_duckdb(export_dir, sql).columns))
    )


def assert_same_rows(result: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = result.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _normalized_schema(actual) == _normalized_schema(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert found == wanted or all(
            map(_values_match, found, wanted)
        ), f"{found} should be {wanted}"


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs without time zones, which only affect how a timestamp is displayed."""
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted
