"""Builders for small test exports. Tests override only the fields they need; all people and products are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.sources.export import EXPORT_NAMES
from tallyhouse.sources.schemas import SCHEMAS

Row = dict[str, object]

DEFAULT_TIMESTAMP = "2024-05-05T12:00"
AUDIT_TIMESTAMPS = {"created_at": DEFAULT_TIMESTAMP, "updated_at": DEFAULT_TIMESTAMP}


def customer(number: int, **values: object) -> Row:
    """Build a customer table or batch row. As in the other builders, ``number`` sets both ``id`` and ``batch_seq``."""
    defaults = {
        "full_name": f"Person {number}",
        "email": f"p{number}@example.com",
        "country": "Peru",
        "age": 30,
    }
    return _base_row(number) | defaults | values


def product(number: int, **values: object) -> Row:
    defaults = {
        "name": f"Product {number}",
        "category": "hoodies",
        "sku": f"SKU-{number:04}-AA",
    }
    return _base_row(number) | defaults | values


def variant(number: int, product_id: int | None = 1, **values: object) -> Row:
    defaults = {
        "variant_sku": f"VAR-{number:04}-AA",
        "color": "Red",
        "size": "M",
        "stock_quantity": 5,
        "is_active": True,
    }
    prices = {"manufacturing_price": 4, "selling_price": 10}
    return _base_row(number) | {"product_id": product_id} | defaults | prices | values


def order(
    number: int,
    customer_id: int | None = 1,
    order_date: str | None = DEFAULT_TIMESTAMP,
    **values: object,
) -> Row:
    timestamps = dict.fromkeys(AUDIT_TIMESTAMPS, order_date or DEFAULT_TIMESTAMP)
    defaults = {
        "customer_id": customer_id,
        "order_date": order_date,
        "status": "paid",
        "total_amount": 10,
    }
    return _base_row(number) | timestamps | defaults | values


def line(
    number: int, order_id: int = 1, variant_id: int | None = 1, **values: object
) -> Row:
    row = (
        _base_row(number)
        | {
            "order_id": order_id,
            "variant_id": variant_id,
            "quantity": 1,
            "unit_price": 10,
        }
        | values
    )
    return {
        "total_price": (row["quantity"] or 0) * Decimal(str(row["unit_price"] or 0))
    } | row


def change(change_id: int, order_id: int, updated_at: str, **values: object) -> Row:
    return (
        order(order_id)
        | {"change_id": change_id, "updated_at": updated_at, "extracted_at": updated_at}
        | values
    )


def line_change(change_id: int, line_id: int, updated_at: str, **values: object) -> Row:
    cdc_fields = {
        "change_id": change_id,
        "updated_at": updated_at,
        "extracted_at": updated_at,
        "is_deleted": False,
    }
    return line(line_id, **cdc_fields | values)


def build_valid_tables() -> dict[str, list[Row]]:
    """Build a shop dataset that passes every data quality check."""
    return {
        "customers": [customer(1), customer(2, age=55)],
        "products": [product(1), product(2, category="shoes")],
        "product_variants": [variant(1), variant(2, 2, size="42")],
        "orders": [order(1), order(2, 2, "2024-08-01")],
        "order_items": [line(1), line(2, 2, 2)],
    }


def write_export(export_dir: Path, **tables: Sequence[Row]) -> str:
    """Write every table of an export. Tables not given in ``tables`` are written empty."""
    for table in SCHEMAS:
        append_export_file(export_dir, table, tables.get(table, []))
    return str(export_dir)


def append_export_file(export_dir: Path | str, table: str, rows: Sequence[Row]) -> None:
    """Append ``rows`` to an export table as a new Parquet part file."""
    schema = to_arrow_schema(SCHEMAS[table])
    columns = {
        field.name: [_coerce_value(row[field.name], field.type) for row in rows]
        for field in schema
    }
    table_dir = Path(export_dir) / f"{EXPORT_NAMES.get(table, table)}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns, schema=schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def _base_row(number: int) -> Row:
    return {"id": number, "batch_seq": number} | AUDIT_TIMESTAMPS


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return (
        parse_timestamp(value)
        if isinstance(value, str) and pa.types.is_timestamp(data_type)
        else value
    )
