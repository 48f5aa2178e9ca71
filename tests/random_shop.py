"""Random test data for a shop, constrained only by the table schemas and keys.

Values are drawn from small pools that include boundary values, so ties, orphan rows and overflows are common.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from tallyhouse.sources.schemas import SCHEMAS
from tests.awkward_shop import DUMP_VARIATIONS, VALID_DUMP_FIELDS
from tests.exports import Row

ROWS = {
    "customers": 40,
    "products": 12,
    "product_variants": 25,
    "orders": 150,
    "order_items": 700,
    "order_changes": 300,
    "order_dump": 60,
    "customer_batch": 40,
    "product_batch": 20,
    "variant_batch": 40,
    "order_batch": 60,
    "order_item_batch": 150,
    "order_item_changes": 400,
}
NULLABLE_COLUMNS = {
    "email",
    "country",
    "age",
    "color",
    "size",
    "is_active",
    "total_amount",
}
REQUIRED_BATCH_COLUMNS = {"id", "batch_seq", "order_id", "created_at", "updated_at"}
PARENT_TABLES = {
    "customer_id": "customers",
    "product_id": "products",
    "variant_id": "product_variants",
    "order_id": "orders",
}

TEXTS = [
    "",
    " ",
    "\t",
    "a",
    "A",
    " a ",
    "a\n",
    "a\0",
    "\u00a0a",
    "É",
    "\uffff",
    "\U0001f600",
    "none",
    "null",
    "x,y'\\",
]
TIMESTAMPS = [
    "1969-12-31T23:59:59.999999",
    "2024-04-01",
    "2024-10-01",
    "2024-11-01",
    "2024-12-01",
    "2025-01-01",
]
VALUE_POOLS = {
    "category": ["shoes", "shoes", "hoodies", "Shoes", "", "\uffff", "\U0001f600"],
    "status": [*["paid", "shipped", "pending"] * 4, "cancelled", "PAID", "paid ", ""],
    "size": ["S", "XL", "42", "0", "", "4 2", "٤٢"],
    "email": [*TEXTS, *(f"{name}@example.com" for name in "abcABC")],
    "age": [-(2**31), -1, 0, 24, 25, 49, 50, 2**31 - 1],
    "quantity": [1, 1, 1, 2, 3, 0, -1, 17],
    "stock_quantity": [-(2**31), 0, 5, 2**31 - 1],
    "is_active": [True, False],
    "is_deleted": [True, False, False],
}
PRICES = ["0", "0.01", "-0.01", "3.33", "10", "10", "10", "19.99", "-7"]
EXTREME_PRICES = ["99999999.99", "-99999999.99"]


def build_random_tables(seed: int) -> dict[str, list[Row]]:
    rng, tables = random.Random(seed), {}

    def generate_value(table: str, column: str) -> object:
        is_batch = table.endswith("_batch")
        if (
            column not in REQUIRED_BATCH_COLUMNS
            if is_batch
            else column in NULLABLE_COLUMNS
        ) and rng.random() < 0.06:
            return None
        if column in PARENT_TABLES or column == "id":
            base_table = "order_items" if table == "order_item_changes" else "orders"
            parent = (
                "order_batch"
                if is_batch and column == "order_id"
                else PARENT_TABLES.get(column, base_table)
            )
            return (
                rng.choice(tables[parent])["id"]
                if rng.random() < 0.9
                else rng.randrange(-3, 400)
            )
        if column.endswith(("_at", "_date")):
            return _random_timestamp(rng, in_november=is_batch)
        if column.endswith(("_price", "_amount")):
            return rng.choice(PRICES if is_batch else PRICES * 3 + EXTREME_PRICES)
        if column == "quantity" and not is_batch and rng.random() < 0.02:
            return rng.choice([-(2**31), 2**31 - 1])
        if column == "line":
            fields = zip(VALID_DUMP_FIELDS, DUMP_VARIATIONS.values())
            return "\t".join(
                rng.choice(variations) if rng.random() < 0.2 else valid
                for valid, variations in fields
            )
        return rng.choice(VALUE_POOLS.get(column, TEXTS))

    for table, row_count in ROWS.items():
        key_column, *columns = SCHEMAS[table].names
        keys = [
            -(2**63),
            2**31,
            2**53 + 1,
            2**62,
            *rng.sample(range(-3, 2 * row_count), row_count),
        ]
        rows = [
            {key_column: key}
            | {column: generate_value(table, column) for column in columns}
            for key in keys
        ]
        if key_column == "batch_seq":
            rows = rows[4:]
        allow_duplicates = table.endswith(("_batch", "_changes"))
        tables[table] = rng.choices(rows, k=2 * row_count) if allow_duplicates else rows
    return tables


def _random_timestamp(rng: random.Random, in_november: bool) -> datetime | str:
    if rng.random() < 0.1:
        return rng.choice(TIMESTAMPS)
    day_offset = (
        rng.randrange(-2, 32)
        if in_november
        else rng.choice([rng.randrange(-500, 0), rng.randrange(70)])
    )
    time_offset = timedelta(
        hours=rng.choice([0, 1, 12]), microseconds=rng.choice([0, 0, 1, -1])
    )
    return datetime(2024, 11, 1, tzinfo=UTC) + timedelta(days=day_offset) + time_offset
