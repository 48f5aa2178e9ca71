"""A shop dataset of edge cases and boundary values. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from tests.exports import (
    Row,
    change,
    customer,
    line,
    line_change,
    order,
    product,
    variant,
)

HUGE_ID, UNKNOWN_ID = 2**62 + 3, 777_777
VALID_DUMP_FIELDS = [
    "7",
    "8",
    "2022-05-29 12:57:13.098+02",
    "paid",
    "19.90",
    *["2022-05-30 00:00:00-14"] * 2,
]

# Maps a field's position in a dump line to the values to test in that field.
DUMP_VARIATIONS = {
    0: ["", "-7", "007", "9" * 18, "9" * 19, "７", " 7"],
    1: [r"\N", "1e3"],
    2: [
        "2022-02-29 00:00:00+00",
        "2024-02-29 23:59:59.999999+14",
        "1969-12-31 23:00:00+00",
        "1970-01-01 00:00:00+14",
        "2999-12-31 23:59:59-14",
        "3000-01-01 00:00:00+00",
        "2022-05-29 24:00:00+00",
        "2022-05-29 12:00:60+00",
        "2022-05-29 12:00:00+15",
        "2022-05-29 12:00:00",
        "2022-05-29 12:00:00.1234567+00",
        "2022-13-01 12:00:00+00",
    ],
    3: ["", r"\N", "paid\n", '"paid"'],
    4: [r"\N", "-0.00", "9999999999.99", "99999999999.99", "19,90", "19.9", "n/a"],
    5: ["2022-05-29T12:57:13+00"],
    6: ["2022-05-29 12:57:13+00\n"],
}


def build_edge_case_tables() -> dict[str, list[Row]]:
    orders, lines = _regular_sales(random.Random(5))
    return {
        "customers": _customers(),
        "products": _products(),
        "product_variants": _variants(),
        "orders": _orders() + orders,
        "order_items": _lines() + lines,
        "order_changes": _changes(),
        "order_item_changes": _line_changes(),
        "order_dump": _dump_lines(),
        **_upsert_batches(),
        **_window_batches(),
    }


def _customers() -> list[Row]:
    ages = [None, 0, 17, 24, 25, 34, 35, 49, 50, 100, 101, -1]
    emails = [
        None,
        "",
        "   ",
        " P1@Example.com\t",
        "a@.b",
        "a@b.",
        "a@..b",
        "a@@b.c",
        "a@b.c\n",
        "É@b.c",
        "é@b.c",
    ]
    countries = [None, "", " Peru ", "\tPeru", "peru", "Unknown", " Peru"]
    return [
        *(customer(1 + index, age=age) for index, age in enumerate(ages)),
        *(customer(20 + index, email=email) for index, email in enumerate(emails)),
        *(
            customer(40 + index, country=country, full_name="Namesake")
            for index, country in enumerate(countries)
        ),
        # Linked transitively to customer 1 through alternating matches on email and personal details.
        customer(50, full_name="Person 23", email="twice@example.com"),
        customer(51, email="twice@example.com", country="Chad"),
        customer(-4, full_name="Person 51", country=" Chad"),
        customer(HUGE_ID),
    ]


def _products() -> list[Row]:
    return [
        *(product(product_id) for product_id in range(1, 9)),
        product(9, category="shoes"),
        product(10, category="Shoes", sku="SKU-0010-AA\n"),
        product(11, category="", name="Product 1", sku="sku-0011-aa"),
        product(12, category="jackets"),
        product(HUGE_ID, category="shoes ", sku="SKU-9999-ZZ"),
    ]


def _variants() -> list[Row]:
    sizes = ["42", "M", None, "", "m", "41.5", "42\n", "４２", "XL"]
    return [
        *(variant(row_id, row_id) for row_id in range(1, 13)),
        *(variant(20 + index, 9, size=size) for index, size in enumerate(sizes)),
        *(variant(30 + index, 10, size=size) for index, size in enumerate(sizes)),
        variant(
            40,
            1,
            manufacturing_price=-3,
            selling_price=-5,
            stock_quantity=-1,
            is_active=None,
        ),
        variant(41, 1, selling_price=3, is_active=False, variant_sku="VAR-0001-AA"),
        variant(
            42,
            2,
            selling_price=0,
            stock_quantity=2**31 - 1,
            manufacturing_price="99999999.99",
            color=None,
        ),
        variant(43, UNKNOWN_ID, size="42"),
        variant(-7, 11),
        variant(HUGE_ID, HUGE_ID),
    ]


def _orders() -> list[Row]:
    boundaries = [
        "2024-10-31T23:59:59.999999",
        "2024-11-01",
        "2024-11-30T23:59:59.999999",
        "2024-12-01",
        "2024-12-08",
    ]
    boundaries += [
        "2024-03-31T23:59:59.999999",
        "2024-04-01",
        "2024-06-30T23:59:59.999999",
        "2024-07-01",
        "2024-10-01",
    ]
    statuses = ["PAID", "paid ", "", "refunded", "pending"]
    return [
        *(
            order(1 + index, 2, order_date)
            for index, order_date in enumerate(boundaries)
        ),
        *(
            order(20 + index, 3, "2023-02-01", status=status)
            for index, status in enumerate(statuses)
        ),
        order(30, 4, "2023-01-02", total_amount=None),
        order(31, 4, "2023-01-02", total_amount=None, status="shipped"),
        order(32, 0, "2023-01-03", status="cancelled"),
        order(33, UNKNOWN_ID, "2024-02-29", total_amount=-5),
        order(34, 20, "2024-02-29", total_amount=None),
        order(35, 5, "2024-12-31", updated_at="2025-01-09"),
        order(36, 5, "2025-01-03", total_amount="9999999999.99"),
        order(HUGE_ID, HUGE_ID, "2024-11-03T04:30"),
    ]


def _lines() -> list[Row]:
    return [
        *(line(row_id, row_id, 1) for row_id in range(1, 11)),
        *(
            line(20 + index, 30, variant_id)
            for index, variant_id in enumerate([40, 41, 42, 43, 0, -7, UNKNOWN_ID])
        ),
        line(30, 33, 12, quantity=0, created_at="2024-02-29"),
        line(31, 33, 20, quantity=-2, created_at="2024-02-29T01:00"),
        line(32, 33, 21, unit_price=-4, created_at="2024-02-29T01:00:00.000001"),
        line(33, 33, 30, total_price=11, created_at="2024-02-28T23:59:59.999999"),
        line(34, 34, 30, quantity=3),
        line(35, 32, 1, created_at="2023-01-03T00:30"),
        line(36, UNKNOWN_ID, 1),
        line(37, 60, 1),
        line(38, 70, 1),
        line(HUGE_ID, HUGE_ID, HUGE_ID, created_at="2024-11-03T05:30"),
    ]


def _regular_sales(rng: random.Random) -> tuple[list[Row], list[Row]]:
    """Generate enough typical orders to test rankings, ties and frequent itemsets. One customer places a third."""
    orders, lines = [], []
    for order_id in range(100, 250):
        placed_at = datetime(2023, 3, 1, tzinfo=UTC) + timedelta(
            hours=rng.randrange(640 * 24)
        )
        customer_id = (
            1 if order_id % 3 == 0 else rng.choice([*range(5, 13), *range(40, 47)])
        )
        variant_ids = [
            variant_id
            for variant_id in range(1, 9)
            if rng.random() < (0.7 if variant_id < 5 else 0.3)
        ]
        orders.append(
            order(
                order_id,
                customer_id,
                placed_at.isoformat(),
                total_amount=10 * len(variant_ids),
            )
        )
        for variant_id in variant_ids:
            overrides = {
                "quantity": rng.choice([1, 1, 2]),
                "unit_price": rng.choice([10, 10, "7.55", 3]),
            }
            lines.append(
                line(
                    order_id * 10 + variant_id,
                    order_id,
                    variant_id,
                    created_at=placed_at,
                    **overrides,
                )
            )
    return orders, lines


def _line_changes() -> list[Row]:
    tombstone = line_change(5, 1, "2025-01-05", is_deleted=True)
    return [
        # Deleted, and not restored by an older version that arrives two runs later.
        tombstone,
        tombstone,
        line_change(4, 1, "2025-01-05", quantity=9, extracted_at="2025-01-25"),
        # Deleted and restored under another order and variant.
        line_change(6, 2, "2025-01-10T23:59:59.999999", is_deleted=True),
        line_change(7, 2, "2025-01-11", order_id=30, variant_id=11),
        line_change(
            1,
            3,
            "2024-12-31T23:59:59.999999",
            is_deleted=True,
            extracted_at="2025-01-12",
        ),
        line_change(8, 30, "2025-01-21", is_deleted=True),
        line_change(9, 99, "2025-01-02", is_deleted=True),
        line_change(3, 99, "2025-01-01", extracted_at="2025-01-15"),
        line_change(10, 98, "2025-01-03", order_id=4, variant_id=10, unit_price=-2),
    ]


def _changes() -> list[Row]:
    pending = {"status": "pending"}
    duplicate = change(3, 30, "2025-01-02", total_amount=-1, order_date="2023-01-05")
    return [
        change(
            1, 30, "2024-12-31T23:59:59.999999", extracted_at="2025-01-20", **pending
        ),
        change(2, 30, "2025-01-02", status="cancelled"),
        duplicate,
        change(
            4,
            32,
            "2025-01-01",
            order_date="2023-01-04",
            total_amount=None,
            customer_id=0,
        ),
        change(5, 35, "2025-01-08", status="PAID"),
        change(6, 36, "2025-01-03", order_date="2025-01-03", extracted_at="2025-01-04"),
        # Resolved at the deadline, just after it, and before it was ever pending.
        change(10, 60, "2025-01-05", **pending),
        change(11, 60, "2025-01-06"),
        change(12, 61, "2025-01-05", **pending),
        change(
            13,
            61,
            "2025-01-06T00:00:00.000001",
            extracted_at="2025-01-07T00:00:00.000002",
        ),
        change(14, 62, "2025-01-05"),
        change(15, 62, "2025-01-06", **pending),
        change(16, 62, "2025-01-07", **pending),
        change(17, 62, "2025-01-08"),
        # Due exactly at the feed's latest event time, and one microsecond after it.
        change(18, 63, "2025-01-09", **pending),
        change(19, 64, "2025-01-09T00:00:00.000001", **pending),
        change(20, HUGE_ID, "2025-01-10", status="shipped"),
        duplicate,
    ]


def _dump_lines() -> list[Row]:
    valid_line = "\t".join(VALID_DUMP_FIELDS)
    raw_lines = [
        valid_line,
        valid_line,
        "",
        valid_line + "\t",
        valid_line.rpartition("\t")[0],
        "\t" * 6,
    ]
    for position, variations in DUMP_VARIATIONS.items():
        before, after = VALID_DUMP_FIELDS[:position], VALID_DUMP_FIELDS[position + 1 :]
        raw_lines += ["\t".join([*before, value, *after]) for value in variations]
    return [
        {"line_id": line_id, "file_name": "orders.tsv", "line": text}
        for line_id, text in enumerate(raw_lines)
    ]


def _upsert_batches() -> dict[str, list[Row]]:
    older_timestamps = {"created_at": "2020-01-01", "updated_at": "2020-01-02"}
    customers = [
        customer(1, age=31),
        customer(2, email="p1@example.com", age=32, **older_timestamps),
        customer(3, email="p1@example.com", age=-1),
        customer(4, email="twice@example.com"),
        customer(5, email="P1@example.com", **older_timestamps),
        customer(6, email="P1@example.com", country=""),
        customer(7, email=None, age=-1),
        customer(8, email=""),
    ]
    products = [
        product(1, category="shoes"),
        product(2, sku="SKU-0010-AA", **older_timestamps),
        product(3, sku="SKU-0010-AA", category="socks"),
        product(4, name=None),
    ]
    variants = [
        variant(
            1,
            2,
            color=None,
            size=None,
            manufacturing_price=-1,
            is_active=False,
            **older_timestamps,
        ),
        variant(2, UNKNOWN_ID),
        variant(3, None),
        variant(4, 3, variant_sku="new", is_active=False, **older_timestamps),
        variant(5, 4, variant_sku="new", color=None, size="44"),
        variant(6, 4, variant_sku="new", is_active=None),
    ]
    batches = {
        "customer_batch": customers,
        "product_batch": products,
        "variant_batch": variants,
    }
    return {name: [*rows[::-1], *rows[:3]] for name, rows in batches.items()}


def _window_batches() -> dict[str, list[Row]]:
    orders = [
        order(70, 1, "2024-11-01", status=""),
        order(71, 20, "2024-11-30T23:59:59.999999"),
        order(72, UNKNOWN_ID, "2024-12-01"),
        order(73, UNKNOWN_ID, "2024-11-05"),
        order(74, None, "2024-11-05"),
        order(75, 1, None),
        order(1, 1, "2024-11-05"),
        order(2, 1, "2024-11-05"),
    ]
    lines = [
        line(50, 70, quantity=-3, unit_price="0.35"),
        line(51, 70, 43, quantity=0),
        line(52, 70, UNKNOWN_ID),
        line(53, 70, quantity=None),
        line(54, 72),
        line(55, 3),
        # Ids that collide with existing lines whose order is retained, deleted, missing or being loaded.
        *(line(line_id, 2) for line_id in (1, 3, 36, 38)),
    ]
    return {
        "order_batch": [*orders, *orders[:3]],
        "order_item_batch": [*lines, *lines[:3]],
    }
