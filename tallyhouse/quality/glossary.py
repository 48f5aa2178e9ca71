"""Column rules for each business attribute, defined once. Tables inherit the rules of the entities they contain."""

from __future__ import annotations

from tallyhouse.functions.shop import ORDER_STATUSES
from tallyhouse.quality.checks import (
    NOT_NULL,
    POSITIVE,
    UNIQUE,
    ColumnRules,
    accepted_values,
    in_range,
)

REQUIRED = (NOT_NULL,)
KEY = (NOT_NULL, UNIQUE)
FOREIGN_KEY = (NOT_NULL, POSITIVE)
AMOUNT = (NOT_NULL, in_range(low=0))

# Unconstrained attributes (country, color, size) are not listed.
ENTITIES: dict[str, ColumnRules] = {
    "created": {"created_at": REQUIRED},
    "updated": {"updated_at": REQUIRED},
    "customer": {"customer_id": KEY, "email": REQUIRED, "age": (in_range(low=0),)},
    "product": {"product_id": KEY, "name": REQUIRED, "category": REQUIRED, "sku": KEY},
    "variant": {
        "variant_id": KEY,
        "product_id": FOREIGN_KEY,
        "variant_sku": KEY,
        "manufacturing_price": REQUIRED,
        "selling_price": REQUIRED,
        "stock_quantity": REQUIRED,
        "is_active": REQUIRED,
    },
    "order": {
        "order_id": KEY,
        "customer_id": FOREIGN_KEY,
        "order_date": REQUIRED,
        "status": (NOT_NULL, accepted_values(*ORDER_STATUSES)),
        "total_amount": AMOUNT,
    },
    "order_item": {
        "order_item_id": KEY,
        "order_id": FOREIGN_KEY,
        "variant_id": FOREIGN_KEY,
        "quantity": (NOT_NULL, in_range(low=1)),
        "unit_price": AMOUNT,
        "total_price": AMOUNT,
    },
}


def inherit_rules(*entities: str) -> ColumnRules:
    return {
        column: rules
        for entity in entities
        for column, rules in ENTITIES[entity].items()
    }


def require_columns(*columns: str) -> ColumnRules:
    return dict.fromkeys(columns, REQUIRED)
