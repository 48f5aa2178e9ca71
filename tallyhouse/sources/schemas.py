"""Explicit schemas for all inputs. They avoid a schema inference job per table and expose source schema drift."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
INSTANT = TimestampType()
PRICE = DecimalType(10, 2)
TOTAL = DecimalType(12, 2)

# The five tables of the operational database, in foreign key order (parents first).
SHOP_TABLES = ("customers", "products", "product_variants", "orders", "order_items")

_AUDIT_COLUMNS = {"created_at": INSTANT, "updated_at": INSTANT}
_CUSTOMER_COLUMNS = {"full_name": TEXT, "email": TEXT, "country": TEXT, "age": COUNT}
_PRODUCT_COLUMNS = {"name": TEXT, "category": TEXT, "sku": TEXT}
_VARIANT_COLUMNS = {
    "product_id": ID,
    "variant_sku": TEXT,
    "color": TEXT,
    "size": TEXT,
    "manufacturing_price": PRICE,
    "selling_price": PRICE,
    "stock_quantity": COUNT,
    "is_active": FLAG,
}
_ORDER_COLUMNS = {"customer_id": ID, "order_date": INSTANT, "status": TEXT}
_LINE_COLUMNS = {
    "order_id": ID,
    "variant_id": ID,
    "quantity": COUNT,
    "unit_price": PRICE,
}


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "customers": build_schema(id=ID, **_CUSTOMER_COLUMNS, **_AUDIT_COLUMNS),
    "products": build_schema(id=ID, **_PRODUCT_COLUMNS, **_AUDIT_COLUMNS),
    "product_variants": build_schema(id=ID, **_VARIANT_COLUMNS, **_AUDIT_COLUMNS),
    "orders": build_schema(
        id=ID, **_ORDER_COLUMNS, total_amount=TOTAL, **_AUDIT_COLUMNS
    ),
    "order_items": build_schema(
        id=ID, **_LINE_COLUMNS, total_price=TOTAL, created_at=INSTANT
    ),
    "order_changes": build_schema(
        change_id=ID,
        id=ID,
        **_ORDER_COLUMNS,
        total_amount=TOTAL,
        **_AUDIT_COLUMNS,
        extracted_at=INSTANT,
    ),
    "order_item_changes": build_schema(
        change_id=ID,
        id=ID,
        **_LINE_COLUMNS,
        total_price=TOTAL,
        **_AUDIT_COLUMNS,
        is_deleted=FLAG,
        extracted_at=INSTANT,
    ),
    "order_dump": build_schema(line_id=ID, file_name=TEXT, line=TEXT),
    "customer_batch": build_schema(batch_seq=ID, **_CUSTOMER_COLUMNS, **_AUDIT_COLUMNS),
    "product_batch": build_schema(batch_seq=ID, **_PRODUCT_COLUMNS, **_AUDIT_COLUMNS),
    "variant_batch": build_schema(batch_seq=ID, **_VARIANT_COLUMNS, **_AUDIT_COLUMNS),
    "order_batch": build_schema(id=ID, **_ORDER_COLUMNS, **_AUDIT_COLUMNS),
    "order_item_batch": build_schema(id=ID, **_LINE_COLUMNS, created_at=INSTANT),
}
