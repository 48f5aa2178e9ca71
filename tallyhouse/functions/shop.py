"""Domain constants and expressions for order statuses, age groups and sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses in lifecycle order, and the subset where payment has been received.
ORDER_STATUSES = ("pending", "paid", "shipped", "cancelled")
PAID_STATUSES = ("paid", "shipped")
# Statuses of orders awaiting payment or shipment.
OPEN_STATUSES = ("pending", "paid")

# The only category with numeric sizes, and the available sizes.
SHOES = "shoes"
LETTER_SIZES = ("S", "M", "L", "XL")
SHOE_SIZES = ("36", "38", "40", "42", "44")

# Sort key for order versions: update time, with write order as the tiebreaker.
VERSION_ORDER = ("updated_at", "change_id")


def is_paid() -> Column:
    return F.col("status").isin(*PAID_STATUSES)


def age_group() -> Column:
    """Bucket staged ages for reporting. Minors and unknown ages (staged as 0) fall in the lowest group."""
    age = F.col("age")
    return (
        F.when(age < 25, "18-24")
        .when(age < 35, "25-34")
        .when(age < 50, "35-49")
        .otherwise("50+")
    )


def is_shoe() -> Column:
    return F.col("category") == SHOES


def has_invalid_size() -> Column:
    """Flag invalid sizes: shoes require a numeric size, other categories a letter size. Nulls are allowed."""
    size = F.col("size")
    is_valid = F.when(is_shoe(), size.rlike(r"\A[0-9]+\z")).otherwise(
        size.isin(*LETTER_SIZES)
    )
    return size.isNotNull() & ~is_valid
