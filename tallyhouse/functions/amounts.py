"""Expressions for monetary amounts and ratios. Amounts stay exact decimals; only ratios use doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types for aggregated amounts and individual stored totals, respectively.
MONEY_TYPE = "decimal(38,2)"
STORED_TOTAL_TYPE = "decimal(12,2)"


def non_negative(column: str, data_type: str) -> Column:
    """Clamp negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = F.col(column)
    return F.when(value < 0, F.lit(0).cast(data_type)).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def to_money(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TYPE``, replacing null with 0."""
    return zero_if_null(amount).cast(MONEY_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 for empty or all-null input."""
    return to_money(F.sum(amount))


def multiply_price(units: Column | str, unit_price: Column | str) -> Column:
    """Multiply ``units`` by ``unit_price`` using exact decimal arithmetic."""
    return (_to_column(units) * _to_column(unit_price)).cast(MONEY_TYPE)


def subtract_money(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left`` using exact decimal arithmetic."""
    return (_to_column(left) - _to_column(right)).cast(MONEY_TYPE)


def safe_divide(
    numerator: Column | str, denominator: Column | str, if_zero: float | None = None
) -> Column:
    """Divide without rounding, returning ``if_zero`` when the denominator is 0.

    Both operands are cast to double because decimal division would keep only six decimal places.
    """
    dividend = _to_column(numerator).cast("double")
    divisor = _to_column(denominator).cast("double")
    return F.when(divisor == 0, F.lit(if_zero).cast("double")).otherwise(
        dividend / divisor
    )


def to_stored_total(amount: Column | str) -> Column:
    """Cast ``amount`` to ``STORED_TOTAL_TYPE``. Overflow fails the job regardless of ANSI mode."""
    amount = _to_column(amount)
    cast_amount = amount.try_cast(STORED_TOTAL_TYPE)
    error_message = F.concat(
        F.lit("Amount "),
        amount.cast("string"),
        F.lit(f" does not fit {STORED_TOTAL_TYPE}"),
    )
    return F.when(
        amount.isNotNull() & cast_amount.isNull(), F.raise_error(error_message)
    ).otherwise(cast_amount)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
