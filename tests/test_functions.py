"""Test the helper functions for amounts, dates, age groups and sizes."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import non_negative, safe_divide, to_stored_total
from tallyhouse.functions.dates import Interval, utc_day, utc_hour, utc_month
from tallyhouse.functions.shop import age_group, has_invalid_size


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_non_negative_preserves_nulls(spark):
    assert evaluate(
        spark, non_negative("x", "int"), "x int", [(-1,), (None,), (2,)]
    ) == [0, None, 2]


def test_safe_divide_preserves_precision_for_decimals(spark):
    rows = [(Decimal(1), Decimal(3)), (Decimal(1), Decimal(0))]
    assert evaluate(
        spark,
        safe_divide("a", "b", if_zero=0),
        "a decimal(38,2), b decimal(38,2)",
        rows,
    ) == [1 / 3, 0]


@pytest.mark.parametrize("ansi", [True, False])
def test_to_stored_total_raises_on_overflow(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="does not fit"):
        evaluate(spark, to_stored_total("x"), "x decimal(38,2)", [(Decimal(10**10),)])


def test_timestamp_truncation_uses_utc(spark):
    rows = [
        (datetime(2024, 3, 1, 0, 10, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),),
    ]
    assert evaluate(spark, utc_day("t"), "t timestamp", rows) == [
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, utc_month("t"), "t timestamp", rows) == [
        date(2024, 3, 1),
        date(1969, 12, 1),
    ]
    assert evaluate(spark, F.unix_seconds(utc_hour("t")), "t timestamp", rows) == [
        1_709_251_200,
        -3_600,
    ]


def test_date_only_interval_end_includes_entire_day():
    february = Interval(
        datetime(2024, 2, 1, tzinfo=UTC),
        datetime(2024, 2, 29, 23, 59, 59, 999_999, tzinfo=UTC),
    )
    assert (
        Interval.parse("2024-02-01T02:00+02:00", "2024-02-29")
        == Interval.month("2024-02")
        == february
    )


def test_interval_rejects_reversed_bounds_and_naive_datetimes():
    with pytest.raises(ValueError, match="before it starts"):
        Interval.parse("2024-02-02", "2024-02-01")
    with pytest.raises(ValueError, match="time zone"):
        Interval(datetime(2024, 2, 1), None)


def test_age_group_bounds_are_inclusive(spark):
    bands = {
        0: "18-24",
        24: "18-24",
        25: "25-34",
        34: "25-34",
        35: "35-49",
        49: "35-49",
        50: "50+",
    }
    assert evaluate(spark, age_group(), "age int", [(age,) for age in bands]) == list(
        bands.values()
    )


def test_sizes_must_be_numeric_for_shoes_and_letters_otherwise(spark):
    valid = [("shoes", "42"), ("shoes", None), ("hoodies", "XL"), ("Shoes", "M")]
    invalid = [
        ("shoes", "M"),
        ("shoes", "42\n"),
        ("shoes", "４２"),
        ("shoes", ""),
        ("Shoes", "42"),
        ("hoodies", "m"),
    ]
    actual = evaluate(
        spark, has_invalid_size(), "category string, size string", valid + invalid
    )
    assert actual == [False] * len(valid) + [True] * len(invalid)
