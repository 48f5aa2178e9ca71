"""Test that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.definitions import load_query
from tallyhouse.quality.jobs import approx_column_profile
from tallyhouse.reports import jobs
from tallyhouse.reports.estimates import QUANTILES, frequent_variants
from tests.comparison import query_rows


@pytest.fixture(params=["large_shop", "awkward_shop", "empty_shop"])
def export(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, abs=max(0.05 * count, 2) if count else 0)


def test_buyers_by_month_and_category(spark, export):
    exact = query_rows(export, load_query("exact_category_buyers"))
    actual = {
        row[:2]: row[2:] for row in jobs.approx_category_buyers(spark, export).collect()
    }
    assert actual == {
        (month, category): (lines, approx_count(buyers))
        for month, category, lines, buyers in exact
    }


def test_rolling_buyer_counts(spark, export):
    exact = sorted(query_rows(export, load_query("exact_rolling_buyers")))
    actual = sorted(jobs.approx_rolling_buyers(spark, export).collect())
    assert actual == [
        (day, orders, approx_count(week), approx_count(month))
        for day, orders, week, month in exact
    ]


def test_order_value_quantiles(spark, export):
    paid_sql = f"SELECT * FROM ({load_query('dated_orders')}) WHERE is_paid AND total_amount IS NOT NULL"
    totals = dict(
        query_rows(
            export,
            f"SELECT month, list_sort(list(total_amount)) FROM ({paid_sql}) GROUP BY month",
        )
    )
    actual = jobs.approx_order_value_quantiles(spark, export).collect()
    assert sorted(row.month for row in actual) == sorted(totals)
    for row in actual:
        values = totals[row.month]
        assert (row.priced_orders, row.max_value) == (len(values), values[-1])
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (
                bisect_left(values, row[name]) <= (quantile + 0.002) * len(values) + 1
            )
            assert (
                bisect_right(values, row[name]) >= (quantile - 0.002) * len(values) - 1
            )


def test_frequent_variants(spark, export):
    counts = dict(
        query_rows(
            export, "SELECT variant_id, count(*) FROM shop_order_items GROUP BY ALL"
        )
    )
    total = sum(counts.values())
    actual = jobs.approx_frequent_variants(spark, export).collect()
    assert {row.variant_id for row in actual} >= {
        key for key, count in counts.items() if count >= 0.001 * total
    }
    for row in actual:
        assert row.total_lines == total
        assert (
            counts[row.variant_id]
            >= 0.0005 * total
            >= abs(row.lines_estimate - counts[row.variant_id])
        )


def test_frequent_variants_when_cardinality_exceeds_sketch_capacity(spark):
    # Variant -1 is on exactly 0.1% of the lines, and -2 on just under 0.05%.
    lines = spark.range(600_000).selectExpr(
        "if(id % 1000 = 0, -1, if(id % 2010 = 1, -2, id)) AS variant_id"
    )
    (actual,) = frequent_variants(lines, 0.001).collect()
    assert actual == (-1, pytest.approx(600, abs=300), 600_000)


def test_column_profile(spark, export):
    profile = approx_column_profile(spark, export).collect()
    assert len({row[:2] for row in profile}) == 38
    for table, column, *metrics in profile:
        exact_sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        ((row_count, null_count, distinct_count),) = query_rows(export, exact_sql)
        assert metrics == [row_count, null_count, approx_count(distinct_count)]
