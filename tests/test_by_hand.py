"""Test reports and audits on small synthetic inputs against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import JOBS
from tests.comparison import assert_same_rows, query_rows
from tests.exports import change, customer, line, order, product, variant, write_export

PENDING = {"status": "pending"}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects the selected columns as sorted tuples."""

    def run_job(name, columns, **tables):
        export = write_export(
            tmp_path / name,
            **{"products": [product(1)], "product_variants": [variant(1)]} | tables,
        )
        return sorted(
            map(tuple, JOBS[name](spark, export).select(*columns.split()).collect())
        )

    return run_job


def test_average_price_profit_and_margin(answer):
    sales = {
        "orders": [order(1)],
        "order_items": [line(1, quantity=101, total_price="11578.84")],
    }
    assert answer("mart_product_performance", "avg_item_price", **sales) == [
        (pytest.approx(114.641980198),)
    ]
    sales["order_items"] = [line(1, quantity=73, total_price="5118.96")]
    variants = [variant(1, manufacturing_price=14)]
    actual = answer(
        "mart_variant_profitability",
        "cost profit margin_pct",
        product_variants=variants,
        **sales,
    )
    assert actual == [(1022, Decimal("4096.96"), pytest.approx(0.800350071))]


def test_repriced_pending_order_is_not_counted_as_new_entry(answer):
    orders = [order(1, 1, "2023-01-01", **PENDING), order(2, 1, "2023-01-01")]
    new_order_fields = {"created_at": "2025-01-06"}
    changes = [
        change(1, 3, "2025-01-06", **new_order_fields, **PENDING),
        change(2, 1, "2025-01-07", created_at="2023-01-01", total_amount=99, **PENDING),
        change(3, 3, "2025-01-07T06:00", **new_order_fields),
        change(4, 2, "2025-01-08", created_at="2023-01-01", status="cancelled"),
    ]
    columns = "status day entered exited open_orders"
    backlog = answer(
        "order_backlog_daily", columns, orders=orders, order_changes=changes
    )
    assert [row[2:] for row in backlog if row[0] == "pending"] == [
        (1, 0, 2),
        (0, 1, 1),
        (0, 0, 1),
    ]
    assert [row[2:] for row in backlog if row[0] == "paid"] == [
        (0, 0, 1),
        (1, 0, 2),
        (0, 1, 1),
    ]
    funnel = answer(
        "order_fulfillment_weekly",
        "week entered paid cancelled hours_to_pay",
        order_changes=changes,
    )
    assert funnel == [(date(2025, 1, 6), 1, 1, 0, 30)]


def test_backlog_matches_snapshot_on_snapshot_date(spark, medium_shop):
    backlog = JOBS["order_backlog_daily"](spark, medium_shop).filter(
        "day = '2024-12-31'"
    )["status", "open_orders"]
    snapshot_sql = "SELECT status, count(*) FROM shop_orders WHERE status IN ('pending', 'paid') GROUP BY status"
    assert dict(backlog.collect()) == dict(query_rows(medium_shop, snapshot_sql))


def test_detects_high_and_low_price_outliers(answer):
    prices = [10, 10, 10, 50, "49.99", 2, "2.01", 0, -3]
    lines = [
        line(line_id, unit_price=price, quantity=2)
        for line_id, price in enumerate(prices)
    ]
    lines.append(line(9, variant_id=2, unit_price=0))
    actual = answer(
        "line_price_outliers", "order_item_id usual_price excess", order_items=lines
    )
    assert actual == [
        (3, 10, 80),
        (5, 10, -16),
        (7, 10, -20),
        (8, 10, -26),
        (9, None, None),
    ]


def test_reconciles_change_feed_with_snapshot(answer):
    noon = "2024-05-05T12:00"
    changes = [
        change(1, 1, noon),
        change(2, 2, noon, total_amount=11),
        change(3, 4, noon),
        change(4, 1, "2025-01-01"),
    ]
    columns = "orders_count missing_from_feed missing_from_copy differing passed"
    actual = answer(
        "check_feed_against_copy",
        columns,
        orders=list(map(order, (1, 2, 3))),
        order_changes=changes,
    )
    assert actual == [(4, 1, 1, 1, False)]


def test_order_is_complete_when_last_line_is_created(answer):
    orders = [order(1), order(2), order(3, created_at="2024-05-06"), order(4)]
    lines = [line(1, 4), line(2, 4, created_at="2024-05-08")]
    actual = answer(
        "order_entry_delays",
        "days_late orders_count share_complete",
        orders=orders,
        order_items=lines,
    )
    assert actual == [(0, 2, 0.5), (1, 1, 0.75), (3, 1, 1.0)]


def test_orders_with_same_customer_and_timestamp_are_duplicates(answer):
    orders = [
        order(1),
        order(2),
        order(3, total_amount=20),
        order(4, 2),
        order(5, 1, "2024-05-06"),
    ]
    lines = [line(1, 1), line(2, 2), line(3, 3, quantity=2)]
    actual = answer(
        "duplicate_orders",
        "order_id original_id same_total same_lines",
        orders=orders,
        order_items=lines,
    )
    assert actual == [(2, 1, True, True), (3, 1, False, False)]


def test_revenue_is_restated_by_cause(answer):
    updates = [
        {"status": "cancelled"},
        {"total_amount": 13},
        {"order_date": "2024-06-01"},
        {"total_amount": 7},
    ]
    changes = [
        change(i, i, "2025-01-02", **update) for i, update in enumerate(updates, 1)
    ]
    columns = "month reported new_orders status_changes repricing redating restated"
    actual = answer(
        "revenue_restatement_monthly",
        columns,
        orders=list(map(order, (1, 2, 3))),
        order_changes=changes,
    )
    assert [row[1:] for row in actual] == [
        (30, 7, -10, 3, -10, 20),
        (0, 0, 0, 0, 10, 10),
    ]


def test_restated_revenue_matches_refreshed_mart(spark, small_shop):
    by_month = JOBS["sales_daily_incremental_refresh"](spark, small_shop).groupBy(
        F.trunc("sale_date", "month")
    )
    restated = JOBS["revenue_restatement_monthly"](spark, small_shop)[
        "month", "restated"
    ]
    assert_same_rows(restated, by_month.sum("revenue").toDF(*restated.columns))


def test_profit_bridge_splits_change_by_cause(answer):
    # At a unit cost of 4, profit is 12 for two units at 10 and 15 for three at 9: volume effect +6, price effect -3.
    tables = {
        "product_variants": [variant(1), variant(2)],
        "orders": [order(1), order(2, 1, "2024-06-01")],
        "order_items": [
            line(1, quantity=2),
            line(2, 2, quantity=3, unit_price=9),
            line(3, 2, 2, unit_price=5),
        ],
    }
    columns = "profit_before volume_effect price_effect assortment_effect profit"
    actual = answer("profit_bridge_monthly", columns, **tables)
    assert actual == [(0, 0, 0, 12, 12), (12, 6, -3, 1, 16)]


def test_lifecycle_tracks_new_retained_lapsed_and_won_back(answer):
    tables = {
        "customers": [customer(1)],
        "orders": [order(month, 1, f"2024-0{month}-15") for month in (1, 2, 7)],
    }
    actual = answer(
        "customer_lifecycle_monthly",
        "month new retained won_back lapsed active",
        **tables,
    )
    assert {month.month: counts for month, *counts in actual} == {
        1: [1, 0, 0, 0, 1],
        2: [0, 1, 0, 0, 1],
        3: [0, 0, 0, 0, 1],
        4: [0, 0, 0, 0, 1],
        5: [0, 0, 0, 1, 0],
        7: [0, 0, 1, 0, 1],
    }


def test_detects_repeat_buyer_across_duplicate_accounts(answer):
    customers = [customer(1), customer(2, email=" P1@example.com"), customer(3)]
    orders = [
        order(1, 1),
        order(2, 2, total_amount=5),
        order(3, 3),
        order(4, 3),
        order(5, 3, **PENDING),
    ]
    columns = "person_id accounts paid_orders revenue hidden_repeater"
    actual = answer(
        "person_lifetime_value", columns, customers=customers, orders=orders
    )
    assert actual == [(1, 2, 2, 15, True), (3, 1, 2, 20, False)]
