"""Test data quality checks and the quarantining of invalid rows."""

from datetime import date

import pytest

from tallyhouse.definitions import load_query
from tallyhouse.quality import jobs
from tallyhouse.quality.checks import (
    NOT_NULL,
    POSITIVE,
    UNIQUE,
    CustomCheck,
    accepted_values,
    check_columns,
    count_where,
    in_range,
    matches,
)
from tallyhouse.quality.sizes import count_invalid, inject_invalid_sizes
from tallyhouse.sources.export import Export
from tests.comparison import query_duckdb, assert_same_rows


def test_rules_count_violations_and_only_not_null_counts_nulls(spark):
    rows = [
        (None, None),
        (None, None),
        (-1, "ab"),
        (0, "ab\n"),
        (5, "AB"),
        (5, "ab"),
        (5, ""),
        (6, "abab"),
    ]
    rules = {
        "number": (NOT_NULL, UNIQUE, POSITIVE, in_range(0, 5)),
        "text": (UNIQUE, accepted_values("ab", ""), matches("ab|AB")),
    }
    results = check_columns(
        "sample", spark.createDataFrame(rows, "number int, text string"), rules
    ).collect()
    assert {(row.column_name, row.check_name): row.actual for row in results} == {
        ("number", "not_null"): 2,
        ("number", "unique"): 2,
        ("number", "positive"): 2,
        ("number", "range"): 2,
        ("text", "unique"): 1,
        ("text", "accepted_values"): 3,
        ("text", "regex"): 3,
    }
    assert {(row.rows_checked, row.expected, row.passed) for row in results} == {
        (8, 0, False)
    }


def test_rules_treat_quotes_backslashes_and_dates_as_literals(spark):
    rows = [("it's", date(2024, 1, 1)), ("a\\n", None), ("a\n", date(2024, 1, 2))]
    df = spark.createDataFrame(rows, "text string, day date")
    rules = {
        "text": (accepted_values("it's", "a\\n"),),
        "day": (in_range(high=date(2024, 1, 1)),),
    }
    assert [row.actual for row in check_columns("sample", df, rules).collect()] == [
        1,
        1,
    ]


def test_in_range_requires_at_least_one_bound(spark):
    assert (
        check_columns("sample", spark.range(10), {"id": (in_range(high=6),)})
        .first()
        .actual
        == 3
    )
    with pytest.raises(ValueError):
        in_range()


@pytest.mark.parametrize(("expected", "passed"), [(3, True), (0, False)])
def test_custom_check_compares_query_result_with_expected_value(
    spark, expected, passed
):
    check = CustomCheck(
        "sample", "large_ids", ("sample",), count_where("id > 6"), expected
    )
    result = check.run({"sample": spark.range(10)}.get).first()
    assert (result.actual, result.expected, result.passed) == (3, expected, passed)


@pytest.mark.parametrize("rows", [0, 2])
def test_custom_check_fails_unless_query_returns_one_row(spark, rows):
    check = CustomCheck(
        "sample", "zeros", ("sample",), lambda sample: sample.selectExpr("0")
    )
    (result,) = check.run({"sample": spark.range(rows)}.get).collect()
    assert (result.actual, result.passed) == (None, False)


def test_union_of_clean_and_quarantined_rows_matches_staging(
    spark, awkward_shop, warehouse
):
    jobs.quarantine_bad_rows(spark, awkward_shop, warehouse.folder)
    for table in ("customers", "products", "product_variants", "orders", "order_items"):
        combined = warehouse.read(f"clean.{table}").union(
            warehouse.read(f"quarantine.{table}").drop("failed_checks")
        )
        assert_same_rows(
            combined, query_duckdb(awkward_shop, load_query(f"stg_{table}"))
        )


def test_fault_injection_respects_percent_and_seed_and_always_violates_size_rule(
    spark, medium_shop
):
    export = Export(spark, medium_shop)
    variants = export.read("product_variants")
    products = export.read("products").withColumnRenamed("id", "product_id")

    def get_corrupted_rows(df, percent, seed):
        return (
            inject_invalid_sizes(df, products, percent, seed)
            .filter("injected")
            .select(*variants.columns)
        )

    corrupted = get_corrupted_rows(variants, 30, 1)
    assert corrupted.count() == pytest.approx(0.3 * variants.count(), rel=0.15)
    assert (
        count_invalid(
            corrupted.withColumnRenamed("id", "variant_id"), products
        ).first()[0]
        == corrupted.count()
    )
    assert_same_rows(get_corrupted_rows(corrupted, 30, 1), corrupted)
    assert not get_corrupted_rows(variants, 30, 2).subtract(corrupted).isEmpty()
    assert get_corrupted_rows(variants, 0, 1).isEmpty()
    with pytest.raises(ValueError):
        get_corrupted_rows(variants, 101, 1)
