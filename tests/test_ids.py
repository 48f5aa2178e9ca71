"""Test that packed ID sets give exact results for IDs of any magnitude and sign."""

import random

import pytest

from tallyhouse.operators.ids import (
    count_by_parent,
    count_duplicates,
    join_packed,
    prefilter_by_id_ranges,
    pack_ids,
    filter_by_ids,
    with_membership,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def pool(chance):
    return [
        None,
        -(2**63),
        2**63 - 1,
        *range(-130, 130),
        *(chance.getrandbits(62) for _ in range(50)),
    ]


def create_id_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id bigint")


def test_count_duplicates(spark, chance, pool):
    values = chance.choices(pool, k=900)
    non_null = [value for value in values if value is not None]
    assert count_duplicates(create_id_df(spark, values), "id").first() == (
        900,
        len(non_null) - len(set(non_null)),
    )


def test_membership(spark, chance, pool):
    members = {*pool[:3], *chance.sample(pool, 150)}
    actual = dict(
        with_membership(
            create_id_df(spark, pool),
            "id",
            pack_ids(create_id_df(spark, members), "id"),
            "is_held",
        ).collect()
    )
    assert actual == {value: value is not None and value in members for value in pool}


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_packed_join_matches_inner_join(
    spark, configure, chance, pool, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    lookup_rows = [
        (value, chance.choice([None, "a", "b"]))
        for value in [*pool[:3], *chance.sample(pool[3:], 150)]
    ]
    df = create_id_df(spark, pool * 2)
    lookup = spark.createDataFrame(lookup_rows, "id bigint, label string")
    assert_same_rows(join_packed(df, lookup, "id"), df.join(lookup, "id"))
    assert_same_rows(
        count_by_parent(df, lookup, "id", "label"),
        df.join(lookup, "id").groupBy("label").count(),
    )


@pytest.mark.parametrize(
    ("ids", "expected"),
    [
        ([3, None, -1], [-1, 3]),
        ([-(2**63), 1, 3, 2**63 - 1], [-(2**63), 1, 2, 3, 2**63 - 1]),
        ([], []),
    ],
)
def test_prefilter_by_id_ranges(spark, pool, ids, expected):
    filtered = prefilter_by_id_ranges(
        create_id_df(spark, pool), "id", create_id_df(spark, ids)
    )
    assert sorted(row.id for row in filtered.collect()) == expected


def test_outlier_id_does_not_widen_prefilter_range(spark):
    ids = create_id_df(spark, [10**12 + 5, *range(10**12 + 99_000, 10**12 + 100_000)])
    assert (
        prefilter_by_id_ranges(spark.range(10**12, 10**12 + 100_000), "id", ids).count()
        == 1001
    )


def test_filter_by_ids_matches_semi_join(spark, chance, pool):
    df = create_id_df(spark, pool * 2)
    ids = create_id_df(spark, [None, -(2**63), 2**63 - 1, *chance.choices(pool, k=150)])
    assert_same_rows(filter_by_ids(df, "id", ids), df.join(ids, "id", "left_semi"))


def test_evenly_spread_ids_produce_single_range_predicate(spark):
    filtered = prefilter_by_id_ranges(
        spark.range(-9, 200_000), "id", spark.range(0, 100_001, 5)
    )
    assert filtered.count() == 100_001
    assert " OR " not in filtered._jdf.queryExecution().optimizedPlan().toString()
