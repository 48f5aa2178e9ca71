"""Test pair counts, frequent itemsets, PageRank and connected components against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest

from tallyhouse.definitions import load_query
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.pagerank import compute_pagerank
from tallyhouse.reports.jobs import product_copurchase_rank
from tallyhouse.settings import LISTED_BASKET_SIZE
from tests.comparison import query_duckdb


@pytest.fixture(scope="module")
def contents():
    """Return baskets that are small, single-item, with duplicates, large and identical, or hold almost every item."""
    rng = random.Random(7)
    small_baskets = [rng.choices(range(-2, 12), k=rng.randint(1, 7)) for _ in range(60)]
    return [*small_baskets, [99], [98, 98], *[list(range(8, 15))] * 3, list(range(30))]


@pytest.fixture(params=[4, 100], ids=["some_large", "all_listed"])
def baskets(spark, configure, contents, request):
    configure({LISTED_BASKET_SIZE.key: request.param})
    rows = [
        (order_id, item) for order_id, items in enumerate(contents) for item in items
    ]
    return Baskets.of(
        spark.createDataFrame(rows, "order_id bigint, product_id bigint"),
        "order_id",
        "product_id",
    )


def count_frequent_itemsets(contents, sizes, at_least):
    deduplicated = [sorted(set(items)) for items in contents]
    counts = Counter(
        itemset
        for items in deduplicated
        for size in sizes
        for itemset in combinations(items, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= at_least}


def reference_pagerank(contents, iterations):
    weights = Counter(
        pair for items in contents for pair in permutations(set(items), 2)
    )
    degrees = Counter(item for item, _ in weights)
    totals = Counter(item for item, _ in weights.elements())
    scores = {item: 1 / len(totals) for item in totals}
    for _ in range(iterations):
        contributions = Counter()
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / totals[src]
        scores = {
            item: 0.15 / len(totals) + 0.85 * contributions[item] for item in totals
        }
    return [
        (item, degrees[item], totals[item], pytest.approx(scores[item], rel=1e-11))
        for item in sorted(totals)
    ]


@pytest.mark.parametrize("at_least", [1, 4])
def test_pair_counts(baskets, contents, at_least):
    expected = sorted(
        (*pair, count)
        for pair, count in count_frequent_itemsets(contents, [2], at_least).items()
    )
    assert sorted(baskets.pairs(at_least).collect()) == expected


def test_frequent_itemsets(baskets, contents):
    expected = count_frequent_itemsets(
        [[item for item in items if item < 15] for items in contents],
        range(2, 16),
        at_least=4,
    )
    assert max(map(len, expected)) == 7
    actual = sorted(
        (tuple(row["items"]), row.baskets)
        for row in find_frequent_itemsets(baskets, 4).collect()
    )
    assert actual == sorted(expected.items())


@pytest.mark.parametrize("broadcast_up_to", [-1, "10m"])
def test_pagerank(baskets, contents, configure, broadcast_up_to):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    assert sorted(compute_pagerank(baskets, 0.85, 6).collect()) == reference_pagerank(
        contents, 6
    )


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
def test_copurchase_rank_uses_paid_baskets(spark, request, shop):
    export = request.getfixturevalue(shop)
    paid = query_duckdb(
        export,
        f"SELECT list(product_id) FROM ({load_query('basket_members')}) GROUP BY order_id",
    )
    assert sorted(
        product_copurchase_rank(spark, export).collect()
    ) == reference_pagerank(paid[0].to_pylist(), 20)


def test_full_catalogue_basket_does_not_materialize_all_pairs(spark):
    full_catalogue = spark.range(100_000).selectExpr(
        "0L AS order_id", "id AS product_id"
    )
    # Add 100 more large baskets, each sharing its last product with the next.
    wholesale = spark.range(1, 101).selectExpr(
        "id", "explode(sequence(id * 250, id * 250 + 250))"
    )
    df = full_catalogue.union(wholesale).union(
        spark.range(250, 252).selectExpr("-1L", "id")
    )
    baskets = Baskets.of(df, "order_id", "product_id")
    assert baskets.pairs(3).collect() == [(250, 251, 3)]
    assert baskets.pairs(2).count() == 100 * 251 * 250 // 2
    stats = (
        compute_pagerank(baskets, 0.85, 1)
        .selectExpr("min(neighbours)", "max(neighbours)", "sum(score)")
        .first()
    )
    assert stats == (99_999, 99_999, pytest.approx(1))


def test_connected_components_handle_long_chains_with_unordered_ids(spark):
    rng = random.Random(11)
    nodes = rng.sample(range(-500, 5000), 700)
    chain = nodes[:300]
    star = nodes[300:500]
    remaining = nodes[500:]
    links = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *(rng.sample(remaining, 2) for _ in range(110)),
    ]
    components = {node: {node} for node in nodes}
    for src, dst in links:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges = [(max(link), min(link)) for link in links * 2 if max(link) > min(link)]
    actual = find_connected_components(
        spark.createDataFrame(edges, "node bigint, parent bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node > min(members)
    )
