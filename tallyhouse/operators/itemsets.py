"""Level-wise frequent itemset mining (Agrawal and Srikant's AprioriTid, 1994).

Unlike MLlib's FP-growth, this never collects all frequent items in one process or an unbounded basket in one row.
An *occurrence* records that a ``basket`` contains a frequent itemset, stored as a ``prefix`` and a ``last`` item.
Items are ordered by ascending support, so popular items rarely start an itemset and no prefix has many extensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.keys import union_all
from tallyhouse.scratch import materialize


def find_frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return every sorted set of two or more ``items`` that occurs in at least ``min_support`` baskets."""
    pairs = materialize(
        _order_pairs_by_support(baskets.pairs(min_support), baskets.support())
    )
    levels = [pairs]
    occurrences = _find_pair_occurrences(baskets, pairs)
    while True:
        candidates = materialize(_extend_itemsets(materialize(occurrences), pairs))
        candidate_counts = candidates.groupBy("prefix", "last").agg(
            F.count("*").alias("shared")
        )
        frequent = materialize(candidate_counts.filter(F.col("shared") >= min_support))
        if frequent.isEmpty():
            break
        levels.append(frequent)
        occurrences = candidates.join(frequent, ["prefix", "last"], "left_semi")
    items = F.sort_array(F.array_append("prefix", F.col("last")))
    return union_all(
        level.select(items.alias("items"), F.col("shared").alias("baskets"))
        for level in levels
    )


def _order_pairs_by_support(pairs: DataFrame, support: DataFrame) -> DataFrame:
    with_support = pairs.join(support, "item").join(
        support.toDF("other", "other_baskets"), "other"
    )
    sort_keys = _support_sort_key("baskets", "item"), _support_sort_key(
        "other_baskets", "other"
    )
    first = F.least(*sort_keys)
    last = F.greatest(*sort_keys)
    return with_support.select(
        *pairs.columns,
        F.array(first["item"]).alias("prefix"),
        last["item"].alias("last"),
        last["support"].alias("last_support"),
    )


def _find_pair_occurrences(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Find occurrences of frequent pairs by enumerating small baskets of 3+ items and probing large baskets."""
    occurrences = baskets.listed_pairs(min_size=3).join(pairs, ["item", "other"])
    if baskets.large is not None:
        basket_items = baskets.large.select("basket", "item")
        candidates = pairs.withColumn("first", F.get("prefix", 0)).join(
            basket_items.toDF("basket", "first"), "first"
        )
        matches = candidates.join(
            basket_items.toDF("basket", "last"), ["basket", "last"], "left_semi"
        )
        occurrences = occurrences.unionByName(matches.drop("first"))
    return occurrences.select("basket", "prefix", "last", "last_support")


def _extend_itemsets(occurrences: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate candidates by joining itemsets on basket and prefix where their last items form a frequent pair."""
    siblings = occurrences.withColumnsRenamed(
        {"last": "earlier", "last_support": "earlier_support"}
    )
    return (
        occurrences.join(siblings, ["basket", "prefix"])
        .filter(
            _support_sort_key("earlier_support", "earlier")
            < _support_sort_key("last_support", "last")
        )
        .join(
            pairs.select(F.get("prefix", 0).alias("earlier"), "last"),
            ["earlier", "last"],
            "left_semi",
        )
        .select(
            "basket",
            F.array_append("prefix", F.col("earlier")).alias("prefix"),
            "last",
            "last_support",
        )
    )


def _support_sort_key(support_col: str, item_col: str) -> Column:
    return F.struct(F.col(support_col).alias("support"), F.col(item_col).alias("item"))
