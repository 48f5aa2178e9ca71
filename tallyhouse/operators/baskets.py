"""Exact item co-occurrence counts for baskets of any size.

Pair enumeration is quadratic in basket size, so only baskets up to a size threshold are collected into arrays and
enumerated, which bounds the work per row. Larger baskets keep one row per item. Each item's largest baskets are
skipped during candidate generation and only probed for candidate pairs found elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keys import find_hot_keys, aggregate_for_skew_join, union_all
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.scratch import materialize
from tallyhouse.session import parallel_map
from tallyhouse.settings import LISTED_BASKET_SIZE


@dataclass(frozen=True)
class Baskets:
    """Baskets of distinct items, split by size.

    ``small`` has one row per ``basket`` with its sorted ``items``. ``large`` has one row per ``basket`` and
    ``item`` with the basket's ``size``, and is None if all baskets are small.
    """

    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls,
        line_items: DataFrame,
        basket_col: str,
        item_col: str,
        preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Baskets:
        """Group ``line_items`` by ``basket_col``. ``preprocess`` may first filter rows or look up ``item_col``."""

        def select_basket_items(df: DataFrame) -> DataFrame:
            return preprocess(df).select(
                F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
            )

        oversized = find_hot_keys(
            line_items, [basket_col], LISTED_BASKET_SIZE.of(line_items.sparkSession)
        )
        items = F.sort_array(F.collect_set("item")).alias("items")
        if oversized is None:
            return cls(
                materialize(
                    select_basket_items(line_items).groupBy("basket").agg(items)
                ),
                None,
            )
        small = (
            select_basket_items(line_items.join(oversized, basket_col, "left_anti"))
            .groupBy("basket")
            .agg(items)
        )
        large = select_basket_items(
            line_items.join(oversized, basket_col, "left_semi").distinct()
        ).distinct()
        large_with_size = large.join(
            aggregate_for_skew_join(large, ["basket"], F.count("*").alias("size")),
            "basket",
        )
        return cls(
            *parallel_map(
                line_items.sparkSession, materialize, [small, large_with_size]
            )
        )

    def count(self) -> DataFrame:
        """Return a single-row DataFrame with the number of baskets."""
        large = [] if self.large is None else [self.large.select("basket").distinct()]
        return union_all([self.small.select("basket"), *large]).selectExpr("count(*)")

    def support(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        large = [] if self.large is None else [self.large.select("item")]
        basket_items = union_all(
            [self.small.selectExpr("explode(items) AS item"), *large]
        )
        return aggregate_for_skew_join(
            basket_items, ["item"], F.count("*").alias("baskets")
        )

    def listed_pairs(self, min_size: int = 2) -> DataFrame:
        """Enumerate the item pairs in each small ``basket``, with ``item`` < ``other``."""
        eligible = self.small.filter(F.size("items") >= min_size)
        exploded = eligible.select(
            "basket", "items", F.posexplode("items").alias("index", "item")
        )
        return exploded.selectExpr(
            "basket", "item", "explode(slice(items, index + 2, size(items))) AS other"
        )

    def pairs(self, min_support: int) -> DataFrame:
        """Return pairs (``item`` < ``other``) that are ``shared`` by at least ``min_support`` baskets of any size.

        A frequent pair must co-occur outside the item's ``min_support`` - 1 largest baskets, so those are skipped
        during candidate generation and counted afterwards (the prefix filter of Bayardo et al., 2007).
        """
        small_pairs = self.listed_pairs()
        is_frequent = F.col("shared") >= min_support
        if self.large is None:
            return count_pairs(small_pairs).filter(is_frequent)
        skipped_baskets = materialize(
            self._largest(min_support - 1).select("item", "basket")
        )
        large_pairs = self.large.join(
            skipped_baskets, ["item", "basket"], "left_anti"
        ).join(self._others, "basket")
        candidates = materialize(
            count_pairs(
                small_pairs.unionByName(large_pairs.filter("item < other").drop("size"))
            )
        )
        skipped_matches = candidates.join(skipped_baskets, "item").join(
            self._others, ["basket", "other"], "left_semi"
        )
        partial_counts = candidates.union(
            skipped_matches.selectExpr("item", "other", "1")
        )
        return (
            partial_counts.groupBy("item", "other")
            .agg(F.sum("shared").alias("shared"))
            .filter(is_frequent)
        )

    def partners(self, small_pairs: DataFrame) -> DataFrame:
        """Count the distinct items that co-occur with each ``item`` as ``partners``, omitting items with none.

        ``small_pairs`` holds each small-basket pair once in each direction. An item's largest basket (``home``)
        is counted from its size alone. Items in exactly the same large baskets share a signature, so their
        remaining baskets are scanned once per signature rather than once per item.
        """
        if self.large is None:
            return small_pairs.groupBy("item").agg(F.count("*").alias("partners"))
        # Identify each set of baskets by a 128-bit hash signature.
        signature = {
            half: F.bit_xor(F.xxhash64("basket", F.lit(half))).alias(half)
            for half in ("high", "low")
        }
        item_signatures = self.large.groupBy("item").agg(*signature.values())
        largest_baskets = materialize(
            self._largest(1)
            .selectExpr("item", "basket AS home", "size")
            .join(item_signatures, "item")
        )
        basket_items = self._others.toDF("home", "other")

        remaining_baskets = (
            self.large.join(largest_baskets, "item")
            .filter("basket <> home")
            .select(*signature, "home", "basket")
            .distinct()
        )
        remaining_items = remaining_baskets.join(self._others, "basket").join(
            basket_items, ["home", "other"], "left_anti"
        )
        extra_partners = materialize(
            remaining_items.select(*signature, "other").distinct()
        )
        remaining_pairs = small_pairs.join(largest_baskets, "item", "left").join(
            basket_items, ["home", "other"], "left_anti"
        )
        partial_counts = [
            largest_baskets.withColumn("partners", F.col("size") - 1),
            largest_baskets.join(
                aggregate_for_skew_join(
                    extra_partners, list(signature), F.count("*").alias("partners")
                ),
                list(signature),
            ),
            remaining_pairs.join(
                extra_partners, [*signature, "other"], "left_anti"
            ).withColumn("partners", F.lit(1)),
        ]
        by_item = union_all(
            df.select("item", "partners") for df in partial_counts
        ).groupBy("item")
        return by_item.agg(F.sum("partners").alias("partners")).filter("partners > 0")

    @property
    def _others(self) -> DataFrame:
        return self.large.selectExpr("basket", "item AS other")

    def _largest(self, n: int) -> DataFrame:
        """Return the rows of ``large`` for each item's ``n`` largest baskets."""
        return top_n_per_group(
            self.large, ["item"], [F.desc("size"), F.asc("basket")], n
        )


def count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "other").agg(F.count("*").alias("shared"))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair twice: unchanged, and with ``item`` and ``other`` swapped."""
    value_cols = [column for column in pairs.columns if column not in ("item", "other")]
    return pairs.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", *value_cols
    )
