"""Variant size validation, and fault injection to verify that invalid sizes are detected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.shop import (
    LETTER_SIZES,
    SHOE_SIZES,
    has_invalid_size,
    is_shoe,
)
from tallyhouse.layers import staging
from tallyhouse.sources.export import Source

# Two primes used to hash ids and seeds into 10,000 buckets of 0.01% each.
ID_MULTIPLIER = 7919
SEED_MULTIPLIER = 104729
SLOTS = 10_000


def find_invalid_variants(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Return staged variants whose size is invalid for their category, along with the expected size type."""
    return (
        _with_category(variants, products)
        .filter(has_invalid_size())
        .withColumn("expected", F.when(is_shoe(), "numeric").otherwise("letter"))
        .select(
            "variant_id", "variant_sku", "product_id", "category", "size", "expected"
        )
    )


def invalid_ids(variants: DataFrame, products: DataFrame) -> DataFrame:
    return find_invalid_variants(variants, products).select("variant_id").distinct()


def count_invalid(variants: DataFrame, products: DataFrame) -> DataFrame:
    return find_invalid_variants(variants, products).selectExpr("count(*)")


def count_invalid_by_category(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Count the total variants and those with an invalid size in each category."""
    return (
        _with_category(variants, products)
        .groupBy("category")
        .agg(
            F.count("*").alias("variants"),
            F.count_if(has_invalid_size()).alias("invalid"),
        )
    )


def inject_invalid_sizes(
    raw_variants: DataFrame, products: DataFrame, percent: float, seed: int
) -> DataFrame:
    """Assign a size of the wrong type to about ``percent`` percent of the variants that have a matching product.

    Sampling depends only on id and seed, so task retries and reruns select the same variants.
    Adds ``category``, ``old_size`` and ``injected``.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    # Apply the modulo to the id before multiplying to avoid 64-bit overflow.
    bucket = F.pmod(
        F.pmod("id", F.lit(SLOTS)) * ID_MULTIPLIER + seed * SEED_MULTIPLIER % SLOTS,
        F.lit(SLOTS),
    )
    invalid_size = F.when(is_shoe(), _pick_size(LETTER_SIZES)).otherwise(
        _pick_size(SHOE_SIZES)
    )
    return (
        _with_category(raw_variants, products, "left")
        .withColumn("old_size", F.col("size"))
        .withColumn(
            "injected",
            F.col("category").isNotNull() & (bucket < round(percent * SLOTS / 100)),
        )
        .withColumn(
            "size", F.when(F.col("injected"), invalid_size).otherwise(F.col("size"))
        )
    )


@dataclass(frozen=True)
class FaultInjectingSource:
    """A wrapper around ``source`` that injects invalid sizes into about ``percent`` percent of its variants."""

    source: Source
    percent: float
    seed: int

    @property
    def extracted_at(self) -> str:
        return self.source.extracted_at

    def read(self, table: str) -> DataFrame:
        df = self.source.read(table)
        if table != "product_variants":
            return df
        products = staging.products(self.source.read("products"))
        return inject_invalid_sizes(df, products, self.percent, self.seed).select(
            *df.columns
        )


def _pick_size(sizes: tuple[str, ...]) -> Column:
    return F.get(F.lit(list(sizes)), F.pmod("id", F.lit(len(sizes))).cast("int"))


def _with_category(
    variants: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    return variants.join(products.select("product_id", "category"), "product_id", how)
