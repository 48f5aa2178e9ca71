"""Near-duplicate detection using an inverted-index join on MinHash signatures.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature. Two sets collide at a
coordinate with probability equal to their Jaccard similarity, so similar sets share many posting lists. Only pairs
with enough collisions are verified exactly. Two techniques avoid enumerating all pairs in a posting list:

* Prefix filtering. A pair with ``t`` collisions must collide outside the ``t - 1`` longest lists of either set.
  Those lists, which hold the boilerplate, are never merged; they are only checked for candidates found elsewhere.
* Skipping connected pairs. Each set is first compared with the most typical member of its lists, which connects a
  cluster of duplicates in linear time. The remaining postings are then merged in tiles (pairs of blocks), skipping
  sets that are already connected. A tile holds the full shingle sets and emits only edges that join two components,
  so its candidate pairs are never shuffled. No list is truncated, so the components match those of the full graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    Materializer,
    join_on_key,
    keep,
    to_keyed_rows,
    from_keyed_rows,
    workspace,
)
from tallyhouse.llm.wordhash import (
    LOWER_CASE,
    Words,
    distinct,
    concat_ranges,
    splitmix64,
    window_hashes,
)
from tallyhouse.operators.components import find_connected_components, update_components
from tallyhouse.operators.keys import aggregate_for_skew_join
from tallyhouse.operators.ordering import top_n_per_group

COORDINATE_BITS = 8
SHINGLES_PER_STEP = 512
# Number of typical members each set is compared with before posting lists are merged. Does not affect the result.
FIRST_PARTNERS = 2
# Approximate shingle limit per block, which bounds the block size for long documents.
BLOCK_SHINGLES = 1_000_000


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for MinHash near-duplicate detection.

    Documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``percent``
    percent. The false negative rate is at most ``miss_rate`` at that threshold, and much lower for more similar
    pairs. Each task merges two blocks of about ``block_rows`` postings at a time.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-7
    block_rows: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.coordinates <= 1 << COORDINATE_BITS or self.min_collisions < 1:
            raise ValueError(
                "Use at most 256 coordinates, and enough of them to reach the miss rate."
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps the false negative rate within ``miss_rate``."""
        p, n = self.percent / 100, self.coordinates
        binomial_cdf = accumulate(
            math.comb(n, hits) * p**hits * (1 - p) ** (n - hits) for hits in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def reaches(
        self, overlap: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold for two sets with ``overlap`` shared shingles and summed size ``total_size``."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = Words.of(texts, LOWER_CASE)
        hashes = words.hashes()
        shingles = window_hashes(hashes, self.shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                yield distinct(shingles[start : end - self.shingle_words + 1])
            else:
                yield window_hashes(hashes[start:end], end - start)

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature per shingle set.

        Each entry is a posting list key, with the coordinate in the high bits and the minimum hash in the rest.
        """
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        permutations = (splitmix64(coordinates + 1) | 1)[:, None]
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                np.minimum(
                    row,
                    (permutations * shingles[start : start + SHINGLES_PER_STEP]).min(
                        axis=1
                    ),
                    out=row,
                )
        return (
            coordinates << 64 - COORDINATE_BITS | min_hashes >> COORDINATE_BITS
        ).view(np.int64)


def near_duplicate_classes(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle forms a single shingle.
    Each component takes the ID of its earliest document, which is the one kept. Texts that are null or have no
    words produce no shingles and never match. Only one copy of a duplicate row is kept, rows with a null ``doc_id``
    sort last, and other columns are ignored.
    """
    keyed_df = to_keyed_rows(docs)
    doc_ids = keyed_df.select("key", "row.doc_id")
    clusters_df = (
        _cluster_documents(keyed_df, minhash)
        .join(doc_ids, "key")
        .join(doc_ids.toDF("root", "component_id"), "root")
    )
    return clusters_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "key = root AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` marks as ``kept``, preserving all columns."""
    keyed_df = to_keyed_rows(docs)
    return from_keyed_rows(
        join_on_key(
            keyed_df,
            _cluster_documents(keyed_df, minhash).filter("key <> root"),
            "left_anti",
        )
    )


def _cluster_documents(rows: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return ``n_shingles`` and the component ``root`` per ``key``. Identical sets are deduplicated before the join."""
    with workspace() as materialize:
        sketches = materialize(_compute_sketches(rows, minhash))
        canonical_nodes = aggregate_for_skew_join(
            sketches.filter("n_shingles > 0"), ["digest"], F.min("key").alias("node")
        )
        doc_nodes = materialize(
            sketches.join(canonical_nodes, "digest", "left").select(
                "key", "n_shingles", "node"
            )
        )
        signatures = sketches.select(
            F.col("key").alias("node"), "n_shingles", "signature"
        )
        prefixes = materialize(
            _compute_prefixes(
                signatures.join(doc_nodes.filter("key = node"), "node", "left_semi"),
                minhash,
                materialize,
            )
        )
        shingle_sets = materialize(
            _compute_shingle_sets(
                join_on_key(
                    rows, prefixes.select(F.col("node").alias("key")), "left_semi"
                ),
                minhash,
            )
        )

        components = find_connected_components(
            _verify_pairs(
                _pairs_with_typical_members(prefixes, minhash), shingle_sets, minhash
            )
        )
        postings = _filter_candidate_postings(
            prefixes, components, shingle_sets, minhash, materialize
        )
        if not postings.isEmpty():
            components = update_components(
                components,
                _merged_lists(postings, prefixes.join(shingle_sets, "node"), minhash),
            )
        clusters_df = doc_nodes.join(components, "node", "left")
        return keep(
            clusters_df.select(
                "key", "n_shingles", F.coalesce("root", "node", "key").alias("root")
            )
        )


def _compute_sketches(rows: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = list(minhash.shingle_sets(batch["text"]))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "signature": pa.array(
                        list(minhash.signatures(shingle_sets)), pa.list_(pa.int64())
                    ),
                }
            )

    schema = "key long, n_shingles long, digest binary, signature array<long>"
    return rows.select("key", "text").mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(rows: DataFrame, minhash: MinHashConfig) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in minhash.shingle_sets(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "node": batch["key"],
                    "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                }
            )

    return rows.select("key", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _compute_prefixes(
    signatures: DataFrame, minhash: MinHashConfig, materialize: Materializer
) -> DataFrame:
    """Keep the sets that share enough posting lists to have a match, adding their shortest lists as ``prefix``.

    ``typicality`` is a set's total number of collisions with other sets. It is highest for the original document
    in a cluster of duplicates.
    """
    postings = signatures.select("node", F.explode("signature").alias("list"))
    shared_lists = materialize(
        postings.groupBy("list").agg(F.count("*").alias("length")).filter("length > 1")
    )
    candidates = (
        postings.join(shared_lists.hint("shuffle_hash"), "list")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "list")))["list"].alias(
                "lists"
            ),
            F.sum(F.col("length") - 1).alias("typicality"),
        )
        .filter(F.size("lists") >= minhash.min_collisions)
    )
    prefix = F.slice("lists", 1, F.size("lists") - minhash.min_collisions + 1)
    return candidates.select("node", "typicality", prefix.alias("prefix")).join(
        signatures, "node"
    )


def _pairs_with_typical_members(
    prefixes: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    postings = prefixes.select("node", "typicality", F.explode("prefix").alias("list"))
    representatives = aggregate_for_skew_join(
        postings, ["list"], F.max(F.struct("typicality", "node"))["node"].alias("other")
    )
    pairs = (
        postings.join(representatives, "list")
        .filter("node <> other")
        .select("node", "other")
        .distinct()
    )
    collisions = F.expr(
        "size(filter(zip_with(signature, other_signature, (a, b) -> a = b), same -> same))"
    )
    collision_counts = _join_pair_values(pairs, prefixes, "signature").select(
        "node", "other", collisions.alias("collisions")
    )
    candidates = collision_counts.filter(F.col("collisions") >= minhash.min_collisions)
    return top_n_per_group(
        candidates, ["node"], [F.desc("collisions"), "other"], FIRST_PARTNERS
    )


def _filter_candidate_postings(
    prefixes: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHashConfig,
    materialize: Materializer,
) -> DataFrame:
    """Keep the postings that could still connect two components.

    Pages generated from one template are similar but fall below the threshold. Shingles unique to a set cannot
    contribute to an overlap, which gives an upper bound that prunes such pages before any pairs are generated.
    """
    labelled_prefixes = prefixes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    postings = materialize(
        _filter_multi_component_lists(
            labelled_prefixes.select(
                "node", "root", "n_shingles", F.explode("prefix").alias("list")
            )
        )
    )
    bounds_df = postings.join(
        _count_common_shingles(
            shingle_sets.join(postings.select("node").distinct(), "node")
        ),
        "node",
    )
    return materialize(
        bounds_df.filter(
            minhash.reaches(F.col("n_common"), F.col("n_shingles") + F.col("smallest"))
        )
    )


def _merged_lists(
    postings: DataFrame, shingle_sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return enough verified (``node``, ``parent``) edges to merge all components connected by a matching pair."""

    def match_tile(tile: pa.Table) -> pa.Table:
        return _match_tile_pairs(tile, minhash, min_collisions)

    min_collisions = minhash.min_collisions
    in_prefix = F.transform(
        "signature", lambda entry: F.array_contains("prefix", entry)
    )
    features = shingle_sets.select(
        "node", "signature", in_prefix.alias("in_prefix"), "shingles"
    )
    tiles = (
        _assign_tiles(postings, minhash.block_rows)
        .join(features, "node")
        .selectExpr("*", "explode(partners) AS partner")
    )
    keyed_tiles = tiles.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    by_tile = (
        keyed_tiles.drop("partners")
        .repartition("list", "low", "high")
        .groupBy("list", "low", "high")
    )
    return by_tile.applyInArrow(match_tile, "node long, parent long")


def _assign_tiles(postings: DataFrame, block_rows: int) -> DataFrame:
    """Split posting lists into blocks, adding each posting's ``block`` and the ``partners`` to compare it with.

    The last blocks of a list are reserved for its largest component and are never compared with each other. Lists
    with identical members are deduplicated, keeping the first.
    """
    load = F.sum(F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // block_rows)))
    component_stats = postings.groupBy("list", "root").agg(
        load.alias("load"), F.bit_xor(F.xxhash64("node")).alias("who")
    )
    list_stats = component_stats.groupBy("list").agg(
        F.max(F.struct("load", "root"))["root"].alias("largest"),
        F.ceil(F.max("load") / BLOCK_SHINGLES).alias("last_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("first_blocks"),
        F.bit_xor("who").alias("who"),
    )
    distinct_lists = top_n_per_group(
        list_stats.filter("first_blocks > 0"), ["who"], ["list"], 1
    )
    block_expr = "if(root = largest, first_blocks + pmod(xxhash64(node), last_blocks), pmod(xxhash64(node), first_blocks))"
    partners_expr = "sequence(0, first_blocks + if(root = largest, 0, last_blocks) - 1)"
    return postings.join(distinct_lists, "list").selectExpr(
        *postings.columns, f"{block_expr} AS block", f"{partners_expr} AS partners"
    )


def _match_tile_pairs(
    tile: pa.Table, minhash: MinHashConfig, min_collisions: int
) -> pa.Table:
    """Count collisions between a tile's two blocks and verify the pairs with at least ``min_collisions``.

    A pair appears in every posting list common to both prefixes, but is verified only in the first of them.
    """
    nodes, roots, blocks, sizes, n_common = (
        tile[name].to_numpy().copy()
        for name in ("node", "root", "block", "n_shingles", "n_common")
    )
    signatures, in_prefix = (
        np.stack(tile[name].to_numpy()) for name in ("signature", "in_prefix")
    )
    list_key, low_block, high_block = (
        tile[name][0].as_py() for name in ("list", "low", "high")
    )
    shingle_ids = (
        tile["shingles"]
        .combine_chunks()
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    offsets = np.cumsum(sizes) - sizes
    last_seen_row = np.full(len(shingle_ids), -1)
    high_rows = np.flatnonzero(blocks == high_block)
    edges = []
    for row in np.flatnonzero(blocks == low_block):
        candidates = high_rows[
            (roots[high_rows] != roots[row])
            & ((low_block < high_block) | (high_rows > row))
        ]
        candidates = candidates[
            minhash.reaches(
                np.minimum(n_common[row], n_common[candidates]),
                sizes[row] + sizes[candidates],
            )
        ]
        collisions = signatures[candidates] == signatures[row]
        in_earlier_list = (
            collisions
            & in_prefix[candidates]
            & in_prefix[row]
            & (signatures[row] < list_key)
        ).any(axis=1)
        candidates = candidates[
            (collisions.sum(axis=1) >= min_collisions) & ~in_earlier_list
        ]
        if len(candidates):
            last_seen_row[shingle_ids[offsets[row] : offsets[row] + sizes[row]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            overlaps = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            for other in candidates[
                minhash.reaches(overlaps, sizes[row] + sizes[candidates])
            ]:
                if roots[other] != roots[row]:
                    edges.append((nodes[row], nodes[other]))
                    roots[roots == roots[other]] = roots[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "parent"]
    )


def _filter_multi_component_lists(postings: DataFrame) -> DataFrame:
    """Keep postings whose list spans multiple components, adding the list's minimum set size as ``smallest``."""
    list_stats = aggregate_for_skew_join(
        postings,
        ["list"],
        (F.min("root") < F.max("root")).alias("mixed"),
        F.min("n_shingles").alias("smallest"),
    )
    return postings.join(list_stats.filter("mixed").drop("mixed"), "list")


def _count_common_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Compute ``n_common``, the number of shingles in each set that also occur in another set."""
    shingles = shingle_sets.select("node", F.explode("shingles").alias("shingle"))
    frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("node").alias("node")
    )
    unique_counts = frequencies.filter("sets = 1").groupBy("node").count()
    return shingle_sets.join(unique_counts, "node", "left").selectExpr(
        "node", "size(shingles) - coalesce(count, 0) AS n_common"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return pairs that pass the exact Jaccard check, as edges from the later ``node`` to the earlier ``parent``."""
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    verified_pairs = _join_pair_values(pairs, shingle_sets, "shingles").filter(
        minhash.reaches(overlap, F.size("shingles") + F.size("other_shingles"))
    )
    return verified_pairs.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )


def _join_pair_values(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    lookup_df = table.select("node", column)
    return pairs.join(lookup_df, "node").join(
        lookup_df.toDF("other", f"other_{column}"), "other"
    )
