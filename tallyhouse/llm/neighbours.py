"""Approximate inner-product nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A rotation learned by iterative quantisation (Gong and Lazebnik, 2011) maps each vector to a binary code. The code
is split into m 16-bit substrings, each with its own hash table. Two codes within Hamming radius r differ by at most
r / m bits in at least one substring, so probing the tables to that distance finds every such code. Candidates are
then reranked by exact inner product.

The radius adapts to each query. Two vectors differ in a given bit with probability angle / pi, and the current
k-th best score bounds the angle of any better vector; the radius grows until it covers that angle. Clustered data
therefore needs few probes, while unclustered data costs more probes instead of losing recall.

The index is partitioned into shards of bounded size. Each task searches one shard for one block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import configure_session
from tallyhouse.llm.training import sample_by_hash
from tallyhouse.llm.wordhash import concat_ranges
from tallyhouse.operators.ordering import top_n_per_group

SUBSTRING_BITS = 16
BUCKETS = 1 << SUBSTRING_BITS
SHARD_BYTES = 64 * 2**20
QUANTISATION_STEPS = 30
ANGLE_STEPS = 512

# Takes a query vector and its ID, and returns the IDs and scores of its nearest neighbours in a shard.
SearchFunction = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class HashIndex:
    """Vector index holding the valid (``vec_id``, ``embedding``) rows and the rotation used to encode them.

    Rows with a null ID, a null or zero vector, or a null or non-finite component are excluded from both candidates
    and queries. Shorter vectors are zero-padded. Duplicate IDs count as a single candidate or query and use their
    highest score. Other columns are ignored.
    """

    vectors: DataFrame
    rotation: np.ndarray
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        substrings: int = 8,
        sample_rows: int = 10_000,
        shard_rows: int = BUCKETS,
    ) -> HashIndex:
        """Fit the rotation on at most ``sample_rows`` vectors. Shards default to about one row per bucket."""
        configure_session(vectors.sparkSession)
        valid_df = _filter_valid_vectors(vectors)
        row_count, dimensions = valid_df.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        sample = _to_matrix(
            sample_by_hash(valid_df, row_count, sample_rows).toArrow()["embedding"],
            dimensions,
        )
        num_shards = math.ceil(
            max(1, row_count / shard_rows, row_count * dimensions * 8 / SHARD_BYTES)
        )
        return cls(
            valid_df, learn_rotation(sample, substrings * SUBSTRING_BITS), num_shards
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.95,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return the top ``k`` neighbours per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        Self-matches are excluded and ties go to the smaller ID. ``confidence`` is the probability of finding a
        neighbour right at the top-k cutoff.
        """
        rotation = self.rotation
        radii = _covering_radii(self.rotation.shape[1], confidence)

        def build_hash_search(ids: np.ndarray, vectors: np.ndarray) -> SearchFunction:
            shard = Shard(ids, vectors, rotation)
            return lambda query, query_id: shard.nearest(query, query_id, k, radii)

        return self._in_tiles(queries, k, block_rows, build_hash_search)

    def scan(self, queries: DataFrame, k: int, block_rows: int = 8192) -> DataFrame:
        """Return the exact top ``k`` neighbours by brute force, as ground truth for ``search``."""

        def build_exact_search(ids: np.ndarray, vectors: np.ndarray) -> SearchFunction:
            def search(
                query: np.ndarray, query_id: int
            ) -> tuple[np.ndarray, np.ndarray]:
                is_candidate = ids != query_id
                return _top_k(
                    ids[is_candidate], _inner_products(vectors, query)[is_candidate], k
                )

            return search

        return self._in_tiles(queries, k, block_rows, build_exact_search)

    def recall(self, queries: DataFrame, k: int, confidence: float = 0.95) -> float:
        """Return recall@k: the fraction of the true neighbours of ``queries`` that ``search`` finds."""
        retrieved_df = self.search(queries, k, confidence).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        comparison_df = self.scan(queries, k).join(
            retrieved_df, ["query_id", "vec_id"], "left"
        )
        return comparison_df.agg(
            F.coalesce(F.avg(F.coalesce("found", F.lit(0))), F.lit(1.0))
        ).first()[0]

    def _in_tiles(
        self,
        queries: DataFrame,
        k: int,
        block_rows: int,
        build_search: Callable[[np.ndarray, np.ndarray], SearchFunction],
    ) -> DataFrame:
        dimensions = len(self.rotation)
        queries = _filter_valid_vectors(queries)

        def search_tile(tile: pa.Table) -> pa.Table:
            query_rows, index_rows = (
                tile.filter(pc.field("is_query") == flag) for flag in (True, False)
            )
            columns = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
            if len(query_rows) and len(index_rows):
                search = build_search(
                    index_rows["vec_id"].to_numpy(),
                    _to_matrix(index_rows["embedding"], dimensions),
                )
                for query_id, query in zip(
                    query_rows["vec_id"].to_numpy(),
                    _to_matrix(query_rows["embedding"], dimensions),
                ):
                    ids, scores = search(query, query_id)
                    for column, values in zip(
                        columns, (np.full(len(ids), query_id), ids, scores)
                    ):
                        column.append(values)
            pairs = pa.table(
                [np.concatenate(column) for column in columns],
                ["query_id", "vec_id", "score"],
            )
            deduplicated = pairs.group_by(
                ["query_id", "vec_id"], use_threads=False
            ).aggregate([("score", "max")])
            return deduplicated.rename_columns({"score_max": "score"})

        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            1, math.ceil(queries.count() / block_rows), parallelism // self.shards
        )
        index_df = self.vectors.selectExpr(
            "*",
            "false AS is_query",
            f"pmod(xxhash64(vec_id), {self.shards}) AS shard",
            f"explode(sequence(0L, {num_blocks - 1})) AS block",
        )
        query_df = queries.selectExpr(
            "*",
            "true AS is_query",
            f"explode(sequence(0L, {self.shards - 1})) AS shard",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
        )
        num_tasks = min(self.shards * num_blocks, 100 * parallelism)
        tiles = index_df.unionByName(query_df).withColumn(
            "task", F.expr(f"int((shard * {num_blocks} + block) % {num_tasks})")
        )
        candidates_df = (
            tiles.repartitionById(num_tasks, "task")
            .groupBy("task", "shard", "block")
            .applyInArrow(search_tile, "query_id long, vec_id long, score double")
        )
        ranked_df = top_n_per_group(
            candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return ranked_df.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def learn_rotation(sample: np.ndarray, bits: int) -> np.ndarray:
    """Learn an orthogonal projection to ``bits`` dimensions that aligns normalised samples with hypercube vertices."""
    unit_vectors = sample / np.hypot.reduce(sample, axis=1, keepdims=True)
    rotation = _nearest_orthogonal(
        np.random.default_rng(0).standard_normal((sample.shape[1], bits))
    )
    for _ in range(QUANTISATION_STEPS):
        # Adding the current rotation regularises the directions that the sample does not span.
        rotation = _nearest_orthogonal(
            unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
        )
    return rotation


class SubstringTables:
    """Hash tables mapping substring values to row indices, one per column of ``codes``."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes, num_tables = codes, codes.shape[1]
        buckets = (codes + np.arange(num_tables) * BUCKETS).ravel()
        self._rows = np.argsort(buckets, kind="stable") // num_tables
        self._sizes = np.bincount(buckets, minlength=num_tables * BUCKETS)
        self._starts = np.cumsum(self._sizes) - self._sizes
        # Flipping f bits in table t is first needed at radius f * num_tables + t: a code missed by all earlier
        # probes differs by more than f bits in each of the t preceding tables, and by at least f in the others.
        table_ids, flip_masks = np.divmod(np.arange(num_tables * BUCKETS), BUCKETS)
        probe_radii = (
            np.bitwise_count(flip_masks).astype(np.int64) * num_tables + table_ids
        )
        order = np.argsort(probe_radii, kind="stable")
        self._probes = order
        self._probed_table = table_ids[order]
        self._needed_at = probe_radii[order]

    def widen(
        self, code: np.ndarray, distances: np.ndarray, prev_radius: int, radius: int
    ) -> np.ndarray:
        """Return the indices of rows whose Hamming distance from ``code`` is in ``(prev_radius, radius]``.

        ``distances`` is updated in place to cache distances across calls, with -1 marking unvisited rows.
        """
        probe_range = slice(
            *np.searchsorted(self._needed_at, [prev_radius, radius], "right")
        )
        buckets = self._probes[probe_range] ^ code[self._probed_table[probe_range]]
        buckets = buckets[self._sizes[buckets] > 0]
        is_hit = np.zeros(len(distances), bool)
        is_hit[
            self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        new_rows = np.flatnonzero(is_hit & (distances < 0))
        distances[new_rows] = np.einsum(
            "ij->i",
            np.bitwise_count(self._codes.take(new_rows, axis=0) ^ code),
            dtype=np.int16,
        )
        return np.flatnonzero((distances > prev_radius) & (distances <= radius))


class Shard:
    """In-memory search index for one shard of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._rotation = rotation
        self._tables = SubstringTables(
            np.concatenate([self._code(chunk) for chunk in np.array_split(vectors, 16)])
        )
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self._shortest = norms.min()
        self._longest = norms.max()

    def nearest(
        self, query: np.ndarray, query_id: int, k: int, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code = self._code(query)
        distances = np.full(len(self._ids), -1, np.int16)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        prev_radius = -1
        max_radius = self._rotation.shape[1]
        while prev_radius < max_radius:
            radius = min(max_radius, prev_radius + len(code))
            rows = self._tables.widen(code, distances, prev_radius, radius)
            rows = rows[self._ids[rows] != query_id]
            prev_radius = radius
            new_scores = _inner_products(self._vectors.take(rows, axis=0), query)
            meets_cutoff = new_scores >= (scores[-1] if len(ids) == k else -math.inf)
            ids, scores = _top_k(
                np.append(ids, self._ids[rows[meets_cutoff]]),
                np.append(scores, new_scores[meets_cutoff]),
                k,
            )
            if len(ids) == k:
                max_radius = radii[
                    math.ceil(
                        self._widest_angle(query, scores[-1]) / math.pi * ANGLE_STEPS
                    )
                ]
        return ids, scores

    def _widest_angle(self, query: np.ndarray, score: float) -> float:
        """Return the maximum angle from ``query`` at which a vector in this shard can still reach ``score``."""
        scale = np.linalg.norm(query) * (self._longest if score > 0 else self._shortest)
        return (
            math.acos(min(1, max(-1, score / scale)))
            if 0 < scale < math.inf
            else math.pi
        )

    def _code(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self._rotation > 0, axis=-1).view(np.uint16)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    padded = pc.list_slice(
        vectors.combine_chunks(), 0, dimensions, return_fixed_size_list=True
    )
    return (
        padded.flatten()
        .fill_null(0)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _covering_radii(bits: int, confidence: float) -> np.ndarray:
    """Return the ``confidence`` quantile of the Hamming distance between two codes, for angles from 0 to pi."""
    flip_prob = np.linspace(0, 1, ANGLE_STEPS + 1)[:, None]
    distances = np.arange(bits)
    binomial_coeffs = np.array(
        [float(math.comb(bits, distance)) for distance in distances]
    )
    return (
        np.cumsum(
            binomial_coeffs
            * flip_prob**distances
            * (1 - flip_prob) ** (bits - distances),
            axis=1,
        )
        < confidence
    ).sum(axis=1)


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products with ``query``. Unlike matmul, rounding does not depend on a vector's row position."""
    return np.einsum("ij,j->i", vectors, query)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct IDs and their scores, ordered by descending score and then by ID."""
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]
