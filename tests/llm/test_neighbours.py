import math

import numpy as np
import pytest

from tallyhouse.llm.neighbours import HashIndex, SubstringTables, learn_rotation

SCHEMA = "vec_id long, embedding array<float>"


def test_probing_returns_exactly_the_codes_within_hamming_radius():
    rng = np.random.default_rng(1)
    flipped_bits = rng.random((3000, 64)) < rng.random((3000, 1))
    query_code = rng.integers(0, 2**16, 4).astype(np.uint16)
    tables = SubstringTables(
        np.packbits(flipped_bits, axis=1).view(np.uint16) ^ query_code
    )
    distances = flipped_bits.sum(axis=1)
    for radius in range(65):
        actual = tables.widen(query_code, np.full(3000, -1, np.int16), -1, radius)
        assert actual.tolist() == np.flatnonzero(distances <= radius).tolist()


def test_learned_rotation_is_orthogonal_and_fits_better_than_random():
    rng = np.random.default_rng(2)
    sample = rng.normal(size=(500, 16)) * np.geomspace(1, 0.05, 16)
    learned_rotation = learn_rotation(sample, 32)
    random_rotation = learn_rotation(sample[:0], 32)
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(16))
    assert (
        np.abs(sample @ learned_rotation).sum()
        > 1.01 * np.abs(sample @ random_rotation).sum()
    )


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "uneven norms", "all positive", "many dimensions"]
)
def test_recall_and_exact_scores(spark, shape):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(2000, 300 if shape == "many dimensions" else 32))
    vectors = (
        {
            "clustered": noise * 0.3 + noise[rng.integers(0, 30, 2000)],
            "uneven norms": noise * rng.lognormal(0, 0.5, (2000, 1)),
            "all positive": np.abs(noise),
        }
        .get(shape, noise)
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    actual = (
        HashIndex.build(vectors_df, shard_rows=800)
        .search(vectors_df.filter("vec_id % 20 = 0"), 20, block_rows=40)
        .collect()
    )
    scores = vectors @ vectors.T - np.diag(np.full(2000, np.inf))
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 2000, 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    assert len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.93 * len(ground_truth)
    assert [row.score for row in actual] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in actual], 1e-12
    )


def test_duplicate_vectors_are_ranked_by_id(spark):
    vectors_df = spark.createDataFrame(
        [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(500)], SCHEMA
    )
    index = HashIndex.build(vectors_df, shard_rows=100)
    queries_df = vectors_df.filter("vec_id = 2")
    assert [
        row.vec_id for row in index.search(queries_df, 4).orderBy("rank").collect()
    ] == [0, 1, 3, 4]
    assert index.recall(queries_df, 4) == 1


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0, -2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = spark.createDataFrame(
        rows + list(enumerate(invalid_vectors, 10)), SCHEMA
    ).selectExpr("*", "1 score", "1 shard")
    result_df = HashIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (1, 2)"), 20
    )
    assert sorted(result_df.collect()) == [(0, 1, 2, 3.0), (0, 2, 1, -5.0)]


def test_empty_input(spark):
    vectors_df = spark.createDataFrame([], SCHEMA)
    assert HashIndex.build(vectors_df).search(vectors_df, 20).collect() == []
