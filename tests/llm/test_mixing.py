import math
import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import (
    Mix,
    cycled_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_edge_case_documents

CYCLED_MIX = Mix(cycled_weights((5, 2, 1)))


def create_corpus(spark, sizes):
    rows = [
        (source, "w " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(
        rows_with_ids, "doc_id long, source string, text string"
    )


def by_source(docs_df, mix):
    rows_by_source = {}
    for row in plan_mix(docs_df, mix).join(docs_df, "doc_id").collect():
        rows_by_source.setdefault(row.source, []).append(row)
    return rows_by_source


def test_source_shortfall_is_redistributed(spark):
    # Sources sort by code point as B, a, é, null, with weights 5, 2, 1, 5. B is capped at 30 of the 1,000 words.
    # That raises a's allocation from 154 to 242, which is capped at 180, so the other two split the remaining 790.
    rows_by_source = by_source(
        create_corpus(
            spark, {"a": [10] * 6, "B": [4, 6], "é": [10] * 63, None: [10] * 30}
        ),
        CYCLED_MIX,
    )
    targets = {source: rows[0].target for source, rows in rows_by_source.items()}
    assert targets == pytest.approx(
        {"B": 30, "a": 180, "é": 790 / 6, None: 790 * 5 / 6}
    )
    sampled_words = {
        source: sum(row.taken for row in rows)
        for source, rows in rows_by_source.items()
    }
    assert sampled_words == {"B": 30, "a": 180, "é": 130, None: 660}


@pytest.mark.parametrize("power", [0.0, 1.0])
def test_sampling_rates_are_exponentially_tilted_to_meet_targets(
    spark, as_if_large, power
):
    rng = random.Random(1)
    scale_factors = {"tiny": 0.002, "less": 0.4, "same": 1, "more": 1.8, "most": 2.999}
    sizes = {
        source: [int(rng.lognormvariate(4, 1.3)) for _ in range(300)]
        for source in scale_factors
    }
    weights = {
        source: scale_factors[source] * sum(sizes[source]) for source in scale_factors
    }
    mix = Mix(
        named_weights(weights),
        sum(weights.values()) / sum(map(sum, sizes.values())),
        size_power=power,
    )
    for source, rows in by_source(create_corpus(spark, sizes), mix).items():
        assert sum(row.rate * row["size"] for row in rows) == pytest.approx(
            weights[source], rel=1e-5
        )
        tilts = [
            math.log(row.rate) / row["size"] ** power
            for row in rows
            if row["size"] and 1e-99 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), abs=1e-9)
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - weights[source])
            <= max(sizes[source]) / 2
        )


def test_mixing_is_deterministic_and_matches_planned_copies(spark):
    docs_df = create_corpus(
        spark, {"a": range(1, 60), "b": range(5, 200), "unwanted": [7, 9]}
    )
    mix = Mix(named_weights({"a": 1, "b": 4}))
    planned_copies = Counter(
        {row.doc_id: row.copies for row in plan_mix(docs_df, mix).collect()}
    )
    mixed_rows = mix_sources(docs_df.repartition(5), mix).collect()
    assert Counter(row.doc_id for row in mixed_rows) == planned_copies
    assert {row.source for row in mixed_rows} == {"a", "b"}


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    plan = plan_mix(docs_df, CYCLED_MIX).collect()
    assert Counter(row.doc_id for row in plan) == Counter(
        doc_id for doc_id, *_ in EDGE_CASE_ROWS
    )
    assert {(row.copies, row.taken) for row in plan if row["size"] == 0} == {(1, 0)}
    mixed_df = mix_sources(docs_df, CYCLED_MIX)
    assert (mixed_df.columns, mixed_df.count()) == (
        docs_df.columns,
        sum(row.copies for row in plan),
    )


@pytest.mark.parametrize("sizes", [{}, {"a": [0, 0]}])
def test_corpus_without_words(spark, sizes):
    assert plan_mix(create_corpus(spark, sizes), CYCLED_MIX).select(
        "target", "taken"
    ).collect() == [(0, 0)] * 2 * len(sizes)
