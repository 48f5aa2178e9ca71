import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.quality_classifier import FactorisationMachine, log_odds
from tallyhouse.llm.training import SparseRows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
)

LABEL_SCHEMA = "doc_id long, good int"


def test_sum_of_squares_identity_matches_pairwise_interactions():
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=(12, 4))
    values = rng.normal(size=12)
    interactions = sum(
        parameters[a, 1:] @ parameters[b, 1:] * values[a] * values[b]
        for a, b in combinations(range(12), 2)
    )
    margins, _ = log_odds(
        parameters, SparseRows(1, np.zeros(12, int), np.arange(12), values)
    )
    assert margins == pytest.approx([parameters[:, 0] @ values + interactions])


def test_learns_nonlinear_feature_interaction(spark):
    # A document is good only if its topic matches its `shelf` value, so neither feature alone predicts the label.
    rng = random.Random(2)
    vocabulary = {
        "kitchen": "stir boil salt bake".split(),
        "garage": "bolt weld gear tyre".split(),
    }
    topic_pairs = [rng.choices(list(vocabulary), k=2) for _ in range(600)]
    rows = [
        (
            doc_id,
            " ".join(rng.choices(vocabulary[topic], k=12)),
            shelf,
            int(topic == shelf),
        )
        for doc_id, (topic, shelf) in enumerate(topic_pairs)
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, shelf string, good int"
    )
    model = FactorisationMachine.fit(
        docs_df, docs_df.where("doc_id < 400"), "good", ["shelf"]
    )
    predictions_pdf = (
        model.score(docs_df.where("doc_id >= 400")).join(docs_df, "doc_id").toPandas()
    )
    assert ((predictions_pdf.score > 0.5) == predictions_pdf.good).mean() > 0.97


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    labels_df = spark.createDataFrame(
        [(1, 0), (2, None), (None, 1), (6, 0), (6, 0), (7, 1), (8, 5), (99, 1)],
        LABEL_SCHEMA,
    )
    predictions = (
        FactorisationMachine.fit(docs_df, labels_df, "good", ["source"])
        .score(docs_df)
        .collect()
    )
    score_by_id = dict(predictions)
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert score_by_id[1] == score_by_id[3] < 0.5 < score_by_id[7]


def test_empty_documents_and_labels(spark):
    untrained_model = FactorisationMachine.fit(
        create_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA), "good"
    )
    assert untrained_model.score(create_documents(spark, [])).collect() == []
    assert untrained_model.score(
        create_documents(spark, [None, "some text"])
    ).collect() == [(0, 0.5), (1, 0.5)]
