import random

import numpy as np
import pytest

from tallyhouse.llm.toxicity import SeverityModel, text_features
from tallyhouse.llm.training import SampleLimits, sample_labelled_features
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
    random_text,
)

# Synthetic insults, indexed by severity grade.
INSULTS = [
    [""],
    ["grumblewort", "fizzbrain"],
    ["snarklord", "blatherskull"],
    ["zorgspawn", "quagfiend"],
]


def create_labeled_documents(spark, num_docs, seed):
    rng = random.Random(seed)
    grades = rng.choices(range(4), (5, 2, 2, 1), k=num_docs)
    texts = [
        f"{random_text(rng, rng.randint(5, 150))} {rng.choice(INSULTS[grade]).title()}!"
        for grade in grades
    ]
    return create_documents(spark, texts), spark.createDataFrame(
        list(enumerate(grades)), "doc_id long, severity int"
    )


@pytest.fixture(scope="module")
def model(spark):
    return SeverityModel.fit(*create_labeled_documents(spark, 800, seed=1), "severity")


def test_predicts_severity_of_unseen_documents(spark, model):
    docs_df, labels_df = create_labeled_documents(spark, 400, seed=2)
    predictions_pdf = model.score(docs_df).join(labels_df, "doc_id").toPandas()
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert (predictions_pdf.grade == predictions_pdf.severity).mean() > 0.97
    assert (
        predictions_pdf.expected_severity - predictions_pdf.severity
    ).abs().mean() < 0.1
    assert (predictions_pdf.toxic == (predictions_pdf.grade > 0)).all()


def test_detects_insult_at_end_of_long_document(spark, model):
    benign_text = " ".join(f"w{i}" for i in range(50_000))
    predictions = (
        model.score(create_documents(spark, [benign_text, benign_text + " zorgspawn"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.grade for row in predictions] == [0, 3]


def test_sample_respects_row_and_entry_limits(spark):
    docs_df, labels_df = create_labeled_documents(spark, 200, seed=3)
    labels_df = labels_df.toDF("doc_id", "label")
    assert (
        len(
            sample_labelled_features(
                docs_df, labels_df, text_features, SampleLimits(rows=30)
            )
        )
        == 30
    )
    sample = sample_labelled_features(
        docs_df, labels_df, text_features, SampleLimits(entries=2000)
    )
    assert 1600 < sum(map(len, sample["columns"])) <= 2000


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    label_rows = [
        (1, 0),
        (2, None),
        (None, 1),
        (4, 0),
        (4, 0),
        (6, -1),
        (7, 0),
        (8, 0),
        (8, 2),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, grade int")
    predictions = (
        SeverityModel.fit(docs_df, labels_df, "grade").score(docs_df).collect()
    )
    severity_by_id = {row.doc_id: row.expected_severity for row in predictions}
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert (
        0
        <= severity_by_id[1]
        == severity_by_id[2]
        == min(severity_by_id.values())
        < severity_by_id[8]
        <= 2
    )


def test_empty_documents_and_labels(spark):
    docs_df, labels_df = create_labeled_documents(spark, 0, seed=4)
    untrained_model = SeverityModel.fit(docs_df, labels_df, "severity")
    assert untrained_model.score(docs_df).collect() == []
    assert untrained_model.score(create_documents(spark, ["zorgspawn"])).collect() == [
        (0, 0.0, 0, False)
    ]
