import random
from collections import Counter

import pytest

from tallyhouse.llm.quality_rules import (
    ABSTAIN,
    KEEP,
    REJECT,
    LabelModel,
    assess_quality,
    drop_low_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
    random_text,
    words,
)

pytestmark = pytest.mark.usefixtures("no_python_tasks")
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 5]) for start in range(len(doc_words) - 4)
    ]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(doc_words) < 10 or 100 * n_repeat_words > 20 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\r\n",
        "\n",
        "#<",
        "\U0001f600\t",
        " ",
        "\x0b",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)
    ] + ["a " * 5, "a " * 6]
    actual = (
        assess_quality(create_documents(spark, texts))
        .orderBy("doc_id")
        .select(BASE_COLUMNS)
        .collect()
    )
    assert actual == list(map(brute_force, texts))


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(2)
    accuracies_on_good = (0.98, 0.9, 0.7, 0.95, 0.85)
    accuracies_on_bad = (0.9, 0.6, 0.8, 0.4, 0.75)

    def sample_votes(is_good):
        correct, incorrect = (KEEP, REJECT) if is_good else (REJECT, KEEP)
        votes = (
            correct if rng.random() < accuracy else incorrect
            for accuracy in (accuracies_on_good if is_good else accuracies_on_bad)
        )
        return tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)

    model = LabelModel.fit(
        Counter(sample_votes(rng.random() < 0.7) for _ in range(30_000)), 5
    )
    assert model.share_good == pytest.approx(0.7, abs=0.03)
    assert model.right_on_good + model.right_on_bad == pytest.approx(
        accuracies_on_good + accuracies_on_bad, abs=0.06
    )


def test_tolerates_single_reject_vote_but_rejects_low_quality_text(spark):
    rng = random.Random(3)
    clean_texts = [random_text(rng, rng.randint(10, 300)) for _ in range(200)]
    # Synthetic low-quality documents: navigation menus and symbol-heavy text.
    low_quality_texts = [
        random_text(rng, 60).replace(" ", separator)
        for separator in (" | ", "### ")
        for _ in range(15)
    ]
    actual = (
        assess_quality(
            create_documents(
                spark, [random_text(rng, 100).upper(), *clean_texts, *low_quality_texts]
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [True] * 201 + [False] * 30
    assert actual[0].rejected_by == "capitals"


@pytest.mark.parametrize(("gap", "kept"), [(" ", 300), ("### ", 0)])
def test_uniform_corpus_is_entirely_kept_or_dropped(spark, gap, kept):
    rng = random.Random(4)
    texts = [
        random_text(rng, rng.randint(10, 200)).replace(" ", gap) for _ in range(300)
    ]
    assert drop_low_quality(create_documents(spark, texts)).count() == kept


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    actual = assess_quality(docs_df).select("doc_id", *BASE_COLUMNS, "kept").collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        (doc_id, *brute_force(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert not any(row.kept and row.base_failed for row in actual)
    filtered_df = drop_low_quality(docs_df)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs_df.columns,
        sum(row.kept for row in actual),
    )


def test_empty_input(spark):
    assert assess_quality(create_documents(spark, [])).collect() == []
