import os
import random
from urllib.parse import urlparse

import pytest

from tallyhouse.llm import substrings
from tallyhouse.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents,
    apply_random_edits,
    create_edge_case_documents,
    random_text,
    words,
)
from tests.plans import get_broadcast_join_keys


def brute_force(texts, window):
    seen = set()
    for doc_words in map(words, texts):
        removed_positions = set()
        for start in range(len(doc_words) - window + 1):
            if (ngram := tuple(doc_words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        yield [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ], sorted(removed_positions)


def assert_exact(spark, texts, window):
    actual = (
        remove_repeated_passages(create_documents(spark, texts), window)
        .orderBy("doc_id")
        .collect()
    )
    removed_positions = [
        [position for span in row.removed_spans for position in range(*span)]
        for row in actual
    ]
    assert list(zip((words(row.text) for row in actual), removed_positions)) == list(
        brute_force(texts, window)
    )
    assert [row.n_removed for row in actual] == list(map(len, removed_positions))


def test_shared_passages_duplicates_and_periodic_texts_match_brute_force(
    spark, as_if_large
):
    rng = random.Random(1)
    passages = [random_text(rng, length) for length in (19, 20, 21, 60, 300)]
    texts = [
        " ".join(
            rng.choice(
                [random_text(rng, 9), passage, apply_random_edits(rng, passage, 1)]
            )
            for passage in sampled_passages
        )
        for sampled_passages in (rng.choices(passages, k=3) for _ in range(150))
    ]
    texts += [
        "a " * 20,
        "b " * 21,
        "c d e " * 40,
        "\n".join(words(passages[3])),
        passages[3].upper(),
        None,
    ]
    assert_exact(spark, texts, 20)


@pytest.mark.parametrize(
    ("window", "alphabet"), [(2, "abcdefghijklmnopqrstuvwxyz"), (5, "abcd"), (11, "ab")]
)
def test_handles_graph_with_many_branches_and_cycles(spark, window, alphabet):
    rng = random.Random(window)
    assert_exact(
        spark,
        [" ".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(60)],
        window,
    )


def test_hash_collisions_trigger_retry_without_false_removals(spark, monkeypatch):
    original_edges, seeds = substrings._edges, set()

    def inject_collisions_on_first_seed(segments, window, seed, *args):
        seeds.add(seed)
        edges_df = original_edges(segments, window, seed, *args)
        return (
            edges_df
            if seed
            else edges_df.withColumns(
                {"source": edges_df.source % 3, "target": edges_df.target % 3}
            )
        )

    monkeypatch.setattr(substrings, "_edges", inject_collisions_on_first_seed)
    rng = random.Random(2)
    text = random_text(rng, 100)
    assert_exact(spark, [text, apply_random_edits(rng, text, 3)], 20)
    assert seeds == {0, 1}


def test_small_input_does_not_use_broadcast_joins(spark):
    assert (
        get_broadcast_join_keys(
            remove_repeated_passages(create_documents(spark, ["one two three"] * 2), 3)
        )
        == set()
    )


def test_minimiser_files_are_deleted_before_text_shuffle(spark, monkeypatch):
    original_repeated_runs = substrings._repeated_runs
    original_excerpts = substrings._excerpts
    batches = []
    file_exists = []

    def spy_repeated_runs(runs_df):
        batches.append((runs_df.count(), runs_df.inputFiles()))
        return original_repeated_runs(runs_df)

    def spy_excerpts(*args):
        file_exists.extend(
            os.path.exists(urlparse(file).path)
            for _, files in batches
            for file in files
        )
        return original_excerpts(*args)

    monkeypatch.setattr(substrings, "_repeated_runs", spy_repeated_runs)
    monkeypatch.setattr(substrings, "_excerpts", spy_excerpts)
    assert_exact(spark, [random_text(random.Random(3), 1000)] * 2, 20)
    batch_sizes = [size for size, _ in batches]
    assert max(batch_sizes) < 0.7 * sum(batch_sizes)
    assert file_exists and not any(file_exists)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_documents(
        spark, ["one two three", "Title\n\none  two\tthree\nThe  end\n"]
    )
    assert (
        remove_repeated_passages(docs_df, 3).filter("doc_id = 1").first().text
        == "Title\n\nThe  end\n"
    )


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed", "removed_spans"]
    actual = deduplicated_df.collect()
    assert [
        (row.doc_id, row.text, row.n_removed, row.spans)
        for row in actual
        if row.n_removed
    ] == [(8, "", 25, "mine")]
    assert {row[:3] for row in actual if not row.n_removed} == set(EDGE_CASE_ROWS)


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents(spark, [])).collect() == []
