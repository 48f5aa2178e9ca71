import random
from functools import partial
from itertools import combinations

import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents,
    apply_random_edits,
    create_edge_case_documents,
    random_text,
    reference_connected_components,
    words,
)


def brute_force(texts):
    tokenized = [words((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        for tokens in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_texts():
    """Generate chained near-duplicates, many close to the threshold, mixed with texts that share a passage."""
    rng = random.Random(1)
    passage = random_text(rng, 80)
    texts = [f"{passage} {random_text(rng, rng.randint(5, 60))}" for _ in range(60)]
    for num_copies, max_edits in ((150, 4), (30, 3), (2, 1), (5, 0)):
        variants = [random_text(rng, 120)]
        for _ in range(num_copies):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(min(max_edits, 2), max_edits)
                )
            )
        texts += variants
    texts += [
        None,
        "",
        "A b",
        "a  B\n",
        "a b c d",
        "É",
        "é",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs each stage emits."""
    pair_counts = []

    def spy_stage(stage, *args):
        pairs_df = stage(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    for name in ("_pairs_with_typical_members", "_merged_lists"):
        monkeypatch.setattr(
            near_duplicates, name, partial(spy_stage, getattr(near_duplicates, name))
        )
    return pair_counts


def test_connected_components_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    assert sorted(
        near_duplicate_classes(create_documents(spark, texts)).collect()
    ) == brute_force(texts)


def test_list_merge_alone_finds_all_edges_with_small_blocks(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(near_duplicates, "FIRST_PARTNERS", 0)
    texts = make_near_duplicate_texts()
    result_df = near_duplicate_classes(
        create_documents(spark, texts), MinHashConfig(block_rows=16)
    )
    assert sorted(result_df.collect()) == brute_force(texts)


def test_pair_count_is_linear_for_large_near_duplicate_cluster(spark, compared):
    rng = random.Random(2)
    original = random_text(rng, 200)
    texts = [apply_random_edits(rng, original, 3) for _ in range(1500)] + [
        original
    ] * 500
    assert (
        near_duplicate_classes(create_documents(spark, texts)).filter("kept").count()
        == 1
    )
    assert sum(compared) <= 3 * len(texts)


def test_pair_count_is_linear_for_transitive_near_duplicates(spark, compared):
    rng = random.Random(4)
    texts = [random_text(rng, 150)]
    for _ in range(2000):
        texts.append(apply_random_edits(rng, rng.choice(texts), 2))
    assert (
        near_duplicate_classes(create_documents(spark, texts)).filter("kept").count()
        == 1
    )
    assert sum(compared) <= 3 * len(texts)


def test_templated_pages_stay_distinct_with_linear_pair_count(spark, compared):
    rng = random.Random(3)
    template = random_text(rng, 170)
    texts = [f"{template} {random_text(rng, 32)}" for _ in range(1500)]
    assert near_duplicate_classes(create_documents(spark, texts)).filter(
        "kept"
    ).count() == len(texts)
    assert sum(compared) <= 3 * len(texts)


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    actual = near_duplicate_classes(docs_df).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert sorted(row[:3] for row in actual if not row.kept) == [(5, 1, 4), (8, 21, 8)]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.names == docs_df.columns
    assert sorted(
        row.doc_id for row in docs_df.exceptAll(deduplicated_df).collect()
    ) == [5, 8]


def test_empty_input(spark):
    assert near_duplicate_classes(create_documents(spark, [])).collect() == []


def test_config_rejects_too_few_coordinates():
    with pytest.raises(ValueError, match="coordinates"):
        MinHashConfig(coordinates=4)
