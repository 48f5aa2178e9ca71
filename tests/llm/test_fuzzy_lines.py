import random
import re
from contextlib import contextmanager
from itertools import combinations
from string import ascii_lowercase

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import corpus, fuzzy_lines
from tallyhouse.llm.corpus import keep
from tallyhouse.llm.fuzzy_lines import (
    LineMatchConfig,
    _count_anchored_edits,
    _is_within_edit_distance,
    drop_repeated_lines,
    remove_repeated_lines,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents,
    apply_random_edits,
    create_edge_case_documents,
    random_text,
    reference_connected_components,
)
from tests.plans import count_reused_shuffles

pytestmark = pytest.mark.usefixtures("no_python_tasks")

# DuckDB's levenshtein counts bytes, so map the two non-ASCII letters in the synthetic text to single-byte characters.
ASCII_TRANSLATION = str.maketrans("éß", "12")


def edit_distance(a, b):
    return duckdb.execute(
        "SELECT levenshtein(?, ?)",
        [a.translate(ASCII_TRANSLATION), b.translate(ASCII_TRANSLATION)],
    ).fetchone()[0]


def brute_force(texts, config):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    normalized_lines = {
        key: normalized
        for key, line in lines.items()
        if (normalized := " ".join(re.findall(r"\w+", line.lower())))
    }
    line_keys = list(normalized_lines)
    ascii_lines = [
        normalized.translate(ASCII_TRANSLATION)
        for normalized in normalized_lines.values()
    ]
    similar_pairs_sql = """
        WITH lines AS (SELECT unnest($1) AS line, unnest(range(len($1))) AS place)
        SELECT a.place, b.place FROM lines a, lines b
        WHERE a.place < b.place AND 100 * levenshtein(a.line, b.line) <= $2 * greatest(len(a.line), len(b.line))
    """
    edges = duckdb.execute(
        similar_pairs_sql, [ascii_lines, 100 - config.percent]
    ).fetchall()
    roots = reference_connected_components(
        lines, ((line_keys[i], line_keys[j]) for i, j in edges)
    )
    retained_lines = {key: line for key, line in lines.items() if roots[key] == key}
    return [
        "\n".join(line for key, line in retained_lines.items() if key[0] == doc_id)
        for doc_id in range(len(texts))
    ]


def deduplicate_lines(spark, texts, *args):
    return [
        row.text
        for row in remove_repeated_lines(create_documents(spark, texts), *args)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize(
    "match",
    [LineMatchConfig(), LineMatchConfig(percent=90, radius=7, blocks=8, max_bits=20)],
)
def test_deduplication_matches_brute_force(spark, as_if_large, match):
    rng = random.Random(1)
    lines = [random_text(rng, length) for length in (8, 15, 30, 60)]
    # Reordering the words gives the same hash, but the lines are not similar by edit distance.
    lines += [" ".join(sorted(line.split())) for line in lines] + [
        " ".join(line.split()[::-1]) for line in lines
    ]
    for _ in range(150):
        lines.append(apply_random_edits(rng, rng.choice(lines), rng.randint(0, 2)))
    lines += [
        "",
        "---",
        *(line.upper().replace("SS", "ß") + " !" for line in lines[:5]),
    ]
    texts = ["\n".join(rng.choices(lines, k=5)) for _ in range(50)]
    assert deduplicate_lines(spark, texts, match) == brute_force(texts, match)


def test_matches_lines_with_many_word_or_character_edits(spark):
    rng = random.Random(4)
    texts = []
    for length in (2, 4, 8, 16, 32, 64) * 8:
        line, other_line = random_text(rng, length), random_text(rng, length)
        # Inject synthetic typos.
        mistyped = "".join(
            "x" if i % 20 == 3 else char for i, char in enumerate(other_line)
        )
        texts += [
            line,
            apply_random_edits(rng, line, max(1, length // 6)),
            other_line,
            mistyped,
        ]
    expected = brute_force(texts, LineMatchConfig())
    assert expected.count("") > 70
    assert deduplicate_lines(spark, texts) == expected


def test_similarity_threshold_is_exact_across_ngram_sizes(spark):
    rng = random.Random(5)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))
        for length in (15, 30, 60, 300, 4000) * 2
    ]
    similar = [line[len(line) // 5 :] for line in lines[:5]]
    dissimilar = [line[len(line) // 5 + 1 :] for line in lines[5:]]
    assert (
        deduplicate_lines(spark, lines + similar + dissimilar)
        == lines + [""] * 5 + dissimilar
    )


@pytest.mark.parametrize(
    "hashed_entries", [0, 1000], ids=["sorted buckets", "hashed buckets"]
)
def test_keeps_first_occurrence_of_templated_boilerplate(
    spark, monkeypatch, hashed_entries
):
    monkeypatch.setattr("tallyhouse.llm.fuzzy_lines.HASHED_ENTRIES", hashed_entries)
    template = "This page was last changed on day {} and its text may be shared under the terms that are named below"
    texts = [
        f"Story {chr(97 + day) * 9}\n\n{template.format(day)}" for day in range(1, 20)
    ]
    assert deduplicate_lines(spark, texts) == [
        texts[0],
        *(text.rpartition("\n")[0] for text in texts[1:]),
    ]


def test_lines_sharing_many_buckets_are_grouped_once_per_search(spark, monkeypatch):
    line = random_text(random.Random(14), 200)
    original_groups = fuzzy_lines._groups
    bucket_counts = []

    def spy_groups(candidates_df, *args):
        bucket_counts.extend(candidates_df.groupBy("mask", "bucket").count().collect())
        return original_groups(candidates_df, *args)

    monkeypatch.setattr(fuzzy_lines, "_groups", spy_groups)
    assert deduplicate_lines(spark, [line, f"{line} with more words"]) == [line, ""]
    assert sorted((mask == 0, size) for mask, _, size in bucket_counts) == [
        (False, 2),
        (True, 2),
    ]


def test_keeps_one_bucket_per_distinct_member_set(spark):
    member_sets = [
        members for size in (2, 3, 4, 5) for members in combinations(range(5), size)
    ]
    entries = [
        (bucket, member)
        for bucket, members in enumerate(member_sets * 3)
        for member in members
    ]
    deduplicated_df = fuzzy_lines._deduplicate_buckets(
        spark.createDataFrame(entries, "bucket long, member long"), "member"
    )
    actual = (
        deduplicated_df.groupBy("bucket")
        .agg(F.sort_array(F.collect_list("member")))
        .collect()
    )
    assert sorted(tuple(members) for _, members in actual) == sorted(member_sets)


def make_lines_with_common_suffix(rng, prefix_lengths):
    """Generate random lines with a common 120-character suffix. The suffix alone is the most frequent line."""
    suffix, *prefixes = (
        "".join(rng.choices(ascii_lowercase, k=length))
        for length in (120, *prefix_lengths)
    )
    return [suffix, suffix, *(prefix + suffix for prefix in prefixes)]


def test_pairs_below_similarity_threshold_are_not_materialized(spark, monkeypatch):
    texts = make_lines_with_common_suffix(random.Random(9), [50] * 150)
    original_materialized = corpus.materialized
    edge_counts = []

    @contextmanager
    def spy_materialized(df):
        with original_materialized(df) as materialized_df:
            if "parent" in materialized_df.columns:
                edge_counts.append(materialized_df.count())
            yield materialized_df

    monkeypatch.setattr(corpus, "materialized", spy_materialized)
    assert deduplicate_lines(spark, texts) == brute_force(texts, LineMatchConfig())
    assert max(edge_counts) < 10 * len(texts)


def test_finds_edges_among_unmatched_lines_across_batches_and_tiles(
    spark, monkeypatch, configure, as_if_large
):
    for name, value in {
        "WAVE": 4,
        "TILE_LINES": 4,
        "SLICE_LINES": 8,
        "TURN_CHARS": 500_000,
    }.items():
        monkeypatch.setattr(fuzzy_lines, name, value)
    configure({"spark.sql.shuffle.partitions": 4})
    texts = make_lines_with_common_suffix(
        random.Random(10), [30] * 5 + [37, 38, 39, 40] * 20
    )
    expected = brute_force(texts, LineMatchConfig())
    assert 20 < expected.count("") < 70
    assert deduplicate_lines(spark, texts) == expected


def test_common_prefix_and_suffix_do_not_change_edit_distance(spark):
    rng = random.Random(11)
    parts = (
        ["".join(rng.choices("aé ", k=rng.randint(0, 6))) for _ in range(4)]
        for _ in range(300)
    )
    cases = [
        (a, b, max_edits, slack == 0)
        for a, b in (
            (prefix + middle_a + suffix, prefix + middle_b + suffix)
            for prefix, middle_a, middle_b, suffix in parts
        )
        for slack in (-1, 0)
        if (max_edits := edit_distance(a, b) + slack) >= abs(len(a) - len(b))
    ]
    cases_df = spark.createDataFrame(
        cases, "a string, b string, allowed int, within boolean"
    )
    assert (
        cases_df.filter(
            ~_is_within_edit_distance(
                F.col("a"), F.col("b"), F.col("allowed")
            ).eqNullSafe(F.col("within"))
        ).collect()
        == []
    )


def test_long_lines_are_compared_in_full(spark):
    rng = random.Random(2)
    line = random_text(rng, 3000)
    shuffled = " ".join(rng.sample(line.split(), 3000))
    assert deduplicate_lines(spark, [line, f"ka {line} lo", shuffled]) == [
        line,
        "",
        shuffled,
    ]


def test_very_long_line_matches_copy_with_moved_passage(spark):
    words = random_text(random.Random(6), 30_000).split()
    line = " ".join(words)
    reordered = " ".join(words[100:15_000] + words[:100] + words[15_000:])
    assert len(line) > 200_000
    assert deduplicate_lines(spark, [line, reordered]) == [line, ""]


def test_anchored_edits_give_tight_upper_bound_on_edit_distance(spark):
    rng = random.Random(7)
    line = random_text(rng, 1000)
    similar = [
        line[300:4000] + line[:300] + line[4000:],
        line[5000:5300] + line[:5000] + line[5300:],
        line[900:],
    ]
    dissimilar = [line[::-1], line[:1100] * 6, line[3500:] + line[:3500]]
    pairs_df = spark.createDataFrame(
        [(line, variant) for variant in similar + dissimilar], "a string, b string"
    )
    for variant, edits in pairs_df.select(
        "b", _count_anchored_edits(F.col("a"), F.col("b"))
    ).collect():
        assert sum(edits) >= edit_distance(line, variant)
        assert variant in dissimilar or sum(edits) <= 900


def test_fast_paths_never_underestimate_edit_distance(spark):
    rng = random.Random(3)
    lines = [random_text(rng, rng.randint(3, 40)) for _ in range(300)]
    shortened = [
        " ".join(word for word in line.split() if rng.random() < 0.9) or line
        for line in lines
    ]
    pairs = [
        *zip(lines, shortened),
        *zip(shortened, lines),
        *((line, apply_random_edits(rng, line, 2)) for line in lines),
    ]
    cases = [
        (a, b, max_edits, slack == 0)
        for a, b in pairs
        for slack in (-1, 0)
        if (max_edits := edit_distance(a, b) + slack) >= abs(len(a) - len(b))
    ]
    cases_df = spark.createDataFrame(
        cases, "a string, b string, allowed int, within boolean"
    )
    assert (
        cases_df.filter(
            _is_within_edit_distance(F.col("a"), F.col("b"), F.col("allowed"))
            != F.col("within")
        ).collect()
        == []
    )


def test_dissimilar_lines_are_pruned_without_computing_exact_distance(
    spark, monkeypatch
):
    monkeypatch.setattr(
        F,
        "call_function",
        lambda *_: F.raise_error("The exact distance was needed.").cast("int"),
    )
    rng = random.Random(12)
    # Each pair of synthetic lines shares a passage or a repeated word.
    prefix, passage, suffix = (
        "".join(rng.choices(ascii_lowercase, k=length)) for length in (200, 500, 200)
    )
    pairs = [
        (prefix + passage, passage + suffix, 140),
        ("ka " * 1500 + "lo " * 1500, "mi " * 1500 + "ka " * 1500, 1800),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string, allowed int")
    assert pairs_df.select(
        _is_within_edit_distance(F.col("a"), F.col("b"), F.col("allowed"))
    ).collect() == [(False,), (False,)]


def test_lower_bound_accounts_for_shared_passage_offset(spark):
    rng = random.Random(15)
    # The first synthetic line repeats its prefix, which shifts the shared passage by 60 characters.
    passage, suffix_a, suffix_b = (
        "".join(rng.choices(ascii_lowercase, k=length)) for length in (380, 160, 220)
    )
    a = passage[:60] + passage + suffix_a
    b = passage + suffix_b
    cases = [(a, b, max_edits) for max_edits in (120, edit_distance(a, b))]
    cases_df = spark.createDataFrame(cases, "a string, b string, allowed int")
    is_pruned = fuzzy_lines._lower_bound_exceeds(
        F.col("a"), F.col("b"), F.col("allowed")
    )
    assert cases_df.select(is_pruned).collect() == [(True,), (False,)]


def test_lower_bound_never_exceeds_edit_distance(spark):
    rng = random.Random(13)
    # Synthetic lines with 1- to 4-byte UTF-8 characters. The replacements for b and c end in the same byte.
    multibyte_translation = str.maketrans("bcde", "éЩ語𠀋")
    cases = []
    for _ in range(600):
        alphabet = ascii_lowercase[: rng.choice((2, 5, 26))]
        original = edited = "".join(rng.choices(alphabet, k=rng.randint(0, 80)))
        for _ in range(rng.randint(0, 5)):
            position = rng.randint(0, len(edited))
            inserted = "".join(rng.choices(alphabet, k=rng.randint(0, 6)))
            edited = (
                edited[:position] + inserted + edited[position + rng.randint(0, 6) :]
            )
        cases.append(
            (
                original.translate(multibyte_translation),
                edited.translate(multibyte_translation),
                edit_distance(original, edited),
            )
        )
    cases_df = spark.createDataFrame(cases, "a string, b string, allowed int")
    is_pruned = fuzzy_lines._lower_bound_exceeds(
        F.col("a"), F.col("b"), F.col("allowed")
    )
    assert cases_df.filter(~is_pruned.eqNullSafe(False)).collect() == []


def test_sketches_matching_only_in_leading_bits_are_not_similar(spark):
    def make_sketch(trailing_bits):
        return F.struct(
            *(
                F.lit(trailing_bits * (i > 2)).cast("long").alias(f"sketch{i}")
                for i in range(9)
            )
        )

    pair_dfs = (
        spark.range(1).select(make_sketch(0).alias("a"), make_sketch(bits).alias("b"))
        for bits in (0, -1)
    )
    assert [
        pair_df.filter(fuzzy_lines._are_sketches_similar()).count()
        for pair_df in pair_dfs
    ] == [1, 0]


def test_pairs_are_verified_in_batches_when_text_exceeds_input_size(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "TURN_CHARS", 1)
    lines_df = spark.range(8).selectExpr(
        "id AS node", "concat('notice no', id) AS wording", "10 AS length"
    )
    pairs_df = lines_df.alias("a").join(lines_df.alias("b"), F.expr("a.node < b.node"))
    materialized_dfs = []

    def materialize(df):
        materialized_dfs.append(keep(df))
        return materialized_dfs[-1]

    edges_df = fuzzy_lines._verify_pairs(
        pairs_df, lines_df.drop("length"), LineMatchConfig(), materialize
    )
    assert sorted((parent, node) for node, parent in edges_df.collect()) == list(
        combinations(range(8), 2)
    )
    assert max(batch_df.count() for batch_df in materialized_dfs[1:]) < 14


@pytest.mark.parametrize(
    "hashed_entries", [0, 1000], ids=["sorted buckets", "hashed buckets"]
)
def test_both_sides_of_band_search_share_one_shuffle(
    spark, monkeypatch, hashed_entries
):
    monkeypatch.setattr(fuzzy_lines, "HASHED_ENTRIES", hashed_entries)
    lines_df = create_documents(spark, ["a notice of day 1", "a notice of day 2"]).toDF(
        "key", "wording"
    )
    captured_dfs = []

    def capture(df):
        captured_dfs.append(df)
        return df

    fuzzy_lines._find_minhash_buckets(
        keep(fuzzy_lines._compute_sketches(lines_df, LineMatchConfig())),
        LineMatchConfig(),
        capture,
    )
    assert count_reused_shuffles(captured_dfs[0]) == 1


def test_long_line_ngram_is_hashed_into_single_bin(spark):
    padded_df = spark.range(4, 6).selectExpr(
        "int(id) AS gram", "0 AS scale", "encode(repeat('a', id), 'UTF-16BE') padded"
    )
    assert dict(
        fuzzy_lines._compute_minhashes(padded_df, ["gram"])
        .groupBy("gram")
        .count()
        .collect()
    ) == {4: 8, 5: 1}


def test_sketch_and_band_match_rates_track_jaccard_similarity(spark):
    rng = random.Random(8)
    lines = [random_text(rng, length) for length in (14, 20, 26) * 40]
    texts = lines + [
        apply_random_edits(rng, line, line.count(" ") // 5) for line in lines
    ]
    ngrams = [
        {f"    {text}    "[start : start + 5] for start in range(len(text) + 4)}
        for text in texts
    ]
    similarities = [
        len(a & b) / len(a | b) for a, b in zip(ngrams, ngrams[len(lines) :])
    ]
    lines_df = create_documents(spark, texts).selectExpr(
        "doc_id AS key", "text AS wording", "xxhash64(text) AS digest"
    )
    sketches_df = keep(
        fuzzy_lines._compute_sketches(lines_df, LineMatchConfig()).join(
            lines_df, "digest"
        )
    )
    pairs_df = (
        sketches_df.alias("a")
        .join(sketches_df.alias("b"), "scale")
        .filter(f"scale = 6 AND a.key + {len(lines)} = b.key")
    )
    band_match_count = F.expr(
        " + ".join(f"int(a.band{i} = b.band{i})" for i in range(32))
    )
    actual = (
        pairs_df.orderBy("a.key")
        .select(
            fuzzy_lines._count_minhash_mismatches(fuzzy_lines.FINE_SKETCH),
            band_match_count,
        )
        .collect()
    )
    assert [1 - mismatches / 96 for mismatches, _ in actual] == pytest.approx(
        similarities, abs=0.2
    )
    assert sum(matches for _, matches in actual) == pytest.approx(
        sum(32 * similarity**3 for similarity in similarities), rel=0.1
    )


def test_hashes_within_hamming_radius_always_share_a_bucket():
    masks = LineMatchConfig().masks
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    actual = remove_repeated_lines(docs_df).collect()
    assert sorted(
        (row.doc_id, row.text, row.removed) for row in actual if row.removed_lines
    ) == [
        (5, "", "mine"),
        (8, "", "mine"),
    ]
    assert {row[:3] for row in actual if not row.removed_lines} == set(
        EDGE_CASE_ROWS
    ) - {(5, "one\n", "b")}
    deduplicated_df = drop_repeated_lines(docs_df)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (
        docs_df.columns,
        len(EDGE_CASE_ROWS) - 2,
    )


def test_empty_input(spark):
    assert deduplicate_lines(spark, []) == []
