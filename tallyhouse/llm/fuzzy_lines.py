"""Fuzzy line deduplication across a corpus, using only built-in Spark functions.

Each line is normalised to its lower-case words, from which a 64-bit SimHash is computed and split into blocks. By the
pigeonhole principle, hashes within Hamming distance r agree in all but r blocks, so lines are joined on every
combination of that many blocks (Manku et al., 2007). This finds only the most similar lines, and a radius wide enough
for the rest would make nearly all lines collide. Lines are therefore also joined on MinHash LSH bands of their
character n-grams. Candidate pairs from either join are verified by edit distance, and only the first occurrence in
each connected component is kept.

Exact duplicates are collapsed before the join. A bucket's members are first compared only with its most frequent line
(the leader), which connects a cluster of variants in linear time. Only lines outside the leader's component
(outsiders) then probe the other members, in batches of increasing size, so that already connected lines are skipped.
These comparisons run in tiles that hold the text locally and emit only edges, so the pairs are never materialised or
shuffled. Lines that are similar but do not match are still compared pairwise, which takes quadratic time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, combinations
from math import isqrt
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    Materializer,
    join_on_key,
    keep,
    to_keyed_rows,
    evaluate_once,
    from_keyed_rows,
    workspace,
)
from tallyhouse.operators.components import find_connected_components, update_components
from tallyhouse.operators.keys import aggregate_for_skew_join

LINE_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Words are weighted by length up to this cap, so a changed day or counter has little effect on the SimHash.
FULL_WEIGHT = 4
# Masks for the lowest bit of each byte, and of each 32-bit half, of a 64-bit integer.
BYTES = 0x0101010101010101
HALVES = 0x0000000100000001
WORDS_PER_ROW = 8
# Maximum bucket entries per task for a hash join (about 128 MB). Larger inputs use a sort-merge join, which can spill.
HASHED_ENTRIES = 2_000_000
# (inclusive min length, exclusive max length, n-gram size) for the longer line of a pair. Long lines share most short
# n-grams by chance. An edit changes the largest share of n-grams in the shortest lines, so those are hashed four times.
NGRAM_SIZES = [(0, 15, 2)] * 4 + [
    (15, 30, 3),
    (30, 60, 4),
    (60, 300, 5),
    (300, 4000, 6),
    (4000, 2**31, 8),
]
# Lines whose n-grams have Jaccard similarity j share a band with probability 1 - (1 - j ** 3) ** 32.
BANDS, BAND_HASHES = 32, 3
# N-grams of at least this size are hashed into bins that each yield an eighth of the MinHashes (Li et al., "One
# Permutation Hashing", 2012). Shorter lines have too few n-grams to fill the bins, so each one goes into every bin.
BINS, BINNED_GRAM = 8, 5
# Bands are searched in multiple passes, so only this many are shuffled to disk at a time.
BANDS_PER_PASS = 3
# A sketch holds two bits of each of the 96 MinHashes. Unrelated lines differ in about 72 of these positions, and lines
# with a Jaccard similarity of 0.5 in about 36.
SKETCH = ("sketch0", "sketch1", "sketch2")
SKETCH_DISTANCE = 52
# Across millions of lines, two bits give too many false positives, so four more confirm a sketch match. Lines that
# differ in more positions than this over all six bits can only have passed the two-bit check by chance.
FINE_SKETCH = tuple(f"sketch{i}" for i in range(9))
FINE_DISTANCE = 79
SKETCH_KEY = ["digest", "length", "scale"]
# Pairs are verified in passes. Each shuffles as many characters as the candidate lines total, but at least this many.
TURN_CHARS = 2**27
# Approximate number of probes per bucket in the first batch, and the growth factor for each later batch.
WAVE = 32
# A bucket is split into tiles of about this many probes by this many members, with no more tiles than tasks.
TILE_LINES = 32
# Sketch comparisons are cheap, so for those a bucket is only split into slices of about this many members.
SLICE_LINES = 1024
# Number of words to look ahead in one line for the next word of the other.
LOOK_AHEAD = 4
# Edit distance costs O(length * max distance), so long lines are first compared in chunks of this length.
CHUNK_CHARS = 1024
# Length of the chunk prefix that is looked up in the other line, so both lines are split at the same text.
ANCHOR_CHARS = 24
# A segment missing from the other line is rarely longer than this, so longer ones are not looked up.
SEGMENT_CHARS = 16


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for matching two normalised lines.

    ``percent`` is the minimum edit similarity, relative to the longer line. The other fields apply only to the SimHash
    search and do not restrict the n-gram search. SimHash candidates must agree in all but ``radius`` of the ``blocks``
    blocks, which is guaranteed within Hamming distance ``radius``, and differ in at most ``max_bits`` bits.
    The default join keys have 32 bits, which keeps random collisions rare up to about ten billion distinct lines.
    Beyond that, more blocks give longer keys with the same guarantee.
    """

    percent: int = 80
    radius: int = 3
    blocks: int = 6
    max_bits: int = 8

    @property
    def masks(self) -> list[int]:
        """The bit mask for each combination of blocks, as signed 64-bit integers."""
        block_sets = combinations(range(self.blocks), self.blocks - self.radius)
        unsigned = (
            sum(1 << bit for bit in range(64) if bit * self.blocks // 64 in block_set)
            for block_set in block_sets
        )
        return [mask - (mask >> 63 << 64) for mask in unsigned]

    def edits_allowed(self) -> Column:
        return F.expr(
            f"int(greatest(a.length, b.length) * {100 - self.percent}L div 100)"
        )

    def lengths_fit(self) -> Column:
        return F.expr("abs(a.length - b.length)") <= self.edits_allowed()

    def plausible(self) -> Column:
        """Check whether lines ``a`` and ``b`` have compatible lengths and similar SimHashes or sketches."""
        is_similar = F.expr("bit_count(a.simhash ^ b.simhash)") <= self.max_bits
        return (is_similar | _are_sketches_similar()) & self.lengths_fit()


def remove_repeated_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep only the first occurrence of each group of similar lines, ordered by ``doc_id`` and then by position.

    Lines are split on ``\\n``. Comparison ignores case, punctuation and spacing, and retained lines are unchanged.
    Adds or replaces ``removed_lines``, the zero-based indices of removed lines. Null texts and lines with no letters
    or digits are preserved. A duplicate row counts as a later occurrence, and rows with a null ``doc_id`` sort last.
    """
    return from_keyed_rows(
        _deduplicate_lines(docs, match),
        text=F.col("text"),
        removed_lines=F.coalesce("removed", F.array()),
    )


def drop_repeated_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines without adding columns. Recompute ``n_chars`` and drop documents that lost all their words."""
    remaining = _deduplicate_lines(docs, match).filter(
        F.col("removed").isNull() | F.col("text").rlike(WORD_PATTERN)
    )
    n_chars = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return from_keyed_rows(remaining, text=F.col("text"), **n_chars)


def _deduplicate_lines(docs: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return keyed rows with deduplicated ``text`` and the indices of the ``removed`` lines (null if none)."""
    rows = to_keyed_rows(docs)
    with workspace() as store:
        occurrences = store(_extract_line_occurrences(rows))
        line_aggs = F.min(F.struct("key", "number")).alias("node"), F.count("*").alias(
            "copies"
        )
        lines = store(
            occurrences.groupBy("digest", "simhash", "length").agg(*line_aggs)
        )
        simhash_candidates = lines.join(
            store(_find_simhash_buckets(lines, match, store)), "simhash"
        )
        with workspace() as temp_store:
            sketches = temp_store(
                _compute_sketches(_get_normalized_lines(lines, rows), match)
            )
            minhash_buckets = store(
                _deduplicate_buckets(
                    _find_minhash_buckets(sketches, match, temp_store), *SKETCH_KEY
                )
            )
            sketches = store(
                sketches.select(*SKETCH_KEY, *FINE_SKETCH).join(
                    minhash_buckets, SKETCH_KEY, "left_semi"
                )
            )
        candidates = simhash_candidates.unionByName(
            lines.join(minhash_buckets, ["digest", "length"]), allowMissingColumns=True
        )
        grouped = lines.join(
            _groups(candidates, sketches, rows, match, store), "node", "left"
        )
        repeated = occurrences.join(
            grouped.filter("copies > 1 OR root IS NOT NULL"), ["digest", "simhash"]
        )
        duplicates = repeated.filter("struct(key, number) <> coalesce(root, node)")
        removed = keep(
            duplicates.groupBy("key").agg(
                F.sort_array(F.collect_list("number")).alias("removed")
            )
        )

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed"
        )
        return F.concat_ws(
            "\n", F.transform(retained_indices, lambda index: all_lines[index])
        )

    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        evaluate_once(F.split("text", "\n"), rebuild_text)
    )
    return join_on_key(rows, removed, "left").withColumn("text", text)


def _tokenize_line(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(LINE_WORD_PATTERN), 0)


def _extract_line_occurrences(rows: DataFrame) -> DataFrame:
    """Return each line with words, by ``key`` and ``number``. ``digest`` plus ``simhash`` identify its normalised text."""
    lines = rows.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    tokenized = lines.select(
        "key", "number", _tokenize_line(F.col("line")).alias("words")
    )
    normalized = tokenized.withColumn("wording", F.concat_ws(" ", "words"))
    hashed = normalized.selectExpr(
        "*", "xxhash64(wording) AS digest", "length(wording) AS length"
    )
    features = hashed.withColumn("voters", F.array_distinct("words")).withColumn(
        "left", F.size("voters")
    )
    starts = f"explode(if(left > 0, sequence(0, left - 1, {WORDS_PER_ROW}), array())) AS start"
    offsets = range(WORDS_PER_ROW)
    weighted_hashes = features.selectExpr("*", starts).selectExpr(
        "*",
        *(f"xxhash64(get(voters, start + {i})) AS bits{i}" for i in offsets),
        *(
            f"least(ifnull(octet_length(get(voters, start + {i})), 0), {FULL_WEIGHT}L) AS weight{i}"
            for i in offsets
        ),
    )

    def sum_bit_weights(bit: int) -> Column:
        """Sum weights in packed counters: 8 one-byte counters within a row, and 2 four-byte counters across rows."""
        row_sum = " + ".join(
            f"(shiftright(bits{i}, {bit % 8}) & {BYTES}) * weight{i}" for i in offsets
        )
        return F.expr(
            f"sum(shiftright({row_sum}, {bit // 8 * 8}) & {255 * HALVES}) AS tally{bit}"
        )

    total_weight = F.expr(f"sum({' + '.join(f'weight{i}' for i in offsets)}) AS total")
    bit_weights = weighted_hashes.groupBy("key", "number", "digest", "length").agg(
        total_weight, *map(sum_bit_weights, range(32))
    )
    # Adding the bias carries into bit 30 of a counter if and only if that counter exceeds half the total weight.
    biased = bit_weights.withColumn(
        "bias", F.expr(f"({2**30 - 1} - shiftright(total, 1)) * {HALVES}")
    )
    majority_bits = (
        f"shiftleft(shiftright(tally{bit} + bias, 30) & {HALVES}, {bit})"
        for bit in range(32)
    )
    return biased.selectExpr(
        "key", "number", "digest", "length", f"{' | '.join(majority_bits)} AS simhash"
    )


def _find_simhash_buckets(
    lines: DataFrame, match: LineMatchConfig, store: Materializer
) -> DataFrame:
    """Return each ``simhash`` with every ``bucket`` it shares with a similar hash, and that bucket's ``mask``.

    Only hashes are shuffled, and the semi join stops at the first match in a bucket. Distinct lines with the same hash
    share all their buckets, so they only need the first one.
    """
    hashes = store(lines.groupBy("simhash").agg(F.count("*").alias("uses")))
    entries = hashes.select("simhash", F.explode(F.lit(match.masks)).alias("mask"))
    other_entries = _alias_for_self_join(entries, hashes.count() * len(match.masks))
    bucket, other_bucket = (
        F.expr(f"xxhash64({side}.mask, {side}.simhash & {side}.mask)") for side in "ab"
    )
    is_similar = F.expr(
        f"a.simhash <> b.simhash AND bit_count(a.simhash ^ b.simhash) <= {match.max_bits}"
    )
    matched = entries.alias("a").join(
        other_entries, (bucket == other_bucket) & is_similar, "left_semi"
    )
    collisions = (
        hashes.filter("uses > 1")
        .select("simhash", F.lit(match.masks[0]).alias("mask"))
        .alias("a")
    )
    near_matches = _deduplicate_buckets(
        store(matched.withColumn("bucket", bucket)), "simhash"
    )
    return near_matches.unionByName(collisions.withColumn("bucket", bucket))


def _deduplicate_buckets(entries: DataFrame, *member_cols: str) -> DataFrame:
    """Keep the ``entries`` of one ``bucket`` per distinct member set, identified by its size and two checksums.

    Similar lines share most of their buckets, and buckets with the same members yield the same pairs.
    """
    checksums = (
        F.count("*"),
        F.bit_xor(F.xxhash64(*member_cols)),
        F.sum(F.hash(*member_cols)),
    )
    fingerprints = entries.groupBy("bucket").agg(F.struct(*checksums).alias("members"))
    unique_buckets = fingerprints.groupBy("members").agg(
        F.min("bucket").alias("bucket")
    )
    return entries.join(unique_buckets.hint("shuffle_hash"), "bucket", "left_semi")


def _alias_for_self_join(entries: DataFrame, count: int) -> DataFrame:
    """Alias ``entries`` as side ``b`` of a self-join. No column is renamed, so both sides reuse one shuffle."""
    return entries.alias("b").hint(
        "merge"
        if count / _get_shuffle_partitions(entries) > HASHED_ENTRIES
        else "shuffle_hash"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_sketches(normalized_lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Compute each line's LSH bands and sketch, at its own n-gram ``scale`` and at those of possible longer matches."""
    scales = ", ".join(
        f"struct({scale} AS scale, {ngram_size} AS gram, {start}L AS shortest, {end}L AS too_long)"
        for scale, (start, end, ngram_size) in enumerate(NGRAM_SIZES)
    )
    hashed = normalized_lines.selectExpr(
        "key", "wording", "xxhash64(wording) AS digest", "length(wording) AS length"
    )
    length_filter = f"length < too_long AND length * 100L >= shortest * {match.percent}"
    with_scales = hashed.selectExpr("*", f"inline(array({scales}))").filter(
        length_filter
    )
    # With two bytes per character, an n-gram can be sliced out without scanning the line from the start.
    padded_expr = "encode(concat(space(gram - 1), wording, space(gram - 1)), 'UTF-16BE') AS padded"
    padded_lines = with_scales.selectExpr(
        "key", "digest", "length", "scale", "gram", padded_expr
    )
    # The lines are already partitioned by key, so including it in the grouping avoids a shuffle.
    group_cols = ["key", "digest", "length", "scale"]
    bands_per_bin = BANDS // BINS

    def build_band_expr(band: int) -> str:
        """Build a band's hash expression, which must distinguish unrelated lines even if all its bins are empty."""
        cases = (
            f"WHEN {_get_minhash_bin(n)} THEN hash(least{n // BINS})"
            for n in range(band, BANDS * BAND_HASHES, BANDS)
        )
        return f"ifnull(bit_xor(CASE bin {' '.join(cases)} END), hash(min(least0))) AS band{band}"

    def build_sketch_expr(index: int) -> str:
        plane, band_row = divmod(index, len(SKETCH))
        bit_pairs = (
            f"shiftright(least{band_row * bands_per_bin + i}, {8 + 2 * plane}) & 3"
            for i in range(bands_per_bin)
        )
        packed = " | ".join(
            f"shiftleft({pair}, {2 * i})" for i, pair in enumerate(bit_pairs)
        )
        return f"bit_or(shiftleft({packed}, {2 * bands_per_bin} * bin)) AS {FINE_SKETCH[index]}"

    # Codegen emits a small method per aggregate. One projection over all MinHashes would be too large to compile.
    agg_exprs = [
        *map(build_band_expr, range(BANDS)),
        *map(build_sketch_expr, range(len(FINE_SKETCH))),
    ]
    return (
        _compute_minhashes(padded_lines, group_cols)
        .groupBy(*group_cols)
        .agg(*map(F.expr, agg_exprs))
        .drop("key")
    )


def _compute_minhashes(padded_lines: DataFrame, line: list[str]) -> DataFrame:
    """Compute one row of MinHashes (``least0`` onwards) for each non-empty ``bin`` of a ``padded`` line's n-grams."""
    with_counts = padded_lines.selectExpr(
        "*",
        "int(length(padded) div 2) - gram + 1 AS grams",
        f"if(gram < {BINNED_GRAM}, {BINS}, 1) AS turns",
    )
    positions = with_counts.selectExpr("*", "explode(sequence(0, turns - 1)) AS turn")
    positions = positions.selectExpr("*", "explode(sequence(1, 2 * grams, 2)) AS start")
    ngrams = positions.selectExpr(
        "*", "xxhash64(scale, substring(padded, start, 2 * gram)) AS hash"
    ).selectExpr(
        "*",
        f"hash & {2**32 - 1} AS bits",
        f"int((shiftright(hash, 32) + turn) & {BINS - 1}) AS bin",
    )
    factors = Random(0).sample(range(2**30 + 1, 2**31, 2), BANDS * BAND_HASHES)
    batches = (
        sorted(batch, key=_get_minhash_bin)
        for batch in batched(range(len(factors)), BINS)
    )
    bin_factors = (
        F.lit([factors[i] for i in batch])[F.col("bin")] for batch in batches
    )
    minhashes = (
        F.min((F.col("bits") * factor).bitwiseAND(2**32 - 1)) for factor in bin_factors
    )
    return ngrams.groupBy(*line, "bin").agg(
        *(minhash.alias(f"least{n}") for n, minhash in enumerate(minhashes))
    )


def _get_minhash_bin(minhash: int) -> int:
    """Return a MinHash's bin. Each band uses three distinct bins, and each batch of eight MinHashes covers all bins."""
    band_row, band = divmod(minhash, BANDS)
    return (band + band_row * (band // BINS * 2 + 1)) % BINS


def _are_sketches_similar() -> Column:
    return (_count_minhash_mismatches(SKETCH) <= SKETCH_DISTANCE) & (
        _count_minhash_mismatches(FINE_SKETCH) <= FINE_DISTANCE
    )


def _count_minhash_mismatches(sketch_cols: tuple[str, ...]) -> Column:
    """Count the MinHashes of lines ``a`` and ``b`` that differ in any bit stored in ``sketch_cols``."""
    col_groups = (sketch_cols[offset :: len(SKETCH)] for offset in range(len(SKETCH)))
    diff_exprs = (
        " | ".join(f"(a.{column} ^ b.{column})" for column in group)
        for group in col_groups
    )
    return F.expr(
        " + ".join(
            f"bit_count(({bits} | shiftright({bits}, 1)) & {0x55 * BYTES})"
            for bits in diff_exprs
        )
    )


def _find_minhash_buckets(
    sketches: DataFrame, match: LineMatchConfig, store: Materializer
) -> DataFrame:
    """Return each line with every ``bucket`` it shares with a similar sketch. ``mask`` is 0 as SimHash is unused."""
    # Each entry is four times the size of one that holds only a SimHash.
    count = 4 * sketches.count() * BANDS_PER_PASS
    # The bucket implies the scale, but Spark would prune the unused column from side b and shuffle it separately.
    # Comparing by subtraction keeps scale out of the join key, which stays a single number.
    same_bucket = F.expr(
        "a.bucket = b.bucket AND a.scale - b.scale = 0 AND a.digest <> b.digest"
    )
    join_condition = same_bucket & match.lengths_fit() & _are_sketches_similar()
    # These columns are never null. Unless Spark knows that, it filters each side differently and shuffles both.
    non_null_cols = [
        f"ifnull({column}, 0) AS {column}" for column in (*SKETCH_KEY, *FINE_SKETCH)
    ]

    def search_bands(first_band: int) -> DataFrame:
        buckets = ", ".join(
            f"xxhash64({band}, scale, band{band})"
            for band in range(BANDS)[first_band:][:BANDS_PER_PASS]
        )
        entries = sketches.selectExpr(
            f"explode(array({buckets})) AS bucket", *non_null_cols
        )
        return store(
            entries.alias("a")
            .join(_alias_for_self_join(entries, count), join_condition, "left_semi")
            .drop(*FINE_SKETCH)
        )

    return reduce(
        DataFrame.union, map(search_bands, range(0, BANDS, BANDS_PER_PASS))
    ).withColumn("mask", F.lit(0))


def _groups(
    candidates: DataFrame,
    sketches: DataFrame,
    rows: DataFrame,
    match: LineMatchConfig,
    store: Materializer,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the earliest line in its connected component."""
    line = F.struct("copies", "node", "simhash", *SKETCH_KEY).alias("line")
    members = store(candidates.select("mask", "bucket", line))
    normalized_lines = store(
        _get_normalized_lines(members.select("line.node"), rows).drop("key")
    )
    leaders = aggregate_for_skew_join(
        members, ["mask", "bucket"], F.max("line").alias("b")
    )
    leader_pairs = store(
        members.withColumnRenamed("line", "a")
        .join(leaders, ["mask", "bucket"])
        .filter("a.node <> b.node")
    )
    candidate_pairs = _with_sketch(
        _with_sketch(leader_pairs, "a", sketches), "b", sketches
    ).filter(match.plausible())
    roots = find_connected_components(
        _verify_pairs(candidate_pairs, normalized_lines, match, store)
    )

    merge_candidates = store(
        _find_merge_candidates(
            leader_pairs.selectExpr("bucket", "a", "b.node AS leader"),
            roots,
            sketches,
            match,
            store,
        )
    )
    if merge_candidates.isEmpty():
        return roots
    line_buckets = merge_candidates.groupBy("a").agg(
        F.collect_set("bucket").alias("buckets")
    )
    candidate_texts = store(
        line_buckets.join(normalized_lines, F.col("a.node") == F.col("node")).drop(
            "node"
        )
    )
    num_probes = WAVE
    while not merge_candidates.isEmpty():
        batch = store(_sample_probes(merge_candidates, num_probes))
        edges = _find_edges_by_tile(batch, candidate_texts, match, store)
        if not edges.isEmpty():
            roots = store(update_components(roots, edges))
        pending = batch.filter("NOT seeks").withColumn(
            "a", F.col("a").dropFields(*FINE_SKETCH)
        )
        if pending.filter("NOT led").isEmpty():
            break
        merge_candidates = store(
            _find_merge_candidates(pending, roots, sketches, match, store)
        )
        num_probes = num_probes * WAVE
    return roots


def _find_merge_candidates(
    members: DataFrame,
    roots: DataFrame,
    sketches: DataFrame,
    match: LineMatchConfig,
    store: Materializer,
) -> DataFrame:
    """Find lines ``a`` that may match another component (``family``) in their ``bucket``. ``led`` flags the leader's."""
    for prefix, node_col in (("a", "a.node"), ("leader", "leader")):
        prefixed_roots = roots.toDF(f"{prefix}_node", f"{prefix}_root")
        members = members.join(
            prefixed_roots, F.col(node_col) == F.col(f"{prefix}_node"), "left"
        )
    with_components = members.withColumn("family", F.coalesce("a_root", "a.node"))
    flagged = with_components.selectExpr(
        "bucket",
        "a",
        "leader",
        "family",
        "family = coalesce(leader_root, leader) AS led",
    )
    unresolved = _with_bucket_sizes(store(flagged)).filter(
        "outsiders > 0 AND members > 1"
    )
    slices_expr = f"least(ceil(members / {SLICE_LINES}), {_get_shuffle_partitions(unresolved)}) AS slices"
    with_sketches = _with_sketch(
        store(unresolved.selectExpr(*flagged.columns, slices_expr)), "a", sketches
    )
    salted = with_sketches.selectExpr(
        *flagged.columns, "pmod(xxhash64(a.node), slices) AS slice"
    )
    outsiders = with_sketches.filter("NOT led").selectExpr(
        *flagged.columns, "explode(sequence(0, slices - 1)) AS slice"
    )

    def semi_join_candidates(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        renamed = right_df.selectExpr(
            "bucket AS other_bucket",
            "slice AS other_slice",
            "a AS b",
            "family AS other_family",
        )
        join_condition = F.expr(
            "bucket = other_bucket AND slice = other_slice AND family <> other_family"
        )
        return left_df.join(
            renamed, join_condition & match.plausible(), "left_semi"
        ).drop("slice")

    return (
        semi_join_candidates(outsiders, salted)
        .distinct()
        .union(semi_join_candidates(salted.filter("led"), outsiders))
    )


def _with_bucket_sizes(members: DataFrame) -> DataFrame:
    """Add the ``members`` and ``outsiders`` counts of each line's bucket."""
    counts = F.count("*").alias("members"), F.count_if(~F.col("led")).alias("outsiders")
    return members.join(aggregate_for_skew_join(members, ["bucket"], *counts), "bucket")


def _sample_probes(merge_candidates: DataFrame, num_probes: int) -> DataFrame:
    """Flag about ``num_probes`` outsiders per bucket as ``seeks``, and size its ``rows`` by ``columns`` tile grid."""
    num_partitions = _get_shuffle_partitions(merge_candidates)
    return _with_bucket_sizes(merge_candidates).selectExpr(
        *merge_candidates.columns,
        f"NOT led AND pmod(xxhash64(bucket, a.node), outsiders) < {num_probes} AS seeks",
        f"least(ceil(least(outsiders, {num_probes}) / {TILE_LINES}), {isqrt(num_partitions)}) AS rows",
        f"least(ceil(members / {TILE_LINES}), {num_partitions} div rows) AS columns",
    )


def _find_edges_by_tile(
    batch: DataFrame,
    candidate_texts: DataFrame,
    match: LineMatchConfig,
    store: Materializer,
) -> DataFrame:
    """Find components connected by a probe in its bucket, as edges from the later ``node`` to the earlier ``parent``.

    Probes are replicated across one row of tiles and members across one column, so each pair shares exactly one tile.
    """
    num_passes = _count_shuffle_passes(
        batch.selectExpr("a.length * (rows + if(seeks, columns, 0)) AS chars"),
        candidate_texts,
    )
    lines = batch.join(candidate_texts, "a")
    tile_keys = ["bucket", "row", "column"]
    payload_cols = "bucket", "a.*", "family", "seeks", "buckets", "wording"
    probe_tiles = (
        "pmod(xxhash64(a.node), rows) AS row",
        "explode(sequence(0, columns - 1)) AS column",
    )
    member_tiles = (
        "explode(sequence(0, rows - 1)) AS row",
        "pmod(xxhash64(a.node), columns) AS column",
    )
    sides = lines.filter("seeks").selectExpr(
        *payload_cols, *probe_tiles
    ), lines.selectExpr(*payload_cols, *member_tiles)
    same_tile = F.expr(" AND ".join(f"a.{key} = b.{key}" for key in tile_keys))
    is_candidate = (
        F.expr("a.family <> b.family AND (NOT b.seeks OR a.node < b.node)")
        & match.plausible()
    )
    # Two lines may share many buckets. Compare them only in the first one.
    should_compare = is_candidate & F.expr(
        "array_min(array_intersect(a.buckets, b.buckets)) = a.bucket"
    )
    distance_args = F.col("a.wording"), F.col("b.wording"), match.edits_allowed()
    # Few of these pairs match, so prune by the lower bound before searching for an alignment.
    is_match = (
        should_compare
        & ~_lower_bound_exceeds(*distance_args)
        & _is_within_edit_distance(*distance_args)
    )
    edge_cols = F.greatest("a.family", "b.family").alias("node"), F.least(
        "a.family", "b.family"
    ).alias("parent")
    # Tiles are small but CPU-intensive, so spread them over many partitions regardless of their size in bytes.
    num_partitions = _get_shuffle_partitions(batch)

    def compare_tiles(pass_index: int) -> DataFrame:
        in_pass = F.pmod(F.xxhash64(*tile_keys), F.lit(num_passes)) == pass_index
        probes, members = (
            side.filter(in_pass).repartition(num_partitions, *tile_keys)
            for side in sides
        )
        matched = probes.alias("a").join(
            members.alias("b").hint("merge"), same_tile & is_match
        )
        return store(matched.select(*edge_cols).distinct())

    return reduce(DataFrame.union, map(compare_tiles, range(num_passes)))


def _count_shuffle_passes(row_sizes: DataFrame, normalized_lines: DataFrame) -> int:
    """Return the number of passes needed to shuffle the total ``chars`` in ``row_sizes``."""
    chars_per_pass = F.greatest(
        normalized_lines.agg(F.sum(F.length("wording"))).scalar(), F.lit(TURN_CHARS)
    )
    return (
        row_sizes.agg(F.sum("chars").alias("chars"))
        .select(F.ceil(F.col("chars") / chars_per_pass))
        .first()[0]
        or 1
    )


def _with_sketch(rows: DataFrame, side: str, sketches: DataFrame) -> DataFrame:
    """Add the sketch to the ``side`` struct (nulls in SimHash buckets). Storing it per bucket would fill the disk."""
    joined = rows.join(
        sketches,
        [F.col(f"{side}.{column}") == F.col(column) for column in SKETCH_KEY],
        "left",
    )
    return joined.withColumn(side, F.struct(f"{side}.*", *FINE_SKETCH)).select(
        *rows.columns
    )


def _get_normalized_lines(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the normalised text (``wording``) of each ``node``, read from the document with its ``key``."""

    def extract_line(all_lines: Column, index: Column) -> Column:
        normalized_text = F.concat_ws(" ", _tokenize_line(all_lines[index]))
        return F.struct(
            F.struct("key", index.alias("number")).alias("node"),
            normalized_text.alias("wording"),
        )

    matched_docs = join_on_key(
        rows,
        nodes.groupBy("node.key").agg(F.collect_set("node.number").alias("numbers")),
    )
    extracted = evaluate_once(
        F.split("text", "\n"),
        lambda lines: F.transform("numbers", lambda index: extract_line(lines, index)),
    )
    return matched_docs.select("key", F.inline(extracted))


def _verify_pairs(
    pairs: DataFrame,
    normalized_lines: DataFrame,
    match: LineMatchConfig,
    store: Materializer,
) -> DataFrame:
    """Return the candidate pairs within the edit limit, as edges from the later ``node`` to the earlier ``parent``.

    A line is shuffled once per pair, possibly thousands of times, so text is joined to only some pairs in each pass.
    """
    edge_cols = F.greatest("a.node", "b.node").alias("node"), F.least(
        "a.node", "b.node"
    ).alias("parent")
    size_cols = match.edits_allowed().alias("allowed"), F.greatest(
        "a.length", "b.length"
    ).alias("chars")
    # Pairs are small but CPU-intensive, so spread them over many partitions regardless of their size in bytes.
    edges = store(
        pairs.select(*edge_cols, *size_cols)
        .repartition(_get_shuffle_partitions(pairs), "node", "parent")
        .distinct()
    )
    num_passes = _count_shuffle_passes(edges, normalized_lines)

    def verify_edges(pass_index: int) -> DataFrame:
        pass_edges = edges.filter(
            F.pmod(F.xxhash64("node", "parent"), F.lit(num_passes)) == pass_index
        )
        with_text = pass_edges.join(normalized_lines, "node").join(
            normalized_lines.toDF("parent", "other"), "parent"
        )
        return store(
            with_text.filter(
                _is_within_edit_distance(
                    F.col("wording"), F.col("other"), F.col("allowed")
                )
            ).select("node", "parent")
        )

    return reduce(DataFrame.union, map(verify_edges, range(num_passes)))


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two lines are within ``max_edits`` edits. Their lengths must differ by at most ``max_edits``.

    The common prefix and suffix need no edits, so only the text between them is compared.
    """
    remainders = evaluate_once(
        evaluate_once(F.array(left, right), _strip_prefix_and_reverse),
        _strip_prefix_and_reverse,
    )
    return evaluate_once(
        remainders,
        lambda pair: _is_remainder_within_distance(pair[0], pair[1], max_edits),
    )


def _is_remainder_within_distance(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Check whether two lines, stripped of their common prefix and suffix, are within ``max_edits`` edits.

    Five cheap upper bounds resolve most pairs: truncation, word substitution, word insertion and deletion, and
    chunk-wise edit distance with either anchored or evenly sized chunks. A lower bound rejects most non-matching
    pairs. The rest fall back to exact Levenshtein distance, regardless of length.
    """
    num_chunks = F.floor(F.length(left) / CHUNK_CHARS).cast("int")

    def substitution_cost(left_word: Column, right_word: Column) -> Column:
        return F.when(left_word == right_word, 0).otherwise(
            F.greatest(F.length(left_word), F.length(right_word)) + 1
        )

    def split_into_chunks(line: Column) -> Column:
        return F.regexp_extract_all(
            line, F.format_string(".{1,%d}", F.ceil(F.length(line) / num_chunks)), 0
        )

    def count_chunk_edits(left_chunk: Column, right_chunk: Column) -> Column:
        return F.levenshtein(
            F.coalesce(left_chunk, F.lit("")), F.coalesce(right_chunk, F.lit(""))
        )

    def is_within_limit(edits: Column) -> Column:
        return F.aggregate(edits, F.lit(0), lambda acc, x: acc + x) <= max_edits

    return (
        F.when(left.startswith(right) | right.startswith(left), True)
        .when(
            is_within_limit(
                F.zip_with(F.split(left, " "), F.split(right, " "), substitution_cost)
            ),
            True,
        )
        .when(
            (_word_edit_upper_bound(left, right) <= max_edits)
            | (_word_edit_upper_bound(right, left) <= max_edits),
            True,
        )
        .when(
            F.when(num_chunks > 3, is_within_limit(_count_anchored_edits(left, right))),
            True,
        )
        .when(
            F.when(
                num_chunks > 3,
                is_within_limit(
                    F.zip_with(
                        split_into_chunks(left),
                        split_into_chunks(right),
                        count_chunk_edits,
                    )
                ),
            ),
            True,
        )
        .when(_lower_bound_exceeds(left, right, max_edits), False)
        .otherwise(F.call_function("levenshtein", left, right, max_edits) >= 0)
    )


def _lower_bound_exceeds(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether a lower bound on the edit distance exceeds ``max_edits`` (based on Chang and Lawler, 1994).

    Scans the longer line and ends a segment whenever it is missing from the other line at every shift allowed by the
    edits counted so far. Each such segment requires one more edit, either within it or before it.
    """

    def to_single_bytes(line: Column) -> Column:
        """Keep the last byte of each character. Bytes are fast to slice, and collisions can only lower the distance."""
        byte_chars = F.decode(line.cast("binary"), "ISO-8859-1")
        return F.encode(
            F.regexp_replace(byte_chars, r"[\x80-\xFF](?=[\x80-\xBF])", ""),
            "ISO-8859-1",
        )

    def make_pair(longer: Column, shorter: Column) -> Column:
        length_diff = F.length(longer) - F.length(shorter)
        return F.struct(
            to_single_bytes(longer).alias("longer"),
            to_single_bytes(shorter).alias("shorter"),
            length_diff.alias("excess"),
        )

    def exceeds_budget(pair: Column) -> Column:
        def is_missing(start: Column, size: Column, budget: Column) -> Column:
            # A shift costs one edit per character, as does moving from it to the final shift at the end of the lines.
            back = F.least(max_edits - budget, budget + pair["excess"])
            ahead = F.least(max_edits - budget, budget - pair["excess"])
            window = pair["shorter"].substr(start - back, back + size + ahead)
            return ~window.cast("string").contains(
                pair["longer"].substr(start, size).cast("string")
            )

        def make_state(start: Column, budget: Column) -> Column:
            return F.struct(start.alias("start"), budget.alias("left"))

        def scan_char(state: Column, end: Column) -> Column:
            start = F.greatest(state["start"], end - SEGMENT_CHARS)
            budget = state["left"]
            return F.when(
                (budget >= 0) & is_missing(start, end - start, budget),
                make_state(end, budget - 1),
            ).otherwise(state)

        def scan_block(state: Column, start: Column) -> Column:
            """Skip a block found in both lines; otherwise scan it character by character."""
            has_mismatch = (state["left"] >= 0) & is_missing(
                start, F.lit(SEGMENT_CHARS), state["left"]
            )
            ends = F.sequence(start + 1, start + SEGMENT_CHARS)
            return F.when(has_mismatch, F.aggregate(ends, state, scan_char)).otherwise(
                state
            )

        starts = F.sequence(
            F.lit(1), F.length(pair["longer"]) + 1, F.lit(SEGMENT_CHARS)
        )
        return (
            F.aggregate(starts, make_state(F.lit(1), max_edits), scan_block)["left"] < 0
        )

    return evaluate_once(
        F.when(F.length(left) < F.length(right), make_pair(right, left)).otherwise(
            make_pair(left, right)
        ),
        exceeds_budget,
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from two lines and reverse them. Both operations preserve their edit distance."""

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        step = F.pow(F.lit(2), exponent).cast("int")
        is_equal = pair[0].substr(prefix_len + 1, step) == pair[1].substr(
            prefix_len + 1, step
        )
        return F.when(is_equal, prefix_len + step).otherwise(prefix_len)

    def reverse_remainders(prefix_len: Column) -> Column:
        return F.transform(pair, lambda line: F.reverse(F.substr(line, prefix_len + 1)))

    exponents = F.sequence(F.log2(F.length(pair[0]) + 1).cast("int"), F.lit(0))
    return F.aggregate(exponents, F.lit(0), extend_prefix, reverse_remainders)


def _count_anchored_edits(left: Column, right: Column) -> Column:
    """Count edits per chunk, splitting both lines at shared anchors. The sum is an upper bound on the edit distance."""

    def make_anchor(left_pos: Column, right_pos: Column) -> Column:
        return F.struct(left_pos.alias("here"), right_pos.alias("there"))

    def drop_crossing_anchors(anchors: Column) -> Column:
        """Keep an anchor only if it has fewer crossings than every anchor it crosses, dropping those in moved text."""

        def crosses(a: Column, b: Column) -> Column:
            return (a["here"] < b["here"]) != (a["there"] < b["there"])

        def should_keep(a: Column, all_anchors: Column) -> Column:
            return ~F.exists(
                all_anchors,
                lambda b: crosses(a, b) & (b["crossings"] <= a["crossings"]),
            )

        with_crossings = F.transform(
            anchors,
            lambda a: a.withField(
                "crossings", F.size(F.filter(anchors, partial(crosses, a)))
            ),
        )
        retained = evaluate_once(
            with_crossings,
            lambda all_anchors: F.filter(
                all_anchors, lambda a: should_keep(a, all_anchors)
            ),
        )
        return F.transform(retained, lambda a: make_anchor(a["here"], a["there"]))

    def count_chunk_edits(start: Column, end: Column) -> Column:
        left_len = end["here"] - start["here"]
        right_len = end["there"] - start["there"]
        distance = F.levenshtein(
            left.substr(start["here"], left_len),
            right.substr(start["there"], right_len),
        )
        # Treat a long span without anchors as fully replaced, which keeps the bound cheap to compute.
        return F.when(
            F.least(left_len, right_len) <= 8 * CHUNK_CHARS, distance
        ).otherwise(F.greatest(left_len, right_len))

    def count_edits_between(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 2, F.size(boundaries) - 1),
            lambda end, i: count_chunk_edits(boundaries[i], end),
        )

    starts = F.sequence(F.lit(1), F.length(left), F.lit(CHUNK_CHARS))
    candidate_anchors = F.transform(
        starts,
        lambda start: make_anchor(
            start, F.position(left.substr(start, F.lit(ANCHOR_CHARS)), right)
        ),
    )
    inner_anchors = evaluate_once(
        F.filter(candidate_anchors, lambda anchor: anchor["there"] > 0),
        drop_crossing_anchors,
    )
    first = make_anchor(F.lit(1), F.lit(1))
    last = make_anchor(F.length(left) + 1, F.length(right) + 1)
    return evaluate_once(
        F.concat(F.array(first), inner_anchors, F.array(last)), count_edits_between
    )


def _word_edit_upper_bound(left: Column, right: Column) -> Column:
    """Compute an upper bound on the edit distance in linear time.

    Greedily aligns the words of both lines. Unmatched words count as deletions or insertions.
    """

    def count_matched_chars(right_words: Column) -> Column:
        def align_word(state: Column, word: Column) -> Column:
            def match_at(offset: int) -> Column:
                next_index = state["passed"] + (offset + 1)
                matched_chars = state["kept"] + F.length(word) + 1
                is_match = F.get(right_words, state["passed"] + offset) == word
                return F.when(
                    is_match,
                    F.struct(next_index.alias("passed"), matched_chars.alias("kept")),
                )

            return F.coalesce(*map(match_at, range(LOOK_AHEAD)), state)

        return F.aggregate(
            F.split(left, " "), F.expr("struct(0 AS passed, 0 AS kept)"), align_word
        )["kept"]

    # Every word, including the last, is counted with a trailing space.
    return (
        F.length(left)
        + F.length(right)
        + 2
        - 2 * evaluate_once(F.split(right, " "), count_matched_chars)
    )
