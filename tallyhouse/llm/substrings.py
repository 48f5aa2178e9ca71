"""Exact substring deduplication using a compacted de Bruijn graph of the corpus.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and each document is a walk through
the graph. A repeated passage is a path whose edges are traversed more than once. Joining each repeated edge to its
successor compacts non-branching chains of any length into single paths, and a second join finds all walks along
those paths. To guard against hash collisions, the words of every walk are compared with the first occurrence
(origin) of its path before anything is removed.

A prefilter keeps most windows out of the graph. Identical windows have the same minimiser (the minimum hash of
their shorter n-grams), and adjacent windows usually share one. Counting minimisers therefore filters out unique
text using about a seventh of the rows, with no false negatives. The remaining candidate segments are deduplicated
before the graph is built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    Materializer,
    join_on_key,
    keep,
    to_keyed_rows,
    evaluate_once,
    from_keyed_rows,
    workspace,
)
from tallyhouse.llm.wordhash import Words, window_hashes
from tallyhouse.operators.keys import aggregate_for_skew_join, union_all

HASH_SEEDS = (0, 1, 2)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, n_passes: int = 2
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Words are split on ASCII whitespace
    and matched exactly, always against the original input. Each word is removed with its trailing whitespace.
    Adds or replaces ``n_removed`` and ``removed_spans`` (zero-based word positions, ``end`` exclusive).

    Null texts and texts shorter than ``window`` are unchanged. Duplicate rows count as later occurrences, and rows
    with a null ``doc_id`` sort last. Minimisers and edges are shuffled in ``n_passes`` passes to cut peak disk usage.
    """
    if window < 2:
        raise ValueError("A window has at least two words.")
    rows = to_keyed_rows(docs)
    with workspace() as materialize:
        segments = _find_candidate_segments(rows, window, n_passes, materialize)
        duplicates = materialize(_find_duplicate_segments(segments))
        first_occurrences = segments.join(
            duplicates.hint("shuffle_hash"), ["key", "stretch"], "left_anti"
        )
        unique_segments = materialize(
            first_occurrences.select("key", "stretch", "text")
        )
        repeats = _find_verified_walks(
            unique_segments, window, n_passes, materialize
        ).filter("struct(key, start) <> origin")
        removals = keep(
            _merge_spans(repeats.select("key", "start", "end").union(duplicates))
        )
    spans = F.coalesce("spans", F.array())
    return from_keyed_rows(
        join_on_key(rows, removals, "left"),
        text=F.arrow_udf(_remove_spans, "string")("text", "spans"),
        n_removed=F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda total, span: total + span["end"] - span["start"],
        ),
        removed_spans=spans,
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse ASCII whitespace to single spaces. Null becomes an empty string."""

    def collapse_whitespace(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array([b" ".join(text.split()) for text in encoded], texts.type)

    return F.arrow_udf(collapse_whitespace, "string")(text)


def _find_candidate_segments(
    rows: DataFrame, window: int, n_passes: int, materialize: Materializer
) -> DataFrame:
    """Return segments with repeated minimisers: ``key``, ``stretch`` (start word), ``end``, ``text``, ``digest``."""
    with workspace() as materialize_runs:
        runs = materialize_runs(_compute_minimiser_runs(rows, window))
        partitions = (
            runs.filter(F.pmod("minimiser", F.lit(n_passes)) == part)
            for part in range(n_passes)
        )
        spans = materialize(
            _merge_spans(
                union_all(materialize_runs(_repeated_runs(part)) for part in partitions)
            )
        )
    # The materialized runs are freed from disk before the texts are shuffled.
    excerpts = join_on_key(rows, spans).select(
        "key", F.inline(_excerpts(normalize_whitespace("text"), F.col("spans")))
    )
    segments = excerpts.selectExpr("key", "span.start AS stretch", "span.end", "text")
    return materialize(segments.withColumn("digest", F.sha2("text", 256)))


def _repeated_runs(runs: DataFrame) -> DataFrame:
    repeated = aggregate_for_skew_join(
        runs, ["minimiser"], F.sum("places").alias("total")
    ).filter("total > 1")
    return runs.join(repeated.hint("shuffle_hash"), "minimiser").select(
        "key", "start", "end"
    )


def _find_duplicate_segments(stretches: DataFrame) -> DataFrame:
    first_occurrences = aggregate_for_skew_join(
        stretches, ["digest"], F.min(F.struct("key", "stretch")).alias("first")
    )
    return (
        stretches.join(first_occurrences, "digest")
        .filter("struct(key, stretch) <> first")
        .select("key", "stretch", "end")
    )


def _compute_minimiser_runs(rows: DataFrame, window: int) -> DataFrame:
    """Return the word span (``start``, ``end``) of each run of consecutive windows that share a ``minimiser``.

    ``places`` counts the distinct minimiser positions in the run. Two identical windows never share a position.
    """
    ngram_size = max(1, window * 2 // 5)

    def extract_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"])
            doc_idx, window_starts = words.windows(window)
            minimisers, positions = _sliding_minimum(
                window_hashes(words.hashes(), ngram_size), window - ngram_size + 1
            )
            minimisers = minimisers[window_starts]
            is_new_position = np.diff(positions[window_starts], prepend=-1) != 0
            run_starts = np.flatnonzero(
                (minimisers != np.roll(minimisers, 1))
                | (np.diff(doc_idx, prepend=-1) != 0)
            )
            start = window_starts[run_starts] - words.bounds[doc_idx[run_starts]]
            yield pa.record_batch(
                {
                    "minimiser": minimisers[run_starts].view(np.int64),
                    "places": np.add.reduceat(
                        is_new_position, run_starts, dtype=np.int32
                    ),
                    "key": batch["key"].take(doc_idx[run_starts]),
                    "start": start.astype(np.int32),
                    "end": (
                        start
                        + np.diff(run_starts, append=len(window_starts))
                        + window
                        - 1
                    ).astype(np.int32),
                }
            )

    return rows.select("key", "text").mapInArrow(
        extract_runs, "minimiser long, places int, key long, start int, end int"
    )


def _sliding_minimum(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each window of ``width`` values and its index in ``values``, leftmost on ties."""
    positions = np.arange(len(values), dtype=np.int32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        covered += step
    return values, positions


def _find_verified_walks(
    stretches: DataFrame, window: int, n_passes: int, materialize: Materializer
) -> DataFrame:
    """Return every walk along a repeated path, with its ``key``, ``start``, ``end`` and the path's ``origin``."""
    for seed in HASH_SEEDS:
        partitions = [
            _edges(stretches, window, seed, part, n_passes) for part in range(n_passes)
        ]
        with workspace() as materialize_edges:
            paths = materialize(
                _compact_paths(
                    union_all(
                        materialize_edges(_find_repeated_edges(part))
                        for part in partitions
                    ),
                    window,
                )
            )
        walks = union_all(materialize(_find_walks(part, paths)) for part in partitions)
        if _verify_walks(walks, stretches):
            return walks
    raise RuntimeError("Different passages had equal hashes under every seed.")


def _edges(
    stretches: DataFrame, window: int, seed: int, part: int, parts: int
) -> DataFrame:
    """Return the graph edges in hash partition ``part`` of ``parts``.

    Each edge has ``source`` and ``target`` nodes, its position, and the hash of the preceding word (``before``).
    """

    def extract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["text"])
            row_idx, window_starts = words.windows(window)
            hashes = words.hashes(seed)
            nodes = window_hashes(hashes, window - 1).view(np.int64)
            in_partition = nodes[window_starts] % parts == part
            row_idx = row_idx[in_partition]
            window_starts = window_starts[in_partition]
            segment_start = batch["stretch"].to_numpy()[row_idx]
            offset = window_starts - words.bounds[row_idx]
            yield pa.record_batch(
                {
                    "source": nodes[window_starts],
                    "target": nodes[window_starts + 1],
                    "before": np.where(
                        offset > 0, hashes[window_starts - 1].view(np.int64), 0
                    ),
                    "key": batch["key"].take(row_idx),
                    "stretch": segment_start,
                    "start": (segment_start + offset).astype(np.int32),
                }
            )

    return stretches.mapInArrow(
        extract_edges,
        "source long, target long, before long, key long, stretch int, start int",
    )


def _find_repeated_edges(edges: DataFrame) -> DataFrame:
    """Return the first occurrence of each repeated edge.

    ``walks`` is the occurrence count, and ``same_way`` is true if all occurrences have the same preceding word.
    """
    edge_counts = edges.groupBy("source", "target").agg(
        F.count("*").alias("walks"),
        F.min(F.struct("key", "start")).alias("origin"),
        (F.min("before") == F.max("before")).alias("same_way"),
    )
    return edge_counts.filter("walks > 1").select(
        "source", "target", "walks", "same_way", "origin.*"
    )


def _compact_paths(edges: DataFrame, window: int) -> DataFrame:
    """Return each maximal non-branching path as its first edge, ``origin`` and ``length`` in words.

    A node is non-branching if one incoming edge carries exactly the same walks as its outgoing edge. Any walk that
    enters such a path traverses all of it, so its edges are consecutive in the document where it first occurs.
    Path starts and ends therefore alternate within that document and can be paired without iteration.
    """
    incoming = edges.selectExpr(
        "target AS source", "key", "start + 1 AS start", "walks", "true AS same_way"
    )
    edge_pairs = edges.join(
        incoming.withColumn("arrives", F.lit(True)).hint("shuffle_hash"),
        incoming.columns,
        "full",
    )
    endpoints = edge_pairs.filter("arrives IS NULL OR target IS NULL")
    doc_window = Window.partitionBy("key").orderBy("start", F.col("arrives").isNull())
    length = F.lead("start").over(doc_window) - F.col("start") + window - 1
    paths = endpoints.withColumn("length", length).filter("arrives IS NULL")
    return paths.select(
        "source", "target", F.struct("key", "start").alias("origin"), "length"
    )


def _find_walks(edges: DataFrame, paths: DataFrame) -> DataFrame:
    first_edges = edges.join(paths.hint("shuffle_hash"), ["source", "target"])
    return first_edges.selectExpr(
        "key", "stretch", "start", "start + length AS end", "origin"
    )


def _verify_walks(walks: DataFrame, stretches: DataFrame) -> bool:
    """Return whether all walks along each path, including its origin, have identical text (no hash collisions)."""
    span = F.expr("struct(start - stretch AS start, end - stretch AS end, origin)")
    spans = walks.groupBy("key", "stretch").agg(F.collect_list(span).alias("spans"))
    with_spans = stretches.join(spans.hint("shuffle_hash"), ["key", "stretch"])
    excerpts = with_spans.select(
        F.inline(_excerpts(F.col("text"), F.col("spans")))
    ).select("span.origin", "text")
    return excerpts.distinct().groupBy("origin").count().filter("count > 1").isEmpty()


def _excerpts(text: Column, spans: Column) -> Column:
    """Return a (``span``, ``text``) struct for each word span. The input text must be single-spaced."""

    def extract_span(word_array: Column, span: Column) -> Column:
        span_words = F.slice(word_array, span["start"] + 1, span["end"] - span["start"])
        return F.struct(span.alias("span"), F.concat_ws(" ", span_words).alias("text"))

    return evaluate_once(
        F.split(text, " "),
        lambda word_array: F.transform(
            spans, lambda span: extract_span(word_array, span)
        ),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array for each ``key``."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = spans.select(
        "key", "start", "end", (F.col("start") > prev_max_end).alias("after_gap")
    )
    islands = with_gap_flag.withColumn(
        "island", F.count_if("after_gap").over(doc_window)
    )
    merged = islands.groupBy("key", "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(texts: pa.Array, removals: pa.Array) -> pa.Array:
    """Remove the given word spans from each text. Texts with null spans are passed through without parsing."""
    has_removals = removals.is_valid()
    affected_texts = texts.filter(has_removals)
    words = Words.of(affected_texts)
    cleaned_texts = []
    for row_idx, (text, spans) in enumerate(
        zip(
            affected_texts.cast(pa.large_binary()).to_pylist(),
            removals.drop_null().to_pylist(),
        )
    ):
        word_starts = np.append(words.starts_in(row_idx), len(text))
        boundaries = [
            0,
            *word_starts[[span[field] for span in spans for field in ("start", "end")]],
            len(text),
        ]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in batched(boundaries, 2))
        )
    return pc.replace_with_mask(
        texts, has_removals, pa.array(cleaned_texts, texts.type)
    )
