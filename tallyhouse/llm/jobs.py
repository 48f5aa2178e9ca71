"""Jobs that run each operator with its production settings over the full tables of a corpus directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``, as files or directories.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    fuzzy_lines,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    substrings,
)
from tallyhouse.llm.neighbours import HashIndex
from tallyhouse.llm.quality_classifier import FactorisationMachine
from tallyhouse.llm.toxicity import SeverityModel

SOURCE_MIX = mixing.Mix(mixing.cycled_weights((5, 2, 1)), volume=1.0, max_repeats=3)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path to the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every vector whose ID is divisible by 20."""
    vectors = read(spark, corpus_dir, "embeddings")
    return HashIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained representative."""
    return near_duplicates.near_duplicate_classes(read(spark, corpus_dir, "documents"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Plan how much of each document to sample for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return mixing.plan_mix(read(spark, corpus_dir, "documents"), SOURCE_MIX)


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 4096-token sequences, with a checksum of its token IDs."""
    chunks = packing.pack_documents(
        read(spark, corpus_dir, "documents"),
        tokenizer_file(tokenizer_dir),
        EOS_TOKEN_ID,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's expected toxicity severity with a model trained on the grades in ``labels.toxic``."""
    docs = read(spark, corpus_dir, "documents")
    return SeverityModel.fit(docs, read(spark, corpus_dir, "labels"), "toxic").score(
        docs
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the weakly supervised rules."""
    results = quality_rules.assess_quality(read(spark, corpus_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "probability", "rejected_by"
    )


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    cleaned = fuzzy_lines.remove_repeated_lines(read(spark, corpus_dir, "documents"))
    return cleaned.select("doc_id", F.size("removed_lines").alias("n_removed"), "text")


def deduplicated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words removed from each document by passage deduplication, and hash the remaining words."""
    cleaned = substrings.remove_repeated_passages(read(spark, corpus_dir, "documents"))
    n_retained_expr = (
        "octet_length(kept) - octet_length(replace(kept, ' ')) + int(kept <> '')"
    )
    return cleaned.withColumn(
        "kept", substrings.normalize_whitespace("text")
    ).selectExpr(
        "doc_id",
        f"{n_retained_expr} + n_removed AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a quality classifier and score every document. Labels for 20% of documents are held out for evaluation."""
    docs = read(spark, corpus_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = FactorisationMachine.fit(
        docs,
        read(spark, corpus_dir, "labels").filter(~held_out),
        "quality",
        ["n_chars"],
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
