"""Document quality scoring with a factorisation machine (Rendle, 2010).

Features are hashed word counts, text statistics and metadata. Each feature has a linear weight and a short vector
of latent factors, and each pairwise interaction is the dot product of two such vectors. This lets the model learn,
for example, that symbols are normal in source code but not in prose. The interactions add up to
0.5 * (square of the sum - sum of the squares), so scoring is linear in the number of features.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.llm.training import (
    SampleLimits,
    SparseRows,
    sample_labelled_features,
    score_documents,
    sigmoid,
    slice_table,
)
from tallyhouse.llm.wordhash import Words, window_hashes

WORD_BITS = 17
METADATA_BITS = 10
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".?",
    ",;:",
    "!",
    "|",
    "#*$%&<>=_~",
    "()[]{}/\\@",
)
NUM_STATISTICS = len(CHARACTER_CLASSES) + 7
NUM_FEATURES = (1 << WORD_BITS) + (1 << METADATA_BITS) + NUM_STATISTICS

BATCH_ROWS = 32
# Small samples train for multiple epochs, until MIN_STEPS or MAX_EPOCHS is reached.
MIN_STEPS, MAX_EPOCHS = 800, 60
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class FactorisationMachine:
    """Binary classifier for document quality.

    ``parameters`` has one row per feature: the linear weight followed by the latent factors. ``metadata`` lists
    the metadata columns used as features.
    """

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        metadata_cols: Sequence[str] = (),
        rank: int = 8,
        limits: SampleLimits = SampleLimits(),
    ) -> FactorisationMachine:
        """Train on ``label_col`` of ``labels``, where 1 is good and 0 is bad. Other values are ignored.

        If there are no labels, the model scores every document 0.5.
        """
        valid_labels = labels.select(
            "doc_id", F.col(label_col).cast("int").alias("label")
        ).filter("label IN (0, 1)")
        sample = sample_labelled_features(
            _select_inputs(docs, metadata_cols), valid_labels, document_features, limits
        )
        return replace(
            fit_factorisation_machine(sample, rank), metadata=tuple(metadata_cols)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row.

        The score depends only on the full text and the metadata columns. Null text is treated as empty, and null
        metadata as a separate category. Duplicate rows and rows with a null ``doc_id`` are scored normally.
        """
        parameters = self.parameters

        def predict(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            return {"score": sigmoid(log_odds(parameters, document_features(batch))[0])}

        return score_documents(
            _select_inputs(docs, self.metadata), predict, "score double"
        )


def log_odds(
    parameters: np.ndarray, features: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-odds and value-weighted sum of factors. Every row must have at least one entry."""
    terms = parameters.take(features.columns, axis=0) * features.values[:, None]
    sums = np.add.reduceat(
        terms,
        np.searchsorted(features.rows, np.arange(features.height)),
        dtype=np.float64,
    )
    sum_of_squares = features.row_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:])
    )
    return (
        sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares),
        sums[:, 1:],
    )


def fit_factorisation_machine(sample: pa.Table, rank: int) -> FactorisationMachine:
    """Minimise logistic loss with AdaGrad, whose adaptive step sizes suit both rare words and dense statistics."""
    model = FactorisationMachine(np.zeros((NUM_FEATURES, 1 + rank), np.float32))
    rng = np.random.default_rng(0)
    batches = slice_table(sample, BATCH_ROWS)
    if not batches:
        return model
    model.parameters[:, 1:] = rng.normal(0, 0.01, (NUM_FEATURES, rank))
    squared_grad_sums = np.ones_like(model.parameters)
    for _ in range(min(math.ceil(MIN_STEPS / len(batches)), MAX_EPOCHS)):
        for batch_idx in rng.permutation(len(batches)):
            features = SparseRows.from_arrow(batches[batch_idx])
            logits, factor_sums = log_odds(model.parameters, features)
            errors = (sigmoid(logits) - batches[batch_idx]["label"].to_numpy())[
                features.rows
            ] * features.values
            active_cols, inverse = np.unique(features.columns, return_inverse=True)
            error_matrix = np.zeros((len(active_cols), features.height))
            np.add.at(error_matrix, (inverse, features.rows), errors)
            params = model.parameters[active_cols]
            factor_grad = (
                error_matrix @ factor_sums
                - np.bincount(inverse, errors * features.values)[:, None]
                * params[:, 1:]
            )
            gradient = (
                np.column_stack([error_matrix.sum(axis=1), factor_grad])
                + WEIGHT_DECAY * params
            )
            squared_grad_sums[active_cols] += gradient**2
            model.parameters[active_cols] = params - LEARNING_RATE * gradient / np.sqrt(
                squared_grad_sums[active_cols]
            )
    return model


def document_features(batch: pa.RecordBatch) -> SparseRows:
    """Build features from a unit-norm bag of words, one-hot hashed ``metadata`` values and text statistics."""
    words = Words.of(batch["text"])
    counts = SparseRows.word_counts(words, WORD_BITS)
    bag_of_words = replace(
        counts, values=np.sqrt(counts.values / words.counts[counts.rows])
    )
    buckets = batch["metadata"].flatten().to_numpy() % (1 << METADATA_BITS)
    doc_idx = np.arange(len(batch))
    metadata = SparseRows(
        len(batch),
        np.repeat(doc_idx, batch["metadata"].value_lengths()),
        buckets,
        np.ones(len(buckets)),
    )
    text_stats = SparseRows(
        len(batch),
        *np.divmod(np.arange(len(batch) * NUM_STATISTICS), NUM_STATISTICS),
        _compute_text_statistics(words, counts).ravel(),
    )
    features = bag_of_words.beside(
        metadata.beside(text_stats, 1 << METADATA_BITS), 1 << WORD_BITS
    )
    return replace(features, values=features.values.astype(np.float32))


def _compute_text_statistics(words: Words, counts: SparseRows) -> np.ndarray:
    """Return one row of statistics per document, with each column scaled to roughly [0, 3]."""
    n_docs = len(words.counts)
    doc_idx = words.owners
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.bincount(doc_idx, words.ends - words.starts, n_docs), 1)

    class_lookup = np.full(256, -1, np.int8)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        class_lookup[list(characters.encode())] = class_id
    class_ids = class_lookup[words.data]
    offsets = np.flatnonzero(class_ids >= 0)
    flat_idx = (
        doc_idx[np.searchsorted(words.ends, offsets, "right")] * len(CHARACTER_CLASSES)
        + class_ids[offsets]
    )
    characters = np.bincount(
        flat_idx, minlength=n_docs * len(CHARACTER_CLASSES)
    ).reshape(n_docs, -1)

    hashes = words.hashes()
    ngram_doc_idx, ngram_starts = words.windows(2)
    adjacent_repeats = np.bincount(
        ngram_doc_idx, hashes[ngram_starts] == hashes[ngram_starts + 1], n_docs
    )
    ngram_doc_idx, ngram_starts = words.windows(3)
    trigram_keys = np.sort(
        ngram_doc_idx << 40
        | (window_hashes(hashes, 3)[ngram_starts] >> 24).view(np.int64)
    )
    duplicate_trigrams = np.bincount(
        ngram_doc_idx[1:], trigram_keys[1:] == trigram_keys[:-1], n_docs
    )

    return np.column_stack(
        [
            np.ones(n_docs),
            np.log(n_words) / 5,
            3 * np.exp(-words.counts / 8),
            np.log(n_bytes / n_words).clip(max=3),
            3 * np.sqrt(counts.row_sums(counts.values.astype(float) ** 2)) / n_words,
            3 * adjacent_repeats / n_words,
            3 * duplicate_trigrams / n_words,
            3 * np.sqrt(characters / n_bytes[:, None]),
        ]
    )


def _select_inputs(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    def hash_column(name: str) -> Column:
        """Hash a column's name and value, bucketing numeric values by order of magnitude first."""
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return F.xxhash64(
            F.lit(name), F.round(F.asinh(name)) if is_numeric else F.col(name)
        )

    metadata_hashes = F.array(*map(hash_column, metadata_cols)).cast("array<long>")
    return docs.select(
        "doc_id", F.col("text").cast("string"), metadata_hashes.alias("metadata")
    )
