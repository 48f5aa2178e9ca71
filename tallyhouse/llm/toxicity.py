"""Toxicity scoring with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector maps hashed word features to a score, and ordered thresholds divide the score into grades:
P(grade > j) is ``sigmoid(score - thresholds[j])``. Weights are shared across grades, so a word seen in mildly toxic
texts is also evidence of severe toxicity. The expected severity is the sum of these probabilities. Weights are
sparse and non-negative, so surrounding toxic content with harmless text cannot lower its score.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.training import (
    SampleLimits,
    SparseRows,
    sample_labelled_features,
    score_documents,
    sigmoid,
    slice_table,
)
from tallyhouse.llm.wordhash import WITHOUT_PUNCTUATION, Words, distinct

# A large hash space makes collisions between harmless and toxic words very rare. Only active columns are stored.
HASH_BITS = 30
STEM_BYTES = 6
NUM_SWEEPS = 6
NEW_COLUMNS_PER_SWEEP = 1000
STEPS_PER_SWEEP = 250


@dataclass(frozen=True)
class SeverityModel:
    """Sparse ordinal model: sorted feature ``columns``, their ``weights``, and a lower threshold per grade above 0."""

    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade_col: str,
        l1_penalty: float = 0.5,
        limits: SampleLimits = SampleLimits(),
    ) -> SeverityModel:
        """Train on ``grade_col`` of ``labels``, where 0 is non-toxic and 1, 2, ... are increasingly severe.

        ``l1_penalty`` is the log-likelihood penalty per unit of weight. Negative and null grades are ignored. If
        no grade is above 0, the model classifies every document as non-toxic.
        """
        valid_labels = labels.select(
            "doc_id", F.col(grade_col).cast("int").alias("label")
        ).filter("label >= 0")
        return fit_ordinal(
            sample_labelled_features(
                _select_texts(docs), valid_labels, text_features, limits
            ),
            l1_penalty,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``expected_severity``, the median ``grade`` and ``toxic`` (grade > 0) for each row.

        Texts are not truncated. Null text is treated as empty and gets the minimum score. Duplicate rows and
        rows with a null ``doc_id`` are scored normally, and other columns are ignored.
        """
        parameters = astuple(self)

        def predict(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
            exceedance_probs = _exceedance_probabilities(
                text_features(batch), *parameters
            )
            grade = (exceedance_probs >= 0.5).sum(axis=1, dtype=np.int32)
            return {
                "expected_severity": exceedance_probs.sum(axis=1),
                "grade": grade,
                "toxic": grade > 0,
            }

        return score_documents(
            _select_texts(docs),
            predict,
            "expected_severity double, grade int, toxic boolean",
        )


def text_features(batch: pa.RecordBatch) -> SparseRows:
    """Build hashed word and stem features whose term frequency saturates at 2. Stems let inflections share a weight."""
    words = Words.of(batch["text"], WITHOUT_PUNCTUATION)
    stem_counts = SparseRows.word_counts(words.beginnings(STEM_BYTES), HASH_BITS)
    counts = SparseRows.word_counts(words, HASH_BITS).beside(
        stem_counts, 1 << HASH_BITS
    )
    return replace(counts, values=2 - 1 / counts.values)


def fit_ordinal(sample: pa.Table, l1_penalty: float) -> SeverityModel:
    """Maximise the L1-penalised likelihood. Each sweep adds the highest-gain features to the active set."""
    grades = sample["label"].to_numpy()
    max_grade = grades.max(initial=0)
    cum_counts = np.cumsum(np.bincount(grades, minlength=max_grade + 1) + 0.5)
    model = SeverityModel(
        np.empty(0, np.int32),
        np.empty(0),
        np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1])),
    )
    if max_grade == 0:
        return model
    # Only features that occur in a toxic document can get a positive weight.
    candidates = distinct(SparseRows.from_arrow(sample.filter(grades > 0)).columns)
    for _ in range(NUM_SWEEPS):
        gain = np.full(len(candidates), -l1_penalty)
        sum_of_squares = np.zeros(len(candidates))
        for batch in slice_table(sample, 1024):
            features = SparseRows.from_arrow(batch)
            exceedance_probs = _exceedance_probabilities(features, *astuple(model))
            residuals = -_loss_gradients(
                exceedance_probs, batch["label"].to_numpy()
            ).sum(axis=0)
            selected = _select_features(features, candidates)
            gain += np.bincount(
                selected.columns, selected.values * residuals[selected.rows], len(gain)
            )
            sum_of_squares += np.bincount(
                selected.columns, selected.values**2, len(gain)
            )
        top_idx = np.argsort(-gain / np.sqrt(sum_of_squares))[:NEW_COLUMNS_PER_SWEEP]
        active_cols = np.union1d(model.columns, candidates[top_idx[gain[top_idx] > 0]])
        model = _run_projected_adam(model, active_cols, sample, l1_penalty)
    return model


def _run_projected_adam(
    model: SeverityModel, columns: np.ndarray, sample: pa.Table, l1_penalty: float
) -> SeverityModel:
    """Optimise the weights, the first threshold and the gaps between thresholds with projected Adam."""
    batches = [
        _select_features(SparseRows.from_arrow(batch), columns).to_arrow()
        for batch in slice_table(sample, 1024)
    ]
    features = SparseRows.from_arrow(pa.concat_tables(map(pa.table, batches)))
    grades = sample["label"].to_numpy()
    params = np.concatenate(
        [np.zeros(len(columns)), np.diff(model.thresholds, prepend=0)]
    )
    weights = params[: len(columns)]
    gaps = params[len(columns) :]
    weights[np.searchsorted(columns, model.columns)] = model.weights
    lower_bounds = np.concatenate(
        [np.zeros(len(columns)), [-np.inf], np.full(len(gaps) - 1, 1e-3)]
    )
    inner_grade_counts = np.bincount(grades)[1:-1]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, STEPS_PER_SWEEP + 1):
        lower_grad, upper_grad = _loss_gradients(
            sigmoid(features.dot(weights)[:, None] - np.cumsum(gaps)), grades
        )
        weight_grad = np.bincount(
            features.columns,
            features.values * (lower_grad + upper_grad)[features.rows],
            len(columns),
        )
        threshold_grad = (
            -np.bincount(grades, lower_grad)[1:] - np.bincount(grades, upper_grad)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] - np.concatenate(
            [[0], inner_grade_counts / np.expm1(gaps[1:])]
        )
        gradient = np.concatenate([weight_grad + l1_penalty, gap_grad])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        np.maximum(
            params - 0.3 * (1 - step / STEPS_PER_SWEEP) * direction,
            lower_bounds,
            out=params,
        )
    return SeverityModel(columns[weights > 0], weights[weights > 0], np.cumsum(gaps))


def _exceedance_probabilities(
    features: SparseRows,
    columns: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return P(grade > 0), P(grade > 1), ... for each document."""
    return sigmoid(
        _select_features(features, columns).dot(weights)[:, None] - thresholds
    )


def _loss_gradients(exceedance_probs: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Return each document's loss gradient with respect to its score, split into lower and upper threshold terms."""
    padded = np.pad(exceedance_probs, ((0, 0), (1, 1)), constant_values=(1, 0))
    doc_idx = np.arange(len(grades))
    return np.stack([padded[doc_idx, grades] - 1, padded[doc_idx, grades + 1]])


def _select_features(features: SparseRows, columns: np.ndarray) -> SparseRows:
    """Select the features in ``columns`` and reindex them by their position in that array."""
    col_idx = (
        pc.index_in(features.columns.astype(np.int32), pa.array(columns, pa.int32()))
        .fill_null(-1)
        .to_numpy()
    )
    return SparseRows(
        features.height,
        features.rows[col_idx >= 0],
        col_idx[col_idx >= 0],
        features.values[col_idx >= 0],
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("string"))
