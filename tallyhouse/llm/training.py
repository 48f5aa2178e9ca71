"""Shared model utilities: sparse features, size-limited training samples, and batch inference on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import configure_session, workspace
from tallyhouse.llm.wordhash import Words


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``height`` rows in coordinate (COO) format. Entries are sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def word_counts(cls, words: Words, hash_bits: int) -> SparseRows:
        """Compute term frequencies per text, hashing the words into ``2 ** hash_bits`` columns."""
        columns = (words.hashes() >> 64 - hash_bits).view(np.int64)
        cells, counts = np.unique(
            words.owners << hash_bits | columns, return_counts=True
        )
        return cls(
            len(words.counts),
            cells >> hash_bits,
            cells & (1 << hash_bits) - 1,
            counts.astype(np.float32),
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> SparseRows:
        columns = table["columns"].combine_chunks()
        values = table["values"].combine_chunks()
        rows = np.repeat(np.arange(len(table)), columns.value_lengths().to_numpy())
        return cls(
            len(table), rows, columns.flatten().to_numpy(), values.flatten().to_numpy()
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        offsets = np.searchsorted(self.rows, np.arange(self.height + 1)).astype(
            np.int32
        )
        return {
            "columns": pa.ListArray.from_arrays(offsets, self.columns.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, self.values.astype(np.float32)),
        }

    def beside(self, other: SparseRows, column_offset: int) -> SparseRows:
        """Stack this matrix and ``other`` horizontally, with ``other`` starting at ``column_offset``."""
        rows = np.concatenate([self.rows, other.rows])
        order = np.argsort(rows, kind="stable")
        columns = np.concatenate([self.columns, other.columns + column_offset])
        return SparseRows(
            self.height,
            rows[order],
            columns[order],
            np.concatenate([self.values, other.values])[order],
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entry_values, self.height)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.row_sums(weights[self.columns] * self.values)


Featurizer = Callable[[pa.RecordBatch], SparseRows]


@dataclass(frozen=True)
class SampleLimits:
    """Caps a training sample at ``rows`` labelled documents and ``entries`` total feature entries (8 bytes each)."""

    rows: int = 30_000
    entries: int = 12_000_000


def sample_by_hash(df: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` of the ``row_count`` rows by hash. The prefilter keeps each task's output small."""
    sample_key = F.pmod(F.xxhash64(*df.columns), F.lit(2**52))
    return (
        df.filter(sample_key < 2**52 * (2 * limit + 100) / max(row_count, 1))
        .orderBy(sample_key)
        .limit(limit)
    )


def sample_labelled_features(
    docs: DataFrame, labels: DataFrame, featurize: Featurizer, limits: SampleLimits
) -> pa.Table:
    """Return ``label`` and sparse features (``columns``, ``values``) for a random sample of labelled documents.

    ``labels`` has ``doc_id`` and an integer ``label``. Null labels are ignored, and each document's highest is used.
    The sample is drawn from the labels, so it can be broadcast and no text is shuffled.
    """
    configure_session(docs.sparkSession)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "label": batch["label"],
                    **featurize(batch).to_arrow(),
                }
            )

    doc_labels = (
        labels.dropna().groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    )
    sampled_docs = docs.join(
        F.broadcast(sample_by_hash(doc_labels, doc_labels.count(), limits.rows)),
        "doc_id",
    )
    schema = "draw long, label int, columns array<int>, values array<float>"
    with workspace() as store:
        hashed_docs = sampled_docs.withColumn("draw", F.xxhash64(*docs.columns))
        features = store(hashed_docs.mapInArrow(extract_features, schema).distinct())
        sizes = (
            features.select("draw", F.size("columns").alias("size"))
            .orderBy("draw")
            .limit(limits.rows)
            .toArrow()
        )
        selected_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= limits.entries
        ]
        within_limit = (
            F.col("draw") <= int(selected_hashes[-1])
            if len(selected_hashes)
            else F.lit(False)
        )
        return features.filter(within_limit).orderBy("draw").drop("draw").toArrow()


def slice_table(table: pa.Table, batch_size: int) -> list[pa.Table]:
    return [
        table.slice(start, batch_size) for start in range(0, len(table), batch_size)
    ]


def score_documents(
    docs: DataFrame,
    predict: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    prediction_ddl: str,
) -> DataFrame:
    """Return ``doc_id`` and the ``prediction_ddl`` columns for every row. ``predict`` holds a fixed-size model."""
    configure_session(docs.sparkSession)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], **predict(batch)})

    return docs.mapInArrow(
        score_batches,
        StructType([docs.schema["doc_id"], *StructType.fromDDL(prediction_ddl)]),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
