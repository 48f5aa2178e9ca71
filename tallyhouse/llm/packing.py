"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest piece that still fits. If space remains, its smallest piece is
replaced by the two unpacked pieces that best fill the resulting space, provided they leave less of it unused.

Documents are repartitioned evenly into pools on the order of ten thousand, regardless of ID, source or order. A
single task tokenizes and packs each pool, so token IDs are never shuffled. Each pool reflects the length
distribution of the whole corpus and wastes less than one sequence in several thousand.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.corpus import configure_session
from tallyhouse.llm.tokens import Encoder, load_encoder

PIECE_SCHEMA = "piece int, start long, length long, token_ids binary, sequence_id long, offset long"
SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    doc_id: object
    start: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 4096,
    pool_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and pack the results into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces and a remainder. Returns one row per
    piece: ``doc_id``, ``piece`` (0-based), ``start`` within the document, ``length``, ``token_ids`` as little-endian
    32-bit integers, ``sequence_id``, and ``offset`` within the sequence. Null text is treated as empty and yields
    only the EOS token. Every row is packed, including duplicates and rows with a null ``doc_id``. Other columns are
    ignored. Each pool holds about ``pool_bytes`` of text.
    """
    spark = configure_session(docs.sparkSession)
    texts = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(PIECE_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = _iter_piece_pools(
            batches, load_encoder(tokenizer_file), eos_id, capacity, max_ids=pool_bytes
        )
        sequences = (
            [pool[index] for index in indices]
            for pool in pools
            for indices in best_two_fit([len(piece.ids) for piece in pool], capacity)
        )
        for sequence_batch in batched(
            enumerate(sequences, TaskContext.get().partitionId() << 32),
            SEQUENCES_PER_BATCH,
        ):
            rows = (
                row
                for sequence_id, pieces in sequence_batch
                for row in _iter_piece_rows(sequence_id, pieces, capacity)
            )
            yield pa.record_batch([list(column) for column in zip(*rows)], arrow_schema)
        # The Python worker outlives this task, so release unused memory for later stages.
        pa.default_memory_pool().release_unused()

    # The memory overhead per piece is roughly that of the token IDs for 200 bytes of text.
    estimated_bytes = (
        texts.agg(F.sum(F.octet_length("text") + F.lit(200).cast("long"))).first()[0]
        or 1
    )
    # Sort within partitions so that packing is deterministic across task retries.
    partitioned_df = texts.repartition(
        math.ceil(estimated_bytes / pool_bytes)
    ).sortWithinPartitions("doc_id", "text")
    return partitioned_df.mapInArrow(pack_partition, schema)


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id`` and collect the ``offsets`` at which attention should reset."""
    return pieces.groupBy("sequence_id").agg(
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY `offset`)").alias(
            "token_ids"
        ),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins and yield each bin's item indices. All ``lengths`` must be between 1 and ``capacity``."""
    unpacked = _LengthIndex(lengths)
    while unpacked.lengths:
        items, free_space = [], capacity
        while length := unpacked.longest(free_space):
            items.append(unpacked.take(length))
            free_space -= length
        min_length = lengths[items[-1]]
        # Never swap out a bin's only item: it would be no easier to place later.
        if (
            free_space
            and len(items) > 1
            and (
                pair := unpacked.best_pair(
                    min_length + free_space, more_than=min_length
                )
            )
        ):
            unpacked.put(items.pop(), min_length)
            items.extend(unpacked.take(length) for length in pair)
        yield items


class _LengthIndex:
    """Unpacked items indexed by length. ``lengths`` holds the distinct available lengths in ascending order."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self.lengths: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self.put(item, lengths[item])

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def longest(self, free_space: int) -> int:
        """Return the largest available length that fits in ``free_space``, or 0 if none fits."""
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def best_pair(self, free_space: int, more_than: int) -> tuple[int, int] | None:
        """Return the two item lengths that best fill ``free_space`` with a sum above ``more_than``, or None."""
        best = None
        low = 0
        high = bisect_right(self.lengths, free_space) - 1
        while low <= high and more_than < free_space:
            shorter = self.lengths[low]
            longer = self.lengths[high]
            if shorter + longer > free_space:
                high -= 1
                continue
            if shorter + longer > more_than and (
                low < high or len(self._items[shorter]) > 1
            ):
                best = (longer, shorter)
                more_than = shorter + longer
            low += 1
        return best


def _iter_piece_pools(
    batches: Iterable[pa.RecordBatch],
    encode: Encoder,
    eos_id: int,
    capacity: int,
    max_ids: int,
) -> Iterator[list[Piece]]:
    """Tokenize a partition into pools of pieces. Yields one pool unless unusually long texts exceed ``max_ids``."""
    pool, pool_tokens = [], 0
    for batch in batches:
        if pool_tokens > max_ids:
            yield pool
            pool, pool_tokens = [], 0
        ids, token_counts = encode(batch["text"])
        tokenized_docs = np.split(
            np.insert(ids, np.cumsum(token_counts), eos_id), np.cumsum(token_counts + 1)
        )
        for doc_id, tokens in zip(batch["doc_id"].to_pylist(), tokenized_docs):
            starts = range(0, len(tokens), capacity)
            pool.extend(
                Piece(doc_id, start, tokens[start : start + capacity])
                for start in starts
            )
            pool_tokens += len(tokens)
    yield pool


def _iter_piece_rows(
    sequence_id: int, pieces: list[Piece], capacity: int
) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, ids in pieces:
        yield doc_id, start // capacity, start, len(
            ids
        ), ids.tobytes(), sequence_id, offset
        offset += len(ids)
