import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import tokens
from tallyhouse.llm.jobs import tokenizer_file
from tallyhouse.llm.packing import (
    best_two_fit,
    pack_documents,
    build_training_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents,
    create_edge_case_documents,
    random_text,
)


def test_smallest_item_is_replaced_by_better_fitting_pair():
    lengths = [5, 4, 3, 3, 3, 2]
    assert [
        [lengths[item] for item in items] for items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 3, 3]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_every_item_is_in_one_bin_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(lengths, 20))
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in items) <= 20 for items in bins)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 300)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    encode = tokens.load_encoder(path)
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        *"   \n\t\x0b\x00\x1c\x85 ́ aeéÉßΣİ漢1,!.'",
        "'s",
        "Word",
        "\U0001f600",
        "<|endoftext|>",
    ]
    for num_texts in (1, 0, *[30] * 20):
        texts = [
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 30)))
                for _ in range(num_texts)
            ),
        ]
        ids, counts = encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def assert_round_trip(pieces_df, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text, *_ in rows
    ]
    piece_starts = [
        (doc_id, ids, start)
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]
    expected = [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids, start in piece_starts
    ]
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in build_training_sequences(pieces_df).collect()
    }
    actual = [
        (*row[:3], tuple(sequences[row.sequence_id][row.offset :][: row.length]))
        for row in pieces_df.collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert max(map(len, sequences.values())) <= capacity
    assert sum(map(len, sequences.values())) == sum(len(ids) for _, ids in encoded)
    return sequences


def test_documents_round_trip_through_densely_packed_sequences(spark):
    rng = random.Random(2)
    texts = [random_text(rng, int(rng.lognormvariate(3, 1))) for _ in range(1500)]
    pieces_df = pack_documents(
        create_documents(spark, texts),
        tokenizer_file(),
        1,
        capacity=256,
        pool_bytes=250_000,
    )
    sequences = assert_round_trip(pieces_df, enumerate(texts), 256)
    assert len(sequences) <= math.ceil(sum(map(len, sequences.values())) / 256) + 3


def test_edge_case_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    assert_round_trip(
        pack_documents(
            create_edge_case_documents(spark), tokenizer_file(), 1, pool_bytes=100_000
        ),
        EDGE_CASE_ROWS,
        4096,
    )


def test_empty_input(spark):
    assert (
        pack_documents(create_documents(spark, []), tokenizer_file(), 1).collect() == []
    )
