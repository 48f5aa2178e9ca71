"""Batch encoding of texts to token ids. The tokenizer file must be readable from every executor.

A tokenizer that discards whitespace encodes each word independently, so its output can be cached per word. If it
is also case-insensitive and splits off punctuation, only about one word in fifteen is a cache miss.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.wordhash import concat_ranges

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 2_000_000
TEXTS_PER_CALL = 1024
# Lowercase Latin-1 letters, which normalization should leave unchanged, and common trailing punctuation.
LETTERS = string.ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PUNCTUATION = "!#$%&*,.:;?"
# Exercises every tokenizer behaviour that the cached fast path relies on.
PROBE_TEXT = (
    f" It's  One,\ttwo -\n\n3 4\r\n\x0b\x0c 's {LETTERS.upper()}{PUNCTUATION} "
    + f" {LETTERS}".join(PUNCTUATION)
)

# Maps a batch of texts to their concatenated token ids and the token count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def load_encoder(tokenizer_file: str) -> Encoder:
    """Load an encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    pre_tokenizer = tokenizer.pre_tokenizer

    def encode_uncached(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = batched(texts.to_pylist(), TEXTS_PER_CALL)
        encodings = chain.from_iterable(
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return _flatten_token_ids(encoding.ids for encoding in encodings)

    if pre_tokenizer is None:
        return encode_uncached
    char_map = {
        ord(letter): "".join(
            piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
        )
        for letter in LETTERS
    }

    def encode_piece(piece: str) -> list[int]:
        if piece.strip(LETTERS):
            return tokenizer.encode(piece, add_special_tokens=False).ids
        return [
            token.id
            for token in tokenize(
                piece if piece.isascii() else piece.translate(char_map)
            )
        ]

    piece_encoder = _CachingWordEncoder(
        lambda pieces: _flatten_token_ids(map(encode_piece, pieces.to_pylist()))
    )
    word_encoder = _CachingWordEncoder(
        lambda words: piece_encoder(_normalize_words(words))
    )
    probe = pa.array([PROBE_TEXT])
    return (
        word_encoder
        if np.array_equal(word_encoder(probe)[0], encode_uncached(probe)[0])
        else encode_uncached
    )


class _CachingWordEncoder:
    """An encoder that splits texts on ASCII whitespace and caches the result of ``encode`` for each distinct word."""

    def __init__(self, encode: Encoder) -> None:
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        cache_idx = self._look_up(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        counts = self._counts[cache_idx]
        ids = self._ids[
            concat_ranges((np.cumsum(self._counts) - self._counts)[cache_idx], counts)
        ]
        return ids, np.diff(
            np.concatenate([[0], np.cumsum(counts)])[word_lists.offsets.to_numpy()]
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        cache_idx = pc.index_in(words, self._known).fill_null(-1).to_numpy().copy()
        if len(misses := words.filter(cache_idx < 0).cast(self._known.type)):
            cache_idx[cache_idx < 0] = np.arange(len(misses)) + len(self._known)
            ids, counts = self._encode(misses)
            self._known = pa.concat_arrays([self._known, misses])
            self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate(
                [self._counts, counts]
            )
        return cache_idx

    def _forget(self) -> None:
        self._known, self._ids, self._counts = (
            pa.array([], pa.string()),
            np.empty(0, TOKEN_ID_DTYPE),
            np.empty(0, np.int64),
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word's ASCII letters and insert a space before its trailing punctuation.

    Only words made of letters and optional trailing punctuation are changed.
    """
    stems = pc.ascii_rtrim(pc.ascii_lower(words), PUNCTUATION)
    suffixes = pc.utf8_ltrim(pc.ascii_lower(words), LETTERS)
    return pc.if_else(
        pc.equal(pc.utf8_trim(stems, LETTERS), ""),
        pc.binary_join_element_wise(stems, suffixes, " "),
        words,
    )


def _flatten_token_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = [np.empty(0, TOKEN_ID_DTYPE)], []
    for batch in batched(id_lists, TEXTS_PER_CALL):
        ids.append(np.fromiter(chain.from_iterable(batch), TOKEN_ID_DTYPE))
        counts.extend(map(len, batch))
    return np.concatenate(ids), np.array(counts, np.int64)
