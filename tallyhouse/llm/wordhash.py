"""Vectorized tokenization and word and n-gram hashing for batches of text, without a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")
# Masks that select the low 0 to 8 bytes of a 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare enough to be hashed one at a time.
SHORT_WORD_BYTES = 32


def make_translation_table(separators: str, lower: bool) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and, if ``lower``, A-Z to a-z."""
    letters = string.ascii_lowercase if lower else string.ascii_uppercase
    return bytes.maketrans(
        (separators + string.ascii_uppercase).encode(),
        (" " * len(separators) + letters).encode(),
    )


PRESERVE_CASE = make_translation_table(string.whitespace, lower=False)
LOWER_CASE = make_translation_table(string.whitespace, lower=True)
WITHOUT_PUNCTUATION = make_translation_table(
    string.whitespace + string.punctuation, lower=True
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive ``hashes``. Each pass doubles the window, up to ``width``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = splitmix64(
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        )
        current_width += step
    return hashes


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is ``data[starts[i]:ends[i]]``, and text j spans words ``bounds[j]:bounds[j + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes = PRESERVE_CASE) -> Words:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Pad the buffer so that an 8-byte read from any offset in a word stays in bounds.
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation), np.uint8
        )
        is_word_byte = data != SPACE
        starts, ends = (
            (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def starts_in(self, text_index: int) -> np.ndarray:
        """Return the byte offsets of a text's words, relative to the start of that text."""
        return (
            self.starts[self.bounds[text_index] : self.bounds[text_index + 1]]
            - self.text_starts[text_index]
        )

    def beginnings(self, max_bytes: int) -> Words:
        """Return a copy with every word truncated to ``max_bytes`` bytes."""
        return replace(self, ends=np.minimum(self.ends, self.starts + max_bytes))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = splitmix64(lengths.astype(np.uint64) + np.uint64(seed << 32))
        pending = np.arange(len(lengths))
        for offset in range(0, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]], seed
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )
