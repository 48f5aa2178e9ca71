import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.wordhash import Words, window_hashes
from tests.llm.corpora import words

pieces = st.sampled_from(
    [" ", "\n", "\t\r", "\x00", "\x1f", " ", "a", "b", "é", "long" * 2, "long" * 9]
)
texts = st.lists(st.none() | st.lists(pieces, max_size=30).map("".join), max_size=5)


@settings(deadline=None, database=None)
@given(texts, st.integers(1, 6))
def test_window_hashes_are_equal_iff_words_are_equal(batch, window_size):
    tokenized = Words.of(pa.array(batch, pa.string()))
    doc_indices, window_starts = tokenized.windows(window_size)
    expected = [
        (doc_index, tuple(doc_words[start : start + window_size]))
        for doc_index, doc_words in enumerate(map(words, batch))
        for start in range(len(doc_words) - window_size + 1)
    ]
    assert tokenized.counts.tolist() == [len(words(text)) for text in batch]
    assert doc_indices.tolist() == [doc_index for doc_index, _ in expected]
    hashes = window_hashes(tokenized.hashes(), window_size)[window_starts].tolist()
    ngrams = [ngram for _, ngram in expected]
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))
