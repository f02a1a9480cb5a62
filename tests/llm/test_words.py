"""Test tokenisation and vocabulary lookup against pure Python equivalents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from creatorloom.llm.words import WHITESPACE_TABLE, Vocabulary, split_words


def concatenated_bytes(*parts: bytes) -> st.SearchStrategy:
    return st.lists(st.sampled_from(parts), max_size=6).map(b"".join)


WORDS = concatenated_bytes(b"a", b"\0", b"\xff", b"sevenxx")


@settings(deadline=None, database=None)
@given(st.lists(concatenated_bytes(b"a", b"Z", b" ", b"\n", b"\0", "É".encode())))
def test_split_words_respects_text_boundaries(texts):
    words = split_words(pa.array([b"skipped", *texts])[1:], WHITESPACE_TABLE.lower())
    expected = [text.lower().split() for text in texts]
    assert words.per_text.tolist() == list(map(len, expected))
    assert words.values.to_pylist() == sum(expected, [])


@settings(deadline=None, database=None)
@given(st.lists(WORDS, unique=True), st.lists(WORDS))
def test_vocabulary_lookup_matches_only_known_words(terms, queries):
    vocabulary = Vocabulary.of(pa.array(terms, pa.binary()))
    indices = vocabulary.places(pa.array(queries + terms, pa.binary()))
    assert indices.tolist() == [
        terms.index(w) if w in terms else -1 for w in queries + terms
    ]
