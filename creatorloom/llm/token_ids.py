"""Batch encoding of texts to token ids, with a cache so each distinct word is tokenized once."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from creatorloom.llm.arrays import (
    binary_column,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from creatorloom.llm.words import WHITESPACE_TABLE, Vocabulary, split_words

# Matches words made only of letters that remain letters under any normalisation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-Ωα-ωА-я]+$"
_TRAILING_PUNCTUATION = ".,;:!?"
_ID_LIST_TYPE = pa.list_(pa.uint32())
_MAX_CACHED_WORDS = 1_000_000
_WORD_BATCH_SIZE = 128


class Encoder:
    """Caching encoder that returns the same ids as the tokenizer, without special tokens.

    Ids are cached per word if a probe shows that the tokenizer encodes words and their trailing
    punctuation independently, regardless of whitespace. Otherwise, texts are tokenized whole.
    """

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = self._each(
            ["It's", "bé", _TRAILING_PUNCTUATION, "7", "c"]
        ).flatten()
        full_text_ids = self._each(
            [f" It's  bé{_TRAILING_PUNCTUATION}\r\n7\t\v\fc "]
        ).flatten()
        self._goes_by_words = per_word_ids == full_text_ids
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab().items()
            self._ends_word[
                [id_ for token, id_ in vocabulary if token.endswith(suffix)]
            ] = True
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._goes_by_words:
            id_lists = pa.concat_arrays(
                [self._each([text]) for text in texts.to_pylist()]
            )
            return (
                id_lists.flatten().to_numpy(),
                id_lists.value_lengths().to_numpy().astype(np.int64),
            )
        words = split_words(texts, WHITESPACE_TABLE)
        encoded = words.values.dictionary_encode()
        cached_ids = self._remembered(
            _split_trailing_punctuation(encoded.dictionary.cast(pa.string()))
        )
        offsets = cached_ids.offsets.to_numpy()[::2]
        indices = encoded.indices.to_numpy()
        lengths = np.diff(offsets).take(indices)
        ids = cached_ids.values.to_numpy().take(
            concat_ranges(offsets.take(indices), lengths)
        )
        return ids, np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(words.per_text)]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], _ID_LIST_TYPE)
        self._index, self._indexed = Vocabulary.of(self._words), 0

    def _remembered(self, words: pa.Array) -> pa.Array:
        """Return each word's ids, tokenizing only cache misses and reindexing periodically."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        if len(self._words) > 1.25 * self._indexed:
            self._index, self._indexed = Vocabulary.of(self._words), len(self._words)
        indices = self._index.places(words)
        unindexed = self._words[self._indexed :]
        merged = pa.concat_arrays(
            [unindexed, words.filter(indices < 0)]
        ).dictionary_encode()
        indices[indices < 0] = (
            self._indexed + merged.indices[len(unindexed) :].to_numpy()
        )
        new_words = merged.dictionary[len(unindexed) :]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenized(new_words)])
        return self._ids.take(indices)

    def _tokenized(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        others = words.filter(~is_plain).to_pylist()
        plain = words.filter(is_plain).to_pylist()
        grouped_ids = pa.concat_arrays([self._each(others), self._joined(plain)])
        return grouped_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _each(self, texts: list[str]) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [encode([t], add_special_tokens=False)[0].ids for t in texts], _ID_LIST_TYPE
        )

    def _joined(self, words: list[str]) -> pa.Array:
        """Tokenize plain words in space-joined batches, which is twice as fast.

        Falls back to one word at a time unless each word's last token has an end-of-word suffix.
        """
        starts = range(0, len(words), _WORD_BATCH_SIZE)
        ids = self._each(
            [" ".join(words[i : i + _WORD_BATCH_SIZE]) for i in starts]
        ).flatten()
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(ends) != len(words):
            return self._each(words)
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word in two: (plain word, trailing punctuation), or else (whole word, "")."""
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    prefixes = pc.if_else(
        pc.match_substring_regex(stripped, _PLAIN_WORD_PATTERN), stripped, words
    )
    data, offsets = flat_bytes(words)
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(prefixes).to_numpy()
    return binary_column(data, split_offsets).cast(pa.string())
