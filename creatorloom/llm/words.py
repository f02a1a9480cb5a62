"""Vectorised word splitting that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creatorloom.llm.arrays import (
    binary_column,
    flat_bytes,
    lengths_to_offsets,
    segment_ids,
)

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEY_MASKS = (np.tri(17, 16, -1, np.uint8) * 0xFF).view("<u8")
_BYTES = [bytes([value]) for value in range(256)]

# Translation tables that map every delimiter byte to a space. Call ``lower()`` on a table to also
# map A-Z to a-z. Non-ASCII bytes are always treated as part of a word.
WHITESPACE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
ALPHANUMERIC_TABLE = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


class Words(NamedTuple):
    """The words of a batch of texts, flattened in order."""

    values: pa.Array
    per_text: np.ndarray
    byte_starts: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return segment_ids(self.per_text)


class Vocabulary(NamedTuple):
    """Exact-match word index that is built once and reused across batches.

    Short words are packed into two integers and stored in a chained hash table. Long words are
    looked up with Arrow.
    """

    chains: np.ndarray
    keys: np.ndarray
    short_places: np.ndarray
    long_words: pa.Array
    long_places: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Vocabulary":
        keys, is_long = _pack_prefix_keys(words)
        short_indices = np.flatnonzero(~is_long).astype(np.int32)
        num_slots = 2 << len(words).bit_length()
        slots = _hash_to_slots(keys[short_indices], num_slots)
        short_indices = short_indices[np.argsort(slots)]
        chain_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=num_slots)
        ).astype(np.int32)
        long_indices = np.append(np.flatnonzero(is_long), -1)
        return cls(
            chain_offsets,
            keys[short_indices],
            short_indices,
            words.filter(is_long),
            long_indices,
        )

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the vocabulary, or -1 if it is not found."""
        keys, is_long = _pack_prefix_keys(words)
        slots = _hash_to_slots(keys, len(self.chains) - 1)
        indices = np.full(len(words), -1, np.int32)
        pending = np.arange(len(words))
        cursor = self.chains[slots]
        end = self.chains[slots + 1]
        while len(active := np.flatnonzero(cursor < end)):
            pending = pending.take(active)
            cursor = cursor.take(active)
            end = end.take(active)
            differences = self.keys.take(cursor, axis=0) ^ keys.take(pending, axis=0)
            is_equal = (differences[:, 0] | differences[:, 1]) == 0
            indices[pending] = (self.short_places.take(cursor) + 1) * is_equal - 1
            cursor, end = cursor + 1, end * ~is_equal
        if is_long.any():
            matches = pc.index_in(words.filter(is_long), value_set=self.long_words)
            indices[is_long] = self.long_places[matches.fill_null(-1).to_numpy()]
        return indices


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Translate each text's bytes with ``table`` and split the result on spaces."""
    data, offsets = flat_bytes(texts)
    translated = data.tobytes().translate(table)
    in_word = np.frombuffer(b" " + translated + b" ", np.uint8) != _SPACE
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    word_bytes = np.frombuffer(translated.translate(None, b" "), np.uint8)
    values = binary_column(word_bytes, lengths_to_offsets(ends - starts))
    return Words(values, np.diff(np.searchsorted(starts, offsets)), starts)


def _pack_prefix_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's first 15 bytes and length into two uint64s, and flag longer words."""
    data, offsets = flat_bytes(words)
    padded = np.append(data, np.zeros(16, np.uint8))
    lengths = np.minimum(np.diff(offsets), 16)
    windows = np.ndarray((len(data) + 1,), "V16", padded, strides=(1,))
    keys = windows[offsets[:-1]].view("<u8").reshape(-1, 2) & _KEY_MASKS.take(
        lengths, axis=0
    )
    keys.view(np.uint8)[:, 15] = lengths
    return keys, lengths == 16


def _hash_to_slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    """Hash each key to a slot below ``num_slots``, which must be a power of two."""
    mixed = (keys[:, 0] ^ keys[:, 0] >> 29) * _HASH_MULTIPLIER + keys[:, 1]
    return (
        (mixed ^ mixed >> 32) * _HASH_MULTIPLIER >> (65 - num_slots.bit_length())
    ).view(np.int64)
