"""Variable-length word encoding and the hashed contexts used to predict each encoded byte.

A word seen at least twice in training is encoded as its vocabulary ID, a varint with seven bits per
byte. Frequent words have small IDs. An out-of-vocabulary word is encoded as ID 0 followed by its
literal bytes and a space, so any text can be encoded. The empty word marks the end of a text.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from creatorloom.llm.arrays import (
    distinct,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)

MIN_VOCAB_COUNT = 2
# Byte kinds: the first byte of a word, the remaining bytes of its ID, and literal bytes.
FIRST, LATER, SPELLED = range(3)
# Number of preceding bytes from the same word in each context of a literal byte.
CHAR_CONTEXT_ORDERS = (1, 3, 5)
# Multiplicative hashing: multiply the context by this constant and take the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CONTINUATION_BIT = 0x80
_BYTE_MASKS = np.uint64(256 ** np.arange(8) - 1)


class Strings(NamedTuple):
    """Variable-length byte strings stored in one contiguous buffer."""

    data: np.ndarray
    lengths: np.ndarray

    def places(self) -> np.ndarray:
        """Return the position of each byte within its string."""
        return concat_ranges(np.zeros(len(self.lengths), np.int64), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit tabulation hash of each string, independent of the other strings."""
        byte_hashes = mix64((self.places() + 1) << 8 | self.data)
        prefix_sums = np.append(np.uint64(0), np.cumsum(byte_hashes))
        return mix64(
            np.diff(prefix_sums[lengths_to_offsets(self.lengths)]) + np.uint64(1)
        )

    def take(self, indices: np.ndarray) -> "Strings":
        lengths = self.lengths[indices]
        return Strings(
            self.data[
                concat_ranges(lengths_to_offsets(self.lengths)[indices], lengths)
            ],
            lengths,
        )


def encode_words(words: Strings, word_ids: np.ndarray) -> Strings:
    """Encode each word from its vocabulary ID, where 0 means out of vocabulary."""
    id_lengths = np.searchsorted(128 ** np.arange(1, 9), word_ids, "right") + 1
    lengths = id_lengths + (words.lengths + 1) * (word_ids == 0)
    starts = lengths_to_offsets(lengths)[:-1]
    data = np.full(lengths.sum(), ord(" "), np.uint8)
    for from_end in range(id_lengths.max(initial=0)):
        active = np.flatnonzero(id_lengths > from_end)
        digit = word_ids[active] >> 7 * from_end & 127
        data[(starts + id_lengths)[active] - 1 - from_end] = (
            digit | _CONTINUATION_BIT * (from_end > 0)
        )
    oov_indices = np.flatnonzero(word_ids == 0)
    data[concat_ranges(starts[oov_indices] + 1, words.lengths[oov_indices])] = (
        words.take(oov_indices).data
    )
    return Strings(data, lengths)


class SymbolContexts(NamedTuple):
    """The concatenated encoded bytes of each distinct (context word, word) pair.

    Each byte has a 64-bit context hash and an occurrence count (``uses``). ``firsts`` maps each
    token to the start offset of its pair, or is None if the layout matches the word codes.
    """

    contexts: np.ndarray
    symbols: np.ndarray
    uses: np.ndarray
    firsts: np.ndarray | None


class SymbolStream:
    """A batch of encoded texts. ``tokens`` indexes ``codes``, which lists frequent words first."""

    def __init__(self, codes: Strings, tokens: np.ndarray, tokens_per_text: np.ndarray):
        self._codes = codes
        self._tokens = tokens
        self._tokens_per_text = tokens_per_text
        self._starts = lengths_to_offsets(codes.lengths)
        self._hashes = np.insert(codes.hashes(), 0, 0)
        positions = codes.places()
        is_literal = np.repeat(codes.data[positions == 0] == 0, codes.lengths)
        self._kinds = np.where(positions == 0, FIRST, LATER + is_literal).astype(
            np.uint8
        )
        # Pack the preceding bytes of the same code into an integer, most recent in the low byte.
        padded = np.append(np.zeros(8, np.uint8), codes.data)
        windows = np.ndarray(len(positions), ">u8", padded, strides=(1,))
        self._history = windows & _BYTE_MASKS.take(
            np.minimum(positions, len(_BYTE_MASKS) - 1)
        )

    def situations(self, level: int) -> SymbolContexts:
        """Return the symbols and their contexts at ``level``, from 0 (general) to 2 (specific).

        For a byte of a word ID, level 0 uses only the preceding bytes of that ID. Level 1 combines
        them with the most frequent word seen so far in the text, a proxy for its language. Level 2
        combines them with the previous word.
        """
        is_id_byte = self._kinds != SPELLED
        byte_contexts = self._history & _BYTE_MASKS[
            [-1, -1, CHAR_CONTEXT_ORDERS[level]]
        ].take(self._kinds)
        byte_contexts.view(np.uint8)[7::8] = self._kinds + 4 * level
        if level == 0:
            counts = np.repeat(
                np.bincount(self._tokens).astype(np.int32), self._codes.lengths
            )
            return SymbolContexts(
                byte_contexts * HASH_MULTIPLIER, self._codes.data, counts, None
            )

        context_words = (
            np.roll(self._most_frequent_so_far() if level == 1 else self._tokens, 1) + 1
        )
        context_words[lengths_to_offsets(self._tokens_per_text)[:-1]] = 0
        word_bits = len(self._hashes).bit_length()
        pairs, token_to_pair = distinct(context_words << word_bits | self._tokens)
        words = pairs & 2**word_bits - 1
        lengths = self._codes.lengths.take(words)
        byte_to_pair = segment_ids(lengths)
        offsets = lengths_to_offsets(lengths)
        byte_indices = (self._starts.take(words) - offsets[:-1]).take(byte_to_pair)
        byte_indices += np.arange(len(byte_to_pair), dtype=np.int32)
        contexts = self._hashes.take(pairs >> word_bits).take(byte_to_pair)
        contexts *= is_id_byte.take(byte_indices)
        contexts += byte_contexts.take(byte_indices)
        contexts *= HASH_MULTIPLIER
        counts = np.bincount(token_to_pair).astype(np.int32).take(byte_to_pair)
        return SymbolContexts(
            contexts,
            self._codes.data.take(byte_indices),
            counts,
            offsets.take(token_to_pair),
        )

    def in_text_order(
        self, values: np.ndarray, pair_offsets: np.ndarray | None = None
    ) -> np.ndarray:
        """Gather one value per symbol, in text order.

        ``values`` is aligned with a ``SymbolContexts`` if its ``firsts`` is passed as
        ``pair_offsets``, and with the word codes otherwise.
        """
        if pair_offsets is None:
            return values.take(self._layout[1])
        indices = (pair_offsets - self._starts.take(self._tokens)).take(self._layout[0])
        return values.take(np.add(indices, self._layout[1], out=indices))

    def symbols(self) -> np.ndarray:
        return self.in_text_order(self._codes.data)

    def kinds(self) -> np.ndarray:
        return self.in_text_order(self._kinds)

    def symbols_per_text(self) -> np.ndarray:
        return np.diff(
            np.searchsorted(self._layout[0], lengths_to_offsets(self._tokens_per_text))
        )

    @cached_property
    def _layout(self) -> tuple[np.ndarray, np.ndarray]:
        """The token index and code buffer offset of each symbol, in text order."""
        lengths = self._codes.lengths.take(self._tokens)
        return segment_ids(lengths), concat_ranges(
            self._starts.take(self._tokens), lengths
        )

    def _most_frequent_so_far(self) -> np.ndarray:
        # Shift each text's values below all earlier ones so the running minimum resets per text.
        shifts = segment_ids(self._tokens_per_text) * len(self._codes.lengths)
        return np.minimum.accumulate(self._tokens - shifts) + shifts
