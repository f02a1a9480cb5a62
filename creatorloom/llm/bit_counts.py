"""Training statistics for each bit of a byte in a hashed context.

Bytes are counted by a key combining the context hash and the byte value. The hash width scales with
the corpus to keep the collision rate constant. The counts of a bit's two values, conditioned on the
preceding bits, are encoded as a one-byte *state*. Small counts are stored exactly; larger ones are
quantized to a ratio and an order of magnitude.
"""

from collections.abc import Iterator

import numpy as np

from creatorloom.llm.arrays import (
    chunk_bounds,
    distinct,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    sort_with_indices,
    sum_counts_by_value,
)
from creatorloom.llm.bit_coding import CHAR_CONTEXT_ORDERS, SymbolStream
from creatorloom.llm.tallies import NEIGHBOUR_BITS

# Provide at least 2**4 hash buckets per symbol in the corpus.
SPARE_HASH_BITS = 4
MAX_EXACT_TOTAL = 10
# Larger totals are bucketed into bands with these upper bounds and representative totals. Their
# log-odds, with additive smoothing on both counts, are rounded to multiples of the band's step.
BAND_ENDS = (32, 256)
BAND_TOTALS = (18, 90, 2000)
BAND_STEPS = (0.75, 0.4, 0.25)
MAX_STEPS, RATIO_SMOOTHING = 31, 0.1
# Sentinel outside the 256 possible XOR differences between a predicted and an actual byte.
NO_PREDICTION = 256

_STEPS = np.arange(-MAX_STEPS, MAX_STEPS + 1)
_EXACT = [
    (matches, total)
    for total in range(MAX_EXACT_TOTAL + 1)
    for matches in range(total + 1)
]
_ROUNDED = [
    (total / (1 + np.exp(-log_odds)), total)
    for total, step in zip(BAND_TOTALS, BAND_STEPS)
    for log_odds in step * _STEPS
]
# Indexed by state: the count of the observed bit value, and the total count of both values.
STATE_OWN, STATE_TOTAL = np.transpose(_EXACT + _ROUNDED)

# State transition table, indexed by a bit's encoded byte and the previous bit's state.
_NEXT_STATE = np.repeat(np.arange(256, dtype=np.uint8), 256).reshape(256, 256)
_NEXT_STATE[:, : len(_EXACT)] = [
    matches * (matches + 3) // 2 for matches, _ in _EXACT
] - np.c_[:256]
# The most significant bit of the symbol within a key.
_TOP_BIT = 2 ** (NEIGHBOUR_BITS - 1)
_CONTEXTS_AT_ONCE, _SYMBOLS_AT_ONCE = 2**13, 2**15


def key_bits(symbol_count: int) -> int:
    """Return the key width in bits for a corpus of ``symbol_count`` symbols."""
    return min(symbol_count.bit_length() + SPARE_HASH_BITS + NEIGHBOUR_BITS, 63)


def count_keys(
    stream: SymbolStream, bits: int, is_training: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stream's sorted distinct keys and their counts, or zero counts if not training."""
    keys, counts, _ = _build_context_keys(stream, bits, is_training)
    return sum_counts_by_value(keys, np.concatenate(counts) * is_training)


class StreamKeys:
    """Maps each symbol in a stream to its ``count_keys`` key at each context level."""

    def __init__(self, stream: SymbolStream, bits: int, is_training: bool):
        keys, counts, self._firsts = _build_context_keys(stream, bits, is_training)
        self._stream, (self.keys, key_indices) = stream, distinct(keys)
        self._places = np.split(
            key_indices, np.cumsum([len(level_counts) for level_counts in counts[:-1]])
        )

    def by_symbol(self, answers: np.ndarray) -> list[np.ndarray]:
        """Map per-key lookup results to symbols in text order, one array per context level."""
        values_by_level = (answers.take(key_indices) for key_indices in self._places)
        return list(map(self._stream.in_text_order, values_by_level, self._firsts))

    def guesses(self) -> np.ndarray:
        """Return the XOR of each symbol with its prediction, or ``NO_PREDICTION`` if it has none.

        The prediction is the last symbol in the same text with the same most specific context.
        """
        ranks = np.cumsum(
            run_start_mask(self.keys >> NEIGHBOUR_BITS).view(np.uint8), dtype=np.uint32
        )
        contexts = self._stream.in_text_order(
            ranks.take(self._places[-1]), self._firsts[-1]
        )
        symbols = self._stream.symbols()
        text_lengths = self._stream.symbols_per_text()
        offsets = lengths_to_offsets(text_lengths)
        results = []
        for start, stop in chunk_bounds(text_lengths, _SYMBOLS_AT_ONCE, least=1):
            batch = slice(offsets[start], offsets[stop])
            results.append(
                _predict_symbols(
                    contexts[batch], symbols[batch], text_lengths[start:stop]
                )
            )
        return np.concatenate(results)


def compute_bit_states(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return one integer for each of a shard's sorted keys, packing one byte per symbol bit.

    Each byte holds the bit's state, except after an exact state: the total is then already known,
    so the byte stores only the count of the opposite bit value. Keys from training texts use
    leave-one-out counts, which exclude the current occurrence.
    """
    starts = np.flatnonzero(run_start_mask(keys >> np.uint64(NEIGHBOUR_BITS)))
    splits = starts[_CONTEXTS_AT_ONCE::_CONTEXTS_AT_ONCE]
    state_batches = map(
        _compute_context_states, np.split(keys, splits), np.split(counts, splits)
    )
    return np.concatenate(list(state_batches)).view("<u8").ravel()


def without_repeats(keys: np.ndarray, answers: list[np.ndarray]) -> list[np.ndarray]:
    """Split ``compute_bit_states`` output by bit, dropping bytes implied by the previous key."""
    planes = answers[0].view(np.uint8).reshape(-1, 8).T.copy()
    return list(map(np.compress, _iter_boundary_masks(keys), planes))


def with_repeats(keys: np.ndarray, by_bit: list[np.ndarray]) -> list[np.ndarray]:
    """Restore the packed states deduplicated by ``without_repeats``."""
    xor_deltas = np.zeros(len(keys), "<u8")
    columns = xor_deltas.view(np.uint8).reshape(-1, 8).T
    for column, plane, is_boundary in zip(columns, by_bit, _iter_boundary_masks(keys)):
        column[np.flatnonzero(is_boundary)] = plane ^ np.insert(plane[:-1], 0, 0)
    return [np.bitwise_xor.accumulate(xor_deltas, out=xor_deltas)]


def expand_states(answers: np.ndarray) -> np.ndarray:
    """Decode every byte from ``compute_bit_states`` into a full state, in place."""
    for start in range(0, len(answers), _SYMBOLS_AT_ONCE):
        states = answers[start : start + _SYMBOLS_AT_ONCE].view(np.uint8).reshape(-1, 8)
        for bit in range(1, 8):
            states[:, bit] = _NEXT_STATE.take(
                states[:, bit - 1 : bit + 1].view("<u2")[:, 0]
            )
    return answers


def _iter_boundary_masks(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a mask per bit, marking keys where the context, bit prefix or training flag changes."""
    diffs = _adjacent_key_diffs(keys)
    diffs |= (diffs & 1) * np.uint16(_TOP_BIT)
    return (diffs >= _TOP_BIT >> bit for bit in range(8))


def _adjacent_key_diffs(keys: np.ndarray) -> np.ndarray:
    """XOR each key with the previous one, representing a context change as one extra high bit."""
    diffs = np.full(len(keys), 2 * _TOP_BIT, np.uint16)
    diffs[1:] = np.minimum(keys[1:] ^ keys[:-1], 2 * _TOP_BIT)
    return diffs


def _build_context_keys(stream: SymbolStream, bits: int, is_training: bool) -> tuple:
    """Return the keys for all context levels, plus each level's counts and pair offsets.

    A key packs the high bits of the context hash, the symbol and a one-bit training flag.
    """
    contexts, symbols, counts, pair_offsets = zip(
        *map(stream.situations, range(len(CHAR_CONTEXT_ORDERS)))
    )
    keys = np.concatenate(contexts)
    keys >>= 64 - bits + NEIGHBOUR_BITS
    keys <<= NEIGHBOUR_BITS
    keys |= np.concatenate(symbols, dtype=np.uint16) << 1 | is_training
    return keys, counts, pair_offsets


def _predict_symbols(
    contexts: np.ndarray, symbols: np.ndarray, text_lengths: np.ndarray
) -> np.ndarray:
    contexts, order = sort_with_indices(segment_ids(text_lengths) << 32 | contexts)
    ordered_symbols = symbols.take(order)
    diffs = np.empty(len(order), np.uint16)
    sentinels = run_start_mask(contexts) * np.uint16(NO_PREDICTION)
    diffs[order] = np.maximum(sentinels, ordered_symbols ^ np.roll(ordered_symbols, 1))
    return diffs


def _compute_context_states(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    running_totals = lengths_to_offsets(counts)
    self_counts = (keys & np.uint64(1)).view(np.int64)
    diffs = np.append(_adjacent_key_diffs(keys), np.uint16(2 * _TOP_BIT))

    def count_prefix_matches(prefix_bits: int) -> np.ndarray:
        """Count how often each key's symbol prefix follows its context, excluding self-counts."""
        bounds = np.flatnonzero(diffs >= 2 * _TOP_BIT >> prefix_bits)
        return (
            np.repeat(np.diff(running_totals.take(bounds)), np.diff(bounds))
            - self_counts
        )

    states = np.empty((len(keys), 8), np.uint8)
    total = count_prefix_matches(0)
    full_state_rows = np.arange(len(keys))
    for bit in range(8):
        matches = count_prefix_matches(bit + 1)
        column = (total - matches).astype(np.uint8)
        row_totals = total.take(full_state_rows)
        column[full_state_rows] = _counts_to_states(
            matches.take(full_state_rows), row_totals
        )
        states[:, bit], total, full_state_rows = (
            column,
            matches,
            full_state_rows[row_totals > MAX_EXACT_TOTAL],
        )
    return states


def _counts_to_states(matches: np.ndarray, total: np.ndarray) -> np.ndarray:
    total_uint8 = total.astype(np.uint8)
    exact = total_uint8 * (total_uint8 + 1) // 2 + matches.astype(np.uint8)
    bands = sum((total > end).view(np.uint8) for end in BAND_ENDS)
    log_odds = np.log((matches + RATIO_SMOOTHING) / (total - matches + RATIO_SMOOTHING))
    steps = (
        np.clip(np.rint(log_odds / np.take(BAND_STEPS, bands)), -MAX_STEPS, MAX_STEPS)
        + MAX_STEPS
    )
    quantized = len(_EXACT) + bands * len(_STEPS) + steps.astype(np.uint8)
    return np.where(total > MAX_EXACT_TOTAL, quantized, exact)
