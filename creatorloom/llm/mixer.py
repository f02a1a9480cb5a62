"""Online logistic mixing of bit predictions, vectorized across texts.

Each hashed context predicts a bit from its counts, using the next lower-order context's prediction
as the prior. A match model also predicts the symbol that followed the same context earlier in the
text. A gate selects the weights that mix their log-odds, and an adaptive map refines the result
(Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression", 2005).

Every text starts from the same weights and updates them independently. Each block of symbols is
predicted before it is used for an update, so the code lengths are achievable by a real encoder.
"""

from collections.abc import Sequence
from itertools import starmap

import numpy as np

from creatorloom.llm.arrays import (
    chunk_bounds,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from creatorloom.llm.bit_counts import NO_PREDICTION, STATE_OWN, STATE_TOTAL

# Strength of each context's prior, in observations.
PSEUDOCOUNTS = (0.5, 1, 2)
# Quantization step for a context's log-odds, which are clipped to +/-127 steps.
LOG_ODDS_UNIT = 1 / 13
# The gate is the symbol type, or REPEAT_GATE after REPEAT_RUN consecutive match model hits.
REPEAT_GATE, REPEAT_RUN = 3, 4
# Per-gate weights for the lowest-order context's log-odds, the deltas from the two higher-order
# contexts, and the match model.
INITIAL_WEIGHTS = (
    (1, 1, 0.5, 0.1),
    (1, 1, 0.5, 0.1),
    (1, 1, 0.7, 0.1),
    (0.5, 0.5, 0.3, 3),
)
# The refinement map is a weighted sum of the mixed log-odds, clipped at each of these knots.
MAP_KNOTS, STARTING_MAP = (1, 3, 12), (0, 0, 1)
# AdaGrad settings: step = rate * gradient / sqrt(accumulated squared gradients).
WEIGHT_RATE = 0.3
MAP_RATE = 0.05
FIRST_SQUARES = 30
# The block size is the number of symbols processed so far, clamped to these bounds.
BLOCK_BOUNDS = (32, 512)

_SYMBOL_BATCH_SIZE = 2**13


def _build_log_odds_table(prior_count: float) -> np.ndarray:
    """Build a lookup table of context log-odds, indexed by quantized prior log-odds and state."""
    priors = 1 / (1 + np.exp(np.c_[:256].astype(np.int8) * -LOG_ODDS_UNIT))
    smoothed_counts = STATE_OWN + prior_count * priors
    scaled_log_odds = (
        np.log(smoothed_counts / (STATE_TOTAL + prior_count - smoothed_counts))
        / LOG_ODDS_UNIT
    )
    return np.clip(np.rint(scaled_log_odds), -127, 127).astype(np.int8)


_LOG_ODDS_TABLES = [_build_log_odds_table(count) for count in PSEUDOCOUNTS]
# Indexed by match model difference and bit: 1 while bits match, -1 at the first mismatch, then 0.
_PREFIXES = np.c_[: NO_PREDICTION + 1] >> np.arange(7, -1, -1)
_PREDICTION_LOG_ODDS = np.rint(
    np.select([_PREFIXES == 0, _PREFIXES == 1], [1, -1]) / LOG_ODDS_UNIT
).astype("i1")


def compute_code_lengths(
    states: Sequence[np.ndarray],
    match_diffs: np.ndarray,
    symbol_types: np.ndarray,
    text_lengths: np.ndarray,
) -> np.ndarray:
    """Return each text's code length in bits, from per-symbol states, match diffs and types."""
    is_repeating = match_diffs != NO_PREDICTION
    for lag in range(1, REPEAT_RUN + 1):
        is_repeating &= np.roll(match_diffs, lag) == 0
    gates = np.maximum(is_repeating * np.uint8(REPEAT_GATE), symbol_types)

    # One vector lane per text. Sort longest first so unfinished texts always fill the first lanes.
    text_order = np.argsort(-text_lengths)
    starts = lengths_to_offsets(text_lengths)[text_order]
    lengths = text_lengths[text_order]
    mixer = _MixerLayer(INITIAL_WEIGHTS, len(text_order), WEIGHT_RATE)
    refinement = _MixerLayer([STARTING_MAP], len(text_order), MAP_RATE)
    nats, offset = np.zeros(len(text_order)), 0
    while len(lengths := lengths[lengths > offset]):
        block_size = int(np.clip(offset, *BLOCK_BOUNDS))
        sizes = np.minimum(lengths - offset, block_size)
        for lanes in starmap(slice, chunk_bounds(sizes, _SYMBOL_BATCH_SIZE, least=1)):
            positions, lane_ids = concat_ranges(
                starts[lanes] + offset, sizes[lanes]
            ), segment_ids(sizes[lanes])
            weight_set_ids = lane_ids * len(INITIAL_WEIGHTS) + gates.take(positions)
            inputs = _build_mixer_inputs(
                [context_states.take(positions) for context_states in states],
                match_diffs.take(positions),
            )
            map_inputs = _split_at_knots(mixer.predict(lanes, weight_set_ids, inputs))
            odds_against = np.exp(-refinement.predict(lanes, lane_ids, map_inputs))
            inverse_probs = 1 + odds_against
            nats[text_order[lanes]] += np.bincount(
                lane_ids, np.log(inverse_probs).sum(axis=0)
            )
            errors = np.divide(odds_against, inverse_probs, out=odds_against)
            mixer.learn(lanes, weight_set_ids, inputs, errors)
            refinement.learn(lanes, lane_ids, map_inputs, errors)
        offset += block_size
    return nats / np.log(2)


def _build_mixer_inputs(
    states: list[np.ndarray], match_diffs: np.ndarray
) -> np.ndarray:
    """Return the log-odds of the observed bit values, with shape (predictor, bit, symbol)."""
    quantized = np.empty((len(states) + 1, len(match_diffs), 8), np.int8)
    prior = np.int8(0)
    for table, context_states, output in zip(_LOG_ODDS_TABLES, states, quantized):
        indices = prior.view(np.uint8) * np.uint16(
            len(STATE_OWN)
        ) + context_states.view("u1").reshape(-1, 8)
        prior = table.take(indices, out=output, mode="clip")
    _PREDICTION_LOG_ODDS.take(match_diffs, axis=0, out=quantized[-1], mode="clip")
    inputs = quantized.transpose(0, 2, 1).astype(np.float32, order="C")
    inputs *= LOG_ODDS_UNIT
    for context_index in range(len(states) - 1, 0, -1):
        inputs[context_index] -= inputs[context_index - 1]
    return inputs


def _split_at_knots(log_odds: np.ndarray) -> np.ndarray:
    clipped = np.empty((len(MAP_KNOTS), *log_odds.shape), np.float32)
    for knot, output in zip(MAP_KNOTS, clipped):
        np.clip(log_odds, -knot, knot, out=output)
    return clipped


class _MixerLayer:
    """Linear layer over log-odds, with one weight set per lane and gate.

    Weighted sums and clipping preserve the symmetry of log-odds: the opposite bit value would get
    exactly the negated result, so the two probabilities sum to 1.
    """

    def __init__(
        self, gate_weights: Sequence[Sequence[float]], num_lanes: int, rate: float
    ):
        self._weights = np.tile(np.float32(gate_weights).T[:, None], (1, num_lanes, 1))
        self._squares = np.full_like(self._weights, FIRST_SQUARES)
        self._rate = rate

    def predict(
        self, lanes: slice, weight_set_ids: np.ndarray, inputs: np.ndarray
    ) -> np.ndarray:
        """Return weighted sums per bit and symbol. ``weight_set_ids`` is relative to ``lanes``."""
        weights = (
            self._weights[:, lanes]
            .reshape(len(inputs), -1)
            .take(weight_set_ids, axis=1)
        )
        return np.einsum("pbs,ps->bs", inputs, weights)

    def learn(
        self,
        lanes: slice,
        weight_set_ids: np.ndarray,
        inputs: np.ndarray,
        errors: np.ndarray,
    ) -> None:
        weights, squared_gradients = self._weights[:, lanes], self._squares[:, lanes]
        symbol_gradients = np.einsum("pbs,bs->ps", inputs, errors)
        gradient_sums = [
            np.bincount(weight_set_ids, row, weights[0].size)
            for row in symbol_gradients
        ]
        gradient = np.reshape(gradient_sums, weights.shape)
        squared_gradients += gradient**2
        weights += self._rate * gradient / np.sqrt(squared_gradients)
