"""Pure-Python, bit-by-bit reference implementation of the context mixing operator."""

import math
from collections import Counter

from creatorloom.llm import bit_coding, bit_counts, mixer

UINT64_MODULUS = 2**64


def mix64(value: int) -> int:
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % UINT64_MODULUS
    value = (value ^ value >> 27) * 0x94D049BB133111EB % UINT64_MODULUS
    return value ^ value >> 31


def hash_bytes(data: bytes) -> int:
    terms = (mix64(pos << 8 | byte) for pos, byte in enumerate(data, 1))
    return mix64((sum(terms) + 1) % UINT64_MODULUS)


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def reference_code_lengths(
    rows: list[tuple[str | None, bool]], num_shards: int = 1
) -> list[float]:
    """Return the code length in bits for each ``(text, is_training)`` row."""
    word_counts = Counter(
        word for text, is_training in rows if is_training for word in tokenize(text)
    )
    shard_sizes, word_ids = Counter(), {}
    for word in sorted(
        word_counts, key=lambda word: (-word_counts[word], hash_bytes(word))
    ):
        shard = hash_bytes(word) * num_shards // UINT64_MODULUS
        if word_counts[word] >= bit_coding.MIN_VOCAB_COUNT:
            word_ids[word] = shard_sizes[shard] * num_shards + shard + 1
            shard_sizes[shard] += 1
    streams = [list(symbols(tokenize(text), word_counts, word_ids)) for text, _ in rows]
    unused_bits = 64 - sum(map(len, streams)).bit_length() - bit_counts.SPARE_HASH_BITS
    streams = [
        [
            (byte, kind, [context >> unused_bits for context in contexts])
            for byte, kind, contexts in stream
        ]
        for stream in streams
    ]
    node_counts = Counter(
        (context, (256 + byte) >> shift)
        for stream, (_, is_training) in zip(streams, rows)
        for byte, _, contexts in stream * is_training
        for context in contexts
        for shift in range(9)
    )
    return [
        text_code_length(stream, node_counts, is_training)
        for stream, (_, is_training) in zip(streams, rows)
    ]


def encode_word(word: bytes, word_id: int) -> bytes:
    if not word_id:
        return b"\0" + word + b" "
    varint_bytes = [word_id & 127]
    while word_id := word_id >> 7:
        varint_bytes.insert(0, word_id & 127 | 128)
    return bytes(varint_bytes)


def symbols(words: list[bytes], word_counts: Counter, word_ids: dict):
    """Yield each byte of the encoded text with its kind and context hashes."""
    word_contexts, best_rank = [0, 0, 0], None
    for word in words:
        code = encode_word(word, word_ids.get(word, 0))
        for pos, byte in enumerate(code):
            kind = bit_coding.FIRST if not pos else bit_coding.LATER + (code[0] == 0)
            contexts = []
            for i, order in enumerate(bit_coding.CHAR_CONTEXT_ORDERS):
                if kind == bit_coding.SPELLED:
                    context = int.from_bytes(code[max(pos - order, 0) : pos])
                else:
                    context = int.from_bytes(code[:pos]) + word_contexts[i]
                context += kind + 4 * i << 56
                contexts.append(
                    context * int(bit_coding.HASH_MULTIPLIER) % UINT64_MODULUS
                )
            yield byte, kind, contexts
        rank = -word_counts[word], hash_bytes(word)
        if best_rank is None or rank < best_rank:
            best_rank, word_contexts[1] = rank, hash_bytes(code)
        word_contexts[2] = hash_bytes(code)


def quantize_counts(count: int, total: int) -> tuple[float, float]:
    if total <= bit_counts.MAX_EXACT_TOTAL:
        return count, total
    band = sum(total > end for end in bit_counts.BAND_ENDS)
    smoothing = bit_counts.RATIO_SMOOTHING
    step_size = bit_counts.BAND_STEPS[band]
    band_total = bit_counts.BAND_TOTALS[band]
    steps = round(
        math.log((count + smoothing) / (total - count + smoothing)) / step_size
    )
    log_odds = step_size * clamp(steps, -bit_counts.MAX_STEPS, bit_counts.MAX_STEPS)
    return band_total * logistic(log_odds), band_total


def clamp(value: float, lower: float, upper: float) -> float:
    return min(max(value, lower), upper)


def context_log_odds(
    node_counts: Counter, contexts: list[int], node: int, leave_one_out: bool
) -> list[float]:
    """Return each context's contribution to the log-odds of the last bit of ``node``."""
    inputs = []
    for context, prior in zip(contexts, mixer.PSEUDOCOUNTS):
        count, total = quantize_counts(
            node_counts[context, node] - leave_one_out,
            node_counts[context, node >> 1] - leave_one_out,
        )
        prob = (count + prior * logistic(sum(inputs))) / (total + prior)
        quantized = clamp(
            round(math.log(prob / (1 - prob)) / mixer.LOG_ODDS_UNIT), -127, 127
        )
        inputs.append(quantized * mixer.LOG_ODDS_UNIT - sum(inputs))
    return inputs


def logistic(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


class MixerWeights:
    """A weight vector that accumulates gradients for one AdaGrad update per block."""

    def __init__(self, values: tuple, rate: float):
        self.values = list(values)
        self.rate = rate
        self.gradient = Counter()
        self.squares = [mixer.FIRST_SQUARES] * len(values)

    def of(self, inputs: list[float]) -> float:
        return sum(weight * x for weight, x in zip(self.values, inputs, strict=True))

    def note(self, inputs: list[float], error: float) -> None:
        self.gradient.update({i: error * x for i, x in enumerate(inputs)})

    def learn(self) -> None:
        for i, grad in self.gradient.items():
            self.squares[i] += grad**2
            self.values[i] += self.rate * grad / math.sqrt(self.squares[i])
        self.gradient.clear()


def text_code_length(
    stream: list[tuple], node_counts: Counter, leave_one_out: bool
) -> float:
    weight_sets = [
        MixerWeights(values, mixer.WEIGHT_RATE) for values in mixer.INITIAL_WEIGHTS
    ]
    calibrator = MixerWeights(mixer.STARTING_MAP, mixer.MAP_RATE)
    bits = 0.0
    match_length = 0
    last_byte_by_context = {}
    block_end = mixer.BLOCK_BOUNDS[0]
    for pos, (byte, kind, contexts) in enumerate(stream, 1):
        predicted, last_byte_by_context[contexts[-1]] = (
            last_byte_by_context.get(contexts[-1]),
            byte,
        )
        active_weights = weight_sets[
            (
                mixer.REPEAT_GATE
                if match_length >= mixer.REPEAT_RUN and predicted is not None
                else kind
            )
        ]
        match_length = match_length + 1 if predicted == byte else 0
        for shift in reversed(range(8)):
            inputs = context_log_odds(
                node_counts, contexts, (256 + byte) >> shift, leave_one_out
            )
            inputs.append(
                0
                if predicted is None
                else {0: 1, 1: -1}.get((predicted ^ byte) >> shift, 0)
            )
            logit = active_weights.of(inputs)
            clamped_logits = [clamp(logit, -knot, knot) for knot in mixer.MAP_KNOTS]
            prob = logistic(calibrator.of(clamped_logits))
            bits -= math.log2(prob)
            active_weights.note(inputs, 1 - prob)
            calibrator.note(clamped_logits, 1 - prob)
        if pos == block_end:
            for weights in [*weight_sets, calibrator]:
                weights.learn()
            block_end += clamp(pos, *mixer.BLOCK_BOUNDS)
    return bits
