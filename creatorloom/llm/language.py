"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, normalized so that self-similarity is 1. A one-vs-rest kernel ridge regression is
solved for each language in the span of a few landmark texts (the Nyström method). Each task
computes kernel blocks and accumulates partial sums of the normal equations. The solution is
collapsed into a single weight matrix, so scoring a batch of texts is one matrix product.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorloom.llm.arrays import chunk_bounds, flat_bytes, run_start_mask
from creatorloom.llm.frames import uniform, valid_text, with_text_results
from creatorloom.operators.staging import staged, staging_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_HASH_BITS = 18
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_NGRAM_BATCH_SIZE = 2**13
_BATCH_BYTES, _BATCH_TEXTS = 2**18, 64
_FITTING_TASKS = 12


class LanguageModel(NamedTuple):
    """Language classifier weights, with one row per hashed n-gram and one column per language."""

    languages: list[str]
    weights: np.ndarray
    longest_gram: int


def fit_languages(
    examples: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = 2000,
    landmarks: int = 256,
    longest_gram: int = 4,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on up to ``texts_per_language`` distinct texts per language, sampled by hash.

    Texts are not truncated, and the ``landmarks`` are split evenly across languages. Rows with a
    null language, or a text that is null or has no letters, are ignored; if no rows remain, the
    model is empty. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages, since the model
    is broadcast.
    """
    labelled = examples.select(
        valid_text(text_column).alias("text"),
        F.col(language_column).cast("string").alias("lang"),
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(counts_df.limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    if not text_counts:
        return LanguageModel(
            [], np.zeros((_NGRAM_BUCKETS, 0), np.float32), longest_gram
        )

    with staging_scope():
        sample = staged(_sample_per_language(labelled, text_counts, texts_per_language))
        bitmaps = _build_landmark_bitmaps(
            sample.filter(F.col("rank") <= -(-landmarks // len(text_counts))),
            longest_gram,
        )
        broadcast_bitmaps = examples.sparkSession.sparkContext.broadcast(bitmaps)
        accumulate = partial(
            _accumulate_normal_equations,
            broadcast_bitmaps,
            sorted(text_counts),
            longest_gram,
        )
        partial_sums = (
            sample.repartition(_FITTING_TASKS)
            .mapInArrow(accumulate, "sums binary")
            .collect()
        )
    normal_equations = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        8 * bitmaps.shape[1], -1
    )
    return LanguageModel(
        sorted(text_counts),
        _solve_ngram_weights(normal_equations, bitmaps, ridge),
        longest_gram,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing ones.

    The score is the predicted language's share of all positive regression outputs; ties are broken
    alphabetically. A text that is null or has no letters gets ``und`` with score 0, as does every
    text if the model is empty. Long texts are not truncated, duplicate rows get identical results,
    and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batches(chunks: Iterator[pa.Array]) -> Iterator[list]:
        languages, weights, longest_gram = broadcast_model.value
        for texts in chunks:
            if not languages:
                yield [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
                continue
            raw_scores = np.vstack(
                [
                    matrix.times(weights)
                    for matrix in _iter_ngram_matrices(texts, longest_gram)
                ]
            )
            clipped_scores = np.maximum(raw_scores, 1e-9)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predictions = np.where(
                has_letter, np.take(languages, raw_scores.argmax(axis=1)), UNDETERMINED
            )
            yield [
                predictions,
                clipped_scores.max(axis=1) / clipped_scores.sum(axis=1) * has_letter,
            ]

    schema = "lang_pred string, score double"
    return with_text_results(
        documents, valid_text(text_column), schema, predict_batches, 2**22
    )


def filter_identified_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return, unchanged, the rows whose language is identified with at least ``min_score``."""
    wrapped = documents.select(
        F.struct("*").alias("row"), F.col(text_column).alias("text")
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return identify_languages(wrapped, model).filter(is_confident).select("row.*")


class _NgramMatrix:
    """Sparse presence matrix of hashed n-grams for a batch of texts, with L2-normalized rows."""

    def __init__(self, texts: list[str], longest_gram: int):
        padded = [f" {text.lower()} " for text in texts]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _NGRAM_HASH_BITS
        char_prefixes = np.repeat(row_prefixes[:-1], [len(text) for text in padded])
        hashes, key_arrays = np.ones_like(code_points), []
        for offset in range(min(longest_gram, len(code_points))):
            hashes = (
                hashes[: len(code_points) - offset] + code_points[offset:]
            ) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> 14
            is_within_text = char_prefixes[offset:] == char_prefixes[: len(hashes)]
            key_arrays.append(
                (char_prefixes[offset:] | hashes & (_NGRAM_BUCKETS - 1))[is_within_text]
            )
        keys = np.sort(np.concatenate(key_arrays))
        keys = keys.take(np.flatnonzero(run_start_mask(keys)))
        self.sizes = np.diff(np.searchsorted(keys, row_prefixes))
        self.texts = keys >> _NGRAM_HASH_BITS
        self.grams = (keys & (_NGRAM_BUCKETS - 1)).astype(np.int64)

    def times(self, matrix: np.ndarray, to_numeric=np.float64) -> np.ndarray:
        """Multiply by ``matrix`` (one row per n-gram), converting its rows with ``to_numeric``."""
        is_used = np.zeros(_NGRAM_BUCKETS, bool)
        is_used[self.grams] = True
        used_ngrams = np.flatnonzero(is_used)
        columns = np.empty(_NGRAM_BUCKETS, np.uint32)
        columns[used_ngrams] = np.arange(len(used_ngrams))
        presence = np.zeros((len(self.sizes), len(used_ngrams)), np.uint8)
        presence.ravel()[self.texts * len(used_ngrams) + columns[self.grams]] = 1
        product = sum(
            presence[:, batch] @ to_numeric(matrix[used_ngrams[batch]])
            for batch in _ngram_batch_slices(len(used_ngrams))
        )
        return product / np.sqrt(self.sizes)[:, None]


def _iter_ngram_matrices(texts: pa.Array, longest_gram: int) -> Iterator[_NgramMatrix]:
    lengths = np.diff(flat_bytes(texts)[1])
    for start, stop in chunk_bounds(
        lengths, _BATCH_BYTES, _BATCH_BYTES // _BATCH_TEXTS
    ):
        yield _NgramMatrix(texts[start:stop].to_pylist(), longest_gram)


def _ngram_batch_slices(size: int) -> list[slice]:
    return [
        slice(start, start + _NGRAM_BATCH_SIZE)
        for start in range(0, size, _NGRAM_BATCH_SIZE)
    ]


def _unpack_bits(bits: np.ndarray) -> np.ndarray:
    return np.unpackbits(bits, axis=1).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, text_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language by hash, prefiltering to keep the shuffle small."""
    fractions = [(1.2 * limit + 100) / max(count, 1) for count in text_counts.values()]
    fraction = F.map_from_arrays(F.lit(list(text_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(uniform("text")))
    candidates = labelled.filter(uniform("text") < fraction).distinct()
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= limit)


def _build_landmark_bitmaps(texts: DataFrame, longest_gram: int) -> np.ndarray:
    """Build a bitmap for each n-gram, marking the landmark texts that contain it."""

    def encode_bitmaps(chunks: Iterator[pa.Array]) -> Iterator[list]:
        for chunk in chunks:
            ngrams_per_text = (
                _NgramMatrix([text], longest_gram).grams for text in chunk.to_pylist()
            )
            yield [
                [
                    np.packbits(np.bincount(ngrams, minlength=_NGRAM_BUCKETS)).tobytes()
                    for ngrams in ngrams_per_text
                ]
            ]

    bitmaps_df = with_text_results(
        texts, F.col("text"), "grams binary", encode_bitmaps, _BATCH_BYTES
    )
    text_bitmaps = sorted(
        bytes(row.grams) for row in bitmaps_df.select("grams").collect()
    )
    bitmaps = np.zeros((-(-len(text_bitmaps) // 8), _NGRAM_BUCKETS), np.uint8)
    for index, text_bitmap in enumerate(text_bitmaps):
        bitmaps[index // 8] |= (
            np.unpackbits(np.frombuffer(text_bitmap, np.uint8)) << index % 8
        )
    return np.ascontiguousarray(bitmaps.T)


def _accumulate_normal_equations(
    marks: Broadcast,
    languages: list[str],
    longest_gram: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of ``[K'K | K'Y]``, where ``K`` is its kernel block."""
    num_landmarks = 8 * marks.value.shape[1]
    sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
    for batch in batches:
        ngram_matrices = _iter_ngram_matrices(batch["text"], longest_gram)
        kernel = np.concatenate(
            [matrix.times(marks.value, _unpack_bits) for matrix in ngram_matrices]
        )
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages))
        ]
        sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _solve_ngram_weights(
    equations: np.ndarray, marks: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for the landmark coefficients and convert them to per-n-gram weights."""
    landmark_kernel = np.zeros((len(equations), len(equations)))
    for batch in _ngram_batch_slices(_NGRAM_BUCKETS):
        presence = _unpack_bits(marks[batch][marks[batch].any(axis=1)])
        landmark_kernel += presence.T @ presence
    system = equations[:, : len(equations)] + ridge * landmark_kernel
    coefficients = np.linalg.lstsq(system, equations[:, len(equations) :])[0].astype(
        np.float32
    )
    return np.concatenate(
        [
            _unpack_bits(marks[batch]) @ coefficients
            for batch in _ngram_batch_slices(_NGRAM_BUCKETS)
        ]
    )
