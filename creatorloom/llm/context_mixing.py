"""A language model that scores texts by how well context mixing would compress them.

Words are counted and encoded as bytes (``unigrams``, ``bit_coding``). Each encoded byte is counted
in three hashed contexts (``bit_counts``). A mixer then processes each text bit by bit and learns
how to weight the contexts' predictions (``mixer``). Word and byte counts both cover the full
training set, and each is aggregated and distributed in one exchange (``tallies``).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creatorloom.llm.bit_coding import SymbolStream
from creatorloom.llm.bit_counts import (
    StreamKeys,
    compute_bit_states,
    count_keys,
    expand_states,
    key_bits,
    with_repeats,
    without_repeats,
)
from creatorloom.llm.frames import text_bytes
from creatorloom.llm.mixer import compute_code_lengths
from creatorloom.llm.tallies import Route, ResponseCodec, aggregate_and_lookup
from creatorloom.llm.unigrams import encode_corpus, read_chunk
from creatorloom.operators.staging import freeing_shuffles

_TEXT_STAT_TYPES = {
    "n_bytes": "long",
    "n_tokens": "long",
    "n_known": "long",
    "log_counts": "double",
}


def score_texts(
    documents: DataFrame,
    learn_from: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    chunk_bytes: int = 2**22,
    max_fan: int = 256,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, then score all rows.

    The score covers a text's words, with A-Z lowercased, and its end-of-text marker. To evaluate a
    corpus against trusted reference texts, pass the union of both. Training texts are scored with
    leave-one-out counts for each byte. They still benefit from internal repetition and duplicates,
    so only held-out texts give an unbiased evaluation of the model.

    Returns one row per input row with ``doc_id``, ``score`` (the log10 probability), and the
    equivalent ``total_bits`` and ``bits_per_byte`` (the end marker counts as one byte). A smoothed
    unigram baseline, ``base_score``, is included with ``n_tokens``, ``n_known`` and
    ``train_tokens``.

    A null text is treated as empty, so only its end marker is scored. A null ``learn_from`` is
    treated as false. Long texts are not truncated, and duplicate rows are counted separately.
    Identical texts with the same training flag get the same score regardless of ID or partition.
    Other columns are ignored, and empty input yields no rows.

    Each task processes about ``chunk_bytes`` of text at a time and sends counts to at most
    ``max_fan`` other tasks. Neither setting limits what is counted.
    """
    texts_df = documents.select(
        F.col(id_column).alias("doc_id"),
        text_bytes(text_column).alias("text"),
        F.coalesce(learn_from, F.lit(False)).alias("is_training"),
    )
    with freeing_shuffles(documents.sparkSession):
        corpus = encode_corpus(texts_df, chunk_bytes, max_fan)
    bits = key_bits(corpus.symbols)
    route = Route.to(2 * corpus.symbols // chunk_bytes + 1, bits, max_fan)
    schema = StructType.fromDDL(
        ", ".join([*map(" ".join, _TEXT_STAT_TYPES.items()), "total_bits double"])
    )
    schema = schema.add("doc_id", texts_df.schema["doc_id"].dataType)
    callbacks = (
        partial(_count_chunk_keys, bits),
        _compute_shard_states,
        partial(_score_chunk, bits),
    )
    codec = ResponseCodec(without_repeats, with_repeats)
    scored_df = aggregate_and_lookup(corpus.chunks, route, *callbacks, schema, codec)
    return scored_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(corpus.train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * corpus.log_total).alias(
            "base_score"
        ),
        (F.col("total_bits") * -np.log10(2)).alias("score"),
        "total_bits",
        (F.col("total_bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _count_chunk_keys(bits: int, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return count_keys(
        SymbolStream(*read_chunk(chunk)), bits, chunk["is_training"][0].as_py()
    )


def _compute_shard_states(
    _: int, keys: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    return [compute_bit_states(keys, counts)]


def _score_chunk(bits: int, chunk: pa.Table, answers: list[np.ndarray]) -> pa.Table:
    stream = SymbolStream(*read_chunk(chunk))
    keys = StreamKeys(stream, bits, chunk["is_training"][0].as_py())
    prediction_diffs = keys.guesses()
    states = keys.by_symbol(expand_states(*with_repeats(keys.keys, answers)))
    total_bits = compute_code_lengths(
        states, prediction_diffs, stream.kinds(), stream.symbols_per_text()
    )
    columns = {name: chunk[name][0].values for name in _TEXT_STAT_TYPES}
    return pa.table(
        {**columns, "total_bits": total_bits, "doc_id": chunk["doc_ids"][0].values}
    )
