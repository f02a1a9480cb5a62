"""Corpus-wide word counts, used to encode each text and compute its unigram score.

Texts are split on ASCII whitespace with A-Z lowercased, and the empty word is appended as an
end-of-text token. Texts are tokenized once and then processed in chunks. A chunk is one row holding
the distinct words of a few megabytes of text, with the tokens as indices into that dictionary.
Words are counted by 63-bit hash. No part of the vocabulary is collected or broadcast.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from creatorloom.llm.arrays import (
    chunk_bounds,
    distinct,
    flat_bytes,
    lengths_to_offsets,
)
from creatorloom.llm.bit_coding import MIN_VOCAB_COUNT, Strings, encode_words
from creatorloom.llm.integer_packs import pack, unpack
from creatorloom.llm.tallies import Chunks, Route, aggregate_and_lookup
from creatorloom.llm.words import WHITESPACE_TABLE, split_words

SMOOTHING = 0.1
WORD_BITS = 63

_TOKENIZED_SCHEMA = (
    "is_training boolean, n_bytes array<long>, n_tokens array<long>, packed binary"
)
_ENCODED_SCHEMA = (
    f"{_TOKENIZED_SCHEMA}, chunk long, n_known array<long>, log_counts array<double>, symbols long,"
    " word_shares double"
)
# Even an empty text counts as this many bytes, which caps the number of texts per chunk.
_MIN_TEXT_BYTES = 64


class EncodedCorpus(NamedTuple):
    """Staged chunks of encoded texts, their symbol count, and the total and distinct token counts
    of the training texts.
    """

    chunks: Chunks
    symbols: int
    train_tokens: int
    train_words: int

    @property
    def log_total(self) -> float:
        """The log10 of the normalising constant for smoothed token counts."""
        return float(np.log10(self.train_tokens + SMOOTHING * (self.train_words + 1)))


def encode_corpus(texts: DataFrame, chunk_bytes: int, max_fanout: int) -> EncodedCorpus:
    """Encode a DataFrame with columns ``doc_id``, binary ``text`` and ``is_training``.

    Each chunk has the per-text arrays ``doc_ids``, ``n_bytes``, ``n_tokens``, ``n_known`` and
    ``log_counts``. The last is the sum of log10 smoothed counts over the text's tokens.
    """

    def with_doc_ids(ddl: str) -> StructType:
        return StructType.fromDDL(ddl).add(
            "doc_ids", ArrayType(texts.schema[0].dataType)
        )

    total_bytes = texts.agg(
        F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES)))
    ).first()[0]
    num_buckets = (total_bytes or 0) // chunk_bytes + 1
    token_count = F.expr("aggregate(n_tokens, 0L, (sum, own) -> sum + own)")
    tokenized = Chunks.stage(
        texts.mapInArrow(
            partial(_tokenize_batches, chunk_bytes), with_doc_ids(_TOKENIZED_SCHEMA)
        ).withColumn("chunk", F.monotonically_increasing_id()),
        num_buckets,
        _sum_or_zero(token_count, "tokens"),
        _sum_or_zero(F.when(F.col("is_training"), token_count), "train_tokens"),
    )
    route = Route.to(
        tokenized.figures["tokens"] // chunk_bytes + 1, WORD_BITS, max_fanout
    )
    assign_ids = partial(_assign_word_ids, route.shards)
    schema = with_doc_ids(_ENCODED_SCHEMA)
    encoded = Chunks.stage(
        aggregate_and_lookup(
            tokenized, route, _count_words, assign_ids, _encode_chunk, schema
        ),
        num_buckets,
        _sum_or_zero(F.col("symbols"), "symbols"),
        _sum_or_zero(F.col("word_shares"), "words"),
    )
    tokenized.folder.remove()
    metrics = tokenized.figures | encoded.figures
    return EncodedCorpus(
        encoded, metrics["symbols"], metrics["train_tokens"], round(metrics["words"])
    )


def read_chunk(chunk: pa.Table) -> tuple[Strings, np.ndarray, np.ndarray]:
    """Unpack a chunk into its distinct words (or their codes), tokens and per-text token counts."""
    data, lengths, tokens = unpack(chunk["packed"][0].as_py())
    strings = Strings(data, lengths.astype(np.int64))
    return strings, tokens.astype(np.int64), chunk["n_tokens"][0].values.to_numpy()


def _sum_or_zero(values: Column, name: str) -> Column:
    return F.coalesce(F.sum(values), F.lit(0)).alias(name)


def _tokenize_batches(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield tokenized chunks of whole texts, never mixing training and non-training texts."""
    buffers: dict[bool, list[pa.RecordBatch]] = {True: [], False: []}
    for batch in batches:
        training_mask = batch["is_training"].to_numpy(zero_copy_only=False)
        for is_training, buffered in buffers.items():
            rows = pa.Table.from_batches(
                [*buffered, batch.filter(training_mask == is_training)]
            )
            sizes = pc.binary_length(rows["text"]).to_numpy()
            full_chunks = list(chunk_bounds(sizes, chunk_bytes, _MIN_TEXT_BYTES))[:-1]
            yield from (
                _tokenize_chunk(rows[start:stop]) for start, stop in full_chunks
            )
            buffers[is_training] = rows[
                full_chunks[-1][1] if full_chunks else 0 :
            ].to_batches()
    for remaining in buffers.values():
        if sum(map(len, remaining)):
            yield _tokenize_chunk(pa.Table.from_batches(remaining))
    pa.default_memory_pool().release_unused()


def _tokenize_chunk(rows: pa.Table) -> pa.RecordBatch:
    words = split_words(rows["text"], WHITESPACE_TABLE.lower())
    encoded = words.values.dictionary_encode()
    data, offsets = flat_bytes(encoded.dictionary)
    # Index 0 is reserved for the end-of-text token (the empty word).
    tokens = np.insert(encoded.indices.to_numpy() + 1, np.cumsum(words.per_text), 0)
    columns = {
        "is_training": rows["is_training"][:1].combine_chunks(),
        "n_bytes": [pc.binary_length(rows["text"]).to_numpy().astype(np.int64)],
        "n_tokens": [words.per_text + 1],
        "packed": [pack(data, np.diff(offsets, prepend=0), tokens)],
        "doc_ids": pa.ListArray.from_arrays(
            [0, len(rows)], rows["doc_id"].combine_chunks()
        ),
    }
    return pa.record_batch(columns)


def _compute_local_counts(
    words: Strings, tokens: np.ndarray, is_training: bool
) -> tuple[np.ndarray, ...]:
    """Return a chunk's sorted hash keys, their local training counts, and each word's key index."""
    keys, key_indices = distinct(words.hashes() >> np.uint64(64 - WORD_BITS))
    return (
        keys,
        np.bincount(key_indices.take(tokens), minlength=len(keys)) * is_training,
        key_indices,
    )


def _count_words(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, tokens, _ = read_chunk(chunk)
    return _compute_local_counts(words, tokens, chunk["is_training"][0].as_py())[:2]


def _assign_word_ids(
    shards: int, shard: int, _: np.ndarray, counts: np.ndarray
) -> list[np.ndarray]:
    """Return word counts and ids, ranked by descending count and interleaved across shards."""
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return [counts, (ranks * shards + shard + 1) * (counts >= MIN_VOCAB_COUNT)]


def _encode_chunk(chunk: pa.Table, answers: list[np.ndarray]) -> pa.Table:
    words, tokens, tokens_per_text = read_chunk(chunk)
    _, local_counts, key_indices = _compute_local_counts(
        words, tokens, chunk["is_training"][0].as_py()
    )
    counts, word_ids = (column.astype(np.int64).take(key_indices) for column in answers)
    order = np.lexsort([key_indices, -counts])
    starts = lengths_to_offsets(tokens_per_text)[:-1]
    counts = counts[order]
    tokens = np.argsort(order).take(tokens)
    codes = encode_words(words.take(order), word_ids[order])
    columns = {
        **{name: chunk[name] for name in ("is_training", "n_bytes", "n_tokens")},
        "packed": [pack(*codes, tokens)],
        "chunk": chunk["chunk"],
        "n_known": [np.add.reduceat((counts > 0).take(tokens), starts, dtype=np.int64)],
        "log_counts": [
            np.add.reduceat(np.log10(counts + SMOOTHING).take(tokens), starts)
        ],
        "symbols": [codes.lengths.take(tokens).sum()],
        # Each training word's shares sum to 1 across chunks, so the total is the distinct count.
        "word_shares": [np.sum(local_counts / np.maximum(answers[0], 1))],
        "doc_ids": chunk["doc_ids"],
    }
    return pa.table(columns)
