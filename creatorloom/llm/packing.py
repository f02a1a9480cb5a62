"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Uses best-fit decreasing as in Ding et al., "Fewer Truncations Improve Language Modeling", 2024.
A segment tree over the remaining capacities finds the best-fitting open sequence in time
logarithmic in the sequence length.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorloom.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    struct_lists,
)
from creatorloom.llm.frames import unique_column_name, valid_text, with_text_results
from creatorloom.llm.token_ids import Encoder
from creatorloom.operators.staging import RowCounter, staged


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it if it exceeds ``capacity``.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and
    ``ids`` as little-endian 32-bit integers. ``tokenizer_file`` is a ``tokenizers`` JSON file on
    the submitting machine. A null or empty text yields one piece containing only ``eos_token_id``.
    Duplicate rows and null ids are processed normally, and other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_bytes()
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(chunks: Iterator[pa.Array]) -> Iterator[list]:
        # Workers reuse a broadcast across tasks, so the encoder stored in it keeps its word cache.
        if "encoder" not in broadcast_tokenizer.value:
            broadcast_tokenizer.value["encoder"] = Encoder(
                broadcast_tokenizer.value["definition"]
            )
        for texts in chunks:
            token_ids, token_counts = broadcast_tokenizer.value["encoder"].encode(texts)
            yield [
                _pieces(
                    np.insert(token_ids, np.cumsum(token_counts), eos_token_id),
                    token_counts + 1,
                    capacity,
                )
            ]

    texts = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    schema = "pieces array<struct<piece:int, start:long, length:long, ids:binary>>"
    tokenized = with_text_results(
        texts, valid_text("text"), schema, tokenize_batches, 4 * 2**20
    )
    return tokenized.select("doc_id", F.inline("pieces"))


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_rows: int = 50_000
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Rows are hashed into shards of about ``shard_rows``, which are packed independently at the cost
    of about one partially filled sequence per shard. Only lengths are sent to the packer. Existing
    ``sequence_id`` and ``offset`` columns are replaced and all others are preserved. Ties are
    broken by input order. Rows whose length is null, negative or above ``capacity`` get nulls, and
    empty input returns no rows.
    """
    join_key = unique_column_name(pieces, "_row")
    counter = RowCounter(
        pieces.drop("sequence_id", "offset").withColumn(
            join_key, F.monotonically_increasing_id()
        )
    )
    indexed_pieces = staged(counter.rows)
    num_shards = counter.total // shard_rows + 1

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), ("row", "ascending")])
        local_ids, offsets = np.array(
            list(best_fit(rows["length"].to_pylist(), capacity))
        ).T
        sequence_ids = local_ids * num_shards + rows["shard"][0].as_py()
        return pa.table(
            {"row": rows["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        indexed_pieces.filter(F.col("length").between(0, capacity))
        .select(F.col(join_key).alias("row"), F.col("length").cast("long"))
        .withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    return indexed_pieces.join(
        assignments.withColumnRenamed("row", join_key), join_key, "left"
    ).drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` with its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


class CapacityTree:
    """Max segment tree of open sequences, indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [-1] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, free_space: int) -> None:
        self._sequences[free_space].append(sequence_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and free space, or None."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        sequence_id = self._sequences[free_space].pop()
        if not self._sequences[free_space]:
            self._set_leaf(free_space, -1)
        return sequence_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node = node // 2


def best_fit(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit sequence id and offset for each length, in input order."""
    tree, num_sequences = CapacityTree(capacity), 0
    for length in lengths:
        sequence_id, free_space = tree.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        tree.add(sequence_id, free_space - length)
        yield sequence_id, capacity - free_space


def _pieces(token_ids: np.ndarray, token_counts: np.ndarray, capacity: int) -> pa.Array:
    piece_counts = -(-token_counts // capacity)
    doc_indices = segment_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    return struct_lists(
        doc_indices,
        len(token_counts),
        piece=piece_indices.astype(np.int32),
        start=piece_indices * capacity,
        length=lengths,
        ids=binary_column(token_ids, lengths_to_offsets(lengths)),
    )
