"""Aggregate counts by key across a corpus and look up the results for each chunk's keys.

This is a grouped sum joined back to its input, for cases with too many keys to use one row per key.
Each chunk sends its sorted keys as one packed row per key range, at two or three bytes per key.

A chunk sends to at most ``fan`` ranges; otherwise each row would hold fewer keys as the shard count
grows. With more shards, messages go through intermediate relays. A relay aggregates the rows from
about ``fan`` senders for one range, forwards them to narrower ranges, and later routes the
responses back. Every group therefore holds about ``fan`` rows, even for a hot key in every chunk.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Observation
from pyspark.sql.types import StructType

from creatorloom.files import HadoopPath
from creatorloom.llm.arrays import (
    distinct,
    run_start_mask,
    run_starts_and_lengths,
    mix64,
)
from creatorloom.llm.integer_packs import pack, unpack
from creatorloom.operators.staging import scratch_table
from creatorloom.sources.buckets import MAX_BUCKETS, read_bucketed, write_bucketed

# Keys that differ only in these low bits are always routed to the same shard.
NEIGHBOUR_BITS = 9

_MESSAGE_SCHEMA = "sender long, receiver long, load binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"sender": pa.int64(), "receiver": pa.int64(), "load": pa.binary()}
)

# Maps a chunk's row to its distinct keys in ascending order and their counts.
RequestFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
# Maps a shard's id, keys and total counts to integer columns with one value per key.
ResponseFn = Callable[[int, np.ndarray, np.ndarray], list[np.ndarray]]
# Maps a chunk's row and the responses for its keys to output rows.
ApplyFn = Callable[[pa.Table, list[np.ndarray]], pa.Table]


class ResponseCodec(NamedTuple):
    """Encodes and decodes responses, omitting data the requester can derive from its sorted keys."""

    write: Callable[[np.ndarray, list[np.ndarray]], list[np.ndarray]]
    read: Callable[[np.ndarray, list[np.ndarray]], list[np.ndarray]]


IDENTITY_CODEC = ResponseCodec(
    lambda _, responses: responses, lambda _, responses: responses
)


class Chunks(NamedTuple):
    """A staged table bucketed by ``chunk``, so cogrouping only shuffles the responses."""

    rows: DataFrame
    buckets: int
    folder: HadoopPath
    figures: dict

    @classmethod
    def stage(cls, df: DataFrame, num_buckets: int, *metrics: Column) -> "Chunks":
        """Write ``df`` as a bucketed table, observing the named ``metrics`` during the write."""
        spark = df.sparkSession
        observation = Observation()
        num_buckets = min(num_buckets, MAX_BUCKETS)
        with scratch_table(spark) as path:
            write_bucketed(
                df.observe(observation, *metrics), path, ["chunk"], num_buckets
            )
        table = read_bucketed(
            spark, path, df.schema.toNullable().toDDL(), ["chunk"], num_buckets
        )
        return cls(table, num_buckets, HadoopPath(spark, path), observation.get)


class Route(NamedTuple):
    """Routes uniformly distributed keys below ``2**key_bits`` to ``fan**hops`` shards.

    After ``hop`` hops, the keys are partitioned into ``fan**hop`` ranges and the chunks into
    ``fan**(hops - hop)`` groups. Each (group, range) pair has one receiver.
    """

    key_bits: int
    fan: int
    hops: int

    @classmethod
    def to(cls, min_shards: int, key_bits: int, max_fan: int) -> "Route":
        """Return the route with the fewest hops that reaches at least ``min_shards`` shards."""
        hops = max(1, math.ceil(math.log(min_shards, max_fan)))
        return cls(key_bits, math.ceil(min_shards ** (1 / hops)), hops)

    @property
    def shards(self) -> int:
        return self.fan**self.hops

    def send(
        self, hop: int, sender: int, group: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack a sender's keys and counts into one message per key range for ``hop`` (1-based)."""
        shard_width = (
            -(-(2 ** (self.key_bits - NEIGHBOUR_BITS)) // self.shards) << NEIGHBOUR_BITS
        )
        key_ranges = keys // np.uint64(shard_width * self.fan ** (self.hops - hop))
        starts, lengths = run_starts_and_lengths(run_start_mask(key_ranges))
        payloads = [
            pack(keys[start : start + 1], np.diff(keys[start:end]), counts[start:end])
            for start, end in zip(starts, starts + lengths)
        ]
        receivers = group * self.fan**hop + key_ranges[starts].astype(np.int64)
        return pa.table(
            [[sender] * len(payloads), receivers, payloads],
            schema=_MESSAGE_ARROW_SCHEMA,
        )

    def grouped(self, df: DataFrame, column: str) -> GroupedData:
        """Group by ``column`` with parallelism set by shard count; packed size understates work."""
        return df.repartition(min(self.shards, MAX_BUCKETS), column).groupBy(column)


def aggregate_and_lookup(
    chunks: Chunks,
    route: Route,
    request_fn: RequestFn,
    response_fn: ResponseFn,
    apply_fn: ApplyFn,
    schema: StructType,
    codec: ResponseCodec = IDENTITY_CODEC,
) -> DataFrame:
    """Sum counts by key, then call ``apply_fn`` on each chunk and its ``codec``-encoded responses."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = batch["chunk"].to_numpy()
            groups = mix64(chunk_ids) % np.uint64(route.shards // route.fan)
            for row_index, (chunk_id, group) in enumerate(
                zip(chunk_ids.tolist(), groups.tolist())
            ):
                keys, counts = request_fn(pa.table(batch.slice(row_index, 1)))
                yield from route.send(1, chunk_id, group, keys, counts).to_batches()

    def apply_replies(chunk: pa.Table, replies: pa.Table) -> pa.Table:
        return apply_fn(chunk, _concat_replies_in_key_order(replies))

    replies = _build_replies(
        chunks.rows.mapInArrow(build_requests, _MESSAGE_SCHEMA),
        route,
        1,
        response_fn,
        codec,
    )
    replies_by_chunk = replies.repartition(chunks.buckets, "receiver").groupBy(
        "receiver"
    )
    return (
        chunks.rows.groupBy("chunk")
        .cogroup(replies_by_chunk)
        .applyInArrow(apply_replies, schema)
    )


def _build_replies(
    messages: DataFrame,
    route: Route,
    hop: int,
    response_fn: ResponseFn,
    codec: ResponseCodec,
) -> DataFrame:
    """Return one reply per message at ``hop``, recursing through the remaining hops."""

    def reply_from_shard(requests: pa.Table) -> pa.Table:
        aggregator = _MessageAggregator(requests)
        return aggregator.replies(
            response_fn(aggregator.receiver, aggregator.keys, aggregator.totals), codec
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        aggregator = _MessageAggregator(requests)
        parent_group = aggregator.receiver // route.fan ** (hop + 1)
        return route.send(
            hop + 1,
            aggregator.receiver,
            parent_group,
            aggregator.keys,
            aggregator.totals,
        )

    def relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
        aggregator = _MessageAggregator(requests)
        return aggregator.replies(
            codec.read(aggregator.keys, _concat_replies_in_key_order(replies)), codec
        )

    receivers = route.grouped(messages, "receiver")
    if hop == route.hops:
        return receivers.applyInArrow(reply_from_shard, _MESSAGE_SCHEMA)
    forwarded = receivers.applyInArrow(forward_requests, _MESSAGE_SCHEMA)
    replies = _build_replies(forwarded, route, hop + 1, response_fn, codec)
    return receivers.cogroup(route.grouped(replies, "receiver")).applyInArrow(
        relay_replies, _MESSAGE_SCHEMA
    )


class _MessageAggregator:
    """Aggregates one receiver's messages into distinct ``keys`` and their ``totals``."""

    def __init__(self, messages: pa.Table):
        self.receiver = messages["receiver"][0].as_py()
        self._senders = messages["sender"]
        keys, counts = [], []
        for payload in messages["load"]:
            first_key, deltas, sender_counts = unpack(payload.as_py())
            keys.append(np.cumsum(np.append(first_key, deltas), dtype=np.uint64))
            counts.append(sender_counts)
        self.keys, indices = distinct(np.concatenate(keys))
        self.totals = np.zeros(len(self.keys), np.int64)
        np.add.at(self.totals, indices, np.concatenate(counts, dtype=np.int64))
        self._asked = keys
        self._places = np.split(
            indices, np.cumsum([len(sender_keys) for sender_keys in keys])
        )

    def replies(self, responses: list[np.ndarray], codec: ResponseCodec) -> pa.Table:
        """Build one reply per sender with the responses for the keys it requested."""
        payloads = [
            pack(*codec.write(keys, [column.take(indices) for column in responses]))
            for keys, indices in zip(self._asked, self._places)
        ]
        senders = [self.receiver] * len(payloads)
        return pa.table(
            [senders, self._senders, payloads], schema=_MESSAGE_ARROW_SCHEMA
        )


def _concat_replies_in_key_order(replies: pa.Table) -> list[np.ndarray]:
    payloads = [
        unpack(payload.as_py()) for payload in replies.sort_by("sender")["load"]
    ]
    return [np.concatenate(column) for column in zip(*payloads)]
