"""Exact substring deduplication across documents, using a depth-limited suffix sort.

Suffixes are MSD radix sorted on their first ``window`` bytes only, so the groups remaining after
the last pass are exactly the duplicate windows.

Shuffling every suffix would multiply the corpus size by the window length. Instead, each window has
an *anchor* (a minimizer): the minimum hash of its substrings of about half that length. Equal
windows have equal anchors, and about a dozen adjacent windows share one, so they are shuffled as a
single text segment.

1. Count the anchors in each document shard.
2. Sum the counts in each anchor bucket. A window whose anchor occurs once can't be a duplicate.
3. Sort the remaining suffixes in each shard, resolve local duplicates, and send one suffix per
   distinct window to its anchor's bucket. Suffixes of skewed anchors are partitioned by content.
4. Sort the suffixes in each bucket and report duplicates back to their source shards.
5. Remove the duplicates from each shard.

Hashes are only used for partitioning; window equality is always checked on the raw bytes.
Shards and buckets exchange values as packed arrays, one row per sender-receiver pair.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creatorloom.llm.arrays import (
    binary_column,
    flat_bytes,
    duplicate_run_mask,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    mix64,
    struct_lists,
)
from creatorloom.llm.frames import text_bytes

DIGIT_BYTES = 8
_WINDOW_BATCH_SIZE = 2**16
_ROW_OVERHEAD_BYTES = 16
_SHARDS_PER_ANCHOR_BUCKET = 4
_NO_LEADER = -1

# NumPy dtype of each packed array column.
_PACKED_DTYPES = {
    "anchor": np.uint32,
    "count": np.int32,
    "is_crowded": np.bool_,
    "start": np.int32,
    "length": np.int32,
    "leader": np.int32,
    "owner": np.int64,
}
_ROUTING_SCHEMA = "shard long, bucket long"
_COUNTS_SCHEMA = f"{_ROUTING_SCHEMA}, anchor binary, count binary"
_SHARED_ANCHORS_SCHEMA = f"{_ROUTING_SCHEMA}, anchor binary, is_crowded binary"
_DECISIONS_SCHEMA = f"{_ROUTING_SCHEMA}, start binary, length binary, leader binary"
_PIECES_SCHEMA = f"{_DECISIONS_SCHEMA}, owner binary, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start:long, length:long>>, kept binary"


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 50,
    shard_bytes: int = 4 * 2**20,
    crowded_count: int = 4096,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (``start`` and ``length`` in UTF-8 bytes), the ``kept`` bytes, and their decoded ``text``, where
    partially removed characters become U+FFFD. Windows never cross document boundaries and are
    matched against the original input. ``shard_bytes`` and ``crowded_count`` (the anchor skew
    threshold) limit task size and don't affect the result.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Other
    columns are ignored, and empty input returns no rows.
    """
    if window < DIGIT_BYTES:
        raise ValueError(f"window must be at least {DIGIT_BYTES} bytes")
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_bytes(text_column).alias("text"),
    )
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    steps = _DedupSteps(window, total_bytes // shard_bytes + 1, crowded_count)

    def group_by_shard() -> GroupedData:
        """Group texts by shard. All three consumers share a plan, so Spark shuffles only once."""
        shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(steps.shards))
        return texts.withColumn("shard", shard).groupBy("shard")

    anchor_counts = _apply_grouped(
        steps.count_anchors, group_by_shard(), _COUNTS_SCHEMA
    )
    shared_anchors = _apply_grouped(
        steps.find_shared_anchors,
        anchor_counts.groupBy("bucket"),
        _SHARED_ANCHORS_SCHEMA,
    )
    segments = _apply_cogrouped(
        steps.sort_shard, group_by_shard(), shared_anchors, _PIECES_SCHEMA
    )
    decisions = _apply_grouped(
        steps.sort_bucket, segments.groupBy("bucket"), _DECISIONS_SCHEMA
    )
    result = _apply_cogrouped(
        steps.cut_out, group_by_shard(), decisions, _RESULT_SCHEMA
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def find_first_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return, for each suffix, the index of the first suffix with the same ``depth``-byte prefix.

    Each pass sorts the suffixes within their groups by the next eight-byte digit and splits the
    groups where the digit changes. Singleton groups are dropped from later passes.
    """
    first_match = np.arange(len(suffixes), dtype=np.int32)
    order = first_match.copy()
    is_group_start = first_match == 0
    for offset in _digit_offsets(depth):
        if not len(order):
            break
        digit = _digit_view(data[offset:])[suffixes[order]].byteswap(inplace=True)
        splits = run_start_mask(digit) & ~is_group_start
        if not splits.any():
            continue
        group_ids = np.cumsum(is_group_start, dtype=np.int32)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[splits]] = True
        indices = np.flatnonzero(needs_sort[group_ids]).astype(np.int32)
        sorted_indices = indices[np.argsort(digit[indices])]
        sort_keys = group_ids[sorted_indices].astype(np.int64) << 32 | np.arange(
            len(sorted_indices)
        )
        sort_keys.sort()
        sorted_indices = sorted_indices[sort_keys.astype(np.int32)]
        order[indices], digit[indices] = order[sorted_indices], digit[sorted_indices]
        is_group_start |= run_start_mask(digit)
        is_tied = duplicate_run_mask(is_group_start)
        order = order[is_tied]
        is_group_start = is_group_start[is_tied]
    starts, sizes = run_starts_and_lengths(is_group_start)
    first_match[order] = np.repeat(np.minimum.reduceat(order, starts), sizes)
    return first_match


class _Shard:
    """A shard's documents, concatenated in id order so that every step sees the same offsets."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.ids = rows["doc_id"]
        self.data, self.offsets = flat_bytes(rows["text"])

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each byte position. Positions must be in ascending order."""
        counts_per_row = np.diff(np.searchsorted(positions, self.offsets))
        return np.repeat(self.ids.fill_null(0).to_numpy(), counts_per_row)

    def starts_window(self, window: int) -> np.ndarray:
        """Return a mask of positions where a full window fits in a document with a non-null id."""
        lengths = np.diff(self.offsets)
        window_counts = (
            np.maximum(lengths - window + 1, 0) * self.ids.is_valid().to_numpy()
        )
        run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
        return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


@dataclass(frozen=True)
class _DedupSteps:
    """The five deduplication steps described in the module docstring.

    A *decision* applies to a run of windows in a shard. It either marks them as duplicates, or
    makes them inherit the result of the equal windows with the same document id that start at
    offset ``leader``.
    """

    window: int
    shards: int
    crowded_count: int

    def count_anchors(self, documents: pa.Table) -> pa.Table:
        shard = _Shard(documents)
        anchors, counts = np.unique(self._anchored_runs(shard)[2], return_counts=True)
        return _pack_rows(shard.number, anchors >> 32, anchor=anchors, count=counts)

    def find_shared_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        anchors = _unpack_column(anchor_counts, "anchor")
        counts = _unpack_column(anchor_counts, "count")
        order = anchors.astype(np.int64) << 32 | np.arange(len(anchors))
        order.sort()
        order = order.astype(np.int32)
        starts, sizes = run_starts_and_lengths(run_start_mask(anchors[order]))
        totals = np.empty(len(anchors), np.int64)
        totals[order] = np.repeat(np.add.reduceat(counts[order], starts), sizes)
        is_shared = totals > 1
        return _pack_rows(
            _repeat_per_value(anchor_counts, "shard", "anchor")[is_shared],
            anchor_counts["bucket"][0].as_py(),
            anchor=anchors[is_shared],
            is_crowded=totals[is_shared] > self.crowded_count,
        )

    def sort_shard(self, documents: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        shard = _Shard(documents)
        suffixes, buckets, is_local_candidate = self._possible_repeats(
            shard, shared_anchors
        )
        local_suffixes = suffixes[is_local_candidate]
        ids = shard.ids_at(local_suffixes)
        first_match = find_first_equal_suffixes(shard.data, local_suffixes, self.window)
        is_duplicate = local_suffixes[first_match] != local_suffixes
        is_first = ~is_local_candidate
        is_first[is_local_candidate] = ~is_duplicate

        duplicates = local_suffixes[is_duplicate]
        leaders = np.where(
            ids[first_match] < ids, _NO_LEADER, local_suffixes[first_match]
        )[is_duplicate]
        distances = np.where(leaders == _NO_LEADER, 0, duplicates - leaders)
        run_starts, lengths = _find_consecutive_runs(duplicates, distances)
        decisions = _pack_rows(
            shard.number,
            shard.number,
            start=duplicates[run_starts],
            length=lengths,
            leader=leaders[run_starts],
        )
        segments = self._pieces(shard, suffixes[is_first], buckets[is_first])
        return pa.concat_tables([decisions, segments], promote_options="default")

    def sort_bucket(self, bucket_rows: pa.Table) -> pa.Table:
        shard_decisions = bucket_rows.filter(
            bucket_rows["text"].is_null()
        ).drop_columns(["owner", "text"])
        segments = bucket_rows.filter(bucket_rows["text"].is_valid())
        starts, lengths, ids = (
            _unpack_column(segments, name) for name in ("start", "length", "owner")
        )
        text = b"".join(
            map(zstandard.ZstdDecompressor().decompress, segments["text"].to_pylist())
        )
        data = np.frombuffer(text, np.uint8)
        offsets = lengths_to_offsets(lengths + self.window - 1)
        id_order = np.argsort(ids).astype(np.int32)
        segment_indices = np.repeat(id_order, lengths[id_order])
        suffixes = concat_ranges(offsets[id_order], lengths[id_order]).astype(np.int32)
        first_match = find_first_equal_suffixes(data, suffixes, self.window)
        duplicates = np.sort(
            suffixes[ids[segment_indices[first_match]] < ids[segment_indices]]
        )

        run_starts, lengths = _find_consecutive_runs(duplicates)
        segment_indices = np.searchsorted(offsets, duplicates[run_starts], "right") - 1
        decisions = _pack_rows(
            _repeat_per_value(segments, "shard", "start")[segment_indices],
            bucket_rows["bucket"][0].as_py(),
            start=starts[segment_indices]
            + duplicates[run_starts]
            - offsets[segment_indices],
            length=lengths,
            leader=np.full(len(run_starts), _NO_LEADER),
        )
        return pa.concat_tables([decisions, shard_decisions.cast(decisions.schema)])

    def cut_out(self, documents: pa.Table, decisions: pa.Table) -> pa.Table:
        shard = _Shard(documents)
        starts, lengths, leaders = (
            _unpack_column(decisions, name) for name in ("start", "length", "leader")
        )
        has_leader = leaders != _NO_LEADER
        is_duplicate = _coverage_mask(
            len(shard.data), starts[~has_leader], lengths[~has_leader]
        )
        leader_is_duplicate = is_duplicate[
            concat_ranges(leaders[has_leader], lengths[has_leader])
        ]
        is_duplicate[concat_ranges(starts[has_leader], lengths[has_leader])] = (
            leader_is_duplicate
        )

        starts, lengths = _find_marked_runs(is_duplicate, shard.offsets)
        is_removed = _coverage_mask(len(shard.data), starts, lengths + self.window - 1)
        starts, lengths = _find_marked_runs(is_removed, shard.offsets)
        removed_before = lengths_to_offsets(lengths)[
            np.searchsorted(starts, shard.offsets)
        ]
        row_indices = np.searchsorted(shard.offsets, starts, "right") - 1
        starts = starts - shard.offsets[row_indices]
        return pa.table(
            {
                "doc_id": shard.ids,
                "n_bytes": np.diff(shard.offsets),
                "removed": struct_lists(
                    row_indices, len(documents), start=starts, length=lengths
                ),
                "kept": binary_column(
                    shard.data[~is_removed], shard.offsets - removed_before
                ),
            }
        )

    def _anchored_runs(self, shard: _Shard) -> np.ndarray:
        """Return the start, length and anchor of each run of windows that share an anchor.

        The bucket id is stored above the anchor's low 32 bits.
        """
        width = max(1, self.window // 2 // DIGIT_BYTES) * DIGIT_BYTES
        is_window_start = shard.starts_window(self.window)
        run_batches = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(shard.data) - self.window + 1, _WINDOW_BATCH_SIZE):
            data = shard.data[start : start + _WINDOW_BATCH_SIZE + self.window - 1]
            hashes = _hashes(data, slice(len(data) - width + 1), width)
            min_hashes = _sliding_minimum(hashes, self.window - width + 1)
            is_valid = is_window_start[start : start + len(min_hashes)]
            run_starts, lengths = run_starts_and_lengths(
                run_start_mask(min_hashes, is_valid)
            )
            anchors = (mix64(min_hashes[run_starts]) >> 1).astype(np.int64)
            run_batches.append(
                np.stack([run_starts + start, lengths, anchors])[
                    :, is_valid[run_starts]
                ]
            )
        runs = np.concatenate(run_batches, axis=1)
        runs[2] %= (self.shards // _SHARDS_PER_ANCHOR_BUCKET + 1) << 32
        return runs

    def _possible_repeats(
        self, shard: _Shard, shared_anchors: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return suffixes with a shared anchor, their buckets, and whether it recurs locally."""
        shared_keys = _repeat_per_value(
            shared_anchors, "bucket", "anchor"
        ) << 32 | _unpack_column(shared_anchors, "anchor")
        runs = self._anchored_runs(shard)
        starts, lengths, anchors = runs[:, _isin_sorted(runs[2], shared_keys)]
        suffixes = concat_ranges(starts, lengths).astype(np.int32)
        buckets = np.repeat((mix64(anchors) % self.shards).astype(np.int32), lengths)
        is_skewed = np.repeat(
            _isin_sorted(
                anchors, shared_keys[_unpack_column(shared_anchors, "is_crowded")]
            ),
            lengths,
        )
        if is_skewed.any():
            content_hashes = _hashes(shard.data, suffixes[is_skewed], self.window)
            buckets[is_skewed] = mix64(content_hashes) % self.shards
        _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        return suffixes, buckets, np.repeat(counts[inverse] > 1, lengths)

    def _pieces(
        self, shard: _Shard, suffixes: np.ndarray, buckets: np.ndarray
    ) -> pa.Table:
        """Merge adjacent windows with the same target bucket into compressed text segments."""
        run_starts, lengths = _find_consecutive_runs(suffixes, buckets)
        order = np.argsort(buckets[run_starts], kind="stable")
        ids = shard.ids_at(suffixes[run_starts])[order]
        starts = suffixes[run_starts[order]]
        buckets = buckets[run_starts[order]]
        lengths = lengths[order]
        sizes = lengths + self.window - 1
        data = shard.data.tobytes()
        text = b"".join(
            [
                data[offset : offset + size]
                for offset, size in zip(starts.tolist(), sizes.tolist())
            ]
        )
        bounds = lengths_to_offsets(sizes)[
            lengths_to_offsets(run_starts_and_lengths(run_start_mask(buckets))[1])
        ]
        segments = _pack_rows(
            shard.number, buckets, start=starts, length=lengths, owner=ids
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [compress(text[start:stop]) for start, stop in pairwise(bounds)]
        return segments.append_column("text", pa.array(payloads, pa.binary()))


def _apply_grouped(step: Callable, groups: GroupedData, schema: str) -> DataFrame:
    def run(rows: pa.Table) -> pa.Table:
        return step(rows)

    return groups.applyInArrow(run, schema)


def _apply_cogrouped(
    step: Callable, shards: GroupedData, messages: DataFrame, schema: str
) -> DataFrame:
    """Cogroup documents and ``messages`` by shard and apply ``step`` to each group."""

    def run(documents: pa.Table, shard_messages: pa.Table) -> pa.Table:
        return step(documents, shard_messages)

    return shards.cogroup(messages.groupBy("shard")).applyInArrow(run, schema)


def _digit_offsets(depth: int) -> list[int]:
    """Return the offsets of the radix digits covering ``depth`` bytes. The last two may overlap."""
    return [*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES]


def _digit_view(data: np.ndarray) -> np.ndarray:
    """Return a uint64 view of the eight bytes starting at each position."""
    return np.ndarray((len(data) - DIGIT_BYTES + 1,), "<u8", data, strides=(1,))


def _hashes(data: np.ndarray, positions: np.ndarray | slice, width: int) -> np.ndarray:
    hashes = np.uint64(0)
    for offset in _digit_offsets(width):
        mixed = (hashes ^ (hashes >> 32)) + _digit_view(data[offset:])[positions]
        hashes = mixed * np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _isin_sorted(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    lookup_values = np.append(np.sort(lookup_values), np.iinfo(np.int64).max)
    return lookup_values[np.searchsorted(lookup_values, values)] == values


def _find_consecutive_runs(
    positions: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions with equal keys."""
    return run_starts_and_lengths(
        run_start_mask(
            positions - np.arange(len(positions), dtype=positions.dtype), *keys
        )
    )


def _coverage_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, starts + lengths, np.int32(-1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def _find_marked_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_run_start = run_start_mask(mask)
    is_run_start[boundaries[boundaries < len(mask)]] = True
    starts, lengths = run_starts_and_lengths(is_run_start)
    return starts[mask[starts]], lengths[mask[starts]]


def _pack_rows(
    shard: int | np.ndarray, bucket: int | np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Pack ``arrays`` into one row per run of values with the same shard and bucket."""
    shard, bucket, _ = np.broadcast_arrays(shard, bucket, next(iter(arrays.values())))
    run_starts, sizes = run_starts_and_lengths(run_start_mask(shard, bucket))
    columns = {
        "shard": shard[run_starts].astype(np.int64),
        "bucket": bucket[run_starts].astype(np.int64),
    }
    for name, values in arrays.items():
        columns[name] = binary_column(
            values.astype(_PACKED_DTYPES[name]), lengths_to_offsets(sizes)
        )
    return pa.table(columns)


def _unpack_column(rows: pa.Table, name: str) -> np.ndarray:
    return flat_bytes(rows[name])[0].view(_PACKED_DTYPES[name])


def _repeat_per_value(rows: pa.Table, column: str, packed_column: str) -> np.ndarray:
    """Repeat each row's scalar ``column`` value once per element of its ``packed_column``."""
    sizes = (
        np.diff(flat_bytes(rows[packed_column])[1])
        // np.dtype(_PACKED_DTYPES[packed_column]).itemsize
    )
    return np.repeat(rows[column].to_numpy(), sizes)
