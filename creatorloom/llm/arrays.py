"""Small NumPy and Arrow helpers for the work inside one task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several parts starts when they are laid end to end, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of parts laid end to end, the number of its part."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Marks the first element, and each one at which a key changes."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def run_starts_and_lengths(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin at the marked elements."""
    starts = np.flatnonzero(heads)
    return starts, np.diff(starts, append=len(heads))


def duplicate_run_mask(heads: np.ndarray) -> np.ndarray:
    """Marks the elements of runs that have more than one."""
    return ~(heads & np.roll(heads, -1))


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Natural numbers of 64 bits in stable order, and where each stood before.

    This is a radix sort whose digits leave room for a position beside them. That allows plain
    sorts, which are several times faster than ``np.argsort``; mostly one is enough.
    """
    position_bits = len(values).bit_length()
    digits = values.view(np.uint64) << position_bits
    digits |= np.arange(len(values), dtype=np.uint32)
    digits.sort()
    order = (digits & 2**position_bits - 1).view(np.int64)
    if int(values.max(initial=0)) >> 64 - position_bits == 0:
        return (
            np.right_shift(digits, position_bits, out=digits).view(values.dtype),
            order,
        )
    order = order.take(sort_with_indices(values.take(order) >> 64 - position_bits)[1])
    return values.take(order), order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some natural numbers in order, and each value's place among them."""
    values, order = sort_with_indices(values)
    heads = run_start_mask(values)
    places = np.empty(len(values), np.int32)
    places[order] = np.cumsum(heads.view(np.uint8), dtype=np.int32)
    return values.compress(heads), np.subtract(places, 1, out=places)


def sum_counts_by_value(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some natural numbers in order, and the sum of the counts of each."""
    values, order = sort_with_indices(values)
    lasts = np.flatnonzero(np.roll(run_start_mask(values), -1))
    sums = np.cumsum(counts.take(order), dtype=counts.dtype).take(lasts)
    return values.take(lasts), np.diff(sums, prepend=sums.dtype.type(0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread integers evenly over 64 bits, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary or string column without nulls, and the offsets of its values."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A column whose rows hold the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)]
    wide = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return wide.cast(pa.binary())


def struct_lists(rows: np.ndarray, row_count: int, **fields) -> pa.Array:
    """A column of lists of structs. ``rows`` is ascending and gives the row of each struct."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def chunk_bounds(
    lengths: np.ndarray, limit: int, least: int
) -> Iterator[tuple[int, int]]:
    """Group whole parts into chunks of about ``limit`` units; each counts as ``least`` or more."""
    offsets = lengths_to_offsets(np.maximum(lengths, least))
    start = 0
    while start < len(lengths):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield start, stop
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int
) -> Iterator[pa.Array]:
    """Whole texts in chunks of at most ``chunk_bytes``; a longer text is a chunk of its own.

    The texts may also be the first field of structs.
    """
    for rows in batches:
        texts = rows.field(0) if isinstance(rows, pa.StructArray) else rows
        for start, stop in chunk_bounds(
            np.diff(flat_bytes(texts)[1]), chunk_bytes, least=1
        ):
            yield rows[start:stop]
