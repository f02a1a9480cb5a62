"""Compact serialization of unsigned integer arrays for staged or shuffled rows.

Each array is split into byte planes: all least significant bytes, then all second bytes, and so on.
Each plane is compressed with its own statistics, so small values take few bits regardless of dtype.
"""

from itertools import accumulate

import numpy as np
import zstandard

_BLOCK_END = zstandard.COMPRESSOBJ_FLUSH_BLOCK


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays of integers from 0 to 2**64 - 1 into bytes that ``unpack`` can decode."""
    byte_widths = [
        (int(values.max(initial=0)).bit_length() + 7) // 8 for values in arrays
    ]
    header = np.array([len(arrays), *map(len, arrays), *byte_widths], "<u4")
    raw_size = header.nbytes + sum(
        len(values) * width for values, width in zip(arrays, byte_widths)
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(raw_size)
    chunks = [compressor.compress(header.tobytes())]
    for values, width in zip(arrays, byte_widths):
        planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        for plane in planes[:width]:
            chunks += [
                compressor.compress(np.ascontiguousarray(plane)),
                compressor.flush(_BLOCK_END),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decode packed arrays, each into the smallest unsigned dtype that holds its values."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    header_end = 4 + 8 * int(data[:4].view("<u4")[0])
    lengths, byte_widths = data[4:header_end].view("<u4").reshape(2, -1).tolist()
    starts = accumulate(map(int.__mul__, lengths, byte_widths), initial=header_end)
    arrays = []
    for start, length, width in zip(starts, lengths, byte_widths):
        values = np.zeros((length, 1 << max(width - 1, 0).bit_length()), np.uint8)
        for byte_index, plane in enumerate(
            data[start : start + length * width].reshape(width, length)
        ):
            values[:, byte_index] = plane
        arrays.append(values.view(f"<u{values.shape[1]}").ravel())
    return arrays
