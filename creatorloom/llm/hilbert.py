"""Compute Hilbert curve indices in any number of dimensions.

This is a vectorized implementation of the transform in Skilling, "Programming the Hilbert curve"
(2004).
"""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's Hilbert index as bytes, given ``bits`` bits per coordinate (up to 16).

    Result rows sort lexicographically in index order, and consecutive indices are adjacent cells.
    """
    axes = np.array(cells.T, np.uint16, order="C")
    # From coarse to fine, undo the curve's rotations and reflections in each subcube.
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # Interleaving the bits level by level gives the Gray code of the Hilbert index.
    gray_code = np.concatenate(
        [(axes >> level & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
