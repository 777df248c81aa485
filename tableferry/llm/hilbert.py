"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each cell, given as a row of ``bits``-bit coordinates.

    Cells with consecutive keys share a face. Each key has ``bits`` bits per dimension.
    """
    axes = cells.T.astype(np.int64)
    # From coarse to fine, rotate and reflect each sub-cube to match the top-level orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the key.
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
