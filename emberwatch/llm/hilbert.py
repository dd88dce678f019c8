"""Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells``, given ``bits`` bits per coordinate.

    Cells with consecutive indices are spatially adjacent. Each index must fit in 63 bits.
    """
    axes = cells.T.astype(np.int64)
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            is_set = (axis & mask) != 0
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_set, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for mask in bit_masks:
        axes ^= np.where(last_axis & mask, mask - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys
