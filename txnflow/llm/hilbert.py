"""Hilbert curve positions of points, for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells`` (integers below ``2 ** bits``).

    Neighbouring places are neighbouring cells. ``bits`` times the number of
    columns may be 63 at most.
    """
    x = cells.astype(np.int64).T.copy()
    dimensions = len(x)
    # Undo the curve's reflections and exchanges of axes, from the coarsest level down.
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(dimensions):
            high = (x[i] & level) != 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swapped)
            x[i] ^= swapped
        level >>= 1
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flips ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flips
    # Interleave the bits of all axes.
    places = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            places = (places << 1) | ((x[i] >> bit) & 1)
    return places
