"""Positions of grid cells along a Hilbert curve in any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``cells`` (whole numbers below ``2**bits``) along the curve.

    Works on the whole array, one bit plane at a time from the highest: the orientation of
    the curve within a cell is undone by exchanging or reflecting the lower bits of the first
    axis with those of another, and the Gray code of the planes is the position.
    ``bits`` times the number of axes must not exceed 63.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for plane in range(bits - 1, 0, -1):
        high, low = 1 << plane, (1 << plane) - 1
        for axis in range(axes):
            reflect = (x[axis] & high) != 0
            exchanged = np.where(reflect, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(reflect, low, exchanged)
            if axis:
                x[axis] ^= exchanged
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for plane in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << plane), (1 << plane) - 1, 0)
    x ^= flips
    position = np.zeros_like(x[0])
    for plane in range(bits - 1, -1, -1):
        for axis in range(axes):
            position = (position << 1) | ((x[axis] >> plane) & 1)
    return position
