"""Variable-length integer (varint) encoding: seven bits per byte, most significant first.

The high bit is a continuation flag, set on every byte of a value except the last.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(28, -1, -7)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers below 2**35, returning the bytes and the value offsets."""
    shifted = values[:, None] >> _SHIFTS
    is_significant = (shifted > 0) | (_SHIFTS == 0)
    data = (shifted & 127 | (_SHIFTS > 0) << 7)[is_significant].astype(np.uint8)
    return data, np.concatenate([[0], np.cumsum(is_significant.sum(axis=1))])


def unpack(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints, returning the values and the index of each value's last byte."""
    last_indices = np.flatnonzero(data < 128)
    values = data[last_indices].astype(np.int64)
    lengths = np.diff(last_indices, prepend=-1)
    for i in range(1, lengths.max(initial=1)):
        pending = np.flatnonzero(lengths > i)
        values[pending] |= (data[last_indices[pending] - i] & 127).astype(
            np.int64
        ) << 7 * i
    return values, last_indices
