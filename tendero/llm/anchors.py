"""Cut texts at anchors that equal strings choose alike.

Of all ``ANCHOR``-byte strings inside a window of ``WINDOW`` bytes, the one with
the smallest hash (the first, if it repeats) is the window's anchor. It depends
on the window's bytes alone, so equal windows have equal anchors wherever they
stand. Neighbouring windows mostly share their anchor and form one segment.
"""

from __future__ import annotations

import numpy as np

WINDOW = 400
ANCHOR = 64

# Long texts are cut in pieces whose positions fit in the low bits of a hash.
PLACE_BITS = 20
PIECE = 1 << (PLACE_BITS - 1)

FACTOR = 0x9E3779B97F4A7C15


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from every position, by doubling the length they cover."""
    found = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    covered, factor = 1, FACTOR
    while covered < length:
        step = min(covered, length - covered)
        found = found[:-step] * np.uint64(factor) + found[step:]
        factor = factor * factor % 2**64
        covered += step
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima inside blocks."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last window start of every segment of a text."""
    parts = [_segments(data[i : i + PIECE + WINDOW - 1], i) for i in range(0, max(1, len(data) - WINDOW + 1), PIECE)]
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def _segments(data: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(data) < WINDOW:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = string_hashes(data, ANCHOR)
    place = np.uint64((1 << PLACE_BITS) - 1)
    at = sliding_least((hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), WINDOW - ANCHOR + 1) & place
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    return hashes[at[first]], first + offset, last + offset
