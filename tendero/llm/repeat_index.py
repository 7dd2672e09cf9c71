"""Repeated strings of a small text collection by a run-compressed index.

The index is the Burrows-Wheeler transform of the collection, kept as its runs
of equal bytes, with the suffix positions sampled at the run borders. Where two
neighbouring suffixes lie inside one run, the suffixes one byte to the left are
neighbours too, with a common prefix one byte longer. So the common prefixes at
the run borders already hold the longest repeat that starts at any position,
and repetitive collections, which have few runs, need few comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# No byte of UTF-8 has this value.
BETWEEN = 0xFF

PLACE_BITS = 21
MOST_BYTES = (1 << PLACE_BITS) - 2


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At every position the next eight bytes as a number that sorts as they do."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    found = np.empty(len(data) + 8, dtype=np.uint64)
    for shift in range(8):
        part = padded[shift : shift + (len(padded) - shift) // 8 * 8].view(">u8")
        into = found[shift::8]
        into[:] = part[: len(into)]
    return found[: len(data)]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length; a shorter suffix comes first.

    A rank, the rank that follows and a slot share one number, which sorts
    faster than an indirect sort. That leaves 21 bits for each, enough for
    collections of up to ``MOST_BYTES``.
    """
    n = len(data)
    if n > MOST_BYTES:
        raise ValueError(f"a collection of {n} bytes is too large to index")
    low = np.int64((1 << PLACE_BITS) - 1)
    key = (eight_bytes(data) >> np.uint64(24)).astype(np.int64)
    rank = np.zeros(n + 1, dtype=np.int64)
    order, slots = np.arange(n), np.arange(n)
    length = 5
    while True:
        packed = np.sort((key << PLACE_BITS) | np.arange(len(slots)))
        order[slots] = order[slots][packed & low]
        key = packed >> PLACE_BITS
        new = np.concatenate([[True], key[1:] != key[:-1]])
        suffix = order[slots]
        rank[suffix] = slots[np.flatnonzero(new)][np.cumsum(new) - 1] + 1
        together = ~(new & np.append(new[1:], True))
        slots, suffix = slots[together], suffix[together]
        if not len(slots):
            return order
        key = (rank[suffix] << PLACE_BITS) | rank[np.minimum(suffix + length, n)]
        length *= 2


def common_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``left`` and ``right``."""
    words = np.concatenate([eight_bytes(data), np.zeros(1, np.uint64)])
    n = len(data)
    length = np.zeros(len(left), dtype=np.int64)
    going = np.arange(len(left))
    while len(going):
        a, b = left[going] + length[going], right[going] + length[going]
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        same = (differ == 0) & (np.maximum(a, b) + 8 <= n)
        ended, bits = going[~same], differ[~same]
        equal = np.full(len(ended), 8)
        for i in range(7, -1, -1):
            equal[(bits >> np.uint64(8 * (7 - i))) & np.uint64(255) != 0] = i
        length[ended] += np.minimum(equal, n - np.maximum(a, b)[~same])
        going = going[same]
        length[going] += 8
    return length


def repeated_starts(texts: Sequence[bytes], least: int) -> np.ndarray:
    """Positions in the joined texts where a string of ``least`` bytes starts that starts elsewhere too.

    Texts are joined with one ``BETWEEN`` byte after each; no string crosses it.
    """
    data = np.frombuffer(b"".join(text + b"\xff" for text in texts), dtype=np.uint8)
    starts = np.zeros(len(data) + 1, dtype=np.int64)
    if len(data) > least:
        order = suffix_array(data)
        before = data[order - 1]
        border = np.flatnonzero(before[1:] != before[:-1]) + 1
        border = np.union1d(border, np.flatnonzero(order == 0) + [[0], [1]])
        border = border[(border > 0) & (border < len(data))]
        here, there = order[border], order[border - 1]
        length = common_lengths(data, here, there)
        long = length >= least
        for place in (here[long], there[long]):
            np.add.at(starts, place, 1)
            np.add.at(starts, place + length[long] - least + 1, -1)
    repeated = np.cumsum(starts[:-1]) > 0
    separators = np.concatenate([[0], np.cumsum(data == BETWEEN)])
    ends = np.minimum(np.arange(len(data)) + least, len(data))
    fits = np.arange(len(data)) + least <= len(data)
    return repeated & fits & (separators[ends] == separators[:-1])
