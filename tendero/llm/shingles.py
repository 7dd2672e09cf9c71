"""Word shingles of whole texts as 64-bit hashes, many texts at a time.

Words are runs of anything but the space and the control characters 9 to 13,
with A-Z in lower case. A text's shingles are its runs of ``WIDTH`` words; a
shorter text is one shingle, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WIDTH = 5
CHUNK_BYTES = 2_000_000

SEED = np.random.default_rng(20_011)
BASE = np.uint64(0x9E3779B97F4A7C15)
PLACES = SEED.integers(1, 2**63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """``BASE`` to the powers 0 to n - 1, modulo 2**64."""
    powers = np.ones(n, dtype=np.uint64)
    if n > 1:
        powers[1:] = BASE
        np.multiply.accumulate(powers, out=powers)
    return powers


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first position of every word in folded bytes that end with a space.

    A word's bytes are the digits of a number to the base ``BASE``; dividing
    two running values would need inverse powers, so the sums restart at each
    word with the word's own powers.
    """
    inside = data != 32
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside])))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    origins = np.concatenate([[0], starts])
    place = np.arange(len(data)) - np.repeat(origins, np.diff(origins, append=len(data)))
    powers = _powers(int((ends - starts).max()) + 1)
    digits = np.where(inside, data.astype(np.uint64) + np.uint64(1), np.uint64(0))
    np.minimum(place, len(powers) - 1, out=place)
    digits *= powers[place]
    return mixed(np.add.reduceat(digits, starts)), starts


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Per text its distinct shingle hashes in rising order."""
    for chunk in _chunks(texts):
        encoded = [_FOLD[np.frombuffer(text.encode() + b" ", dtype=np.uint8)] for text in chunk]
        size = np.array([len(data) for data in encoded])
        words, starts = word_hashes(np.concatenate(encoded))
        upto = np.searchsorted(starts, np.cumsum(size))
        for first, last in zip(np.concatenate([[0], upto[:-1]]), upto):
            own = words[first:last]
            n = min(WIDTH, len(own))
            if not n:
                yield own
                continue
            joined = np.full(len(own) - n + 1, n, dtype=np.uint64)
            for place in range(n):
                joined += own[place : len(own) - n + 1 + place] * PLACES[place]
            yield np.unique(mixed(joined))


def _chunks(texts: Sequence[str | None]) -> Iterator[list[str]]:
    chunk: list[str] = []
    size = 0
    for text in texts:
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
