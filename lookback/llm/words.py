"""Words of many texts at once, as arrays.

The texts of a batch are joined to one byte array; word bounds and a 64-bit
hash per word come from a few array operations over it, so the cost per word
is small and memory is a fixed multiple of the batch's bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
# Bytes hashed at a time (a single longer word is hashed whole).
CHUNK = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 .. count-1, modulo 2^64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=1)
def _factors(count: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_FACTOR, count), _powers(pow(_FACTOR, -1, 1 << 64), count)


# A fixed random 64-bit value per byte, so that sums of them act as hashes.
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed hash of every run of ``size`` bytes in ``data``."""
    count = len(data) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    up, down = _factors(max(2 * CHUNK, len(data)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[: len(data)], out=sums[1:])
    mixed = (sums[size:] - sums[:count]) * down[:count]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def word_bytes() -> np.ndarray:
    """Which bytes belong to words: digits, letters and all non-ASCII."""
    table = np.zeros(256, bool)
    table[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x41, 0x5B), *range(0x80, 0x100)]] = True
    return table


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_IS_WORD = word_bytes()


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per span: the sum of value(byte) * factor^(offset in the span),
    taken as a difference of running sums and shifted back to offset 0."""
    low = starts[0]
    part = _VALUES[data[low : ends[-1]]]
    up, down = _factors(max(2 * CHUNK, len(part)))
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(part * up[: len(part)], out=sums[1:])
    return (sums[ends - low] - sums[starts - low]) * down[starts - low]


def hashed_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words of ``texts`` in order (A-Z lower-cased),
    and how many words each text has. Null has none."""
    pieces = [(t or "").encode() for t in texts]
    data = _LOWER[np.frombuffer(b" ".join(pieces) + b" ", np.uint8)]
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK, "right")))
        hashes[first:last] = _hash_spans(data, starts[first:last], ends[first:last])
        first = last
    limits = np.cumsum([len(p) + 1 for p in pieces], dtype=np.int64)
    counts = np.diff(np.searchsorted(starts, limits), prepend=0)
    return hashes, counts
