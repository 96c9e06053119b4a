"""Word shingles of whole texts as sorted 64-bit hashes, computed with numpy in a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from snapcast.llm.arrays import text_bytes

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers can be undone
UNDO = np.uint64(pow(int(BASE), -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so it causes no collisions."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64: the first ``n``. Made anew for each slice, which takes
    little next to its use, so that idle Python workers hold no tables."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets, positions, hashes) of the words in texts given as bytes and text offsets.

    A word is a run without space or ASCII control space; A-Z count as a-z. Text ``i``
    has the words from ``offsets[i]`` to ``offsets[i + 1]``; positions are those of first bytes.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[[32, *range(9, 14)]] = 0
    inside = (values != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = starts[:-1][starts[:-1] < len(data)]
    first[opens] = inside[opens]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(len(starts), np.int64), at, np.zeros(0, np.uint64)
    sums = np.add.reduceat(values[data] * powers(BASE, len(data)), at)
    return np.searchsorted(at, starts), at, mix(sums * powers(UNDO, len(data))[at])


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, hashed and sorted. A shorter text
    is one shingle; a text without words has none."""
    offsets, _, h = words_of(*text_bytes(texts))
    joined = np.zeros(max(0, len(h) - words + 1), np.uint64)
    for k in range(words):
        joined = joined * BASE + h[k : k + len(joined)]
    joined = mix(joined)
    out = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= words:
            out.append(np.unique(joined[a : b - words + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for x in h[a:b]:
                whole = np.uint64((int(whole) * int(BASE) + int(x)) % 2**64)
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(h[:0])
    return out
