"""Repeated strings of a fixed length in one text, by expanding suffix intervals breadth first."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(order, apart, known): positions in the order of their suffixes, compared over ``depth`` bytes
    at least, and whether each differs from the one before it within ``known`` bytes.

    The known prefix doubles each time, and only suffixes not yet told apart are sorted again.
    ``known`` is the longest such prefix up to ``depth``, or 0.
    """
    # Nine bits a byte tell the end of the text, which is 0, from bytes that are 0.
    n, padded = len(data), np.concatenate([data.astype(np.uint16) + np.uint16(1), np.zeros(7, np.uint16)])
    keys = np.zeros(n, np.uint64)
    for k in range(7):
        keys = keys << np.uint64(9) | padded[k : n + k]
    order = np.empty(n, np.int64)
    rank = np.zeros(2 * depth + n + 8, np.int64)  # the place of the first suffix alike, from 1; 0 beyond the end
    slots, held, known = np.arange(n), np.arange(n), 7
    apart, told = np.zeros(n, bool), 0
    apart[:1] = True
    while True:
        by = np.argsort(keys)
        keys, held = keys[by], held[by]
        order[slots] = held
        new = np.ones(len(held), bool)
        new[1:] = keys[1:] != keys[:-1]
        if known <= depth:
            apart[slots[new]], told = True, known
        rank[held] = slots[np.flatnonzero(new)][np.cumsum(new) - 1] + 1
        open_still = ~new
        open_still[:-1] |= ~new[1:]
        slots, held = slots[open_still], held[open_still]
        if known >= depth or not len(held):
            return order, apart, told
        keys = rank[held].astype(np.uint64) << np.uint64(32) | rank[held + known].astype(np.uint64)
        known *= 2


def repeated(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(order, opens): suffixes in order, and where each group that shares ``length`` bytes opens.

    Neighbours in the order share ``v + 1`` bytes if they begin alike and the suffixes
    one byte on share ``v``: so intervals of equal beginnings are extended backward, one
    byte at a time, and each common prefix length is found in increasing order. They open
    at the length that sorting has told apart. Only neighbours that are still alike are
    looked at again, and none beyond ``length``.
    """
    n = len(data)
    order, apart, known = suffix_array(data, length)
    place = np.empty(n + 1, np.int32)
    place[order], place[n] = np.arange(1, n + 1), 0  # the empty suffix comes first
    nxt = place[order + 1]
    apart = np.concatenate([[True], apart])  # apart[i]: suffixes i - 1 and i differ within the bytes looked at
    if not known:
        first, known = data[order], 1
        apart[2:] = first[1:] != first[:-1]
    alike = np.flatnonzero(~apart)
    for _ in range(length - known):
        if not len(alike):
            break
        opened = np.cumsum(apart, dtype=np.int32)
        split = opened[nxt[alike - 1]] != opened[nxt[alike - 2]]
        apart[alike[split]] = True
        alike = alike[~split]
    return order, np.flatnonzero(apart[1:])
