"""Pairs of similar sets, found by walking two trees of OR-combined bitmaps together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 4096
FAN = 16
#: Node pairs whose children are compared at once.
STEP = 64


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BITS bits for each set, each member setting one bit."""
    out = np.zeros((len(sets), BITS), bool)
    for row, s in zip(out, sets):
        row[(s >> np.uint64(52)).astype(np.int64)] = True
    return np.packbits(out, axis=1).view(np.uint64)


@dataclass
class Level:
    """Nodes of one tree level: OR of the bitmaps below, smallest and largest set, and
    the most members that share a bit with another in any set below."""

    maps: np.ndarray
    least: np.ndarray
    most: np.ndarray
    hidden: np.ndarray

    def above(self) -> Level:
        at = np.arange(0, len(self.maps), FAN)
        return Level(np.bitwise_or.reduceat(self.maps, at), np.minimum.reduceat(self.least, at),
                     np.maximum.reduceat(self.most, at), np.maximum.reduceat(self.hidden, at))


def tree(sets: list[np.ndarray]) -> tuple[np.ndarray, list[Level]]:
    """(order, levels): sets sorted by size, so that nodes have narrow size ranges; leaves first."""
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(sizes, kind="stable")
    maps = bitmaps([sets[i] for i in order])
    hidden = sizes[order] - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    levels = [Level(maps, sizes[order], sizes[order], hidden)]
    while len(levels[-1].maps) > 1:
        levels.append(levels[-1].above())
    return order, levels


def may_link(a: Level, i: np.ndarray, b: Level, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether any set below node ``i`` of ``a`` can reach the similarity with one below node ``j`` of ``b``.

    Common members set common bits, apart from those hidden behind another member's
    bit, which bounds the overlap from above; the size ranges bound what it must be.
    """
    shared = np.bitwise_count(a.maps[i] & b.maps[j]).sum(axis=1, dtype=np.int64)
    overlap = np.minimum.reduce([shared + a.hidden[i], shared + b.hidden[j], a.most[i], b.most[j]])
    return overlap * (100 + percent) >= percent * (a.least[i] + b.least[j])


def links(left: list[np.ndarray], right: list[np.ndarray], percent: int, same: np.ndarray) -> list[tuple[int, int]]:
    """Links (i, j) that join up all left and right sets joined by pairs whose intersection
    is at least ``percent`` percent of their union; pairs joined through others are left out.

    ``same`` numbers the left sets and then the right ones; equal numbers are one set.
    """
    group = np.unique(same, return_inverse=True)[1]
    (order_a, a), (order_b, b), found = tree(left), tree(right), []
    stack = [(len(a) - 1, np.zeros(1, np.int64), len(b) - 1, np.zeros(1, np.int64))]
    while stack:
        la, i, lb, j = stack.pop()
        if la == lb == 0:
            for x, y in zip(order_a[i].tolist(), order_b[j].tolist()):
                u, v = group[x], group[len(left) + y]
                if u != v:
                    common = len(np.intersect1d(left[x], right[y], assume_unique=True))
                    if 100 * common >= percent * (len(left[x]) + len(right[y]) - common):
                        group[group == u] = v
                        found.append((x, y))
            continue
        if len(i) > STEP:  # the others wait as they are, so that few node pairs are open at a time
            stack.append((la, i[STEP:], lb, j[STEP:]))
        down_a, down_b = la >= lb, lb >= la  # the taller tree goes down, or both
        p, q = i[:STEP, None, None], j[:STEP, None, None]
        if down_a:
            p = p * FAN + np.arange(FAN)[None, :, None]
        if down_b:
            q = q * FAN + np.arange(FAN)[None, None, :]
        p, q = (x.ravel() for x in np.broadcast_arrays(p, q))
        la, lb = la - down_a, lb - down_b
        inside = (p < len(a[la].maps)) & (q < len(b[lb].maps))
        p, q = p[inside], q[inside]
        if la == lb == 0:
            apart = group[order_a[p]] != group[len(left) + order_b[q]]
            p, q = p[apart], q[apart]
        keep = may_link(a[la], p, b[lb], q, percent)
        if keep.any():
            stack.append((la, p[keep], lb, q[keep]))
    return found
