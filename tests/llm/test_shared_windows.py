"""Which windows of differing stretches are compared byte by byte, and that equal ones are found."""

from __future__ import annotations

import numpy as np
import pytest

from snapcast.llm.intervals import repeated
from snapcast.llm.repeats import STRETCH, shared_windows


def stretches_of(*texts):
    """Each text as one stretch of a document of its own, from byte 7 on."""
    rows = np.array([(k, 7, len(t) - 49) for k, t in enumerate(texts)], STRETCH)
    return rows, np.frombuffer("".join(texts).encode(), np.uint8)


def test_only_windows_of_several_documents_are_compared():
    gram, left, right = "the same twenty-four byte"[:24], "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows, data = shared_windows(*stretches_of(left + gram + right, left[::-1] + gram + right[::-1]), 50)
    assert not len(rows) and not len(data)
    first, second = left + gram + right, "123" + left[3:] + gram + right[:6] + "4567"
    rows, data = shared_windows(*stretches_of(first, second), 50)
    assert rows.tolist() == [(0, 10, 4), (1, 10, 4)]
    assert data.tobytes().decode() == 2 * first[3:56]


@pytest.mark.parametrize("length", [3, 7, 8, 20, 50])
def test_groups_hold_equal_windows_also_of_zero_bytes(length):
    drawn = np.random.default_rng(1).integers(0, 2, 900).astype(np.uint8)
    data = np.concatenate([np.zeros(60, np.uint8), drawn, drawn[:400], np.zeros(50, np.uint8)])
    order, opens = repeated(data, length)
    group, windows = np.empty(len(data), int), {}
    group[order] = np.searchsorted(opens, np.arange(len(data)), "right")
    for p in range(len(data) - length + 1):
        windows.setdefault(data[p : p + length].tobytes(), set()).add(int(group[p]))
    assert all(len(g) == 1 for g in windows.values())
    assert len(set.union(*windows.values())) == len(windows)
