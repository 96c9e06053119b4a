"""Small helpers for Arrow batches and ragged numpy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once in a task; numpy work arrays are a few times this size.
SLICE_BYTES = 2_000_000


def by_bytes(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose ``column`` holds about ``most`` bytes each
    (a single longer row comes alone), so memory doesn't depend on the batch size."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets (one more than there are lengths) of consecutive runs."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of ``values[s : s + n]`` for each pair of start and length."""
    shift = np.repeat(starts - starts_of(lengths)[:-1], lengths)
    return values[shift + np.arange(len(shift))]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts as one array, with the offsets of each; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    offsets, data = texts.buffers()[1:]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    first = int(np.frombuffer(offsets, np.int64)[texts.offset])
    starts = starts_of(lengths)
    return np.frombuffer(data, np.uint8)[first : first + starts[-1]], starts
