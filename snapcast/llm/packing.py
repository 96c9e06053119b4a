"""Packing documents into training sequences by exact complements, then best fit.

Documents are tokenized whole and cut only when longer than a sequence. What a
sequence can hold depends on piece lengths alone, so the plan is made from the count
of pieces of each length (at most ``capacity`` numbers, whatever the corpus size) and
the pieces then find their places by a join.

- Null text is an empty document: one piece that holds only the end token.
- Repeated rows are packed as often as they come; an empty table gives no rows.
- Extra columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcast.llm.arrays import by_bytes
from snapcast.llm.tokens import word_tokenizer
from snapcast.operators.scans import sequence_numbers

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces numbered together in one task when pieces of equal length are numbered.
NUMBERED_TOGETHER = 50_000


def pieces(docs: DataFrame, spec: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token pieces of every whole text: position, length and checksum of their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(spec)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                offsets, ids = tokenizer.encode(part["text"])
                rows = []
                for doc, a, b in zip(part["doc_id"].to_pylist(), offsets[:-1], offsets[1:]):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    for k, start in enumerate(range(0, len(own), capacity)):
                        piece = own[start : start + capacity]
                        rows.append((doc, k, start, len(piece), zlib.crc32(piece.tobytes())))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """How often to use which combination of lengths, so that few sequences hold all pieces.

    For each length, longest first, the gap it leaves is looked up among single
    lengths, sums of two and sums of three, and combinations that fill it exactly are
    used as often as their pieces last. Each use exhausts a length, so the plan stays
    short. What is left goes to the fullest open sequence it fits in.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    has = left > 0
    # sums[s]: two lengths may add up to s. Entries only ever turn false, when a look-up finds none.
    sums = np.zeros(capacity + 1, bool)
    for a in np.flatnonzero(has):
        sums[a + 1 :] |= has[1 : capacity + 1 - a]

    def two(total: int) -> list[int] | None:
        if total >= 2 and sums[total]:
            a = np.arange((total + 1) // 2, total)
            if len(hits := a[(left[a] > 0) & (left[total - a] > (a == total - a))]):
                return [int(hits[-1]), int(total - hits[-1])]
            sums[total] = False
        return None

    def fits(parts: list[int]) -> int:
        return min(int(left[x]) // parts.count(x) for x in set(parts))

    def filling(length: int) -> list[int] | None:
        gap = capacity - length
        if gap == 0:
            return [length]
        if left[gap] and fits([length, gap]):
            return [length, gap]
        if (pair := two(gap)) and fits([length, *pair]):
            return [length, *pair]
        a = np.arange(1, max(gap - 1, 1))
        for x in a[(left[a] > 0) & sums[gap - a]][::-1]:
            if (pair := two(gap - int(x))) and fits([length, int(x), *pair]):
                return [length, int(x), *pair]
        return None

    plan, rest = [], []
    for length in range(capacity, 0, -1):
        while left[length] and (parts := filling(length)):
            plan.append((n := fits(parts), parts))
            for x in parts:
                left[x] -= n
        if left[length]:
            rest.append((length, int(left[length])))
            left[length] = 0
    return plan + _best_fit(rest, capacity)


def _best_fit(rest: Iterable[tuple[int, int]], capacity: int) -> list[tuple[int, list[int]]]:
    """Best fit, longest first, for (length, count) pairs; equal sequences are handled together."""
    open_at: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length, n in rest:
        while n:
            gap = min((g for g, groups in open_at.items() if g >= length and groups), default=None)
            if gap is None:
                each = min(capacity // length, n)
                times = n // each
                open_at[capacity - each * length].append((times, [length] * each))
                n -= times * each
                continue
            times, parts = open_at[gap].pop()
            used = min(times, n)
            if times > used:
                open_at[gap].append((times - used, parts))
            open_at[gap - length].append((used, [*parts, length]))
            n -= used
    return [group for groups in open_at.values() for group in groups]


def pack(docs: DataFrame, spec: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece with its sequence and its place there, gapless from 0.

    The pieces are checkpointed, since counting and placing both need them.
    """
    cut = pieces(docs, spec, capacity, end_id).checkpoint()
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    slots, used, sequence = [], defaultdict(int), 0
    for times, parts in plan_sequences(counts, capacity):
        offset = 0
        for length in parts:
            slots.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    places = docs.sparkSession.createDataFrame(
        slots, "length long, first long, until long, sequence long, offset long")
    buckets = sum(counts.values()) // NUMBERED_TOGETHER + 1
    numbered = sequence_numbers(cut.withColumn("_place", F.struct("doc_id", "piece")), ["length"], "_place",
                                F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)), "_n")
    # The plan has a few slots for each of at most `capacity` lengths, so every task can hold it.
    return numbered.join(F.broadcast(places), "length").where(
        (F.col("_n") > F.col("first")) & (F.col("_n") <= F.col("until"))
    ).select("doc_id", "piece", "start", "length", "ids_crc32",
             (F.col("sequence") + F.col("_n") - 1 - F.col("first")).alias("sequence_id"), "offset")
