"""Token counts that follow edits, from a segment tree for each document.

A text is cut at white space into segments of about ``SEGMENT`` characters. The tree
holds the token count of each segment and of each group of neighbours, up to the whole.
After edits, only the touched segments are encoded again, with the neighbour whose word
an edit may have joined, and the sums above them are updated.

- Null text is an empty text with a count of 0; null edits are no edits.
- Edits are (start, end, text) in characters of the old text, in order, not overlapping;
  parts beyond the text's end are ignored, a null text is a deletion.
- Repeated rows and extra columns stay as they are; columns named like the added ones
  are replaced. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from snapcast.llm.arrays import by_bytes
from snapcast.llm.tokens import word_tokenizer

SEGMENT = 1_024
TREE = [StructField("ends", ArrayType(IntegerType())), StructField("sums", ArrayType(LongType()))]
SPACE = " \t\n\r\f\v"


def segment_ends(text: str) -> list[int]:
    """Where segments end: after the first white space that follows ``SEGMENT`` characters."""
    ends, at = [], 0
    while at + SEGMENT < len(text):
        at += SEGMENT
        while at < len(text) and text[at] not in SPACE:
            at += 1
        at = min(at + 1, len(text))
        ends.append(at)
    return ends if ends and ends[-1] == len(text) else [*ends, len(text)]


def build(counts: np.ndarray) -> np.ndarray:
    """The tree over segment counts: node ``i`` is the sum of ``2 * i`` and ``2 * i + 1``; leaves last."""
    size = 1 << max(0, len(counts) - 1).bit_length()
    tree = np.zeros(2 * size, np.int64)
    tree[size : size + len(counts)] = counts
    while size > 1:
        tree[size // 2 : size] = tree[size : 2 * size].reshape(-1, 2).sum(1)
        size //= 2
    return tree


def touched(ends: list[int], edits: list[dict], text: str) -> list[tuple[int, int, str]]:
    """(first segment, last segment, new text) of each region to encode again."""
    starts, out = [0, *ends[:-1]], []
    for e in edits:
        a = min(max(e["start"] or 0, 0), len(text))
        b = min(max(e["end"] or 0, a), len(text))
        first = int(np.searchsorted(ends, a, "left"))  # the segment that a - 1 is in: its last word may go on
        last = min(int(np.searchsorted(ends, b, "right")), len(ends) - 1)
        first = min(first, last)
        new = e["text"] or ""
        if out and first <= out[-1][1]:  # the same segment as the edit before
            f, l, parts, at = out.pop()
            out.append((f, max(last, l), [*parts, text[at:a], new], b))
        else:
            out.append((first, last, [text[starts[first] : a], new], b))
    return [(f, l, "".join([*parts, text[at : ends[l]]])) for f, l, parts, at in out]


def _with(docs: DataFrame, added: list[StructField]) -> tuple[DataFrame, StructType]:
    docs = docs.drop(*[f.name for f in added]).withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs, StructType([*docs.schema, *added])


def count_tokens(docs: DataFrame, spec: str) -> DataFrame:
    """``docs`` with the segment tree of each text (``ends``, ``sums``) and its count (``n_tokens``)."""
    docs, schema = _with(docs, [*TREE, StructField("n_tokens", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(spec)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                texts = part["text"].to_pylist()
                ends = [segment_ends(t) for t in texts]
                offsets, _ = tokenizer.encode(pa.array([t[a:b] for t, e in zip(texts, ends) for a, b in zip([0, *e], e)], pa.string()))
                counts = np.split(np.diff(offsets), np.cumsum([len(e) for e in ends])[:-1])
                trees = [build(c) for c in counts]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ends, pa.list_(pa.int32())), pa.array(trees, pa.list_(pa.int64())),
                     pa.array([int(t[1]) for t in trees], pa.int64())], schema.names)

    return docs.mapInArrow(run, schema)


def recount_edited(docs: DataFrame, spec: str) -> DataFrame:
    """``docs`` (text, ends, sums, edits) with ``n_tokens`` after the edits, the edited tree's
    ``edited_sums``, ``edited_text``, and ``n_encoded``, the characters that were encoded for it."""
    docs, schema = _with(docs, [StructField("n_tokens", LongType()), StructField("edited_sums", ArrayType(LongType())),
                                StructField("edited_text", StringType()), StructField("n_encoded", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(spec)
        for batch in batches:
            for part in by_bytes(batch, "text"):
                texts, ends = part["text"].to_pylist(), part["ends"].to_pylist()
                regions = [touched(e, x or [], t) for t, e, x in zip(texts, ends, part["edits"].to_pylist())]
                offsets, _ = tokenizer.encode(pa.array([new for r in regions for *_, new in r], pa.string()))
                counts, sums, edited, encoded = iter(np.diff(offsets).tolist()), [], [], []
                for text, end, tree, own in zip(texts, ends, part["sums"].to_pylist(), regions):
                    leaves, parts, at = len(tree) // 2, [], 0
                    for first, last, new in own:
                        for k in range(first, last + 1):  # the region's count goes to its first segment
                            change = (next(counts) if k == first else 0) - tree[leaves + k]
                            node = leaves + k
                            while node:
                                tree[node] += change
                                node //= 2
                        parts += [text[at : end[first - 1] if first else 0], new]
                        at = end[last]
                    sums.append(tree)
                    edited.append("".join([*parts, text[at:]]))
                    encoded.append(sum(len(new) for *_, new in own))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([t[1] for t in sums], pa.int64()), pa.array(sums, pa.list_(pa.int64())),
                     pa.array(edited, pa.string()), pa.array(encoded, pa.int64())], schema.names)

    return docs.mapInArrow(run, schema)
