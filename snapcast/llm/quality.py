"""Document quality by attention over passages, learnt from labels of whole documents.

Every passage of a text is encoded from its letters, marks and word repetition. Gated
attention, learnt from document labels alone, weighs the passages, and the weighted
mean of their encodings gives the score. So a document is judged by the passages that
matter, however long it is.

- Null or empty text is one empty passage and gets a score like any other.
- Labels that are null are left out. With labels of one kind only, or none, every score
  is the smoothed share of good labels.
- Repeated rows get equal scores; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from snapcast.llm.arrays import by_bytes, starts_of, text_bytes
from snapcast.llm.shingles import words_of

PASSAGE_WORDS = 64
_BYTES = np.arange(256)
#: Byte classes counted in each passage.
CLASSES = (
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57), np.isin(_BYTES, list(b".,;:")),
    np.isin(_BYTES, list(b"!?")), np.isin(_BYTES, list(b"'\"()-")), _BYTES >= 128, _BYTES == 10,
    (_BYTES > 32) & (_BYTES < 127) & np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, features): text ``i`` has the passages ``offsets[i]`` to ``offsets[i + 1]``."""
    data, starts = text_bytes(texts)
    offsets, at, hashes = words_of(data, starts)
    n_words = np.diff(offsets)
    n = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    bags = starts_of(n)
    out = np.zeros((bags[-1], len(CLASSES) + 5), np.float32)
    if not len(at):
        return bags, out
    own = np.repeat(np.arange(len(n)), n_words)  # the text of each word
    passage = bags[own] + (np.arange(len(at)) - offsets[own]) // PASSAGE_WORDS
    opens = np.flatnonzero(np.diff(passage, prepend=-1))
    full, count = passage[opens], np.diff(np.append(opens, len(at)))
    ends = np.append(at[opens[1:]], len(data))
    size = np.maximum(1, np.minimum(ends, starts[own[opens] + 1]) - at[opens])
    for k, of in enumerate(CLASSES):
        out[full, k] = np.add.reduceat(of[data], at[opens], dtype=np.int64) / size
    again = np.zeros(len(at), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    order = np.lexsort((hashes, passage))
    fresh = np.ones(len(at), bool)
    fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(passage[order]) != 0)
    alone = np.append(at[1:] - at[:-1], len(data) - at[-1]) == 2
    out[full, -5] = np.log1p(count)
    out[full, -4] = size / count / 8
    out[full, -3] = np.add.reduceat(again, opens, dtype=np.int64) / count
    out[full, -2] = np.add.reduceat(fresh, opens, dtype=np.int64) / count
    out[full, -1] = np.add.reduceat(alone, opens, dtype=np.int64) / count
    return bags, out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, bags: np.ndarray, x: np.ndarray) -> dict[str, np.ndarray]:
        w, at = self.weights, bags[:-1]
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["bias"])
        t, g = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        e = (t * g) @ w["attend"]
        own = np.repeat(np.arange(len(at)), np.diff(bags))
        a = np.exp(e - np.maximum.reduceat(e, at)[own])
        a /= np.add.reduceat(a, at)[own]
        z = np.add.reduceat(a[:, None] * h, at)
        return {"x": x, "h": h, "t": t, "g": g, "own": own, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["offset"])}

    def gradient(self, bags: np.ndarray, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(bags, x)
        at, own, a, h = bags[:-1], f["own"], f["a"], f["h"]
        d = (f["p"] - y) / len(y)
        dz = np.outer(d, w["score"])[own]
        da = (dz * h).sum(1)
        de = a * (da - np.add.reduceat(a * da, at)[own])
        both = np.outer(de, w["attend"])
        dt, dg = both * f["g"] * (1 - f["t"] ** 2), both * f["t"] * f["g"] * (1 - f["g"])
        dh = (a[:, None] * dz + dt @ w["content"].T + dg @ w["gate"].T) * (1 - h**2)
        return {"encode": f["x"].T @ dh, "bias": dh.sum(0), "content": h.T @ dt, "gate": h.T @ dg,
                "attend": (f["t"] * f["g"]).T @ de, "score": f["z"].T @ d, "offset": d.sum()}


def train(bags: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 400, seed: int = 7) -> AttentionModel:
    """Fit by Adam on all given documents at once; ``y`` is 1 for good ones."""
    x = x.astype(np.float64)
    r = np.random.default_rng(seed)
    w = {"encode": r.normal(0, 0.3, (x.shape[1], hidden)), "bias": np.zeros(hidden), "content": r.normal(0, 0.3, (hidden, 8)),
         "gate": r.normal(0, 0.3, (hidden, 8)), "attend": r.normal(0, 0.3, 8), "score": np.zeros(hidden),
         "offset": np.array(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))}
    model = AttentionModel(x.mean(0) if len(x) else np.zeros(x.shape[1]), x.std(0) + 1e-3 if len(x) else np.ones(x.shape[1]), w)
    if len(np.unique(y)) < 2:
        return model
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradient(bags, x, y).items():
            g = g + 1e-5 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            w[k] = w[k] - 0.03 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, most: int = 6000) -> AttentionModel:
    """Learn from at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and label (1 good, 0 bad). Passage features, not texts, of the
    chosen documents come to the driver.
    """
    chosen = labels.where("label is not null").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                bags, x = passages(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["label"], pa.array([x[a:b].tobytes() for a, b in zip(bags, bags[1:])], pa.binary())], ["label", "features"])

    # At most `most` rows of two numbers: every task can hold them, and texts don't move.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("text").cast("string"), F.col("label").cast("double"), "doc_id").mapInArrow(run, "label double, features binary").collect()
    rows.sort(key=lambda r: (r["label"], bytes(r["features"])))  # the order of tasks doesn't change the model
    width = len(CLASSES) + 5
    bagged = [np.frombuffer(r["features"], np.float32).reshape(-1, width) for r in rows]
    return train(starts_of(np.array([len(b) for b in bagged], np.int64)), np.concatenate([*bagged, np.zeros((0, width))]),
                 np.array([r["label"] for r in rows], np.float64))


def score(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """All columns of ``docs`` with ``score``: how likely the whole text is a good document, 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                p = model.forward(*passages(part["text"]))["p"]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(p, pa.float64())], [*part.schema.names, "score"])

    docs = docs.drop("score").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))
