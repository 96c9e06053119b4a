"""Whitening of whole-number vectors: uncorrelated components of variance one.

Equal vectors are grouped first. The covariance is a weighted matrix product over the
distinct vectors, weighted by their copies (or by one), and each distinct vector is
whitened once, however many rows share it.

- Null vectors and those with null entries take no part, nor do empty ones. If lengths
  differ, only vectors of the most common length (of equally common ones, the longest) do.
- Directions in which the vectors don't vary can't be whitened and are left out, so a single
  vector, or copies of one, has no components.
- Repeated rows each get their result; extra columns are kept, but for one
  named result, which is replaced; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Variances below this share of the largest are rounding errors.
LEAST_VARIANCE = 1e-12
#: Tasks that add up what all tasks found; each reads that share of the matrices as a stream.
ADDING_TASKS = 16


@dataclass
class Whitening:
    """What is learnt from the vectors: enough to whiten any of them."""

    n: int  #: total weight of the vectors learnt from
    sums: np.ndarray  #: their sum, whole numbers
    variances: np.ndarray  #: of each component, falling
    components: np.ndarray  #: one per row, of length one
    explained: np.ndarray  #: each component's share of the whole variance

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance from the mean, exactly."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _key(x: Column) -> Column:
    return F.sha2(x.cast("array<long>").cast("string"), 256)


def distinct_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """(x, copies) for each different vector of whole numbers that can take part."""
    x = F.col(column).cast("array<long>")
    groups = vectors.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.exists("x", lambda v: v.isNull())).groupBy("x").agg(
        F.count("*").alias("copies"))
    return groups.where(F.size("x") > 0)


def _add_up(groups: DataFrame, partial: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``partial(x, weight)`` over all batches, a list of ``kind`` (long or double). Each task
    adds up its own; a few tasks add up those, and a last one the rest, so the driver gets one list."""

    def task(part: Callable[[pa.RecordBatch], np.ndarray]) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(part(b) for b in batches if len(b))
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

        return run

    sums = groups.select("x", "weight").mapInArrow(task(lambda b: partial(_matrix(b["x"]), b["weight"].to_numpy())), f"sums array<{kind}>")
    for tasks in (ADDING_TASKS, 1):
        sums = sums.repartition(tasks).mapInArrow(task(lambda b: _matrix(b["sums"]).sum(0)), sums.schema)
    found = sums.first()
    return np.array(found["sums"] if found else [])


def _covariance(groups: DataFrame, n: int, centre: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Weighted covariance of the centred vectors ``centre(x)``."""

    def products(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        y = centre(x)
        return ((y * weight[:, None]).T @ y).ravel()

    sums = _add_up(groups, products, "double")
    return sums.reshape(int(len(sums) ** 0.5), -1) / n


def fit(groups: DataFrame, most: int) -> Whitening | None:
    """Learn up to ``most`` components from (x, weight) rows of equal length; None without variance."""
    sums = _add_up(groups, lambda x, weight: np.append(weight @ x, weight.sum()), "long")
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]
    covariance = _covariance(groups, n, lambda x: (n * x - sums) / n)
    variances, components = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:most]
    order = order[variances[order] > max(0.0, LEAST_VARIANCE * variances.max())]
    if not len(order):
        return None
    return Whitening(n, sums, variances[order], components[:, order].T.copy(), variances[order] / np.trace(covariance))


def whiten(vectors: DataFrame, column: str, most: int = 32, by_copies: bool = True) -> DataFrame:
    """Up to ``most`` whitened components of every vector that can take part.

    ``column`` holds arrays of whole numbers below 2**63 / n. With ``by_copies`` the fit counts
    every row, otherwise every distinct vector once. The columns of ``vectors`` stay, with a struct
    ``result``: component (from 1), n (weight of the fit), deviation (sum of squares of
    n * x - sum, exact; null if beyond a long), whitened, explained (share of the variance), and
    identity_error (the largest entry of the whitened vectors' covariance minus the identity).
    """
    groups = distinct_vectors(vectors, column)
    groups = groups.withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("long")).checkpoint()
    lengths = groups.groupBy(F.size("x").alias("d")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), F.desc("d")).first()
    groups = groups.where(F.size("x") == (lengths["d"] if lengths else 0))
    model = fit(groups, most)
    kind = "array<struct<component: int, n: long, deviation: long, whitened: double, explained: double, identity_error: double>>"
    if model is None:
        return vectors.limit(0).withColumn("result", F.explode(F.lit(None).cast(kind)))

    k = len(model.variances)
    error = float(np.abs(_covariance(groups, model.n, model.whiten) - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["x"])
                off = model.centred(x)
                fits = (off.astype(float) ** 2).sum(1) < 2.0**62
                deviation = pa.array((off**2).sum(1), mask=~fits)
                w = model.whiten(x)
                yield pa.RecordBatch.from_arrays(
                    [batch["x"], deviation, pa.ListArray.from_arrays(pa.array(np.arange(len(w) + 1, dtype=np.int32) * k), pa.array(w.ravel()))],
                    ["x", "deviation", "whitened"])

    # Rows meet their vector by a hash, so vectors move only with the distinct ones.
    done = groups.select("x").mapInArrow(run, "x array<long>, deviation long, whitened array<double>").select(
        _key(F.col("x")).alias("key"), "deviation", "whitened")
    rows = vectors.select(F.struct(*[c for c in vectors.columns if c != "result"]).alias("row"), _key(F.col(column)).alias("key"))
    explained = F.lit([float(v) for v in model.explained])
    result = F.transform("whitened", lambda w, i: F.struct(
        (i + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").alias("deviation"),
        w.alias("whitened"), F.get(explained, i).alias("explained"), F.lit(error).alias("identity_error")))
    return rows.join(done, "key").select("row.*", F.explode(result).alias("result"))
