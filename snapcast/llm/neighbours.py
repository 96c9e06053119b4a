"""Nearest vectors by cosine, from a block matrix join with checked 8-bit products.

Queries and candidates meet block by block. Within a block pair, vectors rounded to
8-bit codes are multiplied first. The rounding errors bound how far such a product can
be from the cosine, so only pairs that may still belong to the nearest are computed in
double precision. Heaps keep the best of each query. Nothing is approximate in the end.

- Vectors that are null, empty, zero, or hold a null or non-finite number take no part.
- Vectors of different lengths are never compared.
- Ties go to the smaller id; a query never finds rows of its own id.
- An empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 2_048, 8_192
TILE = (128, 2_048)


def _codes(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(norms, scales, 8-bit codes, length of what rounding lost) of vectors as units."""
    norm = np.sqrt((v * v).sum(1))
    unit = v / norm[:, None]
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    lost = np.sqrt(((unit - codes * scale[:, None]) ** 2).sum(1))
    return norm, scale, codes, lost


def search_block(ids: np.ndarray, queries: np.ndarray, others: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """(query id, id, cosine) of each query's ``k`` nearest among ``vectors``."""
    q_norm, q_scale, q_codes, q_lost = _codes(queries)
    c_norm, c_scale, c_codes, c_lost = _codes(vectors)
    exact = np.float32 if queries.shape[1] <= 1_000 else np.float64  # products of codes stay whole numbers
    out = []
    for a in range(0, len(ids), TILE[0]):
        rows = slice(a, a + TILE[0])
        heaps: list[list[tuple]] = [[] for _ in ids[rows]]
        for b in range(0, len(others), TILE[1]):
            cols = slice(b, b + TILE[1])
            near = (q_codes[rows].astype(exact) @ c_codes[cols].astype(exact).T) * q_scale[rows, None] * c_scale[None, cols]
            error = q_lost[rows, None] + (1 + q_lost[rows, None]) * c_lost[None, cols] + 1e-9
            own = ids[rows, None] == others[None, cols]
            at_least = np.where(own, -np.inf, near - error)
            floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
            if at_least.shape[1] >= k:
                floor = np.maximum(floor, np.partition(at_least, -k, axis=1)[:, -k])
            i, j = np.nonzero((near + error >= floor[:, None]) & ~own)
            score = (queries[rows][i] * vectors[cols][j]).sum(1) / (q_norm[rows][i] * c_norm[cols][j])
            for x, s, other in zip(i.tolist(), score.tolist(), others[cols][j].tolist()):
                if len(heaps[x]) < k:
                    heapq.heappush(heaps[x], (s, -other))
                elif (s, -other) > heaps[x][0]:
                    heapq.heapreplace(heaps[x], (s, -other))
        out += [(int(q), -o, s) for q, h in zip(ids[rows], heaps) for s, o in h]
    return out


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) of the rows that can be compared."""
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.coalesce(fine, F.lit(False)) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), v.alias("embedding"), F.size(v).alias("width"))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` nearest to each of ``queries``."""
    queries, vectors = usable(queries), usable(vectors)
    rows, columns = queries.count() // QUERY_BLOCK + 1, vectors.count() // CANDIDATE_BLOCK + 1

    def blocks(own: int, other: int) -> tuple:
        return F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))

    i, every_j = blocks(rows, columns)
    j, every_i = blocks(columns, rows)
    left = queries.select("*", i.alias("i"), every_j.alias("j"), F.lit(True).alias("asks"))
    right = vectors.select("*", every_i.alias("i"), j.alias("j"), F.lit(False).alias("asks"))

    def search(group: pa.Table) -> pa.Table:
        asks, ids = group["asks"].to_numpy(), group["vec_id"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            v = group["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            v = v / np.abs(v).max(1)[:, None] if np.abs(v).max() > 1e150 or np.abs(v).max(1).min() < 1e-150 else v
            found = search_block(ids[asks], v[asks], ids[~asks], v[~asks], k)
        q, o, s = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(o, pa.int64()), "score": pa.array(s, pa.float64())})

    found = left.unionByName(right).groupBy("width", "i", "j").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
