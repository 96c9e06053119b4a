"""Groups of documents whose word shingles largely agree, without losing a link.

1. Each document's shingles are hashed in many ways, and the smallest hash of each is kept.
   Two sets have the same one as often as their similarity says, so short runs of these
   minima, taken as one value each, bring linked documents together. Documents that only share a
   passage hardly ever agree on a whole run.
2. Within each group of possible partners, signature trees (bitmaps OR-combined upward,
   with size ranges) are walked against each other; node pairs whose largest possible
   overlap is too small are dropped, and the remaining pairs are compared exactly.
3. Links are joined into components.

A group too large for one tree is split by set size, since linked sets differ little in
size. If a part is still too large, all are first compared with one of its members; only
those that aren't linked to it are then compared with all, block by block.

- Null or empty texts, and texts of white space only, have no shingles and no links.
- Repeated rows with one ``doc_id`` count as one document if their texts are equal.
- Extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapcast.llm import signature_tree
from snapcast.llm.arrays import by_bytes, starts_of
from snapcast.llm.components import connected_components
from snapcast.llm.shingles import BASE, mix, shingle_sets

#: Weight of the documents compared within one task at most on either side. A document
#: weighs one, and one more for every so many shingles, so long texts don't fill a task.
BLOCK = 4_096
SHINGLES_PER_WEIGHT = 1_024
#: Text behind the band hashes that meet in one task, and such tasks' links that meet in one.
BUCKET_BYTES = 16_000_000
BUCKETS_PER_HOME = 8
#: Smallest hashes taken of each set at most.
MINIMA = 1_024
#: A shorter text counts as one of this many bytes, since all have as many band hashes.
LEAST_BYTES = 2_000
#: Documents whose band hashes are held at once in a task.
TOGETHER = 2_000


@lru_cache(maxsize=None)
def bands_for(percent: int) -> tuple[int, int]:
    """(minima, bands): how many minima make up a band, and how many bands leave a chance below
    1e-12, no more than that of colliding hashes, that linked sets agree on none."""
    found = []
    for n in range(1, MINIMA + 1 if percent < 100 else 2):
        bands = math.ceil(math.log(1e-12) / math.log1p(-((percent / 100) ** n))) if percent < 100 else 1
        if found and n * bands > MINIMA:
            break
        found.append((n, bands))
    return found[-1]


def band_hashes(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A row of hashes for each band, one for each of the sets, which aren't empty."""
    minima, bands = bands_for(percent)
    members = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts, hashed = starts_of([len(s) for s in sets])[:-1], np.empty_like(members)
    flips, factors = mix(np.arange(1, 2 * minima * bands + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
    out = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], len(sets), axis=1)
    for k, (flip, factor) in enumerate(zip(flips, factors | np.uint32(1))):
        np.bitwise_xor(members, flip, out=hashed)
        np.multiply(hashed, factor, out=hashed)
        out[k // minima] = out[k // minima] * BASE + np.minimum.reduceat(hashed, starts)
    return mix(out)


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                sets = shingle_sets(part["text"], words)
                sums = [mix(s ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(np.array(sums, np.uint64).view(np.int64))], ["doc_id", "n_shingles", "set_hash"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_hash long")


def _rows(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each hash once with its smallest document, and links of the others to that document."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = ids[new][np.cumsum(new) - 1]
    return hashes[new], ids[new], _distinct(np.stack([first, ids], 1)[first != ids])


def _distinct(pairs: np.ndarray) -> np.ndarray:
    pairs = pairs[np.lexsort(pairs.T)]
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]).any(axis=1)
    return pairs[new]


def possible_links(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): distinct links that join up all documents that share a band, but for equal sets of
    so few shingles that no others can be linked to them."""
    size = docs.agg(F.sum(F.greatest(F.octet_length("text"), F.lit(LEAST_BYTES)))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    homes = buckets // BUCKETS_PER_HOME + 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                sets = shingle_sets(part["text"], words)
                ids = part["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
                # A set is linked to a different one only if it may be to one with a single shingle more.
                large = np.flatnonzero([100 * len(s) >= percent * (len(s) + 1) for s in sets])
                for k in range(0, len(large), TOGETHER):
                    those = large[k : k + TOGETHER]
                    yield from dealt(ids[those], band_hashes([sets[i] for i in those], percent))

    def dealt(ids: np.ndarray, bands: np.ndarray) -> Iterator[pa.RecordBatch]:
        # A hash shared within the batch is sent once, so even a common one stays short.
        hashes, ids, pairs = _rows(np.tile(ids, len(bands)), bands.ravel())
        to = (hashes % np.uint64(buckets)).astype(np.int64)
        # Half a hash will do within a bucket: the few that are equal by chance are compared in vain.
        hashes = (hashes // np.uint64(buckets)).astype(np.uint32)
        order = np.lexsort((ids, to))  # equal ids side by side take little room
        at = np.flatnonzero(np.diff(to[order], prepend=-1))
        rows = [(int(to[k[0]]), hashes[k].tobytes(), ids[k].tobytes(), b"") for k in np.split(order, at[1:])]
        if len(pairs):
            rows.append((int(pairs[0, 1]) % buckets, b"", b"", pairs.tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))],
            ["bucket", "hashes", "ids", "pairs"])

    def meet(group: pa.Table) -> pa.Table:
        """Links by the home of their larger end, since a smaller one may have many."""
        hashes, ids, pairs = (np.frombuffer(b"".join(group[c].to_pylist()), t) for c, t in
                              (("hashes", np.uint32), ("ids", np.int64), ("pairs", np.int64)))
        found = _distinct(np.concatenate([_rows(ids, hashes)[2], pairs.reshape(-1, 2)]))
        to = found[:, 1] % homes
        there = [h for h in range(homes) if (to == h).any()]
        return pa.table({"home": pa.array(there, pa.int64()), "pairs": pa.array([found[to == h].tobytes() for h in there], pa.binary())})

    def merge(group: pa.Table) -> pa.Table:
        """Near copies share many bands, so most of their links are found in many buckets."""
        found = _distinct(np.frombuffer(b"".join(group["pairs"].to_pylist()), np.int64).reshape(-1, 2))
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return docs.mapInArrow(spread, "bucket long, hashes binary, ids binary, pairs binary").groupBy(
        "bucket").applyInArrow(meet, "home long, pairs binary").groupBy("home").applyInArrow(merge, "a long, b long")


def _sets(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    """The sets as views of the column's own memory."""
    out = []
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        offsets, data = part.buffers()[1:]
        cuts = np.frombuffer(offsets, np.int32)[part.offset : part.offset + len(part) + 1] if len(part) else []
        values = np.frombuffer(data or b"", np.uint8)
        out += [values[a:b].view(np.uint64) for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def _weight() -> Column:
    return 1 + F.floor(F.col("n_shingles") / SHINGLES_PER_WEIGHT)


def _verified(members: DataFrame, percent: int) -> DataFrame:
    """(a, b) links among ``members`` (doc_id, shingles, component, n, pivot): ``n`` is
    the component's weight and ``pivot`` its smallest id."""
    large = members.where(F.col("n") > BLOCK)

    def compare(group: pa.Table) -> pa.Table:
        ids, side = group["doc_id"].to_numpy(), group["side"].to_numpy()
        sets, left, right = _sets(group["shingles"]), np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        found = signature_tree.links([sets[i] for i in left], [sets[i] for i in right], percent,
                                     np.concatenate([ids[left], ids[right]])) if len(left) and len(right) else []
        return pa.table({"a": pa.array([ids[left[x]] for x, _ in found], pa.int64()),
                         "b": pa.array([ids[right[y]] for _, y in found], pa.int64())})

    def against_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sizes = [], []
            for s, p in zip(_sets(batch["shingles"]), _sets(batch["pivot_shingles"])):
                common = len(np.intersect1d(s, p, assume_unique=True))
                linked.append(100 * common >= percent * (len(s) + len(p) - common))
                sizes.append(len(s))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["pivot"], batch["component"], pa.array(linked, pa.bool_()),
                                              pa.array(sizes, pa.int64())], ["doc_id", "pivot", "component", "linked", "n_shingles"])

    small = members.where(F.col("n") <= BLOCK).select(
        "component", F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(2).alias("side"), "doc_id", "shingles")
    pivots = large.where("doc_id = pivot").select("component", F.col("shingles").alias("pivot_shingles"))
    tried = large.join(pivots, "component").mapInArrow(
        against_pivot, "doc_id long, pivot long, component long, linked boolean, n_shingles long").checkpoint()
    # Whoever isn't linked to the pivot meets everyone: blocks of the ones by blocks of the others.
    rest = tried.where("not linked")
    grid = rest.groupBy("component").agg(F.ceil(F.sum(_weight()) / BLOCK).cast("int").alias("rows"))
    gridded = large.join(grid, "component").withColumn("columns", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.xxhash64("doc_id")
    right = gridded.select("component", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"),
                           F.pmod(own, "columns").cast("int").alias("j"), F.lit(1).alias("side"), "doc_id", "shingles")
    left = gridded.join(rest.select("doc_id"), "doc_id").select(
        "component", F.pmod(own, "rows").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"), F.lit(0).alias("side"), "doc_id", "shingles")
    return small.union(left).union(right).groupBy("component", "i", "j").applyInArrow(compare, "a long, b long").union(
        tried.where("linked").select("doc_id", "pivot"))


def _split_by_size(groups: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """(id, component, n, pivot): groups above BLOCK become one for each range of set sizes.

    Linked sets lie in one range or in neighbouring ones, so each joins its own and the next.
    """
    groups = groups.join(sizes, "id")
    groups = groups.join(groups.groupBy("component").agg(F.sum(_weight()).alias("n")), "component")
    band = F.floor(F.log("n_shingles") / math.log(101 / percent))
    split = groups.where(F.col("n") > BLOCK).select("id", "component", "n_shingles", F.explode(F.array(band, band + 1)).alias("band"))
    parts = groups.where(F.col("n") <= BLOCK).select("id", "component", "n_shingles").union(
        split.select("id", F.xxhash64("component", "band"), "n_shingles"))
    return parts.join(parts.groupBy("component").agg(F.sum(_weight()).alias("n"), F.min("id").alias("pivot")), "component").drop("n_shingles")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents are linked when the intersection of
    their shingle sets is at least ``percent`` percent of the union; ``component_id`` is the
    smallest id reachable by links."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    profile = profiles(docs, words).checkpoint()
    first = profile.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"))
    copies = profile.join(first, ["set_hash", "n_shingles"]).select("doc_id", "first")
    moved = copies.where("doc_id <> first").distinct()

    def to_first(links: DataFrame, end: str) -> DataFrame:
        return links.join(moved.withColumnRenamed("doc_id", end), end, "left").withColumn(end, F.coalesce("first", end)).drop("first")

    groups = connected_components(to_first(to_first(possible_links(docs, words, percent), "a"), "b").select("a", "b"))
    groups = _split_by_size(groups, profile.select(F.col("doc_id").alias("id"), "n_shingles").distinct(), percent)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                found = [s.tobytes() for s in shingle_sets(part["text"], words)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.binary()), part["component"], part["n"], part["pivot"]],
                                                 ["doc_id", "shingles", "component", "n", "pivot"])

    members = docs.join(groups.withColumnRenamed("id", "doc_id"), "doc_id").select("doc_id", "text", "component", "n", "pivot").mapInArrow(
        sets, "doc_id long, shingles binary, component long, n long, pivot long").checkpoint()
    linked = connected_components(_verified(members, percent))
    return profile.join(copies.distinct(), "doc_id", "left").join(
        linked.withColumnRenamed("id", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
