"""Removal of byte strings that already stand in an earlier document.

Texts are compared by their windows of ``length`` bytes without bringing them together:

1. Each window is filed under its minimizer, the string of ``GRAM`` bytes in it with the
   smallest hash. Neighbouring windows with one minimizer form a stretch. Stretches that
   are equal as a whole are settled by their hashes.
2. Stretches that share a minimizer and yet differ, as at the edges of a copied passage,
   are fetched and gathered by minimizer. Windows whose hashes no other document has are
   left out. In each text of the others a suffix array, expanded breadth first up to
   ``length``, shows which windows repeat.
3. Documents drop every byte that a window repeated from an earlier document covers.

- Null text is an empty text; texts shorter than ``length`` bytes keep everything.
- Texts without a ``doc_id`` keep everything and don't count as earlier.
- Repeated rows with one ``doc_id`` and text each give a row; they don't count as earlier.
- Extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcast.llm.arrays import by_bytes, gather_runs, starts_of, text_bytes
from snapcast.llm.intervals import repeated
from snapcast.llm.shingles import BASE, UNDO, mix, powers

GRAM = 24
#: Text whose documents, or whose stretches' hashes, meet in one task.
BUCKET_BYTES = 12_000_000
#: Text of a task that is cut into stretches at once; they pack better in larger slices.
TOGETHER = 4_000_000
#: Bytes of differing stretches that meet in one task.
STRETCH_BYTES = 2_500_000
#: Differing stretches under one minimizer beyond which their windows are dealt out singly.
COMMON = 2_000
#: Differing stretches whose bytes are looked up at once.
FETCHED_TOGETHER = 20_000
STRETCH = np.dtype([("doc", "<i8"), ("start", "<i4"), ("windows", "<i4")])
#: Stretches around one shared passage have the same minimizer, so only the 64 bits of
#: ``content`` tell them apart.
HASHED = np.dtype([("gram", "<u4"), ("content", "<u8"), *STRETCH.descr])
PACKED = "bucket long, kind int, data binary"


def _pack(rows: np.ndarray, bucket: np.ndarray, kind: int) -> Iterator[tuple[int, int, bytes]]:
    """Rows by bucket, in compressed columns."""
    order, packer = np.argsort(bucket, kind="stable"), zstandard.ZstdCompressor(level=1)
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        if len(part):
            yield int(bucket[part[0]]), kind, packer.compress(b"".join(rows[name][part].tobytes() for name in rows.dtype.names))


def _batch(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    bucket, kind, data = zip(*rows) if rows else ((), (), ())
    return pa.table({"bucket": pa.array(bucket, pa.int64()), "kind": pa.array(kind, pa.int32()), "data": pa.array(data, pa.binary())})


def _unpack(table: pa.Table, dtype: np.dtype, kind: int = 0) -> np.ndarray:
    out, opener = [np.empty(0, dtype)], zstandard.ZstdDecompressor()
    for k, packed in zip(table["kind"].to_pylist(), table["data"]):
        if k == kind:
            raw, at = opener.decompress(packed.as_py()), 0
            out.append(np.empty(len(raw) // dtype.itemsize, dtype))
            for name in dtype.names:
                out[-1][name] = np.frombuffer(raw, dtype[name], len(out[-1]), at)
                at += len(out[-1]) * dtype[name].itemsize
    return np.concatenate(out)


def stretches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(minimizer hash, content hash, text number, first window, windows) of each stretch."""
    n, size = len(data), np.diff(starts)
    held = size >= length
    if not held.any():
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    up, down = powers(BASE, n), powers(UNDO, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * up, out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: n + 1 - GRAM])
    low = np.uint64((1 << 26) - 1)  # the position decides among equal grams: the first counts
    least = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    width, reach = length - GRAM + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    edge = np.zeros(n + 1, np.int32)
    np.add.at(edge, starts[:-1][held], 1)
    np.add.at(edge, starts[1:][held] - length + 1, -1)
    valid = np.cumsum(edge)[: len(least)] > 0
    new = valid.copy()
    new[1:] &= least[1:] != least[:-1]
    new[starts[:-1][held]] = True
    first = np.flatnonzero(new)
    ends = np.append(np.flatnonzero(new | ~valid), len(least))
    until = ends[np.searchsorted(ends, first, "right")]
    window = (first & ~np.int64(low)) | (least[first] & low).astype(np.int64)
    window += (window < first) * (np.int64(low) + 1)
    stop = until + length - 1
    content = mix((sums[stop] - sums[first]) * down[first] + (stop - first).astype(np.uint64))
    text = np.searchsorted(starts, first, "right") - 1
    return grams[window], content, text, first - starts[text], until - first


def _runs(start: np.ndarray, windows: np.ndarray, length: int, size: int) -> tuple[np.ndarray, int]:
    """(whether each byte is covered, number of covered runs)."""
    edge = np.zeros(size + 1, np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + windows + length - 1, -1)
    gone = np.cumsum(edge[:-1]) > 0
    return gone, int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept): each text's bytes without those
    covered by a string of ``length`` bytes that also starts in a document with a smaller id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    nameless, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1

    def home(doc: np.ndarray) -> np.ndarray:
        return (mix(doc.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text", TOGETHER):
                gram, content, text, start, windows = stretches(*text_bytes(part["text"]), length)
                rows = np.empty(len(gram), HASHED)
                rows["gram"], rows["content"] = (gram & np.uint64(2**32 - 1)).astype("u4"), content
                rows["doc"], rows["start"], rows["windows"] = part["doc_id"].to_numpy()[text], start, windows
                # What an earlier document of this batch holds is settled here, so common stretches stay few.
                known = _later(rows)
                done, rest = rows[known], rows[~known]
                packed = [*_pack(rest, (mix(rest["gram"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64), 0),
                          *_pack(_plain(done), home(done["doc"]), 1)]
                yield from _batch(packed).to_batches()

    def settle(group: pa.Table) -> pa.Table:
        rows = _unpack(group, HASHED)
        out = [(b, 1, d) for b, k, d in zip(*(group[c].to_pylist() for c in ("bucket", "kind", "data"))) if k == 1]
        known = _later(rows)
        out += _pack(_plain(rows[known]), home(rows["doc"][known]), 1)
        rows = rows[~known]
        rows = rows[np.argsort(rows["gram"], kind="stable")]
        if len(rows):
            opens = np.flatnonzero(np.diff(rows["gram"].astype(np.int64), prepend=-1))
            own = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(rows))))
            earliest, latest = np.minimum.reduceat(rows["doc"], opens), np.maximum.reduceat(rows["doc"], opens)
            differ = (earliest != latest)[own]
            common = (np.bincount(own) > COMMON)[own]
            for kind, those in ((2, differ & ~common), (3, differ & common)):
                out += _pack(rows[those], home(rows["doc"][those]), kind)
        return _batch(out)

    marks = docs.mapInArrow(spread, PACKED).groupBy("bucket").applyInArrow(settle, PACKED).checkpoint()
    asked = marks.where("kind in (2, 3)")
    # A differing stretch takes about 17 bytes packed, 70 as text, and 900 as text of single windows.
    grown = F.octet_length("data") * F.when(F.col("kind") == 2, 5).otherwise(65)
    routes = (asked.agg(F.sum(grown)).first()[0] or 0) // STRETCH_BYTES + 1

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts by home bucket, compressed together."""
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for part in by_bytes(batch, "text", TOGETHER):
                data, starts = text_bytes(part["text"])
                doc, rows = part["doc_id"].to_numpy(), []
                to = home(doc)
                for b in np.unique(to):
                    those = np.flatnonzero(to == b)
                    size = np.diff(starts)[those]
                    head = np.concatenate([[len(those)], doc[those], size]).astype("<i8").tobytes()
                    rows.append((int(b), 0, packer.compress(head + gather_runs(data, starts[those], size).tobytes())))
                yield from _batch(rows).to_batches()

    def unbundle(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Texts by about ``TOGETHER`` bytes: the larger the table, the smaller and more its bundles."""
        opener, held, size = zstandard.ZstdDecompressor(), [], 0
        for k, packed in enumerate(table["data"], 1):
            raw = opener.decompress(packed.as_py())
            n = int(np.frombuffer(raw, "<i8", 1)[0])
            head = np.frombuffer(raw, "<i8", 2 * n, 8)
            held.append((head[:n], head[n:], np.frombuffer(raw, np.uint8, offset=8 + 16 * n)))
            size += len(raw)
            if size >= TOGETHER or k == len(table):
                doc, sizes, data = map(np.concatenate, zip(*held))
                yield doc, starts_of(sizes), data
                held, size = [], 0

    def fetch(texts: pa.Table, asked: pa.Table) -> pa.Table:
        """The bytes of the differing stretches, by minimizer."""
        whole, single = _unpack(asked, HASHED, 2), _unpack(asked, HASHED, 3)
        if not len(whole) + len(single):
            return _batch([])
        found = defaultdict(list)
        for doc, starts, data in unbundle(texts):
            by = np.argsort(doc, kind="stable")
            for rows, alone in ((whole, False), (single, True)):
                at = np.minimum(np.searchsorted(doc[by], rows["doc"]), len(doc) - 1)
                mine = doc[by][at] == rows["doc"]
                begin, rows = starts[:-1][by][at[mine]] + rows["start"][mine], rows[mine]
                for k in range(0, len(rows), FETCHED_TOGETHER):
                    _file(found, data, begin[k : k + FETCHED_TOGETHER], rows[k : k + FETCHED_TOGETHER], alone)
        return _batch([(route, 0, np.array([sum(map(len, r))], "<i8").tobytes() + b"".join(x.tobytes() for x in [*r, *t]))
                       for route, both in found.items() for r, t in [zip(*both)]])

    def _file(found: dict, data: np.ndarray, begin: np.ndarray, rows: np.ndarray, alone: bool) -> None:
        """Add stretches and their bytes to those of their routes."""
        route = mix(rows["gram"].astype(np.uint64))
        if alone:  # a row for each window, filed under its own bytes
            n = rows["windows"]
            step = np.arange(n.sum()) - np.repeat(starts_of(n)[:-1], n)
            rows, begin = np.repeat(rows, n), np.repeat(begin, n) + step
            rows["start"] += step.astype(np.int32)
            rows["windows"] = 1
            values = mix(np.arange(1, 257, dtype=np.uint64))
            route = np.zeros(len(rows), np.uint64)
            for k in range(length):
                route = route * BASE + values[data[begin + k]]
            route = mix(route)
        route, size, plain = (route % np.uint64(routes)).astype(np.int64), rows["windows"].astype(np.int64) + length - 1, _plain(rows)
        order = np.argsort(route, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(route[order])) + 1):
            found[int(route[part[0]])].append((plain[part], gather_runs(data, begin[part], size[part])))

    def expand(group: pa.Table) -> pa.Table:
        parts = [d.as_py() for d in group["data"]]
        counts = [int(np.frombuffer(d, "<i8", 1)[0]) for d in parts]
        rows = np.concatenate([np.frombuffer(d, STRETCH, n, 8) for d, n in zip(parts, counts)])
        data = np.concatenate([np.frombuffer(d, np.uint8, offset=8 + n * STRETCH.itemsize) for d, n in zip(parts, counts)])
        rows, data = shared_windows(rows, data, length)
        if not len(rows):
            return _batch([])
        starts = starts_of(rows["windows"].astype(np.int64) + length - 1)
        windows = rows["windows"].astype(np.int64)
        at = gather_runs(np.arange(len(data)), starts[:-1], windows)  # where the windows open
        doc = np.full(len(data), np.iinfo(np.int64).max)
        doc[at] = np.repeat(rows["doc"], windows)
        order, opens = repeated(data, length)
        first = np.empty(len(data), np.int64)
        first[order] = np.repeat(np.minimum.reduceat(doc[order], opens), np.diff(np.append(opens, len(data))))
        gone = first[at] < doc[at]
        own = np.repeat(np.arange(len(rows)), windows)[gone]
        start = (at[gone] - starts[own]) + rows["start"][own]
        new = np.ones(len(own), bool)
        new[1:] = (own[1:] != own[:-1]) | (start[1:] != start[:-1] + 1)
        opens = np.flatnonzero(new)
        found = np.empty(len(opens), STRETCH)
        found["doc"], found["start"] = rows["doc"][own[opens]], start[opens]
        found["windows"] = np.diff(np.append(opens, len(own)))
        return _batch(list(_pack(found, home(found["doc"]), 1)))

    def finish(texts: pa.Table, gone: pa.Table) -> pa.Table:
        rows = _unpack(gone, STRETCH, 1)
        rows = rows[np.argsort(rows["doc"], kind="stable")]
        out = []
        for docs_in, starts, data in unbundle(texts):
            a, b = (np.searchsorted(rows["doc"], docs_in, side) for side in ("left", "right"))
            for k, doc in enumerate(docs_in):
                text, mine = data[starts[k] : starts[k + 1]], rows[a[k] : b[k]]
                covered, spans = _runs(mine["start"], mine["windows"], length, len(text))
                kept = text[~covered].tobytes()
                out.append((int(doc), len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out)) or [()] * 6
        types = (*[pa.int64()] * 4, pa.string(), pa.binary())
        return pa.table({f: pa.array(c, t) for f, c, t in zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"), columns, types)})

    texts = docs.mapInArrow(bundle, PACKED)
    edges = texts.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInArrow(fetch, PACKED)
    gone = marks.where("kind = 1").union(edges.groupBy("bucket").applyInArrow(expand, PACKED))
    zero, kept = F.lit(0).cast("long"), F.col("text").cast("binary")
    return texts.groupBy("bucket").cogroup(gone.groupBy("bucket")).applyInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").union(
        nameless.select("doc_id", F.octet_length("text").cast("long"), zero, zero, F.sha2(kept, 256), kept))


def _plain(rows: np.ndarray) -> np.ndarray:
    out = np.empty(len(rows), STRETCH)
    for name in STRETCH.names:
        out[name] = rows[name]
    return out


def shared_windows(rows: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches and their bytes, cut down to the windows whose hashes other documents have too.
    The rest can't repeat: most stretches under one minimizer differ beside it by chance."""
    windows = rows["windows"].astype(np.int64)
    at = gather_runs(np.arange(len(data)), starts_of(windows + length - 1)[:-1], windows)
    own = np.repeat(np.arange(len(rows)), windows)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = (sums[at + length] - sums[at]) * powers(UNDO, len(data))[at]
    order = np.argsort(hashes)
    hashes, doc = hashes[order], rows["doc"][own[order]]
    new = np.ones(len(order), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    opens = np.flatnonzero(new)
    shared = np.empty(len(order), bool)
    shared[order] = (np.minimum.reduceat(doc, opens) != np.maximum.reduceat(doc, opens))[np.cumsum(new) - 1]
    found = np.flatnonzero(shared)
    kept, first, n = np.unique(own[found], return_index=True, return_counts=True)
    begin, last = at[found[first]], at[found[first + n - 1]]
    out = rows[kept]
    out["start"] += (begin - starts_of(windows + length - 1)[kept]).astype(np.int32)
    out["windows"] = last - begin + 1
    return out, gather_runs(data, begin, last - begin + length)


def _later(rows: np.ndarray) -> np.ndarray:
    """Whether an earlier document has the same stretch."""
    order = np.lexsort((rows["doc"], rows["content"], rows["gram"]))
    if not len(order):
        return np.zeros(0, bool)
    gram, content, doc = rows["gram"][order], rows["content"][order], rows["doc"][order]
    new = np.ones(len(order), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (content[1:] != content[:-1])
    out = np.empty(len(order), bool)
    out[order] = doc != doc[new][np.cumsum(new) - 1]
    return out
