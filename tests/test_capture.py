"""Page unpacking, lookup batching and snapshot file round trips."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from snapcast.sources import capture

T = dt.datetime(2026, 2, 2)


def _pages(spark, pages):
    rows = [(cid, page, T + dt.timedelta(seconds=i), json.dumps(body))
            for i, (cid, page, body) in enumerate(pages)]
    return spark.createDataFrame(rows, "capture_id string, page int, fetched_at timestamp_ntz, body string")


def _recs(prefix, n):
    # Made-up stream records for the test.
    return [{"id": f"{prefix}{i}", "user_id": f"u{i}", "game_id": "g1", "viewer_count": i} for i in range(n)]


def test_target_stops_after_page_that_reaches_it(spark):
    pages = _pages(spark, [
        ("c-20260202_000000", 0, {"data": _recs("a", 3), "pagination": {"cursor": "x"}}),
        ("c-20260202_000000", 1, {"data": _recs("b", 3), "pagination": {"cursor": "y"}}),
        ("c-20260202_000000", 2, {"data": _recs("c", 3), "pagination": {"cursor": "z"}}),
    ])
    rows = capture.unpack_pages(pages, target=5).collect()
    assert len(rows) == 6 and {r.page for r in rows} == {0, 1}


def test_empty_page_with_cursor_and_missing_cursor(spark):
    pages = _pages(spark, [
        ("c-20260202_000000", 0, {"data": [], "pagination": {"cursor": "x"}}),
        ("c-20260202_000000", 1, {"data": _recs("b", 2)}),
        ("c-20260202_000000", 2, {"data": _recs("c", 2), "pagination": {}}),
        ("c-20260202_000000", 1, {"data": _recs("b", 2)}),  # a retried page stored twice
    ])
    rows = capture.unpack_pages(pages).collect()
    assert sorted((r.page, r.position) for r in rows) == [(1, 0), (1, 1)]
    audit = capture.page_audit(pages).collect()[0]
    assert (audit.stored_rows, audit.pages, audit.repeated_pages) == (4, 3, 1)
    assert (audit.records_all, audit.records_kept, audit.pages_without_cursor) == (4, 2, 2)


def test_max_pages(spark):
    pages = _pages(spark, [("c-20260202_000000", p, {"data": _recs(f"p{p}", 1), "pagination": {"cursor": "x"}})
                           for p in range(12)])
    assert capture.unpack_pages(pages, max_pages=10).count() == 10


def test_lookup_batches_never_exceed_100(spark):
    ids = spark.createDataFrame([("c", "user", f"u{i:03d}") for i in range(250)] * 2,
                                "capture_id string, kind string, id string")
    b = capture.lookup_batches(ids, ["capture_id", "kind"])
    sizes = sorted(r["count"] for r in b.groupBy("batch").count().collect())
    assert sizes == [50, 100, 100]
    assert b.select("id").distinct().count() == 250


def test_batched_lookup_calls_fetch_per_batch(spark):
    ids = spark.createDataFrame([("c", "user", f"u{i:03d}") for i in range(250)],
                                "capture_id string, kind string, id string")
    batches = capture.lookup_batches(ids, ["capture_id", "kind"])

    def fetch(kind, keys):
        assert len(keys) <= 100
        return [json.dumps({"id": k, "calls": len(keys)}) for k in keys if k != "u007"]

    out = capture.batched_lookup(batches, fetch).collect()
    assert len(out) == 249
    assert sorted({json.loads(r.element)["calls"] for r in out}) == [50, 100]


def test_written_files_round_trip_and_overwrite(spark, tmp_path):
    files = spark.createDataFrame([
        ("c000-20260202_000000", "streams", '[{"id":"s1"},{"id":"s1"}]'),
        ("c000-20260202_000000", "users", "[]"),
    ], "capture_id string, entity string, text string")
    root = str(tmp_path / "landing")
    capture.write_snapshot_files(files, root)
    capture.write_snapshot_files(files.where(F.col("entity") == "streams"), root)
    back = {r.source_file: r.text for r in capture.read_snapshot_files(spark, root).collect()}
    assert back == {
        "c000/streams/streams_20260202_000000.json": '[{"id":"s1"},{"id":"s1"}]',
        "c000/users/users_20260202_000000.json": "[]",
    }
    ids = capture.read_snapshot_files(spark, root).select(capture.file_ids(F.col("text")).alias("ids"))
    assert sorted(tuple(r.ids) for r in ids.collect()) == [(), ("s1",)]
