"""Landed JSON files in both layouts, read in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import os

from snapcast.sources.landed import read_json_files
from snapcast.streaming import ingest


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_both_layouts(spark, tmp_path):
    # Made-up landed files for the test.
    root = str(tmp_path / "landing")
    _write(root, "c001/streams/streams_20260202_001500.json", '[{"id":"s1"}]')
    _write(root, "collector=c002/entity=users/stamp=20260202_003000/part-0.txt", "[]")
    _write(root, "notes/readme.txt", "not a landed file")
    rows = {r.source_file: r for r in read_json_files(spark, root).collect()}
    assert set(rows) == {"c001/streams/streams_20260202_001500.json", "c002/users/users_20260202_003000.json"}
    s = rows["c001/streams/streams_20260202_001500.json"]
    assert (s.table_name, s.loaded_at, s.size_bytes, s.raw_json) == (
        "streams", dt.datetime(2026, 2, 2, 0, 15), 13, '[{"id":"s1"}]')


def test_stream_ingest_of_files_is_exactly_once(spark, tmp_path):
    from snapcast.sources import raw_tables

    root = str(tmp_path / "landing")
    wh, ck = str(tmp_path / "wh"), str(tmp_path / "ck")
    _write(root, "c001/streams/streams_20260202_001500.json", '[{"id":"s1"}]')
    ingest.run_ingest(ingest.json_file_stream(spark, root), wh, ck)
    _write(root, "c001/streams/streams_20260202_003000.json", "[{")  # made-up truncated upload
    _write(root, "c001/users/users_20260202_003000.json", "[]")
    ingest.run_ingest(ingest.json_file_stream(spark, root), wh, ck)
    ingest.run_ingest(ingest.json_file_stream(spark, root), wh, ck)
    assert sorted((r.table_name, r.records) for r in raw_tables.stored_loads(spark, wh).collect()) == [
        ("streams", 1), ("users", 0)]
    assert spark.read.parquet(raw_tables.quarantine_path(wh)).count() == 1
