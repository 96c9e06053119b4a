"""Streaming jobs: micro-batch boundaries and restarts never change the result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snapcast.operators.merge import read_table
from snapcast.operators.stored import add_rows
from snapcast.plans import analytics, marts, monitoring, reports, staging
from snapcast.sources import raw_tables
from snapcast.sources.landed import read_landed
from snapcast.streaming import ingest, maintained


def _split(spark, tables_dir, feed, folder, parts):
    """Write a landed table as ``parts`` files in load order, so the stream sees
    them arrive one after another."""
    rows = read_landed(spark, tables_dir, feed).orderBy("loaded_at", "source_file").collect()
    n = max(1, -(-len(rows) // parts))
    names = []
    for i in range(0, len(rows), n):
        name = f"{feed}-{i // n:03d}.parquet"
        part = spark.createDataFrame(rows[i:i + n], raw_tables.LANDED_SCHEMA)
        part.coalesce(1).write.parquet(os.path.join(folder, "staging", name))
        names.append(name)
    return names


def _release(folder, names):
    """Move written files into the watched folder (a file lands atomically)."""
    for name in names:
        src = os.path.join(folder, "staging", name)
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, part), os.path.join(folder, "watched", name))


@pytest.fixture()
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


def _feed_paths(folder, feeds):
    return {f: (os.path.join(folder, "watched"), f"{f}-*.parquet") for f in feeds}


def test_snapshot_summary_survives_restart(spark, small, tmp_path):
    folder = str(tmp_path)
    os.makedirs(os.path.join(folder, "watched"))
    names = _split(spark, small, "streams", folder, 4)
    root = str(tmp_path / "out")
    paths = _feed_paths(folder, ["streams"])
    _release(folder, names[:2])
    stream = ingest.landed_stream(spark, paths, max_files_per_trigger=1).drop("table_name")
    maintained.maintain_snapshot_summary(stream, root)
    _release(folder, names[2:])
    stream = ingest.landed_stream(spark, paths, max_files_per_trigger=1).drop("table_name")
    maintained.maintain_snapshot_summary(stream, root)
    got = sorted(tuple(r) for r in maintained.read_snapshot_summary(spark, root).collect())
    want = sorted(tuple(r) for r in analytics.snapshot_summary(
        staging.stg_streams(read_landed(spark, small, "streams"))).collect())
    assert got == want


def test_top_streamers_and_checks_match_batch(spark, small, tmp_path):
    folder = str(tmp_path)
    os.makedirs(os.path.join(folder, "watched"))
    names = _split(spark, small, "streams", folder, 3) + _split(spark, small, "users", folder, 3)
    _release(folder, names)
    paths = _feed_paths(folder, ["streams", "users"])
    root = str(tmp_path / "top")
    maintained.maintain_top_streamers(ingest.landed_stream(spark, paths, max_files_per_trigger=2), root)
    got = [tuple(r) for r in maintained.read_top_streamers(spark, root).collect()]
    raw_s, raw_u = read_landed(spark, small, "streams"), read_landed(spark, small, "users")
    fact = marts.fact_rows(staging.stg_streams(raw_s), None)
    want = [tuple(r) for r in reports.top_streamers(fact, staging.stg_users(raw_u)).collect()]
    assert got == want

    qroot = str(tmp_path / "checks")
    maintained.maintain_quality_counts(
        ingest.landed_stream(spark, _feed_paths(folder, ["streams"]), max_files_per_trigger=1).drop("table_name"),
        qroot)
    counts = {r.column_names: r.violations for r in maintained.read_quality_counts(spark, qroot).collect()}
    stg = staging.stg_streams(raw_s)
    assert counts["viewer_count"] == stg.where(F.col("viewer_count").isNull()).count()
    assert counts["stream_id,snapshot_timestamp"] == 0


def test_ingest_and_fact_stream_exactly_once(spark, small, tmp_path):
    folder = str(tmp_path)
    os.makedirs(os.path.join(folder, "watched"))
    names = _split(spark, small, "streams", folder, 4)
    paths = _feed_paths(folder, ["streams"])
    root, ck = str(tmp_path / "wh"), str(tmp_path / "ck")
    fact, fck = str(tmp_path / "fact"), str(tmp_path / "fck")
    for chunk in (names[:1], names[1:3], names[3:], []):
        _release(folder, chunk)
        ingest.run_ingest(ingest.landed_stream(spark, paths, max_files_per_trigger=1), root, ck)
        maintained.stream_fact(ingest.landed_stream(spark, paths, max_files_per_trigger=1).drop("table_name"),
                               fact, fck)
    landed = read_landed(spark, small, "streams").withColumn("table_name", F.lit("streams"))
    want = sorted(tuple(r) for r in monitoring.accepted_loads(landed).collect())
    got = sorted(tuple(r) for r in raw_tables.stored_loads(spark, root).collect())
    assert got == want
    want_keys = sorted(r.stream_snapshot_id for r in
                       marts.fact_rows(staging.stg_streams(read_landed(spark, small, "streams")), None).collect())
    got_keys = sorted(r.stream_snapshot_id for r in read_table(spark, fact).collect())
    assert got_keys == want_keys


def test_fact_batch_replay_repairs_partial_write(spark, small, tmp_path):
    raw = read_landed(spark, small, "streams").orderBy("loaded_at")
    rows = raw.collect()
    first = spark.createDataFrame(rows[: len(rows) // 2], raw.schema)
    second = spark.createDataFrame(rows[len(rows) // 2:], raw.schema)
    path = str(tmp_path / "fact")
    maintained.advance_fact(first, 0, path)
    maintained.advance_fact(second, 1, path)
    once = sorted(r.stream_snapshot_id for r in read_table(spark, path).collect())
    # Replaying batch 1 (as after a crash between write and checkpoint commit).
    maintained.advance_fact(second, 1, path)
    assert sorted(r.stream_snapshot_id for r in read_table(spark, path).collect()) == once
    # A half-written batch: drop part of batch 1's rows, then replay it.
    t = read_table(spark, path)
    partial = t.where((F.col("batch_id") == 0) | (F.hash("stream_snapshot_id") % 2 == 0))
    broken = str(tmp_path / "broken")
    add_rows(partial, broken, "snapshot_date")
    maintained.advance_fact(second, 1, broken)
    assert sorted(r.stream_snapshot_id for r in read_table(spark, broken).collect()) == once


def test_capture_summary_counts_a_late_reload_once(spark, tmp_path):
    from conftest import landed

    # Made-up loads for the test: one file, then its reload a day later.
    first = landed(spark, [("c/streams/streams_20260202_000000.json", "2026-02-02 00:05:00", "[1,2,3]")])
    reload = landed(spark, [("c/streams/streams_20260202_000000.json", "2026-02-03 00:05:00", "[1]")])
    folder = str(tmp_path)
    os.makedirs(os.path.join(folder, "watched"))
    for name, df in (("streams-000.parquet", first), ("streams-001.parquet", reload)):
        df.coalesce(1).write.parquet(os.path.join(folder, "staging", name))
    paths = _feed_paths(folder, ["streams"])
    root = str(tmp_path / "live")
    _release(folder, ["streams-000.parquet"])
    maintained.maintain_capture_summary(ingest.landed_stream(spark, paths), root)
    _release(folder, ["streams-001.parquet"])
    maintained.maintain_capture_summary(ingest.landed_stream(spark, paths), root)
    maintained.maintain_capture_summary(ingest.landed_stream(spark, paths), root)
    row = maintained.read_capture_summary(spark, root).collect()
    assert [(r.records, r.loads, str(r.first_loaded_at)) for r in row] == [(3, 2, "2026-02-02 00:05:00")]


def test_late_user_file_renames_history(spark, tmp_path):
    from conftest import landed, stream

    # Made-up loads for the test.
    streams = landed(spark, [
        (f"c/streams/streams_2026020{d}_000000.json", f"2026-02-0{d} 00:05:00", [stream(f"s{d}", "u1", "g1", 10 * d)])
        for d in (2, 3, 4)
    ])
    old = landed(spark, [("c/users/users_20260202_000000.json", "2026-02-02 00:05:00",
                          [{"id": "u1", "display_name": "Old"}])])
    new = landed(spark, [("c/users/users_20260205_000000.json", "2026-02-05 00:05:00",
                          [{"id": "u1", "display_name": "New"}])])
    folder = str(tmp_path)
    os.makedirs(os.path.join(folder, "watched"))
    for name, df in (("streams-000.parquet", streams), ("users-000.parquet", old), ("users-001.parquet", new)):
        df.coalesce(1).write.parquet(os.path.join(folder, "staging", name))
    paths = _feed_paths(folder, ["streams", "users"])
    root = str(tmp_path / "live")
    _release(folder, ["streams-000.parquet", "users-000.parquet"])
    maintained.maintain_top_streamers(ingest.landed_stream(spark, paths), root)
    assert [tuple(r) for r in maintained.read_top_streamers(spark, root).collect()] == [("Old", 90, 3)]
    _release(folder, ["users-001.parquet"])
    maintained.maintain_top_streamers(ingest.landed_stream(spark, paths), root)
    assert [tuple(r) for r in maintained.read_top_streamers(spark, root).collect()] == [("New", 90, 3)]
