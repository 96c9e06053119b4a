"""Tables that last between runs: daily refreshes, repairs, and runs that stop half-way.

Streams, users and file texts are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapcast.operators import stored
from snapcast.plans import audience, daily, repair
from snapcast.plans.marts import DATE_COL
from snapcast.session import configure
from snapcast.sources import capture
from conftest import landed, stream, ts

NOW = dt.datetime(2026, 3, 1)


def feeds(spark, streams, users=(), games=()):
    out = None
    for feed, rows in (("streams", streams), ("users", users), ("games", games)):
        part = landed(spark, list(rows)).withColumn("table_name", F.lit(feed))
        out = part if out is None else out.unionByName(part)
    return out


def name(day, time, feed="streams"):
    return f"c/{feed}/{feed}_202602{day:02d}_{time}.json"


def history(spark):
    """Two days; the streamer is renamed on the second, which also has an unreadable file."""
    return feeds(
        configure(spark),
        [(name(1, "100000"), "2026-02-01 10:00:01", [stream("s1", "u1", "g1", 5)]),
         (name(2, "100000"), "2026-02-02 10:00:01", [stream("s1", "u1", "g1", 7), stream("s2", "u2", "g1", 3)]),
         (name(2, "101500"), "2026-02-02 10:15:01", '[{"id":')],
        [(name(1, "100000", "users"), "2026-02-01 10:00:02", [{"id": "u1", "display_name": "Old"}]),
         (name(2, "100000", "users"), "2026-02-02 10:00:02", [{"id": "u1", "display_name": "New"}])],
        [(name(1, "100000", "games"), "2026-02-01 10:00:02", [{"id": "g1", "name": "Chess"}])])


def published(spark, root):
    return sorted((str(r["run_day"]), r["report"], r["position"], r["name"], r["value"]) for r in daily.read_reports(spark, root).collect())


DAY_1 = [("2026-02-01", "popular_games", 1, "Chess", 1), ("2026-02-01", "top_streamers", 1, "Old", 5)]
DAY_2 = [("2026-02-02", "popular_games", 1, "Chess", 2), ("2026-02-02", "top_streamers", 1, "New", 12)]


def test_another_process_adds_only_the_new_day(spark, tmp_path):
    root, files = str(tmp_path / "warehouse"), str(tmp_path / "files")
    rows = history(spark)
    assert daily.refresh(spark, rows, root, dt.date(2026, 2, 1), NOW)
    assert published(spark, root) == DAY_1
    before = {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet") if "2026-02-01" in str(p)}
    rows.write.parquet(files)
    code = f"""
import datetime as dt
from pyspark.sql import SparkSession
from snapcast.plans import daily
from snapcast.session import configure
spark = configure(SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
                  .config("spark.checkpoint.dir", {str(tmp_path / "shared")!r}).config("spark.sql.warehouse.dir", {str(tmp_path / "tables")!r}).getOrCreate())
rows = spark.read.parquet({files!r})
changed = [daily.refresh(spark, rows, {root!r}, day, dt.datetime(2026, 3, 1)) for day in daily.days_of(rows)]
assert changed == [False, True], changed
"""
    subprocess.run([sys.executable, "-c", code], cwd=Path(__file__).resolve().parents[1], env=os.environ, check=True)
    assert published(spark, root) == DAY_1 + DAY_2
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
    assert stored.read_stored(spark, f"{root}/checks", daily.CHECKS).groupBy("run_day").count().collect()[0]["count"] == 14


def test_a_refresh_that_stops_half_way_is_repeated(spark, tmp_path, monkeypatch):
    root, rows = str(tmp_path), history(spark)
    day = dt.date(2026, 2, 1)
    with monkeypatch.context() as m:
        m.setattr(daily, "current_reports", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.refresh(spark, rows, root, day, NOW)
    assert published(spark, root) == []
    assert daily.refresh(spark, rows, root, day, NOW) and not daily.refresh(spark, rows, root, day, NOW)
    assert published(spark, root) == DAY_1 and daily.read_fact(spark, root).count() == 1


def test_repair_loses_nothing_when_it_stops(spark, tmp_path, monkeypatch):
    spark, path = configure(spark), str(tmp_path / "fact")
    one, two = [stream("s1", "u1", "g1", 5)], [stream("s1", "u1", "g1", 6), stream(None, "u2", "g1", 1)]
    raw = landed(spark, [
        (name(1, "100000"), "2026-02-01 10:00:00", one),
        (name(1, "101500"), "2026-02-01 10:15:00", two), (name(1, "101500"), "2026-02-01 10:15:00", two),  # a copy
        (name(1, "100000"), "2026-02-01 12:00:00", one),  # loaded again
        (name(2, "000000"), "2026-02-02 00:00:00", two)])
    built = dt.datetime(2026, 2, 3)
    old = daily.marts.for_storage(daily.marts.fact_rows(daily.staging.stg_streams(raw, "source_file"), built, "source_file"))
    old = old.where((F.col("snapshot_timestamp") != ts("2026-02-01 10:15:00")) | F.col("stream_id").isNotNull())
    stored.replace_partitions(old, path, DATE_COL, [])

    def rows():
        return sorted((str(r["snapshot_timestamp"]), str(r["stream_id"]), str(r["built_at"])[:10])
                      for r in stored.read_stored(spark, path, daily.FACT).collect())

    before = rows()
    with monkeypatch.context() as m:
        m.setattr(stored, "switch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repair.repair_fact(spark, path, raw, NOW)
    assert rows() == before
    report = {str(r[0]): tuple(r)[1:] for r in repair.repair_fact(spark, path, raw, NOW).collect()}
    assert report == {"2026-02-01 10:00:00": (1, 1, 0, 0), "2026-02-01 10:15:00": (1, 2, 1, 0),
                      "2026-02-01 12:00:00": (1, 0, 0, 1), "2026-02-02 00:00:00": (2, 2, 0, 0)}
    assert rows() == [("2026-02-01 10:00:00", "s1", "2026-02-03"), ("2026-02-01 10:15:00", "None", "2026-03-01"),
                      ("2026-02-01 10:15:00", "s1", "2026-02-03"), ("2026-02-02 00:00:00", "None", "2026-02-03"),
                      ("2026-02-02 00:00:00", "s1", "2026-02-03")]
    _, folders = stored.current(spark, path)
    assert all(r[3] == r[4] == 0 for r in repair.repair_fact(spark, path, raw, NOW).collect())
    assert stored.current(spark, path)[1] == folders


def test_only_one_of_two_writers_wins(spark, tmp_path):
    path = str(tmp_path)
    version, _ = stored.current(spark, path)
    stored.switch(spark, path, version, stored.write_folder(spark.range(3), path))
    with pytest.raises(RuntimeError):
        stored.switch(spark, path, version, [])
    assert stored.read_stored(spark, path, "id long").count() == 3


def test_names_are_those_of_the_time(spark):
    versions = [("u1", "A", "2026-02-01 10:00:00", "2026-02-01 12:00:00"), ("u1", "A2", "2026-02-01 12:00:00", "2026-02-01 12:00:00"),
                ("u1", None, "2026-02-01 12:00:00", "2026-02-04 00:00:00"), ("u1", "C", "2026-02-04 00:00:00", None), ("", "Blank", "2026-02-09 00:00:00", None)]
    history = spark.createDataFrame([(k, v, ts(a), b and ts(b)) for k, v, a, b in versions],
                                    "user_id string, display_name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    want = [("u1", "2026-01-01 00:00:00", "A"), ("u1", "2026-02-01 11:59:59", "A"), ("u1", "2026-02-01 12:00:00", None), ("u1", "2026-02-03 09:00:00", None),
            ("u1", "2026-02-04 00:00:00", "C"), ("u1", "2026-03-04 00:00:00", "C"), ("u1", "2026-03-04 00:00:00", "C"),
            ("u2", "2026-02-01 10:00:00", None), (None, "2026-02-01 10:00:00", None), ("", "2026-02-01 10:00:00", "Blank")]
    rows = spark.createDataFrame([(k, ts(t), n) for k, t, n in want], "user_id string, snapshot_timestamp timestamp_ntz, want string")
    got = audience.names_at(rows, "user_id", history, "display_name", "got").collect()
    assert len(got) == len(want) and all(r["want"] == r["got"] for r in got)


def test_a_failed_lookup_leaves_no_file_of_its_capture(spark, tmp_path):
    rows = [(f"c-20260202_00{m}000", 0, 0, f"s{m}", f"u{m}", "g1", json.dumps({"id": f"s{m}"})) for m in (0, 1)]
    records = spark.createDataFrame(rows, "capture_id string, page int, position int, stream_id string, user_id string, game_id string, element string")

    def fetch(kind, ids):
        if "u1" in ids:
            raise TimeoutError("no answer")
        return [json.dumps({"id": i}) for i in ids]

    batches = capture.lookup_batches(capture.capture_ids(records), ["capture_id", "kind"])
    failed = capture.publish_captures(records, capture.batched_lookup(batches, fetch), str(tmp_path))
    assert [tuple(r) for r in failed.collect()] == [("c-20260202_001000", "user", "TimeoutError: no answer")]
    with pytest.raises(RuntimeError, match="c-20260202_001000"):
        capture.require_no_failures(failed)
    files = {r["source_file"] for r in capture.read_snapshot_files(spark, str(tmp_path)).collect()}
    assert files == {f"c/{e}/{e}_20260202_000000.json" for e in capture.ENTITIES}
