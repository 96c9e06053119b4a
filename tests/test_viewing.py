"""Hours watched, returning streamers and related games, worked out by hand.

Streams and users are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapcast.plans import monitoring, viewing
from snapcast.plans.staging import stg_streams
from snapcast.session import configure
from conftest import landed, stream

FIRST, THIRD = dt.date(2026, 2, 1), dt.date(2026, 2, 3)


def name(day, time, collector="c"):
    return f"{collector}/streams/streams_202602{day:02d}_{time}.json"


def captured(spark):
    """Three captures of one collector, five minutes and then days apart, and one of another."""
    first = [stream("s1", "u1", "g1", 12), stream("s2", "u2", "", None), stream("s1", "u1", "g9", 99)]
    return viewing.captured_streams(landed(configure(spark), [
        (name(1, "100000"), "2026-02-01 10:00:01", '[{"id":'),  # cut off, and loaded whole later
        (name(1, "100000"), "2026-02-01 18:00:00", first),
        (name(1, "100000"), "2026-02-01 18:00:00", first),
        (name(1, "100000"), "2026-02-04 00:00:00", [stream("s8", "u8", "g8", 1)]),
        (name(1, "100500"), "2026-02-01 10:05:01", "broken"),
        (name(3, "235959"), "2026-02-04 00:00:30", [stream("s3", "u1", "g1", 4), stream("s4", "u3", None, 8)]),
        (name(3, "120000", "d"), "2026-02-03 12:00:01", []),
        ("c/streams/unnamed.json", "2026-02-03 12:00:01", [stream("s7", "u7", "g7", 1)]),
    ]))


def test_hours_follow_captures_not_loads(spark):
    got = {tuple(r[:3]): tuple(r[3:]) for r in viewing.hours_watched(captured(spark)).collect()}
    assert got == {
        (FIRST, "u1", "g1"): (300 / 3600, 1.0),  # until the unreadable file five minutes later
        (FIRST, "u2", ""): (300 / 3600, None),
        (THIRD, "u1", "g1"): (0.25, 1.0),
        (THIRD, "u3", None): (0.25, 2.0),
    }


def test_cohorts_have_a_row_for_every_later_day(spark):
    rows = captured(spark)
    extra = rows.limit(1).select(F.lit(dt.datetime(2026, 2, 5)).cast("timestamp_ntz").alias("capture_time"), F.lit(900).cast("bigint").alias("seconds"),
                                 F.lit("s9").alias("stream_id"), F.lit("u3").alias("user_id"), "game_id", "viewer_count")
    got = sorted(tuple(r) for r in viewing.streamer_retention(rows.unionByName(extra)).collect())
    fifth = dt.date(2026, 2, 5)
    assert got == [(FIRST, FIRST, 2, 2, 1.0), (FIRST, THIRD, 2, 1, 0.5), (FIRST, fifth, 2, 0, 0.0),
                   (THIRD, THIRD, 1, 1, 1.0), (THIRD, fifth, 1, 1, 1.0)]


def test_games_are_related_by_shared_streamers(spark):
    played = {"u1": ["a", "b", "c"], "u2": ["a", "b"], "u3": ["b", "a"], "u4": ["a"], "u5": ["", "c"], None: ["c", "d"]}
    records = [stream(f"{u}-{g}", u, g, 1) for u, games in played.items() for g in games]
    staged = stg_streams(landed(configure(spark), [
        (name(1, "100000"), "2026-02-01 10:00:01", records), (name(1, "100000"), "2026-02-02 10:00:01", records)]))
    got = sorted(tuple(r) for r in viewing.related_games(staged).collect())
    assert got == [("a", "b", 4, 3, 3, 0.75), ("a", "c", 4, 2, 1, 0.2), ("b", "c", 3, 2, 1, 0.25)]


def stored(spark, folder):
    """A capture read from a file, which Spark takes for as small as its records are compressed."""
    rows = landed(configure(spark), [(name(1, "100000"), "2026-02-01 10:00:01", [stream("s1", "u1", "g1", 12)])])
    rows.write.parquet(str(folder / "streams"))
    return spark.read.parquet(str(folder / "streams"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hours_watched_broadcasts_no_records(spark, tmp_path):
    found = plan(viewing.hours_watched(viewing.captured_streams(stored(spark, tmp_path))))
    assert "SortMergeJoin" in found and "Broadcast" not in found


def test_streamer_retention_broadcasts_no_records(spark, tmp_path):
    found = plan(viewing.streamer_retention(viewing.captured_streams(stored(spark, tmp_path))))
    assert "SortMergeJoin [source_file" in found


def test_streamer_retention_broadcasts_nothing_while_it_runs(spark, tmp_path):
    found = viewing.streamer_retention(viewing.captured_streams(stored(spark, tmp_path)))
    assert [tuple(r) for r in found.collect()] == [(FIRST, FIRST, 1, 1, 1.0)]
    assert "isFinalPlan=true" in plan(found) and "Broadcast" not in plan(found)


def test_lookup_coverage_broadcasts_no_ids(spark, tmp_path):
    rows = stored(spark, tmp_path).withColumn("table_name", F.lit("streams"))
    assert "SortMergeJoin [collector" in plan(monitoring.lookup_coverage(rows))
