"""Dirty inputs: odd values, empty and unreadable files, NULL keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import landed, stream, ts
from snapcast.plans import analytics, checks_raw, marts, staging
from snapcast.plans.checks_raw import StrictTypeError, enforce_types, strict_type_failures
from snapcast.sources import raw_tables


def test_typed_reading_of_odd_values(spark):
    # Made-up records for the test, with deliberately malformed values.
    recs = [
        {"id": 12, "user_id": None, "viewer_count": "1234", "started_at": "2026-02-01T22:59:37+02:00",
         "is_mature": "true", "extra": [1, 2]},
        {"id": "a", "viewer_count": 12.5, "started_at": "2026-02-01T22:59:37Z", "is_mature": True},
        {"id": "b", "viewer_count": "n/a", "started_at": "soon"},
        {"id": "c", "viewer_count": -12.5, "title": "  spaced  "},
        {"id": "d", "viewer_count": 12.0, "game_id": "", "language": "ES"},
        {"id": "e"},
    ]
    raw = landed(spark, [("c/streams/streams_20260202_000000.json", "2026-02-02 00:00:00.123456", recs)])
    rows = {r.stream_id: r for r in staging.stg_streams(raw).collect()}
    assert rows["12"].viewer_count == 1234
    assert rows["12"].user_id is None
    assert rows["12"].started_at_timestamp == ts("2026-02-01 20:59:37")
    assert rows["12"].is_mature is None
    assert rows["a"].viewer_count == 13 and rows["a"].is_mature is True
    assert rows["b"].viewer_count is None and rows["b"].started_at_timestamp is None
    assert rows["c"].viewer_count == -13 and rows["c"].stream_title == "  spaced  "
    assert rows["d"].viewer_count == 12 and rows["d"].game_id == "" and rows["d"].language == "ES"
    assert rows["e"].viewer_count is None
    assert {r.snapshot_timestamp for r in rows.values()} == {ts("2026-02-02 00:00:00.123")}


def test_unreadable_and_empty_files_give_no_rows(spark):
    # Made-up files for the test: a cut-off upload, an empty capture, an object.
    raw = landed(spark, [
        ("c/streams/streams_20260202_000000.json", "2026-02-02 00:00:00", [stream("s1", "u1", "g1", 5)]),
        ("c/streams/streams_20260202_001500.json", "2026-02-02 00:15:00", "[{\"id\":\"s2\""),
        ("c/streams/streams_20260202_003000.json", "2026-02-02 00:30:00", "[]"),
        ("c/streams/streams_20260202_004500.json", "2026-02-02 00:45:00", "{\"data\":[]}"),
    ])
    assert [r.stream_id for r in staging.stg_streams(raw).collect()] == ["s1"]
    assert staging.unreadable_loads(raw).count() == 2
    # The newest snapshot is the newest one with records, not the empty file.
    assert marts.newest_snapshot(raw) == ts("2026-02-02 00:00:00")


def test_null_keys_group_together(spark):
    raw = landed(spark, [
        ("c/users/users_1.json", "2026-02-02 00:00:00",
         [{"login": "x"}, {"login": "y"}, {"id": "u1", "description": "old"}]),
        ("c/users/users_2.json", "2026-02-02 01:00:00", [{"id": "u1", "description": None}]),
    ])
    users = staging.stg_users(raw).collect()
    assert sorted((r.user_id is None) for r in users) == [False, True]
    u1 = [r for r in users if r.user_id == "u1"][0]
    assert u1.description is None  # a newer NULL replaces the older value


def test_repeated_copies_do_not_inflate_counts(spark):
    recs = [stream("s1", "u1", "g1", 5), stream("s1", "u1", "g1", 6)]
    load = ("c/streams/streams_1.json", "2026-02-02 00:00:00", recs)
    raw = landed(spark, [load, load])
    dup = checks_raw.repeated_stream_snapshots(raw).collect()
    assert [(r.stream_id, r.occurrences) for r in dup] == [("s1", 2)]
    assert staging.stg_streams(raw).count() == 1


def test_strict_type_check_and_modes(spark, tmp_path):
    # Made-up records for the test, with deliberately mistyped values.
    raw = landed(spark, [("c/streams/streams_1.json", "2026-02-02 00:00:00", [
        {"id": "a", "viewer_count": "n/a", "started_at": "2026-02-01T00:00:00Z", "is_mature": False},
        {"id": "b", "viewer_count": "12", "started_at": 5, "is_mature": "yes"},
        {"id": "c", "viewer_count": None},
    ])])
    fails = {(r.position, r.field, r.raw_value) for r in strict_type_failures(raw).collect()}
    assert fails == {(0, "viewer_count", '"n/a"'), (1, "started_at", "5"), (1, "is_mature", '"yes"')}
    with pytest.raises(StrictTypeError):
        enforce_types(strict_type_failures(raw), strict=True)
    enforce_types(strict_type_failures(raw), strict=False, quarantine=str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "q")).count() == 3


def test_ingest_is_idempotent_and_quarantines(spark, tmp_path):
    # Made-up loads for the test, including a deliberately truncated file.
    rows = [
        ("c/streams/streams_1.json", "2026-02-02 00:00:00", [stream("s1", "u1", "g1", 5)]),
        ("c/streams/streams_1.json", "2026-02-02 00:00:00", [stream("s1", "u1", "g1", 5)]),
        ("c/streams/streams_1.json", "2026-02-03 00:00:00", [stream("s1", "u1", "g1", 5)]),
        ("c/streams/streams_2.json", "2026-02-02 00:15:00", "[{"),
        ("c/streams/streams_3.json", "2026-02-02 00:30:00", "[]"),
    ]
    df = landed(spark, rows).withColumn("table_name", F.lit("streams"))
    root = str(tmp_path / "wh")
    raw_tables.ingest(spark, df, root)
    raw_tables.ingest(spark, df, root)
    stored = raw_tables.stored_loads(spark, root).collect()
    assert len(stored) == 3  # two loads of file 1 and the empty file
    assert spark.read.parquet(raw_tables.quarantine_path(root)).count() == 1


def test_hourly_profile_counts_all_null_snapshot_as_zero(spark):
    raw = landed(spark, [
        ("c/streams/streams_1.json", "2026-02-02 10:00:00", [stream("s1", "u1", "g1", None)]),
        ("c/streams/streams_2.json", "2026-02-02 10:30:00", [stream("s1", "u1", "g1", 10)]),
    ])
    row = analytics.hourly_viewer_profile(staging.stg_streams(raw)).collect()[0]
    assert (row.hour, row.snapshots, row.avg_total_viewers, row.max_total_viewers) == (10, 2, 5.0, 10)


def test_newest_snapshot_widens_past_empty_newest_files(spark):
    # Made-up loads for the test: the newest files are empty or truncated.
    rows = [("c/streams/streams_old.json", "2026-02-01 00:00:00", [stream("s1", "u1", "g1", 5)])]
    rows += [(f"c/streams/streams_{i}.json", f"2026-02-02 0{i}:00:00", "[]" if i % 2 else "[{") for i in range(9)]
    raw = landed(spark, rows)
    assert marts.newest_snapshot(raw, probe=2) == ts("2026-02-01 00:00:00")
    assert marts.newest_snapshot(raw.where("source_file like '%_1.json'")) is None


def test_drop_copies_keeps_one_of_each_copy(spark):
    from snapcast.operators.dedup import drop_copies

    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 1, "y"), ("a", 2, "z")], "f string, t int, v string")
    assert sorted(tuple(r) for r in drop_copies(df, ["f", "t"]).collect()) == [("a", 1, "x"), ("a", 2, "z"), ("b", 1, "y")]
    assert drop_copies(df.where("v != 'x'"), ["f", "t"]).count() == 2


def test_results_do_not_depend_on_partitioning(spark, tables_root):
    import os

    from snapcast.sources.landed import read_landed

    raw = read_landed(spark, os.path.join(tables_root, "sf0.001"), "streams")
    one = sorted(tuple(r) for r in staging.stg_streams(raw.repartition(1)).collect())
    many = sorted(tuple(r) for r in staging.stg_streams(raw.repartition(7, "source_file")).collect())
    assert one == many
    s1 = sorted(tuple(r) for r in analytics.snapshot_summary(staging.stg_streams(raw.coalesce(1))).collect())
    s2 = sorted(tuple(r) for r in analytics.snapshot_summary(staging.stg_streams(raw.repartition(5))).collect())
    assert s1 == s2


def test_hot_game_and_channel_match_brute_force(spark):
    from snapcast.plans import reports

    rows, expected = [], {}
    for snap in range(12):
        recs = [stream("hot-stream", "always-on", "g_hot", 1000 + snap)]
        for i in range(20):
            game = "g_hot" if i % 3 == 0 else f"g{i % 4}"
            recs.append(stream(f"s{snap % 3}-{i}", f"u{i}", game, i))
        rows.append((f"c/streams/streams_{snap:02d}.json", f"2026-02-02 {snap:02d}:00:00", recs))
        for r in recs:
            expected.setdefault(r["game_id"], set()).add(r["id"])
    raw = landed(spark, rows)
    names = spark.createDataFrame([(g, "Hot" if g == "g_hot" else g) for g in expected],
                                  "game_id string, game_name string")
    fact = marts.fact_rows(staging.stg_streams(raw), None)
    got = {r.game_name: r.unique_streams for r in reports.popular_games(fact, names).collect()}
    assert got == {("Hot" if g == "g_hot" else g): len(ids) for g, ids in expected.items()}
    top = reports.top_streamers(fact, spark.createDataFrame(
        [("always-on", "Always")], "user_id string, display_name string")).collect()
    assert [tuple(r) for r in top] == [("Always", sum(1000 + s for s in range(12)), 12)]


def test_drop_copies_by_row_identity_reads_once(spark):
    from snapcast.operators.dedup import drop_copies

    df = spark.createDataFrame(
        [("a", 1, "x", "f", 0), ("a", 1, "x", "f", 1), ("b", 1, "y", "f", 2), ("a", 2, "z", "g", 0)],
        "f string, t int, v string, _file string, _row long")
    out = drop_copies(df, ["f", "t"], identity=["_file", "_row"])
    assert sorted((r.f, r.t, r.v, r._row) for r in out.collect()) == [("a", 1, "x", 0), ("a", 2, "z", 0), ("b", 1, "y", 2)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan
