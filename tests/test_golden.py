"""A hand-worked case: three loads, every model and both reports.

Loads on 2025-11-01 at 10:00 (T1), 10:15 (T2) and 10:30 (T3); streams are
(id, user, game, viewers) in array order. Expected values are worked out by hand.
All names and ids are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import landed, stream, ts
from snapcast.operators.merge import read_table
from snapcast.operators.stored import current
from snapcast.plans import marts, reports, staging

T1, T2, T3 = "2025-11-01 10:00:00", "2025-11-01 10:15:00", "2025-11-01 10:30:00"
NOW = dt.datetime(2026, 3, 1)

STREAM_LOADS = [
    ("c0/streams/streams_20251101_100000.json", T1,
     [stream("s1", "u1", "g1", 100), stream("s2", "u2", "g2", 50), stream("s1", "u1", "g1", 101)]),
    ("c0/streams/streams_20251101_101500.json", T2,
     [stream("s1", "u1", "g1", 120), stream("s3", "u3", "", 30)]),
    ("c0/streams/streams_20251101_103000.json", T3,
     [stream("s1", "u1", "g2", 140), stream("s4", "u9", "g2", 10)]),
]
USER_LOADS = [
    ("c0/users/users_20251101_100000.json", T1,
     [{"id": "u1", "display_name": "Ada"}, {"id": "u2", "display_name": "Bo"}]),
    ("c0/users/users_20251101_101500.json", T2,
     [{"id": "u1", "display_name": "Ada"}, {"id": "u3", "display_name": "Cy"}]),
    ("c0/users/users_20251101_103000.json", T3, [{"id": "u1", "display_name": "Ada2"}]),
]
GAME_LOADS = [
    ("c0/games/games_20251101_100000.json", T1,
     [{"id": "g1", "name": "Chess", "box_art_url": "https://example.test/g1-{width}x{height}.jpg"},
      {"id": "g2", "name": "Go"}]),
    ("c0/games/games_20251101_101500.json", T2, [{"id": "g1", "name": "Chess"}]),
    ("c0/games/games_20251101_103000.json", T3, [{"id": "g2", "name": "Go"}]),
]


@pytest.fixture(scope="module")
def raw(spark):
    return {
        "streams": landed(spark, STREAM_LOADS),
        "users": landed(spark, USER_LOADS),
        "games": landed(spark, GAME_LOADS),
    }


def test_stg_streams_keeps_lowest_position(raw):
    rows = staging.stg_streams(raw["streams"]).collect()
    assert len(rows) == 6
    s1_t1 = [r for r in rows if r.stream_id == "s1" and r.snapshot_timestamp == ts(T1)]
    assert [r.viewer_count for r in s1_t1] == [100]


def test_stg_users_latest_wins_and_orphans_stay_out(raw):
    users = {r.user_id: r.display_name for r in staging.stg_users(raw["users"]).collect()}
    assert users == {"u1": "Ada2", "u2": "Bo", "u3": "Cy"}


def test_stg_games_sizes_box_art(raw):
    games = {r.game_id: r.box_art_url for r in staging.stg_games(raw["games"]).collect()}
    assert set(games) == {"g1", "g2"}
    # g1's latest load (T2) has no art URL, so NULL replaces the older value.
    assert games["g1"] is None
    first = staging.game_records(raw["games"]).where("source_file like '%100000%' and game_id = 'g1'")
    assert first.first().box_art_url == "https://example.test/g1-288x384.jpg"


def test_surrogate_keys(raw):
    fact = marts.fact_rows(staging.stg_streams(raw["streams"]), NOW)
    keys = {(r.stream_id, r.snapshot_timestamp): r.stream_snapshot_id for r in fact.collect()}
    assert keys[("s1", ts(T1))] == "88d512015557f3eddede986e20a94449"
    assert keys[("s1", ts(T3))] == "ac11b617a903f6fccc78f85649194de6"


def _loads_upto(spark, n):
    return landed(spark, STREAM_LOADS[:n])


@pytest.mark.parametrize(
    "schedule, mode, expected",
    [
        ([1, 2, 3], "latest", 6),   # built after every load
        ([1, 3], "latest", 4),      # T2 arrived between builds with T3: skipped
        ([3], "latest", 2),         # first build after all loads: newest only
        ([3], "all", 6),
    ],
)
def test_fact_builds(spark, tmp_path, schedule, mode, expected):
    path = str(tmp_path / "fact")
    for n in schedule:
        marts.build_fact(spark, staging.stg_streams, _loads_upto(spark, n), path, NOW, mode=mode)
    assert marts.read_fact(spark, path).count() == expected
    # A rerun without new loads changes nothing.
    before = sorted(r.stream_snapshot_id for r in marts.read_fact(spark, path).collect())
    marts.build_fact(spark, staging.stg_streams, _loads_upto(spark, 3), path, NOW, mode=mode)
    after = sorted(r.stream_snapshot_id for r in marts.read_fact(spark, path).collect())
    assert before == after


def test_fact_partitioned_by_snapshot_date(spark, tmp_path):
    path = str(tmp_path / "fact")
    marts.build_fact(spark, staging.stg_streams, _loads_upto(spark, 3), path, NOW, mode="all")
    folders = [f for f in current(spark, path)[1] if f.endswith("/snapshot_date=2025-11-01")]
    assert folders and all((tmp_path / "fact" / f).is_dir() for f in folders)


def test_top_streamers(raw):
    fact = marts.fact_rows(staging.stg_streams(raw["streams"]), NOW)
    dim = marts.dim_streamers(staging.stg_users(raw["users"]), NOW)
    rows = [tuple(r) for r in reports.top_streamers(fact, dim).collect()]
    assert rows == [("Ada2", 360, 3), ("Bo", 50, 1), ("Cy", 30, 1)]


def test_popular_games(raw):
    fact = marts.fact_rows(staging.stg_streams(raw["streams"]), NOW)
    dim = marts.dim_games(staging.stg_games(raw["games"]), NOW)
    rows = [tuple(r) for r in reports.popular_games(fact, dim).collect()]
    assert [r[:2] for r in rows] == [("Go", 3), ("Chess", 1)]
    assert rows[0][2] == pytest.approx(200 / 3)
    assert rows[1][2] == pytest.approx(110.0)


def test_dimensions_are_stamped_with_build_time(raw):
    dim = marts.dim_streamers(staging.stg_users(raw["users"]), NOW)
    assert {r.loaded_at for r in dim.collect()} == {NOW}
    assert "user_type" not in dim.columns


def test_merge_increment_skips_snapshots_between_mark_and_newest(spark, tmp_path):
    path = str(tmp_path / "fact")
    marts.build_fact(spark, staging.stg_streams, _loads_upto(spark, 1), path, NOW, mode="all")
    assert marts.merge_increment(spark, staging.stg_streams, _loads_upto(spark, 3), path, NOW)
    snaps = {r.snapshot_timestamp for r in marts.read_fact(spark, path).collect()}
    assert snaps == {ts(T1), ts(T3)}
    # Nothing newer: a second run changes nothing.
    assert not marts.merge_increment(spark, staging.stg_streams, _loads_upto(spark, 3), path, NOW)
    assert read_table(spark, path).count() == 4


def test_merge_rewrites_only_touched_partitions(spark, tmp_path):
    from snapcast.operators.merge import merge_by_key

    path = str(tmp_path / "t")
    rows = [("a", "2026-02-01", 1), ("b", "2026-02-02", 1)]
    df = spark.createDataFrame(rows, "k string, d string, v int")
    merge_by_key(spark, path, df, ["k"], "d")

    def untouched():
        return [(f, sorted(os.listdir(tmp_path / "t" / f))) for f in current(spark, path)[1] if f.endswith("d=2026-02-01")]

    before = untouched()
    upd = spark.createDataFrame([("b", "2026-02-02", 2), ("c", "2026-02-02", 3)], "k string, d string, v int")
    merge_by_key(spark, path, upd, ["k"], "d")
    merge_by_key(spark, path, upd, ["k"], "d")
    assert len(before) == 1 and untouched() == before
    got = sorted(tuple(r) for r in read_table(spark, path).select("k", "v").collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_user_upserts_in_any_grouping_give_the_same_table(spark, tmp_path, raw):
    from snapcast.plans.history import merge_latest

    cols = ["user_login", "display_name", "description", "profile_image_url", "created_at"]
    rec = staging.user_records(raw["users"])
    one, each = str(tmp_path / "one"), str(tmp_path / "each")
    merge_latest(spark, one, rec, "user_id", cols)
    for _, loaded_at, _ in reversed(USER_LOADS):  # out of order, and one load twice
        merge_latest(spark, each, rec.where(F.col("loaded_at") == ts(loaded_at)), "user_id", cols)
    merge_latest(spark, each, rec.where(F.col("loaded_at") == ts(T1)), "user_id", cols)
    pick = lambda p: sorted(tuple(r) for r in read_table(spark, p).select("user_id", *cols, "loaded_at").collect())
    assert pick(one) == pick(each)
    assert {r[0]: r[2] for r in pick(each)} == {"u1": "Ada2", "u2": "Bo", "u3": "Cy"}
