"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snapcast import jobs
from snapcast.plans import staging
from snapcast.sources.landed import read_landed


@pytest.fixture(scope="module")
def folder(tables_root):
    return os.path.join(tables_root, "sf0.01")


def _within(approx, exact):
    if exact <= 100:
        return abs(approx - exact) <= 2
    return abs(approx - exact) <= 0.04 * exact


def test_approx_unique_streams(spark, folder):
    exact = {r.game_name: r.unique_streams for r in jobs.popular_games(spark, folder).collect()}
    approx = {r.game_name: r.approx_unique_streams for r in jobs.approx_unique_streams_per_game(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_approx_daily_unique(spark, folder):
    exact = {r.day: r for r in jobs.daily_unique_streamers(spark, folder).collect()}
    approx = {r.day: r for r in jobs.approx_daily_unique_streamers(spark, folder).collect()}
    assert set(exact) == set(approx)
    for d in exact:
        assert _within(approx[d].approx_streamers, exact[d].streamers)
        assert _within(approx[d].approx_broadcasts, exact[d].broadcasts)


def test_quantiles_rank_error(spark, folder):
    stg = staging.stg_streams(read_landed(spark, folder, "streams")).where(
        F.col("game_id").isNotNull() & (F.col("game_id") != "") & F.col("viewer_count").isNotNull()
    )
    values = {}
    for r in stg.select("game_id", "viewer_count").collect():
        values.setdefault(r.game_id, []).append(r.viewer_count)
    for r in jobs.approx_viewer_quantiles(spark, folder).collect():
        vals = values[r.game_id]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            # With ties, v occupies every rank from (values below v) + 1 to (values at
            # most v); one of those ranks must lie within 1% of q * n.
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            lo, hi = (q - 0.01) * len(vals), (q + 0.01) * len(vals) + 1
            assert any(lo <= rank <= hi for rank in range(below + 1, at_most + 1))


def test_heavy_hitters_against_brute_force(spark, folder):
    stg = staging.stg_streams(read_landed(spark, folder, "streams")).where(
        F.col("user_id").isNotNull() & F.col("viewer_count").isNotNull()
    )
    sums = {}
    for r in stg.select("user_id", "viewer_count").collect():
        sums[r.user_id] = sums.get(r.user_id, 0) + r.viewer_count
    total = sum(sums.values())
    got = {r.user_id: r for r in jobs.heavy_hitter_streamers(spark, folder).collect()}
    assert {u for u, s in sums.items() if s >= 0.01 * total} <= set(got)
    for u, r in got.items():
        assert sums[u] >= 0.009 * total
        assert abs(r.est_viewers - sums[u]) <= 0.001 * total


def test_lookup_batches_properties(spark, folder):
    rows = jobs.lookup_key_batches(spark, folder).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.source_file, r.kind), []).append((r.id, r.batch))
    assert groups
    for ids in groups.values():
        assert len({i for i, _ in ids}) == len(ids)
        counts = {}
        for _, b in ids:
            counts[b] = counts.get(b, 0) + 1
        assert sorted(counts) == list(range(-(-len(ids) // 100)))
        assert max(counts.values()) <= 100


def test_capture_files_agree_with_unpacked_records(spark, folder):
    unpacked = jobs.unpack_pages(spark, folder)
    per_capture = {r.capture_id: r["count"] for r in unpacked.groupBy("capture_id").count().collect()}
    written = {r.source_file: r.records for r in jobs.write_snapshot_files(spark, folder).collect()}
    files = jobs.capture_snapshot_files(spark, folder).collect()
    streams = {r.capture_id: r.records for r in files if r.entity == "streams"}
    assert streams == per_capture
    assert sorted(written.values()) == sorted(per_capture.values())
    for r in files:
        assert r.ids == sorted(set(r.ids))
