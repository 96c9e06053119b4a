"""Ordered scans that split hot keys, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from snapcast.operators.scans import change_points, later_min, versions


def _rows(seed, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 2, 2)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot"] * 6 + ["k1", "k2", None])
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 3))
        val = rnd.choice(["a", "b", None])
        rows.append((key, t, f"f{rnd.randint(0, 3)}", i, val))
    return rows


def test_change_points_match_brute_force(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, f string, p int, v string")
    got = change_points(df.where("k is not null"), "k", F.date_trunc("hour", "t"), ["t", "f", "p"], ["v"])
    got = sorted((r.k, r.t, r.f, r.p) for r in got.collect())
    want = []
    for key in {r[0] for r in rows if r[0] is not None}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2], r[3]))
        prev = object()
        for r in seq:
            if r[4] != prev:
                want.append((r[0], r[1], r[2], r[3]))
            prev = r[4]
    assert got == sorted(want)
    vers = versions(spark.createDataFrame(got, "k string, t timestamp_ntz, f string, p int"), "k",
                    ["t", "f", "p"], "t").collect()
    assert sum(1 for r in vers if r.is_current) == len({g[0] for g in got})


def test_later_min_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 2, 2)
    rows = []
    for i in range(300):
        g = rnd.choice(["big"] * 5 + ["small"])
        cap = base + dt.timedelta(minutes=15 * i)
        first = cap + dt.timedelta(minutes=rnd.randint(0, 600))
        rows.append((g, cap, first))
    df = spark.createDataFrame(rows, "g string, cap timestamp_ntz, first timestamp_ntz")
    df = df.withColumn("o", F.unix_micros(F.col("cap").cast("timestamp")))
    got = {(r.g, r.cap): r.m for r in later_min(df, ["g"], "o", "first", F.to_date("cap"), "m").collect()}
    for g, cap, _ in rows:
        later = [f for gg, c, f in rows if gg == g and c > cap]
        assert got[(g, cap)] == (min(later) if later else None)


def test_sequence_numbers_match_brute_force(spark):
    from snapcast.operators.scans import sequence_numbers

    rnd = random.Random(3)
    base = dt.datetime(2026, 2, 2)
    rows = sorted({(rnd.choice(["big"] * 8 + ["small"]), base + dt.timedelta(minutes=rnd.randint(0, 6000)))
                   for _ in range(500)})
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz")
    got = {(r.g, r.t): r.n for r in sequence_numbers(df, ["g"], "t", F.to_date("t"), "n").collect()}
    for g in {r[0] for r in rows}:
        ts = sorted(t for gg, t in rows if gg == g)
        assert [got[(g, t)] for t in ts] == list(range(1, len(ts) + 1))
