"""Files cut off during upload. Their streams, users and texts are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from snapcast.operators.merge import read_table
from snapcast.plans import daily, recovery
from snapcast.session import configure
from snapcast.sources import raw_tables
from conftest import landed, stream, ts

NOW = dt.datetime(2026, 3, 1)
TEXT = ' [ {"id": "a]}", "t": [1, {"x": "\\"}"}]} , 12.50 ,{"id":2}, "s,{}", null,{},{"id":null} ] '


def _refuse(name):
    raise ValueError(name)


def longest_array(text):
    """The objects of the longest beginning that a bracket completes, by trying every length."""
    for end in range(len(text), 0, -1):
        try:
            found = json.loads(text[:end] + "]", parse_constant=_refuse)
        except ValueError:
            continue
        if isinstance(found, list):
            return [r for r in found if isinstance(r, dict)]
    return []


@pytest.mark.parametrize("text", [TEXT, '{"id":1}', "", "[", "[,{}]", '[{"id":1}]]', '[{"id":1} {"id":2}', '[{"id":1},NaN,{"id":2}', "[[{}],{}", '"[{}'])
def test_every_cut_leaves_the_whole_objects_before_it(text):
    for end in range(len(text) + 1):
        cut = text[:end]
        try:
            whole = isinstance(json.loads(cut, parse_constant=_refuse), list)
        except ValueError:
            whole = False
        if not whole:
            assert json.loads(recovery.whole_objects(cut)) == longest_array(cut), cut


def test_long_numbers_are_kept():
    record = '{"id":' + "1" * 5000 + "}"
    assert recovery.whole_objects(f"[{record},") == f"[{record}]"


def cut(*records):
    return json.dumps(list(records))[:-3]


def history(spark):
    s1, s2, s3 = (stream(f"s{k}", f"u{k}", "g1", k) for k in (1, 2, 3))
    streams = [
        ("c/streams/streams_20260201_100000.json", "2026-02-01 10:00:01", cut(s1, s1, s2, s3)),
        ("c/streams/streams_20260201_100000.json", "2026-02-01 09:00:00", cut(s1, s2)),
        ("c/streams/streams_20260201_100000.json", "2026-02-02 12:00:00", cut(s1, s1, s2, s3)),
        ("c/streams/streams_20260201_101500.json", "2026-02-01 10:15:01", cut(s1, s2)),  # loaded whole later
        ("c/streams/streams_20260201_101500.json", "2026-02-02 10:15:01", [s1, s2]),
        ("c/streams/streams_20260201_103000.json", "2026-02-01 10:30:01", "no array"),
        ("d/streams/streams_20260201_100000.json", "2026-02-01 10:00:01", [stream("s9", "u9", "g1", 9)]),
    ]
    users = [("c/users/users_20260201_100000.json", "2026-02-01 10:00:02", cut({"id": "u1", "display_name": "One"}, {"id": "u2"}))]
    return landed(configure(spark), streams).withColumn("table_name", F.lit("streams")).unionByName(
        landed(spark, users).withColumn("table_name", F.lit("users")))


def test_cut_files_are_loaded_once(spark, tmp_path, monkeypatch):
    root, files = str(tmp_path / "warehouse"), history(spark)
    for day in daily.days_of(files):
        daily.refresh(spark, files, root, day, NOW)
    assert {r.stream_id for r in daily.read_fact(spark, root).collect()} == {"s1", "s2", "s9"}

    def state():
        fact = sorted((r.snapshot_timestamp, r.stream_id, r.source_file[0]) for r in daily.read_fact(spark, root).collect())
        quarantine = read_table(spark, raw_tables.quarantine_path(root))
        return fact, raw_tables.stored_loads(spark, root).count(), sorted(r.raw_json for r in quarantine.collect())

    # The first run stops before the fact changes; the next ones complete it and then leave it alone.
    with monkeypatch.context() as m:
        m.setattr(daily, "store_snapshots", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            recovery.recover_cut_files(spark, files, root, NOW)
    report = sorted(tuple(r) for r in recovery.recover_cut_files(spark, files, root, NOW).collect())
    assert report == [
        ("streams", "c/streams/streams_20260201_100000.json", ts("2026-02-01 10:00:01"), 3, ["s1", "s1", "s2"], 2),
        ("streams", "c/streams/streams_20260201_103000.json", ts("2026-02-01 10:30:01"), 0, [], 0),
        ("users", "c/users/users_20260201_100000.json", ts("2026-02-01 10:00:02"), 1, ["u1"], 0),
    ]
    first, second = ts("2026-02-01 10:00:01"), ts("2026-02-02 10:15:01")
    after = state()
    assert after[0] == [(first, "s1", "c"), (first, "s2", "c"), (first, "s9", "d"), (second, "s1", "c"), (second, "s2", "c")]
    assert after[1] == 4 and after[2] == sorted(r.raw_json for r in files.collect() if not r.raw_json.endswith("]"))
    streamers = daily.read_stored(spark, f"{root}/dim_streamers", daily.DIM_STREAMERS)
    assert [(r.user_id, r.display_name) for r in streamers.collect()] == [("u1", "One")]
    assert sorted(tuple(r) for r in recovery.recover_cut_files(spark, files, root, NOW).collect()) == report
    assert state() == after
