"""Physical plan shapes the design relies on."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from snapcast.plans import marts, staging
from snapcast.sources.landed import read_landed


@pytest.fixture(scope="module")
def raw(spark, tables_root):
    return read_landed(spark, os.path.join(tables_root, "sf0.001"), "streams")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_groups_before_the_shuffle(spark, raw):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(staging.stg_streams(raw))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan
    assert plan.index("WindowGroupLimit") != plan.rindex("WindowGroupLimit")  # partial and final
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_snapshot_filter_reaches_the_scan(spark, raw):
    snap = dt.datetime(2026, 2, 2, 1, 0, 0)
    plan = _plan(staging.stg_streams(marts.raw_at(raw, snap)))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThanOrEqual(loaded_at" in plan


def test_staging_reads_only_needed_columns(spark, raw):
    plan = _plan(staging.stg_streams(raw).select("stream_id"))
    assert "size_bytes" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_staging_from_bucketed_raw_streams_needs_no_shuffle(spark, tables_root, tmp_path):
    from pyspark.sql import functions as F

    from snapcast.sources import raw_tables

    folder = os.path.join(tables_root, "sf0.001")
    landed = read_landed(spark, folder, "streams").withColumn("table_name", F.lit("streams"))
    root = str(tmp_path / "wh")
    raw_tables.ingest(spark, landed, root)
    raw_tables.ingest(spark, landed, root)
    stored = raw_tables.read_raw(spark, root, "streams")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(staging.stg_streams(stored))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Bucketed: true" in plan
    assert "Exchange" not in plan
    want = sorted(tuple(r) for r in staging.stg_streams(read_landed(spark, folder, "streams")).collect())
    assert sorted(tuple(r) for r in staging.stg_streams(stored).collect()) == want
    by_files = raw_tables.read_raw(spark, root, "streams", bucketed=False)
    assert "Bucketed: true" not in _plan(staging.stg_streams(by_files))
    assert sorted(tuple(r) for r in staging.stg_streams(by_files).collect()) == want


def test_compaction_keeps_rows_bucketing_and_other_dates(spark, tables_root, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from snapcast.sources import raw_tables

    folder = os.path.join(tables_root, "sf0.001")
    landed = read_landed(spark, folder, "streams").withColumn("table_name", F.lit("streams"))
    rows = landed.orderBy("loaded_at").collect()
    root = str(tmp_path / "wh")
    for i in range(0, len(rows), 2):
        raw_tables.ingest(spark, spark.createDataFrame(rows[i:i + 2], landed.schema), root)
    # One more load on a later date that compaction must leave alone.
    late = [r.asDict() for r in rows[:1]]
    late[0]["loaded_at"] = dt.datetime(2026, 3, 1, 12, 0)
    raw_tables.ingest(spark, spark.createDataFrame(late, landed.schema), root)
    base = raw_tables.raw_streams_path(root)
    keep = sorted(os.listdir(os.path.join(base, "load_date=2026-03-01")))
    before = sorted(tuple(r) for r in raw_tables.read_raw(spark, root, "streams").collect())
    dates = sorted(r[0] for r in raw_tables.read_raw(spark, root, "streams").select("load_date").distinct().collect())
    raw_tables.compact_raw_streams(spark, root, [d for d in dates if d < dt.date(2026, 3, 1)])
    stored = raw_tables.read_raw(spark, root, "streams")
    assert sorted(tuple(r) for r in stored.collect()) == before
    assert sorted(os.listdir(os.path.join(base, "load_date=2026-03-01"))) == keep
    assert "Bucketed: true" in _plan(staging.stg_streams(stored))
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"
