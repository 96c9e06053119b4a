"""Every job runs on empty tables and returns its columns."""

from __future__ import annotations

import pytest

from snapcast import jobs
from snapcast.sources.raw_tables import LANDED_SCHEMA

PAGES_SCHEMA = "capture_id string, page int, fetched_at timestamp_ntz, body string"
CALLS_SCHEMA = "capture_id string, entity string, call int, requested_at timestamp_ntz, ids array<string>, status int"
JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
        and getattr(getattr(jobs, n), "__module__", "") == "snapcast.jobs"]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ("stream_files", "user_files", "game_files"):
        spark.createDataFrame([], LANDED_SCHEMA).write.parquet(str(folder / f"{table}.parquet"))
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(str(folder / "api_pages.parquet"))
    spark.createDataFrame([], CALLS_SCHEMA).write.parquet(str(folder / "lookup_calls.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name == "newest_snapshot_time":
        assert len(rows) == 1 and rows[0].newest_snapshot is None and rows[0].staged_rows == 0
    elif name == "quality_report":
        assert len(rows) == 14 and all(r.passed for r in rows)
    elif name in ("ingest_usage",):
        assert sorted(r.table_name for r in rows) == ["games", "streams", "users"]
    elif name == "catch_up_ingest":
        assert all(r.loaded == 0 and r.quarantined == 0 for r in rows)
    elif name == "streaming_quality_counts":
        assert len(rows) == 5
    elif name == "transform_run":
        assert all(r.rows == 0 for r in rows)
    else:
        assert rows == []


def test_command_line_lists_every_job(capsys):
    from snapcast.__main__ import job_names, main

    main(["--list"])
    assert capsys.readouterr().out.split() == job_names()
    assert set(JOBS) == set(job_names())
