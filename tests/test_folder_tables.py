"""Streaming jobs over tables stored as folders of part files, in any driver time zone."""

import os
import time

import pytest

from snapcast import jobs
from snapcast.plans import analytics, staging
from snapcast.sources.landed import read_landed
from snapcast.streaming import ingest


@pytest.fixture(scope="module")
def folder(spark, tables_root, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for table in ("stream_files", "user_files", "game_files"):
        spark.read.parquet(f"{tables_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{out}/{table}.parquet")
    return out


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_snapshot_summary_of_folders(spark, folder, zone):
    before = os.environ.get("TZ")
    os.environ["TZ"] = zone
    time.tzset()
    try:
        got = {r["snapshot_timestamp"]: r for r in jobs.streaming_snapshot_summary(spark, folder).collect()}
        want = analytics.snapshot_summary(staging.stg_streams(read_landed(spark, folder, "streams"))).collect()
        assert want and got == {r["snapshot_timestamp"]: r for r in want}
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_ingest_of_folders_equals_that_of_files(spark, folder, tables_root):
    of_folders = jobs.auto_ingest_files(spark, folder)
    of_files = jobs.auto_ingest_files(spark, f"{tables_root}/sf0.001")
    assert of_files.count() > 0
    assert sorted(map(str, of_folders.collect())) == sorted(map(str, of_files.collect()))


def test_a_table_that_matches_nothing_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.landed_stream(spark, ingest.landed_table_paths(str(tmp_path)))
