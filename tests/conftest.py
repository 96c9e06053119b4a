"""Shared fixtures: one local Spark session and builders of small landed tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import SparkSession

from snapcast.sources.raw_tables import LANDED_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("snapcast-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "4g")  # one test reads a file of 130 MB
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(shared))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(shared / "rdd"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def landed(spark, rows):
    """A landed table from (source_file, loaded_at, content) rows; content is a
    Python value dumped as compact JSON, or a str taken as the file text."""
    out = []
    for source_file, loaded_at, content in rows:
        text = content if isinstance(content, str) else json.dumps(content, separators=(",", ":"))
        out.append((source_file, ts(loaded_at) if isinstance(loaded_at, str) else loaded_at,
                    len(text.encode("utf-8")), text))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def stream(id_, user, game, viewers, **extra):
    rec = {"id": id_, "user_id": user, "game_id": game, "viewer_count": viewers}
    rec.update(extra)
    return rec
