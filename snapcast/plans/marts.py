"""Marts: type 1 dimensions and the periodic snapshot fact.

The fact holds one row per broadcast per snapshot, keyed by
``stream_snapshot_id = md5(stream_id || 'yyyy-MM-dd HH:mm:ss.SSS' of the snapshot)``,
and is stored as Parquet partitioned by ``snapshot_date``. It only ever grows by
snapshots strictly later than its high-water mark (its largest
``snapshot_timestamp``), so ordinary runs are appends of new files; a merge that
can meet existing keys rewrites only the date partitions it touches.

Two build modes:

* ``latest`` - what the scheduled transform does: only the newest staged snapshot
  is loaded, even on the first build. Snapshots that arrive together between runs
  are skipped for good except the newest.
* ``all`` - every staged snapshot above the mark, as if the build had run after
  each load in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcast.functions.json import json_array
from snapcast.functions.keys import key_text, snapshot_time, surrogate_key, utc_date
from snapcast.operators.dedup import keep_first
from snapcast.operators.merge import high_water_mark, merge_by_key, read_or_empty, ts_literal
from snapcast.operators.stored import add_rows
from snapcast.plans.staging import (
    STG_GAMES_SQL, STG_STREAMS_SQL, STG_USERS_SQL, STREAM_COLUMNS, STREAM_RECORDS_SQL, stream_records,
)

FACT_COLUMNS = [
    "stream_snapshot_id", "stream_id", "user_id", "game_id", "viewer_count", "stream_title",
    "language", "started_at_timestamp", "snapshot_timestamp", "built_at",
]
STREAMER_COLUMNS = [
    "user_id", "user_login", "display_name", "description", "profile_image_url", "created_at",
    "loaded_at",
]
GAME_DIM_COLUMNS = ["game_id", "game_name", "box_art_url", "loaded_at"]
DATE_COL = "snapshot_date"

# The transform runs every quarter hour, on the quarter.
RUN_INTERVAL_SECONDS = 900


def dim_streamers(stg_users: DataFrame, now: dt.datetime) -> DataFrame:
    """Streamer dimension: the latest user attributes without ``user_type``;
    ``loaded_at`` is the build time."""
    return stg_users.select(*STREAMER_COLUMNS[:-1], ts_literal(now).alias("loaded_at"))


def dim_games(stg_games: DataFrame, now: dt.datetime) -> DataFrame:
    """Game dimension: the latest game attributes; ``loaded_at`` is the build time."""
    return stg_games.select(*GAME_DIM_COLUMNS[:-1], ts_literal(now).alias("loaded_at"))


def fact_rows(stg: DataFrame, built_at, *more: str) -> DataFrame:
    """Fact rows of staged streams; ``built_at`` is a datetime (or None) or a Column, ``more``
    names further columns to keep."""
    stamp = built_at if isinstance(built_at, Column) else ts_literal(built_at)
    return stg.select(
        surrogate_key(F.col("stream_id"), key_text(F.col("snapshot_timestamp"))).alias(
            "stream_snapshot_id"
        ),
        "stream_id", "user_id", "game_id", "viewer_count", "stream_title", "language",
        "started_at_timestamp", "snapshot_timestamp", stamp.alias("built_at"), *more,
    )


def for_storage(fact: DataFrame) -> DataFrame:
    """Fact rows with the ``snapshot_date`` partition column."""
    return fact.withColumn(DATE_COL, utc_date("snapshot_timestamp"))


FACT_SCHEMA = (
    "stream_snapshot_id string, stream_id string, user_id string, game_id string, viewer_count bigint, "
    "stream_title string, language string, started_at_timestamp timestamp_ntz, "
    "snapshot_timestamp timestamp_ntz, built_at timestamp_ntz"
)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its public columns (empty before the first build)."""
    return read_or_empty(spark, path, FACT_SCHEMA).select(*FACT_COLUMNS)


def newest_snapshot(raw_streams: DataFrame, probe: int = 8):
    """Newest snapshot time among staged records; files that are empty or not a
    JSON array never count (de-duplication never removes a snapshot, so it is not
    needed here).

    Only the ``loaded_at`` column is scanned to find the newest loads; the text of
    just those files is parsed, ``probe`` at a time, widening the probe until a
    file with records is found. A run therefore parses a handful of files instead
    of the whole history.
    """
    times = raw_streams.select("loaded_at")
    upper = None
    while True:
        window = times if upper is None else times.where(F.col("loaded_at") < ts_literal(upper))
        cut = window.orderBy(F.col("loaded_at").desc()).limit(probe).agg(F.min("loaded_at")).first()[0]
        if cut is None:
            return None
        part = raw_streams.where(F.col("loaded_at") >= ts_literal(cut))
        if upper is not None:
            part = part.where(F.col("loaded_at") < ts_literal(upper))
        found = part.where(F.size(json_array(F.col("raw_json"))) > 0).agg(
            F.max(snapshot_time("loaded_at"))
        ).first()[0]
        if found is not None:
            return found
        upper, probe = cut, probe * 2


def raw_after(raw_streams: DataFrame, mark) -> DataFrame:
    """Landed rows whose snapshot is strictly later than ``mark``.

    Written on ``loaded_at`` itself so the predicate reaches the Parquet scan;
    snapshots are millisecond-truncated load times, hence the 1 ms step.
    """
    if mark is None:
        return raw_streams
    return raw_streams.where(
        F.col("loaded_at") >= ts_literal(mark) + F.expr("INTERVAL 1 MILLISECOND")
    )


def raw_at(raw_streams: DataFrame, snap) -> DataFrame:
    """Landed rows of exactly one snapshot, as a range on ``loaded_at``."""
    lo = ts_literal(snap)
    return raw_streams.where(
        (F.col("loaded_at") >= lo) & (F.col("loaded_at") < lo + F.expr("INTERVAL 1 MILLISECOND"))
    )


def build_fact(spark: SparkSession, stage, raw_streams: DataFrame, path: str,
               now: dt.datetime, mode: str = "latest") -> int:
    """One fact build into the table at ``path``; returns the snapshots added.

    ``stage`` maps landed rows to staged rows (``plans.staging.stg_streams``). The
    high-water mark is read first and applied to the landed rows as a literal, so
    only newer files are parsed. New rows are strictly later than every stored
    row, so they are appended: the table is created on the first run and a rerun
    with no new load adds nothing.
    """
    mark = high_water_mark(spark, path, "snapshot_timestamp", DATE_COL)
    fresh = raw_after(raw_streams, mark)
    if mode == "latest":
        newest = newest_snapshot(fresh)
        if newest is None:
            return 0
        rows = stage(raw_at(fresh, newest))
    elif mode == "all":
        rows = stage(fresh)
    else:
        raise ValueError(f"unknown fact build mode {mode!r}")
    if mark is not None:
        rows = rows.where(F.col("snapshot_timestamp") > ts_literal(mark))
    out = for_storage(fact_rows(rows, now))
    add_rows(out, path, DATE_COL)
    return 1


def build_fact_from_staged(spark: SparkSession, stg: DataFrame, path: str, now: dt.datetime,
                           mode: str = "latest") -> int:
    """``build_fact`` over already staged rows (for runs that stage once and reuse
    the result); returns the snapshots added."""
    mark = high_water_mark(spark, path, "snapshot_timestamp", DATE_COL)
    rows = stg if mark is None else stg.where(F.col("snapshot_timestamp") > ts_literal(mark))
    if mode == "latest":
        newest = rows.agg(F.max("snapshot_timestamp")).first()[0]
        if newest is None:
            return 0
        rows = rows.where(F.col("snapshot_timestamp") == ts_literal(newest))
    elif mode != "all":
        raise ValueError(f"unknown fact build mode {mode!r}")
    add_rows(for_storage(fact_rows(rows, now)), path, DATE_COL)
    return 1


def merge_increment(spark: SparkSession, stage, raw_streams: DataFrame, path: str,
                    now: dt.datetime) -> bool:
    """One incremental run: merge the newest staged snapshot into the fact by
    ``stream_snapshot_id`` if it is strictly later than the fact's mark (or the
    fact is empty). Only the touched date partitions are rewritten. Returns
    whether a snapshot was merged."""
    mark = high_water_mark(spark, path, "snapshot_timestamp", DATE_COL)
    newest = newest_snapshot(raw_after(raw_streams, mark))
    if newest is None:
        return False
    rows = for_storage(fact_rows(stage(raw_at(raw_streams, newest)), now))
    merge_by_key(spark, path, rows, ["stream_snapshot_id"], DATE_COL)
    return True


def quarter_hour_ceiling(ts) -> "F.Column":
    """First quarter hour (minute 0, 15, 30 or 45, second 0) at or after ``ts``."""
    micros = F.unix_micros(F.col(ts).cast("timestamp") if isinstance(ts, str) else ts.cast("timestamp"))
    step = RUN_INTERVAL_SECONDS * 1_000_000
    return F.timestamp_micros(F.ceil(micros / F.lit(step)).cast("bigint") * F.lit(step)).cast(
        "timestamp_ntz"
    )


def scheduled_replay(raw_streams: DataFrame) -> DataFrame:
    """The fact a quarter-hourly ``latest`` build would hold after the whole load
    history, without running the builds one by one.

    A run at time T sees rows loaded at or before T and adds the newest visible
    snapshot when it is later than the fact's maximum. A snapshot S first becomes
    visible at run ``R(S)``, the quarter hour at or after its earliest load, and it
    is kept exactly when it is the newest snapshot visible at ``R(S)``: later
    than every snapshot visible at any earlier run. That needs one summary row per
    run (bounded by the time span, not the data), a running maximum over them, and
    a join back to the records; ``built_at`` is ``R(S)``.
    """
    rec = stream_records(raw_streams)
    snaps = rec.groupBy("snapshot_timestamp").agg(F.min("loaded_at").alias("_first_load"))
    snaps = snaps.withColumn("run_at", quarter_hour_ceiling(F.col("_first_load")))
    runs = snaps.groupBy("run_at").agg(F.max("snapshot_timestamp").alias("newest"))
    before = F.max("newest").over(
        Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    )
    kept = runs.withColumn("_before", before).where(
        F.col("_before").isNull() | (F.col("newest") > F.col("_before"))
    ).select(F.col("newest").alias("snapshot_timestamp"), "run_at")
    visible = rec.join(kept, "snapshot_timestamp", "inner").where(
        F.col("loaded_at") <= F.col("run_at")
    )
    first = keep_first(
        visible, ["stream_id", "snapshot_timestamp"],
        [F.col("source_file").asc(), F.col("position").asc()],
    )
    return fact_rows(first.select(*STREAM_COLUMNS, "run_at"), F.col("run_at"))


# Reference SQL (DuckDB) for the marts, used as test oracles. Build time is the
# jobs' fixed build time, 2026-03-01 00:00:00.

DIM_STREAMERS_SQL = f"""
SELECT user_id, user_login, display_name, description, profile_image_url, created_at,
       TIMESTAMP '2026-03-01 00:00:00' AS loaded_at
FROM ({STG_USERS_SQL})
"""

DIM_GAMES_SQL = f"""
SELECT game_id, game_name, box_art_url, TIMESTAMP '2026-03-01 00:00:00' AS loaded_at
FROM ({STG_GAMES_SQL})
"""

FACT_ALL_SNAPSHOTS_SQL = f"""
SELECT md5(coalesce(stream_id, '') ||
           coalesce(strftime(snapshot_timestamp, '%Y-%m-%d %H:%M:%S.%g'), '')) AS stream_snapshot_id,
       stream_id, user_id, game_id, viewer_count, stream_title, language, started_at_timestamp,
       snapshot_timestamp, TIMESTAMP '2026-03-01 00:00:00' AS built_at
FROM ({STG_STREAMS_SQL})
"""

FACT_LATEST_SNAPSHOT_SQL = f"""
SELECT * FROM ({FACT_ALL_SNAPSHOTS_SQL})
WHERE snapshot_timestamp = (SELECT max(snapshot_timestamp) FROM ({STG_STREAMS_SQL}))
"""

# A literal simulation of the quarter-hourly builds, one run at a time.
SCHEDULED_FACT_REPLAY_SQL = f"""
WITH rec AS ({STREAM_RECORDS_SQL}),
bounds AS (SELECT min(loaded_at) AS lo, max(loaded_at) AS hi FROM stream_files),
runs AS (
  SELECT unnest(generate_series(
    CAST(to_timestamp(ceil(epoch_us(lo) / 900000000.0) * 900) AS TIMESTAMP),
    CAST(to_timestamp(ceil(epoch_us(hi) / 900000000.0) * 900) AS TIMESTAMP),
    INTERVAL 15 MINUTE)) AS t
  FROM bounds
),
vis AS (SELECT t, (SELECT max(snapshot_timestamp) FROM rec WHERE rec.loaded_at <= runs.t) AS s FROM runs),
added AS (
  SELECT t, s FROM (
    SELECT t, s, max(s) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM vis
  ) WHERE s IS NOT NULL AND (prev IS NULL OR s > prev)
),
kept AS (
  SELECT rec.*, a.t AS built_at FROM rec JOIN added a ON rec.snapshot_timestamp = a.s AND rec.loaded_at <= a.t
  QUALIFY row_number() OVER (PARTITION BY stream_id, snapshot_timestamp ORDER BY source_file, position) = 1
)
SELECT md5(coalesce(stream_id, '') ||
           coalesce(strftime(snapshot_timestamp, '%Y-%m-%d %H:%M:%S.%g'), '')) AS stream_snapshot_id,
       stream_id, user_id, game_id, viewer_count, stream_title, language, started_at_timestamp,
       snapshot_timestamp, built_at
FROM kept
"""

TRANSFORM_RUN_SQL = f"""
SELECT 'stg_streams' AS table_name, count(*) AS rows FROM ({STG_STREAMS_SQL})
UNION ALL SELECT 'stg_users', count(*) FROM ({STG_USERS_SQL})
UNION ALL SELECT 'stg_games', count(*) FROM ({STG_GAMES_SQL})
UNION ALL SELECT 'dim_streamers', count(*) FROM ({STG_USERS_SQL})
UNION ALL SELECT 'dim_games', count(*) FROM ({STG_GAMES_SQL})
UNION ALL SELECT 'fact_stream_snapshots', count(*) FROM ({FACT_LATEST_SNAPSHOT_SQL})
"""
