"""Staging: flatten, type and de-duplicate the landed feeds.

* ``stg_streams`` - one row per (stream_id, snapshot_timestamp); the survivor is the
  record from the smallest source_file, then the lowest array position.
* ``stg_users`` / ``stg_games`` - one row per id over all loads; the whole record
  of the latest load wins, ties to the smallest source_file, then lowest position.

Only files whose text is a JSON array contribute records; other files are reported
by ``unreadable_loads`` and never fail the run. NULL keys are not filtered: they
form one group and leave one row, which the not-null checks then report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapcast.functions.json import extract_fields, json_array
from snapcast.functions.keys import fill_url_template, snapshot_time
from snapcast.operators.dedup import keep_first
from snapcast.operators.flatten import flatten_array

STREAM_COLUMNS = [
    "snapshot_timestamp", "stream_id", "user_id", "user_login", "user_name", "game_id",
    "game_name", "stream_type", "stream_title", "viewer_count", "started_at_timestamp",
    "language", "is_mature",
]
USER_COLUMNS = [
    "user_id", "user_login", "display_name", "user_type", "description", "profile_image_url",
    "created_at", "loaded_at",
]
GAME_COLUMNS = ["game_id", "game_name", "box_art_url", "loaded_at"]


def _records(raw: DataFrame) -> DataFrame:
    keep = ["source_file", "loaded_at"]
    if "snapshot_timestamp" in raw.columns:
        keep.append("snapshot_timestamp")
    return flatten_array(raw, "raw_json", keep)


# Staged column -> (record key, kind) for each feed.
STREAM_FIELDS = {
    "stream_id": ("id", "text"),
    "user_id": ("user_id", "text"),
    "user_login": ("user_login", "text"),
    "user_name": ("user_name", "text"),
    "game_id": ("game_id", "text"),
    "game_name": ("game_name", "text"),
    "stream_type": ("type", "text"),
    "stream_title": ("title", "text"),
    "viewer_count": ("viewer_count", "count"),
    "started_at_timestamp": ("started_at", "timestamp"),
    "language": ("language", "text"),
    "is_mature": ("is_mature", "boolean"),
}
USER_FIELDS = {
    "user_id": ("id", "text"),
    "user_login": ("login", "text"),
    "display_name": ("display_name", "text"),
    "user_type": ("type", "text"),
    "description": ("description", "text"),
    "profile_image_url": ("profile_image_url", "text"),
    "created_at": ("created_at", "timestamp"),
}
GAME_FIELDS = {
    "game_id": ("id", "text"),
    "game_name": ("name", "text"),
    "box_art_url": ("box_art_url", "text"),
}


def stream_fields(r: Column) -> list[Column]:
    """Typed stream columns read from a record variant."""
    return extract_fields(r, STREAM_FIELDS)


def stream_records(raw: DataFrame) -> DataFrame:
    """Every stream record of every readable file, typed, before de-duplication,
    with ``source_file``, ``loaded_at`` and ``position``."""
    rec = _records(raw)
    # A raw streams table stores the snapshot time it is bucketed by; passing that
    # column through (instead of recomputing it) keeps the bucketing visible to
    # the de-duplication, which then needs no shuffle.
    snap = F.col("snapshot_timestamp") if "snapshot_timestamp" in rec.columns else snapshot_time("loaded_at")
    return rec.select(
        "source_file", "loaded_at", "position", snap.alias("snapshot_timestamp"),
        *stream_fields(F.col("record")),
    )


def stg_streams(raw: DataFrame, *more: str) -> DataFrame:
    """Staged streams: one row per broadcast per snapshot. ``more`` names further columns of
    ``stream_records`` to keep."""
    rec = stream_records(raw)
    first = keep_first(
        rec, ["stream_id", "snapshot_timestamp"],
        [F.col("source_file").asc(), F.col("position").asc()],
    )
    return first.select(*STREAM_COLUMNS, *more)


def user_records(raw: DataFrame) -> DataFrame:
    """Every user record of every readable file, typed, before de-duplication."""
    return _records(raw).select(
        "source_file", "position", *extract_fields(F.col("record"), USER_FIELDS), "loaded_at"
    )


def latest_order() -> list[Column]:
    """Latest load first; ties to the smallest file, then the lowest position."""
    return [F.col("loaded_at").desc(), F.col("source_file").asc(), F.col("position").asc()]


def stg_users(raw: DataFrame) -> DataFrame:
    """Latest attributes per user id over all loads (type 1)."""
    return keep_first(user_records(raw), ["user_id"], latest_order()).select(*USER_COLUMNS)


def game_records(raw: DataFrame) -> DataFrame:
    """Every game record of every readable file, typed, before de-duplication."""
    rec = _records(raw).select(
        "source_file", "position", *extract_fields(F.col("record"), GAME_FIELDS), "loaded_at"
    )
    return rec.withColumn("box_art_url", fill_url_template("box_art_url"))


def stg_games(raw: DataFrame) -> DataFrame:
    """Latest attributes per game id over all loads, with the art URL sized."""
    return keep_first(game_records(raw), ["game_id"], latest_order()).select(*GAME_COLUMNS)


def unreadable_loads(raw: DataFrame) -> DataFrame:
    """Landed rows skipped by staging because their text is not a JSON array."""
    return raw.where(json_array(F.col("raw_json")).isNull()).select(
        "source_file", "loaded_at", "size_bytes"
    ).dropDuplicates(["source_file", "loaded_at"])


def publish(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging relation as a temporary view: named, not stored."""
    df.createOrReplaceTempView(name)
    return df


# Reference SQL (DuckDB) restating the staging rules, used as test oracles.

def records_sql(table: str) -> str:
    """Elements of the readable JSON arrays of a landed table, with positions."""
    return f"""
SELECT source_file, loaded_at, position, r
FROM (
  SELECT source_file, loaded_at,
         unnest(json_extract(raw_json, '$[*]')) AS r,
         unnest(range(CAST(json_array_length(raw_json) AS BIGINT))) AS position
  FROM {table}
  WHERE CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' ELSE false END
)"""


STREAM_RECORDS_SQL = f"""
SELECT source_file, loaded_at, position,
  CAST(date_trunc('millisecond', loaded_at) AS TIMESTAMP) AS snapshot_timestamp,
  json_extract_string(r, '$.id') AS stream_id,
  json_extract_string(r, '$.user_id') AS user_id,
  json_extract_string(r, '$.user_login') AS user_login,
  json_extract_string(r, '$.user_name') AS user_name,
  json_extract_string(r, '$.game_id') AS game_id,
  json_extract_string(r, '$.game_name') AS game_name,
  json_extract_string(r, '$.type') AS stream_type,
  json_extract_string(r, '$.title') AS stream_title,
  CASE WHEN json_type(r, '$.viewer_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         OR (json_type(r, '$.viewer_count') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(r, '$.viewer_count'),
                                   '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))
       THEN TRY_CAST(round(TRY_CAST(json_extract_string(r, '$.viewer_count') AS DECIMAL(38, 6))) AS BIGINT)
  END AS viewer_count,
  CAST(TRY_CAST(json_extract_string(r, '$.started_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
    AS started_at_timestamp,
  json_extract_string(r, '$.language') AS language,
  CASE WHEN json_type(r, '$.is_mature') = 'BOOLEAN'
       THEN CAST(json_extract_string(r, '$.is_mature') AS BOOLEAN) END AS is_mature
FROM ({records_sql("stream_files")})
"""

STG_STREAMS_SQL = f"""
SELECT snapshot_timestamp, stream_id, user_id, user_login, user_name, game_id, game_name,
       stream_type, stream_title, viewer_count, started_at_timestamp, language, is_mature
FROM ({STREAM_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY stream_id, snapshot_timestamp
                           ORDER BY source_file, position) = 1
"""

USER_RECORDS_SQL = f"""
SELECT source_file, position,
  json_extract_string(r, '$.id') AS user_id,
  json_extract_string(r, '$.login') AS user_login,
  json_extract_string(r, '$.display_name') AS display_name,
  json_extract_string(r, '$.type') AS user_type,
  json_extract_string(r, '$.description') AS description,
  json_extract_string(r, '$.profile_image_url') AS profile_image_url,
  CAST(TRY_CAST(json_extract_string(r, '$.created_at') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
    AS created_at,
  loaded_at
FROM ({records_sql("user_files")})
"""

STG_USERS_SQL = f"""
SELECT user_id, user_login, display_name, user_type, description, profile_image_url, created_at,
       loaded_at
FROM ({USER_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY loaded_at DESC, source_file, position) = 1
"""

GAME_RECORDS_SQL = f"""
SELECT source_file, position,
  json_extract_string(r, '$.id') AS game_id,
  json_extract_string(r, '$.name') AS game_name,
  replace(replace(json_extract_string(r, '$.box_art_url'), '{{width}}', '288'), '{{height}}', '384')
    AS box_art_url,
  loaded_at
FROM ({records_sql("game_files")})
"""

STG_GAMES_SQL = f"""
SELECT game_id, game_name, box_art_url, loaded_at
FROM ({GAME_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY game_id
                           ORDER BY loaded_at DESC, source_file, position) = 1
"""
