"""The warehouse as it runs day after day: load, transform, check and report, over tables
that last between runs.

``refresh`` takes one day's landed files. It loads those not loaded before, brings the latest
user and game records up to date, rebuilds both dimensions, puts the day's snapshots into the
fact, runs the declared checks and publishes both reports. It reads only that day's raw files;
everything older comes from the stored tables under ``root``:

| Table | Holds |
|---|---|
| raw tables, quarantine | landed files, see ``sources.raw_tables`` |
| ``users``, ``games`` | latest record of every id, with the load it came from |
| ``dim_streamers``, ``dim_games`` | the dimensions |
| ``fact`` | snapshot fact with the file each row came from, by snapshot_date |
| ``checks``, ``reports`` | what each day's run found and published, by run_day |

Each table changes all at once (``operators.stored``), and each step gives the same result when
done again, so a run that stopped half-way is simply repeated. Days are to be run in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcast.operators.dedup import keep_first
from snapcast.operators.merge import read_table
from snapcast.operators.stored import read_stored, replace_all, replace_partitions
from snapcast.plans import marts, quality_checks, reports, staging
from snapcast.sources import raw_tables

_LOAD = "source_file string, position int, loaded_at timestamp_ntz"
USERS = ("user_id string, user_login string, display_name string, user_type string, description string, "
         f"profile_image_url string, created_at timestamp_ntz, {_LOAD}")
GAMES = f"game_id string, game_name string, box_art_url string, {_LOAD}"
DIM_STREAMERS = ("user_id string, user_login string, display_name string, description string, "
                 "profile_image_url string, created_at timestamp_ntz, loaded_at timestamp_ntz")
DIM_GAMES = "game_id string, game_name string, box_art_url string, loaded_at timestamp_ntz"
FACT = f"{marts.FACT_SCHEMA}, source_file string, {marts.DATE_COL} date"
CHECKS = "run_day date, check_type string, table_name string, column_names string, violations bigint, passed boolean"
REPORTS = "run_day date, report string, position int, name string, value bigint"


def days_of(landed: DataFrame) -> list[dt.date]:
    """UTC dates on which files were loaded, in order."""
    return sorted(r[0] for r in landed.select(F.to_date("loaded_at")).distinct().collect())


def _stored_loads(spark: SparkSession, root: str, day: dt.date) -> int:
    """Loads of ``day`` in the raw tables and quarantine."""
    tables = [raw_tables.read_raw(spark, root, "streams", bucketed=False),
              read_table(spark, raw_tables.raw_path(root)), read_table(spark, raw_tables.quarantine_path(root))]
    return sum(t.where(F.col("load_date") == day).count() for t in tables if t is not None)


def _bring_up_to_date(spark: SparkSession, path: str, schema: str, records: DataFrame, key: str) -> DataFrame:
    """Add records to the table of latest records by ``key``, and return it. The latest of old and
    new is the latest of all, so older raw files needn't be read again."""
    stored = read_stored(spark, path, schema)
    both = stored.unionByName(records.select(*stored.columns))
    replace_all(keep_first(both, [key], staging.latest_order()), path)
    return read_stored(spark, path, schema)


def update_dimensions(spark: SparkSession, root: str, raw_users: DataFrame, raw_games: DataFrame,
                      now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Take raw files of users and games, of any age, into the latest records and rebuild both
    dimensions. Returns the latest users and games."""
    users = _bring_up_to_date(spark, f"{root}/users", USERS, staging.user_records(raw_users), "user_id")
    games = _bring_up_to_date(spark, f"{root}/games", GAMES, staging.game_records(raw_games), "game_id")
    replace_all(marts.dim_streamers(users, now), f"{root}/dim_streamers")
    replace_all(marts.dim_games(games, now), f"{root}/dim_games")
    return users, games


def store_snapshots(spark: SparkSession, root: str, days: list[dt.date], now: dt.datetime) -> DataFrame:
    """Make the fact hold the snapshots that the raw tables have of ``days``, and return their staged
    rows. Snapshots are named by load time, so a day's files make that day's snapshots and no others."""
    raw = raw_tables.read_raw(spark, root, "streams").where(F.col("load_date").isin(days))
    staged = staging.stg_streams(raw, "source_file").checkpoint()
    replace_partitions(marts.for_storage(marts.fact_rows(staged, now, "source_file")), f"{root}/fact", marts.DATE_COL, days)
    return staged


def _ranked(rows: DataFrame, report: str, name: str, value: str) -> DataFrame:
    """Report rows with their positions. A report has ten rows, or one for each game name."""
    order = Window.orderBy(F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last())
    return rows.select(F.lit(report).alias("report"), F.row_number().over(order).alias("position"),
                       F.col(name).alias("name"), F.col(value).alias("value"))


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/fact", FACT)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """All published reports: ``run_day, report, position, name, value``."""
    return read_stored(spark, f"{root}/reports", REPORTS)


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """Both reports over the stored fact and dimensions, without reading raw files."""
    fact = read_fact(spark, root)
    top = reports.top_streamers(fact, read_stored(spark, f"{root}/dim_streamers", DIM_STREAMERS))
    games = reports.popular_games(fact, read_stored(spark, f"{root}/dim_games", DIM_GAMES))
    return _ranked(top, "top_streamers", "streamer_name", "total_viewers").unionByName(
        _ranked(games, "popular_games", "game_name", "unique_streams"))


def refresh(spark: SparkSession, landed: DataFrame, root: str, day: dt.date, now: dt.datetime) -> bool:
    """Run the warehouse for one day over the tables under ``root`` (created by the first run).

    ``landed`` holds landed files of all three feeds; only those loaded on ``day`` are read.
    Returns whether anything changed: a day already published, without new files, is left alone.
    """
    before = _stored_loads(spark, root, day)
    raw_tables.ingest(spark, landed.where((F.col("loaded_at") >= day) & (F.col("loaded_at") < day + dt.timedelta(days=1))), root)
    published = not read_reports(spark, root).where(F.col("run_day") == day).isEmpty()
    if published and _stored_loads(spark, root, day) == before:
        return False

    def raw(feed: str) -> DataFrame:
        return raw_tables.read_raw(spark, root, feed).where(F.col("load_date") == day)

    users, games = update_dimensions(spark, root, raw("users"), raw("games"), now)
    staged = store_snapshots(spark, root, [day], now)
    # Keys of staged rows and facts hold the snapshot time: the day's rows can only repeat each other.
    checks = quality_checks.quality_report(staged, users, games, read_fact(spark, root).where(F.col(marts.DATE_COL) == day))
    replace_partitions(checks.withColumn("run_day", F.lit(day)), f"{root}/checks", "run_day", [day])
    replace_partitions(current_reports(spark, root).withColumn("run_day", F.lit(day)), f"{root}/reports", "run_day", [day])
    return True



# Reference SQL (DuckDB): both reports over everything loaded up to the end of each day.
DAILY_REFRESH_REPORTS_SQL = f"""
WITH days AS (
  SELECT DISTINCT CAST(loaded_at AS DATE) AS run_day
  FROM (SELECT loaded_at FROM stream_files UNION ALL SELECT loaded_at FROM user_files UNION ALL SELECT loaded_at FROM game_files)
), f AS (
  SELECT run_day, s.* FROM ({staging.STG_STREAMS_SQL}) s JOIN days ON CAST(snapshot_timestamp AS DATE) <= run_day
), u AS (
  SELECT run_day, r.user_id, r.display_name FROM ({staging.USER_RECORDS_SQL}) r JOIN days ON CAST(loaded_at AS DATE) <= run_day
  QUALIFY row_number() OVER (PARTITION BY run_day, user_id ORDER BY loaded_at DESC, source_file, position) = 1
), g AS (
  SELECT run_day, r.game_id, r.game_name FROM ({staging.GAME_RECORDS_SQL}) r JOIN days ON CAST(loaded_at AS DATE) <= run_day
  QUALIFY row_number() OVER (PARTITION BY run_day, game_id ORDER BY loaded_at DESC, source_file, position) = 1
), both_reports AS (
  SELECT run_day, 'top_streamers' AS report, display_name AS name, CAST(sum(viewer_count) AS BIGINT) AS value
  FROM f JOIN u USING (run_day, user_id) GROUP BY ALL
  UNION ALL
  SELECT run_day, 'popular_games', g.game_name, count(DISTINCT stream_id)
  FROM f JOIN g USING (run_day, game_id) WHERE game_id <> '' GROUP BY ALL
)
SELECT run_day, report, CAST(row_number() OVER (PARTITION BY run_day, report ORDER BY value DESC NULLS LAST, name NULLS LAST) AS INTEGER) AS position,
       name, value
FROM both_reports
QUALIFY report <> 'top_streamers' OR position <= 10
"""
