"""Audience and naming over the whole history: hourly metrics with subtotals, and names as they
were when a snapshot was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapcast.plans.history import GAME_NAME_HISTORY_SQL, STREAMER_NAME_HISTORY_SQL
from snapcast.plans.marts import FACT_ALL_SNAPSHOTS_SQL
from snapcast.plans.staging import STG_STREAMS_SQL

HOURLY_METRICS = ("hour timestamp_ntz, level string, game_id string, language string, snapshots bigint, streams bigint, "
                  "streamers bigint, viewer_samples bigint, avg_viewers double, peak_viewers bigint")

#: Levels of the hourly metrics and the columns that each is broken down by.
LEVELS = {"all": [], "game": ["game_id"], "language": ["language"], "game_language": ["game_id", "language"]}


def _at_each_level(rows: DataFrame) -> DataFrame:
    """Each row once for every level, with ``game_id`` and ``language`` only where the level has them."""
    def at(level: str, by: list[str]):
        return F.struct(F.lit(level).alias("level"), *[
            (F.col(c) if c in by else F.lit(None).cast("string")).alias(c) for c in ("game_id", "language")])

    levels = F.explode(F.array(*[at(level, by) for level, by in LEVELS.items()])).alias("at")
    return rows.select(*[c for c in rows.columns if c not in ("game_id", "language")], levels)


def hourly_audience_metrics(staged: DataFrame) -> DataFrame:
    """Audience of each hour as a whole, by game, by language, and by both (``HOURLY_METRICS``).

    ``snapshots`` counts those of the whole hour, and ``avg_viewers`` is taken over them, so a
    group that was live for half the hour counts half. ``peak_viewers`` is the most a group had
    in one snapshot. Rows are added up by game and language before they are repeated for the
    levels, so few rows move, also of a game with a tenth of the audience.
    """
    hour = F.date_trunc("hour", "snapshot_timestamp").cast("timestamp_ntz").alias("hour")
    rows = staged.select(hour, "snapshot_timestamp", "game_id", "language", "stream_id", "user_id", "viewer_count")
    by_snapshot = rows.groupBy("hour", "snapshot_timestamp", "game_id", "language").agg(F.sum("viewer_count").alias("viewers"))
    viewers = _at_each_level(by_snapshot).groupBy("hour", "snapshot_timestamp", "at").agg(F.sum("viewers").alias("viewers")).groupBy(
        "hour", "at").agg(F.sum("viewers").alias("viewer_samples"), F.max("viewers").alias("peak_viewers"))
    ids = rows.select("hour", "game_id", "language", "stream_id", "user_id").distinct()
    counts = _at_each_level(ids).groupBy("hour", "at").agg(
        F.count_distinct("stream_id").alias("streams"), F.count_distinct("user_id").alias("streamers"))
    # Put together by grouping, which takes NULL as a value like any other.
    both = viewers.unionByName(counts, allowMissingColumns=True).groupBy("hour", "at").agg(
        *[F.max(c).alias(c) for c in ("streams", "streamers", "viewer_samples", "peak_viewers")])
    snapshots = rows.groupBy("hour").agg(F.count_distinct("snapshot_timestamp").alias("snapshots"))
    return both.join(snapshots, "hour").select(
        "hour", "at.*", "snapshots", "streams", "streamers", "viewer_samples",
        (F.col("viewer_samples") / F.col("snapshots")).alias("avg_viewers"), "peak_viewers")


def names_at(rows: DataFrame, key: str, history: DataFrame, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: what the version of ``key`` valid at their ``snapshot_timestamp`` has
    as ``value``, or its first version if all begin later. NULL and unknown keys get NULL.

    ``history`` has ``key, value, valid_from, valid_to``. Rows meet one record for each key and
    day, which lists the versions known that day: the last one of earlier days, then those that
    begin on it. So a key with much of the history is split by days, and each row gets one match.
    """
    version = F.struct(F.col("valid_from").alias("since"), F.col(value).alias("value"))
    begins = history.where(F.col("valid_to").isNull() | (F.col("valid_to") != F.col("valid_from"))).groupBy(
        F.col(key).alias("key"), F.to_date("valid_from").alias("day")).agg(F.sort_array(F.collect_list(version)).alias("begin"))
    day = F.to_date("snapshot_timestamp")
    days = rows.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), day.alias("day")).distinct()
    # One row for each key and day on which it was seen or renamed.
    window = Window.partitionBy("key").orderBy("day")
    carried = F.last(F.element_at("begin", -1), ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first(F.element_at("begin", 1), ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    known = days.join(begins, ["key", "day"], "full").select("key", "day", F.concat(
        F.array(F.coalesce(carried, first)), F.coalesce("begin", F.array().cast(begins.schema["begin"].dataType))).alias("known"))
    begun = F.filter("known", lambda v: v["since"] <= F.col("snapshot_timestamp"))
    at = F.coalesce(F.get(begun, F.size(begun) - 1), F.get("known", F.lit(0)))
    return rows.join(known, (rows[key] == known["key"]) & (day == known["day"]), "left").select(
        *[rows[c] for c in rows.columns], at["value"].alias(name))


def fact_names_at_snapshot(fact: DataFrame, streamers: DataFrame, games: DataFrame) -> DataFrame:
    """Every fact row with the streamer and game name of its time, so renames leave history alone.
    ``streamers`` and ``games`` are type 2 histories (``plans.history.name_history``)."""
    rows = fact.select("stream_id", "snapshot_timestamp", "user_id", "game_id")
    named = names_at(rows, "user_id", streamers, "display_name", "streamer_name")
    return names_at(named, "game_id", games, "game_name", "game_name")


# Reference SQL (DuckDB), used as test oracles.
HOURLY_AUDIENCE_METRICS_SQL = f"""
WITH s AS (SELECT date_trunc('hour', snapshot_timestamp) AS hour, * FROM ({STG_STREAMS_SQL})),
per AS (
  SELECT hour, snapshot_timestamp, game_id, language, GROUPING(game_id) AS g, GROUPING(language) AS l, sum(viewer_count) AS v
  FROM s GROUP BY GROUPING SETS ((hour, snapshot_timestamp), (hour, snapshot_timestamp, game_id),
                                 (hour, snapshot_timestamp, language), (hour, snapshot_timestamp, game_id, language))
), sums AS (
  SELECT hour, g, l, game_id, language, sum(v) AS viewer_samples, max(v) AS peak_viewers FROM per GROUP BY ALL
), ids AS (
  SELECT hour, GROUPING(game_id) AS g, GROUPING(language) AS l, game_id, language,
         count(DISTINCT stream_id) AS streams, count(DISTINCT user_id) AS streamers
  FROM s GROUP BY GROUPING SETS ((hour), (hour, game_id), (hour, language), (hour, game_id, language))
), n AS (SELECT hour, count(DISTINCT snapshot_timestamp) AS snapshots FROM s GROUP BY 1)
SELECT CAST(sums.hour AS TIMESTAMP) AS hour,
       CASE WHEN sums.g = 1 AND sums.l = 1 THEN 'all' WHEN sums.l = 1 THEN 'game' WHEN sums.g = 1 THEN 'language' ELSE 'game_language' END AS level,
       sums.game_id, sums.language, snapshots, streams, streamers, CAST(viewer_samples AS BIGINT) AS viewer_samples,
       CAST(viewer_samples AS DOUBLE) / snapshots AS avg_viewers, CAST(peak_viewers AS BIGINT) AS peak_viewers
FROM sums JOIN ids ON sums.hour = ids.hour AND sums.g = ids.g AND sums.l = ids.l
  AND sums.game_id IS NOT DISTINCT FROM ids.game_id AND sums.language IS NOT DISTINCT FROM ids.language
JOIN n ON n.hour = sums.hour
"""


def _name_at_sql(history: str, key: str, value: str) -> str:
    return f"""(SELECT arg_min({value}, CASE WHEN valid_from <= snapshot_timestamp
                 THEN epoch_us(snapshot_timestamp) - epoch_us(valid_from) ELSE 1000000000000000000 + epoch_us(valid_from) END)
               FROM (SELECT {key}, coalesce({value}, '<null>') AS {value}, valid_from FROM {history}
                     WHERE valid_to IS NULL OR valid_to <> valid_from) h WHERE h.{key} = f.{key})"""


FACT_NAMES_AT_SNAPSHOT_SQL = f"""
WITH users AS ({STREAMER_NAME_HISTORY_SQL}), games AS ({GAME_NAME_HISTORY_SQL})
SELECT stream_id, snapshot_timestamp, user_id, game_id,
       nullif({_name_at_sql("users", "user_id", "display_name")}, '<null>') AS streamer_name,
       nullif({_name_at_sql("games", "game_id", "game_name")}, '<null>') AS game_name
FROM ({FACT_ALL_SNAPSHOTS_SQL}) f
"""
