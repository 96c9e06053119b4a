"""Watching and broadcasting habits: hours watched, returning streamers and related games.

Hours and days go by when a file was captured, not by when or how often it was loaded, so late
and repeated loads leave them alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapcast.functions.json import json_array
from snapcast.functions.keys import utc_date
from snapcast.operators.dedup import keep_first
from snapcast.operators.quality import drop_blank_keys
from snapcast.plans.staging import STG_STREAMS_SQL, STREAM_RECORDS_SQL, stream_records
from snapcast.sources.landed import with_capture

#: Seconds that a capture stands for at most: the time between scheduled captures.
LONGEST = 900


def capture_spans(streams: DataFrame) -> DataFrame:
    """``source_file, loaded_at, capture_time, seconds`` of every streams file with a readable load.

    ``loaded_at`` is its earliest readable load. ``seconds`` lasts until the collector's next file,
    readable or not, but ``LONGEST`` at most. Files without a time in their name are left out.
    """
    readable = F.when(json_array("raw_json").isNotNull(), F.col("loaded_at"))
    files = with_capture(streams.select("source_file", readable.alias("loaded_at")).groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"))).where(F.col("capture_time").isNotNull())
    at = F.unix_seconds(F.col("capture_time").cast("timestamp"))
    # One row a file: a collector has about a hundred a day.
    following = F.lead(at).over(Window.partitionBy("collector").orderBy("capture_time"))
    return files.withColumn("seconds", F.least(following - at, F.lit(LONGEST))).where(F.col("loaded_at").isNotNull()).select(
        "source_file", "loaded_at", "capture_time", "seconds")


def captured_streams(streams: DataFrame) -> DataFrame:
    """``capture_time, seconds, stream_id, user_id, game_id, viewer_count``: each broadcast once for
    every streams file that lists it, from the file's earliest readable load."""
    records = stream_records(streams).select(
        "source_file", "loaded_at", "position", "stream_id", "user_id", "game_id", "viewer_count")
    # Records meet the few columns of their file; file texts never move. Spark takes the records for as
    # small as their compressed files and would broadcast them all, so a merge join is asked for.
    rows = records.join(capture_spans(streams).hint("merge"), ["source_file", "loaded_at"])
    # A file has one load here; naming it lets the records stay where the join has put them.
    return keep_first(rows, ["source_file", "loaded_at", "stream_id"], [F.col("position").asc()]).select(
        "capture_time", "seconds", "stream_id", "user_id", "game_id", "viewer_count")


def hours_watched(captured: DataFrame) -> DataFrame:
    """``day, user_id, game_id, hours_live, hours_watched`` of ``captured_streams``.

    A broadcast counts for the time its capture stands for, parallel ones each for their own.
    Unknown viewer counts are ignored; ``hours_watched`` is NULL if there are no others.
    """
    # Whole seconds add up exactly, in any order.
    watched = F.sum(F.col("viewer_count").cast("double") * F.col("seconds"))
    return captured.groupBy(utc_date("capture_time").alias("day"), "user_id", "game_id").agg(
        (F.sum("seconds") / 3600).alias("hours_live"), (watched / 3600).alias("hours_watched"))


def streamer_retention(captured: DataFrame) -> DataFrame:
    """``cohort_day, day, streamers, active, retention``: how many of the streamers first captured on
    ``cohort_day`` are live on each later day with captures, 0 included. Unknown streamers are left out."""
    live = captured.where(F.col("user_id").isNotNull()).select("user_id", utc_date("capture_time").alias("day"))
    # A streamer's days are as many as the calendar's, however often they are live.
    days = live.groupBy("user_id").agg(F.collect_set("day").alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day")).groupBy(
        "cohort_day", "day").agg(F.count("*").alias("active"))
    # One row a day, which lists itself and all later days.
    later = F.collect_list("day").over(Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    cohorts = active.groupBy("day").agg(F.max(F.when(F.col("cohort_day") == F.col("day"), F.col("active"))).alias("streamers"))
    grid = cohorts.withColumn("later", later).where(F.col("streamers").isNotNull()).select(
        F.col("day").alias("cohort_day"), F.explode("later").alias("day"), "streamers", F.lit(0).cast("bigint").alias("active"))
    # Adding counts to the grid's zeros takes no join, so Spark has nothing to broadcast through the driver.
    return grid.unionByName(active, allowMissingColumns=True).groupBy("cohort_day", "day").agg(
        F.max("streamers").alias("streamers"), F.sum("active").alias("active")).withColumn("retention", F.col("active") / F.col("streamers"))


def related_games(staged: DataFrame) -> DataFrame:
    """``game_a, game_b, streamers_a, streamers_b, shared, similarity`` of every two games that a
    streamer has both broadcast; ``similarity`` is the Jaccard index of their sets of streamers.

    Streamers with the same games are counted together before games are paired, so the many who
    keep to a few popular games cost one row a set.
    """
    played = drop_blank_keys(staged.where(F.col("user_id").isNotNull()), "game_id").groupBy("user_id").agg(
        F.sort_array(F.collect_set("game_id")).alias("games"))
    sets = played.groupBy("games").agg(F.count("*").alias("streamers"))
    sizes = sets.select(F.explode("games").alias("game"), "streamers").groupBy("game").agg(F.sum("streamers").alias("streamers"))
    firsts = sets.where(F.size("games") > 1).select("streamers", "games", F.posexplode("games").alias("at", "game_a"))
    rest = F.slice("games", F.col("at") + 2, F.size("games"))
    shared = firsts.select("game_a", F.explode(rest).alias("game_b"), "streamers").groupBy("game_a", "game_b").agg(
        F.sum("streamers").alias("shared"))
    for side in ("a", "b"):
        shared = shared.join(sizes.select(F.col("game").alias(f"game_{side}"), F.col("streamers").alias(f"streamers_{side}")), f"game_{side}")
    either = F.col("streamers_a") + F.col("streamers_b") - F.col("shared")
    return shared.select("game_a", "game_b", "streamers_a", "streamers_b", "shared", (F.col("shared") / either).alias("similarity"))


# Reference SQL (DuckDB), used as test oracles.
CAPTURED_STREAMS_SQL = rf"""
WITH files AS (
  SELECT source_file, split_part(source_file, '/', 1) AS collector,
         strptime(regexp_extract(source_file, '_([0-9]{{8}}_[0-9]{{6}})\.json$', 1), '%Y%m%d_%H%M%S') AS capture_time,
         min(loaded_at) FILTER (WHERE CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' ELSE false END) AS loaded_at
  FROM stream_files GROUP BY 1
), spans AS (
  SELECT *, coalesce((SELECT min(n.capture_time) FROM files n WHERE n.collector = f.collector AND n.capture_time > f.capture_time),
                     TIMESTAMP '9999-01-01') AS following FROM files f
)
SELECT DISTINCT ON (source_file, stream_id) capture_time, least(date_diff('second', capture_time, following), 900) AS seconds,
       stream_id, user_id, game_id, viewer_count
FROM ({STREAM_RECORDS_SQL}) JOIN spans USING (source_file, loaded_at) ORDER BY source_file, stream_id, position
"""

HOURS_WATCHED_SQL = f"""
SELECT CAST(capture_time AS DATE) AS day, user_id, game_id, sum(seconds) / 3600 AS hours_live,
       sum(viewer_count * seconds) / 3600 AS hours_watched
FROM ({CAPTURED_STREAMS_SQL}) GROUP BY ALL
"""

STREAMER_RETENTION_SQL = f"""
WITH live AS (SELECT DISTINCT user_id, CAST(capture_time AS DATE) AS day FROM ({CAPTURED_STREAMS_SQL}) WHERE user_id IS NOT NULL),
cohort AS (SELECT user_id, min(day) AS cohort_day FROM live GROUP BY 1),
size AS (SELECT cohort_day, count(*) AS streamers FROM cohort GROUP BY 1),
days AS (SELECT DISTINCT day FROM live)
SELECT cohort_day, day, streamers, count(live.user_id) AS active, count(live.user_id) / streamers AS retention
FROM size JOIN days ON day >= cohort_day JOIN cohort USING (cohort_day) LEFT JOIN live USING (user_id, day)
GROUP BY cohort_day, day, streamers
"""

RELATED_GAMES_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, game_id FROM ({STG_STREAMS_SQL}) WHERE user_id IS NOT NULL AND game_id <> ''),
n AS (SELECT game_id, count(*) AS streamers FROM p GROUP BY 1),
s AS (SELECT a.game_id AS game_a, b.game_id AS game_b, count(*) AS shared
      FROM p a JOIN p b ON a.user_id = b.user_id AND a.game_id < b.game_id GROUP BY ALL)
SELECT game_a, game_b, a.streamers AS streamers_a, b.streamers AS streamers_b, shared,
       shared / (a.streamers + b.streamers - shared) AS similarity
FROM s JOIN n a ON a.game_id = game_a JOIN n b ON b.game_id = game_b
"""
