"""Audience analytics over staged streams (one row per broadcast per snapshot).

Grouping keys are snapshots, days, games, streamers and broadcasts. Groups that
can be hot (a game holding a tenth of all rows, a channel live in every snapshot)
are only ever aggregated with combinable aggregates, which Spark pre-aggregates
before the shuffle. Windows are used only where a group is bounded: a snapshot
(one capture) or a broadcast (one stream's lifetime).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapcast.functions.keys import utc_date
from snapcast.operators.scans import sequence_numbers
from snapcast.plans.staging import STG_GAMES_SQL, STG_STREAMS_SQL, STREAM_RECORDS_SQL


def _nonblank(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def _share_per_snapshot(stg: DataFrame, group: str, value: str) -> DataFrame:
    g = stg.groupBy("snapshot_timestamp", group).agg(
        F.count(F.lit(1)).alias("streams"), F.sum("viewer_count").alias(value)
    )
    # The window runs over already aggregated groups of one snapshot.
    total = F.sum(value).over(Window.partitionBy("snapshot_timestamp"))
    return g.withColumn("share", F.try_divide(F.col(value).cast("double"), total))


def viewers_by_language(stg: DataFrame) -> DataFrame:
    """Broadcasts, summed viewers and viewer share per language in every snapshot."""
    return _share_per_snapshot(stg, "language", "total_viewers").select(
        "snapshot_timestamp", "language", "streams", "total_viewers", "share"
    )


def game_viewer_share(stg: DataFrame) -> DataFrame:
    """Broadcasts and viewer share per game id in every snapshot; '' and NULL are
    separate groups."""
    return _share_per_snapshot(stg, "game_id", "viewers").select(
        "snapshot_timestamp", "game_id", "streams", "viewers", "share"
    )


def top_games_per_day(stg: DataFrame, games: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` games with the most summed viewer samples on each UTC day, named by
    their latest name (NULL when the game was never looked up)."""
    per = stg.where(_nonblank("game_id")).groupBy(
        utc_date("snapshot_timestamp").alias("day"), "game_id"
    ).agg(F.sum("viewer_count").alias("viewers"))
    w = Window.partitionBy("day").orderBy(F.col("viewers").desc_nulls_last(), F.col("game_id"))
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = games.where(F.col("game_id").isNotNull()).select("game_id", "game_name")
    return top.join(names, "game_id", "left").select("day", "rank", "game_id", "game_name", "viewers")


def streamer_daily_peak(stg: DataFrame) -> DataFrame:
    """Per streamer and UTC day: peak viewers, snapshots live, broadcasts."""
    return stg.where(F.col("user_id").isNotNull()).groupBy(
        "user_id", utc_date("snapshot_timestamp").alias("day")
    ).agg(
        F.max("viewer_count").alias("peak_viewers"),
        F.count_distinct("snapshot_timestamp").alias("snapshots"),
        F.count_distinct("stream_id").alias("broadcasts"),
    )


def broadcast_sessions(stg: DataFrame) -> DataFrame:
    """One summary per broadcast: streamer of its first snapshot, first and last
    seen, snapshots, peak and mean viewers, start time and distinct games."""
    return stg.where(F.col("stream_id").isNotNull()).groupBy("stream_id").agg(
        F.min(F.struct("snapshot_timestamp", "user_id")).getField("user_id").alias("user_id"),
        F.min("snapshot_timestamp").alias("first_seen"),
        F.max("snapshot_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("viewer_count").alias("peak_viewers"),
        F.avg("viewer_count").alias("avg_viewers"),
        F.min("started_at_timestamp").alias("started_at"),
        F.count_distinct(F.when(_nonblank("game_id"), F.col("game_id"))).alias("games"),
    )


def _snapshot_rank() -> F.Column:
    w = Window.partitionBy("snapshot_timestamp").orderBy(
        F.col("viewer_count").desc_nulls_last(), F.col("stream_id").asc_nulls_last()
    )
    return F.row_number().over(w)


def rank_changes(stg: DataFrame) -> DataFrame:
    """Rank of each broadcast in every snapshot, and its change in rank and viewers
    since the broadcast's previous snapshot."""
    ranked = stg.withColumn("rank", _snapshot_rank()).where(F.col("stream_id").isNotNull())
    w = Window.partitionBy("stream_id").orderBy("snapshot_timestamp")
    return ranked.select(
        "stream_id", "snapshot_timestamp", "rank",
        F.lag("snapshot_timestamp").over(w).alias("prev_snapshot"),
        F.lag("rank").over(w).alias("prev_rank"),
        (F.col("viewer_count") - F.lag("viewer_count").over(w)).alias("viewer_change"),
    )


def latest_snapshot_streams(snapshot: DataFrame) -> DataFrame:
    """The rows of one snapshot ranked by viewers (descending, NULL last), then
    stream id."""
    return snapshot.select(
        "stream_id", "user_id", "game_id", "viewer_count", _snapshot_rank().alias("rank")
    )


def mature_share_by_game(stg: DataFrame) -> DataFrame:
    """Share of snapshot rows flagged mature, per non-blank game id."""
    return stg.where(_nonblank("game_id")).groupBy("game_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_mature")).alias("mature_rows"),
        F.try_divide(F.count_if(F.col("is_mature")).cast("double"), F.count("is_mature")).alias(
            "mature_share"
        ),
    )


def first_seen_streamers(stg: DataFrame) -> DataFrame:
    """When each streamer first appeared, with the smallest stream id at that
    snapshot and its game. A single combinable minimum over a struct, so a hot
    streamer costs one partial row per task."""
    first = F.min(
        F.struct(
            "snapshot_timestamp", F.col("stream_id").isNull().alias("n"), "stream_id", "game_id"
        )
    )
    return stg.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(first.alias("_f")).select(
        "user_id",
        F.col("_f.snapshot_timestamp").alias("first_seen"),
        F.col("_f.stream_id").alias("first_stream_id"),
        F.col("_f.game_id").alias("first_game_id"),
    )


def daily_unique_streamers(stg: DataFrame) -> DataFrame:
    """Per UTC day: distinct streamers, broadcasts and games, and streamers seen for
    the first time that day."""
    days = stg.groupBy(utc_date("snapshot_timestamp").alias("day")).agg(
        F.count_distinct("user_id").alias("streamers"),
        F.count_distinct("stream_id").alias("broadcasts"),
        F.count_distinct(F.when(_nonblank("game_id"), F.col("game_id"))).alias("games"),
    )
    new = first_seen_streamers(stg).groupBy(utc_date("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_streamers")
    )
    out = days.join(new, "day", "left")
    return out.select(
        "day", "streamers", "broadcasts", "games",
        F.coalesce("new_streamers", F.lit(0)).cast("bigint").alias("new_streamers"),
    )


def approx_daily_unique_streamers(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimates of distinct streamers and broadcasts."""
    return stg.groupBy(utc_date("snapshot_timestamp").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_streamers"),
        F.approx_count_distinct("stream_id", rsd).cast("double").alias("approx_broadcasts"),
    )


def game_switches(stg: DataFrame) -> DataFrame:
    """Broadcasts whose game differs from their previous snapshot's (NULL equals
    NULL, '' is a value of its own)."""
    w = Window.partitionBy("stream_id").orderBy("snapshot_timestamp")
    d = stg.where(F.col("stream_id").isNotNull()).select(
        "stream_id", "snapshot_timestamp", "game_id",
        F.lag("game_id").over(w).alias("from_game_id"),
        F.row_number().over(w).alias("_rn"),
    )
    return d.where((F.col("_rn") > 1) & ~F.col("game_id").eqNullSafe(F.col("from_game_id"))).select(
        "stream_id", "snapshot_timestamp", "from_game_id", F.col("game_id").alias("to_game_id")
    )


def hourly_viewer_profile(stg: DataFrame) -> DataFrame:
    """Mean and largest summed audience of the snapshots taken in each UTC hour."""
    snaps = stg.groupBy("snapshot_timestamp").agg(
        F.coalesce(F.sum("viewer_count"), F.lit(0)).alias("_total")
    )
    return snaps.groupBy(F.hour("snapshot_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("_total").alias("avg_total_viewers"),
        F.max("_total").cast("bigint").alias("max_total_viewers"),
    )


def snapshot_summary(stg: DataFrame) -> DataFrame:
    """Size and audience of every snapshot."""
    return stg.groupBy("snapshot_timestamp").agg(
        F.count(F.lit(1)).alias("streams"),
        F.count_distinct("user_id").alias("streamers"),
        F.sum("viewer_count").alias("total_viewers"),
        F.max("viewer_count").alias("max_viewers"),
        F.count_if(~_nonblank("game_id")).alias("blank_games"),
    )


def newest_snapshot_time(stg: DataFrame) -> DataFrame:
    """One row: newest snapshot, number of snapshots and staged rows."""
    return stg.agg(
        F.max("snapshot_timestamp").alias("newest_snapshot"),
        F.count_distinct("snapshot_timestamp").alias("snapshots"),
        F.count(F.lit(1)).alias("staged_rows"),
    )


def approx_viewer_quantiles(stg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of viewer counts per game from a
    Greenwald-Khanna summary; the rank error is at most 1/accuracy of the group."""
    q = F.percentile_approx("viewer_count", [0.5, 0.9, 0.99], accuracy)
    return stg.where(_nonblank("game_id") & F.col("viewer_count").isNotNull()).groupBy(
        "game_id"
    ).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "game_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_streamers(stg: DataFrame, share: float = 0.01) -> DataFrame:
    """Streamers holding at least ``share`` of all summed viewer samples.

    The per-streamer sums are a combinable aggregation: each task holds one running
    sum per streamer it has seen and spills when memory runs short, so memory per
    task stays bounded; the total is a global sum. The estimate is exact.
    """
    rows = stg.where(F.col("user_id").isNotNull() & F.col("viewer_count").isNotNull())
    per = rows.groupBy("user_id").agg(F.sum("viewer_count").alias("_v"))
    # The total is one number; it enters the plan as a literal threshold.
    total = rows.agg(F.sum("viewer_count")).first()[0]
    if not total:
        return per.where(F.lit(False)).select(
            "user_id", F.lit(None).cast("double").alias("est_viewers"),
            F.lit(None).cast("double").alias("share"),
        )
    return per.where(F.col("_v") >= F.lit(total * share)).select(
        "user_id", F.col("_v").cast("double").alias("est_viewers"),
        (F.col("_v") / F.lit(float(total))).alias("share"),
    )


def stream_gaps(raw_streams: DataFrame) -> DataFrame:
    """Broadcasts missing from captures of their collector between two appearances:
    ``stream_id, collector, prev_snapshot, snapshot_timestamp, missing_snapshots``.

    A broadcast that drops out of the listing and comes back was usually pushed
    across a page boundary while the capture paged. Snapshots of each collector are
    numbered day by day (``operators.scans.sequence_numbers``, so a busy collector
    never sits in one task); a broadcast's
    consecutive appearances then differ by more than one number exactly when
    captures in between missed it. Only snapshots with staged records count. They are
    told apart and ordered by capture stamp, so reloaded and late files leave no gaps.
    """
    from snapcast.functions.keys import capture_stamp, collector_of, stamp_time
    from snapcast.plans.staging import stream_records

    rec = stream_records(raw_streams).select(
        "stream_id", stamp_time(capture_stamp("source_file")).alias("snapshot_timestamp"),
        collector_of("source_file").alias("collector"),
    )
    snaps = sequence_numbers(
        rec.select("collector", "snapshot_timestamp").distinct(), ["collector"],
        "snapshot_timestamp", utc_date("snapshot_timestamp"), "_n",
    )
    seen = rec.where(F.col("stream_id").isNotNull()).select(
        "stream_id", "collector", "snapshot_timestamp"
    ).distinct().join(snaps, ["collector", "snapshot_timestamp"], "inner")
    w = Window.partitionBy("stream_id", "collector").orderBy("snapshot_timestamp")
    out = seen.select(
        "stream_id", "collector",
        F.lag("snapshot_timestamp").over(w).alias("prev_snapshot"), "snapshot_timestamp",
        (F.col("_n") - F.lag("_n").over(w) - 1).cast("bigint").alias("missing_snapshots"),
    )
    return out.where(F.col("missing_snapshots") > 0)


# Reference SQL (DuckDB) for the analytics, used as test oracles.
STG = f"({STG_STREAMS_SQL})"

VIEWERS_BY_LANGUAGE_SQL = f"""
WITH g AS (
  SELECT snapshot_timestamp, language, count(*) AS streams,
         CAST(sum(viewer_count) AS BIGINT) AS total_viewers
  FROM {STG} GROUP BY ALL
)
SELECT *, CASE WHEN sum(total_viewers) OVER (PARTITION BY snapshot_timestamp) = 0 THEN NULL
               ELSE total_viewers / sum(total_viewers) OVER (PARTITION BY snapshot_timestamp) END AS share
FROM g
"""

GAME_VIEWER_SHARE_SQL = f"""
WITH g AS (
  SELECT snapshot_timestamp, game_id, count(*) AS streams, CAST(sum(viewer_count) AS BIGINT) AS viewers
  FROM {STG} GROUP BY ALL
)
SELECT *, CASE WHEN sum(viewers) OVER (PARTITION BY snapshot_timestamp) = 0 THEN NULL
               ELSE viewers / sum(viewers) OVER (PARTITION BY snapshot_timestamp) END AS share
FROM g
"""

TOP_GAMES_PER_DAY_SQL = f"""
WITH per AS (
  SELECT CAST(snapshot_timestamp AS DATE) AS day, game_id, CAST(sum(viewer_count) AS BIGINT) AS viewers
  FROM {STG} WHERE game_id IS NOT NULL AND game_id <> '' GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY viewers DESC NULLS LAST, game_id) AS INTEGER) AS rank
  FROM per
)
SELECT r.day, r.rank, r.game_id, g.game_name, r.viewers
FROM ranked r LEFT JOIN ({STG_GAMES_SQL}) g ON r.game_id = g.game_id
WHERE r.rank <= 5
"""

STREAMER_DAILY_PEAK_SQL = f"""
SELECT user_id, CAST(snapshot_timestamp AS DATE) AS day, max(viewer_count) AS peak_viewers,
       count(DISTINCT snapshot_timestamp) AS snapshots, count(DISTINCT stream_id) AS broadcasts
FROM {STG} WHERE user_id IS NOT NULL GROUP BY ALL
"""

BROADCAST_SESSIONS_SQL = f"""
SELECT stream_id, arg_min_null(user_id, snapshot_timestamp) AS user_id,
       min(snapshot_timestamp) AS first_seen, max(snapshot_timestamp) AS last_seen,
       count(*) AS snapshots, max(viewer_count) AS peak_viewers, avg(viewer_count) AS avg_viewers,
       min(started_at_timestamp) AS started_at,
       count(DISTINCT CASE WHEN game_id <> '' THEN game_id END) AS games
FROM {STG} WHERE stream_id IS NOT NULL GROUP BY stream_id
"""

RANK_CHANGES_SQL = f"""
WITH r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_timestamp
              ORDER BY viewer_count DESC NULLS LAST, stream_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM {STG}
)
SELECT stream_id, snapshot_timestamp, rank,
       lag(snapshot_timestamp) OVER w AS prev_snapshot, lag(rank) OVER w AS prev_rank,
       viewer_count - lag(viewer_count) OVER w AS viewer_change
FROM r WHERE stream_id IS NOT NULL
WINDOW w AS (PARTITION BY stream_id ORDER BY snapshot_timestamp)
"""

MATURE_SHARE_BY_GAME_SQL = f"""
SELECT game_id, count(*) AS rows, count(*) FILTER (WHERE is_mature) AS mature_rows,
       CASE WHEN count(is_mature) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_mature)) / count(is_mature) END AS mature_share
FROM {STG} WHERE game_id IS NOT NULL AND game_id <> '' GROUP BY game_id
"""

FIRST_SEEN_STREAMERS_SQL = f"""
SELECT user_id, snapshot_timestamp AS first_seen, stream_id AS first_stream_id, game_id AS first_game_id
FROM {STG} WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id
                           ORDER BY snapshot_timestamp, stream_id ASC NULLS LAST) = 1
"""

DAILY_UNIQUE_STREAMERS_SQL = f"""
WITH f AS ({FIRST_SEEN_STREAMERS_SQL}),
n AS (SELECT CAST(first_seen AS DATE) AS day, count(*) AS new_streamers FROM f GROUP BY 1)
SELECT d.day, d.streamers, d.broadcasts, d.games, coalesce(n.new_streamers, 0) AS new_streamers
FROM (
  SELECT CAST(snapshot_timestamp AS DATE) AS day, count(DISTINCT user_id) AS streamers,
         count(DISTINCT stream_id) AS broadcasts,
         count(DISTINCT CASE WHEN game_id <> '' THEN game_id END) AS games
  FROM {STG} GROUP BY 1
) d LEFT JOIN n ON d.day = n.day
"""

GAME_SWITCHES_SQL = f"""
SELECT stream_id, snapshot_timestamp, from_game_id, to_game_id FROM (
  SELECT stream_id, snapshot_timestamp, game_id AS to_game_id,
         lag(game_id) OVER w AS from_game_id, row_number() OVER w AS rn
  FROM {STG} WHERE stream_id IS NOT NULL
  WINDOW w AS (PARTITION BY stream_id ORDER BY snapshot_timestamp)
) WHERE rn > 1 AND to_game_id IS DISTINCT FROM from_game_id
"""

HOURLY_VIEWER_PROFILE_SQL = f"""
WITH s AS (SELECT snapshot_timestamp, coalesce(sum(viewer_count), 0) AS total FROM {STG} GROUP BY 1)
SELECT CAST(hour(snapshot_timestamp) AS INTEGER) AS hour, count(*) AS snapshots,
       avg(total) AS avg_total_viewers, CAST(max(total) AS BIGINT) AS max_total_viewers
FROM s GROUP BY 1
"""

SNAPSHOT_SUMMARY_SQL = f"""
SELECT snapshot_timestamp, count(*) AS streams, count(DISTINCT user_id) AS streamers,
       CAST(sum(viewer_count) AS BIGINT) AS total_viewers, max(viewer_count) AS max_viewers,
       count(*) FILTER (WHERE game_id IS NULL OR game_id = '') AS blank_games
FROM {STG} GROUP BY 1
"""

NEWEST_SNAPSHOT_TIME_SQL = f"""
SELECT max(snapshot_timestamp) AS newest_snapshot, count(DISTINCT snapshot_timestamp) AS snapshots,
       count(*) AS staged_rows
FROM {STG}
"""

LATEST_SNAPSHOT_STREAMS_SQL = f"""
SELECT stream_id, user_id, game_id, viewer_count,
       CAST(row_number() OVER (ORDER BY viewer_count DESC NULLS LAST, stream_id ASC NULLS LAST) AS INTEGER) AS rank
FROM {STG}
WHERE snapshot_timestamp = (SELECT max(snapshot_timestamp) FROM {STG})
"""

ROWS_AFTER_MARK_SQL = f"""
SELECT stream_id, snapshot_timestamp, user_id, game_id, viewer_count
FROM {STG}
WHERE snapshot_timestamp > (SELECT max(snapshot_timestamp) - INTERVAL 6 HOUR FROM {STG})
"""

STREAM_GAPS_SQL = f"""
WITH rec AS (
  SELECT stream_id, split_part(source_file, '/', 1) AS collector,
         strptime(regexp_extract(source_file, '_([0-9]{{8}}_[0-9]{{6}})\\.json$', 1), '%Y%m%d_%H%M%S') AS snapshot_timestamp
  FROM ({STREAM_RECORDS_SQL})
),
snaps AS (
  SELECT collector, snapshot_timestamp,
         row_number() OVER (PARTITION BY collector ORDER BY snapshot_timestamp) AS n
  FROM (SELECT DISTINCT collector, snapshot_timestamp FROM rec)
),
seen AS (
  SELECT DISTINCT r.stream_id, r.collector, r.snapshot_timestamp, s.n
  FROM rec r JOIN snaps s USING (collector, snapshot_timestamp)
  WHERE r.stream_id IS NOT NULL
)
SELECT * FROM (
  SELECT stream_id, collector, lag(snapshot_timestamp) OVER w AS prev_snapshot, snapshot_timestamp,
         n - lag(n) OVER w - 1 AS missing_snapshots
  FROM seen WINDOW w AS (PARTITION BY stream_id, collector ORDER BY snapshot_timestamp)
) WHERE missing_snapshots > 0
"""
