"""The two analytical reports over the star schema, and their approximate variant.

Both reports group by a name, not an id: ids sharing a name merge, and a renamed
streamer or game counts under its latest name for all history. Aggregation runs
on the fact by id first (combining map-side, so a channel that is live in every
snapshot sends one partial row per task), and only those per-id rows meet the
dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcast.plans.marts import DIM_GAMES_SQL, DIM_STREAMERS_SQL, FACT_ALL_SNAPSHOTS_SQL


def top_streamers(fact: DataFrame, streamers: DataFrame, k: int = 10) -> DataFrame:
    """``streamer_name, total_viewers, snapshot_count``: the top ``k`` display names by
    summed viewer samples (a sum of samples, not a count of people)."""
    per_user = fact.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("viewer_count").alias("_v"), F.count(F.lit(1)).alias("_n")
    )
    names = streamers.where(F.col("user_id").isNotNull()).select("user_id", "display_name")
    joined = per_user.join(names, "user_id", "inner")
    out = joined.groupBy(F.col("display_name").alias("streamer_name")).agg(
        F.sum("_v").cast("bigint").alias("total_viewers"),
        F.sum("_n").cast("bigint").alias("snapshot_count"),
    )
    return out.orderBy(
        F.col("total_viewers").desc_nulls_last(), F.col("streamer_name").asc_nulls_last()
    ).limit(k)


def _games_lookup(games: DataFrame) -> DataFrame:
    return games.where(F.col("game_id").isNotNull() & (F.col("game_id") != "")).select("game_id", "game_name")


def popular_games(fact: DataFrame, games: DataFrame) -> DataFrame:
    """``game_name, unique_streams, avg_viewers`` for every game name, ranked by
    distinct broadcasts. The mean is over snapshot rows, so long broadcasts weigh
    more. Blank, NULL and unknown game ids drop out."""
    per = fact.where(F.col("game_id").isNotNull() & (F.col("game_id") != "")).groupBy(
        "game_id", "stream_id"
    ).agg(F.sum("viewer_count").alias("_s"), F.count("viewer_count").alias("_c"))
    joined = per.join(_games_lookup(games), "game_id", "inner")
    per_name_stream = joined.groupBy("game_name", "stream_id").agg(
        F.sum("_s").alias("_s"), F.sum("_c").alias("_c")
    )
    out = per_name_stream.groupBy("game_name").agg(
        F.count("stream_id").cast("bigint").alias("unique_streams"),
        F.try_divide(F.sum("_s").cast("double"), F.sum("_c")).alias("avg_viewers"),
    )
    return out.orderBy(F.col("unique_streams").desc(), F.col("game_name").asc_nulls_last())


def approx_popular_games(fact: DataFrame, games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``popular_games`` with a HyperLogLog++ estimate of distinct broadcasts.

    Each task keeps one fixed-size sketch per game name and the sketches merge
    after the shuffle, so memory does not grow with the number of broadcasts.
    """
    rows = fact.where(F.col("game_id").isNotNull() & (F.col("game_id") != "")).join(
        _games_lookup(games), "game_id", "inner"
    )
    out = rows.groupBy("game_name").agg(
        F.approx_count_distinct("stream_id", rsd).cast("double").alias("approx_unique_streams"),
        F.avg("viewer_count").alias("avg_viewers"),
    )
    return out.orderBy(F.col("approx_unique_streams").desc(), F.col("game_name").asc_nulls_last())


def orphan_fact_rows(fact: DataFrame, streamers: DataFrame, games: DataFrame) -> DataFrame:
    """Fact rows whose user or game has no dimension row (and so vanish from the
    reports). NULL never matches; '' matches only a dimension id ''.

    The missing ids are found on distinct ids first; only that (usually small) set
    is joined back to the fact, broadcast when its size allows.
    """
    def missing(col: str, dim: DataFrame) -> DataFrame:
        ids = fact.select(col).where(F.col(col).isNotNull()).distinct()
        gone = ids.join(dim.select(col).where(F.col(col).isNotNull()), col, "left_anti")
        return gone.withColumn(f"_gone_{col}", F.lit(True))

    out = fact.join(missing("user_id", streamers), "user_id", "left").join(
        missing("game_id", games), "game_id", "left"
    )
    out = out.select(
        "stream_snapshot_id", "user_id", "game_id",
        (F.col("user_id").isNull() | F.col("_gone_user_id").isNotNull()).alias("missing_user"),
        (F.col("game_id").isNull() | F.col("_gone_game_id").isNotNull()).alias("missing_game"),
    )
    return out.where(F.col("missing_user") | F.col("missing_game"))


# Reference SQL (DuckDB) for the reports, used as test oracles.

TOP_STREAMERS_SQL = f"""
SELECT d.display_name AS streamer_name, CAST(sum(f.viewer_count) AS BIGINT) AS total_viewers,
       count(*) AS snapshot_count
FROM ({FACT_ALL_SNAPSHOTS_SQL}) f JOIN ({DIM_STREAMERS_SQL}) d ON f.user_id = d.user_id
GROUP BY d.display_name
ORDER BY total_viewers DESC NULLS LAST, streamer_name ASC NULLS LAST
LIMIT 10
"""

POPULAR_GAMES_SQL = f"""
SELECT d.game_name, count(DISTINCT f.stream_id) AS unique_streams,
       avg(f.viewer_count) AS avg_viewers
FROM ({FACT_ALL_SNAPSHOTS_SQL}) f JOIN ({DIM_GAMES_SQL}) d ON f.game_id = d.game_id
WHERE f.game_id <> ''
GROUP BY d.game_name
ORDER BY unique_streams DESC, game_name ASC NULLS LAST
"""

ORPHAN_FACT_ROWS_SQL = f"""
WITH f AS ({FACT_ALL_SNAPSHOTS_SQL}),
s AS (SELECT DISTINCT user_id FROM ({DIM_STREAMERS_SQL}) WHERE user_id IS NOT NULL),
g AS (SELECT DISTINCT game_id FROM ({DIM_GAMES_SQL}) WHERE game_id IS NOT NULL)
SELECT stream_snapshot_id, user_id, game_id,
       (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM s)) AS missing_user,
       (game_id IS NULL OR game_id NOT IN (SELECT game_id FROM g)) AS missing_game
FROM f
WHERE (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM s))
   OR (game_id IS NULL OR game_id NOT IN (SELECT game_id FROM g))
"""
