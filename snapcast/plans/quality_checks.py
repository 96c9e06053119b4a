"""The fourteen declared data checks of the warehouse, evaluated as one report.

| check              | relation              | columns                           |
|--------------------|-----------------------|-----------------------------------|
| unique_combination | stg_streams           | stream_id, snapshot_timestamp     |
| not_null           | stg_streams           | stream_id, viewer_count, user_id, game_id |
| unique, not_null   | stg_users             | user_id                           |
| unique, not_null   | stg_games             | game_id                           |
| unique, not_null   | fact_stream_snapshots | stream_snapshot_id                |
| not_null           | fact_stream_snapshots | viewer_count, user_id, game_id    |
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapcast.operators.quality import duplicate_count, finish_report, not_null_counts
from snapcast.plans.marts import FACT_ALL_SNAPSHOTS_SQL
from snapcast.plans.staging import STG_GAMES_SQL, STG_STREAMS_SQL, STG_USERS_SQL

STREAM_NOT_NULL = ["stream_id", "viewer_count", "user_id", "game_id"]
FACT_NOT_NULL = ["stream_snapshot_id", "viewer_count", "user_id", "game_id"]


def stream_checks(stg_streams: DataFrame) -> list[DataFrame]:
    """The five checks on staged streams."""
    return [
        not_null_counts(stg_streams, "stg_streams", STREAM_NOT_NULL),
        duplicate_count(stg_streams, "stg_streams", ["stream_id", "snapshot_timestamp"],
                        "unique_combination"),
    ]


def quality_report(stg_streams: DataFrame, stg_users: DataFrame, stg_games: DataFrame,
                   fact: DataFrame) -> DataFrame:
    """``check_type, table_name, column_names, violations, passed``: 14 rows."""
    parts = stream_checks(stg_streams) + [
        not_null_counts(stg_users, "stg_users", ["user_id"]),
        duplicate_count(stg_users, "stg_users", ["user_id"], "unique"),
        not_null_counts(stg_games, "stg_games", ["game_id"]),
        duplicate_count(stg_games, "stg_games", ["game_id"], "unique"),
        not_null_counts(fact, "fact_stream_snapshots", FACT_NOT_NULL),
        duplicate_count(fact, "fact_stream_snapshots", ["stream_snapshot_id"], "unique"),
    ]
    return finish_report(parts)


# Reference SQL (DuckDB) for the declared checks, used as test oracles.
NOT_NULL_VIOLATIONS_SQL = f"""
SELECT stream_id, snapshot_timestamp, stream_id IS NULL AS null_stream_id,
       viewer_count IS NULL AS null_viewer_count, user_id IS NULL AS null_user_id,
       game_id IS NULL AS null_game_id
FROM ({STG_STREAMS_SQL})
WHERE stream_id IS NULL OR viewer_count IS NULL OR user_id IS NULL OR game_id IS NULL
"""

_STREAM_CHECKS_SQL = f"""
  SELECT 'not_null' AS check_type, 'stg_streams' AS table_name, 'stream_id' AS column_names,
         count(*) FILTER (WHERE stream_id IS NULL) AS violations FROM s
  UNION ALL SELECT 'not_null', 'stg_streams', 'viewer_count', count(*) FILTER (WHERE viewer_count IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'stg_streams', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'stg_streams', 'game_id', count(*) FILTER (WHERE game_id IS NULL) FROM s
  UNION ALL SELECT 'unique_combination', 'stg_streams', 'stream_id,snapshot_timestamp', count(*)
    FROM (SELECT stream_id, snapshot_timestamp FROM s GROUP BY ALL HAVING count(*) > 1)
"""

STREAM_CHECKS_SQL = f"""
WITH s AS ({STG_STREAMS_SQL})
SELECT check_type, table_name, column_names, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM ({_STREAM_CHECKS_SQL})
"""

QUALITY_REPORT_SQL = f"""
WITH s AS ({STG_STREAMS_SQL}), u AS ({STG_USERS_SQL}), g AS ({STG_GAMES_SQL}),
f AS ({FACT_ALL_SNAPSHOTS_SQL})
SELECT check_type, table_name, column_names, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed
FROM (
  {_STREAM_CHECKS_SQL}
  UNION ALL SELECT 'not_null', 'stg_users', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM u
  UNION ALL SELECT 'unique', 'stg_users', 'user_id', count(*)
    FROM (SELECT user_id FROM u WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'not_null', 'stg_games', 'game_id', count(*) FILTER (WHERE game_id IS NULL) FROM g
  UNION ALL SELECT 'unique', 'stg_games', 'game_id', count(*)
    FROM (SELECT game_id FROM g WHERE game_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'not_null', 'fact_stream_snapshots', 'stream_snapshot_id',
    count(*) FILTER (WHERE stream_snapshot_id IS NULL) FROM f
  UNION ALL SELECT 'not_null', 'fact_stream_snapshots', 'viewer_count', count(*) FILTER (WHERE viewer_count IS NULL) FROM f
  UNION ALL SELECT 'not_null', 'fact_stream_snapshots', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM f
  UNION ALL SELECT 'not_null', 'fact_stream_snapshots', 'game_id', count(*) FILTER (WHERE game_id IS NULL) FROM f
  UNION ALL SELECT 'unique', 'fact_stream_snapshots', 'stream_snapshot_id', count(*)
    FROM (SELECT stream_snapshot_id FROM f WHERE stream_snapshot_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
"""
