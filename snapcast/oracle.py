"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement lives beside its job's code as a top-level constant; this module
only collects them by job name. The statements read the landed tables registered
as views under their names (``stream_files``, ``user_files``, ``game_files``,
``api_pages``) and restate each job's rules independently of the Spark code.
"""

from snapcast.plans import (
    analytics, audience, capture_audit, checks_raw, daily, history, marts, monitoring, quality_checks, reports, staging,
    viewing,
)
from snapcast.sources import capture

ORACLE_SQL: dict[str, str] = {
    "stg_streams": staging.STG_STREAMS_SQL,
    "stg_users": staging.STG_USERS_SQL,
    "stg_games": staging.STG_GAMES_SQL,
    "dim_streamers": marts.DIM_STREAMERS_SQL,
    "dim_games": marts.DIM_GAMES_SQL,
    "fact_all_snapshots": marts.FACT_ALL_SNAPSHOTS_SQL,
    "fact_latest_snapshot": marts.FACT_LATEST_SNAPSHOT_SQL,
    "top_streamers": reports.TOP_STREAMERS_SQL,
    "streaming_top_streamers": reports.TOP_STREAMERS_SQL,
    "popular_games": reports.POPULAR_GAMES_SQL,
    "orphan_fact_rows": reports.ORPHAN_FACT_ROWS_SQL,
    "viewers_by_language": analytics.VIEWERS_BY_LANGUAGE_SQL,
    "game_viewer_share": analytics.GAME_VIEWER_SHARE_SQL,
    "top_games_per_day": analytics.TOP_GAMES_PER_DAY_SQL,
    "streamer_daily_peak": analytics.STREAMER_DAILY_PEAK_SQL,
    "broadcast_sessions": analytics.BROADCAST_SESSIONS_SQL,
    "rank_changes": analytics.RANK_CHANGES_SQL,
    "mature_share_by_game": analytics.MATURE_SHARE_BY_GAME_SQL,
    "first_seen_streamers": analytics.FIRST_SEEN_STREAMERS_SQL,
    "daily_unique_streamers": analytics.DAILY_UNIQUE_STREAMERS_SQL,
    "game_switches": analytics.GAME_SWITCHES_SQL,
    "hourly_viewer_profile": analytics.HOURLY_VIEWER_PROFILE_SQL,
    "snapshot_summary": analytics.SNAPSHOT_SUMMARY_SQL,
    "streaming_snapshot_summary": analytics.SNAPSHOT_SUMMARY_SQL,
    "newest_snapshot_time": analytics.NEWEST_SNAPSHOT_TIME_SQL,
    "latest_snapshot_streams": analytics.LATEST_SNAPSHOT_STREAMS_SQL,
    "rows_after_mark": analytics.ROWS_AFTER_MARK_SQL,
    "stream_gaps": analytics.STREAM_GAPS_SQL,
    "ingest_raw_files": monitoring.INGEST_RAW_FILES_SQL,
    "auto_ingest_files": monitoring.INGEST_RAW_FILES_SQL,
    "catch_up_ingest": monitoring.CATCH_UP_INGEST_SQL,
    "malformed_file_quarantine": monitoring.MALFORMED_FILE_QUARANTINE_SQL,
    "load_history": monitoring.LOAD_HISTORY_SQL,
    "ingest_usage": monitoring.INGEST_USAGE_SQL,
    "capture_summary": monitoring.CAPTURE_SUMMARY_SQL,
    "streaming_capture_summary": monitoring.CAPTURE_SUMMARY_SQL,
    "reloaded_files": monitoring.RELOADED_FILES_SQL,
    "late_files": monitoring.LATE_FILES_SQL,
    "capture_completeness": monitoring.CAPTURE_COMPLETENESS_SQL,
    "lookup_coverage": monitoring.LOOKUP_COVERAGE_SQL,
    "not_null_violations": quality_checks.NOT_NULL_VIOLATIONS_SQL,
    "quality_report": quality_checks.QUALITY_REPORT_SQL,
    "streaming_quality_counts": quality_checks.STREAM_CHECKS_SQL,
    "unique_violations": checks_raw.UNIQUE_VIOLATIONS_SQL,
    "unique_combination_violations": checks_raw.UNIQUE_COMBINATION_VIOLATIONS_SQL,
    "strict_type_check": checks_raw.STRICT_TYPE_CHECK_SQL,
    "streamer_name_history": history.STREAMER_NAME_HISTORY_SQL,
    "game_name_history": history.GAME_NAME_HISTORY_SQL,
    "merge_user_updates": history.MERGE_USER_UPDATES_SQL,
    "unpack_pages": capture.UNPACK_PAGES_SQL,
    "page_capture_audit": capture.PAGE_CAPTURE_AUDIT_SQL,
    "scheduled_fact_replay": marts.SCHEDULED_FACT_REPLAY_SQL,
    "daily_refresh_reports": daily.DAILY_REFRESH_REPORTS_SQL,
    "hourly_audience_metrics": audience.HOURLY_AUDIENCE_METRICS_SQL,
    "fact_names_at_snapshot": audience.FACT_NAMES_AT_SNAPSHOT_SQL,
    "capture_outages": capture_audit.CAPTURE_OUTAGES_SQL,
    "raw_key_profile": capture_audit.RAW_KEY_PROFILE_SQL,
    "capture_lookup_calls": capture_audit.CAPTURE_LOOKUP_CALLS_SQL,
    "hours_watched": viewing.HOURS_WATCHED_SQL,
    "streamer_retention": viewing.STREAMER_RETENTION_SQL,
    "related_games": viewing.RELATED_GAMES_SQL,
    "transform_run": marts.TRANSFORM_RUN_SQL,
}
