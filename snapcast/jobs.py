"""Jobs: each takes a SparkSession and the folder holding the landed tables
(``stream_files``, ``user_files``, ``game_files``, ``api_pages`` as Parquet) and
returns a DataFrame. Jobs that maintain stored tables write them under the shared
folder named by ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast import session
from snapcast.functions.json import json_array, text_field
from snapcast.operators.merge import append, overwrite, ts_literal
from snapcast.operators.quality import not_null_rows
from snapcast.plans import analytics, marts, quality_checks, reports, staging
from snapcast.sources.landed import read_landed

# Build time stamped on dimensions and fact rows by the jobs below.
BUILD_TIME = dt.datetime(2026, 3, 1)


def _raw(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    session.configure(spark)
    return read_landed(spark, tables_dir, feed)


def _stg_streams(spark, tables_dir):
    return staging.stg_streams(_raw(spark, tables_dir, "streams"))


def _stg_users(spark, tables_dir):
    return staging.stg_users(_raw(spark, tables_dir, "users"))


def _stg_games(spark, tables_dir):
    return staging.stg_games(_raw(spark, tables_dir, "games"))


def _fact_all(spark, tables_dir, now=BUILD_TIME):
    return marts.fact_rows(_stg_streams(spark, tables_dir), now)


# --- staging -----------------------------------------------------------------

def stg_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged streams, published as the view ``stg_streams``; landed rows that are
    not a JSON array are published as ``stg_streams_rejected``."""
    raw = _raw(spark, tables_dir, "streams")
    staging.publish(staging.unreadable_loads(raw), "stg_streams_rejected")
    return staging.publish(staging.stg_streams(raw), "stg_streams")


def stg_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attributes per user id, published as the view ``stg_users``."""
    return staging.publish(_stg_users(spark, tables_dir), "stg_users")


def stg_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest attributes per game id, published as the view ``stg_games``."""
    return staging.publish(_stg_games(spark, tables_dir), "stg_games")


# --- marts -------------------------------------------------------------------

def dim_streamers(spark: SparkSession, tables_dir: str, now: dt.datetime = BUILD_TIME) -> DataFrame:
    """Rebuild the streamer dimension in full and return the stored table."""
    path = session.work_dir(spark, "dim_streamers")
    overwrite(marts.dim_streamers(_stg_users(spark, tables_dir), now), path)
    return spark.read.parquet(path)


def dim_games(spark: SparkSession, tables_dir: str, now: dt.datetime = BUILD_TIME) -> DataFrame:
    """Rebuild the game dimension in full and return the stored table."""
    path = session.work_dir(spark, "dim_games")
    overwrite(marts.dim_games(_stg_games(spark, tables_dir), now), path)
    return spark.read.parquet(path)


def _build(spark, tables_dir, mode, now=BUILD_TIME, path=None):
    raw = _raw(spark, tables_dir, "streams")
    path = path or session.work_dir(spark, f"fact_{mode}")
    marts.build_fact(spark, staging.stg_streams, raw, path, now, mode=mode)
    return path


def fact_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact with every staged snapshot (partitioned by snapshot date)."""
    return marts.read_fact(spark, _build(spark, tables_dir, "all"))


def fact_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First build of the fact as scheduled: only the newest snapshot."""
    return marts.read_fact(spark, _build(spark, tables_dir, "latest"))


def scheduled_fact_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact that quarter-hourly scheduled builds keep over the load history."""
    return marts.scheduled_replay(_raw(spark, tables_dir, "streams"))


def rows_after_mark(spark: SparkSession, tables_dir: str, hours: int = 6) -> DataFrame:
    """Staged rows strictly newer than a mark ``hours`` before the newest snapshot."""
    raw = _raw(spark, tables_dir, "streams")
    newest = marts.newest_snapshot(raw)
    mark = None if newest is None else newest - dt.timedelta(hours=hours)
    stg = staging.stg_streams(marts.raw_after(raw, mark))
    if mark is not None:
        stg = stg.where(F.col("snapshot_timestamp") > ts_literal(mark))
    return stg.select("stream_id", "snapshot_timestamp", "user_id", "game_id", "viewer_count")


def latest_snapshot_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest snapshot's rows ranked by viewers."""
    raw = _raw(spark, tables_dir, "streams")
    newest = marts.newest_snapshot(raw)
    if newest is None:
        return analytics.latest_snapshot_streams(staging.stg_streams(raw.where(F.lit(False))))
    return analytics.latest_snapshot_streams(staging.stg_streams(marts.raw_at(raw, newest)))


def newest_snapshot_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-water mark with the number of snapshots and staged rows."""
    return analytics.newest_snapshot_time(_stg_streams(spark, tables_dir))


# --- reports -----------------------------------------------------------------

def top_streamers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten streamers by summed viewer samples, by display name."""
    dim = marts.dim_streamers(_stg_users(spark, tables_dir), BUILD_TIME)
    return reports.top_streamers(_fact_all(spark, tables_dir), dim)


def popular_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every game name ranked by distinct broadcasts, with mean viewers."""
    dim = marts.dim_games(_stg_games(spark, tables_dir), BUILD_TIME)
    return reports.popular_games(_fact_all(spark, tables_dir), dim)


def approx_unique_streams_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular games with a sketch-based count of distinct broadcasts."""
    dim = marts.dim_games(_stg_games(spark, tables_dir), BUILD_TIME)
    return reports.approx_popular_games(_fact_all(spark, tables_dir), dim)


def orphan_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose streamer or game is missing from the dimensions."""
    return reports.orphan_fact_rows(
        _fact_all(spark, tables_dir).checkpoint(),
        marts.dim_streamers(_stg_users(spark, tables_dir), BUILD_TIME),
        marts.dim_games(_stg_games(spark, tables_dir), BUILD_TIME),
    )


def daily_refresh_reports(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole warehouse day by day over the tables under ``root``, and return every report
    published. Without ``root``, the tables start empty in a new folder."""
    from snapcast.plans import daily

    landed = _landed(spark, tables_dir)
    root = root or session.work_dir(spark, "daily")
    for day in daily.days_of(landed):
        daily.refresh(spark, landed, root, day, BUILD_TIME)
    return daily.read_reports(spark, root)


def recover_cut_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load the whole records of files that were cut off during upload into the warehouse under
    ``root``, and report what each had left. Without ``root``, the warehouse starts in a new folder."""
    from snapcast.plans import recovery

    return recovery.recover_cut_files(spark, _landed(spark, tables_dir), root or session.work_dir(spark, "recovered"), BUILD_TIME)


# --- analytics over staged streams -------------------------------------------

def _over_stg(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_stg_streams(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


viewers_by_language = _over_stg(analytics.viewers_by_language)
game_viewer_share = _over_stg(analytics.game_viewer_share)
streamer_daily_peak = _over_stg(analytics.streamer_daily_peak)
broadcast_sessions = _over_stg(analytics.broadcast_sessions)
rank_changes = _over_stg(analytics.rank_changes)
mature_share_by_game = _over_stg(analytics.mature_share_by_game)
first_seen_streamers = _over_stg(analytics.first_seen_streamers)
approx_daily_unique_streamers = _over_stg(analytics.approx_daily_unique_streamers)
game_switches = _over_stg(analytics.game_switches)
hourly_viewer_profile = _over_stg(analytics.hourly_viewer_profile)
snapshot_summary = _over_stg(analytics.snapshot_summary)
approx_viewer_quantiles = _over_stg(analytics.approx_viewer_quantiles)
heavy_hitter_streamers = _over_stg(analytics.heavy_hitter_streamers)


def daily_unique_streamers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: distinct streamers, broadcasts and games, and new streamers."""
    return analytics.daily_unique_streamers(_stg_streams(spark, tables_dir).checkpoint())


def stream_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broadcasts missing from captures of their collector between appearances."""
    return analytics.stream_gaps(_raw(spark, tables_dir, "streams"))


def top_games_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five games with the most summed viewer samples on each UTC day."""
    return analytics.top_games_per_day(_stg_streams(spark, tables_dir), _stg_games(spark, tables_dir))


def hourly_audience_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly audience by game and language, with subtotals, as a stored table by day."""
    from snapcast.operators.stored import read_stored, replace_partitions
    from snapcast.plans import audience, daily

    raw = _raw(spark, tables_dir, "streams")
    path = session.work_dir(spark, "hourly_audience_metrics")
    metrics = audience.hourly_audience_metrics(staging.stg_streams(raw).checkpoint())
    replace_partitions(metrics.withColumn("day", F.to_date("hour")), path, "day", daily.days_of(raw))
    return read_stored(spark, path, audience.HOURLY_METRICS)


def fact_names_at_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with the streamer and game name valid when its snapshot was taken."""
    from snapcast.plans import audience

    fact = _fact_all(spark, tables_dir).select("stream_id", "snapshot_timestamp", "user_id", "game_id").checkpoint()
    return audience.fact_names_at_snapshot(fact, streamer_name_history(spark, tables_dir), game_name_history(spark, tables_dir))


# --- data checks -------------------------------------------------------------

def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged stream rows breaking a not-null check."""
    rows = not_null_rows(_stg_streams(spark, tables_dir), quality_checks.STREAM_NOT_NULL)
    return rows.select(
        "stream_id", "snapshot_timestamp", "null_stream_id", "null_viewer_count",
        "null_user_id", "null_game_id",
    )


def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User and game ids repeated within one lookup file load."""
    from snapcast.plans.checks_raw import repeated_ids

    return repeated_ids(_raw(spark, tables_dir, "users"), _raw(spark, tables_dir, "games"))


def unique_combination_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(stream_id, snapshot) pairs repeated among raw stream records."""
    from snapcast.plans.checks_raw import repeated_stream_snapshots

    return repeated_stream_snapshots(_raw(spark, tables_dir, "streams"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fourteen checks after a build with every snapshot."""
    # Each staged relation feeds several checks: parse the landed files once.
    stg = _stg_streams(spark, tables_dir).checkpoint()
    return quality_checks.quality_report(
        stg, _stg_users(spark, tables_dir).checkpoint(), _stg_games(spark, tables_dir).checkpoint(),
        marts.fact_rows(stg, BUILD_TIME),
    )


# --- loads, ingest and monitoring --------------------------------------------

def _landed(spark, tables_dir):
    from snapcast.sources.landed import read_all_landed

    session.configure(spark)
    return read_all_landed(spark, tables_dir)


def ingest_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch load of the landed files into the raw tables, quarantining unreadable
    ones; returns the accepted loads as stored."""
    from snapcast.sources import raw_tables

    root = session.work_dir(spark, "ingest")
    raw_tables.ingest(spark, _landed(spark, tables_dir), root)
    return raw_tables.stored_loads(spark, root)


def auto_ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpointed streaming ingest of the landed files; returns the accepted
    loads stored once all input is processed."""
    from snapcast.sources import raw_tables
    from snapcast.streaming import ingest

    session.configure(spark)
    root = session.work_dir(spark, "auto_ingest")
    stream = ingest.landed_stream(spark, ingest.landed_table_paths(tables_dir))
    ingest.run_ingest(stream, root, f"{root}/_checkpoint", available_now=True)
    return raw_tables.stored_loads(spark, root)


def catch_up_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The on-demand refresh run twice: the second run loads nothing."""
    from snapcast.streaming import ingest

    session.configure(spark)
    root = session.work_dir(spark, "catch_up")
    return ingest.catch_up(spark, ingest.landed_table_paths(tables_dir), root, f"{root}/_checkpoint")


def malformed_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed loads whose text is not a JSON array; their full text is written to
    the quarantine folder."""
    from snapcast.plans import monitoring
    from snapcast.sources import raw_tables

    landed = _landed(spark, tables_dir)
    bad = raw_tables.classify(landed).where(F.col("reason").isNotNull())
    path = raw_tables.quarantine_path(session.work_dir(spark, "quarantine"))
    append(bad.drop("records"), path, raw_tables.PARTITION)
    return monitoring.malformed_loads(landed)


def _history(spark, tables_dir, hours=24):
    from snapcast.plans import monitoring

    landed = _landed(spark, tables_dir)
    return monitoring.load_history(landed, monitoring.latest_load_time(landed), hours)


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every load of the last 24 hours (up to the latest load)."""
    return _history(spark, tables_dir)


def ingest_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, failures, records and bytes per feed over the last 24 hours."""
    from snapcast.plans import monitoring

    return monitoring.ingest_usage(spark, _history(spark, tables_dir))


def capture_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and size of every landed file, with how often it was loaded."""
    from snapcast.plans import monitoring

    return monitoring.file_summary(_landed(spark, tables_dir))


def reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files loaded more than once."""
    from snapcast.plans import monitoring

    return monitoring.reloaded_files(_landed(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files first loaded more than an hour after their capture."""
    from snapcast.plans import monitoring

    return monitoring.late_files(_landed(spark, tables_dir))


def capture_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures whose three files did not all land."""
    from snapcast.plans import monitoring

    return monitoring.capture_completeness(_landed(spark, tables_dir))


def lookup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture: share of its users and games that the lookups returned."""
    from snapcast.plans import monitoring

    return monitoring.lookup_coverage(_landed(spark, tables_dir))


def flatten_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every distinct readable load."""
    from snapcast.plans import monitoring

    return monitoring.flatten_loads(_landed(spark, tables_dir))


def hours_watched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours live and hours watched per streamer, game and day, by capture time."""
    from snapcast.plans import viewing

    return viewing.hours_watched(viewing.captured_streams(_raw(spark, tables_dir, "streams")))


def streamer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the streamers first captured on a day are live again on each later day."""
    from snapcast.plans import viewing

    return viewing.streamer_retention(viewing.captured_streams(_raw(spark, tables_dir, "streams")))


def related_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two games with streamers in common, and how alike their sets of streamers are."""
    from snapcast.plans import viewing

    return viewing.related_games(_stg_streams(spark, tables_dir))


def capture_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of quarter hours in which a collector captured nothing."""
    from snapcast.plans import capture_audit

    return capture_audit.capture_outages(_raw(spark, tables_dir, "streams"))


def raw_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and value types of all raw records, to notice when the source changes."""
    from snapcast.plans import capture_audit

    return capture_audit.raw_key_profile(_landed(spark, tables_dir))


def capture_lookup_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup calls of each capture: sizes, failures, and ids never looked up."""
    from snapcast.plans import capture_audit

    streams = _raw(spark, tables_dir, "streams")
    return capture_audit.capture_lookup_calls(spark.read.parquet(f"{tables_dir}/lookup_calls.parquet"), streams)


# --- capture -----------------------------------------------------------------

def _pages(spark, tables_dir):
    session.configure(spark)
    return spark.read.parquet(f"{tables_dir}/api_pages.parquet")


def unpack_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream records each captured page set keeps."""
    from snapcast.sources import capture

    return capture.unpack_pages(_pages(spark, tables_dir))


def page_capture_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per captured page set: pages, retries, gaps, records and target reached."""
    from snapcast.sources import capture

    return capture.page_audit(_pages(spark, tables_dir))


def lookup_key_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup batches of the distinct user and game ids of every streams file."""
    from snapcast.plans.lookups import file_lookup_batches

    return file_lookup_batches(_raw(spark, tables_dir, "streams"))


def write_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each unpacked capture as a streams file and read the files back."""
    from snapcast.sources import capture

    rec = capture.unpack_pages(_pages(spark, tables_dir), with_text=True)
    root = session.work_dir(spark, "landing")
    capture.write_snapshot_files(capture.streams_files(rec), root)
    files = capture.read_snapshot_files(spark, root)
    arr = json_array("text")
    return files.select(
        "source_file", F.size(arr).cast("bigint").alias("records"),
        F.transform(arr, lambda r: text_field(r, "id")).alias("stream_ids"),
    )


def capture_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole capture: unpack pages, look up users and games in batches of at most
    100 ids, write the three files per capture, then load them with the
    on-demand ingest."""
    from snapcast.sources import capture
    from snapcast.streaming import ingest

    rec = capture.unpack_pages(_pages(spark, tables_dir), with_text=True)
    batches = capture.lookup_batches(capture.capture_ids(rec), ["capture_id", "kind"])
    found = capture.table_lookup(batches, _stg_users(spark, tables_dir), _stg_games(spark, tables_dir))
    root = session.work_dir(spark, "capture")
    landing = f"{root}/landing"
    capture.require_no_failures(capture.publish_captures(rec, found, landing))
    ingest.run_ingest(ingest.json_file_stream(spark, landing), f"{root}/warehouse",
                      f"{root}/warehouse/_checkpoint", available_now=True)
    files = capture.read_snapshot_files(spark, landing)
    arr = json_array("text")
    return files.select(
        F.concat(F.split_part("source_file", F.lit("/"), F.lit(1)), F.lit("-"),
                 F.regexp_extract("source_file", r"_([0-9]{8}_[0-9]{6})\.json$", 1)).alias("capture_id"),
        "entity", "source_file", F.size(arr).cast("bigint").alias("records"),
        capture.file_ids(F.col("text")).alias("ids"),
    )


def capture_to_fact_cycle(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The quarter-hourly cycle from captured pages to the stored fact, under ``root`` or a new folder."""
    from snapcast.plans.cycle import run_cycle

    pages = _pages(spark, tables_dir)
    return run_cycle(spark, pages, _stg_users(spark, tables_dir), _stg_games(spark, tables_dir),
                     root or session.work_dir(spark, "cycle"), BUILD_TIME)


# --- history -----------------------------------------------------------------

def streamer_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of each streamer's login and display name."""
    from snapcast.plans.history import name_history

    rec = staging.user_records(_raw(spark, tables_dir, "users"))
    return name_history(rec, "user_id", ["user_login", "display_name"])


def game_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of each game's name."""
    from snapcast.plans.history import name_history

    rec = staging.game_records(_raw(spark, tables_dir, "games"))
    return name_history(rec, "game_id", ["game_name"])


def merge_user_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the user lookup loads into a stored streamer table, one day after the other,
    and return the table."""
    from snapcast.plans.daily import days_of
    from snapcast.plans.history import merge_latest

    cols = ["user_login", "display_name", "description", "profile_image_url", "created_at"]
    raw = _raw(spark, tables_dir, "users")
    path = session.work_dir(spark, "streamers_upsert")
    for day in days_of(raw):
        merge_latest(spark, path, staging.user_records(raw.where(F.to_date("loaded_at") == day)), "user_id", cols)
    from snapcast.operators.merge import read_or_empty

    schema = ("user_id string, user_login string, display_name string, description string, "
              "profile_image_url string, created_at timestamp_ntz, loaded_at timestamp_ntz")
    return read_or_empty(spark, path, schema).select("user_id", *cols, "loaded_at")


# --- continuously maintained results ------------------------------------------

def _stream_of(spark, tables_dir, feeds):
    from snapcast.streaming.ingest import landed_stream, landed_table_paths

    session.configure(spark)
    paths = landed_table_paths(tables_dir)
    return landed_stream(spark, {f: paths[f] for f in feeds})


def streaming_snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot summary maintained from the stream of streams files."""
    from snapcast.streaming import maintained

    root = session.work_dir(spark, "live_snapshot_summary")
    maintained.maintain_snapshot_summary(_stream_of(spark, tables_dir, ["streams"]).drop("table_name"), root)
    return maintained.read_snapshot_summary(spark, root)


def streaming_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged-stream check counts maintained from the stream of streams files."""
    from snapcast.streaming import maintained

    root = session.work_dir(spark, "live_quality")
    maintained.maintain_quality_counts(_stream_of(spark, tables_dir, ["streams"]).drop("table_name"), root)
    return maintained.read_quality_counts(spark, root)


def streaming_top_streamers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten streamers maintained from the streams and users file streams."""
    from snapcast.streaming import maintained

    root = session.work_dir(spark, "live_top_streamers")
    maintained.maintain_top_streamers(_stream_of(spark, tables_dir, ["streams", "users"]), root)
    return maintained.read_top_streamers(spark, root)


def streaming_capture_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file capture summary maintained from the three file streams."""
    from snapcast.streaming import maintained

    root = session.work_dir(spark, "live_capture_summary")
    maintained.maintain_capture_summary(_stream_of(spark, tables_dir, ["streams", "users", "games"]), root)
    return maintained.read_capture_summary(spark, root)


def incremental_fact_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact advanced by a checkpointed stream of streams files."""
    from snapcast.streaming import maintained

    root = session.work_dir(spark, "live_fact")
    maintained.stream_fact(_stream_of(spark, tables_dir, ["streams"]).drop("table_name"),
                           f"{root}/fact", f"{root}/_checkpoint")
    return marts.read_fact(spark, f"{root}/fact")


def transform_run(spark: SparkSession, tables_dir: str, now: dt.datetime = BUILD_TIME) -> DataFrame:
    """The whole transform: staging views, both dimensions rebuilt, the fact built
    as scheduled (newest snapshot only), and the fourteen checks written."""
    root = session.work_dir(spark, "transform")
    raw = _raw(spark, tables_dir, "streams")
    # The streams view is used by the fact build, the checks and the counts: parse
    # the landed files once and keep the result in the shared checkpoint folder.
    stg = staging.publish(staging.stg_streams(raw).checkpoint(), "stg_streams")
    users = staging.publish(_stg_users(spark, tables_dir).checkpoint(), "stg_users")
    games = staging.publish(_stg_games(spark, tables_dir).checkpoint(), "stg_games")
    overwrite(marts.dim_streamers(users, now), f"{root}/dim_streamers")
    overwrite(marts.dim_games(games, now), f"{root}/dim_games")
    marts.build_fact_from_staged(spark, stg, f"{root}/fact_stream_snapshots", now, mode="latest")
    fact = marts.read_fact(spark, f"{root}/fact_stream_snapshots")
    report = quality_checks.quality_report(stg, users, games, fact)
    overwrite(report, f"{root}/quality_report")
    counts = [
        ("stg_streams", stg), ("stg_users", users), ("stg_games", games),
        ("dim_streamers", spark.read.parquet(f"{root}/dim_streamers")),
        ("dim_games", spark.read.parquet(f"{root}/dim_games")),
        ("fact_stream_snapshots", fact),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def strict_type_check(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Stream values a strict typed read would reject. A ``strict`` run stops if there are any;
    a tolerant one writes them to a quarantine folder and returns them."""
    from snapcast.plans.checks_raw import enforce_types, strict_type_failures

    failures = strict_type_failures(_raw(spark, tables_dir, "streams"))
    enforce_types(failures, strict=strict, quarantine=f"{session.work_dir(spark, 'type_quarantine')}")
    return failures
