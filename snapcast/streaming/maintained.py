"""Results maintained continuously as landed files arrive.

Each query is a checkpointed Structured Streaming query whose ``foreachBatch``

1. merges the batch's stream records into a stored staging table partitioned by
   snapshot hour, keeping the de-duplication survivor rule across batches;
2. recomputes derived tables only for the hours the batch touched, and switches those
   to the new rows at once.

Every step is a deterministic function of stored state plus the batch, so a batch
replayed after a crash or restart rewrites the same partitions with the same
content: nothing is lost or counted twice, and no state grows in memory. Final
answers are small aggregations over the derived tables.

``stream_fact`` advances the snapshot fact itself: rows strictly above the fact's
high-water mark are appended, each tagged with the batch that wrote it, so a
replayed batch first removes its own partial output by rewriting the touched
date partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.operators.dedup import keep_first
from snapcast.operators.merge import high_water_mark, merge_by_key, read_or_empty, read_table, touched_values, ts_literal
from snapcast.operators.stored import add_rows, replace_partitions
from snapcast.plans import analytics, marts, reports
from snapcast.plans.history import KEY_BUCKETS
from snapcast.plans.staging import STREAM_COLUMNS, stream_records, user_records
from snapcast.sources.landed import load_metadata
from snapcast.sources.raw_tables import append_new_loads

HOUR = "snapshot_hour"
STAGE_COLUMNS = [*STREAM_COLUMNS, "source_file", "position", HOUR]


def _hour(ts: str):
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def _in_hours(hours: list) -> Column:
    """Whether a row's hour is among ``hours``. Plain datetimes would be read in the
    driver's own time zone, so they are written as zone-less literals."""
    return F.col(HOUR).isin([ts_literal(h) for h in hours])


def merge_stage(spark: SparkSession, path: str, raw_batch: DataFrame) -> list:
    """Merge a batch of landed stream rows into the stored staging table; returns
    the snapshot hours touched."""
    rec = stream_records(raw_batch).withColumn(HOUR, _hour("snapshot_timestamp")).select(*STAGE_COLUMNS)
    hours = touched_values(rec, HOUR)
    if not hours:
        return []
    existing = read_table(spark, path)
    both = rec
    if existing is not None:
        both = existing.where(_in_hours(hours)).select(*STAGE_COLUMNS).unionByName(rec)
    merged = keep_first(both, ["stream_id", "snapshot_timestamp"],
                        [F.col("source_file").asc(), F.col("position").asc()])
    replace_partitions(merged, path, HOUR)
    return hours


def refresh(spark: SparkSession, stage_path: str, out_path: str, hours: list, fn) -> None:
    """Recompute ``fn`` over the touched hours of the staging table and replace
    those hours of ``out_path``. ``fn`` maps staged rows to rows with ``HOUR``."""
    if not hours:
        return
    part = read_table(spark, stage_path).where(_in_hours(hours))
    replace_partitions(fn(part), out_path, HOUR, hours)


def _per_hour_summary(stg: DataFrame) -> DataFrame:
    return analytics.snapshot_summary(stg).withColumn(HOUR, _hour("snapshot_timestamp"))


def _per_hour_users(stg: DataFrame) -> DataFrame:
    return stg.where(F.col("user_id").isNotNull()).groupBy(HOUR, "user_id").agg(
        F.sum("viewer_count").alias("viewers"), F.count(F.lit(1)).alias("rows")
    )


def _users_batch(spark: SparkSession, path: str, raw_users: DataFrame) -> None:
    rec = user_records(raw_users)
    latest = keep_first(rec, ["user_id"], [F.col("loaded_at").desc(), F.col("source_file"),
                                           F.col("position")])
    latest = latest.withColumn("key_bucket", F.pmod(F.xxhash64("user_id"), F.lit(KEY_BUCKETS)).cast("int"))
    merge_by_key(spark, path, latest, ["user_id"], "key_bucket",
                 order=[F.col("loaded_at").desc(), F.col("source_file"), F.col("position")])


def _run(stream: DataFrame, checkpoint: str, batch_fn, available_now: bool = True,
         processing_time: str | None = None):
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "15 minutes").start()


def maintain_snapshot_summary(stream: DataFrame, root: str, **trigger):
    """Keep ``<root>/snapshot_summary`` equal to the snapshot summary of all streams
    files seen so far."""
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        hours = merge_stage(spark, f"{root}/stage", df)
        refresh(spark, f"{root}/stage", f"{root}/snapshot_summary", hours, _per_hour_summary)

    return _run(stream, f"{root}/_checkpoint", batch, **trigger)


def read_snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, f"{root}/snapshot_summary")
    if t is None:
        return analytics.snapshot_summary(spark.createDataFrame([], _stg_schema()))
    return t.drop(HOUR)


def maintain_quality_counts(stream: DataFrame, root: str, **trigger):
    """Keep per-hour violation counts of the staged-stream checks."""
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        hours = merge_stage(spark, f"{root}/stage", df)
        refresh(spark, f"{root}/stage", f"{root}/check_counts", hours, _checks_by_hour)

    return _run(stream, f"{root}/_checkpoint", batch, **trigger)


def _checks_by_hour(stg: DataFrame) -> DataFrame:
    """Violation counts per hour: nulls per column, and repeated (stream_id,
    snapshot) pairs, which never span hours."""
    nulls = stg.groupBy(HOUR).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ("stream_id", "viewer_count", "user_id", "game_id")]
    )
    rows = [
        F.struct(F.lit("not_null").alias("check_type"), F.lit(c).alias("column_names"),
                 F.col(c).cast("bigint").alias("violations"))
        for c in ("stream_id", "viewer_count", "user_id", "game_id")
    ]
    nn = nulls.select(HOUR, F.explode(F.array(*rows)).alias("r")).select(HOUR, "r.*")
    dup = stg.groupBy(HOUR, "stream_id", "snapshot_timestamp").count().where("count > 1").groupBy(
        HOUR
    ).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
    hours = stg.select(HOUR).distinct()
    uc = hours.join(dup, HOUR, "left").select(
        HOUR, F.lit("unique_combination").alias("check_type"),
        F.lit("stream_id,snapshot_timestamp").alias("column_names"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    )
    return nn.unionByName(uc)


def read_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    names = spark.createDataFrame(
        [("not_null", c) for c in ("stream_id", "viewer_count", "user_id", "game_id")]
        + [("unique_combination", "stream_id,snapshot_timestamp")],
        "check_type string, column_names string",
    )
    t = read_table(spark, f"{root}/check_counts")
    if t is None:
        counts = names.withColumn("violations", F.lit(0).cast("bigint"))
    else:
        per = t.groupBy("check_type", "column_names").agg(F.sum("violations").alias("violations"))
        counts = names.join(per, ["check_type", "column_names"], "left")
    return counts.select(
        "check_type", F.lit("stg_streams").alias("table_name"), "column_names",
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    ).withColumn("passed", F.col("violations") == 0)


def maintain_top_streamers(stream: DataFrame, root: str, **trigger):
    """Keep per-hour, per-user viewer sums and the latest user attributes, from one
    stream of landed streams and users rows (``table_name`` tells them apart)."""
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        streams = df.where(F.col("table_name") == "streams").drop("table_name")
        users = df.where(F.col("table_name") == "users").drop("table_name")
        hours = merge_stage(spark, f"{root}/stage", streams)
        refresh(spark, f"{root}/stage", f"{root}/user_hours", hours, _per_hour_users)
        _users_batch(spark, f"{root}/users", users)

    return _run(stream, f"{root}/_checkpoint", batch, **trigger)


def read_top_streamers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The top ``k`` streamers from the maintained tables. Names are joined at read
    time, so a late user file renames the whole history, as in the batch report."""
    hours = read_table(spark, f"{root}/user_hours")
    users = read_table(spark, f"{root}/users")
    if hours is None or users is None:
        empty = spark.createDataFrame([], "user_id string, viewer_count bigint")
        return reports.top_streamers(empty, spark.createDataFrame([], "user_id string, display_name string"), k)
    per_user = hours.groupBy("user_id").agg(F.sum("viewers").alias("_v"), F.sum("rows").alias("_n"))
    joined = per_user.join(users.select("user_id", "display_name"), "user_id", "inner")
    out = joined.groupBy(F.col("display_name").alias("streamer_name")).agg(
        F.sum("_v").cast("bigint").alias("total_viewers"), F.sum("_n").cast("bigint").alias("snapshot_count")
    )
    return out.orderBy(F.col("total_viewers").desc_nulls_last(), F.col("streamer_name").asc_nulls_last()).limit(k)


def maintain_capture_summary(stream: DataFrame, root: str, **trigger):
    """Keep one metadata row per distinct load of every feed (partitioned by capture
    date); the per-file summary is an aggregation over it."""
    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        meta = load_metadata(df).withColumn("load_date", F.to_date("loaded_at"))
        append_new_loads(spark, meta, f"{root}/loads")

    return _run(stream, f"{root}/_checkpoint", batch, **trigger)


def read_capture_summary(spark: SparkSession, root: str) -> DataFrame:
    from snapcast.sources.landed import with_capture

    loads = read_or_empty(spark, f"{root}/loads",
                          "table_name string, source_file string, loaded_at timestamp_ntz, "
                          "size_bytes bigint, records bigint")
    first = F.min(F.struct("loaded_at", "records", "size_bytes"))
    out = loads.groupBy(F.col("table_name").alias("entity"), "source_file").agg(
        first.alias("_first"), F.count_distinct("loaded_at").alias("loads")
    )
    out = with_capture(out)
    return out.select(
        "entity", "source_file", "collector", "capture_time",
        F.col("_first.records").alias("records"), F.col("_first.size_bytes").alias("size_bytes"),
        "loads", F.col("_first.loaded_at").alias("first_loaded_at"),
    )


def advance_fact(raw_batch: DataFrame, batch_id: int, path: str,
                 now: dt.datetime | None = None) -> None:
    """Apply one micro-batch of landed streams rows to the fact at ``path``.

    Rows strictly above the mark of earlier batches are written, tagged with
    ``batch_id``. If rows of this batch are already stored (a replay after a
    crash), the touched date partitions are rewritten without them first, so a
    half-written snapshot is repaired and nothing is stored twice.
    """
    spark = raw_batch.sparkSession
    rec = stream_records(raw_batch)
    staged = keep_first(rec, ["stream_id", "snapshot_timestamp"],
                        [F.col("source_file").asc(), F.col("position").asc()])
    built = ts_literal(now) if now is not None else F.localtimestamp()
    rows = marts.for_storage(marts.fact_rows(staged.select(*STREAM_COLUMNS), built)).withColumn(
        "batch_id", F.lit(batch_id).cast("bigint")
    )
    mark = high_water_mark(spark, path, "snapshot_timestamp", marts.DATE_COL,
                           where=F.col("batch_id") < F.lit(batch_id))
    if mark is not None:
        rows = rows.where(F.col("snapshot_timestamp") > ts_literal(mark))
    dates = touched_values(rows, marts.DATE_COL)
    if not dates:
        return
    existing = read_table(spark, path)
    in_dates = None if existing is None else existing.where(F.col(marts.DATE_COL).isin(dates))
    if in_dates is not None and not in_dates.where(F.col("batch_id") == F.lit(batch_id)).isEmpty():
        keep = in_dates.where(F.col("batch_id") != F.lit(batch_id)).select(*rows.columns)
        replace_partitions(keep.unionByName(rows), path, marts.DATE_COL)
    else:
        add_rows(rows, path, marts.DATE_COL)


def stream_fact(stream: DataFrame, path: str, checkpoint: str, now: dt.datetime | None = None,
                **trigger):
    """Advance the fact at ``path`` from a stream of landed streams rows arriving in
    load order; rows at or below the fact's high-water mark are dropped."""
    def batch(df: DataFrame, batch_id: int) -> None:
        advance_fact(df, batch_id, path, now)

    return _run(stream, checkpoint, batch, **trigger)


def _stg_schema() -> str:
    return ("snapshot_timestamp timestamp_ntz, stream_id string, user_id string, user_login string, "
            "user_name string, game_id string, game_name string, stream_type string, "
            "stream_title string, viewer_count bigint, started_at_timestamp timestamp_ntz, "
            "language string, is_mature boolean")
