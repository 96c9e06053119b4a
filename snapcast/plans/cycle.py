"""The whole quarter-hourly cycle: captured pages in, stored fact and reports out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.functions.keys import STAMP_FORMAT, capture_stamp, collector_of
from snapcast.operators.dedup import keep_first
from snapcast.plans import daily
from snapcast.sources import capture, raw_tables
from snapcast.sources.landed import read_json_files


def captures_of(pages: DataFrame) -> DataFrame:
    """``capture_id, capture_time, collector, stamp`` of captures that write files.

    A capture's time is when its last kept page was fetched, and names its files. Of captures
    that would write the same files, the latest counts; one without records writes none.
    """
    kept = capture.kept_pages(pages).where("kept").groupBy("capture_id").agg(
        F.max("fetched_at").alias("capture_time"), F.sum("n").alias("records")).where(F.col("records") > 0)
    named = kept.select("capture_id", "capture_time", F.split_part("capture_id", F.lit("-"), F.lit(1)).alias("collector"),
                        F.date_format("capture_time", STAMP_FORMAT).alias("stamp"))
    return keep_first(named, ["collector", "stamp"], [F.desc("capture_time"), F.desc("capture_id")])


def run_cycle(spark: SparkSession, pages: DataFrame, users: DataFrame, games: DataFrame, root: str, now: dt.datetime) -> DataFrame:
    """Look up what the captured pages name, write each capture's files, load them at its time,
    and bring the stored warehouse under ``root`` up to date (``plans.daily``).

    ``users`` and ``games`` are staged tables that answer the lookups. Returns ``capture_id,
    capture_time, streams_file, streams, users, games, fact_rows`` of every capture that wrote
    files. A failed lookup stops its capture before any file is written, and the run once the
    others are through. Running it again adds nothing.
    """
    captures = captures_of(pages).checkpoint()
    file_id = F.concat("collector", F.lit("-"), "stamp")
    records = capture.unpack_pages(pages, with_text=True).join(
        captures.select("capture_id", file_id.alias("file_id")), "capture_id").drop("capture_id").withColumnRenamed(
        "file_id", "capture_id").checkpoint()
    batches = capture.lookup_batches(capture.capture_ids(records), ["capture_id", "kind"])
    failed = capture.publish_captures(records, capture.table_lookup(batches, users, games), f"{root}/landing")

    files = read_json_files(spark, f"{root}/landing").drop("loaded_at")
    times = captures.select(F.col("capture_time").alias("loaded_at"), "collector", "stamp")
    landed = files.withColumns({"collector": collector_of("source_file"), "stamp": capture_stamp("source_file")}).join(
        times, ["collector", "stamp"]).drop("collector", "stamp")
    for day in daily.days_of(times):
        daily.refresh(spark, landed, root, day, now)
    capture.require_no_failures(failed)

    def records_in(feed: str):
        return F.max(F.when(F.col("table_name") == feed, F.col("records"))).alias(feed)

    loads = raw_tables.stored_loads(spark, root).groupBy(
        collector_of("source_file").alias("collector"), capture_stamp("source_file").alias("stamp")).agg(*map(records_in, capture.ENTITIES))
    facts = daily.read_fact(spark, root).groupBy("source_file").agg(F.count("*").alias("fact_rows"))
    streams_file = F.concat("collector", F.lit("/streams/streams_"), "stamp", F.lit(".json"))
    return captures.join(loads, ["collector", "stamp"]).withColumn("source_file", streams_file).join(facts, "source_file", "left").select(
        "capture_id", "capture_time", F.col("source_file").alias("streams_file"), *capture.ENTITIES,
        F.coalesce("fact_rows", F.lit(0).cast("bigint")).alias("fact_rows"))
