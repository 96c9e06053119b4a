"""Raw tables: accepted loads appended exactly once, unreadable loads quarantined.

A load is a distinct (table_name, source_file, loaded_at). Accepted loads (text that
is a JSON array, empty arrays included) are appended with their text, load time,
file name, size and record count to the raw table of their feed, partitioned by load
date: users and games under ``<root>/raw/table_name=<feed>``, streams in
``<root>/raw_streams``. Loads whose text is not a JSON array go to
``<root>/quarantine`` with their full text and a reason.

The raw streams table is also bucketed by snapshot time. Every copy of a stream
record for one snapshot then sits in one bucket, so staging from this table
de-duplicates inside each bucket and never shuffles the records; this is the
largest shuffle of the warehouse otherwise. Bucketing is catalog metadata, so the
table is declared over its folder in each session (``raw_streams_table``).

Appends are idempotent: rows whose load key is already stored are skipped, and the
check reads only the load-date partitions the batch touches. A batch that is
replayed after a crash therefore adds exactly what is missing, which is what makes
the streaming ingest exactly-once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from snapcast.functions.json import json_array
from snapcast.functions.keys import snapshot_time
from snapcast.operators.dedup import drop_copies
from snapcast.operators.merge import append, read_or_empty, read_table, touched_values
from snapcast.sources.landed import LOAD_KEY, row_identity

LANDED_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("loaded_at", TimestampNTZType()),
    StructField("size_bytes", LongType()),
    StructField("raw_json", StringType()),
])
PARTITION = ["table_name", "load_date"]
# Buckets of the raw streams table. One bucket of one load date should fit a task
# comfortably: about a day of records divided by this number.
STREAM_BUCKETS = 64
STREAM_TABLE_COLUMNS = ["source_file", "loaded_at", "size_bytes", "records", "raw_json",
                        "snapshot_timestamp", "load_date"]


def raw_path(root: str) -> str:
    return f"{root}/raw"


def quarantine_path(root: str) -> str:
    return f"{root}/quarantine"


def raw_streams_path(root: str) -> str:
    return f"{root}/raw_streams"


def raw_streams_table(spark: SparkSession, root: str, buckets: int = STREAM_BUCKETS) -> str:
    """Declare the bucketed raw streams table over its folder (if this session has
    not yet) and return its name. Partitions already on disk are registered, so a
    new session sees everything earlier runs stored."""
    name = "snapcast_raw_streams_" + hashlib.md5(root.encode("utf-8")).hexdigest()[:12]
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (source_file STRING, loaded_at TIMESTAMP_NTZ, "
            f"size_bytes BIGINT, records BIGINT, raw_json STRING, snapshot_timestamp TIMESTAMP_NTZ, "
            f"load_date DATE) USING parquet PARTITIONED BY (load_date) "
            f"CLUSTERED BY (snapshot_timestamp) INTO {buckets} BUCKETS "
            f"LOCATION '{raw_streams_path(root)}'"
        )
        if read_table(spark, raw_streams_path(root)) is not None:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def classify(landed: DataFrame) -> DataFrame:
    """Distinct loads with ``records`` (NULL when not a JSON array), ``reason``
    (NULL when accepted) and the ``load_date`` partition column."""
    records = F.size(json_array("raw_json")).cast("bigint")
    return drop_copies(landed, LOAD_KEY, identity=row_identity(landed)).select(
        "table_name", "source_file", "loaded_at", "size_bytes", "raw_json", records.alias("records"),
        F.when(records.isNull(), F.lit("not a JSON array")).alias("reason"),
        F.to_date("loaded_at").alias("load_date"),
    )


def _not_stored(rows: DataFrame, stored: DataFrame | None, dates: list) -> DataFrame:
    """``rows`` whose load key isn't in ``stored``, of which only ``dates`` are read."""
    if stored is None:
        return rows
    return rows.join(stored.where(F.col("load_date").isin(dates)).select(*LOAD_KEY), LOAD_KEY, "left_anti")


def append_new_loads(spark: SparkSession, rows: DataFrame, path: str, dates: list | None = None) -> None:
    """Append the rows whose load key is not stored at ``path`` yet, reading only
    the load-date partitions the rows touch (``dates``, if known)."""
    dates = touched_values(rows, "load_date") if dates is None else dates
    if dates:
        append(_not_stored(rows, read_table(spark, path), dates), path, PARTITION)


def ingest(spark: SparkSession, landed: DataFrame, root: str) -> None:
    """Append the loads of ``landed`` (``table_name`` plus the landed columns) that
    are not stored yet: accepted ones to the raw tables, others to quarantine.

    Texts go straight from the landed files to the tables. Each table reads and parses
    the landed files of its own feeds, quarantine those of all, which costs less than
    keeping whole texts on the executors in between.
    """
    loads = classify(landed)
    accepted, rejected = loads.where(F.col("reason").isNull()), loads.where(F.col("reason").isNotNull())
    dates = touched_values(landed.select(F.to_date("loaded_at").alias("load_date")), "load_date")
    if not dates:
        return
    name = raw_streams_table(spark, root)
    streams = accepted.where(F.col("table_name") == "streams")
    stored = spark.table(name).withColumn("table_name", F.lit("streams"))
    _not_stored(streams, stored, dates).withColumn("snapshot_timestamp", snapshot_time("loaded_at")).select(
        *STREAM_TABLE_COLUMNS).write.insertInto(name)
    append_new_loads(spark, accepted.where(F.col("table_name") != "streams").drop("reason"), raw_path(root), dates)
    append_new_loads(spark, rejected.drop("records"), quarantine_path(root), dates)


def compact_raw_streams(spark: SparkSession, root: str, dates: list) -> None:
    """Rewrite the given load dates of the raw streams table as one file per bucket.

    Each append adds up to one file per bucket and touched date, so a day of
    quarter-hourly batches leaves many small files. The dates are first copied
    into the shared checkpoint folder (a reliable checkpoint), so the rewrite does
    not read the files it replaces and a copy exists while the new files are
    committed; then only those dates are overwritten, bucketing kept. Run it on
    dates that no longer receive loads.
    """
    if not dates:
        return
    name = raw_streams_table(spark, root)
    part = spark.table(name).where(F.col("load_date").isin(list(dates))).select(*STREAM_TABLE_COLUMNS)
    copy = part.checkpoint()
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        copy.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def read_raw(spark: SparkSession, root: str, feed: str, bucketed: bool = True) -> DataFrame:
    """The raw table of one feed, with the landed columns (and, for streams, the
    stored ``snapshot_timestamp`` that the table is bucketed by).

    A bucketed read runs one task per bucket across all selected load dates. That
    is the right plan for incremental staging of recent dates (no shuffle at all);
    for a scan of the whole history pass ``bucketed=False``, which reads by file
    splits so parallelism grows with the data, and lets staging shuffle once.
    """
    if feed == "streams":
        if not bucketed:
            return read_or_empty(spark, raw_streams_path(root), (
                "source_file string, loaded_at timestamp_ntz, size_bytes bigint, records bigint, "
                "raw_json string, snapshot_timestamp timestamp_ntz, load_date date"))
        return spark.table(raw_streams_table(spark, root))
    raw = read_table(spark, raw_path(root))
    if raw is None:
        return spark.createDataFrame([], LANDED_SCHEMA).withColumn("load_date", F.to_date("loaded_at"))
    return raw.where(F.col("table_name") == feed)


def stored_loads(spark: SparkSession, root: str) -> DataFrame:
    """Accepted loads as stored: ``table_name, source_file, loaded_at, size_bytes,
    records``."""
    cols = ["source_file", "loaded_at", "size_bytes", "records"]
    streams = spark.table(raw_streams_table(spark, root)).select(F.lit("streams").alias("table_name"), *cols)
    raw = read_table(spark, raw_path(root))
    if raw is None:
        return streams
    return streams.unionByName(raw.select("table_name", *cols))
