"""Landed snapshot files and their loads.

A landed table holds one row per file load: ``source_file`` (``<collector>/<entity>/
<entity>_<yyyyMMdd_HHmmss>.json``), ``loaded_at`` (zone-less UTC), ``size_bytes`` and
``raw_json`` (the whole file). Rows equal in ``source_file`` and ``loaded_at`` are
copies of one load; the same file loaded again later is a separate load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.functions.json import json_array
from snapcast.functions.keys import capture_stamp, collector_of, stamp_time

# Feed name (the entity in file names) -> landed table name.
FEEDS = {"streams": "stream_files", "users": "user_files", "games": "game_files"}

LOAD_KEY = ["table_name", "source_file", "loaded_at"]


def read_landed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The landed table of one feed (``streams``, ``users`` or ``games``)."""
    return spark.read.parquet(f"{tables_dir}/{FEEDS[feed]}.parquet")


# Columns that tell identical landed rows apart: the Parquet file and row index
# each row was read from.
ROW_IDENTITY = ["_file", "_row"]


def read_all_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three landed tables in one DataFrame with a ``table_name`` column, and
    the ``ROW_IDENTITY`` columns that let copies of a load be told apart."""
    parts = [
        read_landed(spark, tables_dir, feed).select(
            F.lit(feed).alias("table_name"), "source_file", "loaded_at", "size_bytes", "raw_json",
            F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
        )
        for feed in FEEDS
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def row_identity(df: DataFrame) -> list[str] | None:
    """``ROW_IDENTITY`` when ``df`` carries it, else None."""
    return ROW_IDENTITY if all(c in df.columns for c in ROW_IDENTITY) else None


def load_metadata(landed: DataFrame) -> DataFrame:
    """One row per distinct load: ``table_name``, ``source_file``, ``loaded_at``,
    ``size_bytes``, ``records`` (array length, NULL when the file is not a JSON
    array) and ``status`` ('loaded' or 'failed').

    The file text is parsed where it is read and dropped before the shuffle that
    removes repeated copies, so only a few small columns move.
    """
    meta = landed.select(
        "table_name", "source_file", "loaded_at", "size_bytes",
        F.size(json_array(F.col("raw_json"))).cast("bigint").alias("records"),
    )
    meta = meta.withColumn(
        "status", F.when(F.col("records").isNull(), F.lit("failed")).otherwise(F.lit("loaded"))
    )
    return meta.dropDuplicates(LOAD_KEY)


def first_readable_loads(landed: DataFrame) -> DataFrame:
    """Rows of one load for each ``source_file``: the earliest that is a JSON array. Copies of that
    load all stay."""
    readable = landed.where(json_array("raw_json").isNotNull())
    first = readable.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))
    return landed.join(first, ["source_file", "loaded_at"], "left_semi")


def with_capture(df: DataFrame) -> DataFrame:
    """Add ``collector`` and ``capture_time`` parsed from ``source_file``."""
    return df.withColumn("collector", collector_of("source_file")).withColumn(
        "capture_time", stamp_time(capture_stamp("source_file"))
    )


# Landed JSON files, in either layout: <collector>/<feed>/<feed>_<stamp>.json, or the
# partition folders collector=<c>/entity=<feed>/stamp=<stamp>/ of Spark's writer.
_HIVE_LAYOUT = r"collector=([^/]+)/entity=(streams|users|games)/stamp=([0-9]{8}_[0-9]{6})/[^/]+$"
_PLAIN_LAYOUT = r"([^/]+)/(streams|users|games)/[a-z]+_([0-9]{8}_[0-9]{6})\.json$"


def name_landed_files(files: DataFrame) -> DataFrame:
    """Landed rows from whole-text file rows (``value`` plus the ``_metadata``
    column of Spark's file sources): ``table_name, source_file, loaded_at,
    size_bytes, raw_json``.

    The load time is the capture stamp in the file's name, falling back to the
    file's modification time, so that a backlog read in one batch still gives one
    snapshot per capture. Files in neither layout are ignored.
    """
    path = F.col("_metadata.file_path")

    def part(i: int):
        return F.coalesce(
            F.nullif(F.regexp_extract(path, _HIVE_LAYOUT, i), F.lit("")),
            F.nullif(F.regexp_extract(path, _PLAIN_LAYOUT, i), F.lit("")),
        )

    named = files.select(
        part(1).alias("_c"), part(2).alias("table_name"), part(3).alias("_s"),
        F.col("_metadata.file_modification_time").alias("_m"),
        F.col("_metadata.file_size").alias("size_bytes"), F.col("value").alias("raw_json"),
    )
    return named.where(F.col("table_name").isNotNull()).select(
        "table_name",
        F.concat_ws("/", "_c", "table_name", F.concat("table_name", F.lit("_"), "_s", F.lit(".json")))
        .alias("source_file"),
        F.coalesce(stamp_time(F.col("_s")), F.col("_m").cast("timestamp_ntz")).alias("loaded_at"),
        "size_bytes", "raw_json",
    )


def read_json_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """All landed JSON files under ``landing_root`` as landed rows, one per file,
    the outer array kept whole."""
    files = spark.read.text(landing_root, wholetext=True, recursiveFileLookup=True)
    return name_landed_files(files.select("value", "_metadata"))
