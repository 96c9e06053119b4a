"""Continuous and on-demand ingest of landed files into the raw tables.

Landed files arrive as new Parquet files of landed rows (or, in a deployment
that lands JSON files directly, as text files read with ``wholetext``; see
``json_file_stream``). Each micro-batch goes through ``raw_tables.ingest``, whose
appends skip loads that are already stored, and the stream's checkpoint records
which input files were processed. Together they give exactly-once results: a
restarted query replays at most the unfinished batch, and the replay adds only
what is missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.sources import raw_tables
from snapcast.sources.landed import FEEDS, name_landed_files


def landed_stream(spark: SparkSession, paths: dict[str, tuple[str, str]],
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """One streaming DataFrame over the landed rows of the feeds in ``paths``
    (feed -> (folder, file name glob) of Parquet landed rows), with ``table_name`` and
    the row identity (``_file``, ``_row``) that tells copies of a load apart.
    The glob may match single files and folders of part files alike; new ones are
    picked up as they appear. A glob that matches nothing yet raises an error."""
    parts = []
    for feed, (folder, pattern) in paths.items():
        _require_match(spark, f"{folder}/{pattern}")
        reader = spark.readStream.schema(raw_tables.LANDED_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        parts.append(reader.parquet(f"{folder}/{pattern}").select(
            F.lit(feed).alias("table_name"), "source_file", "loaded_at", "size_bytes", "raw_json",
            F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
        ))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _require_match(spark: SparkSession, pattern: str) -> None:
    """Fail when ``pattern`` matches no file or folder, on whatever file system it names."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.sc().hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(f"no landed table matches {pattern}")


def landed_table_paths(tables_dir: str) -> dict[str, tuple[str, str]]:
    """Feed -> (folder, file glob) of the landed tables in a folder of tables."""
    return {feed: (tables_dir, f"{table}*.parquet") for feed, table in FEEDS.items()}


def json_file_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed JSON files under ``landing_root`` as a stream of landed rows (one row
    per file, see ``landed.name_landed_files`` for layouts and load times)."""
    files = (
        spark.readStream.format("text").option("wholetext", True)
        .option("recursiveFileLookup", True).load(landing_root)
    )
    return name_landed_files(files)


def run_ingest(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None):
    """Start the ingest query; with ``available_now`` it processes everything not
    yet processed and stops (the on-demand refresh), otherwise it keeps running
    on ``processing_time``. Returns the finished or running query."""
    def batch(df: DataFrame, batch_id: int) -> None:
        raw_tables.ingest(df.sparkSession, df, root)

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def stored_counts(spark: SparkSession, root: str) -> dict[tuple[str, str], int]:
    """Stored loads per (place, feed), place being 'raw' or 'quarantine'."""
    out = {}
    for row in raw_tables.stored_loads(spark, root).groupBy("table_name").count().collect():
        out[("raw", row["table_name"])] = row["count"]
    quarantine = raw_tables.read_table(spark, raw_tables.quarantine_path(root))
    if quarantine is not None:
        for row in quarantine.groupBy("table_name").count().collect():
            out[("quarantine", row["table_name"])] = row["count"]
    return out


def catch_up(spark: SparkSession, paths: dict[str, tuple[str, str]], root: str, checkpoint: str,
             runs: int = 2) -> DataFrame:
    """Run the on-demand refresh ``runs`` times over the same input and report,
    per feed and run, the loads accepted and quarantined by that run."""
    rows = []
    before = stored_counts(spark, root)
    for run in range(1, runs + 1):
        run_ingest(landed_stream(spark, paths), root, checkpoint, available_now=True)
        after = stored_counts(spark, root)
        for feed in FEEDS:
            rows.append((
                feed, run,
                after.get(("raw", feed), 0) - before.get(("raw", feed), 0),
                after.get(("quarantine", feed), 0) - before.get(("quarantine", feed), 0),
            ))
        before = after
    return spark.createDataFrame(rows, "table_name string, run int, loaded bigint, quarantined bigint")
