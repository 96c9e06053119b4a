"""Reading, merging and measuring stored tables.

Raw tables only grow and are plain Parquet folders. Tables that are also changed, such as facts
and latest records, are versioned (``operators.stored``): a merge writes the partitions it touches
beside the old ones and then switches to them, so a run that stops half-way loses no row.
``read_table`` reads both kinds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from snapcast.operators.dedup import keep_first
from snapcast.operators.stored import add_rows, current, open_table, partition_values, replace_partitions


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when it does not exist yet."""
    if current(spark, path)[0]:
        return open_table(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # The second: a partitioned write of no rows leaves a folder without data files.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty DataFrame of ``schema`` when nothing has
    been stored there yet (a partitioned write of no rows leaves no data files)."""
    table = read_table(spark, path)
    return spark.createDataFrame([], schema) if table is None else table


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table (a type 1 dimension rebuild)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append new files; creates the table on the first call."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column in a DataFrame about to be written.

    Bounded by the number of partitions one batch touches (days in a batch), not by
    its rows.
    """
    return [r[0] for r in df.select(col).distinct().collect()]


def merge_by_key(spark: SparkSession, path: str, source: DataFrame, key: list[str],
                 partition_col: str, order: list | None = None) -> None:
    """Upsert ``source`` into the table at ``path`` by ``key``.

    Matching keys are replaced and others inserted; a key must never move between
    partitions (the partition column is derived from the key). Only the partitions
    ``source`` touches are read, and written anew beside the old ones. The first call
    creates the table.

    With ``order`` (sort expressions over columns of both sides), the row that
    sorts first wins instead of the incoming one, so re-applying an older input
    changes nothing.
    """
    existing = read_table(spark, path)
    if existing is None:
        add_rows(source, path, partition_col)
        return
    parts = touched_values(source, partition_col)
    if not parts:
        return
    old = existing.where(F.col(partition_col).isin(
        [ts_literal(p) if isinstance(p, dt.datetime) else p for p in parts])).select(*source.columns)
    if order is None:
        merged = old.join(source.select(*key), key, "left_anti").unionByName(source)
    else:
        both = old.withColumn("_src", F.lit(0)).unionByName(source.withColumn("_src", F.lit(1)))
        merged = keep_first(both, key, [*order, F.col("_src").desc()]).drop("_src")
    replace_partitions(merged, path, partition_col)


def high_water_mark(spark: SparkSession, path: str, ts_col: str, date_col: str,
                    where=None):
    """Largest ``ts_col`` in the versioned table, or None when it is absent or empty.

    Reads only the newest date partitions that hold qualifying rows: the dates come from
    the table's list of folders, and each probe scans one date.
    """
    table = read_table(spark, path)
    if table is None:
        return None
    dates = [d for d in reversed(partition_values(spark, path, date_col)) if d != "__HIVE_DEFAULT_PARTITION__"]
    for d in dates:
        part = table.where(F.col(date_col) == F.lit(d).cast(table.schema[date_col].dataType))
        if where is not None:
            part = part.where(where)
        mark = part.agg(F.max(ts_col)).first()[0]
        if mark is not None:
            return mark
    return None


def ts_literal(value: dt.datetime | None):
    """A zone-less time stamp literal for filters (NULL stays NULL)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
