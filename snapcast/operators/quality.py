"""Declared data checks: not null, unique, unique combination.

Each check has two forms: the violating rows (for inspection and quarantine) and
a violation count (for a report). Counts are computed with aggregations that
combine map-side, so a check costs one pass, plus one shuffle of distinct keys for
uniqueness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

REPORT_SCHEMA = StructType([
    StructField("check_type", StringType()),
    StructField("table_name", StringType()),
    StructField("column_names", StringType()),
    StructField("violations", LongType()),
    StructField("passed", BooleanType()),
])


def drop_blank_keys(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is neither NULL nor '' (blank ids are never looked up)."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


def not_null_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where at least one of ``cols`` is NULL ('' passes), with one
    ``null_<col>`` flag per column."""
    flags = [F.col(c).isNull().alias(f"null_{c}") for c in cols]
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.where(cond).select("*", *flags)


def duplicate_keys(df: DataFrame, cols: list[str], skip_null: bool) -> DataFrame:
    """Key values occurring more than once, with ``occurrences``.

    ``skip_null`` ignores rows with a NULL key (the unique check); otherwise NULLs
    group together (the unique-combination check).
    """
    d = df
    if skip_null:
        d = d.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    return d.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1
    )


def not_null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """One report row per column: the number of NULLs, all in a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = [
        F.struct(
            F.lit("not_null").alias("check_type"), F.lit(table).alias("table_name"),
            F.lit(c).alias("column_names"), F.col(f"`{c}`").cast("bigint").alias("violations"),
        )
        for c in cols
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_count(df: DataFrame, table: str, cols: list[str], check_type: str) -> DataFrame:
    """One report row: the number of distinct key values occurring more than once."""
    dup = duplicate_keys(df.select(*cols), cols, skip_null=(check_type == "unique"))
    return dup.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(check_type).alias("check_type"), F.lit(table).alias("table_name"),
        F.lit(",".join(cols)).alias("column_names"), F.col("violations").cast("bigint"),
    )


def finish_report(parts: list[DataFrame]) -> DataFrame:
    """Union check rows and add ``passed``."""
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("passed", F.col("violations") == 0)
