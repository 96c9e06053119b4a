"""Keep one row per key under an explicit order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``; NULL keys group together.

    Written as ``row_number() == 1`` so that Catalyst plans a ``WindowGroupLimit``:
    each map task keeps only its own first row per key before the shuffle, so a hot
    key sends one row per task instead of all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def drop_copies(df: DataFrame, keys: list[str], identity: list[str] | None = None) -> DataFrame:
    """Drop rows that repeat an earlier row's ``keys``, when rows sharing keys are
    known to be copies (for example two identical loads of one file).

    ``identity`` names columns that tell identical rows apart, such as a file's path
    and row index. The keys that occur more than once, and the row to keep of each,
    then come from these columns alone, and a join drops the other copies. Spark
    chooses that join by the size of the copied keys. Rows without an identity are
    de-duplicated as they are.
    """
    if not identity:
        return df.dropDuplicates(keys)
    copied = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*identity)).alias("_keep")
    ).where(F.col("_n") > 1).drop("_n")
    keep = F.col("_keep").isNull() | (F.struct(*identity) == F.col("_keep"))
    return df.join(copied, keys, "left").where(keep).drop("_keep")
