"""Repair of the stored snapshot fact.

Scheduled builds skip snapshots that arrive together with a newer one, and a file loaded again
makes a snapshot that never was. ``repair_fact`` compares the stored fact with what the landed
files say: the earliest readable load of each file, and nothing else. Snapshots that are right
keep their rows as stored; the others get the right ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.operators.merge import ts_literal
from snapcast.operators.stored import read_stored, replace_partitions
from snapcast.plans import marts, staging
from snapcast.plans.daily import FACT
from snapcast.sources.landed import first_readable_loads

KEY = ["stream_id", "snapshot_timestamp"]


def _summary(fact: DataFrame, rows: str, content: str) -> DataFrame:
    """Per snapshot: its number of rows and a sum of their hashes, build time aside."""
    own = F.xxhash64(*[c for c in marts.FACT_COLUMNS if c != "built_at"]).cast("decimal(38,0)")
    return fact.groupBy("snapshot_timestamp").agg(F.count("*").alias(rows), F.sum(own).alias(content))


def _same_key(a: DataFrame, b: DataFrame) -> Column:
    return a["stream_id"].eqNullSafe(b["stream_id"]) & (a["snapshot_timestamp"] == b["snapshot_timestamp"])


def repair_fact(spark: SparkSession, path: str, raw_streams: DataFrame, now: dt.datetime) -> DataFrame:
    """Make the stored fact at ``path`` hold exactly the right rows, and report what changed.

    Returns ``snapshot_timestamp, rows_before, rows_after, added, removed`` for every snapshot
    that has rows before or after. Rows count as the same if stream and snapshot are. Days with a
    wrong snapshot are written anew beside the old ones and take their place at once, so a run
    that stops half-way has changed nothing. Repaired rows keep their build time, new ones get ``now``.
    """
    stored = read_stored(spark, path, FACT)
    right = marts.for_storage(marts.fact_rows(
        staging.stg_streams(first_readable_loads(raw_streams), "source_file"), now, "source_file")).checkpoint()
    snapshots = _summary(stored, "rows_before", "old").join(
        _summary(right, "rows_after", "new"), "snapshot_timestamp", "full").checkpoint()
    wrong = snapshots.where(~F.col("old").eqNullSafe(F.col("new")) | ~F.col("rows_before").eqNullSafe(F.col("rows_after")))
    wrong = wrong.select("snapshot_timestamp")

    # Only rows of wrong snapshots are compared one by one.
    old = stored.join(wrong, "snapshot_timestamp", "left_semi").select(*KEY, F.col("built_at").alias("first_built_at"))
    new = right.join(wrong, "snapshot_timestamp", "left_semi")
    both = new.join(old, _same_key(new, old), "full").select(
        F.coalesce(new["snapshot_timestamp"], old["snapshot_timestamp"]).alias("snapshot_timestamp"),
        new["snapshot_timestamp"].isNull().alias("gone"), old["snapshot_timestamp"].isNull().alias("fresh"))
    changes = both.groupBy("snapshot_timestamp").agg(F.count_if("fresh").alias("added"), F.count_if("gone").alias("removed"))
    none = F.lit(0).cast("bigint")
    report = snapshots.join(changes, "snapshot_timestamp", "left").select(
        "snapshot_timestamp", *[F.coalesce(c, none).alias(c) for c in ("rows_before", "rows_after", "added", "removed")]).checkpoint()

    days = [r[0] for r in wrong.select(F.to_date("snapshot_timestamp")).distinct().collect()]
    if days:
        kept = stored.where(F.col(marts.DATE_COL).isin(days)).join(wrong, "snapshot_timestamp", "left_anti")
        repaired = new.join(old, _same_key(new, old), "left").select(
            *[F.coalesce("first_built_at", new[c]).alias(c) if c == "built_at" else new[c] for c in new.columns])
        replace_partitions(kept.select(*new.columns).unionByName(repaired), path, marts.DATE_COL, days)
    return report
