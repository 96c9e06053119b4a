"""Attribute history of streamers and games across lookups.

* ``name_history`` - type 2 versions: each run of consecutive lookups with equal
  attributes (in load order) is one version with ``valid_from``/``valid_to``.
* ``upsert_latest`` - the table an ordered sequence of per-load upserts leaves
  behind, computed as last-writer-wins per key, and ``merge_latest`` which applies
  new loads to a stored table with the same rule, so re-applying a load (or
  applying loads out of order) never changes the result.

Lookups of a popular channel or game appear in every capture, so ordered scans
use ``operators.scans.change_points``, which never puts one key's whole history
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.operators.dedup import keep_first
from snapcast.operators.merge import merge_by_key
from snapcast.operators.scans import change_points, versions
from snapcast.plans.staging import GAME_RECORDS_SQL, USER_RECORDS_SQL

ORDER = ["loaded_at", "source_file", "position"]
# Keys are spread over this many hash buckets in stored upsert tables, so a merge
# rewrites only the buckets its keys fall in.
KEY_BUCKETS = 64


def load_records(records: DataFrame, key: str) -> DataFrame:
    """Records of distinct loads with a non-NULL key. Copies of one load share
    (source_file, loaded_at, position) and collapse here."""
    return records.where(F.col(key).isNotNull()).dropDuplicates([key, *ORDER])


def name_history(records: DataFrame, key: str, values: list[str]) -> DataFrame:
    """``key, *values, valid_from, valid_to, is_current``: one row per version."""
    recs = load_records(records, key).select(key, *values, *ORDER)
    starts = change_points(recs, key, F.date_trunc("hour", "loaded_at"), ORDER, values)
    starts = starts.withColumnRenamed("loaded_at", "valid_from")
    out = versions(starts, key, ["valid_from", "source_file", "position"], "valid_from")
    return out.select(key, *values, "valid_from", "valid_to", "is_current")


def upsert_latest(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The final table of applying each load in (loaded_at, source_file) order as an
    upsert by ``key``; within one load the lowest position of a key counts.
    Records without a key are never stored."""
    recs = records.where(F.col(key).isNotNull())
    order = [F.col("loaded_at").desc(), F.col("source_file").desc(), F.col("position").asc()]
    return keep_first(recs, [key], order).select(key, *columns, "loaded_at", "source_file")


def _bucket(key: str):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(KEY_BUCKETS)).cast("int")


def merge_latest(spark: SparkSession, path: str, records: DataFrame, key: str,
                 columns: list[str]) -> None:
    """Upsert loads into the stored table at ``path`` (created on first use).

    A stored row is replaced only by a record from a later load (by loaded_at, then
    source_file), so merging any load twice, or late, leaves the table as an
    in-order application would. Only the key buckets touched are rewritten.
    """
    latest = upsert_latest(records, key, columns).withColumn("key_bucket", _bucket(key))
    order = [F.col("loaded_at").desc(), F.col("source_file").desc()]
    merge_by_key(spark, path, latest, [key], "key_bucket", order=order)


# Reference SQL (DuckDB) for the histories, used as test oracles.
def _history_sql(records: str, key: str, values: list[str]) -> str:
    cols = ", ".join(values)
    changed = " OR ".join(f"{v} IS DISTINCT FROM lag({v}) OVER w" for v in values)
    return f"""
WITH r AS (SELECT DISTINCT {key}, {cols}, loaded_at, source_file, position
           FROM ({records}) WHERE {key} IS NOT NULL),
c AS (SELECT *, row_number() OVER w = 1 OR {changed} AS starts
      FROM r WINDOW w AS (PARTITION BY {key} ORDER BY loaded_at, source_file, position)),
v AS (SELECT {key}, {cols}, loaded_at AS valid_from,
             lead(loaded_at) OVER (PARTITION BY {key} ORDER BY loaded_at, source_file, position) AS valid_to
      FROM c WHERE starts)
SELECT *, valid_to IS NULL AS is_current FROM v
"""


STREAMER_NAME_HISTORY_SQL = _history_sql(USER_RECORDS_SQL, "user_id", ["user_login", "display_name"])
GAME_NAME_HISTORY_SQL = _history_sql(GAME_RECORDS_SQL, "game_id", ["game_name"])

MERGE_USER_UPDATES_SQL = f"""
SELECT user_id, user_login, display_name, description, profile_image_url, created_at, loaded_at
FROM ({USER_RECORDS_SQL}) WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY loaded_at DESC, source_file DESC, position) = 1
"""
