"""The capture job: listing pages in, three snapshot files per capture out.

1. ``unpack_pages`` keeps, per capture, the pages up to and including the first
   without a cursor, or the one that brings the running record count to the
   target, or the ``max_pages``-th; the last kept page is never cut.
2. ``lookup_batches`` splits the distinct user ids and non-blank game ids of each
   capture into lookup batches of at most 100 ids.
3. A lookup turns batches into entity records: ``batched_lookup`` calls a
   caller-supplied ``fetch`` once per batch on the executors (a remote API in
   production), ``table_lookup`` makes the same calls to a table.
4. ``publish_captures`` writes the files of captures whose lookups all succeeded;
   ``write_snapshot_files`` writes each capture's records as one compact JSON
   array per entity, named by collector, entity and UTC stamp; writing a capture
   again replaces its files.

Everything is grouped by capture, and a capture is bounded by ``max_pages`` pages,
so no group grows with the data.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcast.functions.json import count_field, json_array, text_field
from snapcast.operators.dedup import keep_first
from snapcast.operators.quality import drop_blank_keys

LOOKUP_BATCH = 100
TARGET_RECORDS = 1000
MAX_PAGES = 10
ENTITIES = ("streams", "users", "games")


def _body(col: str = "body") -> Column:
    return F.try_parse_json(F.col(col))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (capture_id, page): a page stored twice after a retry counts once
    (earliest ``fetched_at``, then smallest body)."""
    return keep_first(pages, ["capture_id", "page"], [F.col("fetched_at"), F.col("body")])


def kept_pages(pages: DataFrame, target: int = TARGET_RECORDS, max_pages: int = MAX_PAGES) -> DataFrame:
    """Distinct pages with ``n`` (records on the page), ``has_cursor``, ``has_data``
    and ``kept``. Pages of one capture are co-located by a single shuffle on
    ``capture_id`` that both windows reuse."""
    d = distinct_pages(pages.repartition("capture_id"))
    data = F.try_variant_get(_body(), "$.data", "array<variant>")
    cursor = F.try_variant_get(_body(), "$.pagination.cursor", "string")
    d = d.withColumn("has_data", data.isNotNull()).withColumn(
        "n", F.coalesce(F.size(data), F.lit(0)).cast("bigint")
    ).withColumn("has_cursor", F.coalesce(cursor != "", F.lit(False)))
    w = Window.partitionBy("capture_id").orderBy("page")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_ord", F.row_number().over(w)).withColumn("_run", F.sum("n").over(upto))
    stop = (~F.col("has_cursor")) | (F.col("_run") >= target) | (F.col("_ord") >= max_pages)
    d = d.withColumn("_stop", stop.cast("int"))
    d = d.withColumn("kept", F.coalesce(F.sum("_stop").over(before), F.lit(0)) == 0)
    return d.drop("_ord", "_run", "_stop")


def unpack_pages(pages: DataFrame, target: int = TARGET_RECORDS, max_pages: int = MAX_PAGES,
                 with_text: bool = False) -> DataFrame:
    """The ordered stream records a capture keeps: ``capture_id, page, position``,
    then typed ``stream_id, user_id, game_id, viewer_count``. With ``with_text``
    each record's original JSON text is added as ``element``."""
    kept = kept_pages(pages, target, max_pages).where("kept")
    rec = kept.select(
        "capture_id", "page", "body",
        F.posexplode(F.try_variant_get(_body(), "$.data", "array<variant>")).alias("position", "record"),
    )
    r = F.col("record")
    out = rec.select(
        "capture_id", "page", "position", "body",
        text_field(r, "id").alias("stream_id"), text_field(r, "user_id").alias("user_id"),
        text_field(r, "game_id").alias("game_id"), count_field(r, "viewer_count").alias("viewer_count"),
    )
    if with_text:
        # The record's own text, key order and number spelling kept, read with
        # the JSON reader rather than rebuilt from the variant.
        texts = F.from_json("body", "struct<data: array<string>>").getField("data")
        out = out.withColumn("element", F.element_at(texts, F.col("position") + 1))
    return out.drop("body")


def page_audit(pages: DataFrame, target: int = TARGET_RECORDS, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per capture: stored rows, pages, retried pages, pages without data or
    cursor, records on distinct pages, records kept, and whether the target was
    reached."""
    stored = pages.groupBy("capture_id", "page").agg(F.count(F.lit(1)).alias("_copies")).groupBy(
        "capture_id"
    ).agg(
        F.sum("_copies").cast("bigint").alias("stored_rows"),
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("_copies") > 1).alias("repeated_pages"),
    )
    info = kept_pages(pages, target, max_pages).groupBy("capture_id").agg(
        F.count_if(~F.col("has_data")).alias("pages_without_data"),
        F.count_if(~F.col("has_cursor")).alias("pages_without_cursor"),
        F.sum("n").cast("bigint").alias("records_all"),
        F.sum(F.when(F.col("kept"), F.col("n")).otherwise(0)).cast("bigint").alias("records_kept"),
    )
    out = stored.join(info, "capture_id", "inner")
    return out.withColumn("reached_target", F.col("records_kept") >= target)


def lookup_batches(ids: DataFrame, group: list[str], batch_size: int = LOOKUP_BATCH) -> DataFrame:
    """Number the distinct ``id`` values of each ``group`` into batches 0, 1, ... of
    at most ``batch_size`` ids (ceil(n / batch_size) batches, no gaps)."""
    d = ids.where(F.col("id").isNotNull()).dropDuplicates([*group, "id"])
    w = Window.partitionBy(*group).orderBy("id")
    return d.withColumn("batch", ((F.row_number().over(w) - 1) / F.lit(batch_size)).cast("int"))


def capture_ids(records: DataFrame) -> DataFrame:
    """``capture_id, kind, id``: distinct user ids and non-blank game ids of each
    capture's records."""
    users = records.where(F.col("user_id").isNotNull()).select(
        "capture_id", F.lit("user").alias("kind"), F.col("user_id").alias("id")
    )
    games = drop_blank_keys(records, "game_id").select(
        "capture_id", F.lit("game").alias("kind"), F.col("game_id").alias("id")
    )
    return users.unionByName(games)


def batched_lookup(batches: DataFrame, fetch: Callable[[str, list[str]], list[str]] | None = None,
                   batch_size: int = LOOKUP_BATCH) -> DataFrame:
    """Call ``fetch(kind, ids)`` once per lookup batch on the executors and return
    ``capture_id, kind, id, element, error``: the JSON text of each returned record, or one
    row with the error of a call that failed.

    ``fetch`` must be idempotent, since tasks can be retried. Each group holds one batch, so
    no call ever sees more than ``batch_size`` ids. Without ``fetch``, ``batches`` has a column
    ``record`` that stands in for the service: what it answers for each id.
    """
    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        capture, kind, ids = pdf["capture_id"].iloc[0], pdf["kind"].iloc[0], pdf["id"].tolist()
        if len(ids) > batch_size:
            raise ValueError(f"lookup batch of {len(ids)} ids exceeds {batch_size}")
        found, error = [], None
        try:
            found = list(fetch(kind, ids)) if fetch else pdf["record"].dropna().tolist()
        except Exception as e:  # whatever the service raises fails this capture, not the others
            error = f"{type(e).__name__}: {e}"
        rows = [(capture, kind, text, None) for text in found] if error is None else [(capture, kind, None, error)]
        return pd.DataFrame(rows, columns=["capture_id", "kind", "element", "error"], dtype=object)

    found = batches.groupBy("capture_id", "kind", "batch").applyInPandas(
        per_batch, "capture_id string, kind string, element string, error string")
    return found.select("capture_id", "kind", F.get_json_object("element", "$.id").alias("id"), "element", "error")


def table_lookup(batches: DataFrame, users: DataFrame, games: DataFrame) -> DataFrame:
    """``batched_lookup`` answered from staged tables instead of a remote API; unknown ids
    return nothing. Records are rebuilt in the API's shape (``id``, ``login``, ... /
    ``id``, ``name``, ``box_art_url``) with nulls kept."""
    user_json = F.to_json(F.struct(
        F.col("user_id").alias("id"), F.col("user_login").alias("login"), "display_name",
        F.col("user_type").alias("type"), "description", "profile_image_url",
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("created_at"),
    ), {"ignoreNullFields": "false"})
    game_json = F.to_json(F.struct(
        F.col("game_id").alias("id"), F.col("game_name").alias("name"), "box_art_url",
    ), {"ignoreNullFields": "false"})
    service = users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), user_json.alias("record")).unionByName(
        games.select(F.lit("game").alias("kind"), F.col("game_id").alias("id"), game_json.alias("record")))
    return batched_lookup(batches.join(service, ["kind", "id"], "left"))


def publish_captures(records: DataFrame, looked_up: DataFrame, landing_root: str) -> DataFrame:
    """Write the three files of every capture whose lookups all succeeded.

    All lookups are made before the first file is written. A capture with a failed call
    leaves no file; returns ``capture_id, kind, error`` of such calls.
    """
    looked_up = looked_up.checkpoint()
    failed = looked_up.where(F.col("error").isNotNull()).select("capture_id", "kind", "error")
    good = records.join(failed.select("capture_id").distinct(), "capture_id", "left_anti")
    write_snapshot_files(capture_files(good, looked_up), landing_root)
    return failed


def require_no_failures(failed: DataFrame) -> None:
    """Fail the run if lookups failed, naming some of the captures that are to be made again."""
    some = failed.orderBy("capture_id").limit(5).collect()
    if some:
        raise RuntimeError("lookups failed: " + "; ".join(f"{r['capture_id']} {r['kind']}: {r['error']}" for r in some))


def _json_array_text(items: Column) -> Column:
    """Record texts as one array; a null record is written as ``null``."""
    return F.concat(F.lit("["), F.array_join(items, ",", "null"), F.lit("]"))


def streams_files(records: DataFrame) -> DataFrame:
    """``capture_id, entity, text``: one streams file per capture with records, its
    records' original text in (page, position) order. A group is one capture,
    bounded by the page limit."""
    return records.groupBy("capture_id").agg(
        F.sort_array(F.collect_list(F.struct("page", "position", "element"))).alias("_r")
    ).select("capture_id", F.lit("streams").alias("entity"),
             _json_array_text(F.transform("_r", lambda x: x["element"])).alias("text"))


def capture_files(records: DataFrame, looked_up: DataFrame) -> DataFrame:
    """``capture_id, entity, text``: the three files of every capture with records.

    The streams file lists records in (page, position) order; users and games are
    ordered by id. A capture with records but no known user or game gets ``[]``.
    """
    caps = records.select("capture_id").distinct()
    parts = [streams_files(records)]
    for kind, entity in (("user", "users"), ("game", "games")):
        found = looked_up.where(F.col("kind") == kind).groupBy("capture_id").agg(
            F.sort_array(F.collect_list(F.struct("id", "element"))).alias("_r")
        )
        files = caps.join(found, "capture_id", "left").select(
            "capture_id", F.lit(entity).alias("entity"),
            _json_array_text(F.coalesce(F.transform("_r", lambda x: x["element"]),
                                        F.array().cast("array<string>"))).alias("text"),
        )
        parts.append(files)
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_snapshot_files(files: DataFrame, landing_root: str) -> None:
    """Write ``capture_id, entity, text`` rows as files under
    ``<landing_root>/collector=<c>/entity=<e>/stamp=<yyyyMMdd_HHmmss>/``; a capture
    written again replaces its files (dynamic partition overwrite)."""
    out = files.select(
        F.split_part("capture_id", F.lit("-"), F.lit(1)).alias("collector"), "entity",
        F.regexp_replace("capture_id", "^[^-]*-", "").alias("stamp"),
        F.col("text").alias("value"),
    )
    # One file per capture and entity: the partition columns are the file's identity.
    out = out.repartition("collector", "entity", "stamp")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("collector", "entity", "stamp").text(landing_root))


def read_snapshot_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Written snapshot files as ``source_file, entity, text``, where ``source_file``
    is the logical name ``<collector>/<entity>/<entity>_<stamp>.json``."""
    from snapcast.sources.landed import read_json_files

    files = read_json_files(spark, landing_root)
    # Spark's text writer ends each file with a line break.
    text = F.rtrim("raw_json", F.lit("\n")).alias("text")
    return files.select("source_file", F.col("table_name").alias("entity"), text)


def file_ids(text: Column) -> Column:
    """Distinct record ids of a snapshot file's JSON array, ascending."""
    arr = json_array(text)
    return F.array_sort(F.array_distinct(F.filter(
        F.transform(arr, lambda r: text_field(r, "id")), lambda x: x.isNotNull()
    )))


# Reference SQL (DuckDB) for page unpacking, used as test oracles (target 1000,
# at most 10 pages).
PAGES_SQL = """
WITH p AS (
  SELECT * FROM api_pages
  QUALIFY row_number() OVER (PARTITION BY capture_id, page ORDER BY fetched_at, body) = 1
), m AS (
  SELECT *,
    CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.data') = 'ARRAY', false) ELSE false END AS has_data,
    CASE WHEN json_valid(body) THEN coalesce(json_extract_string(body, '$.pagination.cursor') <> '', false)
         ELSE false END AS has_cursor
  FROM p
), n AS (
  SELECT *, CASE WHEN has_data THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END AS n FROM m
), s AS (
  SELECT *, (NOT has_cursor
             OR sum(n) OVER (PARTITION BY capture_id ORDER BY page ROWS UNBOUNDED PRECEDING) >= 1000
             OR row_number() OVER (PARTITION BY capture_id ORDER BY page) >= 10) AS stop
  FROM n
)
SELECT *, coalesce(sum(CAST(stop AS INTEGER)) OVER (PARTITION BY capture_id ORDER BY page
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS kept
FROM s
"""

UNPACK_PAGES_SQL = f"""
SELECT capture_id, page, CAST(position AS INTEGER) AS position,
  json_extract_string(r, '$.id') AS stream_id,
  json_extract_string(r, '$.user_id') AS user_id,
  json_extract_string(r, '$.game_id') AS game_id,
  CASE WHEN json_type(r, '$.viewer_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         OR (json_type(r, '$.viewer_count') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(r, '$.viewer_count'),
                                   '-?[0-9]+(\\\\.[0-9]+)?([eE][+-]?[0-9]+)?'))
       THEN TRY_CAST(round(TRY_CAST(json_extract_string(r, '$.viewer_count') AS DECIMAL(38, 6))) AS BIGINT)
  END AS viewer_count
FROM (
  SELECT capture_id, page, unnest(json_extract(body, '$.data[*]')) AS r,
         unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS position
  FROM ({PAGES_SQL}) WHERE kept AND has_data
)
"""

PAGE_CAPTURE_AUDIT_SQL = f"""
WITH stored AS (
  SELECT capture_id, sum(c) AS stored_rows, count(*) AS pages, count(*) FILTER (WHERE c > 1) AS repeated_pages
  FROM (SELECT capture_id, page, count(*) AS c FROM api_pages GROUP BY ALL) GROUP BY 1
), info AS (
  SELECT capture_id, count(*) FILTER (WHERE NOT has_data) AS pages_without_data,
         count(*) FILTER (WHERE NOT has_cursor) AS pages_without_cursor,
         CAST(sum(n) AS BIGINT) AS records_all, CAST(sum(n) FILTER (WHERE kept) AS BIGINT) AS records_kept
  FROM ({PAGES_SQL}) GROUP BY 1
)
SELECT s.capture_id, CAST(s.stored_rows AS BIGINT) AS stored_rows, s.pages, s.repeated_pages,
       i.pages_without_data, i.pages_without_cursor, i.records_all, coalesce(i.records_kept, 0) AS records_kept,
       coalesce(i.records_kept, 0) >= 1000 AS reached_target
FROM stored s JOIN info i ON s.capture_id = i.capture_id
"""
