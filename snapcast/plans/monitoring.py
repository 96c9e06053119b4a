"""Load monitoring: what landed, when, how big, and what could not be read.

Everything here works on load metadata: the file text is parsed once where it is
read, reduced to a record count, and dropped before any shuffle. Repeated copies of
a load collapse to one row by (table_name, source_file, loaded_at).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.functions.json import json_array, json_elements
from snapcast.operators.merge import ts_literal
from snapcast.operators.scans import later_min
from snapcast.sources.landed import FEEDS, LOAD_KEY, load_metadata, row_identity, with_capture

LOAD_COLUMNS = ["table_name", "source_file", "loaded_at", "size_bytes", "records"]


def accepted_loads(landed: DataFrame) -> DataFrame:
    """Distinct loads whose text is a JSON array (an empty array counts)."""
    return load_metadata(landed).where(F.col("status") == "loaded").select(*LOAD_COLUMNS)


def malformed_loads(landed: DataFrame, prefix_chars: int = 100) -> DataFrame:
    """Distinct loads whose text is not a JSON array, with the first characters."""
    bad = landed.where(json_array(F.col("raw_json")).isNull()).select(
        "table_name", "source_file", "loaded_at", "size_bytes",
        F.substring("raw_json", 1, prefix_chars).alias("prefix"),
    )
    return bad.dropDuplicates(LOAD_KEY)


def latest_load_time(landed: DataFrame):
    """The latest ``loaded_at`` over the landed tables (a single global maximum)."""
    return landed.agg(F.max("loaded_at")).first()[0]


def load_history(landed: DataFrame, as_of: dt.datetime | None, hours: int = 24) -> DataFrame:
    """Loads within ``hours`` before ``as_of`` (inclusive both ends), with size,
    record count and status. The window is a range on ``loaded_at`` and reaches
    the Parquet scan."""
    if as_of is None:
        return load_metadata(landed.where(F.lit(False))).select(*LOAD_COLUMNS, "status")
    hi = ts_literal(as_of)
    lo = ts_literal(as_of - dt.timedelta(hours=hours))
    recent = landed.where((F.col("loaded_at") >= lo) & (F.col("loaded_at") <= hi))
    return load_metadata(recent).select(*LOAD_COLUMNS, "status")


def ingest_usage(spark: SparkSession, history: DataFrame) -> DataFrame:
    """Per feed: loaded files, failed files, records and bytes in a load history;
    feeds without loads appear with zeros."""
    feeds = spark.createDataFrame([(f,) for f in FEEDS], "table_name string")
    per = history.groupBy("table_name").agg(
        F.count_if(F.col("status") == "loaded").alias("files"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.sum(F.when(F.col("status") == "loaded", F.col("records"))).alias("records"),
        F.sum("size_bytes").alias("bytes"),
    )
    out = feeds.join(per, "table_name", "left")
    return out.select(
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("files", "failed", "records", "bytes")],
    )


def file_summary(landed: DataFrame) -> DataFrame:
    """One row per (entity, source_file): collector, capture time, records and size
    of the earliest load, number of loads and first load time."""
    meta = load_metadata(landed)
    first = F.min(F.struct("loaded_at", "records", "size_bytes"))
    out = meta.groupBy(F.col("table_name").alias("entity"), "source_file").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("loads")
    )
    out = with_capture(out)
    return out.select(
        "entity", "source_file", "collector", "capture_time",
        F.col("_first.records").alias("records"), F.col("_first.size_bytes").alias("size_bytes"),
        "loads", F.col("_first.loaded_at").alias("first_loaded_at"),
    )


def reloaded_files(landed: DataFrame) -> DataFrame:
    """Files loaded at more than one time; ``same_content`` tells whether every load
    held the same text (compared by hash, so the text itself never moves)."""
    d = landed.select(
        "table_name", "source_file", "loaded_at", F.xxhash64("raw_json").alias("_h"),
        F.length("raw_json").alias("_n"),
    )
    out = d.groupBy("table_name", "source_file").agg(
        F.count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("_h", "_n").alias("_versions"),
    )
    return out.where(F.col("loads") > 1).select(
        "table_name", "source_file", "loads", "first_loaded_at", "last_loaded_at",
        (F.col("_versions") == 1).alias("same_content"),
    )


def late_files(landed: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Files first loaded more than ``max_delay_seconds`` after their capture stamp,
    and whether a later capture of the same feed and collector had loaded first.

    The "loaded first" test is a minimum over all later captures of the collector;
    ``later_min`` computes it bucket by bucket, so one busy collector never sits in
    a single task.
    """
    files = with_capture(
        landed.groupBy("table_name", "source_file").agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    files = files.withColumn("_t", F.unix_micros(F.col("capture_time").cast("timestamp")))
    files = later_min(
        files, ["table_name", "collector"], "_t", "first_loaded_at",
        F.to_date("capture_time"), "_later_first",
    )
    delay = (
        F.unix_micros(F.col("first_loaded_at").cast("timestamp"))
        - F.unix_micros(F.col("capture_time").cast("timestamp"))
    )
    out = files.withColumn("delay_seconds", F.floor(delay / F.lit(1_000_000)).cast("bigint"))
    out = out.where(delay > F.lit(max_delay_seconds * 1_000_000))
    return out.select(
        "table_name", "source_file", "capture_time", "first_loaded_at", "delay_seconds",
        F.coalesce(F.col("_later_first") < F.col("first_loaded_at"), F.lit(False)).alias("overtaken"),
    )


def capture_completeness(landed: DataFrame) -> DataFrame:
    """Per capture (collector, stamp): which of the three files landed, and the
    record count of the earliest streams load."""
    meta = with_capture(load_metadata(landed).select(
        "table_name", "source_file", "loaded_at", "records"
    ))
    first_streams = F.min(
        F.when(F.col("table_name") == "streams", F.struct("loaded_at", "records"))
    )
    out = meta.groupBy("collector", "capture_time").agg(
        F.max(F.col("table_name") == "streams").alias("has_streams"),
        F.max(F.col("table_name") == "users").alias("has_users"),
        F.max(F.col("table_name") == "games").alias("has_games"),
        first_streams.getField("records").alias("stream_records"),
    )
    return out.withColumn(
        "complete", F.col("has_streams") & F.col("has_users") & F.col("has_games")
    )


def flatten_loads(landed: DataFrame) -> DataFrame:
    """One row per element of every distinct readable load: ``table_name,
    source_file, loaded_at, position, element`` (its JSON text as landed)."""
    from snapcast.operators.dedup import drop_copies

    loads = drop_copies(landed, LOAD_KEY, identity=row_identity(landed))
    rec = loads.select(*LOAD_KEY, F.posexplode(json_elements("raw_json")).alias("position", "one"))
    return rec.select(*LOAD_KEY, "position", F.col("one.text").alias("element"))


def lookup_coverage(landed: DataFrame) -> DataFrame:
    """Per captured streams file: how many of its distinct users and non-blank games
    the same capture's lookup files returned. A coverage below 1 means fact rows
    of that capture will be orphans and drop out of the reports.

    Each file counts by its earliest readable load. Files of one capture share the
    collector and stamp of their names. Only small id columns move: ids are
    de-duplicated per capture before the join, and a capture is bounded by its
    file size.
    """
    from snapcast.functions.json import text_field
    from snapcast.operators.flatten import flatten_array
    from snapcast.operators.quality import drop_blank_keys

    meta = load_metadata(landed).where(F.col("status") == "loaded")
    first = meta.groupBy("table_name", "source_file").agg(F.min("loaded_at").alias("loaded_at"))
    from snapcast.operators.dedup import drop_copies

    loads = drop_copies(landed.join(first, LOAD_KEY, "left_semi"), LOAD_KEY, identity=row_identity(landed))
    rec = flatten_array(loads, "raw_json", ["table_name", "source_file"])
    rec = with_capture(rec).select(
        "table_name", "collector", "capture_time", "source_file",
        text_field(F.col("record"), "id").alias("id"),
        text_field(F.col("record"), "user_id").alias("user_id"),
        text_field(F.col("record"), "game_id").alias("game_id"),
    ).checkpoint()
    cap = ["collector", "capture_time"]
    streams = rec.where(F.col("table_name") == "streams")
    files = streams.groupBy(*cap).agg(
        F.first("source_file").alias("source_file"), F.count(F.lit(1)).alias("records")
    )
    wanted = streams.where(F.col("user_id").isNotNull()).select(
        *cap, F.lit("user").alias("kind"), F.col("user_id").alias("id")
    ).unionByName(drop_blank_keys(streams, "game_id").select(
        *cap, F.lit("game").alias("kind"), F.col("game_id").alias("id")
    )).distinct()
    returned = rec.where(F.col("table_name").isin("users", "games") & F.col("id").isNotNull()).select(
        *cap, F.when(F.col("table_name") == "users", F.lit("user")).otherwise(F.lit("game")).alias("kind"),
        "id",
    ).distinct().withColumn("_found", F.lit(True))
    # Spark takes these ids for as small as their compressed files and would broadcast them all.
    matched = wanted.join(returned.hint("merge"), [*cap, "kind", "id"], "left")
    per = matched.groupBy(*cap).agg(
        F.count_if(F.col("kind") == "user").alias("users"),
        F.count_if((F.col("kind") == "user") & F.col("_found").isNotNull()).alias("users_found"),
        F.count_if(F.col("kind") == "game").alias("games"),
        F.count_if((F.col("kind") == "game") & F.col("_found").isNotNull()).alias("games_found"),
    )
    out = files.join(per, cap, "left")
    counts = ["users", "users_found", "games", "games_found"]
    out = out.select("source_file", *cap, "records",
                     *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn(
        "user_coverage", F.try_divide(F.col("users_found").cast("double"), F.nullif("users", F.lit(0)))
    ).withColumn(
        "game_coverage", F.try_divide(F.col("games_found").cast("double"), F.nullif("games", F.lit(0)))
    )


# Reference SQL (DuckDB) for load monitoring, used as test oracles.
LANDED_SQL = """
SELECT 'streams' AS table_name, * FROM stream_files
UNION ALL SELECT 'users', * FROM user_files
UNION ALL SELECT 'games', * FROM game_files
"""

LOADS_SQL = f"""
SELECT DISTINCT ON (table_name, source_file, loaded_at) table_name, source_file, loaded_at, size_bytes,
  CASE WHEN CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' ELSE false END
       THEN CAST(json_array_length(raw_json) AS BIGINT) END AS records
FROM ({LANDED_SQL})
"""

INGEST_RAW_FILES_SQL = f"SELECT * FROM ({LOADS_SQL}) WHERE records IS NOT NULL"

MALFORMED_FILE_QUARANTINE_SQL = f"""
SELECT DISTINCT ON (table_name, source_file, loaded_at) table_name, source_file, loaded_at, size_bytes,
       left(raw_json, 100) AS prefix
FROM ({LANDED_SQL})
WHERE NOT CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' ELSE false END
"""

LOAD_HISTORY_SQL = f"""
SELECT *, CASE WHEN records IS NULL THEN 'failed' ELSE 'loaded' END AS status
FROM ({LOADS_SQL})
WHERE loaded_at BETWEEN (SELECT max(loaded_at) - INTERVAL 24 HOUR FROM ({LANDED_SQL}))
                    AND (SELECT max(loaded_at) FROM ({LANDED_SQL}))
"""

INGEST_USAGE_SQL = f"""
WITH h AS ({LOAD_HISTORY_SQL}),
f AS (SELECT * FROM (VALUES ('streams'), ('users'), ('games')) t(table_name))
SELECT f.table_name,
       count(h.status) FILTER (WHERE h.status = 'loaded') AS files,
       count(h.status) FILTER (WHERE h.status = 'failed') AS failed,
       CAST(coalesce(sum(h.records) FILTER (WHERE h.status = 'loaded'), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(h.size_bytes), 0) AS BIGINT) AS bytes
FROM f LEFT JOIN h ON f.table_name = h.table_name
GROUP BY f.table_name
"""

CAPTURE_SUMMARY_SQL = f"""
SELECT table_name AS entity, source_file, split_part(source_file, '/', 1) AS collector,
       strptime(regexp_extract(source_file, '_([0-9]{{8}}_[0-9]{{6}})\\.json$', 1), '%Y%m%d_%H%M%S') AS capture_time,
       arg_min_null(records, loaded_at) AS records, arg_min_null(size_bytes, loaded_at) AS size_bytes,
       count(*) AS loads, min(loaded_at) AS first_loaded_at
FROM ({LOADS_SQL})
GROUP BY table_name, source_file
"""

RELOADED_FILES_SQL = f"""
SELECT table_name, source_file, count(DISTINCT loaded_at) AS loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(DISTINCT raw_json) = 1 AS same_content
FROM ({LANDED_SQL})
GROUP BY table_name, source_file
HAVING count(DISTINCT loaded_at) > 1
"""

LATE_FILES_SQL = f"""
WITH f AS (
  SELECT table_name, source_file, split_part(source_file, '/', 1) AS collector,
         strptime(regexp_extract(source_file, '_([0-9]{{8}}_[0-9]{{6}})\\.json$', 1), '%Y%m%d_%H%M%S') AS capture_time,
         min(loaded_at) AS first_loaded_at
  FROM ({LANDED_SQL}) GROUP BY table_name, source_file
)
SELECT a.table_name, a.source_file, a.capture_time, a.first_loaded_at,
       CAST(floor(epoch_us(a.first_loaded_at - a.capture_time) / 1000000) AS BIGINT) AS delay_seconds,
       EXISTS (SELECT 1 FROM f b WHERE b.table_name = a.table_name AND b.collector = a.collector
               AND b.capture_time > a.capture_time AND b.first_loaded_at < a.first_loaded_at) AS overtaken
FROM f a
WHERE epoch_us(a.first_loaded_at - a.capture_time) > CAST(3600000000 AS BIGINT)
"""

CAPTURE_COMPLETENESS_SQL = f"""
WITH l AS (
  SELECT *, split_part(source_file, '/', 1) AS collector,
         strptime(regexp_extract(source_file, '_([0-9]{{8}}_[0-9]{{6}})\\.json$', 1), '%Y%m%d_%H%M%S') AS capture_time
  FROM ({LOADS_SQL})
)
SELECT collector, capture_time, bool_or(table_name = 'streams') AS has_streams,
       bool_or(table_name = 'users') AS has_users, bool_or(table_name = 'games') AS has_games,
       arg_min_null(records, loaded_at) FILTER (WHERE table_name = 'streams') AS stream_records,
       bool_or(table_name = 'streams') AND bool_or(table_name = 'users') AND bool_or(table_name = 'games') AS complete
FROM l GROUP BY collector, capture_time
"""

CATCH_UP_INGEST_SQL = f"""
WITH l AS ({LOADS_SQL}),
runs AS (SELECT * FROM (VALUES ('streams', 1), ('streams', 2), ('users', 1), ('users', 2),
                               ('games', 1), ('games', 2)) t(table_name, run))
SELECT r.table_name, r.run,
       CASE WHEN r.run = 1 THEN count(l.source_file) FILTER (WHERE l.records IS NOT NULL) ELSE 0 END AS loaded,
       CASE WHEN r.run = 1 THEN count(l.source_file) FILTER (WHERE l.records IS NULL) ELSE 0 END AS quarantined
FROM runs r LEFT JOIN l ON l.table_name = r.table_name
GROUP BY r.table_name, r.run
"""

LOOKUP_COVERAGE_SQL = f"""
WITH l AS (SELECT * FROM ({LOADS_SQL}) WHERE records IS NOT NULL),
first AS (SELECT table_name, source_file, min(loaded_at) AS loaded_at FROM l GROUP BY ALL),
rec AS (
  SELECT f.table_name, f.source_file, split_part(f.source_file, '/', 1) AS collector,
         strptime(regexp_extract(f.source_file, '_([0-9]{{8}}_[0-9]{{6}})\\.json$', 1), '%Y%m%d_%H%M%S') AS capture_time,
         json_extract_string(r, '$.id') AS id, json_extract_string(r, '$.user_id') AS user_id,
         json_extract_string(r, '$.game_id') AS game_id
  FROM (SELECT DISTINCT ON (table_name, source_file, loaded_at) * FROM ({LANDED_SQL})) x
  JOIN first f USING (table_name, source_file, loaded_at),
       unnest(json_extract(x.raw_json, '$[*]')) AS u(r)
  WHERE CASE WHEN json_valid(x.raw_json) THEN json_type(x.raw_json) = 'ARRAY' ELSE false END
),
files AS (
  SELECT collector, capture_time, min(source_file) AS source_file, count(*) AS records
  FROM rec WHERE table_name = 'streams' GROUP BY ALL
),
wanted AS (
  SELECT DISTINCT collector, capture_time, 'user' AS kind, user_id AS id FROM rec
  WHERE table_name = 'streams' AND user_id IS NOT NULL
  UNION SELECT DISTINCT collector, capture_time, 'game', game_id FROM rec
  WHERE table_name = 'streams' AND game_id IS NOT NULL AND game_id <> ''
),
returned AS (
  SELECT DISTINCT collector, capture_time, CASE table_name WHEN 'users' THEN 'user' ELSE 'game' END AS kind, id
  FROM rec WHERE table_name IN ('users', 'games') AND id IS NOT NULL
),
per AS (
  SELECT w.collector, w.capture_time,
         count(*) FILTER (WHERE w.kind = 'user') AS users,
         count(r.id) FILTER (WHERE w.kind = 'user') AS users_found,
         count(*) FILTER (WHERE w.kind = 'game') AS games,
         count(r.id) FILTER (WHERE w.kind = 'game') AS games_found
  FROM wanted w LEFT JOIN returned r USING (collector, capture_time, kind, id)
  GROUP BY ALL
)
SELECT f.source_file, f.collector, f.capture_time, f.records,
       coalesce(p.users, 0) AS users, coalesce(p.users_found, 0) AS users_found,
       coalesce(p.games, 0) AS games, coalesce(p.games_found, 0) AS games_found,
       CASE WHEN coalesce(p.users, 0) = 0 THEN NULL ELSE p.users_found / p.users END AS user_coverage,
       CASE WHEN coalesce(p.games, 0) = 0 THEN NULL ELSE p.games_found / p.games END AS game_coverage
FROM files f LEFT JOIN per p USING (collector, capture_time)
"""
