"""What captures missed: outages of collectors, and lookups that failed or were never made; and
what the captured records look like from the outside, key by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapcast.functions.json import json_array
from snapcast.operators.dedup import drop_copies
from snapcast.operators.flatten import flatten_array
from snapcast.plans.lookups import file_lookup_batches
from snapcast.plans.monitoring import LANDED_SQL
from snapcast.plans.staging import GAME_FIELDS, STREAM_FIELDS, STREAM_RECORDS_SQL, USER_FIELDS
from snapcast.sources.capture import LOOKUP_BATCH
from snapcast.sources.landed import LOAD_KEY, row_identity, with_capture

#: Seconds between captures; slots begin at multiples of it.
SLOT = 900

#: First words of Spark's names for the types of JSON values.
TYPE_NAMES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "ARRAY": "array", "OBJECT": "object"}


def capture_outages(streams: DataFrame) -> DataFrame:
    """Longest runs of quarter-hour slots in which a collector captured no stream record.

    ``collector, outage_start, outage_end, slots, files``, between the first and last slot that
    has a file. A slot belongs to the stamp in the file's name, whenever the file was loaded.
    Outages are the gaps between slots with records, so missing slots are never made into rows.
    """
    files = with_capture(streams.select("source_file", (F.size(json_array("raw_json")) > 0).alias("usable")))
    slot = F.floor(F.unix_seconds(F.col("capture_time").cast("timestamp")) / SLOT)
    slots = files.where(F.col("capture_time").isNotNull()).groupBy("collector", slot.alias("slot"), "source_file").agg(
        F.coalesce(F.max("usable"), F.lit(False)).alias("usable")).groupBy("collector", "slot").agg(
        F.max("usable").alias("usable"), F.count("*").alias("files"))
    ends = slots.groupBy("collector").agg(F.min("slot").alias("first"), F.max("slot").alias("last")).select(
        "collector", F.explode(F.array(F.col("first") - 1, F.col("last") + 1)).alias("slot"), F.lit(True).alias("usable"), F.lit(0).alias("files"))
    # Each slot with records, and each end, opens a stretch that lasts until the next one. A collector has 96 slots a day.
    opened = F.count_if("usable").over(Window.partitionBy("collector").orderBy("slot"))
    stretches = slots.unionByName(ends).withColumn("stretch", opened).groupBy("collector", "stretch").agg(
        F.min("slot").alias("slot"), F.sum(F.when(~F.col("usable"), F.col("files")).otherwise(0)).alias("files"))
    after = F.lead("slot").over(Window.partitionBy("collector").orderBy("stretch"))
    gaps = stretches.withColumn("slots", after - F.col("slot") - 1).where(F.col("slots") > 0)

    def time(slot_number):
        return F.timestamp_seconds(slot_number * SLOT).cast("timestamp_ntz")

    return gaps.select("collector", time(F.col("slot") + 1).alias("outage_start"), time(F.col("slot") + 1 + F.col("slots")).alias("outage_end"),
                       F.col("slots").cast("bigint"), F.col("files").cast("bigint"))


def raw_key_profile(landed: DataFrame) -> DataFrame:
    """Which keys the landed records have, with which types of values, how often and when.

    ``table_name, key, value_type, records, share, first_loaded_at, last_loaded_at, staged``.
    ``share`` is of all records of the feed; ``staged`` tells whether staging reads the key.
    """
    loads = drop_copies(landed, LOAD_KEY, identity=row_identity(landed))
    fields = F.try_variant_get("record", "$", "map<string, variant>")
    kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(t) for pair in TYPE_NAMES.items() for t in pair])
    records = flatten_array(loads, "raw_json", ["table_name", "loaded_at"]).select("table_name", "loaded_at", fields.alias("fields")).where(
        F.col("fields").isNotNull())
    # A record without keys still counts as one: the outer explode gives it a row with a NULL key.
    opened = records.select("table_name", "loaded_at", F.posexplode_outer("fields").alias("at", "key", "value"))
    found = opened.groupBy("table_name", "key", F.coalesce(names[kind], F.lit("number")).alias("value_type")).agg(
        F.count("*").alias("records"), F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("firsts"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    # Every record has one first key, so these add up to the records of a feed.
    total = F.sum("firsts").over(Window.partitionBy("table_name"))
    staged = F.lit(False)
    for feed, spec in (("streams", STREAM_FIELDS), ("users", USER_FIELDS), ("games", GAME_FIELDS)):
        staged = staged | ((F.col("table_name") == feed) & F.col("key").isin(sorted({k for k, _ in spec.values()})))
    return found.withColumn("share", F.col("records") / total).where(F.col("key").isNotNull()).select(
        "table_name", "key", "value_type", "records", "share", "first_loaded_at", "last_loaded_at", staged.alias("staged"))


def capture_lookup_calls(calls: DataFrame, streams: DataFrame) -> DataFrame:
    """Logged lookup calls of each capture and entity against the ids that its streams file needed.

    ``capture_id, entity, calls, ids_per_call, calls_over_limit, failed_calls, ids_answered,
    ids_missed``. An entity with needed ids but no call has a row too.
    """
    group = ["capture_id", "entity"]
    calls = calls.dropDuplicates([*group, "call"])
    size = F.size("ids")
    made = calls.groupBy(*group).agg(
        F.count("*").alias("calls"), F.sort_array(F.collect_list(F.struct("call", size.alias("n")))).alias("sizes"),
        F.count_if(size > LOOKUP_BATCH).alias("calls_over_limit"), F.count_if(F.col("status") != 200).alias("failed_calls"))
    answered = calls.where(F.col("status") == 200).select(*group, F.explode("ids").alias("id"), F.lit(True).alias("answered"))
    capture = F.concat(F.split_part("source_file", F.lit("/"), F.lit(1)), F.lit("-"),
                       F.regexp_extract("source_file", r"streams_(.*)\.json$", 1))
    needed = file_lookup_batches(streams).select(
        capture.alias("capture_id"), F.concat("kind", F.lit("s")).alias("entity"), "id", F.lit(False).alias("answered"))
    both = answered.withColumn("needed", F.lit(False)).unionByName(needed.withColumn("needed", F.lit(True)))
    ids = both.where(F.col("id").isNotNull()).groupBy(*group, "id").agg(F.max("answered").alias("answered"), F.max("needed").alias("needed"))
    ids = ids.groupBy(*group).agg(F.count_if("answered").alias("ids_answered"),
                                  F.count_if(F.col("needed") & ~F.col("answered")).alias("ids_missed"))
    zero = F.lit(0).cast("bigint")
    return made.join(ids, group, "full").select(
        *group, F.coalesce("calls", zero).alias("calls"),
        F.coalesce(F.transform("sizes", lambda s: s["n"]), F.array().cast("array<int>")).alias("ids_per_call"),
        *[F.coalesce(c, zero).alias(c) for c in ("calls_over_limit", "failed_calls", "ids_answered", "ids_missed")])


# Reference SQL (DuckDB), used as test oracles. A row for every slot and the usual way of numbering runs.
CAPTURE_OUTAGES_SQL = r"""
WITH f AS (
  SELECT split_part(source_file, '/', 1) AS collector, source_file,
         time_bucket(INTERVAL 15 MINUTE, strptime(regexp_extract(source_file, '_([0-9]{8}_[0-9]{6})\.json$', 1), '%Y%m%d_%H%M%S')) AS slot,
         CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' AND json_array_length(raw_json) > 0 ELSE false END AS usable
  FROM stream_files
), every AS (
  SELECT collector, unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM f GROUP BY 1
), s AS (
  SELECT e.collector, e.slot, coalesce(bool_or(usable), false) AS covered, count(DISTINCT source_file) AS files
  FROM every e LEFT JOIN f ON f.collector = e.collector AND f.slot = e.slot GROUP BY 1, 2
), r AS (SELECT *, count(*) FILTER (WHERE covered) OVER (PARTITION BY collector ORDER BY slot) AS run FROM s)
SELECT collector, CAST(min(slot) AS TIMESTAMP) AS outage_start, CAST(max(slot) + INTERVAL 15 MINUTE AS TIMESTAMP) AS outage_end,
       count(*) AS slots, CAST(sum(files) AS BIGINT) AS files
FROM r WHERE NOT covered GROUP BY collector, run
"""


def _staged_sql(feed: str, spec: dict) -> str:
    keys = ", ".join(f"'{k}'" for k in sorted({k for k, _ in spec.values()}))
    return f"(table_name = '{feed}' AND key IN ({keys}))"


RAW_KEY_PROFILE_SQL = f"""
WITH loads AS (
  SELECT DISTINCT ON (table_name, source_file, loaded_at) table_name, loaded_at, raw_json FROM ({LANDED_SQL})
  WHERE CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' ELSE false END
), rec AS (
  SELECT table_name, loaded_at, unnest(json_extract(raw_json, '$[*]')) AS r FROM loads
), obj AS (SELECT * FROM rec WHERE json_type(r) = 'OBJECT'),
total AS (SELECT table_name, count(*) AS n FROM obj GROUP BY 1),
k AS (SELECT table_name, loaded_at, r, unnest(json_keys(r)) AS key FROM obj),
t AS (SELECT table_name, loaded_at, key, json_type(r, '$."' || key || '"') AS type FROM k)
SELECT table_name, key,
  CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_type,
  count(*) AS records, count(*) / any_value(n) AS share, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  ({_staged_sql("streams", STREAM_FIELDS)} OR {_staged_sql("users", USER_FIELDS)} OR {_staged_sql("games", GAME_FIELDS)}) AS staged
FROM t JOIN total USING (table_name) GROUP BY table_name, key, value_type
"""

CAPTURE_LOOKUP_CALLS_SQL = rf"""
WITH c AS (SELECT DISTINCT ON (capture_id, entity, call) * FROM lookup_calls),
first AS (
  SELECT source_file, min(loaded_at) AS loaded_at FROM stream_files
  WHERE CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'ARRAY' ELSE false END GROUP BY 1
), rec AS (
  SELECT split_part(source_file, '/', 1) || '-' || regexp_extract(source_file, 'streams_(.*)\.json$', 1) AS capture_id, user_id, game_id
  FROM ({STREAM_RECORDS_SQL}) JOIN first USING (source_file, loaded_at)
), needed AS (
  SELECT DISTINCT capture_id, 'users' AS entity, user_id AS id FROM rec WHERE user_id IS NOT NULL
  UNION ALL SELECT DISTINCT capture_id, 'games', game_id FROM rec WHERE game_id <> ''
), answered AS (
  SELECT DISTINCT capture_id, entity, id FROM (SELECT capture_id, entity, unnest(ids) AS id FROM c WHERE status = 200) WHERE id IS NOT NULL
), made AS (
  SELECT capture_id, entity, count(*) AS calls, list(CAST(len(ids) AS INTEGER) ORDER BY call) AS ids_per_call,
         count(*) FILTER (WHERE len(ids) > 100) AS calls_over_limit, count(*) FILTER (WHERE status <> 200) AS failed_calls
  FROM c GROUP BY 1, 2
), a AS (SELECT capture_id, entity, count(*) AS n FROM answered GROUP BY 1, 2),
m AS (SELECT capture_id, entity, count(*) FILTER (WHERE answered.id IS NULL) AS n
      FROM needed LEFT JOIN answered USING (capture_id, entity, id) GROUP BY 1, 2),
keys AS (SELECT capture_id, entity FROM made UNION SELECT capture_id, entity FROM needed)
SELECT capture_id, entity, coalesce(calls, 0) AS calls, coalesce(ids_per_call, []) AS ids_per_call,
       coalesce(calls_over_limit, 0) AS calls_over_limit, coalesce(failed_calls, 0) AS failed_calls,
       coalesce(a.n, 0) AS ids_answered, coalesce(m.n, 0) AS ids_missed
FROM keys LEFT JOIN made USING (capture_id, entity) LEFT JOIN a USING (capture_id, entity) LEFT JOIN m USING (capture_id, entity)
"""
