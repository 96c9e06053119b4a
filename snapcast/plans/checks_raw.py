"""Checks on raw records, before de-duplication.

Repeated copies of one load hold the same records at the same positions, so
occurrences are counted as distinct positions (or distinct file, load and position)
rather than rows; copies then never inflate a count and no separate pass is
needed to drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcast.functions.json import text_field
from snapcast.operators.flatten import flatten_array
from snapcast.plans.staging import STREAM_RECORDS_SQL, records_sql, stream_records


def repeated_ids(raw_users: DataFrame, raw_games: DataFrame) -> DataFrame:
    """``table_name, source_file, loaded_at, id, occurrences``: ids returned more than
    once within one lookup file load. NULL and missing ids are ignored."""
    parts = []
    for name, raw in (("users", raw_users), ("games", raw_games)):
        rec = flatten_array(raw, "raw_json", ["source_file", "loaded_at"])
        parts.append(rec.select(
            F.lit(name).alias("table_name"), "source_file", "loaded_at", "position",
            text_field(F.col("record"), "id").alias("id"),
        ))
    rec = parts[0].unionByName(parts[1]).where(F.col("id").isNotNull())
    out = rec.groupBy("table_name", "source_file", "loaded_at", "id").agg(
        F.count_distinct("position").alias("occurrences")
    )
    return out.where(F.col("occurrences") > 1)


def repeated_stream_snapshots(raw_streams: DataFrame) -> DataFrame:
    """``stream_id, snapshot_timestamp, occurrences``: pairs occurring more than once
    among raw stream records of distinct loads; NULL stream ids group together."""
    rec = stream_records(raw_streams).select(
        "stream_id", "snapshot_timestamp", "source_file", "loaded_at", "position"
    )
    out = rec.groupBy("stream_id", "snapshot_timestamp").agg(
        F.count_distinct("source_file", "loaded_at", "position").alias("occurrences")
    )
    return out.where(F.col("occurrences") > 1)


def _bool_ok(record, key: str):
    from snapcast.functions.json import json_type

    kind = json_type(record, key)
    return F.when(kind.isNotNull(), kind == F.lit("BOOLEAN"))


def strict_type_failures(raw_streams: DataFrame) -> DataFrame:
    """``source_file, loaded_at, position, field, raw_value``: stream values a strict
    typed read would reject. ``viewer_count`` must be a JSON number or a string
    holding a decimal number, ``started_at`` a string holding an ISO-8601
    date-time, ``is_mature`` a JSON boolean. Missing keys and JSON nulls are left
    to the not-null checks. ``raw_value`` is the value as compact JSON."""
    from snapcast.functions.json import number_field_ok, timestamp_text_ok

    rec = flatten_array(raw_streams, "raw_json", ["source_file", "loaded_at"])
    r = F.col("record")
    checks = [("viewer_count", number_field_ok), ("started_at", timestamp_text_ok), ("is_mature", _bool_ok)]
    cells = F.array(*[
        F.struct(F.lit(k).alias("field"), ok(r, k).alias("ok"),
                 F.to_json(F.variant_get(r, f"$['{k}']", "variant")).alias("raw_value"))
        for k, ok in checks
    ])
    out = rec.select("source_file", "loaded_at", "position", F.explode(cells).alias("c")).where(
        F.col("c.ok") == F.lit(False)
    ).select("source_file", "loaded_at", "position", "c.field", "c.raw_value")
    return out.dropDuplicates(["source_file", "loaded_at", "position", "field"])


class StrictTypeError(ValueError):
    """Raised by a strict run when stream records hold values of the wrong type."""


def enforce_types(failures: DataFrame, strict: bool, quarantine: str | None = None) -> DataFrame:
    """Strict: raise ``StrictTypeError`` if there is any failure. Tolerant: write the
    failures to ``quarantine`` (when given) and let the run go on with NULLs."""
    if strict:
        first = failures.limit(1).collect()
        if first:
            f = first[0]
            raise StrictTypeError(
                f"{f['field']}={f['raw_value']} at {f['source_file']}[{f['position']}]"
            )
        return failures
    if quarantine is not None:
        failures.write.mode("append").parquet(quarantine)
    return failures


# Reference SQL (DuckDB) for the raw-record checks, used as test oracles.
UNIQUE_VIOLATIONS_SQL = f"""
SELECT table_name, source_file, loaded_at, id, count(DISTINCT position) AS occurrences
FROM (
  SELECT 'users' AS table_name, source_file, loaded_at, position, json_extract_string(r, '$.id') AS id
  FROM ({records_sql("user_files")})
  UNION ALL
  SELECT 'games', source_file, loaded_at, position, json_extract_string(r, '$.id')
  FROM ({records_sql("game_files")})
) WHERE id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT position) > 1
"""

UNIQUE_COMBINATION_VIOLATIONS_SQL = f"""
SELECT stream_id, snapshot_timestamp, count(DISTINCT (source_file, loaded_at, position)) AS occurrences
FROM ({STREAM_RECORDS_SQL})
GROUP BY ALL HAVING count(DISTINCT (source_file, loaded_at, position)) > 1
"""

STRICT_TYPE_CHECK_SQL = f"""
SELECT DISTINCT source_file, loaded_at, CAST(position AS INTEGER) AS position, field, raw_value FROM (
  SELECT source_file, loaded_at, position, 'viewer_count' AS field,
         json_extract(r, '$.viewer_count')::VARCHAR AS raw_value,
         json_type(r, '$.viewer_count') AS t, json_extract_string(r, '$.viewer_count') AS s
  FROM ({records_sql("stream_files")})
  UNION ALL
  SELECT source_file, loaded_at, position, 'started_at', json_extract(r, '$.started_at')::VARCHAR,
         json_type(r, '$.started_at'), json_extract_string(r, '$.started_at')
  FROM ({records_sql("stream_files")})
  UNION ALL
  SELECT source_file, loaded_at, position, 'is_mature', json_extract(r, '$.is_mature')::VARCHAR,
         json_type(r, '$.is_mature'), NULL
  FROM ({records_sql("stream_files")})
)
WHERE t IS NOT NULL AND t <> 'NULL' AND NOT CASE field
  WHEN 'viewer_count' THEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       OR (t = 'VARCHAR' AND regexp_full_match(s, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'))
  WHEN 'started_at' THEN t = 'VARCHAR' AND TRY_CAST(s AS TIMESTAMPTZ) IS NOT NULL
  ELSE t = 'BOOLEAN' END
"""
