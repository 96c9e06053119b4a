"""Recovery of landed files that were cut off during upload.

A past listing can't be captured again, so the whole records at the start of such a file are all
there will ever be of it. They are loaded like any other file; quarantine keeps the original text.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snapcast.functions.json import json_array, text_field
from snapcast.functions.keys import snapshot_time
from snapcast.operators.dedup import keep_first
from snapcast.plans import daily
from snapcast.sources import raw_tables

SPACE = re.compile(r"[ \t\n\r]*")


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers stay text: only their form matters, and they may have any length.
_READER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def whole_objects(text: str) -> str:
    """A JSON array of the objects in the longest beginning of ``text`` that a ``]`` makes a JSON
    array. Objects keep their text; one that was cut is left out, as are values of other kinds."""
    found = []
    at = SPACE.match(text).end()
    more = text[at:at + 1] == "["
    while more:
        start = SPACE.match(text, at + 1).end()
        try:
            value, end = _READER.raw_decode(text, start)
        except (ValueError, RecursionError):
            break
        if isinstance(value, dict):
            found.append(text[start:end])
        at = SPACE.match(text, end).end()
        more = text[at:at + 1] == ","
    return f"[{','.join(found)}]"


def _each_whole_objects(texts: pd.Series) -> pd.Series:
    return texts.map(whole_objects)


def recovered_loads(landed: DataFrame) -> DataFrame:
    """``table_name, source_file, loaded_at, size_bytes, raw_json, ids`` of every file without a
    readable load: what is left of the load with the most whole records, the earliest among equals.

    Only files that can't be read reach Python, and only what is left of them moves.
    """
    whole = F.pandas_udf(_each_whole_objects, StringType())
    readable = landed.where(json_array("raw_json").isNotNull()).select("table_name", "source_file").distinct()
    left = landed.where(json_array("raw_json").isNull() & F.col("raw_json").isNotNull()).select(
        "table_name", "source_file", "loaded_at", whole("raw_json").alias("raw_json"))
    left = left.join(readable, ["table_name", "source_file"], "left_anti").withColumn(
        "ids", F.transform(json_array("raw_json"), lambda r: text_field(r, "id")))
    best = keep_first(left, ["table_name", "source_file"], [F.size("ids").desc(), F.col("loaded_at").asc()])
    return best.select("table_name", "source_file", "loaded_at", F.octet_length("raw_json").cast("bigint").alias("size_bytes"), "raw_json", "ids")


def recover_cut_files(spark: SparkSession, landed: DataFrame, root: str, now: dt.datetime) -> DataFrame:
    """Load what is left of cut files into the warehouse under ``root`` (see ``plans.daily``).

    Files of ``landed`` that aren't stored yet are stored first, unreadable ones in quarantine.
    Recovered users and games count as of their load, and recovered snapshots enter the fact
    whatever later ones it holds. Doing it again changes nothing, and completes a run that stopped
    half-way. Files without a whole record are reported but not loaded.

    Returns ``table_name, source_file, loaded_at, records, ids, fact_rows`` of each cut file.
    """
    raw_tables.ingest(spark, landed, root)
    recovered = recovered_loads(landed).checkpoint()
    loads = recovered.where(F.size("ids") > 0).drop("ids")
    raw_tables.ingest(spark, loads, root)
    daily.update_dimensions(spark, root, loads.where(F.col("table_name") == "users"), loads.where(F.col("table_name") == "games"), now)

    snapshots = loads.where(F.col("table_name") == "streams").select("source_file", snapshot_time("loaded_at").alias("snapshot_timestamp"))
    missing = snapshots.join(daily.read_fact(spark, root), ["source_file", "snapshot_timestamp"], "left_anti")
    days = sorted(r[0] for r in missing.select(F.to_date("snapshot_timestamp")).distinct().collect())
    if days:
        daily.store_snapshots(spark, root, days, now)
    rows = F.when(F.col("table_name") == "streams", F.size(F.array_distinct("ids"))).otherwise(0)
    return recovered.select("table_name", "source_file", "loaded_at", F.size("ids").cast("bigint").alias("records"), "ids",
                            rows.cast("bigint").alias("fact_rows"))
