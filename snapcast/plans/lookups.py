"""Lookup batches of the ids seen in landed streams files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcast.operators.quality import drop_blank_keys
from snapcast.plans.staging import stream_records
from snapcast.sources.capture import lookup_batches
from snapcast.sources.landed import load_metadata


def file_lookup_batches(raw_streams: DataFrame) -> DataFrame:
    """``source_file, kind, id, batch``: for each streams file, its earliest load that
    is a JSON array supplies distinct non-NULL user ids and non-blank game ids,
    numbered into batches of at most 100.

    The earliest readable load per file comes from load metadata (small columns);
    records carry only ids, and ids are de-duplicated map-side before they meet it.
    """
    meta = load_metadata(raw_streams.withColumn("table_name", F.lit("streams")))
    first = meta.where(F.col("status") == "loaded").groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    rec = stream_records(raw_streams)
    ids = rec.where(F.col("user_id").isNotNull()).select(
        "source_file", "loaded_at", F.lit("user").alias("kind"), F.col("user_id").alias("id")
    ).unionByName(
        drop_blank_keys(rec, "game_id").select(
            "source_file", "loaded_at", F.lit("game").alias("kind"), F.col("game_id").alias("id")
        )
    ).distinct()
    ids = ids.join(first, ["source_file", "loaded_at"], "left_semi")
    return lookup_batches(ids, ["source_file", "kind"]).select("source_file", "kind", "id", "batch")
