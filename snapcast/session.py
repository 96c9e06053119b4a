"""Session settings and the shared work folder.

All time stamps in the warehouse are zone-less UTC wall times. Spark's conversions
between ``timestamp`` and ``timestamp_ntz`` go through the session time zone, so jobs
pin it to UTC before they build a plan.

Tables that jobs write (raw tables, dimensions, facts, checkpoints) live under the
shared folder named by ``spark.checkpoint.dir``; on a cluster that is a distributed
file system every executor can reach, never a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "snapcast"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on and return the session: UTC session
    time, and a checkpoint folder for ``DataFrame.checkpoint``."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A record that repeats a key is read with its last value, instead of losing its whole file.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    When the session names none and Spark runs in local mode (one machine, so every
    task sees the same disk), a scratch folder is created and recorded in the
    session. On a cluster this raises instead: a machine-local folder would be
    invisible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="snapcast-")
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's tables under the shared folder.

    With ``fresh`` the folder name carries a random suffix so concurrent or repeated
    runs never collide; without it the same name is reused across runs, which is
    what incremental tables and streaming checkpoints need.
    """
    base = f"{shared_dir(spark)}/{WORK_SUBDIR}/{name}"
    return f"{base}-{uuid.uuid4().hex[:12]}" if fresh else base
