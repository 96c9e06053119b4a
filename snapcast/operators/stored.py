"""Stored tables that are changed all at once or not at all.

Rows are written to a new folder, ``<table>/write=<id>``, beside those of earlier writes.
They count from the moment a small list of the folders that make up the table is
replaced: ``<table>/_versions/<number>``, of which the highest number holds. A run that
stops before that has changed nothing, and a reader keeps the version it started with.
Folders are never changed after that, and nothing is deleted here: whoever runs the
warehouse may remove folders that no recent version lists.

One writer at a time may change a table; of two that finish together, the second fails.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "_versions"


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it knows it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def _children(spark: SparkSession, path: str) -> list[str]:
    files, where = _files(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(where)) if files.exists(where) else []


def current(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """Number of the table's version (0 before the first write) and the folders it lists."""
    numbers = [int(name) for name in _children(spark, f"{path}/{VERSIONS}") if name.isdigit()]
    if not numbers:
        return 0, []
    files, where = _files(spark, f"{path}/{VERSIONS}/{max(numbers):012d}")
    opened = files.open(where)
    try:
        return max(numbers), spark._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8").splitlines()
    finally:
        opened.close()


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's current rows, with the columns of ``schema``; filters on partition columns skip folders."""
    _, folders = current(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", path).schema(schema).parquet(*[f"{path}/{f}" for f in folders])
    return rows.select(*spark.createDataFrame([], schema).columns)


def open_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's current rows with the columns they were written with; None without any."""
    _, folders = current(spark, path)
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*[f"{path}/{f}" for f in folders]).drop("write")


def partition_values(spark: SparkSession, path: str, partition: str) -> list[str]:
    """Values of the partition column, in order, from the list of folders alone."""
    names = {partition_of(f) for f in current(spark, path)[1]}
    return sorted(n.split("=", 1)[1] for n in names if n.startswith(f"{partition}="))


def write_folder(rows: DataFrame, path: str, partition: str | None = None) -> list[str]:
    """Write ``rows`` beside the table, without changing it. Returns the new folders: one for
    each value of ``partition``, or a single one."""
    name = f"write=w{uuid.uuid4().hex}"
    if partition is None:
        rows.write.parquet(f"{path}/{name}")
        return [name]
    rows.write.partitionBy(partition).parquet(f"{path}/{name}")
    return [f"{name}/{child}" for child in _children(rows.sparkSession, f"{path}/{name}") if "=" in child]


def switch(spark: SparkSession, path: str, version: int, folders: list[str]) -> None:
    """Make ``folders`` the table's content, in place of version ``version``. Fails if another
    run has replaced that version meanwhile."""
    files, new = _files(spark, f"{path}/{VERSIONS}/{version + 1:012d}")
    _, draft = _files(spark, f"{path}/{VERSIONS}/_draft-{uuid.uuid4().hex}")
    if files.exists(new):
        raise RuntimeError(f"{path} was changed by another run")
    out = files.create(draft)
    try:
        out.write("\n".join(folders).encode())
    finally:
        out.close()
    if not files.rename(draft, new):
        raise RuntimeError(f"{path} was changed by another run")


def partition_of(folder: str) -> str:
    """The last part of a folder name, such as ``day=2026-02-01``."""
    return unquote(folder.rsplit("/", 1)[-1])


def add_rows(rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Add rows to the table, which is created by the first."""
    version, folders = current(rows.sparkSession, path)
    if added := write_folder(rows, path, partition):
        switch(rows.sparkSession, path, version, folders + added)


def replace_partitions(rows: DataFrame, path: str, partition: str, values: list | None = None) -> None:
    """Replace the partitions that ``rows`` has, and those of ``values``, by ``rows``. Other
    partitions stay as they are. ``rows`` may read the table itself, and doing it again with
    the same rows changes nothing. It also joins the many small folders of a closed day."""
    spark = rows.sparkSession
    version, folders = current(spark, path)
    added = write_folder(rows, path, partition)
    gone = {partition_of(f) for f in added} | {f"{partition}={v}" for v in values or []}
    if gone:
        switch(spark, path, version, [f for f in folders if partition_of(f) not in gone] + added)


def replace_all(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the table's whole content. ``rows`` may read the table itself."""
    version, _ = current(rows.sparkSession, path)
    switch(rows.sparkSession, path, version, write_folder(rows, path))
