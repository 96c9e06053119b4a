"""Ordered scans (previous value, change points, suffix minimum) that survive hot keys.

A plain window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task.
When one key holds a large share of the data (a channel that is live in every
capture, a game in every lookup file) that task becomes the whole job. These
operators split each key's sequence into time buckets, scan inside the buckets in
parallel, and stitch bucket boundaries together from one summary row per bucket,
which is small whatever the key's size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(a: list[Column], b: list[Column]) -> Column:
    """Null-safe equality of two column lists."""
    return reduce(lambda x, y: x & y, [x.eqNullSafe(y) for x, y in zip(a, b)])


def change_points(df: DataFrame, key: str, bucket: Column, order: list[str],
                  values: list[str]) -> DataFrame:
    """Rows that start a run of equal ``values`` within each ``key``, in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (for example the hour of the
    first order column). Values compare exactly, NULL equal to NULL. The first row
    of every key is a change point. Returns the input columns of the change rows.

    Cost: one shuffle by (key, bucket) over all rows, then only bucket summaries
    and candidate rows move again.
    """
    cols = df.columns
    d = df.withColumn("_b", bucket)
    w_in = Window.partitionBy(key, "_b").orderBy(*order)
    prev = [F.lag(v).over(w_in) for v in values]
    d = d.withColumn("_rn", F.row_number().over(w_in)).withColumn(
        "_local", (F.col("_rn") > 1) & ~_same([F.col(v) for v in values], prev)
    )
    # One summary per (key, bucket): the first and last value tuple in order.
    ordkey = F.struct(*order)
    vals = F.struct(*[F.col(v).alias(v) for v in values])
    summ = d.groupBy(key, "_b").agg(
        F.min_by(vals, ordkey).alias("_first"), F.max_by(vals, ordkey).alias("_last")
    )
    w_b = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(w_b)
    summ = summ.withColumn(
        "_bstart",
        prev_last.isNull()
        | ~_same([F.col(f"_first.{v}") for v in values], [prev_last.getField(v) for v in values]),
    ).select(key, "_b", "_bstart")
    cand = d.where(F.col("_local") | (F.col("_rn") == 1))
    starts = cand.join(summ, [key, "_b"], "inner").where(
        F.col("_local") | ((F.col("_rn") == 1) & F.col("_bstart"))
    )
    return starts.select(*cols)


def versions(changes: DataFrame, key: str, order: list[str], valid_from: str) -> DataFrame:
    """Type 2 validity ranges from change points: ``valid_to`` is the next change's
    ``valid_from`` (NULL for the last) and ``is_current`` marks the open version."""
    w = Window.partitionBy(key).orderBy(*order)
    return changes.withColumn("valid_to", F.lead(valid_from).over(w)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def later_min(df: DataFrame, group: list[str], order: str, value: str, bucket: Column,
              name: str) -> DataFrame:
    """Add ``name`` = minimum of ``value`` over rows of the same ``group`` whose
    ``order`` (a long) is strictly greater; NULL when there is none.

    ``bucket`` must be non-decreasing in ``order``. Inside a bucket a range frame
    computes the suffix minimum; across buckets a running minimum over one summary
    row per bucket does, so no task sees more than one bucket of one group.
    """
    d = df.withColumn("_b", bucket)
    w_in = Window.partitionBy(*group, "_b").orderBy(F.col(order).desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    # A descending range frame ending at -1 covers strictly larger order values.
    d = d.withColumn("_in", F.min(value).over(w_in))
    summ = d.groupBy(*group, "_b").agg(F.min(value).alias("_bmin"))
    w_b = Window.partitionBy(*group).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summ = summ.withColumn("_after", F.min("_bmin").over(w_b)).select(*group, "_b", "_after")
    out = d.join(summ, [*group, "_b"], "left")
    return out.withColumn(name, F.least("_in", "_after")).drop("_b", "_in", "_after")


def sequence_numbers(df: DataFrame, group: list[str], order: str, bucket: Column,
                     name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` within each ``group`` (``order`` values
    distinct within a group; ``bucket`` non-decreasing in ``order``).

    Rows are numbered inside each (group, bucket); each bucket's offset is the
    running count of the buckets before it, taken over one row per bucket. No task
    sees more than one bucket of one group.
    """
    d = df.withColumn("_b", bucket)
    local = F.row_number().over(Window.partitionBy(*group, "_b").orderBy(order))
    d = d.withColumn("_local", local)
    sizes = d.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(
        Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.withColumn("_offset", F.coalesce(before, F.lit(0))).select(*group, "_b", "_offset")
    out = d.join(offsets, [*group, "_b"], "inner")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_b", "_local", "_offset"
    )
