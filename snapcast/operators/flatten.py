"""Lateral flatten of JSON array documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcast.functions.json import json_array


def flatten_array(df: DataFrame, text_col: str, keep: list[str], position: str = "position",
                  element: str = "record") -> DataFrame:
    """One row per element of the JSON array held as text in ``text_col``.

    Carries the ``keep`` columns, the 0-based ``position`` and the element as a
    variant. Not outer: an empty array, invalid JSON and any non-array value give no
    rows. Not recursive: nested arrays stay inside their element.

    The work is a generator inside one stage; no shuffle. Parallelism follows the
    number of input rows (files), so very large single documents should be landed
    as several files.
    """
    return df.select(*keep, F.posexplode(json_array(F.col(text_col))).alias(position, element))
