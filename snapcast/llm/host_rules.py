"""Quality rules judged by host: a host whose documents mostly fail is dropped as a whole.

Each text is measured once. Rules turn the figures into failures, which are counted by
host. A host's rate of failures is drawn towards the rate of all hosts, the more so the
fewer documents it has: by a beta distribution fitted to the rates of all hosts. So a small
host isn't judged by a few bad documents.

- Null or empty text has no words and fails the rule on length.
- Documents without a host form a host of their own. Repeated rows count each time.
- Extra columns are kept, but for those named like the results, which are replaced.
- An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\v\f\r "

#: Rules on a single document; a document that fails one is dropped.
BASE_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
#: Further signs of a poor host; they don't drop a document by themselves.
HOST_RULES = {
    **BASE_RULES,
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 0 and 10 * n_dup_lines > n_words",
}
#: How many documents the distribution of all hosts counts for at least.
LEAST_STRENGTH = 2.0
#: A host is dropped if it fails a rule in more than this share of its documents.
HIGHEST_RATE = 0.5


def measure(text: str | None) -> tuple[int, ...]:
    """``FIGURES`` of one text: words (parted by ASCII space), code points in words, ``SYMBOLS``,
    lines with a word that equal an earlier one, and words in three-word runs that occur again."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    again = 0
    if len(words) > 3:
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
        _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
        _, runs, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        repeated = np.zeros(len(words), bool)
        at = np.flatnonzero(times[runs] > 1)
        for k in range(3):
            repeated[at + k] = True
        again = int(repeated.sum())
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), again)


def with_figures(docs: DataFrame) -> DataFrame:
    """``docs`` without text and with its ``FIGURES``."""
    kept = [c for c in docs.columns if c not in (*FIGURES, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = [measure(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(c, pa.int64()) for c in (zip(*figures) if figures else [[]] * len(FIGURES)))],
                [*kept, *FIGURES])

    schema = StructType([*(docs.schema[c] for c in kept), *(StructField(c, LongType()) for c in FIGURES)])
    return docs.select(*kept, F.col("text").cast("string")).mapInArrow(run, schema)


def failures_by_host(measured: DataFrame, host: str, rules: dict[str, str]) -> DataFrame:
    """(host, docs, one column a rule): how many documents fail each rule."""
    return measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("docs"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()])


def priors(hosts: DataFrame, rules: dict[str, str]) -> dict[str, tuple[float, float]]:
    """The beta distribution (a, b) of each rule's failure rates, by their mean and how much more
    they differ between hosts than chance would have it."""
    n = F.col("docs")
    sums = hosts.agg(
        F.count("*").alias("hosts"), F.sum("docs").alias("docs"),
        *[F.sum(r).alias(r) for r in rules], *[F.sum(F.col(r) * F.col(r) / n).alias(f"{r}_squares") for r in rules]).first()
    out = {}
    for r in rules:
        mean = (sums[r] or 0) / max(1, sums["docs"] or 0)
        chance = mean * (1 - mean)
        # Weighted by documents: the variance of rates, less what draws of that size vary anyway.
        between = ((sums[f"{r}_squares"] or 0) - mean * (sums[r] or 0) - (sums["hosts"] - 1) * chance) / max(1, sums["docs"] or 0)
        strength = min(1e9, max(LEAST_STRENGTH, chance / between - 1)) if between > 0 else 1e9
        out[r] = (mean * strength, (1 - mean) * strength)
    return out


def verdicts(hosts: DataFrame, prior: dict[str, tuple[float, float]], highest: float = HIGHEST_RATE) -> DataFrame:
    """``hosts`` with each rule's shrunk ``<rule>_rate`` and host_failed: whether one is above ``highest``."""
    rates = {f"{r}_rate": (F.col(r) + a) / (F.col("docs") + (a + b)) for r, (a, b) in prior.items()}
    failed: Column = reduce(lambda x, y: x | y, [F.col(r) > highest for r in rates])
    return hosts.withColumns(rates).withColumn("host_failed", failed)


def judge(docs: DataFrame, host: str, highest: float = HIGHEST_RATE) -> DataFrame:
    """Every document's figures, base_failed (by a rule on itself) and host_failed (by its host)."""
    measured = with_figures(docs.drop("base_failed", "host_failed")).checkpoint()  # texts are read once
    hosts = failures_by_host(measured, host, HOST_RULES).checkpoint()
    found = verdicts(hosts, priors(hosts, HOST_RULES), highest).select(F.col("host").alias("_host"), "host_failed")
    base = reduce(lambda x, y: x | y, [F.expr(rule) for rule in BASE_RULES.values()])
    return measured.withColumn("base_failed", base).join(found, F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
