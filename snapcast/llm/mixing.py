"""Mixing sources to target weights.

Each source's share of all tokens is raised to an exponent between 1 (as it comes) and
0 (all sources alike) and normalised. The exponent is found by bisection, so that the
weights reach a target entropy, or no source repeats more often than allowed. Each
source then runs through permutations of its blocks of documents until its budget is
spent, and a position spreads all sources evenly over the mix.

- A null source is a source of its own; a source without tokens appears once.
- Repeated rows are rows like any other; an empty table gives no rows.
- Extra columns are kept; columns named like the added ones are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of a source hold so many tokens at most; a source has LEAST_BLOCKS blocks at least.
BLOCK_TOKENS, LEAST_BLOCKS = 100_000, 256
#: Sources up to which their rates (a few numbers each) are sent to every task; beyond, they are joined.
SENT_SOURCES = 10_000
ADDED = ("weight", "pass", "block", "position")


def solve_exponent(totals: DataFrame, entropy: float | None, max_repeats: float | None) -> float:
    """The largest exponent whose weights have ``entropy`` (nats) at least or, without it, the
    smallest with which no source repeats more than ``max_repeats`` times while the
    largest is used once.

    ``totals`` has a row per source with its ``share``. Each look evaluates 16 exponents
    in one aggregation and keeps the interval around the target.
    """
    low, high = 0.0, 1.0
    for _ in range(6):
        tried = [low + (high - low) * k / 16 for k in range(17)]
        p, log = F.col("share"), F.log("share")
        if entropy is None:
            sums = totals.agg(F.max(log) - F.min(log)).first()
            fine = [(1 - a) * (sums[0] or 0.0) <= math.log(max_repeats or 1) + 1e-12 for a in tried]
            k = fine.index(True)
            low, high = tried[max(0, k - 1)], tried[k]
        else:
            sums = totals.agg(*[f for a in tried for f in (F.sum(F.pow(p, F.lit(a))), F.sum(F.pow(p, F.lit(a)) * log))]).first()
            fine = [s is not None and math.log(s) - a * t / s >= entropy for a, s, t in zip(tried, sums[::2], sums[1::2])]
            k = max((i for i, f in enumerate(fine) if f), default=0)
            low, high = tried[k], tried[min(16, k + 1)]
    return high if entropy is None else low


def _place(source: Column, number: Column, block: Column, seed: int) -> Column:
    """Where a block stands in a pass over its source, 0 to 1: a new permutation each time."""
    return F.pmod(F.xxhash64(F.lit(seed), source, number.cast("long"), block.cast("long")), F.lit(2**40)) / float(2**40)


def mix_sources(docs: DataFrame, entropy: float | None = None, max_repeats: float | None = 2.0,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, source, n_tokens, ...) as often as the mix uses them, with ``weight`` of
    the source, ``pass``, ``block`` and ``position`` (sort by it to read the mix in order).

    Without a ``budget`` of tokens, the mix is as long as it must be to use every document.
    """
    docs = docs.drop(*ADDED).withColumn("n_tokens", F.coalesce("n_tokens", F.lit(0)).cast("long"))
    totals = docs.groupBy(F.struct("source").alias("_source")).agg(F.sum("n_tokens").alias("tokens")).checkpoint()
    everything, sources = totals.agg(F.sum("tokens"), F.count("*")).first()
    shares = totals.where("tokens > 0").withColumn("share", F.col("tokens") / float(everything or 1))
    exponent = solve_exponent(shares, entropy, max_repeats)
    power = F.pow("share", F.lit(exponent))
    norm, least = shares.agg(F.sum(power), F.min(power / F.col("share"))).first()
    spent = float(budget) if budget else float(everything or 0) * (norm or 1) / (least or 1)
    rates = shares.withColumn("weight", power / (norm or 1)).withColumn(
        "repeats", F.round(F.col("weight") * spent / F.col("tokens"), 9)).withColumn(
        "blocks", F.greatest(F.ceil(F.col("tokens") / BLOCK_TOKENS), F.lit(LEAST_BLOCKS))).drop("share")
    rates = totals.select("_source").join(rates, "_source", "left").fillna({"tokens": 0, "weight": 0.0, "repeats": 1.0, "blocks": 1})

    def with_rates(rows: DataFrame, by: DataFrame) -> DataFrame:
        rows = rows.withColumn("_source", F.struct("source"))
        return rows.join(F.broadcast(by) if sources <= SENT_SOURCES else by, "_source")

    block = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), "blocks")
    whole = F.floor("repeats")
    # The last pass ends with the block that spends the budget: sums over places, then within the place.
    sizes = with_rates(docs.select("doc_id", "source", "n_tokens"), rates).groupBy("_source", block.alias("block")).agg(
        F.sum("n_tokens").alias("n"), F.first("repeats").alias("repeats"), F.first("tokens").alias("tokens"))
    sizes = sizes.withColumn("at", _place(F.col("_source.source"), whole, F.col("block"), seed)).withColumn("bin", F.floor(F.col("at") * 1024))
    bins = sizes.groupBy("_source", "bin").agg(F.sum("n").alias("in_bin"))
    before = Window.partitionBy("_source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("in_bin").over(before), F.lit(0))).drop("in_bin")
    upto = Window.partitionBy("_source", "bin").orderBy("at", "block").rowsBetween(Window.unboundedPreceding, 0)
    limits = sizes.join(bins, ["_source", "bin"]).withColumn("sum", F.col("before") + F.sum("n").over(upto)).where(
        (F.col("repeats") > whole) & (F.col("sum") <= (F.col("repeats") - whole) * F.col("tokens") + 0.5)).groupBy("_source").agg(F.max("at").alias("until"))
    rates = rates.join(limits, "_source", "left").fillna({"until": -1.0}).checkpoint()

    # The documents' own columns stay in one, whatever their names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "source")
    used = with_rates(rows, rates).withColumn("block", block).withColumn(
        "pass", F.explode(F.sequence(F.lit(0), whole.cast("int"))))
    place = _place(F.col("source"), F.col("pass"), F.col("block"), seed)
    return used.withColumn("_at", place).where((F.col("pass") < whole) | (F.col("_at") <= F.col("until"))).withColumn(
        "position", (F.col("pass") + F.col("_at")) / F.col("repeats")).select(
        "_row.*", "weight", "pass", "block", "position")
