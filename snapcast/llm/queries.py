"""The corpus jobs over a folder of tables: each takes (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.llm import host_rules, jaccard_join, mixing, neighbours, packing, quality, repeats, secret_scan, whitening
from snapcast.llm.tokens import tokenizer_spec, with_token_counts
from snapcast.session import configure, work_dir

BASE_KINDS = ("assign", "access", "hex")
#: Rows whose labels are kept for testing, as an SQL condition.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
ACCEPTED_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def secret_scans(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts by kind and where each one is. Texts that the stored
    ``ledger`` knows aren't scanned again; without one, a new ledger is begun."""
    versions = table(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    scanned = secret_scan.scan_stored(versions, ledger or work_dir(spark, "secret_ledger"))
    found = F.col("findings")
    base = F.filter(found, lambda f: f["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        F.col("path").alias("doc_id"), *map(count, BASE_KINDS), F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(found).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of at most 4,096 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_spec())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: sets of three-word shingles that agree to nine tenths."""
    return jaccard_join.near_duplicates(table(spark, folder, "documents"), words=3, percent=90)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, label) of documents whose labels may be learnt: four fifths, by a checksum of the id."""
    return table(spark, folder, "labels").where(f"not ({HELD_OUT})").select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality.fit(docs, training_labels(spark, folder)))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one holds."""
    return repeats.remove_repeats(table(spark, folder, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Where and how often each document stands in a mix of all sources, none repeated over twice."""
    docs = with_token_counts(table(spark, folder, "documents").select("doc_id", "source", "text"), tokenizer_spec())
    return mixing.mix_sources(docs.drop("text").checkpoint(), max_repeats=2.0)  # texts are encoded once


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every vector, in steps of 1/64.

    Vectors that are null or hold null, infinite or undefined entries are left out. Steps are
    shifted by a million, so they are positive.
    """
    c = F.col("embedding")
    finite = c.isNotNull() & F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    steps = F.transform(c, lambda v: F.floor(v.cast("double") * 64) + 1_000_000)
    vectors = table(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("steps"))
    return whitening.whiten(vectors, "steps", most=32).select("vec_id", "result.*")


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every document, and whether it is kept: by its own rules and by its source's failures."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return host_rules.judge(docs, "source").select(
        "doc_id", *host_rules.FIGURES, "base_failed", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))
