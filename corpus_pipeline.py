"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; what it returns is
written and read again before the next one, so a failure costs one stage. All but the
last keep the columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcast.llm import jaccard_join, mixing, packing, quality, queries, secret_scan
from snapcast.llm.tokens import tokenizer_spec, with_token_counts
from snapcast.session import configure, work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    configure(spark)
    model = quality.fit(docs, queries.training_labels(spark, folder))
    return quality.score(docs.select(*COLUMNS), model).where(F.col("score") >= queries.ACCEPTED_SCORE).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to four fifths. Documents
    without a doc_id are all kept and not compared."""
    configure(spark)
    named = docs.where("doc_id is not null")
    groups = jaccard_join.near_duplicates(named, words=5, percent=80)
    kept = named.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)
    return kept.union(docs.where("doc_id is null").select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret. A document gets the marks of its own text,
    also where ids are missing or occur twice."""
    configure(spark)
    blob = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = docs.select(*COLUMNS, F.coalesce(F.col("doc_id").cast("string"), blob).alias("path"), blob.alias("blob"))
    versions = docs.select("path", "text")
    ledger = secret_scan.scan_unseen(versions).checkpoint()
    found = secret_scan.findings(versions, ledger).where(F.size("findings") > 0).select("path", "blob", "findings")
    text = F.when(F.col("findings").isNull(), F.col("text")).otherwise(secret_scan.redact(F.col("text"), F.col("findings")))
    return docs.join(found.dropDuplicates(["path", "blob"]), ["path", "blob"], "left").withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, those of small sources up to twice, so that large sources weigh less."""
    configure(spark)
    counted = with_token_counts(docs.select(*COLUMNS), tokenizer_spec()).checkpoint()  # texts are encoded once
    return mixing.mix_sources(counted, max_repeats=2.0).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents in sequences of at most 4,096 tokens."""
    configure(spark)
    return packing.pack(docs, tokenizer_spec())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a tables folder; the last stage's result."""
    out = work_dir(configure(spark), "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
