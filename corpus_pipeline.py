"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's
result below the session's shared folder and goes on from there, so a lost machine costs
no more than the stage that is running.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import decontaminate, language, packing, secret_scan, simhash
from cinesift.llm.batches import small_batches
from cinesift.session import shared_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach.

    Texts without a letter go, and so do those that score below nearly all held-out texts
    of the learned languages. Where lang is missing it is filled in with the prediction.
    Without any labelled document, all texts with a letter stay as they are.
    """
    small_batches(spark)
    model = language.fit(docs, docs.select("doc_id", F.col("lang").alias("label")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_found.lang") != language.UNKNOWN) & (F.col("lang_found.score") >= model.least)
    found = docs.withColumn("lang_found", model.predict(F.col("text"))).where(known)
    return found.withColumn("lang", F.coalesce("lang", "lang_found.lang")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest doc_id."""
    small_batches(spark)
    return simhash.keep_representatives(docs, shingle=4, max_bits=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), size=10)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    small_batches(spark)
    masked = docs.withColumn("text", secret_scan.mask_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 2,048: one row per piece, with its token ids."""
    small_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir`` and return the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{shared_dir(spark)}/corpus-{uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
