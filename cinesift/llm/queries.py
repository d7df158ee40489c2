"""Corpus jobs: each takes a session and a folder with the tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import decontaminate, language, merkle, packing, personal_data, quality, resampling, secret_scan, simhash, topk, toxicity, vector_copies
from cinesift.llm.batches import small_batches
from cinesift.llm.sampling import fold
from cinesift.llm.spans import count_of, listed

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name == "documents":
        small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", simhash.fingerprint_text(F.col("fp")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs, held_out = _table(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    model = language.fit(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _classified(docs: DataFrame, model, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), model.predict(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    labels = _table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return labels.select("doc_id", F.col(label).alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    return _classified(docs, quality.fit(docs, _training_labels(spark, folder, "quality")), QUALITY_THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    return _classified(docs, toxicity.fit(docs, _training_labels(spark, folder, "toxic")), TOXICITY_THRESHOLD)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; the counts and the digest cover those in the clear."""
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("all"))
    found = found.withColumn("clear", F.filter("all", lambda s: s.depth == 0))
    return found.select(
        "doc_id",
        *[count_of(F.col("clear"), kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        _sha256(listed(F.col("clear"))).alias("base_sha256"),
        listed(F.col("all")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2,048: one row per piece."""
    return packing.pack_documents(_table(spark, folder, "documents")).drop("ids")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, over all rows, for every fiftieth vector."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; the counts and the digest cover what fixed rules find."""
    found = _table(spark, folder, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("all"))
    found = found.withColumn("fixed", F.filter("all", lambda s: s.fixed))
    return found.select(
        "doc_id",
        *[count_of(F.col("fixed"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4]],
        _sha256(listed(F.col("fixed"))).alias("base_sha256"),
        listed(F.col("all")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in a passage of ten words from a benchmark item."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), size=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def audited_documents(docs: DataFrame) -> DataFrame:
    """The manifest of documents, checked against the text in which each was received.

    ``docs`` has doc_id, source, lang, n_chars, text and received_text. The digest of a proof
    covers all sibling digests from the document's level up to the root.
    """
    of_text = lambda text: merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    rows = docs.select("doc_id", "source", of_text("text").alias("leaf"), of_text("received_text").alias("received"))
    siblings = F.array_join(F.transform("proof", lambda step: step.siblings), "")
    return merkle.audit(rows, group="source", order="doc_id").select(
        "doc_id", "leaf", "subroot", "root", _sha256(siblings).alias("proof_sha256"), "folded_root", "verified"
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    docs, target = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    drawn = resampling.resample(docs, target, percent=10, longest=1, buckets=10_000, least_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its near copies of the same label; one of each group is kept."""
    found = vector_copies.near_vectors(_table(spark, folder, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
