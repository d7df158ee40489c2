"""Landing ledger of ingested files: append, summarise, verify digests and
decide on reuse of fresh files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.sources.written import folder_names, next_version

LEDGER_COLUMNS = ("source", "path", "size_bytes", "modified_at", "action", "attribution", "license_url")


def append_ledger(files: DataFrame, folder: str) -> None:
    """Append the entries (source, path, size, time, action, attribution, licence) that the
    ledger kept in ``folder`` does not hold yet."""
    entries, spark = files.select(*LEDGER_COLUMNS), files.sparkSession
    if folder_names(spark, folder):
        entries = entries.subtract(spark.read.schema(entries.schema).parquet(folder).drop("version"))
    else:
        entries = entries.distinct()
    entries.write.parquet(next_version(spark, folder))


def ledger_summary(files: DataFrame) -> DataFrame:
    """Per source: files, bytes, newest modification and its path, licensed files, actions."""
    per_action = files.groupBy("source", "action").agg(F.count(F.lit(1)).alias("c"))
    actions = per_action.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("action", "c"))).alias("actions"))
    main = files.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.max("modified_at").alias("latest_modified"),
        F.max_by("path", F.struct("modified_at", "file_id")).alias("latest_path"),
        F.count_if(F.col("license_url").isNotNull() & (F.col("license_url") != "")).cast("bigint").alias("n_with_license"),
    )
    return main.join(actions, "source").select(
        "source", "n_files", "total_bytes", "latest_modified", "latest_path", "n_with_license", "actions"
    )


def checksum_status(files: DataFrame) -> DataFrame:
    """'unchecked' without an expectation, 'ok' when digests match (any case), else 'mismatch'."""
    expected = F.lower(F.trim(F.col("expected_md5")))
    status = (
        F.when(expected.isNull() | (expected == ""), F.lit("unchecked"))
        .when(expected == F.lower(F.col("content_md5")), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return files.select("file_id", "path", status.alias("status")).withColumn("passed", F.col("status") != "mismatch")


def mismatched_files(files: DataFrame) -> DataFrame:
    """The quarantine list: files whose digest contradicts the expectation."""
    return checksum_status(files).where(~F.col("passed")).select("file_id", "path", "status")


def content_digests(spark, path_glob: str) -> DataFrame:
    """MD5 of the actual bytes of landed files, read as binary files by Spark."""
    return spark.read.format("binaryFile").load(path_glob).select("path", "length", F.md5("content").alias("content_md5"))


def reuse_decision(files: DataFrame, as_of: datetime, ttl_hours: float = 24.0) -> DataFrame:
    """Age in hours at ``as_of``; reuse a non-empty file younger than the TTL."""
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("modified_at"))) / 3.6e9
    return files.select(
        "file_id", "path", age.alias("age_hours"),
        ((F.col("size_bytes") > 0) & (age < ttl_hours)).alias("reuse"),
    )
