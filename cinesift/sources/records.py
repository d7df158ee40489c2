"""Catalog records: the current record per movie, upserts and collection checks.

A movie id arrives many times (re-submissions, late rows). The current record
for a movie is the row with the greatest ``(submitted_at, record_id)`` among
rows whose trimmed ``movie_id`` is non-empty. It is picked with a grouped
``max_by`` rather than a window so that Spark combines map-side: a movie that
holds a large share of all rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.sources.parts import read_parts, save_parts, touched_parts


def movie_key(col: str = "movie_id") -> Column:
    return F.trim(F.col(col))


def has_key(col: str = "movie_id") -> Column:
    k = movie_key(col)
    return k.isNotNull() & (k != F.lit(""))


def current_items(records: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per trimmed movie id with the winner's requested columns.

    Only ``cols`` travel through the shuffle, so the scan reads just those
    columns (plus the ordering ones).
    """
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return (
        records.where(has_key())
        .select(
            movie_key().alias("movie_id"),
            F.struct(F.col("submitted_at"), F.col("record_id")).alias("_ord"),
            row.alias("_row"),
        )
        .groupBy("movie_id")
        .agg(F.max_by("_row", "_ord").alias("_row"))
        .select("movie_id", "_row.*")
    )


VERSION = ("movie_id", "record_id", "submitted_at", "source")


def upsert_records(batch: DataFrame, folder: str) -> DataFrame:
    """Merge a batch of records into the table of current records kept below ``folder``.

    The table has the winner per trimmed movie id, its number of versions and their sources.
    It is derived from a table of all versions merged so far, so merging a batch again changes
    nothing, and late rows with an older submission time lose. Only the parts of both tables
    that hold the batch's ids are read and written.
    """
    versions = batch.where(has_key()).select(movie_key().alias("movie_id"), *VERSION[1:]).groupBy(*VERSION).agg(F.count(F.lit(1)).alias("n"))
    spark, touched = batch.sparkSession, touched_parts(versions, "movie_id")
    known = read_parts(spark, f"{folder}/versions", touched)
    if known is not None:
        versions = versions.unionByName(known).groupBy(*VERSION).agg(F.max("n").alias("n"))
    if touched:
        save_parts(versions, f"{folder}/versions", "movie_id")
        save_parts(_winners(read_parts(spark, f"{folder}/versions", touched)), f"{folder}/current", "movie_id")
    current = read_parts(spark, f"{folder}/current")
    return _winners(versions) if current is None else current


def _winners(versions: DataFrame) -> DataFrame:
    """The current record of every movie id, with its number of versions and their sources."""
    return (
        versions.groupBy("movie_id")
        .agg(
            F.max(F.struct("submitted_at", "record_id", "source")).alias("_w"),
            F.sum("n").alias("n_versions"),
            F.array_sort(F.collect_set("source")).alias("sources"),
        )
        .select("movie_id", "_w.record_id", "_w.source", "_w.submitted_at", "n_versions", "sources")
    )


def keyless_records(records: DataFrame) -> DataFrame:
    """Rows that cannot be placed: null or blank movie id (the quarantine)."""
    return records.where(~has_key() | F.col("movie_id").isNull())


def collection_assertions(records: DataFrame) -> DataFrame:
    """Size, id uniqueness and sources of a record collection, as one row."""
    per_id = (
        records.select(movie_key().alias("k"), "source")
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("source")).alias("src"))
    )
    keyed = F.col("k").isNotNull() & (F.col("k") != "")
    out = per_id.agg(
        F.sum("n").alias("n_rows"),
        F.count_if(keyed).alias("n_ids"),
        F.count_if(keyed & (F.col("n") > 1)).alias("duplicate_ids"),
        F.coalesce(F.sum(F.when(~keyed | F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
        # distinct per-key source sets are few (subsets of the source list), so this stays small
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("src")))).alias("sources"),
    )
    return out.select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_ids").cast("bigint").alias("n_ids"),
        F.col("duplicate_ids").cast("bigint").alias("duplicate_ids"),
        F.col("null_ids").cast("bigint").alias("null_ids"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
        ((F.col("duplicate_ids") == 0) & (F.col("null_ids") == 0)).alias("unique_ok"),
    )
