"""Harvest jobs over discover hits, the fetch log and the genre list."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cinesift.operators import harvest
from cinesift.sources.tables import read_table
from cinesift.sources.written import job_folder, save


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "discover_hits")


def _genres(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "genre_list")


def fetch_counters(spark: SparkSession, root: str) -> DataFrame:
    """Hits per genre, country, language and decade value."""
    return harvest.fetch_counters(_hits(spark, root), _genres(spark, root))


def fetch_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Top share per dimension and US, English and modern shares of fetched hits."""
    return harvest.fetch_indicators(_hits(spark, root), _genres(spark, root))


def fetch_report(spark: SparkSession, root: str) -> DataFrame:
    """Request success rate, unique films and top ten values per dimension."""
    return harvest.fetch_report(_hits(spark, root), read_table(spark, root, "fetch_log"), _genres(spark, root))


def discover_run_merge(spark: SparkSession, root: str, cap: int = 150) -> DataFrame:
    """Per-run ordered, de-duplicated, capped candidate list of films, written by run."""
    found = harvest.discover_run_merge(_hits(spark, root), cap).repartition("run_id")
    return save(found, f"{job_folder(spark, 'discover_run_merge', root)}/candidates", partition_by=("run_id",))


def short_page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Per run: where fetching stopped on a short page."""
    return harvest.short_page_cutoff(read_table(spark, root, "fetch_log"))


def strategy_yield(spark: SparkSession, root: str) -> DataFrame:
    """New films each discovery strategy contributes."""
    return harvest.strategy_yield(_hits(spark, root))


def diversity_page_filter(spark: SparkSession, root: str, min_results: int = 10) -> DataFrame:
    """Per page: results adding a new value, topped up to a minimum."""
    return harvest.diversity_page_filter(_hits(spark, root), min_results)


def strategy_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Best films of each discovery strategy among the latest film details."""
    from pyspark.sql import functions as F

    from cinesift.operators.strategies import strategy_candidates as candidates
    from cinesift.sources.api_records import latest_details

    films = latest_details(
        read_table(spark, root, "film_details"),
        ["title", "genres", "origin_country", "release_date", "popularity", "vote_average", "vote_count"],
    ).select("api_id", "title", F.transform("genres", lambda g: g["id"]).alias("genre_ids"), "origin_country",
             "release_date", "popularity", "vote_average", "vote_count")
    return candidates(films)


def fetch_backlog(
    spark: SparkSession, root: str, as_of: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc), ttl_hours: float = 24.0
) -> DataFrame:
    """Found films whose details or credits are missing or out of date at an instant."""
    return harvest.fetch_backlog(_hits(spark, root), *(read_table(spark, root, t) for t in ("film_details", "film_credits")), as_of, ttl_hours)
