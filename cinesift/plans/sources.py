"""Jobs over the landing ledger and the film-metadata service responses."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cinesift.operators import keywords
from cinesift.sources import api_records as api
from cinesift.sources import films, ledger, people, serving
from cinesift.sources.tables import read_table
from cinesift.sources.written import fresh_folder, job_folder, save

# Reference time for freshness decisions in the registered jobs.
AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def ingest_ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    """Enter the landed files in the ledger and summarise them per source."""
    files = read_table(spark, root, "ingest_files")
    ledger.append_ledger(files, f"{job_folder(spark, 'ingest_ledger_summary', root)}/ledger")
    return ledger.ledger_summary(files)


def checksum_verification(spark: SparkSession, root: str) -> DataFrame:
    """Expected against actual content digest per landed file; mismatches go to a quarantine list."""
    files = read_table(spark, root, "ingest_files")
    save(ledger.mismatched_files(files), f"{job_folder(spark, 'checksum_verification', root)}/quarantine")
    return ledger.checksum_status(files)


def stale_file_reuse(spark: SparkSession, root: str, as_of: datetime = AS_OF, ttl_hours: float = 24.0) -> DataFrame:
    """Whether each landed file is fresh enough to reuse."""
    return ledger.reuse_decision(read_table(spark, root, "ingest_files"), as_of, ttl_hours)


def latest_details_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge film details into the current row per film: the newest fetch wins."""
    return api.upsert_details(read_table(spark, root, "film_details"), job_folder(spark, "latest_details_upsert", root))


def credited_people_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Gender make-up of credited people per department."""
    return api.credited_people_demographics(read_table(spark, root, "film_credits"), read_table(spark, root, "people"))


def api_detail_to_record_v10(spark: SparkSession, root: str) -> DataFrame:
    """Older-contract records from the latest detail and credit responses."""
    return api.to_record_v10(read_table(spark, root, "film_details"), read_table(spark, root, "film_credits"))


def api_detail_to_record_v11(spark: SparkSession, root: str) -> DataFrame:
    """Current-contract catalog records from the latest detail and credit responses."""
    return api.to_record_v11(read_table(spark, root, "film_details"), read_table(spark, root, "film_credits"))


def standardised_credits(spark: SparkSession, root: str) -> DataFrame:
    """Jobs, departments and roles of all film credits by their standard names."""
    return serving.standardised_credits(read_table(spark, root, "film_credits"))


def person_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Which details of each person held from when to when.

    Name a folder to merge the responses into the history kept there; otherwise a new one is built.
    """
    return people.merge_responses(read_table(spark, root, "person_fetches"), folder or fresh_folder(spark, "person_history"))


def person_dedup_candidates(spark: SparkSession, root: str) -> DataFrame:
    """People under differing ids who share a normalised name and birth year."""
    return people.look_alikes(read_table(spark, root, "people"), read_table(spark, root, "person_fetches"))


def serving_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Release films, genres, keywords, companies and credits as linked tables; one report row each.

    Name a folder to add a version to the releases there; otherwise a new one is used.
    """
    details, credits, persons, genres = (read_table(spark, root, t) for t in ("film_details", "film_credits", "people", "genre_list"))
    return serving.release(details, credits, persons, genres, folder or fresh_folder(spark, "serving_tables"))


def keyword_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """How many films of each genre have every keyword."""
    return keywords.keyword_vocabulary(api.latest_details(read_table(spark, root, "film_details"), ["genres", "keywords"]))


def film_identity(spark: SparkSession, root: str) -> DataFrame:
    """Which submitted records describe the same film, by any of their ids."""
    return films.film_identity(read_table(spark, root, "catalog_records"))


def merged_film_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per film with the newest usable value of every field."""
    return films.merged_film_records(read_table(spark, root, "catalog_records"))


def catalog_api_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Fields in which the catalog and the service's newest film details disagree."""
    return films.catalog_api_conflicts(read_table(spark, root, "catalog_records"), read_table(spark, root, "film_details"))
