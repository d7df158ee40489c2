"""Ingest jobs: landed JSON submission lines, their validation and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.sources import submissions as sub
from cinesift.sources.tables import read_table
from cinesift.sources.written import job_folder, next_version


def _status(spark: SparkSession, root: str) -> DataFrame:
    return sub.submission_status(read_table(spark, root, "raw_submissions"))


def raw_submission_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Status, failing field and parsed id/year per distinct landed line.

    Writes typed records, the quarantine and counts per file.
    """
    return sub.write_ingest(_status(spark, root), next_version(spark, job_folder(spark, "raw_submission_ingest", root)))


def validation_summary(spark: SparkSession, root: str, completeness_min: float = 0.95) -> DataFrame:
    """Valid share per file and overall."""
    return sub.validation_summary(_status(spark, root), completeness_min)


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Totals, rate and the first ten failing lines."""
    return sub.validation_report(_status(spark, root))


def contract_v10_validation(spark: SparkSession, root: str) -> DataFrame:
    """Typed older-contract records checked against the full contract."""
    return sub.contract_v10_validation(sub.typed_records(_status(spark, root)))
