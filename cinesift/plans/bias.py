"""Bias and compliance jobs over the current catalog records.

Analyses that depend on the calendar take ``as_of_year`` explicitly; the
registered jobs use ``AS_OF_YEAR`` so that results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.operators import bias
from cinesift.session import materialise
from cinesift.sources.records import current_items
from cinesift.sources.tables import read_table
from cinesift.sources.written import job_folder, save

# Reference year for age and recency rules in the registered jobs.
AS_OF_YEAR = 2026


def _items(spark: SparkSession, root: str, shared: bool = False) -> DataFrame:
    """Current records with the bias columns; with ``shared`` they are built
    once and checkpointed, for jobs that run several analyses over them."""
    items = current_items(read_table(spark, root, "catalog_records"), *bias.bias_columns())
    return materialise(items) if shared else items


def geographic_bias(spark: SparkSession, root: str) -> DataFrame:
    """Country concentration severity and flags."""
    return bias.geographic_bias(_items(spark, root))


def language_bias(spark: SparkSession, root: str) -> DataFrame:
    """Language concentration severity and flags."""
    return bias.language_bias(_items(spark, root))


def temporal_bias(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Lean towards recent releases: severity and flags."""
    return bias.temporal_bias(_items(spark, root), as_of_year)


def genre_bias(spark: SparkSession, root: str) -> DataFrame:
    """Genre concentration severity and flags."""
    return bias.genre_bias(_items(spark, root))


def demographic_bias(spark: SparkSession, root: str) -> DataFrame:
    """Cast gender gap and male-dominated key crew jobs."""
    return bias.demographic_bias(_items(spark, root))


def cast_demographics(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Cast gender, ethnicity and age figures with flags."""
    return bias.cast_demographics(_items(spark, root), as_of_year)


def crew_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Crew job and gender make-up with male-dominated key jobs."""
    return bias.crew_demographics(_items(spark, root))


def compliance_verdict(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The five analyses' severities combined into one verdict and score.

    Written as a report table, with the context scores of every item beside it.
    """
    items, folder = _items(spark, root, shared=True), job_folder(spark, "compliance_verdict", root)
    found = materialise(bias.analyses(items, as_of_year))
    save(bias.item_context_scores(items, as_of_year, found), f"{folder}/item_scores")
    return save(bias.compliance_verdict(items, as_of_year, found), f"{folder}/report")


def item_context_scores(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Per item: how much it adds to country and language diversity."""
    items = _items(spark, root, shared=True)
    return bias.item_context_scores(items, as_of_year, materialise(bias.analyses(items, as_of_year)))


def catalog_diversity_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Older catalog-level check: violations and pass/fail status."""
    return bias.catalog_diversity_compliance(_items(spark, root))


def overall_bias_score(spark: SparkSession, root: str) -> DataFrame:
    """Single bias score from genre, country, era and gender parts."""
    return bias.overall_bias_score(_items(spark, root, shared=True))


def bias_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendation texts fired by the bias figures."""
    return bias.bias_recommendations(_items(spark, root, shared=True))


def audit_lines(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """One audit line per analysis with its first three flags."""
    return bias.audit_lines(_items(spark, root, shared=True), as_of_year)


def analysis_recommendations(spark: SparkSession, root: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """What to change in the catalog, by the findings of the five bias analyses."""
    return bias.analysis_recommendations(_items(spark, root, shared=True), as_of_year)
