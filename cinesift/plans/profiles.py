"""Profile jobs: genre coverage, geography, years, ratings, people, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinesift.operators import profiles
from cinesift.operators.dimensions import dimension_columns
from cinesift.sources.records import current_items
from cinesift.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_records")


def _items(spark: SparkSession, root: str, *cols) -> DataFrame:
    return current_items(_records(spark, root), *cols)


def genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """Genre instances, unique genres, genres per item, rare genres, Shannon, legacy concentration."""
    return profiles.genre_profile(_items(spark, root, *dimension_columns()))


def geographic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Country and language coverage with dominant and US/English shares."""
    return profiles.geographic_profile(_items(spark, root, *dimension_columns()))


def temporal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Release-year range, centre, spread, decade shares and modern share."""
    return profiles.temporal_profile(_items(spark, root, "release_year"))


def rating_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rating average and count statistics across items."""
    return profiles.rating_profile(_items(spark, root, "ratings"))


def rating_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per genre with at least ten items."""
    return profiles.rating_by_genre(_items(spark, root, "genres", "ratings"))


def rating_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per decade 1970s..2020s with at least five rated items."""
    return profiles.rating_by_decade(_items(spark, root, "release_year", "ratings"))


def year_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width release-year bins."""
    return profiles.year_histogram(_items(spark, root, "release_year"))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty equal-width rating-average bins."""
    return profiles.rating_histogram(_items(spark, root, "ratings"))


def monthly_genre_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Genre diversity of all submissions, month by month."""
    return profiles.monthly_genre_diversity(_records(spark, root).select("submitted_at", "genres"))


def demographic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Gender, ethnicity and job shares of cast and crew, with age-at-release statistics."""
    return profiles.demographic_profile(_items(spark, root, "release_year", "cast", "crew"))
