"""Linked tables of films and their credits, released together for a serving database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.functions.people import standard_department, standard_job
from cinesift.session import materialise
from cinesift.sources.api_records import latest_details
from cinesift.sources.written import folder_names, next_version

FILM_COLUMNS = (
    "title", "original_title", "overview", "release_date", "runtime", "status", "original_language", "imdb_id",
    "budget", "revenue", "popularity", "vote_average", "vote_count",
)
#: Jobs that are roles of their own; people with other jobs count as producers.
ROLE_JOBS = ("director", "writer", "producer", "cinematographer", "editor", "composer")


def standardised_credits(credits: DataFrame) -> DataFrame:
    """(api_id, person_id, job, department, role): who did what in the newest credits of each film."""
    newest = credits.groupBy("api_id").agg(F.max("fetched_at").alias("fetched_at"))
    current = credits.join(newest, ["api_id", "fetched_at"])
    cast = current.select("api_id", F.explode("cast").alias("p")).select(
        "api_id", "p.person_id", F.lit("Actor").alias("job"), F.lit("Acting").alias("department"), F.lit("actor").alias("role")
    )
    job = standard_job(F.col("p.job"))
    role = F.when(F.lower(job).isin(*ROLE_JOBS), F.lower(job)).otherwise(F.lit("producer"))
    crew = current.select("api_id", F.explode("crew").alias("p")).where(F.trim("p.job") != "").select(
        "api_id", "p.person_id", job.alias("job"), standard_department(F.col("p.department")).alias("department"), role.alias("role")
    )
    return cast.union(crew).where("person_id IS NOT NULL").distinct()


def _linked(films: DataFrame, column: str, key: str) -> DataFrame:
    """(api_id, key, name): one row per film and distinct id in a list column.

    A film has one row, so repeated ids are found within it.
    """
    rows = films.select("api_id", column, F.explode(F.array_distinct(f"{column}.id")).alias(key)).where(F.col(key).isNotNull())
    named = F.filter(column, lambda x: x["id"] == F.col(key))
    return rows.select("api_id", key, F.array_min(F.transform(named, lambda x: x["name"])).alias("name"))


def _checked(rows: DataFrame, *references: tuple[str, DataFrame]) -> DataFrame:
    """``rows`` with the column missing: the first reference that leads nowhere, or null."""
    missing = []
    for key, table in references:
        known = table.select(key).distinct().withColumn(f"has_{key}", F.lit(True))
        rows = rows.join(known, key, "left")
        missing.append(F.when(F.col(f"has_{key}").isNull(), F.lit(key)))
    return rows.withColumn("missing", F.coalesce(*missing, F.lit(None).cast("string"))).drop(*[f"has_{key}" for key, _ in references])


def release(details: DataFrame, credits: DataFrame, people: DataFrame, genres: DataFrame, folder: str) -> DataFrame:
    """Write the five tables and the quarantine as one new version below ``folder``; return its report.

    The report is written last and makes the version valid, so readers never see tables of
    different versions, and a run that fails leaves the version before it in place.
    """
    spark = details.sparkSession
    films = materialise(latest_details(details, [*FILM_COLUMNS, "genres", "keywords", "production_companies"]))
    tables = {
        "films": _checked(films.select("api_id", "fetched_at", *FILM_COLUMNS)),
        "film_genres": _checked(_linked(films, "genres", "genre_id"), ("genre_id", genres)),
        "film_keywords": _checked(_linked(films, "keywords", "keyword_id")),
        "film_companies": _checked(_linked(films, "production_companies", "company_id")),
        "credits": _checked(standardised_credits(credits), ("api_id", films), ("person_id", people)),
    }
    target, counts = next_version(spark, folder), []
    for name, rows in tables.items():
        rows = materialise(rows)
        rows.where("missing IS NULL").drop("missing").write.parquet(f"{target}/{name}")
        rows.where("missing IS NOT NULL").write.parquet(f"{target}/quarantine/{name}")
        counts.append(rows.agg(F.lit(name).alias("table_name"), F.count_if(F.col("missing").isNull()).alias("n_loaded"), F.count("missing").alias("n_dangling")))
    reduce(DataFrame.union, counts).coalesce(1).write.parquet(f"{target}/report")
    return spark.read.parquet(f"{target}/report")


def released(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest complete version, or None before the first one."""
    numbers = sorted((int(n.split("=")[1]) for n in folder_names(spark, folder) if n.startswith("version=")), reverse=True)
    complete = (f"{folder}/version={n}" for n in numbers if "_SUCCESS" in folder_names(spark, f"{folder}/version={n}/report"))
    return next(complete, None)
