"""People over time: versions of what was known of them, and profiles that look alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinesift.sources.api_records import year_of
from cinesift.sources.parts import read_parts, save_parts, touched_parts

#: Fields whose changes make a new version.
TRACKED = ("name", "birthday", "gender", "known_for_department")
RESPONSE = ("person_id", "fetched_at", *TRACKED, "popularity")


def person_versions(responses: DataFrame) -> DataFrame:
    """One row per run of responses, in order of time, that agree in all tracked fields.

    Runs are first found within each month of a person and then joined across months, so
    the responses of a person who was fetched very often don't meet in one task.
    """
    fields, month = F.struct(*TRACKED), F.date_trunc("month", "fetched_at")
    rows = responses.select(*RESPONSE).distinct().select("person_id", "fetched_at", month.alias("month"), fields.alias("fields"))
    within = W.partitionBy("person_id", "month").orderBy("fetched_at", "fields")
    rows = rows.withColumn("starts", ~F.col("fields").eqNullSafe(F.lag("fields").over(within)))
    rows = rows.withColumn("run", F.sum(F.col("starts").cast("int")).over(within))
    runs = rows.groupBy("person_id", "month", "run", "fields").agg(F.min("fetched_at").alias("first"), F.count("*").alias("n"))

    whole = W.partitionBy("person_id").orderBy("month", "run")
    runs = runs.withColumn("before", F.lag("fields").over(whole))
    runs = runs.withColumn("version", F.sum((~F.col("fields").eqNullSafe(F.col("before"))).cast("int")).over(whole).cast("int"))
    versions = runs.groupBy("person_id", "version", "fields").agg(F.min("first").alias("valid_from"), F.sum("n").alias("n_fetches"))
    by_version = W.partitionBy("person_id").orderBy("version")
    before = F.lag("fields").over(by_version)
    versions = versions.withColumn("before", before).withColumn("valid_to", F.lead("valid_from").over(by_version))
    changed = [F.when(F.col("before").isNotNull() & ~F.col(f"fields.{f}").eqNullSafe(F.col(f"before.{f}")), F.lit(f)) for f in sorted(TRACKED)]
    return versions.select("person_id", "version", "fields.*", "valid_from", "valid_to", "n_fetches", F.array_compact(F.array(*changed)).alias("changed"))


def merge_responses(batch: DataFrame, folder: str) -> DataFrame:
    """Merge person responses into the history kept below ``folder`` and return the whole history.

    Responses may come in any order and more than once. All of them are kept, and the
    history of the parts that a batch touches is worked out anew, so a response that
    arrives late ends up where it belongs.
    """
    spark, parts = batch.sparkSession, touched_parts(batch, "person_id")
    if parts:
        known = read_parts(spark, f"{folder}/responses", parts)
        rows = batch.select(*RESPONSE)
        rows = rows if known is None else rows.unionByName(known)
        save_parts(rows.distinct(), f"{folder}/responses", "person_id")
        save_parts(person_versions(read_parts(spark, f"{folder}/responses", parts)), f"{folder}/history", "person_id")
    history = read_parts(spark, f"{folder}/history")
    return person_versions(batch) if history is None else history


def look_alikes(people: DataFrame, fetches: DataFrame) -> DataFrame:
    """Profiles that share their normalised name and birth year with another person_id.

    The newest row of both tables counts as a person's profile. Names are compared in lower
    case, with any white space, no-break and ideographic blanks included, as one blank.
    """
    own = people.select("person_id", F.struct(F.col("updated_at").alias("at"), F.lit(1).alias("own")).alias("age"), "name", "birthday")
    other = fetches.select("person_id", F.struct(F.col("fetched_at").alias("at"), F.lit(0).alias("own")).alias("age"), "name", "birthday")
    profile = own.union(other).groupBy("person_id").agg(F.max_by(F.struct("name", "birthday"), "age").alias("p"))
    key = F.trim(F.regexp_replace(F.lower("p.name"), r"(?U)\s+", " "))
    keyed = profile.select("person_id", "p.name", key.alias("name_key"), year_of(F.col("p.birthday")).alias("birth_year"))
    keyed = keyed.where(F.col("birth_year").isNotNull() & (F.length("name_key") >= 2) & ~F.col("name_key").rlike("^[a-z]+[0-9]+$"))
    # counted first and joined back, as a common name may have very many profiles
    shared = keyed.groupBy("name_key", "birth_year").agg(F.count("*").alias("n_profiles")).where("n_profiles > 1")
    return keyed.join(shared, ["name_key", "birth_year"]).select("person_id", "name", "name_key", "birth_year", "n_profiles")
