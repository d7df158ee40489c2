"""Film detail and credit responses from the metadata service: the latest
response per film, mapping to catalog records, upserting the current film
table, and credited-people demographics.

"Latest per film" is a grouped ``max_by`` on ``fetched_at``: Spark reduces
re-fetches of a popular film inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions import domains as dom
from cinesift.functions.people import crew_role, gender_label, standard_department, standard_job
from cinesift.sources.parts import read_parts, save_parts, touched_parts

DETAIL_COLUMNS = ("title", "runtime", "budget", "revenue", "vote_count", "popularity")


def latest_by(df: DataFrame, key: str, order: str, cols: list[str]) -> DataFrame:
    """One row per ``key``: the requested columns of the row with the greatest ``order``."""
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_r"), F.max(order).alias(order))
        .select(key, order, "_r.*")
    )


def latest_details(details: DataFrame, cols: list[str] | None = None) -> DataFrame:
    cols = cols or [c for c in details.columns if c not in ("api_id", "fetched_at")]
    return latest_by(details, "api_id", "fetched_at", cols)


def latest_credits(credits: DataFrame) -> DataFrame:
    return latest_by(credits, "api_id", "fetched_at", ["cast", "crew"])


def upsert_details(batch: DataFrame, folder: str) -> DataFrame:
    """Merge a batch of detail rows into the film table kept below ``folder``.

    A film's row is replaced only by a newer ``fetched_at``. Fetches are counted from a table
    of all those merged so far, so merging a batch again changes nothing. Only the parts of
    both tables that hold the batch's films are read and written.
    """
    spark, touched = batch.sparkSession, touched_parts(batch, "api_id")
    rows = batch.select("api_id", "fetched_at", *DETAIL_COLUMNS)
    fetches = batch.groupBy("api_id", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    stored, known = read_parts(spark, f"{folder}/films", touched), read_parts(spark, f"{folder}/fetches", touched)
    if stored is not None:
        rows = rows.unionByName(stored.select(rows.columns))
    if known is not None:
        fetches = fetches.unionByName(known).groupBy("api_id", "fetched_at").agg(F.max("n").alias("n"))
    if touched:
        save_parts(fetches, f"{folder}/fetches", "api_id")
        save_parts(_counted(rows, read_parts(spark, f"{folder}/fetches", touched)), f"{folder}/films", "api_id")
    films = read_parts(spark, f"{folder}/films")
    return _counted(rows, fetches) if films is None else films


def _counted(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each film's newest row with its number of fetches and the time of the first."""
    counts = fetches.groupBy("api_id").agg(F.sum("n").alias("n_fetches"), F.min("fetched_at").alias("first_fetched_at"))
    films = latest_by(rows, "api_id", "fetched_at", list(DETAIL_COLUMNS)).join(counts, "api_id")
    return films.select("api_id", "fetched_at", *DETAIL_COLUMNS, "n_fetches", "first_fetched_at")


def year_of(date_str: Column) -> Column:
    """Year before the first '-' of a date string; null when it is not a number."""
    return F.split(date_str, "-").getItem(0).try_cast("int")


def _genre_names(genres: Column) -> Column:
    """Genre names, with 'Other' for those that the older contract doesn't list, each once."""
    name = lambda g: F.when(g["name"].isin(*dom.V10_GENRES), g["name"]).otherwise(dom.OTHER_GENRE)
    return F.array_distinct(F.transform(F.coalesce(genres, F.array()), name))


def to_record_v10(details: DataFrame, credits: DataFrame) -> DataFrame:
    """Older-contract records from the latest detail and credit responses.

    Everyone credited is kept, with a role: actors, and crew by their job. The country is
    the first origin country (default US). Only records with a title, a
    synopsis longer than 50 characters, a year and at least one genre stay.
    """
    d = latest_details(details)
    c = latest_credits(credits).drop("fetched_at")
    j = d.join(c, "api_id", "left")
    cast = F.transform(
        F.coalesce(F.col("cast"), F.array()),
        lambda p: F.struct(
            F.coalesce(p["name"], F.lit("")).alias("name"),
            F.coalesce(p["character"], F.lit("")).alias("character"),
            F.coalesce(p["order"], F.lit(999)).alias("order"),
            F.lit("actor").alias("role"),
            gender_label(p["gender"]).alias("gender"),
        ),
    )
    crew = F.transform(
        F.coalesce(F.col("crew"), F.array()),
        lambda p: F.struct(
            F.coalesce(p["name"], F.lit("")).alias("name"),
            p["job"].alias("job"),
            F.coalesce(p["department"], F.lit("")).alias("department"),
            crew_role(p["job"]).alias("role"),
            gender_label(p["gender"]).alias("gender"),
        ),
    )
    rec = j.select(
        F.col("api_id").cast("string").alias("movie_id"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("overview"), F.lit("")).alias("synopsis"),
        year_of(F.col("release_date")).alias("release_year"),
        F.col("runtime").alias("runtime_mins"),
        _genre_names(F.col("genres")).alias("genres"),
        F.struct(F.coalesce("vote_average", F.lit(0.0)).alias("average"), F.coalesce("vote_count", F.lit(0)).alias("count")).alias("ratings"),
        F.when(F.col("cast").isNotNull(), cast).alias("cast"),
        F.when(F.col("crew").isNotNull(), crew).alias("crew"),
        F.struct(
            F.col("api_id").alias("tmdb_id"),
            F.col("imdb_id"),
            F.col("popularity"),
            F.col("budget"),
            F.col("revenue"),
            F.when(F.coalesce("original_language", F.lit("en")).isin(*dom.V10_LANGUAGES), F.coalesce("original_language", F.lit("en")))
            .otherwise("other")
            .alias("language"),
            F.coalesce(F.try_element_at(F.col("origin_country"), F.lit(1)), F.lit("US")).alias("country"),
            F.coalesce(F.col("status"), F.lit("Released")).alias("status"),
            F.coalesce(F.col("tagline"), F.lit("")).alias("tagline"),
            F.transform(F.coalesce(F.col("keywords"), F.array()), lambda k: F.coalesce(k["name"], F.lit(""))).alias("keywords"),
        ).alias("metadata"),
    )
    return rec.where(
        (F.col("title") != "") & (F.length("synopsis") > 50) & F.col("release_year").isNotNull()
        & (F.col("release_year") != 0) & (F.size("genres") > 0)
    )


def language_code(c: Column) -> Column:
    lc = F.lower(c)
    return F.when(lc.isin(*dom.V11_LANGUAGES), lc).otherwise(F.lit("other"))


def to_record_v11(details: DataFrame, credits: DataFrame, on_missing_year: int | None = None) -> DataFrame:
    """Current-contract catalog records from the latest detail and credit responses.

    Genres outside the standard list become 'Other'; languages outside the
    contract become 'other'; zero or negative money becomes null; the primary
    country is the first origin country (default US). A missing or unreadable
    release date gives ``on_missing_year`` (null by default, so the record is
    flagged rather than silently dated).
    """
    d = latest_details(details)
    c = latest_credits(credits).drop("fetched_at")
    j = d.join(c, "api_id", "left")
    std = F.array(*[F.lit(g) for g in dom.STANDARD_GENRES])
    genres = F.transform(
        F.coalesce(F.col("genres"), F.array()),
        lambda g: F.when(F.array_contains(std, g["name"]), g["name"]).otherwise(F.lit(dom.OTHER_GENRE)),
    )
    year = year_of(F.col("release_date"))
    if on_missing_year is not None:
        year = F.coalesce(year, F.lit(on_missing_year))
    cast = F.transform(
        F.coalesce(F.col("cast"), F.array()),
        lambda p: F.struct(
            F.coalesce(p["name"], F.lit("")).alias("name"),
            p["character"].alias("character"),
            F.coalesce(p["order"], F.lit(999)).alias("order"),
            p["person_id"].alias("person_id"),
            gender_label(p["gender"]).alias("gender"),
            p["popularity"].alias("popularity"),
        ),
    )
    crew = F.transform(
        F.coalesce(F.col("crew"), F.array()),
        lambda p: F.struct(
            F.coalesce(p["name"], F.lit("")).alias("name"),
            F.coalesce(standard_job(p["job"]), F.lit("")).alias("job"),
            standard_department(p["department"]).alias("department"),
            p["person_id"].alias("person_id"),
            gender_label(p["gender"]).alias("gender"),
            p["popularity"].alias("popularity"),
        ),
    )
    positive = lambda c: F.when(c > 0, c)
    return j.select(
        F.col("api_id").cast("string").alias("movie_id"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.col("original_title"),
        F.coalesce(F.col("overview"), F.lit("")).alias("synopsis"),
        F.col("tagline"),
        F.col("release_date"),
        year.alias("release_year"),
        genres.alias("genres"),
        cast.alias("cast"),
        crew.alias("crew"),
        F.struct(
            F.coalesce(F.col("vote_average"), F.lit(0.0)).alias("average"),
            F.coalesce(F.col("vote_count"), F.lit(0)).alias("count"),
            F.col("vote_average").alias("tmdb_rating"),
            F.col("vote_count").alias("tmdb_count"),
        ).alias("ratings"),
        F.struct(
            F.col("api_id").alias("tmdb_id"),
            F.col("imdb_id"),
            language_code(F.coalesce(F.col("original_language"), F.lit("en"))).alias("original_language"),
            F.coalesce(F.nullif(F.try_element_at(F.col("origin_country"), F.lit(1)), F.lit("")), F.lit("US")).alias("origin_country"),
            positive(F.col("budget")).alias("budget"),
            positive(F.col("revenue")).alias("revenue"),
            F.col("runtime"),
            F.col("popularity"),
            F.col("vote_average"),
            F.col("vote_count"),
            F.filter(F.transform(F.coalesce(F.col("production_companies"), F.array()), lambda x: x["name"]),
                     lambda x: x.isNotNull() & (x != "")).alias("production_companies"),
            F.filter(F.transform(F.coalesce(F.col("production_countries"), F.array()), lambda x: x["iso_3166_1"]),
                     lambda x: x.isNotNull() & (x != "")).alias("production_countries"),
            F.transform(F.coalesce(F.col("spoken_languages"), F.array()), lambda x: language_code(x["iso_639_1"])).alias("spoken_languages"),
            F.transform(F.coalesce(F.col("keywords"), F.array()), lambda k: k["name"]).alias("keywords"),
        ).alias("metadata"),
        F.when(F.col("cast").isNotNull() | F.col("crew").isNotNull(), F.lit("details+credits")).otherwise(F.lit("details")).alias("data_source"),
    )


def credited_people_demographics(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Gender make-up of credited people per department (cast counts as Acting).

    Credits are reduced to distinct (person, department) pair counts before
    the join with the people table, so the join carries one row per person
    and department rather than one per credit.
    """
    latest = latest_credits(credits)
    cast = F.transform(F.coalesce(F.col("cast"), F.array()), lambda p: F.struct(p["person_id"].alias("person_id"), F.lit("Acting").alias("department")))
    crew = F.transform(F.coalesce(F.col("crew"), F.array()), lambda p: F.struct(p["person_id"].alias("person_id"), F.trim(p["department"]).alias("department")))
    credited = (
        latest.select("api_id", F.explode(F.concat(cast, crew)).alias("p"))
        .select("api_id", "p.person_id", "p.department")
        .dropDuplicates(["api_id", "person_id", "department"])
    )
    pairs = credited.groupBy("person_id", "department").agg(F.count(F.lit(1)).alias("c"))
    g = people.select("person_id", "gender")
    label = F.coalesce(F.try_element_at(F.create_map(*[x for k, v in dom.GENDER_CODES.items() for x in (F.lit(k), F.lit(v))]), F.col("gender")), F.lit("unknown"))
    counted = pairs.join(g, "person_id", "left").groupBy("department", label.alias("gender")).agg(F.sum("c").alias("n"))
    from pyspark.sql import Window

    return counted.select(
        "department", "gender", F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.sum("n").over(Window.partitionBy("department"))).alias("share"),
    )
