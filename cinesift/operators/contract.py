"""Validation of catalog records against the current nested record contract.

Every field rule is a built-in expression; a record is valid when no rule
fires. Fields present in the data but absent from the contract are rejected
too (checked once on the schema, then applied to every row).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cinesift.functions import domains as dom
from cinesift.functions.text import collapse_whitespace

# Field names the current contract knows, per level.
CONTRACT_FIELDS = {
    "": {"record_id", "movie_id", "source", "submitted_at", "title", "original_title", "synopsis", "tagline",
         "release_date", "release_year", "genres", "cast", "crew", "ratings", "metadata"},
    "cast": {"name", "character", "order", "birth_year", "gender", "ethnicity", "nationality", "person_id",
             "tmdb_person_id", "imdb_person_id", "popularity", "known_for_department", "profile_path"},
    "crew": {"name", "job", "department", "birth_year", "gender", "ethnicity", "person_id", "tmdb_person_id",
             "imdb_person_id", "popularity", "known_for_department", "profile_path"},
    "ratings": {"average", "count", "tmdb_rating", "tmdb_count", "imdb_rating", "imdb_count", "rotten_tomatoes",
                "metacritic", "distribution"},
    "metadata": {"tmdb_id", "imdb_id", "original_language", "origin_country", "budget", "revenue", "runtime",
                 "production_countries", "production_companies", "spoken_languages", "keywords", "content_rating",
                 "status", "popularity", "vote_average", "vote_count"},
}


def unknown_fields(schema: StructType) -> list[str]:
    """Dotted names of fields the contract does not define."""
    out = [f.name for f in schema.fields if f.name not in CONTRACT_FIELDS[""]]
    for f in schema.fields:
        t = f.dataType.elementType if isinstance(f.dataType, ArrayType) else f.dataType
        if f.name in CONTRACT_FIELDS and f.name and isinstance(t, StructType):
            out += [f"{f.name}.{g.name}" for g in t.fields if g.name not in CONTRACT_FIELDS[f.name]]
    return sorted(out)


def _e(name: str, cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def v11_errors(as_of: date, extra_fields: list[str]) -> Column:
    title = collapse_whitespace(F.col("title"))
    syn = collapse_whitespace(F.col("synopsis"))
    lsyn = F.lower(syn)
    words = F.size(F.split(syn, " "))
    chars = F.length(F.regexp_replace(syn, r"\s", ""))
    d = F.try_to_date(F.col("release_date"), "yyyy-M-d")
    rd_present = F.col("release_date").isNotNull() & (F.col("release_date") != "")
    year = F.col("release_year")
    genres = F.coalesce(F.col("genres"), F.array())
    v11_genres = (*dom.STANDARD_GENRES, dom.OTHER_GENRE)
    cast = F.coalesce(F.col("cast"), F.array())
    crew = F.coalesce(F.col("crew"), F.array())
    r = F.col("ratings")
    md = F.col("metadata")
    dist = F.aggregate(F.map_values(F.coalesce(r["distribution"], F.create_map().cast("map<string,bigint>"))),
                       F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0)))
    genders = F.array(*[F.lit(g) for g in dom.V10_GENDERS])

    def bad_gender(g):
        return g.isNotNull() & ~F.array_contains(genders, g)

    def bad_cast(m):
        name = F.trim(m["name"])
        return (
            F.coalesce(F.length(name) < 2, F.lit(True)) | (F.length(name) > 200) | name.rlike(r"^[A-Za-z]+\d+$")
            | name.rlike(r"\p{Cc}") | (F.length(m["character"]) > 200)
            | ~F.coalesce(m["order"], F.lit(0)).between(0, 200)
            | (m["birth_year"] < 1800) | (m["birth_year"] > as_of.year)
            | (F.length(m["ethnicity"]) > 100) | (F.length(m["nationality"]) > 100)
        )

    def bad_crew(m):
        return (
            ~F.coalesce(F.length(m["name"]).between(1, 200), F.lit(False))
            | ~F.coalesce(F.length(F.trim(m["job"])).between(1, 100), F.lit(False))
            | ~F.coalesce(F.length(F.trim(m["department"])).between(1, 50), F.lit(False))
            | (m["birth_year"] < 1800) | bad_gender(m["gender"])
        )

    births = F.concat(F.transform(cast, lambda m: m["birth_year"]), F.transform(crew, lambda m: m["birth_year"]))
    checks = [
        _e("movie_id:length", ~F.coalesce(F.length(F.trim("movie_id")).between(1, 50), F.lit(False))),
        _e("title:empty", F.coalesce(F.length(title), F.lit(0)) < 1),
        _e("title:placeholder", F.lower(title).isin(*dom.PLACEHOLDER_TITLES)),
        _e("title:length", F.length(title) > 500),
        _e("synopsis:placeholder", F.exists(F.array(*[F.lit(p) for p in dom.V11_SYNOPSIS_PLACEHOLDERS]), lambda p: F.instr(lsyn, p) > 0)),
        _e("synopsis:length", F.coalesce(F.length(syn), F.lit(0)) < 50),
        _e("synopsis:too_long", F.length(F.col("synopsis")) > 5000),
        _e("synopsis:content", (words < 10) & (chars < 30)),
        _e("release_date:format", rd_present & d.isNull()),
        _e("release_date:future", F.year(d) > as_of.year + 5),
        _e("release_year:range", ~F.coalesce(year.between(1895, 2030), F.lit(False))),
        _e("release_date:year_mismatch", F.abs(F.year(d) - year) > 1),
        _e("genres:empty", F.size(genres) == 0),
        _e("genres:too_many", F.size(genres) > 10),
        _e("genres:unknown", F.exists(genres, lambda g: ~F.coalesce(g.isin(*v11_genres), F.lit(False)))),
        _e("cast:too_many", F.size(cast) > 100),
        _e("cast:member", F.exists(cast, bad_cast)),
        _e("crew:too_many", F.size(crew) > 200),
        _e("crew:member", F.exists(crew, bad_crew)),
        _e("people:born_after_release", F.exists(births, lambda b: (year - b) < 0)),
        _e("ratings:average", ~F.coalesce(r["average"].between(0, 10), F.lit(False))),
        _e("ratings:count", F.coalesce(r["count"] < 0, F.lit(True))),
        _e("ratings:sources", ~F.coalesce(r["tmdb_rating"].between(0, 10), F.lit(True)) | ~F.coalesce(r["imdb_rating"].between(0, 10), F.lit(True))),
        _e("ratings:source_counts", F.coalesce(r["tmdb_count"] < 0, F.lit(False)) | F.coalesce(r["imdb_count"] < 0, F.lit(False))),
        # only a non-empty distribution is checked, and only against a valid count
        _e("ratings:distribution", (F.size(F.coalesce(r["distribution"], F.create_map().cast("map<string,bigint>"))) > 0)
           & (r["count"] >= 0) & (dist > r["count"])),
        _e("metadata:runtime", md["runtime"] > 500),
        _e("metadata:language", md["original_language"].isNotNull() & ~md["original_language"].isin(*dom.V11_LANGUAGES)),
        _e("metadata:content_rating", md["content_rating"].isNotNull() & ~md["content_rating"].isin(*dom.CONTENT_RATINGS)),
        _e("metadata:country", ~md["origin_country"].rlike("^[A-Z]{2}$")),
        _e("metadata:companies", F.size(md["production_companies"]) > 20),
        _e("metadata:keywords", F.size(md["keywords"]) > 50),
        _e("metadata:vote_average", ~md["vote_average"].between(0, 10)),
        _e("metadata:vote_count", md["vote_count"] < 0),
        *[F.lit(f"unknown_field:{f}") for f in extra_fields],
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def valid_records(records: DataFrame, as_of: date) -> DataFrame:
    """The records that break no rule."""
    return records.where(F.size(v11_errors(as_of, unknown_fields(records.schema))) == 0)


def validate_v11(records: DataFrame, as_of: date) -> DataFrame:
    """Per record: valid flag, all failed rules, and the first one."""
    errs = v11_errors(as_of, unknown_fields(records.schema))
    return records.select(
        "record_id",
        F.trim("movie_id").alias("movie_id"),
        (F.size(errs) == 0).alias("valid"),
        errs.alias("errors"),
        F.try_element_at(errs, F.lit(1)).alias("first_error"),
    )
