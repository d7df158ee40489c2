"""Films behind the submitted records: which records mean the same film, the best value of every
field, and where the catalog and the metadata service disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.functions.text import collapse_whitespace
from cinesift.operators.components import component_roots
from cinesift.session import materialise
from cinesift.sources.api_records import latest_details, year_of
from cinesift.sources.records import current_items, has_key, movie_key

ID_KINDS = ("imdb_id", "movie_id", "tmdb_id")

NO_TITLE = ("untitled", "tbd", "tba", "unknown", "n/a")
NO_SYNOPSIS = ("no overview found", "plot unknown", "synopsis unavailable", "description not available", "coming soon")


def film_identity(records: DataFrame) -> DataFrame:
    """(record_id, film_key, n_records, conflicts): the film that each record describes.

    Records that share an id of one kind are the same film, and so are records linked by a
    chain of such ids. Records with equal ids are counted as one node first, so a film that
    holds a large share of all rows adds one node, not one per row. Records without any usable
    id are films of their own.
    """
    tmdb, imdb = F.col("metadata.tmdb_id"), F.col("metadata.imdb_id")
    ids = records.select(
        "record_id",
        F.when(imdb.rlike(r"^tt[0-9]{7,8}\z"), imdb).alias("imdb_id"),
        F.when(has_key(), movie_key()).alias("movie_id"),
        F.when(tmdb > 0, tmdb.cast("string")).alias("tmdb_id"),
    )
    known = F.coalesce(*ID_KINDS).isNotNull()
    nodes = ids.where(known).groupBy(*ID_KINDS).agg(F.min("record_id").alias("node"), F.count("*").alias("n"))
    nodes = materialise(nodes)

    held = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value")) for kind in ID_KINDS])
    holders = nodes.select("node", F.inline(held)).where("value IS NOT NULL")
    first = holders.groupBy("kind", "value").agg(F.min("node").alias("b"))
    roots = component_roots(holders.join(first, ["kind", "value"]).select(F.col("node").alias("a"), "b"))

    nodes = nodes.join(roots, "node", "left").withColumn("film_key", F.coalesce("root", "node"))
    several = [F.when(F.min(kind) != F.max(kind), F.lit(kind)) for kind in ID_KINDS]
    films = nodes.groupBy("film_key").agg(F.sum("n").alias("n_records"), F.array_compact(F.array(*several)).alias("conflicts"))
    found = nodes.select("film_key", *[F.col(kind).alias(f"node_{kind}") for kind in ID_KINDS]).join(films, "film_key")
    same = [F.col(kind).eqNullSafe(F.col(f"node_{kind}")) for kind in ID_KINDS]
    columns = ["record_id", "film_key", "n_records", "conflicts"]
    alone = ids.where(~known).select("record_id", F.col("record_id").alias("film_key"), F.lit(1).cast("long"), F.array().cast("array<string>"))
    return ids.where(known).join(found, same).select(columns).union(alone)


def _usable_fields() -> dict[str, tuple[Column, Column]]:
    """Each merged field with its value and whether a submission's value can be used."""
    title, synopsis = (collapse_whitespace(F.col(name)) for name in ("title", "synopsis"))
    runtime, budget, revenue = (F.col(f"metadata.{name}") for name in ("runtime", "budget", "revenue"))
    hollow = F.lit(False)
    for phrase in NO_SYNOPSIS:
        hollow = hollow | F.lower(synopsis).contains(phrase)
    return {
        "title": (title, F.length(title).between(1, 500) & ~F.lower(title).isin(*NO_TITLE)),
        "synopsis": (synopsis, F.length(synopsis).between(50, 5000) & ~hollow),
        "release_year": (F.col("release_year"), F.col("release_year").between(1895, 2030)),
        "genres": (F.col("genres"), F.exists("genres", lambda g: F.trim(g) != "")),
        "runtime": (runtime, runtime.between(1, 500)),
        "budget": (budget, budget > 0),
        "revenue": (revenue, revenue > 0),
    }


def merged_film_records(records: DataFrame) -> DataFrame:
    """One record per movie id with the newest usable value of every field, and where each comes from.

    All fields are picked in one aggregation that combines inside each task, so it doesn't
    matter how many submissions a film has.
    """
    newest = lambda value, usable: F.max(F.when(usable, F.struct("submitted_at", "record_id", value.alias("value"))))
    fields = _usable_fields()
    merged = records.where(has_key()).groupBy(movie_key().alias("movie_id")).agg(*[newest(*field).alias(name) for name, field in fields.items()])
    origins = F.array(*[F.struct(F.lit(name), F.col(name).record_id.alias("origin")) for name in fields])
    origins = F.map_from_entries(F.filter(origins, lambda o: o.origin.isNotNull()))
    return merged.select("movie_id", *[F.col(name).value.alias(name) for name in fields], origins.alias("origins"))


def _text(c: Column) -> Column:
    return F.when(F.trim(c) != "", F.trim(c))


def _number(c: Column) -> Column:
    return F.when(c > 0, c.cast("string"))


def _names(c: Column) -> Column:
    names = F.filter(F.transform(c, lambda name: F.trim(name)), lambda name: name != "")
    return _text(F.array_join(F.array_sort(F.array_distinct(names)), ", "))


def catalog_api_conflicts(records: DataFrame, details: DataFrame) -> DataFrame:
    """(movie_id, field, catalog_value, api_value, finding): where a current record and its film's newest details differ.

    A field that only one side fills is a finding too. Records whose film was never
    fetched get a single row for the field 'film'.
    """
    items = current_items(records, "title", "release_year", "genres", "metadata").where("metadata.tmdb_id > 0")
    wanted = ["title", "imdb_id", "original_language", "origin_country", "release_date", "runtime", "budget", "revenue", "genres"]
    films = latest_details(details, wanted).select("api_id", F.struct(*wanted).alias("film"))
    film, own = F.col("film"), F.col("metadata")
    sides = {
        "title": (_text(F.col("title")), _text(film.title)),
        "imdb_id": (_text(own.imdb_id), _text(film.imdb_id)),
        "language": (_text(own.original_language), _text(film.original_language)),
        "country": (_text(own.origin_country), _text(F.get(film.origin_country, F.lit(0)))),
        "release_year": (_number(F.col("release_year")), _number(year_of(film.release_date))),
        "runtime": (_number(own.runtime), _number(film.runtime)),
        "budget": (_number(own.budget), _number(film.budget)),
        "revenue": (_number(own.revenue), _number(film.revenue)),
        "genres": (_names(F.col("genres")), _names(film.genres["name"])),
    }
    row = lambda field, catalog, api: F.struct(F.lit(field).alias("field"), catalog.alias("catalog_value"), api.alias("api_value"))
    compared = F.array(*[row(name, *values) for name, values in sides.items()])
    differing = F.filter(compared, lambda x: ~x.catalog_value.eqNullSafe(x.api_value))
    nothing = F.lit(None).cast("string")
    rows = F.when(F.col("api_id").isNull(), F.array(row("film", nothing, nothing))).otherwise(differing)
    found = items.join(films, items["metadata.tmdb_id"] == films["api_id"], "left").select("movie_id", F.inline(rows))
    finding = F.when(F.col("api_value").isNull(), "catalog_only").when(F.col("catalog_value").isNull(), "api_only").otherwise("differs")
    return found.withColumn("finding", finding)
