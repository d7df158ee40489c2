"""How films are tagged: keywords by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for all films, whatever their genres.
ALL = "(all)"


def keyword_vocabulary(films: DataFrame) -> DataFrame:
    """(genre, keyword, n, share): in how many films of each genre every keyword occurs.

    ``films`` has the genres and keywords of each film, as lists of structs with a name. Keywords are
    compared in lower case, with any white space as one blank. The keyword '' stands for films without any.
    """
    names = lambda c: F.filter(F.transform(F.coalesce(c, F.array()), lambda x: F.trim(x["name"])), lambda n: n != "")
    blank = lambda text: F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
    keywords = F.array_distinct(F.filter(F.transform(F.coalesce("keywords", F.array()), lambda k: blank(k["name"])), lambda k: k != ""))
    genres = F.array_distinct(F.concat(names(F.col("genres")), F.array(F.lit(ALL))))
    tagged = films.select(genres.alias("genres"), keywords.alias("keywords"))
    # a row with a null keyword for every film of a genre, so that one aggregate counts both
    keywords = F.concat(F.when(F.size("keywords") > 0, F.col("keywords")).otherwise(F.array(F.lit(""))), F.array(F.lit(None).cast("string")))
    counts = tagged.select(F.explode("genres").alias("genre"), keywords.alias("keywords")).select("genre", F.explode("keywords").alias("keyword"))
    counts = counts.groupBy("genre", "keyword").agg(F.count("*").alias("n"))
    films_of = counts.where("keyword IS NULL").select("genre", F.col("n").alias("films"))
    untagged = films_of.select("genre", F.lit("").alias("keyword"), F.lit(0).cast("long").alias("n"))
    found = counts.where("keyword IS NOT NULL").union(untagged).groupBy("genre", "keyword").agg(F.max("n").alias("n"))
    return found.join(films_of, "genre").select("genre", "keyword", "n", (F.col("n") / F.col("films")).alias("share"))
