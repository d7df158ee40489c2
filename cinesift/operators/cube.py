"""Catalog figures for all combinations of the diversity dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.operators.dimensions import decade_label, item_genres

FIGURES = ("n_items", "ratings", "rated", "women", "gendered")


def catalog_cube(items: DataFrame) -> DataFrame:
    """Items, mean rating and share of women in the cast by genre, country, language and decade, with all subtotals.

    Each item adds one row per genre and one that stands for all genres, so no total counts it
    twice. These rows are summed for the combinations that occur; only the sums are then
    spread over the subtotals of the other dimensions.
    """
    genders = F.filter(F.transform("cast", lambda person: F.lower(F.trim(person.gender))), lambda gender: gender.isNotNull())
    figures = [
        F.lit(1).alias("n_items"),
        F.col("ratings.average").alias("ratings"),
        F.col("ratings.average").isNotNull().cast("int").alias("rated"),
        F.size(F.filter(genders, lambda gender: gender == "female")).alias("women"),
        F.size(genders).alias("gendered"),
    ]
    genres = F.concat(F.array(F.lit(None).cast("string")), item_genres())
    sums = [F.sum(name).alias(name) for name in FIGURES]
    dimensions = [
        F.coalesce("country", F.lit("US")).alias("country"),
        F.coalesce("language", F.lit("en")).alias("language"),
        decade_label(F.col("release_year")).alias("decade"),
    ]
    cells = items.select(F.explode(genres).alias("genre"), *dimensions, *figures).groupBy("genre", "country", "language", "decade").agg(*sums)

    # the genre is kept in every grouping set: its subtotal is already there
    by = ["country", "language", "decade"]
    sets = [["genre", *[name for i, name in enumerate(by) if chosen >> i & 1]] for chosen in range(2 ** len(by))]
    totals = cells.groupingSets(sets, "genre", *by).agg(*sums, F.grouping("decade").alias("all_decades"))
    return totals.where("all_decades = 1 OR decade IS NOT NULL").select(
        "genre", *by, "n_items", F.try_divide("ratings", "rated").alias("mean_rating"), F.try_divide("women", "gendered").alias("female_share")
    )
