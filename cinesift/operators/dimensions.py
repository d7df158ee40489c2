"""Diversity dimensions of catalog items as one long (dimension, category) frame.

All distributions share a single ``explode`` over the items, so one scan and one
partial aggregation serve genre, language, country and decade at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.sources.records import current_items


def dimension_columns() -> list[Column]:
    """Columns of a current record that the diversity dimensions read."""
    return [
        F.col("genres"),
        F.col("metadata.original_language").alias("language"),
        F.col("metadata.origin_country").alias("country"),
        F.col("release_year"),
    ]


DIMENSIONS = ("genre", "language", "country", "decade")
ITEMS_MARKER = "_items"

_PAIR = "array<struct<dimension:string,category:string>>"


def item_genres(col: str = "genres") -> Column:
    """Trimmed genre names of an item, case kept, repeats counted once."""
    return F.array_distinct(
        F.filter(F.transform(F.coalesce(F.col(col), F.array().cast("array<string>")), lambda g: F.trim(g)), lambda g: g.isNotNull())
    )


def decade_of(year: Column) -> Column:
    return (F.floor(year / 10) * 10).cast("int")


def decade_label(year: Column) -> Column:
    return F.concat(decade_of(year).cast("string"), F.lit("s"))


def catalog_items(records: DataFrame) -> DataFrame:
    """Current items with the columns the dimensions need."""
    return current_items(records, *dimension_columns())


def dimension_values(items: DataFrame, with_marker: bool = False, by: tuple[str, ...] = ("movie_id",)) -> DataFrame:
    """(movie_id, dimension, category) rows: one per item and category; ``by`` names other columns to keep.

    Language defaults to 'en', country to 'US'; items without a year have no
    decade. With ``with_marker`` every item also yields one marker row, so the
    item count travels with the same aggregation.
    """
    pair = lambda d, c: F.struct(F.lit(d).alias("dimension"), c.alias("category"))
    scalars = F.filter(
        F.array(
            pair("language", F.coalesce(F.col("language"), F.lit("en"))),
            pair("country", F.coalesce(F.col("country"), F.lit("US"))),
            pair("decade", decade_label(F.col("release_year"))),
            pair(ITEMS_MARKER, F.when(F.lit(with_marker), F.lit("")))
        ),
        lambda x: x["category"].isNotNull(),
    )
    genres = F.transform(item_genres(), lambda g: pair("genre", g))
    return items.select(*by, F.explode(F.concat(genres, scalars)).alias("d")).select(*by, "d.dimension", "d.category")


def category_counts(items: DataFrame, with_marker: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """(dimension, category, n): item-category instances per category, in each group of ``by``."""
    return (
        dimension_values(items, with_marker, by)
        .groupBy(*by, "dimension", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate runs once as a scalar subquery and its values are read as
    constants by every row: no join, no shuffle of ``df``.
    """
    cols = one_row.columns
    value = one_row.select(F.struct(*[F.col(c) for c in cols]).alias("_one")).scalar()
    return df.withColumn("_one", value).select(*[F.col(c) for c in df.columns], *[F.col("_one")[c].alias(c) for c in cols])
