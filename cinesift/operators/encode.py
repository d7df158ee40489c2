"""Categorical encodings: a sorted dense index of values and one-hot columns
against a fitted category list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.operators.dimensions import with_single_row
from cinesift.operators.numbering import number_rows


def category_index(items: DataFrame, value: Column) -> DataFrame:
    """(value, index, n): distinct non-null values in code-point order, indexed from 0.

    The values are numbered by ranges of their order, so no task sorts them all.
    """
    counts = items.select(value.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return number_rows(counts, ["value"], "index").select("value", F.col("index").cast("int").alias("index"), "n")


def one_hot(items: DataFrame, value: Column, index: DataFrame) -> DataFrame:
    """(movie_id, category, value): 1.0 where the item's value equals the category, else 0.0.

    ``index`` is a ``category_index``. Its values reach the items as one scalar
    subquery, so there is no join and nothing passes through the driver. A value
    outside the index gives zeros only.
    """
    fitted = index.agg(F.array_sort(F.collect_list("value")).alias("_categories"))
    cells = with_single_row(items.select("movie_id", value.alias("_value")), fitted)
    cells = cells.select("movie_id", "_value", F.explode("_categories").alias("category"))
    return cells.select("movie_id", "category", F.coalesce((F.col("_value") == F.col("category")).cast("double"), F.lit(0.0)).alias("value"))


def fit_labels(items: DataFrame, values: Column) -> DataFrame:
    """(value, index): the distinct non-null values of a list column, numbered in code-point order."""
    distinct = items.select(F.explode(values).alias("value")).where("value IS NOT NULL").distinct()
    return number_rows(distinct, ["value"], "index").withColumn("index", F.col("index").cast("int"))


def encode_labels(items: DataFrame, values: Column, fitted: DataFrame) -> DataFrame:
    """(movie_id, indices, n_values): the ascending indices of each item's values in a saved fit.

    Values that the fit doesn't know are ignored; items without a known value get no index.
    """
    known = items.select("movie_id", F.explode(values).alias("value")).join(fitted, "value").groupBy("movie_id").agg(F.sort_array(F.collect_set("index")).alias("indices"))
    encoded = items.select("movie_id").join(known, "movie_id", "left")
    indices = F.coalesce("indices", F.array().cast("array<int>")).alias("indices")
    return encoded.select("movie_id", indices, F.lit(fitted.count()).cast("long").alias("n_values"))
