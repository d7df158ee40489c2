"""Exact quantiles of columns with very many distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: One over the greatest error of the estimated quantiles, as a part of all ranks.
ACCURACY = 10_000


def exact_quantiles(long: DataFrame, shares: tuple[float, ...]) -> DataFrame:
    """(feature, q): the quantiles of x per feature, interpolated between neighbouring values; nulls are skipped.

    Estimates with a bounded error first give each quantile a narrow bracket. Only the values
    within it are ranked; those on either side of it are counted. ``long`` (feature, x)
    is read three times, so pass a written table.
    """
    margin = 2 / ACCURACY
    ends = [min(max(share + side, 0.0), 1.0) for share in shares for side in (-margin, margin)]
    rows = long.where("x IS NOT NULL")
    fitted = rows.groupBy("feature").agg(F.count("*").alias("n"), F.percentile_approx("x", ends, ACCURACY).alias("ends"))
    brackets = F.array(*[
        F.struct(F.lit(i).alias("i"), F.col("ends")[2 * i].alias("low"), F.col("ends")[2 * i + 1].alias("high"), (F.lit(share) * (F.col("n") - 1)).alias("place"))
        for i, share in enumerate(shares)
    ])
    fitted = F.broadcast(fitted.select("feature", F.inline(brackets)))  # a row per feature column and quantile

    # the values on either side of a bracket are counted in one row each, which keeps the nearest of them
    side = F.when(F.col("x") < F.col("low"), -1).when(F.col("x") > F.col("high"), 1).otherwise(0)
    counts = rows.join(fitted, "feature").withColumn("side", side).groupBy("feature", "i", "place", "side", F.when(F.col("side") == 0, F.col("x"))).agg(
        F.count("*").alias("n"), F.when(F.first("side") < 0, F.max("x")).otherwise(F.min("x")).alias("value")
    )
    ranked = counts.withColumn("upto", F.sum("n").over(W.partitionBy("feature", "i").orderBy("value")))
    # ranks count from 0: the value at rank r is the first with more than r values up to it
    at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("value")))
    found = ranked.groupBy("feature", "i", "place").agg(at(F.floor("place")).alias("lower"), at(F.ceil("place")).alias("upper"))
    value = F.col("lower") + (F.col("place") - F.floor("place")) * (F.col("upper") - F.col("lower"))
    return found.groupBy("feature").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", value.alias("q")))), lambda v: v.q).alias("q"))
