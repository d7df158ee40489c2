"""Stratified train/test split by first genre with exact per-stratum quotas.

Quotas: each stratum gets floor(test_size * size) test items, and the
remaining ceil(test_size * N) - sum(floors) go one each to the strata with the
largest fractional parts (largest remainder). So every stratum is within one
of its exact share and the total is exactly ceil(test_size * N).

Which items: items are ordered inside a stratum by a seeded hash of the
movie id. To avoid sorting a whole (possibly huge) stratum in one task, the
hash also picks one of 1024 buckets; bucket counts locate the bucket where
the quota ends, and only that bucket is ranked item by item.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.operators.dimensions import with_single_row

BUCKETS = 1024


def stratified_split(items: DataFrame, test_size: float = 0.2, seed: int = 42, min_items_to_stratify: int = 11) -> DataFrame:
    first = F.trim(F.try_element_at(F.col("genres"), F.lit(1)))
    base = items.select("movie_id", F.coalesce(F.nullif(first, F.lit("")), F.lit("Other")).alias("s0"))
    sizes = base.groupBy("s0").agg(F.count(F.lit(1)).alias("n0"))
    strat = base.join(sizes, "s0").select(
        "movie_id", F.when(F.col("n0") < 2, F.lit("Other")).otherwise(F.col("s0")).alias("stratum")
    )
    total = strat.agg(F.count(F.lit(1)).alias("N"))
    group = F.when(F.col("N") >= min_items_to_stratify, F.col("stratum")).otherwise(F.lit("*"))
    h = F.xxhash64(F.col("movie_id"), F.lit(seed))
    keyed = with_single_row(strat, total).select(
        "movie_id", "stratum", group.alias("grp"), h.alias("h"), F.pmod(h, F.lit(BUCKETS)).alias("b"), "N"
    )
    per_grp = keyed.groupBy("grp").agg(F.count(F.lit(1)).alias("size"), F.max("N").alias("N"))
    exact = F.col("size") * test_size
    quotas = per_grp.select("grp", "size", "N", F.floor(exact).alias("fl"), (exact - F.floor(exact)).alias("frac"))
    order = Window.orderBy(F.desc("frac"), "grp")
    quotas = quotas.withColumn("_rank", F.row_number().over(order)).withColumn(
        "_extra", F.ceil(F.col("N") * test_size - 1e-9) - F.sum("fl").over(Window.partitionBy())
    ).select("grp", (F.col("fl") + F.when(F.col("_rank") <= F.col("_extra"), 1).otherwise(0)).alias("q"))
    bucket_counts = keyed.groupBy("grp", "b").agg(F.count(F.lit(1)).alias("c"))
    cum = Window.partitionBy("grp").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    bounds = bucket_counts.withColumn("before", F.coalesce(F.sum("c").over(cum), F.lit(0))).join(quotas, "grp")
    j = keyed.join(bounds.select("grp", "b", "before", "c", "q"), ["grp", "b"])
    in_bucket = Window.partitionBy("grp", "b").orderBy("h", "movie_id")
    r = F.col("before") + F.row_number().over(in_bucket)
    return j.select("movie_id", "stratum", F.when(r <= F.col("q"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def expected_test_total(n: int, test_size: float = 0.2) -> int:
    return math.ceil(n * test_size - 1e-9)
