"""Diversity indices over category counts: Shannon, Simpson, Gini, legacy
concentration and a normalised 0..1 score, plus distributions and top-k.

Input is always the small aggregated ``(dimension, category, n)`` frame, so
the windows here run over a handful of rows per dimension, never over items.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.operators.dimensions import DIMENSIONS, ITEMS_MARKER, category_counts, dimension_columns
from cinesift.session import materialise
from cinesift.sources.records import has_key, movie_key

# Richness denominators per dimension: the category count that counts as fully rich.
RICHNESS_CAP = {"country": 50, "language": 30, "genre": 20, "decade": 15}


def _dimension_frame(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(d, i) for i, d in enumerate(DIMENSIONS)], "dimension string, _ord int")


def category_distribution(items: DataFrame) -> DataFrame:
    """Count and share of each category; share over instances and over items."""
    counts = category_counts(items, with_marker=True)
    by_dim = Window.partitionBy("dimension")
    everything = Window.partitionBy()
    n_items = F.max(F.when(F.col("dimension") == ITEMS_MARKER, F.col("n"))).over(everything)
    return (
        counts.select(
            "dimension",
            "category",
            "n",
            (F.col("n") / F.sum("n").over(by_dim)).alias("share"),
            (F.col("n") / n_items).alias("items_share"),
        )
        .where(F.col("dimension") != ITEMS_MARKER)
    )


def dimension_stats(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per dimension: instances, k, Shannon, Simpson, Gini, legacy concentration, normalised score.

    Every dimension in ``DIMENSIONS`` gets a row, zero-filled when it has no instances. With
    ``by``, the figures are per group and dimension, and only of dimensions that have instances.
    """
    counts = counts.where(F.col("dimension") != ITEMS_MARKER)
    by_dim = Window.partitionBy(*by, "dimension")
    asc = Window.partitionBy(*by, "dimension").orderBy("n", "category")
    ranked = counts.select(
        *by,
        "dimension",
        "n",
        F.sum("n").over(by_dim).alias("_tot"),
        F.row_number().over(asc).alias("i"),
    )
    p = F.col("n") / F.col("_tot")
    stats = ranked.groupBy(*by, "dimension").agg(
        F.sum("n").alias("n_instances"),
        F.count(F.lit(1)).alias("k"),
        (-F.sum(p * F.log(p))).alias("_h"),
        F.sum(F.col("n") * (F.col("n") - 1)).alias("_pairs"),
        F.sum(F.col("i") * F.col("n")).alias("_ix"),
    )
    k = F.col("k")
    N = F.col("n_instances")
    shannon = F.when(k > 1, F.col("_h")).otherwise(F.lit(0.0))
    simpson = F.when(N > 1, 1 - F.col("_pairs") / (N * (N - 1))).otherwise(F.lit(0.0))
    gini = F.when(k > 1, 2 * F.col("_ix") / (k * N) - (k + 1) / k).otherwise(F.lit(0.0))
    # counts ranked descending i' = k + 1 - i, so (k + 1 - i') is the ascending rank i
    legacy = F.when(k > 1, (k + 1 - 2 * F.col("_ix")) / (k * N)).otherwise(F.lit(0.0))
    cap = F.create_map(*[x for d, m in RICHNESS_CAP.items() for x in (F.lit(d), F.lit(m))])
    evenness = F.when(k > 1, shannon / F.log(k)).otherwise(F.lit(0.0))
    richness = F.least(F.lit(1.0), k / cap[F.col("dimension")])
    score = F.when(N > 0, 0.7 * evenness + 0.3 * richness).otherwise(F.lit(0.0))
    full = stats if by else _dimension_frame(counts).join(stats, "dimension", "left").na.fill(0, ["n_instances", "k"])
    return full.select(
        *(by or ("_ord",)),
        "dimension",
        F.col("n_instances").cast("bigint").alias("n_instances"),
        F.col("k").cast("bigint").alias("k"),
        F.coalesce(shannon, F.lit(0.0)).alias("shannon"),
        F.coalesce(simpson, F.lit(0.0)).alias("simpson"),
        F.coalesce(gini, F.lit(0.0)).alias("gini"),
        F.coalesce(legacy, F.lit(0.0)).alias("legacy_gini"),
        F.coalesce(evenness, F.lit(0.0)).alias("evenness"),
        F.coalesce(F.when(N > 0, richness), F.lit(0.0)).alias("richness"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
    )


def shannon_index(items: DataFrame) -> DataFrame:
    s = dimension_stats(category_counts(items))
    return s.select("dimension", "n_instances", "k", "shannon")


def simpson_index(items: DataFrame) -> DataFrame:
    s = dimension_stats(category_counts(items))
    return s.select("dimension", "n_instances", "simpson")


def gini_index(items: DataFrame) -> DataFrame:
    s = dimension_stats(category_counts(items))
    return s.select("dimension", "k", "gini")


def legacy_concentration(items: DataFrame) -> DataFrame:
    s = dimension_stats(category_counts(items))
    return s.where(F.col("dimension") == "genre").select("k", "legacy_gini")


def normalised_diversity(items: DataFrame) -> DataFrame:
    s = dimension_stats(category_counts(items))
    return s.select("dimension", "evenness", "richness", "score")


def top_categories(items: DataFrame, k: int = 10) -> DataFrame:
    """The k most common categories per dimension (ties by name) with shares."""
    dist = category_distribution(items)
    w = Window.partitionBy("dimension").orderBy(F.desc("n"), F.asc("category"))
    return (
        dist.select("dimension", F.row_number().over(w).alias("rank"), "category", "n", "share")
        .where(F.col("rank") <= k)
    )


SCORES = tuple(f"{dimension}_score" for dimension in ("genre", "country", "language", "decade"))


def group_scores(items: DataFrame, *by: str) -> DataFrame:
    """Diversity scores, bias score and its level for each group of items.

    ``items`` has one row per item of a group: the columns ``by`` and those of the dimensions.
    A group without any value in a dimension scores 0 there. The bias score is what
    the mean of the four scores lacks to 1, but 0 where all of them are 0.
    """
    stats = dimension_stats(category_counts(items, by=by), by)
    score = lambda name: F.coalesce(F.max(F.when(F.col("dimension") == name.removesuffix("_score"), F.col("score"))), F.lit(0.0))
    groups = stats.groupBy(*by).agg(*[score(name).alias(name) for name in SCORES])
    total = sum(F.col(name) for name in SCORES)
    groups = groups.withColumn("bias_score", F.when(total == 0, 0.0).otherwise(1 - total / len(SCORES)))
    level = F.when(F.col("bias_score") > 0.8, "HIGH").when(F.col("bias_score") > 0.5, "MEDIUM").otherwise("LOW")
    return groups.withColumn("level", level)


def source_scorecard(records: DataFrame) -> DataFrame:
    """How diverse the current records of each submission source are, all sources in one pass."""
    order, values = F.struct("submitted_at", "record_id"), F.struct(*dimension_columns())
    newest = records.where(has_key()).groupBy("source", movie_key().alias("movie_id")).agg(F.max_by(values, order).alias("v"))
    items = materialise(newest.select("source", "v.*"))
    return items.groupBy("source").agg(F.count("*").alias("n_items")).join(group_scores(items, "source"), "source")


def version_drift(records: DataFrame, before: datetime, after: datetime) -> DataFrame:
    """Counts and shares of every category in the catalog as of two instants, and how far they shifted.

    Both versions come from one pass over the records: the newest row per movie at each instant.
    """
    order, values = F.struct("submitted_at", "record_id"), F.struct(*dimension_columns())
    instants = {"before": F.lit(before), "after": F.lit(after)}
    at = lambda t: F.max_by(F.when(F.col("submitted_at") <= t, values), F.when(F.col("submitted_at") <= t, order))
    newest = records.where(has_key()).groupBy(movie_key().alias("movie_id")).agg(*[at(t).alias(name) for name, t in instants.items()])
    versions = F.explode(F.array(*[F.struct(F.lit(name).alias("version"), F.col(name).alias("v")) for name in instants])).alias("x")
    items = newest.select(versions).where("x.v IS NOT NULL").select("x.version", "x.v.*")
    n = lambda name: F.coalesce(F.sum(F.when(F.col("version") == name, F.col("n"))), F.lit(0)).alias(f"n_{name}")
    counts = category_counts(items, by=("version",)).groupBy("dimension", "category").agg(n("before"), n("after"))
    of_dimension = Window.partitionBy("dimension")
    share = lambda name: F.coalesce(F.try_divide(f"n_{name}", F.sum(f"n_{name}").over(of_dimension)), F.lit(0.0)).alias(f"share_{name}")
    shares = counts.select("*", share("before"), share("after"))
    return shares.withColumn("shift", F.sum(F.abs(F.col("share_after") - F.col("share_before"))).over(of_dimension) / 2)
