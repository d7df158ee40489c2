"""Dataset profiles: genre coverage, geography, release years, ratings,
people, histograms and month-by-month genre diversity.

Global statistics are computed from value counts (``groupBy(value).count()``)
wherever the value domain is small (years, decades, genres), so the shuffle
carries one row per distinct value per task instead of one per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.operators.dimensions import (
    ITEMS_MARKER,
    category_counts,
    decade_label,
    decade_of,
    item_genres,
    with_single_row,
)
from cinesift.operators.diversity import dimension_stats
from cinesift.operators.quantiles import exact_quantiles
from cinesift.session import materialise


def _all() -> Window:
    """A window over the whole (already small, aggregated) frame."""
    return Window.partitionBy()


def _top(cat: str, n: str) -> Column:
    """Category with the highest count; ties go to the smallest name."""
    return F.min_by(F.col(cat), F.struct(-F.col(n), F.col(cat)))


def genre_profile(items: DataFrame) -> DataFrame:
    counts = category_counts(items, with_marker=True)
    genre = F.col("dimension") == "genre"
    tot = F.sum(F.when(genre, F.col("n"))).over(_all())
    summary = (
        counts.select("dimension", "category", "n", tot.alias("_tot"))
        .agg(
            F.coalesce(F.max(F.when(F.col("dimension") == ITEMS_MARKER, F.col("n"))), F.lit(0)).alias("n_items"),
            F.coalesce(F.sum(F.when(genre, F.col("n"))), F.lit(0)).alias("instances"),
            F.count_if(genre).alias("unique_genres"),
            F.array_sort(F.collect_list(F.when(genre & (F.col("n") / F.col("_tot") < 0.01), F.col("category")))).alias("rare"),
        )
        .withColumn("dimension", F.lit("genre"))
    )
    # one row each: the genre figures ride along as a scalar subquery, not a join
    stats = dimension_stats(counts).where(F.col("dimension") == "genre").select("shannon", "legacy_gini")
    return with_single_row(summary, stats).select(
        F.col("n_items").cast("bigint").alias("n_items"),
        F.col("instances").cast("bigint").alias("instances"),
        F.col("unique_genres").cast("bigint").alias("unique_genres"),
        (F.col("instances") / F.col("n_items")).alias("avg_per_item"),
        "rare",
        "shannon",
        "legacy_gini",
    )


def geographic_profile(items: DataFrame) -> DataFrame:
    counts = category_counts(items, with_marker=True)
    n_items = F.max(F.when(F.col("dimension") == ITEMS_MARKER, F.col("n"))).over(_all())
    c = counts.select("dimension", "category", "n", n_items.alias("_items"))
    country = F.col("dimension") == "country"
    lang = F.col("dimension") == "language"
    return c.agg(
        F.count_if(country).cast("bigint").alias("unique_countries"),
        F.count_if(lang).cast("bigint").alias("unique_languages"),
        F.min_by(F.col("category"), F.when(country, F.struct(-F.col("n"), F.col("category")))).alias("top_country"),
        F.min_by(F.col("category"), F.when(lang, F.struct(-F.col("n"), F.col("category")))).alias("top_language"),
        (F.max(F.when(country, F.col("n"))) / F.max("_items")).alias("top_country_share"),
        (F.max(F.when(lang, F.col("n"))) / F.max("_items")).alias("top_language_share"),
        (F.coalesce(F.max(F.when(country & (F.col("category") == "US"), F.col("n"))), F.lit(0)) / F.max("_items")).alias("us_share"),
        (F.coalesce(F.max(F.when(lang & (F.col("category") == "en"), F.col("n"))), F.lit(0)) / F.max("_items")).alias("en_share"),
    )


def value_counts(df: DataFrame, value: Column, name: str = "v") -> DataFrame:
    """(v, c): how many rows carry each non-null value."""
    return df.select(value.alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("c"))


def temporal_profile(items: DataFrame) -> DataFrame:
    yc = value_counts(items, F.col("release_year"), "y")
    with_mean = yc.withColumn("_mean", F.sum(F.col("y") * F.col("c")).over(_all()) / F.sum("c").over(_all()))
    stats = with_mean.agg(
        F.min("y").alias("min_year"),
        F.max("y").alias("max_year"),
        F.sum("c").alias("_n"),
        F.max("_mean").alias("mean"),
        F.percentile(F.col("y"), F.lit(0.5), F.col("c")).alias("median"),
        F.sqrt(F.sum(F.col("c") * (F.col("y") - F.col("_mean")) ** 2) / F.sum("c")).alias("std"),
        (F.coalesce(F.sum(F.when(F.col("y") >= 2000, F.col("c"))), F.lit(0)) / F.sum("c")).alias("modern_share"),
    )
    decades = (
        yc.groupBy(decade_label(F.col("y")).alias("label"))
        .agg(F.sum("c").alias("c"))
        .select("label", (F.col("c") / F.sum("c").over(_all())).alias("share"))
        .agg(F.map_from_entries(F.collect_list(F.struct("label", "share"))).alias("decades"))
    )
    return with_single_row(stats, decades).select(
        "min_year",
        "max_year",
        (F.col("max_year") - F.col("min_year")).alias("span"),
        "mean",
        "median",
        "std",
        "modern_share",
        (F.col("modern_share") > 0.7).alias("modern_biased"),
        "decades",
    )


def rating_profile(items: DataFrame) -> DataFrame:
    rated = materialise(items.select(F.col("ratings.average").alias("average"), F.col("ratings.count").alias("count")))
    a, n = F.col("average"), F.col("count")
    both = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in ("average", "count")])
    medians = exact_quantiles(rated.select(F.inline(both)), (0.5,))
    median = lambda name: F.max(F.when(F.col("feature") == name, F.col("q")[0])).alias(f"{name}_median")
    return with_single_row(rated, medians.agg(median("average"), median("count"))).agg(
        F.avg(a).alias("avg_mean"),
        F.max("average_median").alias("avg_median"),
        F.stddev_pop(a).alias("avg_std"),
        F.min(a).alias("avg_min"),
        F.max(a).alias("avg_max"),
        F.avg(n).alias("count_mean"),
        F.max("count_median").alias("count_median"),
        F.stddev_pop(n).alias("count_std"),
        F.sum(n).cast("bigint").alias("count_total"),
    )


def rating_by_genre(items: DataFrame, min_items: int = 10) -> DataFrame:
    return (
        items.select(F.explode(item_genres()).alias("genre"), F.col("ratings.average").alias("a"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("a").alias("mean_rating"))
        .where(F.col("n") >= min_items)
    )


def rating_by_decade(items: DataFrame, min_items: int = 5) -> DataFrame:
    d = decade_of(F.col("release_year"))
    return (
        items.where(d.between(1970, 2020) & F.col("ratings.average").isNotNull())
        .groupBy(d.alias("decade"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("ratings.average").alias("mean_rating"))
        .where(F.col("n") >= min_items)
    )


def histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins between min and max; the last bin is closed.

    The bounds reach all rows as a scalar subquery, so each task bins and counts its own rows.
    Every bin 0..bins-1 is listed, empty ones with n = 0.
    """
    found = materialise(values.select(F.col(col).cast("double").alias("x")).where("x IS NOT NULL"))
    bounds = found.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    framed = with_single_row(found, bounds)
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / w), F.lit(bins - 1))
    )
    binned = framed.groupBy(b.cast("int").alias("bin")).agg(F.count("*").alias("n"))
    spark = values.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return (
        with_single_row(all_bins, bounds)
        .join(binned, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * width).alias("bin_start"),
            (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_end"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def year_histogram(items: DataFrame) -> DataFrame:
    return histogram(items, "release_year")


def rating_histogram(items: DataFrame) -> DataFrame:
    return histogram(items.select(F.col("ratings.average").alias("a")), "a")


def monthly_genre_diversity(records: DataFrame) -> DataFrame:
    """Per UTC month of submission: submissions, genre instances, k, Shannon, top genre."""
    month = F.trunc(F.to_date(F.col("submitted_at")), "month")
    rows = records.select(month.alias("month"), item_genres().alias("g"))
    subs = rows.groupBy("month").agg(F.count(F.lit(1)).alias("submissions"))
    gc = rows.select("month", F.explode("g").alias("genre")).groupBy("month", "genre").agg(F.count(F.lit(1)).alias("n"))
    by_month = Window.partitionBy("month")
    p = F.col("n") / F.col("_tot")
    per = (
        gc.withColumn("_tot", F.sum("n").over(by_month))
        .groupBy("month")
        .agg(
            F.sum("n").alias("instances"),
            F.count(F.lit(1)).alias("k"),
            (-F.sum(p * F.log(p))).alias("_h"),
            _top("genre", "n").alias("top_genre"),
        )
    )
    return subs.join(per, "month", "left").select(
        "month",
        F.col("submissions").cast("bigint").alias("submissions"),
        F.coalesce(F.col("instances"), F.lit(0)).cast("bigint").alias("instances"),
        F.coalesce(F.col("k"), F.lit(0)).cast("bigint").alias("k"),
        F.when(F.col("k") > 1, F.col("_h")).otherwise(F.lit(0.0)).alias("shannon"),
        "top_genre",
    )


def people(items: DataFrame) -> DataFrame:
    """Cast and crew members of items as rows tagged with kind 'cast' / 'crew'."""
    cast = F.transform(
        F.coalesce(F.col("cast"), F.array()),
        lambda m: F.struct(F.lit("cast").alias("kind"), m["gender"].alias("gender"), m["ethnicity"].alias("ethnicity"),
                           F.lit(None).cast("string").alias("job"), m["birth_year"].alias("birth_year")),
    )
    crew = F.transform(
        F.coalesce(F.col("crew"), F.array()),
        lambda m: F.struct(F.lit("crew").alias("kind"), m["gender"].alias("gender"), F.lit(None).cast("string").alias("ethnicity"),
                           m["job"].alias("job"), m["birth_year"].alias("birth_year")),
    )
    return items.select("movie_id", "release_year", F.explode(F.concat(cast, crew)).alias("p")).select(
        "movie_id", "release_year", "p.*"
    )


def demographic_profile(items: DataFrame) -> DataFrame:
    ppl = people(items)
    attr = lambda a, v: F.struct(F.lit(a).alias("attribute"), v.alias("value"))
    values = F.filter(
        F.array(
            attr("gender", F.coalesce(F.lower(F.trim("gender")), F.lit("unknown"))),
            attr("ethnicity", F.coalesce(F.trim("ethnicity"), F.lit("unknown"))),
            attr("job", F.when(F.col("kind") == "crew", F.trim("job"))),
            attr("_people", F.lit("")),
        ),
        lambda x: x["value"].isNotNull(),
    )
    counts = (
        ppl.select("kind", F.explode(values).alias("a"))
        .groupBy("kind", "a.attribute", "a.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_kind = F.max(F.when(F.col("attribute") == "_people", F.col("n"))).over(Window.partitionBy("kind"))
    shares = counts.select(
        "kind", "attribute", "value", "n", (F.col("n") / per_kind).alias("share")
    ).where(F.col("attribute") != "_people")
    age = F.col("release_year") - F.col("birth_year")
    ages = (
        ppl.where(age.isNotNull())
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(age).alias("mean"),
            F.median(age).cast("double").alias("median"),
            F.coalesce(F.stddev_samp(age), F.lit(0.0)).alias("stdev"),
            F.min(age).cast("double").alias("min"),
            F.max(age).cast("double").alias("max"),
        )
        .select(
            "kind",
            F.lit("age").alias("attribute"),
            F.explode(
                F.array(*[F.struct(F.lit(s).alias("value"), F.col(s).alias("share")) for s in ("mean", "median", "stdev", "min", "max")])
            ).alias("s"),
            "n",
        )
        .select("kind", "attribute", "s.value", F.col("n").cast("bigint").alias("n"), "s.share")
    )
    return shares.select("kind", "attribute", "value", F.col("n").cast("bigint").alias("n"), "share").unionByName(ages)
