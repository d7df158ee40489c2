"""Item feature engineering: genre multi-hot, era, runtime, rating and
cast/crew features, with fit/transform scalers.

Every fitted statistic (means, deviations, medians) is a one-row aggregate
attached to the items, so a feature table is one scan, one small global
aggregation and one projection.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinesift.functions import domains as dom
from cinesift.operators.dimensions import decade_of, with_single_row
from cinesift.operators.quantiles import exact_quantiles
from cinesift.session import materialise


def genre_column(name: str) -> str:
    return "genre_" + re.sub(r"[ \-]", "_", name.lower())


GENRE_DOMAIN = (*dom.STANDARD_GENRES, dom.OTHER_GENRE)
GENRE_COLUMNS = tuple(genre_column(g) for g in GENRE_DOMAIN)
DECADE_COLUMNS = ("era_pre1950", "era_1950_1979", "era_1980_1999", "era_2000_plus", "decade_std")
RUNTIME_COLUMNS = ("has_runtime", "rt_short", "rt_medium", "rt_long", "rt_very_long", "runtime_std")
RATING_COLUMNS = ("avg_std", "logcount_std", "product_std", "band_high", "band_mid", "band_low")


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(1.0)).otherwise(F.lit(0.0))


def standardise(x: str, mean: str, sd: str) -> Column:
    """(x - mean) / sd with a zero deviation treated as one."""
    s = F.when(F.col(sd) == 0, F.lit(1.0)).otherwise(F.col(sd))
    return (F.col(x) - F.col(mean)) / s


def genre_multi_hot(items: DataFrame) -> DataFrame:
    g = F.transform(F.coalesce(F.col("genres"), F.array()), lambda x: F.trim(x))
    return items.select("movie_id", *[_flag(F.array_contains(g, name)).alias(col) for name, col in zip(GENRE_DOMAIN, GENRE_COLUMNS)])


def _decade_block(mean: str, sd: str) -> list[Column]:
    d = F.col("decade")
    flag = lambda c: F.when(d.isNotNull(), _flag(c))
    return [
        flag(d < 1950).alias("era_pre1950"),
        flag((d >= 1950) & (d < 1980)).alias("era_1950_1979"),
        flag((d >= 1980) & (d < 2000)).alias("era_1980_1999"),
        flag(d >= 2000).alias("era_2000_plus"),
        standardise("decade", mean, sd).alias("decade_std"),
    ]


def decade_features(items: DataFrame) -> DataFrame:
    """Era one-hot and standardised decade; items without a year are left out."""
    base = items.select("movie_id", decade_of(F.col("release_year")).alias("decade")).where(F.col("decade").isNotNull())
    stats = base.agg(F.avg("decade").alias("_mean"), F.stddev_pop("decade").alias("_sd"))
    return with_single_row(base, stats).select("movie_id", *_decade_block("_mean", "_sd"))


def _runtime_inputs() -> list[Column]:
    r = F.col("metadata.runtime")
    has = F.coalesce(r != 0, F.lit(False))
    return [has.alias("has"), F.when(has, r.cast("double")).alias("r")]


def _runtime_stats() -> list[Column]:
    """Median of positive runtimes (120 if none) for items without one, and the mean and
    deviation after that imputation, from one pass: the figures of the known runtimes are
    merged with those of the imputed ones, which all equal the median."""
    fill = F.coalesce(F.median(F.when(F.col("r") > 0, F.col("r"))), F.lit(120.0))
    n, known = F.count(F.lit(1)), F.count("r")
    missing = n - known
    avg, var = F.coalesce(F.avg("r"), F.lit(0.0)), F.coalesce(F.var_pop("r"), F.lit(0.0))
    mean = F.try_divide(known * avg + missing * fill, n)
    constant = (F.min("r") == F.max("r")) & ((missing == 0) | (fill == F.max("r")))
    spread = F.sqrt(F.try_divide(known * (var + (avg - mean) * (avg - mean)) + missing * (fill - mean) * (fill - mean), n))
    return [fill.alias("_fill"), mean.alias("_m_v"), F.when(constant | (known == 0), 0.0).otherwise(spread).alias("_s_v")]


def _runtime_block() -> list[Column]:
    v = F.coalesce("r", "_fill")
    return [
        _flag(F.col("has")).alias("has_runtime"),
        _flag(v < 90).alias("rt_short"),
        _flag((v >= 90) & (v < 120)).alias("rt_medium"),
        _flag((v >= 120) & (v < 180)).alias("rt_long"),
        _flag(v >= 180).alias("rt_very_long"),
        F.when(F.col("_s_v") == 0, 0.0).otherwise(F.try_divide(v - F.col("_m_v"), "_s_v")).alias("runtime_std"),
    ]


def runtime_features(items: DataFrame) -> DataFrame:
    """Runtime imputed with the median of positive runtimes (120 if none), binned and standardised."""
    base = items.select("movie_id", *_runtime_inputs())
    return with_single_row(base, base.agg(*_runtime_stats())).select("movie_id", *_runtime_block())


def _rating_inputs() -> list[Column]:
    a = F.coalesce(F.col("ratings.average"), F.lit(0.0))
    logs = F.log1p(F.greatest(F.coalesce(F.col("ratings.count"), F.lit(0)), F.lit(0)))
    return [a.alias("a"), logs.alias("l"), (a * logs).alias("p")]


def _moments(*columns: str) -> list[Column]:
    """Mean ``_m_<column>`` and population deviation ``_s_<column>`` of each column."""
    return [f(c).alias(f"_{k}_{c}") for c in columns for k, f in (("m", F.avg), ("s", F.stddev_pop))]


def _rating_block() -> list[Column]:
    return [
        standardise("a", "_m_a", "_s_a").alias("avg_std"),
        standardise("l", "_m_l", "_s_l").alias("logcount_std"),
        standardise("p", "_m_p", "_s_p").alias("product_std"),
        _flag(F.col("a") >= 8).alias("band_high"),
        _flag((F.col("a") >= 6) & (F.col("a") < 8)).alias("band_mid"),
        _flag(F.col("a") < 6).alias("band_low"),
    ]


def rating_features(items: DataFrame) -> DataFrame:
    """Standardised average, log count and their product, and rating bands."""
    base = items.select("movie_id", *_rating_inputs())
    return with_single_row(base, base.agg(*_moments("a", "l", "p"))).select("movie_id", *_rating_block())


CAST_CREW_COLUMNS = (
    "n_cast", "n_crew", "cast_mean_age", "cast_female_share", "cast_known", "crew_mean_age", "crew_female_share", "crew_known",
)


def cast_crew_figures(reference_year: int = 2024) -> dict[str, Column]:
    """Per item, by name: size of cast and crew, and for each its mean age against a fixed year
    (35 where no birth year is known), the female share among members with a gender (0.5 where
    none has one) and the share of members with a birth year or gender. Without members, age
    and known share are 0."""
    out = {f"n_{kind}": F.size(F.coalesce(F.col(kind), F.array())).cast("double") for kind in ("cast", "crew")}
    for kind in ("cast", "crew"):
        people = F.coalesce(F.col(kind), F.array())
        born = lambda m: F.coalesce(m["birth_year"] != 0, F.lit(False))
        sexed = lambda m: F.coalesce(F.trim(m["gender"]) != "", F.lit(False))
        ages = F.transform(F.filter(people, born), lambda m: F.lit(reference_year) - m["birth_year"])
        genders = F.transform(F.filter(people, sexed), lambda m: F.lower(F.trim(m["gender"])))
        share = lambda part, whole, default: F.coalesce(F.try_divide(F.size(part), F.size(whole)), F.lit(default))
        age = F.coalesce(F.try_divide(F.aggregate(ages, F.lit(0.0), lambda a, x: a + x), F.size(ages)), F.lit(35.0))
        out[f"{kind}_mean_age"] = F.when(F.size(people) == 0, 0.0).otherwise(age)
        out[f"{kind}_female_share"] = share(F.filter(genders, lambda g: g == "female"), genders, 0.5)
        out[f"{kind}_known"] = share(F.filter(people, lambda m: born(m) | sexed(m)), people, 0.0)
    return out


def cast_crew_features(items: DataFrame, reference_year: int = 2024) -> DataFrame:
    """The eight cast and crew figures of each item, standardised."""
    figures = cast_crew_figures(reference_year)
    raw = items.select("movie_id", *[figures[c].alias(c) for c in CAST_CREW_COLUMNS])
    return with_single_row(raw, raw.agg(*_moments(*CAST_CREW_COLUMNS))).select(
        "movie_id", *[standardise(c, f"_m_{c}", f"_s_{c}").alias(c) for c in CAST_CREW_COLUMNS]
    )


# ---------------------------------------------------------------- numeric inputs and scalers

NUMERIC_FEATURES = ("runtime", "budget", "revenue", "rating", "votes", "popularity", "n_cast", "n_crew")


def numeric_columns() -> list[Column]:
    return [
        F.col("metadata.runtime").cast("double").alias("runtime"),
        F.col("metadata.budget").cast("double").alias("budget"),
        F.col("metadata.revenue").cast("double").alias("revenue"),
        F.col("ratings.average").cast("double").alias("rating"),
        F.col("ratings.count").cast("double").alias("votes"),
        F.col("metadata.popularity").cast("double").alias("popularity"),
        F.size("cast").cast("double").alias("n_cast"),
        F.size("crew").cast("double").alias("n_crew"),
    ]


def numeric_inputs(items: DataFrame) -> DataFrame:
    """(movie_id, feature, x): the eight numeric inputs in long form."""
    wide = items.select("movie_id", *numeric_columns())
    return wide.select(
        "movie_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x")) for c in NUMERIC_FEATURES])).alias("f"),
    ).select("movie_id", "f.feature", "f.x")


def fit_standard(long: DataFrame) -> DataFrame:
    """(feature, mean, sd): population deviation over non-null values, 0 replaced by 1."""
    return long.groupBy("feature").agg(
        F.avg("x").alias("mean"),
        F.when(F.stddev_pop("x") == 0, F.lit(1.0)).otherwise(F.stddev_pop("x")).alias("sd"),
    )


def fit_min_max(long: DataFrame) -> DataFrame:
    return long.groupBy("feature").agg(F.min("x").alias("min"), F.max("x").alias("max"))


def fit_robust(long: DataFrame) -> DataFrame:
    """(feature, median, q1, q3, iqr) with linear interpolation; iqr 0 replaced by 1."""
    p = exact_quantiles(long, (0.25, 0.5, 0.75))
    iqr = p["q"][2] - p["q"][0]
    return p.select("feature", p["q"][1].alias("median"), p["q"][0].alias("q1"), p["q"][2].alias("q3"),
                    F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"))


def _apply(long: DataFrame, params: DataFrame, value: Column) -> DataFrame:
    # the parameter table has one row per feature column, so broadcasting it is bounded
    return long.join(F.broadcast(params), "feature").select("movie_id", "feature", value.alias("value"))


def transform_standard(long: DataFrame, params: DataFrame) -> DataFrame:
    return _apply(long, params, (F.col("x") - F.col("mean")) / F.col("sd"))


def transform_min_max(long: DataFrame, params: DataFrame) -> DataFrame:
    rng = F.col("max") - F.col("min")
    return _apply(long, params, F.when(F.col("x").isNull(), F.lit(None)).when(rng == 0, F.lit(0.0)).otherwise((F.col("x") - F.col("min")) / rng))


def transform_robust(long: DataFrame, params: DataFrame) -> DataFrame:
    return _apply(long, params, (F.col("x") - F.col("median")) / F.col("iqr"))


# Default scaler per feature-name prefix for group scaling.
DEFAULT_GROUP_SCALERS = {
    "text_": "standard",
    "genre_": "minmax",
    "runtime_": "standard",
    "rating_": "standard",
    "cast_": "robust",
    "crew_": "robust",
}


def scale_by_prefix(long: DataFrame, group_scalers: dict[str, str] | None = None) -> DataFrame:
    """(movie_id, feature, value): each feature scaled by the scaler of its name prefix.

    Scalers are fitted per feature column over the rows of ``long``, all in one
    pass; when several prefixes match, the last one listed wins; features matching
    no prefix pass through unchanged.
    """
    groups = DEFAULT_GROUP_SCALERS if group_scalers is None else group_scalers
    kind = F.lit(None).cast("string")
    for prefix, scaler in groups.items():
        kind = F.when(F.col("feature").startswith(prefix), F.lit(scaler)).otherwise(kind)
    robust = F.percentile(F.when(F.col("kind") == "robust", F.col("x")), [0.25, 0.5, 0.75])
    fitted = long.withColumn("kind", kind).where(F.col("kind").isNotNull()).groupBy("feature", "kind").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi"), robust.alias("q")
    )
    choose = lambda standard, minmax, other: (
        F.when(F.col("kind") == "standard", standard).when(F.col("kind") == "minmax", minmax).otherwise(other)
    )
    q = F.col("q")
    width = choose(F.col("sd"), F.col("hi") - F.col("lo"), q[2] - q[0])
    params = fitted.select(
        "feature", "kind", choose(F.col("mean"), F.col("lo"), q[1]).alias("centre"), F.when(width == 0, 1.0).otherwise(width).alias("width")
    )
    scaled = F.when(F.col("kind").isNull(), F.col("x")).otherwise((F.col("x") - F.col("centre")) / F.col("width"))
    # one row of parameters per feature column
    return long.join(F.broadcast(params), "feature", "left").select("movie_id", "feature", scaled.alias("value"))


def group_inputs(items: DataFrame) -> DataFrame:
    """(movie_id, feature, x): unscaled item features, named by the prefixes of their groups."""
    genres = F.transform(F.coalesce(F.col("genres"), F.array()), lambda g: F.trim(g))
    figures = {col: _flag(F.array_contains(genres, name)) for name, col in zip(GENRE_DOMAIN, GENRE_COLUMNS)}
    figures |= {"runtime_minutes": F.col("metadata.runtime"), "rating_average": F.col("ratings.average"), "rating_count": F.col("ratings.count")}
    figures |= {{"n_cast": "cast_size", "n_crew": "crew_size"}.get(name, name): c for name, c in cast_crew_figures().items()}
    figures["release_year"] = F.col("release_year")
    cells = F.array(*[F.struct(F.lit(name).alias("feature"), c.cast("double").alias("x")) for name, c in figures.items()])
    return items.select("movie_id", F.inline(cells))


def variance_threshold(long: DataFrame, t: float = 0.0) -> DataFrame:
    v = long.groupBy("feature").agg(F.var_pop("x").alias("variance"))
    return v.select("feature", "variance", F.coalesce(F.col("variance") > t, F.lit(False)).alias("kept"))


def rating_band(a: Column) -> Column:
    return F.when(a >= 8, "high").when(a >= 6, "mid").when(a.isNotNull(), "low")


def anova_k_best(items: DataFrame, k: int = 5) -> DataFrame:
    """One-way ANOVA F of each numeric feature against the rating band; keep the best k."""
    wide = items.select("movie_id", rating_band(F.col("ratings.average")).alias("label"), *numeric_columns()).where(
        F.col("label").isNotNull()
    )
    long = wide.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(0.0)).alias("x")) for c in NUMERIC_FEATURES])).alias("f"),
    ).select("label", "f.feature", "f.x")
    g = long.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("ss"),
        F.min("x").alias("lo"), F.max("x").alias("hi"),
    )
    from pyspark.sql import Window

    per = Window.partitionBy("feature")
    g = g.withColumn("_tn", F.sum("n").over(per)).withColumn("_ts", F.sum("s").over(per)).withColumn("_k", F.count(F.lit(1)).over(per))
    mean_g = F.col("s") / F.col("n")
    grand = F.col("_ts") / F.col("_tn")
    stats = g.groupBy("feature").agg(
        F.sum(F.col("n") * (mean_g - grand) ** 2).alias("ssb"),
        F.sum(F.col("ss") - F.col("n") * mean_g * mean_g).alias("ssw"),
        F.max("_tn").alias("_tn"),
        F.max("_k").alias("_k"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    msb = F.try_divide(F.col("ssb"), F.col("_k") - 1)
    msw = F.try_divide(F.col("ssw"), F.col("_tn") - F.col("_k"))
    f = F.when(F.col("lo") != F.col("hi"), F.try_divide(msb, msw))
    scored = stats.select("feature", f.alias("f_stat"))
    w = Window.orderBy(F.col("f_stat").desc_nulls_last(), F.col("feature"))
    return scored.select("feature", "f_stat", F.row_number().over(w).cast("int").alias("rank")).withColumn(
        "kept", F.col("rank") <= k
    )


def mutual_info_k_best(items: DataFrame, k: int = 5, bins: int = 10) -> DataFrame:
    """Mutual information (nats) between each numeric feature, cut into quantile
    bins, and the rating band; keep the best k.

    Bin edges come from ``percentile_approx`` per feature (a bounded sketch),
    then MI is a plug-in estimate from (bin, band) counts.
    """
    wide = items.select("movie_id", rating_band(F.col("ratings.average")).alias("label"), *numeric_columns()).where(
        F.col("label").isNotNull()
    )
    long = wide.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(0.0)).alias("x")) for c in NUMERIC_FEATURES])).alias("f"),
    ).select("label", "f.feature", "f.x")
    qs = [i / bins for i in range(1, bins)]
    edges = long.groupBy("feature").agg(F.percentile_approx("x", qs, 10000).alias("edges"))
    binned = long.join(F.broadcast(edges), "feature").select(
        "feature", "label", F.size(F.filter("edges", lambda e: e < F.col("x"))).alias("bin")
    )
    joint = binned.groupBy("feature", "bin", "label").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window

    per = Window.partitionBy("feature")
    j = (
        joint.withColumn("_tn", F.sum("n").over(per))
        .withColumn("nb", F.sum("n").over(Window.partitionBy("feature", "bin")))
        .withColumn("nl", F.sum("n").over(Window.partitionBy("feature", "label")))
    )
    mi = j.groupBy("feature").agg(
        F.sum((F.col("n") / F.col("_tn")) * F.log((F.col("n") * F.col("_tn")) / (F.col("nb") * F.col("nl")))).alias("mi")
    )
    w = Window.orderBy(F.col("mi").desc(), F.col("feature"))
    return mi.select("feature", "mi", F.row_number().over(w).cast("int").alias("rank")).withColumn("kept", F.col("rank") <= k)


def correlation_pairs(items: DataFrame, t: float = 0.9) -> DataFrame:
    """Pairs of numeric features with |Pearson r| above ``t``, strongest first.

    All 28 correlations come from one aggregation pass over the items. A column without
    variation gives no pair.
    """
    wide = items.select(*numeric_columns())
    pairs = [(a, b) for i, a in enumerate(sorted(NUMERIC_FEATURES)) for b in sorted(NUMERIC_FEATURES)[i + 1:]]
    both = lambda f, a, b: f(F.when(F.col(b).isNotNull(), F.col(a)))  # over rows that have both values
    spread = lambda a, b: both(F.stddev_pop, a, b) * both(F.stddev_pop, b, a)
    row = wide.agg(*[F.try_divide(F.covar_pop(a, b), spread(a, b)).alias(f"{a}__{b}") for a, b in pairs])
    long = row.select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"{a}__{b}").alias("r")) for a, b in pairs])).alias("p")
    ).select("p.*")
    return long.where(F.abs("r") > t).orderBy(F.abs("r").desc(), "feature_a", "feature_b")


def pca_projection(items: DataFrame, c: int = 3) -> DataFrame:
    """Projection of standardised numeric features on the top ``c`` principal components.

    Means, deviations and the covariance matrix come from two aggregation
    passes over a written copy of the features; only the 8x8 eigen-decomposition runs on
    the driver; the projection is a distributed projection with literal coefficients.
    """
    import numpy as np

    wide = materialise(items.select("movie_id", *numeric_columns()))
    fit = wide.agg(*[x for col in NUMERIC_FEATURES for x in (F.avg(col).alias(f"m_{col}"), F.stddev_pop(col).alias(f"s_{col}"))]).first()

    def z(col):
        sd = fit[f"s_{col}"]
        sd = 1.0 if (sd is None or sd == 0) else sd
        mean = fit[f"m_{col}"] or 0.0
        return F.coalesce((F.col(col) - F.lit(mean)) / F.lit(sd), F.lit(0.0))

    zs = wide.select("movie_id", *[z(col).alias(col) for col in NUMERIC_FEATURES])
    cols = list(NUMERIC_FEATURES)
    mom = zs.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(a).alias(f"m_{a}") for a in cols],
        *[F.avg(F.col(a) * F.col(b)).alias(f"p_{a}_{b}") for i, a in enumerate(cols) for b in cols[i:]],
    ).first()
    d = len(cols)
    mean = np.array([mom[f"m_{a}"] or 0.0 for a in cols])
    cov = np.zeros((d, d))
    for i, a in enumerate(cols):
        for j in range(i, d):
            v = (mom[f"p_{a}_{cols[j]}"] or 0.0) - mean[i] * mean[j]
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:c]
    total = float(vals.sum()) if vals.sum() > 0 else 1.0
    explained = [float(max(vals[i], 0.0) / total) for i in order]
    comps = [
        sum((F.col(a) - F.lit(float(mean[k]))) * F.lit(float(vecs[k, i])) for k, a in enumerate(cols))
        for i in order
    ]
    return zs.select("movie_id", F.array(*comps).alias("pc"), F.array(*[F.lit(e) for e in explained]).alias("explained"))


# ---------------------------------------------------------------- assembled export table

EXPORT_FEATURES = (*GENRE_COLUMNS, *DECADE_COLUMNS, *RUNTIME_COLUMNS, *RATING_COLUMNS)

# Feature descriptions by exact name, then by name prefix (first match in this order).
FEATURE_DESCRIPTIONS = {
    "decade_std": "Standardised release decade",
    "has_runtime": "Runtime was known (1) or imputed (0)",
    "runtime_std": "Standardised runtime in minutes",
    "avg_std": "Standardised average rating",
    "logcount_std": "Standardised log(1 + rating count)",
    "product_std": "Standardised average rating times log count",
}
FEATURE_PREFIXES = (
    ("genre_", "genre", "Genre indicator: "),
    ("era_", "temporal", "Release era indicator: "),
    ("decade", "temporal", "Release decade feature: "),
    ("rt_", "runtime", "Runtime bin: "),
    ("runtime", "runtime", "Runtime feature: "),
    ("has_runtime", "runtime", "Runtime feature: "),
    ("band_", "rating", "Rating band: "),
    ("avg_", "rating", "Rating feature: "),
    ("logcount", "rating", "Rating feature: "),
    ("product", "rating", "Rating feature: "),
    ("n_cast", "cast_crew", "Cast and crew feature: "),
    ("n_crew", "cast_crew", "Cast and crew feature: "),
    ("cast_", "cast_crew", "Cast and crew feature: "),
    ("crew_", "cast_crew", "Cast and crew feature: "),
    ("tfidf_", "text", "Text term weight: "),
)


def feature_catalog(spark, names: tuple[str, ...] = EXPORT_FEATURES) -> DataFrame:
    """(position, name, category, description) of the exported features."""
    rows = []
    for i, n in enumerate(names):
        cat, desc = "other", f"Feature: {n}"
        for prefix, c, text in FEATURE_PREFIXES:
            if n.startswith(prefix):
                cat, desc = c, text + n[len(prefix):].replace("_", " ").strip()
                break
        rows.append((i, n, cat, FEATURE_DESCRIPTIONS.get(n, desc)))
    return spark.createDataFrame(rows, "position int, name string, category string, description string")


def assembled_features(items: DataFrame) -> DataFrame:
    """(movie_id, title, release_year, features): the four feature blocks in order.

    All fitted figures come from one aggregate, and the features from one projection.
    """
    genres = F.transform(F.coalesce(F.col("genres"), F.array()), lambda x: F.trim(x))
    base = items.select(
        "movie_id", F.trim("title").alias("title"), "release_year", genres.alias("genres"),
        decade_of(F.col("release_year")).alias("decade"), *_runtime_inputs(), *_rating_inputs(),
    )
    flags = [_flag(F.array_contains("genres", name)).alias(col) for name, col in zip(GENRE_DOMAIN, GENRE_COLUMNS)]
    wide = with_single_row(base, base.agg(*_moments("decade", "a", "l", "p"), *_runtime_stats())).select(
        "movie_id", "title", "release_year", *flags, *_decade_block("_m_decade", "_s_decade"), *_runtime_block(), *_rating_block()
    )
    return wide.select("movie_id", "title", "release_year", F.array(*[F.col(c).cast("double") for c in EXPORT_FEATURES]).alias("features"))


def export_features(table: DataFrame, out_dir: str) -> DataFrame:
    """Write the feature table below ``out_dir`` as Parquet, CSV (one column per feature) and
    JSON lines, with a table of feature names and categories; return the Parquet copy."""
    out, spark = out_dir.rstrip("/"), table.sparkSession
    table.write.parquet(f"{out}/parquet")
    written = spark.read.parquet(f"{out}/parquet")
    wide = written.select("movie_id", "title", "release_year", *[F.col("features")[i].alias(n) for i, n in enumerate(EXPORT_FEATURES)])
    wide.write.option("header", True).csv(f"{out}/csv")
    written.write.json(f"{out}/json")
    feature_catalog(spark).write.json(f"{out}/feature_catalog")
    return written


# ---------------------------------------------------------------- importances

IMPORTANCE_CATEGORIES = {
    "text_": "text", "genre_": "genre", "decade_": "temporal", "runtime_": "runtime", "rating_": "rating", "cast_": "cast_crew", "crew_": "cast_crew",
}


def feature_importances(items: DataFrame) -> DataFrame:
    """(feature, category, importance, rank): how strongly each item feature goes with the rating.

    The importance is the correlation with the rating average over the items that have both,
    and 0 where either doesn't vary. All features are correlated in one aggregate.
    """
    names = (*GENRE_COLUMNS, *DECADE_COLUMNS, *RUNTIME_COLUMNS)
    table = assembled_features(items).select("movie_id", "features").join(items.select("movie_id", F.col("ratings.average").alias("rating")), "movie_id")
    value = {name: F.col("features")[EXPORT_FEATURES.index(name)] for name in names}

    def correlation(x: Column, y: Column) -> Column:
        deviations = F.stddev_pop(F.when(y.isNotNull(), x)) * F.stddev_pop(F.when(x.isNotNull(), y))
        return F.try_divide(F.covar_pop(x, y), deviations)  # null where either is constant

    found = table.agg(*[correlation(v, F.col("rating")).alias(name) for name, v in value.items()])
    long = found.select(F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("r")) for n in names])).alias("x"))
    importance = F.coalesce("x.r", F.lit(0.0))
    category = F.coalesce(*[F.when(F.col("x.feature").startswith(p), F.lit(c)) for p, c in IMPORTANCE_CATEGORIES.items()], F.lit("other"))
    ranked = long.select("x.feature", category.alias("category"), importance.alias("importance"))
    # one row per feature, a fixed number
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(F.round(F.abs("importance"), 12)), "feature")))


def importance_summary(importances: DataFrame, top: int = 20) -> tuple[DataFrame, DataFrame]:
    """Count, mean, population deviation, maximum and minimum of the importances; and the categories of the top ones."""
    i = F.col("importance")
    figures = [F.count(i).alias("n"), F.avg(i).alias("mean"), F.stddev_pop(i).alias("deviation"), F.max(i).alias("max"), F.min(i).alias("min")]
    return importances.agg(*figures), importances.where(F.col("rank") <= top).select("category").distinct()
