"""Feature jobs over the current catalog items: feature blocks, scalers,
encoders, selectors, projection, split and the assembled export table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import encode, split
from cinesift.operators import features as feat
from cinesift.operators.tfidf import tfidf
from cinesift.session import materialise
from cinesift.sources.records import current_items
from cinesift.sources.tables import read_table
from cinesift.sources.written import fresh_folder, job_folder, newest, next_version, save

ITEM_COLUMNS = ("title", "synopsis", "genres", "release_year", "metadata", "ratings", "cast", "crew")


def _items(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return current_items(read_table(spark, root, "catalog_records"), *(cols or ITEM_COLUMNS))


def genre_multi_hot(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per standard genre."""
    return feat.genre_multi_hot(_items(spark, root, "genres"))


def decade_features(spark: SparkSession, root: str) -> DataFrame:
    """Era one-hot and standardised decade."""
    return feat.decade_features(_items(spark, root, "release_year"))


def runtime_features(spark: SparkSession, root: str) -> DataFrame:
    """Imputed, binned and standardised runtime."""
    return feat.runtime_features(_items(spark, root, "metadata"))


def rating_features(spark: SparkSession, root: str) -> DataFrame:
    """Standardised rating features and rating bands."""
    return feat.rating_features(_items(spark, root, "ratings"))


def cast_crew_features(spark: SparkSession, root: str) -> DataFrame:
    """Eight standardised cast and crew features."""
    return feat.cast_crew_features(_items(spark, root, "cast", "crew"))


def _numeric(spark: SparkSession, root: str) -> DataFrame:
    return feat.numeric_inputs(_items(spark, root, "metadata", "ratings", "cast", "crew"))


def _saved(params: DataFrame, job: str, root: str) -> DataFrame:
    """Fitted parameters, written so that later data can be scaled with the same ones."""
    return save(params, f"{job_folder(params.sparkSession, job, root)}/parameters")


def standard_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Numeric inputs standardised with fitted mean and population deviation."""
    long = _numeric(spark, root)
    return feat.transform_standard(long, _saved(feat.fit_standard(long), "standard_scaler", root))


def min_max_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Numeric inputs rescaled to 0..1 with fitted minimum and maximum."""
    long = _numeric(spark, root)
    return feat.transform_min_max(long, _saved(feat.fit_min_max(long), "min_max_scaler", root))


def robust_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Numeric inputs centred on the median and scaled by the interquartile range."""
    long = materialise(_numeric(spark, root))
    return feat.transform_robust(long, _saved(feat.fit_robust(long), "robust_scaler", root))


def feature_group_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Item features, each scaled by the scaler of its name prefix."""
    return feat.scale_by_prefix(feat.group_inputs(_items(spark, root, "genres", "release_year", "metadata", "ratings", "cast", "crew")))


def variance_threshold(spark: SparkSession, root: str, t: float = 0.0) -> DataFrame:
    """Numeric inputs whose population variance exceeds ``t``."""
    return feat.variance_threshold(_numeric(spark, root), t)


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Sorted dense index of original languages."""
    return encode.category_index(_items(spark, root, "metadata"), F.col("metadata.original_language"))


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """Content rating one-hot against the fitted category list."""
    items = _items(spark, root, "metadata")
    value = F.col("metadata.content_rating")
    return encode.one_hot(items, value, encode.category_index(items, value))


def anova_k_best(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Numeric inputs ranked by ANOVA F against the rating band."""
    return feat.anova_k_best(_items(spark, root, "metadata", "ratings", "cast", "crew"), k)


def mutual_info_k_best(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Numeric inputs ranked by mutual information with the rating band."""
    return feat.mutual_info_k_best(_items(spark, root, "metadata", "ratings", "cast", "crew"), k)


def correlation_pairs(spark: SparkSession, root: str, t: float = 0.9) -> DataFrame:
    """Highly correlated numeric input pairs."""
    return feat.correlation_pairs(_items(spark, root, "metadata", "ratings", "cast", "crew"), t)


def pca_projection(spark: SparkSession, root: str, c: int = 3) -> DataFrame:
    """Leading principal-component projections of standardised numeric inputs."""
    return feat.pca_projection(_items(spark, root, "metadata", "ratings", "cast", "crew"), c)


def stratified_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Train/test assignment stratified by first genre."""
    return split.stratified_split(_items(spark, root, "genres"), test_size, seed)


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """Sparse TF-IDF term weights of synopses."""
    docs = _items(spark, root, "synopsis").select("movie_id", F.col("synopsis").alias("text"))
    return tfidf(docs)


def feature_export(spark: SparkSession, root: str) -> DataFrame:
    """Item feature table (genre, era, runtime and rating blocks), written in three formats."""
    table = feat.assembled_features(_items(spark, root, "title", "genres", "release_year", "metadata", "ratings"))
    return feat.export_features(table, next_version(spark, job_folder(spark, "feature_export", root)))


def multi_label_encode(spark: SparkSession, root: str, column: str = "metadata.keywords", fit: str | None = None) -> DataFrame:
    """The values of a list column of every item as indices into the fitted values.

    The fit is saved. Name the folder of an earlier one as ``fit`` to encode by it instead.
    """
    items = _items(spark, root, column.split(".")[0])
    if fit is None:
        fitted = save(encode.fit_labels(items, F.col(column)), fresh_folder(spark, "multi_label_encode"))
    else:
        fitted = newest(spark, fit)
    return encode.encode_labels(items, F.col(column), fitted)


def feature_importance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Item features by how strongly they go with the rating; writes the summary tables beside it."""
    importances = materialise(feat.feature_importances(_items(spark, root, "title", "genres", "release_year", "metadata", "ratings")))
    figures, categories = feat.importance_summary(importances)
    folder = fresh_folder(spark, "feature_importance_summary")
    save(figures, f"{folder}/figures")
    save(categories, f"{folder}/top_categories")
    return importances
