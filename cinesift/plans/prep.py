"""End-to-end catalog preparation: ingest, validate, profile bias, build
features, split and export, with one row of counts as the report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.operators import bias, rules
from cinesift.operators.contract import valid_records, validate_v11
from cinesift.operators.dimensions import with_single_row
from cinesift.operators.features import assembled_features, export_features, feature_catalog
from cinesift.operators.split import stratified_split
from cinesift.sources import submissions as sub
from cinesift.sources.records import current_items
from cinesift.sources.tables import read_table
from cinesift.sources.written import job_folder, next_version

AS_OF = date(2026, 1, 1)


def run_catalog_prep(spark: SparkSession, root: str, out_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Prepare the catalog in ``root`` and write everything below the new folder ``out_dir``.

    Submissions are parsed and quarantined; records are validated and their issues listed.
    Only valid records go on: to the current items, the compliance report, and the feature
    table, which is split into train and test (Parquet, CSV, JSON and feature catalog each).
    Every step reads what the one before it wrote. Returns the report, one row of counts.
    """
    out = out_dir.rstrip("/")

    def put(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    records = read_table(spark, root, "catalog_records")
    status = sub.write_ingest(sub.submission_status(read_table(spark, root, "raw_submissions")), f"{out}/ingest")
    checked = put(validate_v11(records, as_of), "validation")
    issues = put(rules.all_issues(records, as_of), "issues")
    items = put(current_items(valid_records(records, as_of), *bias.bias_columns(), "title", "metadata", "ratings"), "items")
    verdict = put(bias.compliance_verdict(items, as_of.year), "compliance")
    split = put(stratified_split(items), "split")
    table = assembled_features(items).join(split.select("movie_id", "split"), "movie_id")
    train, test = (
        export_features(table.where(F.col("split") == part).drop("split"), f"{out}/features/{part}") for part in ("train", "test")
    )
    categories = feature_catalog(spark).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    count = lambda df, name: df.agg(F.count(F.lit(1)).alias(name))
    parts = [
        status.agg(F.count(F.lit(1)).alias("raw_lines"), F.count_if(F.col("status") == "ok").alias("raw_ok")),
        checked.agg(F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid_records"), F.count_if(~F.col("valid")).alias("invalid_records")),
        issues.agg(F.count(F.lit(1)).alias("issues"), F.count_if(F.col("severity").isin("error", "critical")).alias("blocking_issues")),
        count(items, "items"),
        verdict.where(F.col("analysis") == "overall").select(F.col("severity").alias("compliance"), F.col("weight").alias("compliance_score")),
        count(train, "train"),
        count(test, "test"),
        categories.agg(F.sum("n").alias("n_features"), F.map_from_entries(F.array_sort(F.collect_list(F.struct("category", "n")))).alias("features_by_category")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = with_single_row(report, part)
    return put(report, "report")


def full_catalog_prep(spark: SparkSession, root: str) -> DataFrame:
    """Run the preparation over the tables in ``root``, into a new folder of the shared one."""
    return run_catalog_prep(spark, root, next_version(spark, job_folder(spark, "full_catalog_prep", root)))
