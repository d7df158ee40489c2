"""Reading the catalog tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_TABLES = (
    "genre_list",
    "fetch_log",
    "discover_hits",
    "film_details",
    "film_credits",
    "people",
    "catalog_records",
    "raw_submissions",
    "ingest_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
