"""Reading catalog record drops from files.

A drop is either one JSON array of records, JSON lines, or CSV. Readers take
an explicit schema when given so that a dirty file cannot change column types
from one drop to the next, and they never substitute sample rows: a missing
drop is an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# File names looked for in a drop folder, in order of preference.
DROP_FILE_NAMES = ("movies.json", "movies.jsonl", "movies.csv")


def read_json_array(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Records of a file holding one JSON array (each element becomes a row)."""
    reader = spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_drop(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read one drop by its file kind: ``.csv`` with a header, ``.jsonl`` as
    JSON lines, anything else as a JSON array."""
    if path.endswith(".csv"):
        reader = spark.read.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.csv(path)
    if path.endswith(".jsonl"):
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(path)
    return read_json_array(spark, path, schema)


def read_first_available(spark: SparkSession, paths: Sequence[str], schema: StructType | str | None = None) -> DataFrame:
    """Read the first of ``paths`` that exists (primary, then backups)."""
    for p in paths:
        if _exists(spark, p):
            return read_drop(spark, p, schema)
    raise FileNotFoundError(f"none of the drop paths exists: {', '.join(paths)}")


def read_drop_folder(spark: SparkSession, folder: str, schema: StructType | str | None = None,
                     names: Sequence[str] = DROP_FILE_NAMES) -> DataFrame:
    """Read the first catalog file found in ``folder`` by preferred name."""
    base = folder.rstrip("/")
    return read_first_available(spark, [f"{base}/{n}" for n in names], schema)
