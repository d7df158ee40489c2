"""Tables that jobs write, kept as numbered versions.

A run writes its result as a new version and leaves the older ones alone. Readers of an
earlier version are therefore not disturbed, and a run that fails midway leaves nothing
behind that a later run would take for a finished table.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cinesift.session import shared_dir


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where ``job`` keeps its tables for the input at ``source``, in the session's shared folder."""
    return f"{shared_dir(spark)}/cinesift-tables/{job}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new place in the session's shared folder, for a table that ``job`` builds from the start."""
    return f"{shared_dir(spark)}/cinesift-tables/{job}/run-{uuid4()}"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any file system Spark reads; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name.split("=")[1]) for name in folder_names(spark, path) if name.startswith("version="))


def next_version(spark: SparkSession, path: str) -> str:
    """The folder for the version after the newest one."""
    return f"{path}/version={max(_numbers(spark, path), default=-1) + 1}"


def save(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return the written copy."""
    target = next_version(df.sparkSession, path)
    df.write.partitionBy(*partition_by).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(df.columns)


def newest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version of the table at ``path``, or None before the first one."""
    for number in reversed(_numbers(spark, path)):
        if "_SUCCESS" in folder_names(spark, f"{path}/version={number}"):
            return spark.read.parquet(f"{path}/version={number}")
    return None
