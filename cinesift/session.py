"""Spark session helpers and the shared folder used for checkpoints and state."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cinesift") -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC, UI off, Arrow on."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stream state and written tables.

    Taken from ``spark.checkpoint.dir``, or else from the context's checkpoint folder. Where
    neither is set, a session that runs on this machine alone gets a temporary folder; on
    a cluster that is an error, because the other machines could not read such a folder.
    """
    context = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not found:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cinesift-"))
        found = context.getCheckpointDir()
    return found.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used when one job runs several analyses over the same derived table (for
    example the de-duplicated current records): the scan and the shuffle that
    build it run once, later stages read the written copy, and a lost executor
    does not send the job back to the raw tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
