"""How whole texts reach the Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Texts handed to Python at once. Spark's own default of 10,000 suits short rows; with whole
#: documents, each such batch takes tens of megabytes on both sides of every task.
TEXTS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to TEXTS_PER_BATCH rows, unless it is lower already."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, str(TEXTS_PER_BATCH))
