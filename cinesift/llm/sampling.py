"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Ranges of the id hash, as a power of two, by which the rows of a label are counted.
RANGE_BITS = 10


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, 0 to folds - 1, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def _first_ranges(labels: DataFrame, per_class: int) -> DataFrame:
    """The rows of every label whose id hashes lie in the first ranges that reach ``per_class``."""
    labels = labels.withColumn("mixed", F.xxhash64("doc_id")).withColumn("range", F.shiftright("mixed", 64 - RANGE_BITS))
    of_label = W.partitionBy("label")
    ranges = labels.groupBy("label", "range").agg(F.count("*").alias("rows")).withColumn("n", F.sum("rows").over(of_label))
    ranges = ranges.withColumn("before", F.sum("rows").over(of_label.orderBy("range")) - F.col("rows")).where(F.col("before") < per_class)
    return labels.join(F.broadcast(ranges.select("label", "range", "n")), ["label", "range"])


def class_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Up to ``per_class`` documents of every label: doc_id, label, n (all with that label), text.

    ``labels`` has doc_id and label. Which ones are taken depends on their ids alone: those
    whose hashes come first. Rows are counted by ranges of the hash, and only the ranges that
    reach ``per_class`` are put in order, so no task sorts all rows of a label. The sample is
    small enough to be sent to all tasks.
    """
    labels = labels.select("doc_id", "label").where("doc_id IS NOT NULL AND label IS NOT NULL")
    order = W.partitionBy("label").orderBy("mixed", "doc_id")
    taken = _first_ranges(labels, per_class).withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class)
    taken = taken.select("doc_id", "label", "n").dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id")
