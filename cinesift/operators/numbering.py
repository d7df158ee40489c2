"""Numbering rows in a global order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinesift.session import materialise


def number_rows(rows: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """``rows`` with a bigint column: each row's place in ``order``, from 0 without gaps.

    The rows are cut into ranges of the order, which every task sorts for itself; only the
    number of rows of each range is added up in one place. Rows that tie in the whole order
    are numbered in any order among themselves. The result starts from a written copy, so
    select only the columns needed; ``rows`` may hold none called ``name``.
    """
    ranged = materialise(rows.repartitionByRange(*order).sortWithinPartitions(*order))
    placed = ranged.withColumn(name, F.monotonically_increasing_id())
    # the upper bits of that id are the number of the range, the lower 33 the place within it
    sizes = placed.groupBy(F.shiftright(name, 33).alias("range")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(W.partitionBy(F.lit(0)).orderBy("range")) - F.col("rows")
    starts = {r["range"]: r.before for r in sizes.select("range", before.alias("before")).collect()}
    if not starts:
        return placed
    start = F.element_at(F.lit([starts.get(i, 0) for i in range(max(starts) + 1)]), (F.shiftright(name, 33) + 1).cast("int"))
    return placed.withColumn(name, start + F.col(name).bitwiseAND(F.lit((1 << 33) - 1)))
