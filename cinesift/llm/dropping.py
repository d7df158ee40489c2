"""Leaving out rows that were found by their ids and texts, without moving the texts of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import materialise

#: Rows to drop that are sent to every task, about 20 bytes each. More of them meet the documents in a shuffle.
BROADCAST_ROWS = 1_000_000


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id and text hash (xxhash64) are in ``dropped``.

    ``dropped`` has these two as drop_id and drop_key. All other columns of ``docs`` stay; a null id
    equals a null id.
    """
    dropped = materialise(dropped.select("drop_id", "drop_key").distinct())
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    same = docs.doc_id.eqNullSafe(dropped.drop_id) & (F.xxhash64(docs.text) == dropped.drop_key)
    return docs.join(dropped, same, "left_anti")
