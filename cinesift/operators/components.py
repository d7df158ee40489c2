"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesift.session import materialise


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``links`` (a, b) reaches; roots have no row.

    Every round hangs a node's neighbours under the smallest of them and then skips one step
    of every path, so chains shrink by a factor each time: long ones take few rounds. A round
    starts from a written copy. Only counts and a checksum come back from the tasks.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges, seen = materialise(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            return edges
        seen = state
        lowest = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        siblings = edges.join(lowest, "node").where("root <> lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        hung = materialise(lowest.withColumnRenamed("lowest", "root").union(siblings).distinct())
        above = hung.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("above"))
        edges = hung.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root"))
        edges = materialise(edges.distinct())
