"""Exact nearest neighbours by integer inner product, as tiled matrix products.

Vectors are packed into blocks. Each block of queries meets each block of candidates in
one matrix product, which keeps only the best few candidates per query. These short lists
are merged level by level, a fixed number at a time, until one per query is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.session import materialise

#: Vectors in a block; a tile holds at most BLOCK x BLOCK scores.
BLOCK = 2_048
#: Blocks of candidates that one task compares with a block of queries.
SHARD = 4
#: Lists that one merge takes.
FAN_IN = 32


def scaled(vector: Column) -> Column:
    """floor(256 x) of every component; null where any component is null or not finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    return F.when(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), whole)


def _blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of at most BLOCK vectors of one length: size, ids, data, at (any distinct number)."""

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1)).to_numpy()
            for n in np.unique(sizes):
                rows = np.flatnonzero(sizes == n)
                for part in np.array_split(rows, -(-len(rows) // BLOCK)):
                    some = batch.take(pa.array(part))
                    ids, data = some.column(0).to_numpy(), some.column(1).flatten().to_numpy()
                    columns = [pa.array([int(n)], pa.int32()), pa.array([ids.tobytes()]), pa.array([data.tobytes()])]
                    yield pa.RecordBatch.from_arrays(columns, ["size", "ids", "data"])

    stacked = vectors.mapInArrow(stack, "size int, ids binary, data binary")
    return materialise(stacked.withColumn("at", F.monotonically_increasing_id()))


def _unpack(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for size, ids, data in zip(*(table.column(c).to_pylist() for c in ("size", "ids", "data"))):
        ids = np.frombuffer(ids, np.int64)
        yield size, ids, np.frombuffer(data, np.int64).reshape(len(ids), size)


def best_of_tile(queries, candidates, query_ids, ids, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, ids and scores of each query's k best candidates, ties to the smaller id.

    The product runs in floating point while every sum is exact there, else in integers.
    """
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.float64 if reach < 2**53 else np.int64
    scores = queries.astype(kind) @ candidates.astype(kind).T
    least = -np.inf if kind is np.float64 else np.iinfo(np.int64).min
    scores[query_ids[:, None] == ids[None, :]] = least
    if k < scores.shape[1]:
        row, col = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    else:
        row, col = np.indices(scores.shape).reshape(2, -1)
    score = scores[row, col]
    order = np.lexsort((ids[col], -score, row))
    row, col, score = row[order], col[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = (place < k) & (score > least)
    return row[keep], ids[col[keep]], score[keep].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for every query, over all rows.

    ``vectors`` has vec_id and embedding; other columns are ignored. ``is_query`` picks the
    queries; every row is a candidate, except for queries with its own vec_id. Returns
    query_id, rank from 1, vec_id and score, fewer than k rows where there are fewer
    candidates. Equal scores are ranked by vec_id. Rows with a null id or vector, or with a
    component that is null or not finite, take no part; vectors of different lengths are
    never compared; repeated rows are separate candidates and one query.
    """
    fine = vectors.select("vec_id", scaled(F.col("embedding")).alias("v"), is_query.alias("q"))
    fine = fine.where("vec_id IS NOT NULL AND v IS NOT NULL")
    candidates = _blocks(fine.select("vec_id", "v"))
    queries = _blocks(fine.where("q").select("vec_id", "v").dropDuplicates(["vec_id"]))
    n, shards = queries.count(), -(-candidates.count() // SHARD)
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    # every group of query blocks meets every shard of candidates in one task
    own = lambda count: F.pmod(F.xxhash64("at"), F.lit(count))
    each = lambda count: F.explode(F.expr(f"sequence(0L, {count - 1}L)"))
    left = queries.select("size", "ids", "data", own(n).alias("block"), each(shards).alias("shard"))
    right = candidates.select("size", "ids", "data", each(n).alias("block"), own(shards).alias("shard"))

    def tile(key, own: pa.Table, others: pa.Table) -> pa.Table:
        found = [np.empty((4, 0), np.int64)]
        for size, query_ids, q in _unpack(own):
            for other_size, ids, c in _unpack(others):
                if size == other_size:
                    row, vec_id, score = best_of_tile(q, c, query_ids, ids, k)
                    found.append(np.stack([query_ids[row], np.full(len(row), key[1].as_py()), vec_id, score]))
        return pa.table(dict(zip(["query_id", "list", "vec_id", "score"], np.concatenate(found, 1))))

    tiles = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
    found = tiles.applyInArrow(tile, "query_id bigint, list bigint, vec_id bigint, score bigint")
    lists = found.select("query_id", "list", F.array(F.struct((-F.col("score")).alias("below"), "vec_id")).alias("top"))
    while True:
        shards = -(-shards // FAN_IN)
        best = F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k)
        lists = lists.groupBy("query_id", F.floor(F.col("list") / FAN_IN).alias("list")).agg(best.alias("top"))
        if shards == 1:
            break
    ranked = lists.select("query_id", F.posexplode("top").alias("at", "x"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", (-F.col("x.below")).alias("score"))
