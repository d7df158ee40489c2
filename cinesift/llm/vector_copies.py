"""Near-duplicate vectors by cosine, compared tile by tile along their principal axes.

Vectors are scaled to length one and turned so that the axes in which they vary most come
first. Two vectors' product is then summed over the leading axes; what the remaining ones
can add is at most the product of the two remaining lengths. A pair is dropped as soon as
that cannot lift its cosine to the threshold, and few pairs need all axes.

The first axis alone also decides which tiles meet. The angle to it differs by no more than
the angle between two vectors, so vectors are put in the order of that angle and cut into
cells, and cells that lie further apart than the threshold allows are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.simhash import components
from cinesift.operators.numbering import number_rows
from cinesift.session import materialise

#: Vectors in a cell; one task call compares two cells.
CELL = 2_048
#: Rows of a cell that are compared at a time.
TILE = 512
#: Axes summed in the first step; each further step doubles them.
FIRST_AXES = 8
#: Pairs summed one by one at a time, once few of a tile are left.
PAIRS_AT_ONCE = 50_000
#: What rounding may change in a cosine. Pairs this near the threshold are worked out again.
ROUNDING = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _by_length(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length, and their vectors as a matrix."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), size)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no square overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes (as columns) from the most to the least telling.

    ``vectors`` has one column v. The sums behind them cover all rows; what reaches the
    driver is one square matrix for each length.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(batch.column(0)):
                x = _units(x)
                total[x.shape[1]] = total.get(x.shape[1], 0) + x.T @ x
        for size, sums in total.items():
            columns = [pa.array(np.full(size * size, size)), pa.array(np.arange(size * size)), pa.array(sums.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["size", "at", "value"])

    sums = vectors.mapInArrow(moments, "size bigint, at bigint, value double").groupBy("size", "at").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values(["size", "at"])
    return {int(n): np.linalg.eigh(g.value.to_numpy().reshape(n, n))[1][:, ::-1] for n, g in found.groupby("size")}


def near_pairs(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``x`` and j of ``y``, turned unit vectors, whose cosine may reach ``least``."""
    size = x.shape[1]
    rest = lambda v: np.sqrt(np.cumsum(v[:, ::-1] ** 2, axis=1)[:, ::-1])  # length from each axis on
    rest_x, rest_y = rest(x), rest(y)
    done, sums, i = 0, np.zeros((len(x), len(y))), None
    while done < size:
        axes = slice(done, min(size, max(FIRST_AXES, 2 * done)))
        done = axes.stop
        if i is None:
            sums += x[:, axes] @ y[:, axes].T
            most = sums + rest_x[:, done, None] * rest_y[:, done] if done < size else sums
            open_pairs = most >= least
            if done == size or np.count_nonzero(open_pairs) * 8 < open_pairs.size:
                i, j = np.nonzero(open_pairs)
                sums = sums[i, j]
        else:
            for start in range(0, len(i), PAIRS_AT_ONCE):
                some = slice(start, start + PAIRS_AT_ONCE)
                sums[some] += np.einsum("nd,nd->n", x[i[some], axes], y[j[some], axes])
            most = sums + rest_x[i, done] * rest_y[j, done] if done < size else sums
            i, j, sums = i[most >= least], j[most >= least], sums[most >= least]
    return i, j


def _linked(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of rows with a cosine of at least ``threshold``, for some rows of ``x`` at a time."""
    x, y = _units(x), _units(y)
    turned_x, turned_y = x @ axes, y @ axes
    for start in range(0, len(x), TILE):
        i, j = near_pairs(turned_x[start : start + TILE], turned_y, threshold - ROUNDING)
        i = i + start
        sure = np.ones(len(i), bool)
        for some in np.array_split(np.arange(len(i)), -(-len(i) // PAIRS_AT_ONCE) or 1):
            cosine = np.einsum("nd,nd->n", x[i[some]], y[j[some]])
            sure[some] = cosine >= threshold
        yield i[sure], j[sure]


def _roots(count: int, i: np.ndarray, j: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """The smallest row that each of ``count`` rows reaches by links (i, j), given earlier ones."""
    root = np.arange(count) if root is None else root
    while True:
        low, before = np.minimum(root[i], root[j]), root.copy()
        for ends in (root[i], root[j]):
            np.minimum.at(root, ends, low)
        root = root[root]
        if (root == before).all():
            return root


def _compare(first: int, second: int, rows: pa.Table, axes: dict[int, np.ndarray], threshold: float) -> pa.Table:
    """Linked vectors of two cells: node, links (copies counted) and the smallest node reached."""
    found = [np.empty((3, 0), np.int64)]
    for kind in pc.unique(rows.column("kind")):
        some = rows.filter(pc.equal(rows.column("kind"), kind)).sort_by("node").combine_chunks()
        cell, node, copies = (some.column(c).to_numpy() for c in ("cell", "node", "copies"))
        ((_, v),) = _by_length(some.column("v").combine_chunks())
        a, b = np.flatnonzero(cell == first), np.flatnonzero(cell == second)
        links, root = np.zeros(len(v), np.int64), np.arange(len(v))
        if not len(a) or not len(b):
            continue
        for i, j in _linked(v[a], v[b], axes[v.shape[1]], threshold):
            i, j = a[i], b[j]
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, copies[j], len(v)).astype(np.int64)
            if first != second:
                links += np.bincount(j, copies[i], len(v)).astype(np.int64)
            root = _roots(len(v), i, j, root)
        hit = np.flatnonzero(links)
        found.append(np.stack([node[hit], links[hit], node[root[hit]]]))
    return pa.table(dict(zip(["node", "links", "root"], np.concatenate(found, 1))))


def _meeting_cells(placed: DataFrame, threshold: float) -> DataFrame:
    """Pairs of cells (a, b) in which vectors of one kind may be near enough."""
    spans = materialise(placed.groupBy("kind", "cell").agg(F.min("angle").alias("low"), F.max("angle").alias("high")))
    reach = math.acos(max(-1.0, min(1.0, threshold))) + 1e-6
    a, b = spans.alias("a"), spans.alias("b")
    near = (F.col("b.low") - F.col("a.high") <= reach) & (F.col("a.cell") <= F.col("b.cell"))
    return a.join(b, F.col("a.kind") == F.col("b.kind")).where(near).select(F.col("a.cell").alias("a"), F.col("b.cell").alias("b")).distinct()


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Every vector with the number of others near it, and the group that such links join it to.

    Takes vec_id, embedding and label from ``vectors`` and ignores other columns. Two rows are
    linked when their labels are equal and the cosine of their vectors, in double precision, is
    at least ``threshold``. Returns for each row vec_id, n_links and component_id, the smallest
    vec_id it reaches. Equal vectors are compared once and counted each. Rows without a
    label, and vectors that are null, zero, or hold null or non-finite components link with
    nothing, and neither do vectors of different lengths. A row without vec_id takes part, and has
    a null component_id if it reaches no row with one. No rows give no rows.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("v"))
    fine = rows.where(F.col("label").isNotNull() & usable(F.col("v")))
    distinct = materialise(fine.groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    distinct = distinct.withColumn("node", F.monotonically_increasing_id())
    axes = principal_axes(distinct.select("v"))

    @F.arrow_udf("double")
    def angle(v: pa.Array) -> pa.Array:
        found = np.zeros(len(v))
        for row, x in _by_length(v):
            found[row] = np.arccos(np.clip(_units(x) @ axes[x.shape[1]][:, 0], -1, 1))
        return pa.array(found)

    kind = F.concat_ws(":", F.size("v"), F.col("label").cast("string"))
    placed = number_rows(distinct.select(kind.alias("kind"), angle("v").alias("angle"), "node", "copies", "v"), ["kind", "angle"])
    placed = placed.withColumn("cell", F.floor(F.col("position") / CELL))
    pairs = _meeting_cells(placed, threshold)
    sent = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("cell"))
    dealt = placed.select("cell", "kind", "node", "copies", "v").join(sent, "cell").groupBy("a", "b")

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _compare(key[0].as_py(), key[1].as_py(), rows, axes, threshold)

    found = materialise(dealt.applyInArrow(compare, "node bigint, links bigint, root bigint"))
    reached = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = distinct.join(reached, "node", "left").join(counted, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    known = grouped.join(smallest, "component").select(
        "label", "v", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    result = rows.join(known, ["label", "v"], "left")
    alone = F.col("n_links").isNull()
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")
    )
