"""Merkle manifest of a table: one digest per row, group and table, and a proof for every row.

Rows are the leaves of a tree per group, and the groups' roots are the leaves of one more
tree. A node is the SHA-256 of its children's digests, written as hexadecimal text; up to
``FAN_OUT`` consecutive nodes have a parent in common.

The digests are worked out by time-forward processing. Nodes are handled in the order of
their labels, in which children come before their parent, and a priority queue delivers
every digest to the parent that needs it. A second sweep in the reverse order delivers to
every node the siblings that prove it, from its own level up to the root. Each task sweeps
over subtrees of a fixed size. What passes between subtrees is shuffled and sorted by
label, so the queue as a whole lies on disk and a task holds only a few nodes of each level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.operators.numbering import number_rows
from cinesift.session import materialise

FAN_OUT = 16
#: Levels of a subtree that one task handles at a stretch, and the leaves below it.
LEVELS = 3
SPAN = FAN_OUT**LEVELS
#: Length of a digest in hexadecimal digits.
HEX = 64
#: Proofs handed back to Spark at once; one takes about a kilobyte a level.
PROOFS_PER_BATCH = 500

PROOF = "array<struct<siblings: string, place: int>>"
#: An inner node. A subtree's root also has the number of such roots in its tree.
NODE = "tree bigint, at bigint, level int, siblings string, digest string, size bigint"


def digest(*parts: Column) -> Column:
    """SHA-256, in lower-case hexadecimal, of texts put one after another."""
    return F.sha2(F.encode(F.concat(*parts), "UTF-8"), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row: of every value its length in bytes, a colon and the value; '-' for a null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by its proof; it equals the manifest's if the row is unchanged."""

    def parent(node: Column, step: Column) -> Column:
        before = F.substring(step.siblings, F.lit(1), step.place * HEX)
        return digest(before, node, F.substring(step.siblings, step.place * HEX + 1, F.length(step.siblings)))

    return F.aggregate(proof, leaf, parent)


def audit(rows: DataFrame, group: str, order: str, leaf: str = "leaf", received: str = "received") -> DataFrame:
    """The manifest of ``rows``, and whether a received copy of each row still leads to its root.

    ``received`` is the column with the digest of the copy. Adds, besides what ``manifest``
    adds, folded_root, the root that this digest and the row's proof lead to, and verified,
    whether it is the table's.
    """
    proven = manifest(rows, group, order, leaf).withColumn("folded_root", root_from(F.col(received), F.col("proof")))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def _levels(size: Column) -> Column:
    """Levels that the current round builds in a tree of ``size`` nodes."""
    return sum(((size > FAN_OUT**i).cast("int") for i in range(1, LEVELS)), (size > 1).cast("int"))


def _upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inner nodes of the subtrees whose leaves arrive in order, as rows of NODE."""
    queue: list[tuple] = []  # (tree, end, level, place of the sender, levels, size, digest), addressed to a parent
    built: list[tuple] = []

    def send(tree, at, level, *rest):
        parent = at // FAN_OUT
        heappush(queue, (tree, (parent + 1) * FAN_OUT ** (level + 1), level + 1, at, *rest))

    def build(until: tuple) -> None:
        """Handle all nodes that lie before the leaf at ``until``."""
        while queue and queue[0][:2] < until:
            tree, end, level, first, levels, size, _ = queue[0]
            children = []
            while queue and queue[0][:3] == (tree, end, level):
                children.append(heappop(queue)[-1])
            at, body = first // FAN_OUT, "".join(children)
            own = hashlib.sha256(body.encode()).hexdigest()
            built.append((tree, at, level, body, own, size if level == levels else None))
            if level < levels:
                send(tree, at, level, levels, size, own)

    def ready() -> pa.RecordBatch:
        columns = list(zip(*built)) or [()] * 6
        types = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64())
        built.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], NODE.replace(",", "").split()[::2])

    for batch in batches:
        for tree, at, levels, size, own in zip(*(batch.column(i).to_pylist() for i in range(5))):
            build((tree, at + 1))
            send(tree, at, 0, levels, size, own)
        yield ready()
    build((float("inf"),))
    yield ready()


def _downwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves with their proofs: tree, at, proof, item.

    Rows arrive in reverse order: what a subtree's root was sent from above, then its nodes, a
    parent before its children. Each node takes its proof from the queue and sends every
    child that proof with the child's siblings before it.
    """
    queue: list[tuple] = []  # (tree, -end, -level, proof)
    for batch in batches:
        names = ("tree", "at", "level", "siblings", "sent")
        leaves, proofs = [], []
        for row, (tree, at, level, body, sent) in enumerate(zip(*(batch.column(n).to_pylist() for n in names))):
            label = (tree, -(at + 1) * FAN_OUT**level, -level)
            if sent is not None:
                heappush(queue, (*label, [(s["siblings"], s["place"]) for s in sent]))
                continue
            assert queue[0][:3] == label, "a node's proof comes from its parent, which stands before it"
            proof = heappop(queue)[3]
            if not level:
                leaves.append(row)
                proofs.append(proof)
                continue
            for place in range(len(body) // HEX):
                others = body[: place * HEX] + body[(place + 1) * HEX :]
                child = at * FAN_OUT + place
                heappush(queue, (tree, -(child + 1) * FAN_OUT ** (level - 1), 1 - level, [(others, place), *proof]))
        for start in range(0, len(leaves), PROOFS_PER_BATCH):
            some = batch.take(pa.array(leaves[start : start + PROOFS_PER_BATCH]))
            steps = _proof_array(proofs[start : start + PROOFS_PER_BATCH])
            yield pa.RecordBatch.from_arrays([some.column("tree"), some.column("at"), steps, some.column("item")], ["tree", "at", "proof", "item"])


def _proof_array(proofs: list[list[tuple[str, int]]]) -> pa.Array:
    steps = [step for proof in proofs for step in proof]
    fields = [pa.array([s[0] for s in steps], pa.string()), pa.array([s[1] for s in steps], pa.int32())]
    ends = pa.array([0, *accumulate(map(len, proofs))], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["siblings", "place"]))


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Inner nodes of each round, from the leaves up, and the root of every tree (tree, digest).

    ``leaves`` has tree, at (from 0 in each tree), size (leaves of the tree) and digest.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    rounds, roots = [], leaves.where("size = 1").select("tree", "digest")
    while largest > 1:
        dealt = leaves.where("size > 1").repartition("tree", F.floor(F.col("at") / SPAN)).sortWithinPartitions("tree", "at")
        dealt = dealt.select("tree", "at", _levels(F.col("size")), F.ceil(F.col("size") / SPAN), "digest")
        nodes = materialise(dealt.mapInArrow(_upwards, NODE))
        rounds.append(nodes)
        leaves = nodes.where("size IS NOT NULL")
        roots = roots.union(leaves.where("size = 1").select("tree", "digest"))
        largest = -(-largest // SPAN)
    return rounds, roots


def _prove(leaves: DataFrame, rounds: list[DataFrame], of_roots: DataFrame) -> DataFrame:
    """``leaves`` (tree, at, size, item) with their proofs: tree, at, proof, item.

    ``of_roots`` has the proof of each tree's root in what lies above it: tree, proof.
    """
    sizes = leaves.where("at = 0").select("tree", "size")
    item = leaves.schema["item"].dataType
    above = None
    for number in reversed(range(max(1, len(rounds)))):
        # trees whose root is built in this round start from what is known of the root
        size = F.ceil(F.col("size") / SPAN**number)
        ends = (size <= SPAN) & ((size > 1) | F.lit(number == 0))
        sent = of_roots.join(sizes, "tree").where(ends).select("tree", F.lit(0).cast("long").alias("at"), _levels(size).alias("level"), "proof")
        if above is not None:
            sent = sent.union(above.select("tree", "at", F.lit(LEVELS).alias("level"), "proof"))
        sent = sent.withColumnRenamed("proof", "sent")
        if number:
            below = rounds[number - 1]
            tops = below.where(F.col("level") == LEVELS).join(sizes.where(F.ceil(F.col("size") / SPAN**number) > 1), "tree", "left_semi")
            own = tops.select("tree", "at", F.lit(None).cast("int").alias("item"))
        else:
            own = leaves.select("tree", "at", "item")
        nodes = own.withColumn("level", F.lit(0)).unionByName(sent, allowMissingColumns=True)
        if rounds:
            nodes = nodes.unionByName(rounds[number].select("tree", "at", "level", "siblings"), allowMissingColumns=True)
        else:
            nodes = nodes.withColumn("siblings", F.lit(None).cast("string"))
        width = F.expr(f"element_at(array({', '.join(f'{FAN_OUT**i}L' for i in range(LEVELS + 1))}), level + 1)")
        nodes = nodes.withColumn("end", (F.col("at") + 1) * width).withColumn("block", F.floor((F.col("end") - 1) / SPAN))
        dealt = nodes.repartition("tree", "block").sortWithinPartitions(
            "tree", F.desc("block"), F.col("sent").isNull(), F.desc("end"), F.desc("level")
        )
        kind = item.simpleString() if not number else "int"
        above = dealt.select("tree", "at", "level", "siblings", "sent", "item").mapInArrow(
            _downwards, f"tree bigint, at bigint, proof {PROOF}, item {kind}"
        )
    return above


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Every row with its group's digest, the table's digest and the proof that links them.

    ``rows`` has one digest per row in the column ``leaf``, as from ``row_digest``. Its other
    columns stay, so keep only narrow ones. Leaves are ordered by ``order`` within their
    group, groups by ``group``, nulls first; rows that tie are ordered by their digests. Adds
    subroot, root and proof, which replace columns of these names: a step of ``proof`` holds
    the digests of a node's siblings and how many of them stand before it. A single leaf is its own
    root. Repeated rows are leaves of their own; no rows give no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    plain = rows.select(F.col(group).alias("g"), F.col(order).alias("o"), F.col(leaf).alias("digest"), F.struct(*kept).alias("item"))
    placed = number_rows(materialise(plain), ["g", "o", "digest"])
    groups = materialise(placed.groupBy("g").agg(F.min("position").alias("tree"), F.count("*").alias("size")))
    leaves = placed.join(groups, placed.g.eqNullSafe(groups.g))
    leaves = materialise(leaves.select("tree", (F.col("position") - F.col("tree")).alias("at"), "size", "digest", "item"))
    rounds, subroots = _grow(leaves)

    # the groups' roots are the leaves of one more tree; "tree" numbers them in order, with gaps
    subroots = number_rows(subroots.select(F.col("tree").alias("of"), "digest"), ["of"], "at")
    number, size = F.lit(0).cast("long"), F.lit(subroots.count()).cast("long")
    upper = materialise(subroots.select(number.alias("tree"), "at", size.alias("size"), "digest", F.struct("of").alias("item")))
    upper_rounds, root = _grow(upper)
    start = root.select("tree", F.array().cast(PROOF).alias("proof"))
    of_roots = materialise(_prove(upper, upper_rounds, start).select(F.col("item.of").alias("tree"), "proof"))

    own = leaves.join(subroots.select(F.col("of").alias("tree"), F.col("digest").alias("subroot")), "tree")
    own = own.select("tree", "at", "size", F.struct("item", "subroot").alias("item"))
    found = _prove(own, rounds, of_roots)
    value = root.first()
    return found.select("item.item.*", "item.subroot", F.lit(value.digest if value else None).cast("string").alias("root"), "proof")
