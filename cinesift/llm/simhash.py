"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

A fingerprint has 64 bits, one per bit position of the XXH64 hashes of a text's
word shingles; two texts are linked when their fingerprints differ in at most
``max_bits`` bits. The links come from walking a binary trie of the fingerprints
against itself: a pair of trie nodes carries the number of bits in which their
paths differ, and is dropped as soon as that exceeds the budget.

To spread the walk over a cluster, the 64 bits are cut into ``max_bits + 1``
blocks. Two fingerprints within the budget agree in at least one whole block, so
each fingerprint is sent once per block, keyed by that block's value, and the
tries below equal blocks are walked in the same task. A block value that holds
far more than its share is cut into parts that meet pairwise, so no task has to
hold a large group. Tasks return a spanning forest of what they linked, never
all pairs, and alternating star contraction joins the forests into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.dropping import without
from cinesift.session import materialise

BITS = 64
#: Words hashed at a time, which bounds the memory that one very long text takes.
WORDS_AT_ONCE = 200_000
#: Node pairs walked at a time; larger frontiers are cut and walked in turn.
PAIRS_AT_ONCE = 200_000
#: Fingerprints of one block value that a single task takes in any case.
GROUP_FLOOR = 8_192


def simhash(text: bytes, shingle: int = 4) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit integer.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count
    each time. A text of fewer than ``shingle`` words is one shingle; a text
    without words has fingerprint zero.
    """
    digest = xxhash.xxh64_digest
    ones, total, kept, rest = np.zeros(BITS, np.int64), 0, [], text.lower()
    while rest is not None:
        words = rest.split(None, WORDS_AT_ONCE)
        rest = words.pop() if len(words) > WORDS_AT_ONCE else None
        words = kept + words
        if not words or (len(words) < shingle and total):
            break
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        last = ends[min(shingle, len(words)) - 1 :].tolist()
        first = [0, *(ends[: len(last) - 1] + 1).tolist()]
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(first, last)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int32)
        total += len(last)
        kept = words[len(words) - shingle + 1 :] if shingle > 1 else []
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a bigint; null texts count as empty."""

    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary())
        return pa.array([simhash(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return of_texts(text)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of each pair; ``label`` holds every row's smallest member."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def link_tries(keys: np.ndarray, ranges: np.ndarray, max_bits: int) -> np.ndarray:
    """Component label of every key after walking pairs of tries.

    ``keys`` are unsigned 64-bit fingerprints. A row (a, b, c, d) of ``ranges``
    asks for links between keys[a:b] and keys[c:d], each sorted and without
    repeats; equal ranges ask for links within one. The walk runs with a budget of
    one bit first: node pairs whose leaves are already one component are skipped
    later, which keeps large groups of near copies from being paired in full.
    """
    label = np.arange(len(keys))
    for budget in sorted({min(1, max_bits), max_bits}):
        todo = [(BITS - 1, ranges, np.zeros(len(ranges), np.int8))]
        while todo:
            bit, nodes, errors = todo.pop()
            changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])]) if len(label) else label
            a, b, c, d = nodes.T
            one = (changes[a] == changes[b - 1]) & (changes[c] == changes[d - 1]) & (label[a] == label[c])
            nodes, errors = nodes[~one], errors[~one]
            single = (nodes[:, 1] - nodes[:, 0] == 1) & (nodes[:, 3] - nodes[:, 2] == 1)
            a, c = nodes[single, 0], nodes[single, 2]
            near = np.bitwise_count(keys[a] ^ keys[c]) <= budget
            _merge(label, a[near], c[near])
            nodes, errors = nodes[~single], errors[~single]
            if len(nodes) > PAIRS_AT_ONCE:
                half = len(nodes) // 2
                todo += [(bit, nodes[half:], errors[half:]), (bit, nodes[:half], errors[:half])]
            elif len(nodes) and bit >= 0:
                todo.append((bit - 1, *_children(keys, nodes, errors, bit, budget)))
    return label


def _children(keys, nodes, errors, bit, budget) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the nodes' children that stay within the budget."""
    ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)])
    a, b, c, d = nodes.T
    m, n = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
    within = (a == c) & (b == d)
    pairs = np.concatenate([np.stack(x, 1) for x in ((a, m, c, n), (m, b, n, d), (a, m, n, d), (m, b, c, n))])
    wrong = np.concatenate([errors, errors, errors + 1, errors + 1])
    twice = np.concatenate([np.zeros(3 * len(nodes), bool), within])  # a node with itself has one mixed pair
    keep = (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (wrong <= budget) & ~twice
    return pairs[keep], wrong[keep]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of all tries in one partition: columns task, side, fp, node."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    task, side, fp, node = (table.column(c).to_numpy() for c in ("task", "side", "fp", "node"))
    fp = fp.astype(np.int64).view(np.uint64)
    order = np.lexsort((fp, side, task))
    task, side, fp, node = task[order], side[order], fp[order], node[order]
    starts = np.flatnonzero(np.r_[True, (task[1:] != task[:-1]) | (side[1:] != side[:-1])])
    ends = np.r_[starts[1:], len(task)]
    lone = side[starts] == 0  # the trie meets itself; sides 1 and 2 of a task meet each other
    within = np.stack([starts[lone], ends[lone], starts[lone], ends[lone]], 1)
    two = np.flatnonzero((task[starts[1:]] == task[starts[:-1]]) & (side[starts[:-1]] == 1))
    across = np.stack([starts[two], ends[two], starts[two + 1], ends[two + 1]], 1)
    label = link_tries(fp, np.concatenate([within, across]), max_bits)
    linked = np.flatnonzero(label != np.arange(len(label)))
    yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], ["a", "b"])


def near_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between nodes that connect all fingerprints within ``max_bits``.

    ``fingerprints`` has one row per distinct fingerprint: fp bigint, node bigint.
    The result is a spanning set per task, so it grows with the rows, not with
    the pairs.
    """
    blocks = max_bits + 1
    cut = [BITS * i // blocks for i in range(blocks + 1)]
    block = lambda i: F.shiftrightunsigned("fp", cut[i]).bitwiseAND(F.lit((1 << (cut[i + 1] - cut[i])) - 1))
    keyed = fingerprints.select("fp", "node", F.posexplode(F.array(*[block(i) for i in range(blocks)])).alias("i", "v"))
    keyed = keyed.select("fp", "node", (F.col("v") * blocks + F.col("i")).alias("block"))
    # at most blocks * 2^(bits of a block) rows, whatever the number of fingerprints
    groups = keyed.groupBy("block").count()
    most = F.greatest(F.lit(GROUP_FLOOR), F.lit(4 * blocks * fingerprints.count() // sum(2 ** (b - a) for a, b in zip(cut, cut[1:]))))
    large = groups.where(F.col("count") > most).select("block", F.ceil(F.col("count") / most).cast("int").alias("parts"))
    keyed = keyed.join(F.broadcast(large), "block", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    tasks = keyed.withColumn("own", own).select(
        "fp", "node", "block", "own", F.explode(F.expr("sequence(0, parts - 1)")).alias("other")
    )
    tasks = tasks.select(
        F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        F.expr("CASE WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END").alias("side"),
        "fp",
        "node",
    )
    return tasks.repartition("task").mapInArrow(lambda batches: _links(batches, max_bits), "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns node, component.

    Alternates the two star steps: larger neighbours move to a node's smallest
    neighbour, then smaller ones do, until every component is one star. Each step
    is a minimum per node, which combines before the shuffle, and a join that
    adaptive execution can split when one node holds many links.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = materialise(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = materialise(small.union(low.select("a", F.col("low").alias("b"))).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id it is linked to.

    Takes doc_id and text from ``docs`` and ignores other columns. Returns doc_id,
    fp bigint and component_id, one row per input row. Null and blank texts have
    fingerprint zero and are linked like any other; repeated rows share their
    component. A row without doc_id gets the component of its fingerprint, or null
    if no row with an id has that fingerprint. No rows give no rows.
    """
    marked = materialise(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    nodes = materialise(marked.where("doc_id IS NOT NULL").groupBy("fp").agg(F.min("doc_id").alias("node")))
    found = components(near_links(nodes, max_bits))
    known = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(known, "fp", "left").select("doc_id", "fp", "component_id")


def fingerprint_text(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def keep_representatives(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each near-duplicate group, all columns kept.

    It is the one with the smallest doc_id. Rows without a doc_id are grouped like any
    other and stay only where no row of their group has one. Rows that share a doc_id
    are told apart by their texts.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("key"))
    rows = materialise(docs.select(row.alias("row"), fingerprint(F.col("text"), shingle).alias("fp")))
    firsts = materialise(rows.groupBy("fp").agg(F.min("row").alias("row")))
    found = components(near_links(firsts.select("fp", F.col("fp").alias("node")), max_bits))
    firsts = firsts.join(found, firsts.fp == found.node, "left").groupBy(F.coalesce("component", "fp")).agg(F.min("row").alias("row"))
    counted = rows.groupBy("row").agg(F.count("*").alias("copies")).join(firsts.withColumn("first", F.lit(True)), "row", "left")
    # all rows but the first of each group, and firsts that stand in the table more than once
    marked = counted.where("first IS NULL OR copies > 1").select(F.col("row.doc_id").alias("drop_id"), F.col("row.key").alias("drop_key"), "first")
    marked = materialise(marked)
    kept, repeated = without(docs, marked.where("first IS NULL")), marked.where("first")
    if repeated.isEmpty():
        return kept
    same = docs.doc_id.eqNullSafe(repeated.drop_id) & (F.xxhash64(docs.text).eqNullSafe(repeated.drop_key))
    once = docs.join(repeated, same, "left_semi").withColumn("key_of_row", F.xxhash64("text")).dropDuplicates(["doc_id", "key_of_row"])
    return without(kept, repeated).union(once.select(docs.columns))
