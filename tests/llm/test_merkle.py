"""The manifest against a tree built level by level in plain Python."""

import hashlib

from pyspark.sql import functions as F

from cinesift.llm import merkle, queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and for every leaf the siblings of each level with its place among them."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            proofs[leaf].append(("".join(run[: i % 16] + run[i % 16 + 1 :]), i % 16))
            at[leaf] = i // 16
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain_manifest(rows):
    """(doc_id, leaf) to subroot, root and proof; rows are (doc_id, source, leaf)."""
    groups = {}
    for doc_id, source, leaf in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), r[2])):
        groups.setdefault(source, []).append((doc_id, leaf))
    trees = [(found, *plain_tree([leaf for _, leaf in found])) for found in groups.values()]
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return {
        row: (subroot, root, own + upper)
        for (found, subroot, proofs), upper in zip(trees, above)
        for row, own in zip(found, proofs)
    }


def test_trees_of_all_heights(spark):
    sizes = {None: 300, "a": 5000, "B": 1, "é": 17, "": 16, "c": 256, "d": 257, "z": 4097}
    rows = [(i * 31 + n, source, sha(f"{source}{i}")) for source, size in sizes.items() for n, i in enumerate(range(size))]
    df = spark.createDataFrame(rows, "id bigint, part string, leaf string")
    df = df.withColumn("tree", F.lit("kept")).withColumn("proof", F.lit("replaced")).withColumn("at", F.lit(1.5))
    want = plain_manifest(rows)
    got = merkle.manifest(df, "part", "id").withColumn("folded", merkle.root_from(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, [tuple(s) for s in r.proof]) == want[r.id, r.leaf]
        assert r.folded == r.root and (r.tree, r["at"]) == ("kept", 1.5)


def test_audit_of_odd_documents(spark):
    long = "Ab é " * 50_000
    rows = [(1, "s", "en", 2, "Hi"), (2, "s", None, None, None), (3, None, "en", 0, ""), (None, "s", "de", 5, long), (4, "t", "en", 1, "x")]
    rows += [rows[0], rows[3]]  # repeated rows are leaves of their own
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    docs = spark.createDataFrame(rows, schema).withColumn("received_text", F.expr("if(doc_id = 1, 'hi', text)"))
    want = plain_manifest([(r[0], r[1], plain_leaf(*r)) for r in rows])
    got = queries.audited_documents(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        subroot, root, proof = want[r.doc_id, r.leaf]
        assert (r.subroot, r.root, r.proof_sha256) == (subroot, root, sha("".join(s for s, _ in proof)))
        assert r.verified == (r.doc_id != 1) == (r.folded_root == root)


def test_small_tables(spark):
    empty = spark.createDataFrame([], "g string, id int, leaf string")
    assert merkle.manifest(empty, "g", "id").collect() == []
    one = merkle.manifest(spark.createDataFrame([("g", 1, "ab")], empty.schema), "g", "id").first()
    assert (one.root, one.subroot, one.proof) == ("ab", "ab", [])
