"""Near duplicates, decontamination, top-k and URL lists against plain versions."""

import os
import re
from datetime import datetime

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cinesift.llm import decontaminate, simhash, topk, url_lists

LONG = " ".join(f"word{i * i % 977}" for i in range(900))
TEXTS = [LONG, LONG, LONG + " end", LONG.upper(), None, "", "  \n", "One", "one", "a b c d e", LONG * 300]


def plain_fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version(monkeypatch):
    for words_at_once in (simhash.WORDS_AT_ONCE, 7):
        monkeypatch.setattr(simhash, "WORDS_AT_ONCE", words_at_once)
        for text in TEXTS[:-1]:
            assert simhash.simhash((text or "").encode()) % 2**64 == plain_fingerprint(text)


def test_trie_walk_finds_the_components_of_all_pairs(monkeypatch):
    random = np.random.default_rng(3)
    centres = random.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (600, 3), dtype=np.uint64)
    keys = np.unique(centres[random.integers(0, 12, 600)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    want = np.arange(len(keys))
    a, b = np.nonzero(np.bitwise_count(keys[:, None] ^ keys[None]) <= 4)
    simhash._merge(want, a, b)
    for pairs in (simhash.PAIRS_AT_ONCE, 50):
        monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", pairs)
        assert (simhash.link_tries(keys, np.array([[0, len(keys)] * 2]), 4) == want).all()


def test_near_duplicates_and_split_groups(make_docs, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_FLOOR", 2)  # cuts even small groups into parts
    docs = make_docs([*TEXTS, LONG], [*range(10, 21), None])
    rows = simhash.near_duplicates(docs).collect()
    marks = [plain_fingerprint(t) for t in TEXTS]
    for row in rows:
        mark, reached, size = row.fp % 2**64, {row.fp % 2**64}, 0
        while size != len(reached):
            size, reached = len(reached), {m for m in marks if any((m ^ r).bit_count() <= 4 for r in reached)}
        assert row.component_id == min(i for i, m in enumerate(marks, 10) if m in reached), mark
    assert len(rows) == len(TEXTS) + 1
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_are_judged_by_their_texts(spark):
    leak = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(None, leak), (None, "clean one"), (None, None), (5, leak), (5, "clean two"), (6, "clean three")]
    docs, bench = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(1, leak)], "item_id int, text string")
    kept = decontaminate.drop_contaminated(docs, bench).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.collect() if r.text != leak)
    rows = [(None, LONG), (None, LONG), (None, LONG.upper()), (None, "one"), (7, "one"), (7, "two"), (8, "two")]
    kept = simhash.keep_representatives(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.text.lower()) for r in kept) == [("7", "one"), ("7", "two"), ("None", LONG)]


def test_shuffled_words_carry_only_their_surroundings(spark):
    split = spark.createDataFrame([(1, 2, 5_000, [str(i) for i in range(5_000)])], "doc_id int, key long, n_words int, w array<string>")
    rows = decontaminate._each_word(split, 10).where("at < 5000").collect()
    assert max(len(r.w) for r in rows) == 19 and all(r.w[r["at"] - r["first"]] == r.word for r in rows)


@pytest.mark.parametrize("most", [decontaminate.BROADCAST_WINDOWS, 0])
def test_contamination_against_a_plain_scan(spark, make_docs, monkeypatch, most):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", most)
    item = "The Quick brown fox jumps over the lazy dog again and again, every day of É"
    texts = [item, "x " + item.upper() + " y", item.replace("É", "é"), "short one!", "a short ONE b short one", None, "", item * 3000, item]
    docs = make_docs(texts, [*range(8), 0])
    bench = spark.createDataFrame([(7, item), (10, "short one"), (11, None), (12, ""), (13, item)], "item_id int, text string")
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in ((7, item), (10, "short one"), (13, item)):
        w = find(t)
        for k in range(max(1, len(w) - 9)):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    want = []
    for i, t in zip([*range(8), 0], texts):
        w, hit, items = find(t), set(), set()
        for n in (2, 10):
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        want.append((i, len(w), len(hit), sorted(items)))
    assert sorted(map(tuple, decontaminate.contamination(docs, bench).collect())) == sorted(want)
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == {r[0] for r in want if not r[2]}
    assert decontaminate.contamination(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert decontaminate.contamination(docs.limit(0), bench).count() == 0


def test_top_k_with_ties_and_bad_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 7)
    monkeypatch.setattr(topk, "FAN_IN", 2)
    random = np.random.default_rng(1)
    rows = [(i, [float(x) for x in random.integers(-3, 3, 4) / 8]) for i in range(90)]
    bad = [(100, None), (110, [1.0, None, 0.0, 0.0]), (120, [float("nan")] * 4), (130, [float("inf")] * 4), (None, [1.0] * 4), (140, [1.0])]
    df = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(df, F.col("vec_id") % 10 == 0, 5).collect()}
    values = np.floor(np.array([v for _, v in rows]) * 256).astype(int)
    want = {}
    for q in range(0, 90, 10):
        scores = values @ values[q]
        best = sorted((i for i in range(90) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, n): (i, scores[i]) for n, i in enumerate(best, 1)}
    assert got == want
    assert topk.top_k(df.limit(0), F.lit(True)).count() == 0


def test_url_lists_hold_as_of_the_fetch(spark):
    at = lambda day: datetime(2024, 1, day)
    log = [("a", "Bad.example", at(5), True), ("a", "bad.example", at(10), False), ("a", "bad.example", at(5), True)]
    log += [("b", "ok.example/x", at(1), True), ("b", None, at(1), True)]
    log = spark.createDataFrame(log, "list string, entry string, changed_at timestamp, listed boolean")
    urls = [("http://www.bad.example/p", 4), ("http://www.bad.example/p", 5), ("http://www.BAD.example/p", 9), ("http://bad.example", 10)]
    urls += [("https://ok.example/x/y?z", 3), ("https://ok.example/xy", 3), (None, 3), ("::not a url", 3), ("http://notbad.example/", 6)]
    odd = ["http://bad.example/a b", "http://bad.example/a|b?{c}", "http://my_shop.bad.example/", "//me:x@bad.example:80/{id}", "http://bad.example.\\x"]
    urls += [(u, 6) for u in odd]
    pages = spark.createDataFrame([(i, u, at(d)) for i, (u, d) in enumerate(urls)], "page_id int, url string, fetched_at timestamp")
    got = {r.page_id: r.entries for r in url_lists.judge(pages, log).collect()}
    blocked = {i: ["a:bad.example"] for i in range(len(urls) - len(odd), len(urls))}
    blocked |= {1: ["a:bad.example"], 2: ["a:bad.example"], 4: ["b:ok.example/x"]}
    assert got == {i: blocked.get(i, []) for i in range(len(urls))}
    assert not url_lists.judge(pages, log.limit(0)).where("blocked").count()
