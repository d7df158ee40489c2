"""Importance resampling against a version that hashes every run of words for itself."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from cinesift.llm import resampling

BUCKETS = 50


def plain_runs(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return words, [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def plain_resample(docs, target, longest, least, percent):
    s, t = (Counter(b for x in texts for b in plain_runs(x, longest)[1]) for texts in ([x for _, x in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total_s + BUCKETS) / ((s[b] + 1) * (total_t + BUCKETS)))) for b in range(BUCKETS)]
    rows = []
    for doc_id, text in docs:
        words, runs = plain_runs(text, longest)
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(words), len(runs), weight, score, None])
    fit = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(fit[: percent * len(fit) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_version(spark, make_docs, longest):
    texts = [f"Word{i % 7} common, été x{i * i % 11} END of it" * (i % 4) for i in range(200)]
    texts += [None, "", " ,;\n", "one", "one", "long TEXT 9 " * 150_000]
    target = ["common word1 of it", None, "Été x4 end", ""]
    docs = make_docs(texts)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs, bench, percent=30, longest=longest, buckets=BUCKETS, least_words=5)
    assert sorted(map(tuple, got.collect())) == plain_resample(list(enumerate(texts)), target, longest, 5, 30)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(f"w{i % 13}" for i in range(100))
    want = Counter(plain_runs(text, 3)[1])
    for words_at_once in (1, 7, 1000):
        monkeypatch.setattr(resampling, "WORDS_AT_ONCE", words_at_once)
        found = resampling.runs([b"", text.encode(), None], 3, BUCKETS)
        assert Counter(b for row, buckets, _ in found for b in buckets.tolist() if (row == 1).all()) == want


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id bigint, text string")
    none = docs.limit(0)
    rows = resampling.resample(docs, none, percent=100, least_words=1).collect()
    assert sorted((r.doc_id or 0, r.score is None, r.rank or 0) for r in rows) == [(0, True, 0), (1, False, 1), (1, False, 2)]
    assert resampling.resample(none, docs).count() == 0
