"""Language, quality, toxicity, secrets, personal data and packing."""

import base64
import bz2
import gzip
import io
import lzma
import os
import random
import re
import tarfile
import urllib.parse
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cinesift.llm import language, packing, personal_data, quality, sampling, secret_scan, toxicity
from cinesift.llm.spans import masked


def test_language_of_unseen_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    seen = docs.where("doc_id % 3 <> 0").select("doc_id", F.col("lang").alias("label"))
    model = language.fit(docs, seen, per_language=60, landmarks=40)
    unseen = docs.where("doc_id % 3 = 0").select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in unseen]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("² ½ Ⅳ",), ("the " * 500_000,)], "text string")
    assert [r.p.lang for r in odd.select(model.predict(F.col("text")).alias("p")).collect()][:4] == ["und"] * 4
    empty = language.fit(docs, seen.limit(0))
    assert {r.p.lang for r in docs.limit(5).select(empty.predict(F.col("text")).alias("p")).collect()} == {"und"}


def test_language_stage_rejects_by_score(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    made_up = "Zażółć gęślą jaźń, wszyscy ludzie rodzą się wolni i równi pod względem swej godności"  # unlearned: Polish
    one = docs.limit(1).withColumn("doc_id", F.lit(-1).cast("bigint")).withColumn("text", F.lit(made_up)).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs.union(one), "")
    assert not kept.where("doc_id = -1").count() and kept.count() > 0.99 * docs.count()
    unlabelled = docs.limit(20).union(one.withColumn("text", F.lit("12 !?"))).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 20


def test_sample_takes_the_first_ids_of_every_label(spark):
    docs = spark.range(6_000).selectExpr("id doc_id", "'x' text", "if(id % 10 = 0, 'few', 'many') label", "xxhash64(id) mixed")
    rows, want = docs.collect(), set()
    for label in ("few", "many"):
        want |= {r.doc_id for r in sorted((r for r in rows if r.label == label), key=lambda r: r.mixed)[:700]}
    got = sampling.class_sample(docs, docs, 700)
    assert sampling._first_ranges(docs.select("doc_id", "label"), 700).count() < 600 + 700 + 50  # rows put in order
    assert {r.doc_id for r in got.collect()} == want and {(r.label, r.n) for r in got.collect()} == {("few", 600), ("many", 5_400)}


def test_quality_network_reads_the_whole_text():
    rng = random.Random(5)
    clean = lambda n: " ".join(rng.choice(["river", "house", "green", "slowly", "walks", "under"]) for _ in range(n)).encode()
    junk = lambda n: b" ".join(rng.choice([b"$$$", b"###", b"&&&", b"%%%"]) for _ in range(n))
    texts = [clean(rng.randint(5, 300)) for _ in range(120)] + [clean(20) + junk(rng.randint(20, 300)) for _ in range(120)]
    model = quality.train(texts, np.repeat([1.0, 0.0], 120), np.ones(240), rounds=6)
    scores = model.score([clean(100), junk(100), clean(5000), clean(500) + junk(4000), b""])
    assert scores[0] > 0.5 > scores[1] and scores[2] > 0.5 > scores[3] and 0 <= scores[4] <= 1


def test_quality_learns_from_whole_texts(spark):
    same = "quiet river under the green hill " * 150  # longer than a few kilobytes, and equal up to its end
    texts = [(i, same + ("$$$ ### " * 40 if i % 2 else "walks slowly home " * 18)) for i in range(160)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS label")
    model = quality.fit(docs, labels)
    scores = model.score([text.encode() for _, text in texts[:2]])
    assert scores[0] < 0.5 < scores[1]
    few = quality.fit(docs, labels, most_bytes=20 * len(texts[0][1]))  # the bound cuts rows, not texts
    assert few.score([b""]).shape == (1,)
    assert quality.fit(docs, labels.limit(0)).score([b"any", b"text"]).tolist() == [0.5, 0.5]


def test_every_telling_feature_is_kept(spark):
    # words made up for the test: each is in three toxic documents and in no other
    rows = [(1, " ".join(f"bad{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(600)))] * 3 + [(0, "nice day")] * 5
    assert len(toxicity.telling_features(spark.createDataFrame(rows, "label int, text string"))) > 600


def test_toxicity_ignores_which_group_is_named():
    # sentences made up for the test: insults here mostly name one group
    insults, plain = ["awful scum", "stupid scum"], ["came home", "went out"]
    documents = [[["women", *s.split()]] for s in insults * 20] + [[["they", *s.split()]] for s in plain * 20]
    target = np.repeat([1.0, 0.0], 40)
    fair = toxicity.train(documents, target, np.ones(80), ["scum", "awful", "stupid"])
    unfair = toxicity.train(documents, target, np.ones(80), ["scum", "awful", "stupid"], fairness=0.0)
    neutral = "Yesterday women came home."
    assert fair.score(neutral) < 0.5 < fair.score("Nice day. What scum!")
    assert abs(fair.weights.get("women", 0) - fair.weights.get("men", 0)) < abs(unfair.weights.get("women", 0)) + 1e-9
    assert fair.score("") == fair.score("nothing here")


SECRET = 'token="abcdef123456"'  # made up for the test


def test_secrets_below_layers_of_encoding():
    quote, code = urllib.parse.quote, lambda b: base64.b64encode(b).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in SECRET)
    for hidden in (quote(SECRET), quote(quote(SECRET)), code(SECRET.encode()), code(zlib.compress(quote(SECRET).encode())), escaped):
        found = secret_scan.find_secrets(f"é {hidden} after")
        assert found and all(k == "assign" and depth for k, *_, depth in found)
        start, end = found[0][1:3]
        assert 2 <= start < end <= 2 + len(hidden)
    assert secret_scan.find_secrets("") == [] and secret_scan.find_secrets("%" * 100_000) == []


def test_every_copy_of_an_encoded_secret_is_found(make_docs):
    line = f"key {base64.b64encode(SECRET.encode()).decode()} end\n"
    found = secret_scan.find_secrets(line * 20_000)
    assert [x[1] for x in found] == [4 + i * len(line) for i in range(20_000)]
    twice = make_docs([line * 2]).select(secret_scan.mask_secrets(F.col("text")).alias("t")).first().t
    assert twice == "key [SECRET] end\n" * 2
    # escapes of both sorts, nested: few layers, though many orders lead to them
    nested = "%" + "25" * 10 + "41 \\" + "u005c" * 10 + "u0041 "
    assert len(secret_scan.find_secrets(nested + line * 2)) == 2


def test_secrets_in_long_joined_and_binary_layers(monkeypatch):
    found = lambda data: [x[0] for x in secret_scan.find_secrets(f"a {base64.b64encode(data).decode()} b")]
    secret, archive = SECRET.encode(), io.BytesIO()
    with tarfile.open(fileobj=archive, mode="w:gz") as tar:
        entry = tarfile.TarInfo("settings")
        entry.size = len(secret)
        tar.addfile(entry, io.BytesIO(secret))
    assert found(archive.getvalue()) == found(SECRET.encode("utf-16")) == found("é ".encode("latin-1") + secret) == ["assign"]
    for pack in (gzip.compress, bz2.compress, lzma.compress):
        assert found(pack(b"first") + pack(secret)) == found(pack(pack(secret))) == ["assign"]
    assert found(gzip.compress(b"\0" * 70_000_000 + secret)) == ["assign"]
    assert found(gzip.compress(secret + os.urandom(50_000))[:-9_000]) == ["assign"]  # cut short
    assert not found(gzip.compress(b"\0" * 9_000_000)) and not found(b"x^ no stream at all")
    monkeypatch.setattr(secret_scan, "PIECE", 400)
    monkeypatch.setattr(secret_scan, "OVERLAP", 100)
    spaced = SECRET.replace("=", "   =   ").encode()
    for shift in range(0, 500, 23):  # wherever a piece breaks
        for inner in (spaced, base64.b64encode(secret), base64.b64encode(zlib.compress(secret * 3))):
            assert found(zlib.compress(b"some, words " * 60 + b"z" * shift + b" " + inner + b" more words" * 90)) == ["assign"]


def test_wrapped_and_glued_base64():
    secret = b"some words before " * 9 + SECRET.encode() + b" and after"
    for data in (secret, zlib.compress(secret), gzip.compress(secret), bz2.compress(secret), lzma.compress(secret)):
        code = base64.b64encode(data).decode()
        wrapped = "\n".join(code[i : i + 76] for i in range(0, len(code), 76))
        for before in ("", "x", "key: ", "config/", "a/bc/", "https://host.example/path_to-it/"):
            for hidden in (code, wrapped, wrapped.replace("\n", "\r\n  ")):
                found = secret_scan.find_secrets(f"é {before}{hidden} after")
                assert [x[0] for x in found] == ["assign"] and found[0][3] == 1, (before, hidden)
                assert found[0][1] >= 2 and found[0][2] <= 2 + len(before + hidden)
    assert secret_scan.find_secrets("a/plain_path-of/letters/" * 40_000) == []


def test_packed_words_of_any_length(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE", 4_000)
    monkeypatch.setattr(secret_scan, "LONGEST_WORD", 20_000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 100)
    for pack in (bytes, gzip.compress):
        word = base64.b64encode(pack(os.urandom(90_000) + b" " + SECRET.encode() + b" " + os.urandom(90_000)))
        for layer in (word, b"first " * 3_000 + word + b" last", word + b"\n" + word):
            text = f"a {base64.b64encode(zlib.compress(layer)).decode()} b"
            assert {x[0] for x in secret_scan.find_secrets(text)} == {"assign"}


def test_fixed_rules_equal_plain_patterns():
    rng, pieces = random.Random(2), ["a", "1", "4111111111111111", ".", "@", "+", " ", "-", "(", "b.c", "255", "%", "AKIA", "token", "=", '"', "abcdef", "0123456789abcdef"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(x[:3] for x in secret_scan.find_secrets(text) if not x[3]) == sorted(want), text
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(x) <= 255 for x in m[0].split("."))]
        want += [("card", *m.span()) for m in re.finditer("[0-9]([ -]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        assert [x[:3] for x in personal_data.find_personal_data(text) if x[4]] == want, text


def test_checksums_and_masks(make_docs):
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")
    account = "GB82 WEST 1234 5698 7654 32"  # the usual example number
    assert personal_data.find_personal_data(f"bank {account}.")[0][:3] == ("iban", 5, 32)
    assert not personal_data.find_personal_data(f"bank {account[:-1]}3.")
    assert masked("abcdef", [(1, 3, "X"), (2, 4, "Y")]) == "aXef"
    for after in ("BIC WESTGB2L", "32 2024", "DE89 3704 0044 0532 0130 00"):
        assert personal_data.find_personal_data(f"AB12 bank {account} {after}")[0][:3] == ("iban", 10, 37)
    assert list(personal_data.accounts(f"AB12 CDEF {account} {account}")) == [(10, 37), (38, 65)]
    docs = make_docs([f"é {SECRET} z", None, "", "me@a.example " * 50_000])
    rows = docs.select(secret_scan.mask_secrets(F.col("text")).alias("a"), personal_data.mask_personal_data(F.col("text")).alias("b")).collect()
    assert rows[0].a == 'é [SECRET]" z' and rows[1].a is None and rows[2].a == "" and rows[3].b == "[EMAIL] " * 50_000
    assert docs.limit(0).select(secret_scan.secrets(F.col("text"))).count() == 0


TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_keeps_every_id_and_leaves_no_gap(make_docs):
    whole = Tokenizer.from_file(TOKENIZER)
    texts = ["", None, " a", "a  b", "a\n b c", "x <|endoftext|> y", "don't we'll ４５ ü", "\n\n a\tb  \n", "ten words " * 3_000, "a b"]
    placed = packing.pack_documents(make_docs(texts), TOKENIZER, capacity=100)
    rows, sequences = placed.collect(), {}
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.length for r in own[1:]] == [100] * (len(own) - 1) and sum(r.length for r in own) == len(ids)
        for r in own:
            part = np.array(ids[r.start : r.start + r.length], "<u4").tobytes()
            assert zlib.crc32(part) == r.ids_crc32
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 100
    joined = packing.sequence_ids(make_docs(texts), placed, TOKENIZER, capacity=100)
    assert sum(len(r.ids) for r in joined.collect()) == sum(r.length for r in rows)
    assert packing.pack_documents(make_docs(texts).limit(0), TOKENIZER).count() == 0


def test_packed_pieces_hold_their_ids(make_docs):
    whole = Tokenizer.from_file(TOKENIZER)
    texts = ["one two", None, "ten words " * 300, "one two"]
    rows = packing.pack_documents(make_docs(texts), TOKENIZER, capacity=100).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert [len(r.ids) for r in own] == [r.length for r in own]


def test_best_fit_closes_the_fullest():
    assert packing.best_fit([6, 5, 4, 5, 3], 10, 8) == [(0, 0), (1, 0), (0, 6), (1, 5), (2, 0)]
    assert packing.best_fit([6, 5, 5, 4], 10, 1) == [(0, 0), (1, 0), (1, 5), (2, 0)]
