"""Jobs without an SQL statement checked against plain-Python versions on
small rows built here, odd rows included (null text, blank or repeated
genres, missing metadata, single-item strata)."""

from __future__ import annotations

import math
from datetime import date
import unicodedata
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F
from cinesift.operators import features as feat
from cinesift.operators.split import expected_test_total, stratified_split
from cinesift.operators.tfidf import tfidf

# Invented synopses for the test, with accents, stop words, repeats, markup and an empty one.
DOCS = [
    ("m1", "The café owner hides a secret map of the old harbour."),
    ("m2", "A secret map leads two sisters to the old harbour and a café."),
    ("m3", "Robots, robots and more robots rebuild the harbour city."),
    ("m4", None),
    ("m5", "   "),
    ("m6", "Naïve détective follows <b>the</b> map; visit www.example.org for more."),
    ("m7", "harbour"),
    ("m8", "Secret secret SECRET harbour map map."),
]


def _strip(t: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFKD", t) if not unicodedata.combining(ch))


def brute_tfidf(cleaned: dict[str, str], n_docs: int) -> dict[tuple[str, str], float]:
    stops = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    per_doc = {}
    for mid, text in cleaned.items():
        toks = [t.lower() for t in regex.findall(r"(?u)\b\w\w+\b", _strip(text))]
        kept = [t for t in toks if t not in stops]
        per_doc[mid] = Counter(kept + [f"{a} {b}" for a, b in zip(kept, kept[1:])])
    assert n_docs < 10
    min_df, max_df = 1, 1.0
    df = Counter(t for c in per_doc.values() for t in c)
    vocab = [t for t in df if min_df <= df[t] <= max_df * n_docs]
    idf = {t: math.log((1 + n_docs) / (1 + df[t])) + 1 for t in vocab}
    out = {}
    for mid, c in per_doc.items():
        w = {t: c[t] * idf[t] for t in c if t in idf}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out.update({(mid, t): v / norm for t, v in w.items()})
    return out


def test_tfidf_spreads_documents_over_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(f"m{i}", f"quiet harbour number{i % 5}") for i in range(40)], "movie_id string, text string")
    whole = {(r.movie_id, r.term): r.weight for r in tfidf(docs).collect()}
    monkeypatch.setattr("cinesift.operators.tfidf.DOCS_PER_TASK", 4)
    spread = tfidf(docs, max_df=1.0)
    assert spread.select(F.spark_partition_id()).distinct().count() > 5
    assert {(r.movie_id, r.term): r.weight for r in tfidf(docs).collect()} == pytest.approx(whole)


def _split_items(spark, n_drama=23, n_comedy=9, n_horror=5):
    rows = []
    i = 0
    for genre, n in (("Drama", n_drama), ("Comedy", n_comedy), (" Horror ", n_horror)):
        for _ in range(n):
            rows.append((f"m{i}", [genre, "Action"]))
            i += 1
    rows += [(f"m{i}", ["Western"]), (f"m{i + 1}", None), (f"m{i + 2}", ["", "Drama"]), (f"m{i + 3}", [])]
    return spark.createDataFrame(rows, "movie_id string, genres array<string>")


@pytest.mark.parametrize("test_size", [0.2, 0.25, 0.5])
def test_stratified_split_quotas(spark, test_size):
    items = _split_items(spark)
    out = stratified_split(items, test_size=test_size, seed=7).toPandas()
    assert sorted(out.movie_id) == sorted(r.movie_id for r in items.collect())
    n = len(out)
    assert (out.split == "test").sum() == expected_test_total(n, test_size)
    # a single-item genre falls into "Other" together with items without a first genre
    assert set(out.stratum) == {"Drama", "Comedy", "Horror", "Other"}
    for stratum, g in out.groupby("stratum"):
        exact = len(g) * test_size
        assert math.floor(exact) <= (g.split == "test").sum() <= math.ceil(exact), stratum
    again = stratified_split(items, test_size=test_size, seed=7).toPandas()
    assert out.sort_values("movie_id").split.tolist() == again.sort_values("movie_id").split.tolist()


def test_stratified_split_small_collection_unstratified(spark):
    items = _split_items(spark, 3, 2, 1).limit(8)
    out = stratified_split(items, test_size=0.25).toPandas()
    assert (out.split == "test").sum() == expected_test_total(len(out), 0.25)


PCA_SCHEMA = (
    "movie_id string, metadata struct<runtime int, budget bigint, revenue bigint, popularity double>, "
    "ratings struct<average double, count bigint>, cast array<string>, crew array<string>"
)


def _pca_items(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        rt = int(rng.integers(70, 180))
        budget = int(rng.integers(0, 10**8))
        rows.append((
            f"m{i}",
            None if i % 17 == 0 else (None if i % 5 == 0 else rt, budget, budget * 2 + int(rng.integers(0, 10**7)), float(rng.random() * 50)),
            (float(rng.random() * 10), int(rng.integers(0, 5000))),
            ["a"] * int(rng.integers(0, 12)),
            ["b"] * (7 if i % 3 else 0),
        ))
    return spark.createDataFrame(rows, PCA_SCHEMA)


def test_pca_matches_numpy(spark):
    items = _pca_items(spark)
    got = {r.movie_id: (r.pc, r.explained) for r in feat.pca_projection(items, 3).collect()}
    pdf = items.select("movie_id", *feat.numeric_columns()).toPandas().set_index("movie_id")
    x = pdf[list(feat.NUMERIC_FEATURES)].astype(float)
    sd = x.std(ddof=0).replace(0, 1.0).fillna(1.0)
    z = ((x - x.mean()) / sd).fillna(0.0).to_numpy()
    zc = z - z.mean(axis=0)
    vals, vecs = np.linalg.eigh(zc.T @ zc / len(zc))
    order = np.argsort(vals)[::-1][:3]
    proj = zc @ vecs[:, order]
    explained = vals[order] / vals.sum()
    mine = np.array([got[m][0] for m in pdf.index])
    for k in range(3):
        sign = 1.0 if np.dot(mine[:, k], proj[:, k]) >= 0 else -1.0
        assert np.allclose(mine[:, k] * sign, proj[:, k], atol=1e-6)
    assert np.allclose(got[pdf.index[0]][1], explained, atol=1e-9)


def test_feature_export_round_trip(spark, tmp_path):
    table = spark.createDataFrame(
        [("m1", "One", 1999, [float(i) for i in range(len(feat.EXPORT_FEATURES))]),
         ("m2", None, None, [0.0] * len(feat.EXPORT_FEATURES))],
        "movie_id string, title string, release_year int, features array<double>",
    )
    paths = {kind: str(tmp_path / "export" / kind) for kind in ("parquet", "csv", "json", "feature_catalog")}
    feat.export_features(table, str(tmp_path / "export"))
    want = sorted(tuple(r) for r in table.collect())
    back = spark.read.parquet(paths["parquet"]).select(*table.columns)
    assert sorted(tuple(r) for r in back.collect()) == want
    js = spark.read.schema(table.schema).json(paths["json"])
    assert sorted(tuple(r) for r in js.collect()) == want
    csv = spark.read.option("header", True).option("inferSchema", True).csv(paths["csv"])
    assert csv.columns == ["movie_id", "title", "release_year", *feat.EXPORT_FEATURES]
    row = csv.where("movie_id = 'm1'").first()
    assert [float(row[n]) for n in feat.EXPORT_FEATURES] == [float(i) for i in range(len(feat.EXPORT_FEATURES))]
    names = spark.read.json(paths["feature_catalog"]).orderBy("position")
    assert [r.name for r in names.collect()] == list(feat.EXPORT_FEATURES)


@pytest.mark.parametrize("n", [7, 12_000])
def test_one_hot_covers_every_category(spark, n):
    from cinesift.operators import encode

    index = encode.category_index(spark.range(n).selectExpr("concat('v', id) v"), F.col("v"))
    items = spark.createDataFrame([("a", "v3"), ("b", None), ("c", "unseen")], "movie_id string, v string")
    rows = encode.one_hot(items, F.col("v"), index).collect()
    assert len(rows) == 3 * n
    assert [(r.movie_id, r.category) for r in rows if r.value] == [("a", "v3")]


def test_group_scaling_matches_numpy(spark):
    rng = np.random.default_rng(5)
    names = ["genre_drama", "genre_comedy", "runtime_std", "cast_size", "crew_size", "plain", "cast_const"]
    rows = []
    for i in range(40):
        for n in names:
            x = None if (i + len(n)) % 11 == 0 else float(rng.integers(0, 9) if n != "cast_const" else 3.0)
            rows.append((f"m{i}", n, x))
    long = spark.createDataFrame(rows, "movie_id string, feature string, x double")
    got = {(r.movie_id, r.feature): r.value for r in feat.scale_by_prefix(long).collect()}
    pdf = long.toPandas()
    for n, g in pdf.groupby("feature"):
        x = g.x.dropna().to_numpy()
        if n.startswith("genre_"):
            rng_ = x.max() - x.min()
            f = (lambda v: 0.0) if rng_ == 0 else (lambda v, lo=x.min(), r=rng_: (v - lo) / r)
        elif n.startswith("runtime_"):
            sd = x.std() or 1.0
            f = lambda v, m=x.mean(), s=sd: (v - m) / s
        elif n.startswith(("cast_", "crew_")):
            q1, med, q3 = np.percentile(x, [25, 50, 75])
            iqr = (q3 - q1) or 1.0
            f = lambda v, m=med, s=iqr: (v - m) / s
        else:
            f = lambda v: v
        for r in g.itertuples():
            want = None if r.x is None or np.isnan(r.x) else f(r.x)
            have = got[(r.movie_id, n)]
            assert (want is None and have is None) or math.isclose(have, want, abs_tol=1e-9), (n, r.movie_id)


CAST_SCHEMA = (
    "movie_id string, cast array<struct<name string, gender string, birth_year int>>, "
    "crew array<struct<name string, job string, gender string, birth_year int>>"
)


def _cast_items():
    # made-up people: mixed-case and padded gender labels, numeric codes, unknown birth years
    people = [("A", "Female", 1980), ("B", " female ", None), ("C", "Male", 1950), ("D", None, 1999), ("E", "2", 2001)]
    rows = []
    for i in range(25):
        cast = None if i % 9 == 0 else [dict(zip(("name", "gender", "birth_year"), people[(i + k) % 5])) for k in range(i % 6)]
        crew = [] if i % 4 == 0 else [{"name": f"P{k}", "job": "Director", "gender": people[(i * k) % 5][1], "birth_year": people[(i + k) % 5][2]} for k in range(1 + i % 3)]
        rows.append((f"m{i}", cast, crew))
    return rows


def test_cast_crew_features_match_python(spark):
    rows = _cast_items()
    items = spark.createDataFrame(rows, CAST_SCHEMA)
    got = {r.movie_id: r.asDict() for r in feat.cast_crew_features(items, reference_year=2024).collect()}

    def share(part, whole, default):
        return len(part) / len(whole) if whole else default

    raw = {}
    for mid, cast, crew in rows:
        cast, crew = cast or [], crew or []
        raw[mid] = {"n_cast": float(len(cast)), "n_crew": float(len(crew))}
        for kind, members in (("cast", cast), ("crew", crew)):
            genders = [m["gender"].strip().lower() for m in members if m["gender"] is not None]
            ages = [2024 - m["birth_year"] for m in members if m["birth_year"] is not None]
            known = [m for m in members if m["gender"] is not None or m["birth_year"] is not None]
            raw[mid][f"{kind}_mean_age"] = 0.0 if not members else sum(ages) / len(ages) if ages else 35.0
            raw[mid][f"{kind}_female_share"] = share([g for g in genders if g == "female"], genders, 0.5)
            raw[mid][f"{kind}_known"] = share(known, members, 0.0)
    for col in feat.CAST_CREW_COLUMNS:
        xs = np.array([raw[m][col] for m in raw])
        sd = xs.std() or 1.0
        for m in raw:
            assert math.isclose(got[m][col], (raw[m][col] - xs.mean()) / sd, abs_tol=1e-9), (m, col)


def test_mutual_info_matches_python(spark):
    items = _pca_items(spark)
    got = {r.feature: (r.mi, r.rank, r.kept) for r in feat.mutual_info_k_best(items, k=3, bins=10).collect()}
    pdf = items.select(feat.rating_band(F.col("ratings.average")).alias("label"), *feat.numeric_columns()).toPandas()
    pdf = pdf[pdf.label.notna()]
    mis = {}
    for col in feat.NUMERIC_FEATURES:
        x = pdf[col].fillna(0.0).astype(float).to_numpy()
        s = np.sort(x)
        # exact quantiles by rank: the smallest value whose rank reaches q * n
        edges = [s[max(math.ceil(q / 10 * len(s)), 1) - 1] for q in range(1, 10)]
        bins = np.array([sum(e < v for e in edges) for v in x])
        labels = pdf.label.to_numpy()
        n = len(x)
        mi = 0.0
        for b in set(bins):
            for lab in set(labels):
                nbl = int(((bins == b) & (labels == lab)).sum())
                if nbl:
                    mi += nbl / n * math.log(nbl * n / ((bins == b).sum() * (labels == lab).sum()))
        mis[col] = mi
    order = sorted(mis, key=lambda c: (-mis[c], c))
    for rank, col in enumerate(order, 1):
        assert math.isclose(got[col][0], mis[col], abs_tol=1e-9), col
        assert got[col][1] == rank and got[col][2] == (rank <= 3)
