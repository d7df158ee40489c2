"""Score the toxicity of a text with a classifier that is fair to the groups it names.

A document is as toxic as its worst sentence, and a sentence is scored by the words and
word beginnings in it. In training, every sentence that names a group of people is also
scored with other groups, and with a neutral word, in that place. Any change of the score
is penalised, so the model learns from what is said and not from who is mentioned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.llm.sampling import class_sample
from cinesift.session import materialise

#: Words that name groups of people and can stand for each other, with a neutral word first.
IDENTITY = (
    ("people", "women", "men", "girls", "boys", "gays", "lesbians", "muslims", "jews", "christians", "immigrants", "refugees"),
    ("person", "woman", "man", "girl", "boy", "lesbian", "muslim", "jew", "christian", "immigrant", "refugee"),
    ("other", "gay", "straight", "trans", "black", "white", "asian", "jewish", "disabled", "old", "young", "foreign"),
)
SWAPS = {w: [x for x in group if x != w] for group in IDENTITY for w in group[1:]}
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[.!?\n]+")
#: Lengths of word beginnings that are features beside whole words.
STARTS = (4, 5, 6)


def features(word: str) -> list[str]:
    """A lower-case word and its beginnings, marked by an asterisk."""
    return [word, *(word[:n] + "*" for n in STARTS if len(word) > n)]


def telling_features(sample: DataFrame, least_documents: int = 3, lift: float = 10.0) -> list[str]:
    """All features that are at least ``lift`` times as common in toxic documents.

    ``sample`` has label and text. A feature needs ``least_documents`` toxic documents.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    begun = lambda n: F.transform(F.filter("w", lambda w: F.length(w) > n), lambda w: F.concat(w.substr(1, n), F.lit("*")))
    each = sample.select("label", words.alias("w")).select("label", F.explode(F.array_distinct(F.concat("w", *map(begun, STARTS)))).alias("feature"))
    toxic, clean = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    counted = each.where("feature <> ''").groupBy("feature").agg(toxic.alias("toxic"), clean.alias("clean"))
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    ratio = size.get(0, 0) / max(1, size.get(1, 0))
    chosen = counted.where((F.col("toxic") >= least_documents) & (F.col("toxic") * ratio >= lift * (F.col("clean") + 0.5)))
    return sorted(r.feature for r in chosen.select("feature").collect())


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        self.stems = {w[: min(STARTS)].rstrip("*") for w in self.weights}

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        low, short = text.lower(), min(STARTS)
        words = {w for w in set(WORD.findall(low)) if w[:short] in self.stems}
        known = {w: x for w in words if (x := sum(self.weights.get(f, 0.0) for f in features(w)))}
        worst = 0.0
        if known:
            worst = max(sum(known.get(w, 0.0) for w in set(WORD.findall(s))) for s in SENTENCE.split(low))
        return float(1 / (1 + np.exp(-np.clip(self.bias + worst, -30, 30))))

    def predict(self, text: Column) -> Column:
        """The score of a text column; null counts as empty."""

        @F.arrow_udf(T.DoubleType())
        def of_texts(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(t.as_py() or "") for t in texts], pa.float64())

        return of_texts(text)


def train(
    documents: list[list[list[str]]], target: np.ndarray, weight: np.ndarray, vocabulary: list[str],
    fairness: float = 4.0, sparsity: float = 1e-4, steps: int = 400,
) -> ToxicityModel:
    """Fit weights for ``vocabulary`` on documents given as sentences of distinct words.

    ``fairness`` weighs the penalty for score changes under swapped groups, and
    ``sparsity`` the sum of absolute weights.
    """
    vocabulary = list(dict.fromkeys([*vocabulary, *(w for group in IDENTITY for w in group)]))
    place = {f: i for i, f in enumerate(vocabulary)}
    coded = lambda words: [place[f] for w in words for f in features(w) if f in place]
    flat, owner, swapped = [[] for _ in documents], list(range(len(documents))), []  # each has an empty sentence
    for i, sentences in enumerate(documents):
        for words in sentences:
            if own := coded(words):
                flat.append(own)
                owner.append(i)
                for w in set(words) & SWAPS.keys():
                    rest = [x for x in words if x != w]
                    swapped += [(len(flat) - 1, coded([*rest, x])) for x in SWAPS[w]]
    rows, owner = _matrix(flat, len(vocabulary)), np.array(owner)
    others, of = _matrix([x for _, x in swapped], len(vocabulary)), np.array([i for i, _ in swapped], int)
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(len(documents)))
    w, bias, speed = np.zeros(len(vocabulary)), 0.0, np.zeros(len(vocabulary) + 1)
    for _ in range(steps):
        raw = _times(rows, w) + bias
        top = np.maximum.reduceat(raw[order], starts)
        # the first worst sentence of each document stands for it; in a toxic one, not the empty one if there are others
        ranked = np.lexsort((np.arange(len(raw)) < len(documents), -raw, owner))
        best = ranked[np.searchsorted(owner[ranked], np.arange(len(documents)))]
        d = weight * (_sigmoid(top) - target) / weight.sum()
        g, gb = _gather(rows, best, d, len(w)), d.sum()
        if len(of):
            p, q = _sigmoid(raw[of]), _sigmoid(_times(others, w) + bias)
            change = 2 * fairness * (p - q) / len(of)
            g += _gather(rows, of, change * p * (1 - p), len(w)) - _gather(others, np.arange(len(of)), change * q * (1 - q), len(w))
            # swapped sentences are labelled like their originals
            e = (weight * target)[owner[of]] * (q - 1) + (weight * (1 - target))[owner[of]] * q
            g += _gather(others, np.arange(len(of)), e / weight.sum() / len(IDENTITY[0]), len(w))
        speed = 0.9 * speed + np.append(g, gb)
        w = w - 3.0 * speed[:-1]
        w = np.sign(w) * np.maximum(np.abs(w) - 3.0 * sparsity, 0)
        bias -= 3.0 * speed[-1]
    return ToxicityModel({f: float(x) for f, x in zip(vocabulary, w) if x}, float(bias))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _matrix(rows: list[list[int]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sparse 0/1 rows as columns and row ends."""
    rows = [sorted(set(r)) for r in rows]
    return np.array([i for r in rows for i in r], int), np.cumsum([0, *map(len, rows)])


def _times(matrix, w: np.ndarray) -> np.ndarray:
    column, ends = matrix
    total = np.concatenate([[0], np.cumsum(w[column])])
    return total[ends[1:]] - total[ends[:-1]]


def _gather(matrix, rows: np.ndarray, value: np.ndarray, width: int) -> np.ndarray:
    """Sum of the given rows, each times its value."""
    column, ends = matrix
    per_row = np.bincount(rows, value, len(ends) - 1)
    return np.bincount(column, np.repeat(per_row, np.diff(ends)), width)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 3_000) -> ToxicityModel:
    """Learn from up to ``per_class`` documents of either label in ``labels`` (doc_id, label 0 or 1).

    Only sentences with a telling feature or a group in them reach the driver.
    Without labels, every score is one half.
    """
    sample = materialise(class_sample(docs, labels, per_class))
    telling = telling_features(sample)
    stems = {f.rstrip("*")[: min(STARTS)] for f in telling} | {w[: min(STARTS)] for g in IDENTITY for w in g}

    @F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
    def sentences(texts: pa.Array) -> pa.Array:
        kept = []
        for t in texts:
            split = [sorted(set(WORD.findall(s))) for s in SENTENCE.split((t.as_py() or "").lower())]
            split = {tuple(w for w in s if w[: min(STARTS)] in stems) for s in split}
            kept.append([list(s) for s in sorted(split) if s])
        return pa.array(kept, pa.list_(pa.list_(pa.string())))

    rows = sample.select("doc_id", "label", "n", sentences("text").alias("s")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    if not rows:
        return ToxicityModel({}, 0.0)
    target = np.array([r["label"] for r in rows], float)
    weight = np.array([r["n"] / max(1, (target == r["label"]).sum()) for r in rows])
    return train([r["s"] for r in rows], target, np.sqrt(weight), telling)
