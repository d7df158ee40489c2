"""Tell the language of a text with a string kernel.

Two texts are as similar as the letter pairs and triples they share, each counted once.
A fixed number of landmark texts stands in for the whole training sample (the Nyström
method), and kernel ridge regression against them gives one score per language. Scoring a
batch of texts is then two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.llm.sampling import class_sample

#: Places for letter pairs (exact) and triples (hashed).
PAIRS, TRIPLES = 4_096, 16_384
UNKNOWN = "und"
#: Texts scored at a time, and bytes of a text read at a time.
TEXTS_AT_ONCE, BYTES_AT_ONCE = 256, 1 << 20
#: Parts of the sample that are held out in turn, and the share of held-out texts that score too low to count as known.
PARTS, REJECTED = 3, 0.001


def _alphabet() -> np.ndarray:
    """0 for separators, 1 to 26 for a-z in either case, the rest for other bytes of UTF-8."""
    codes = np.zeros(256, np.uint32)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = 27 + np.arange(128) % 37
    return codes


CODES = _alphabet()


def presence(texts: list[bytes]) -> np.ndarray:
    """One 0/1 row per UTF-8 text: which letter pairs and triples stand anywhere in it."""
    rows = np.zeros((len(texts), PAIRS + TRIPLES), np.uint8)
    for row, text in zip(rows, texts):
        for at in range(0, len(text), BYTES_AT_ONCE):
            code = CODES[np.frombuffer(text[max(0, at - 2) : at + BYTES_AT_ONCE], np.uint8)]
            pair = code[:-1] << np.uint32(6) | code[1:]
            row[pair] = 1
            triple = (pair[:-1] << np.uint32(6) | code[2:]) * np.uint32(2654435761)
            row[PAIRS + (triple >> np.uint32(18))] = 1
    return rows


def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared pairs and triples, divided by the geometric mean of both texts' counts."""
    rows, landmarks = rows.astype(np.float32), landmarks.astype(np.float32)
    size = np.sqrt(np.outer(rows.sum(1), landmarks.sum(1)))
    return rows @ landmarks.T / np.maximum(size, 1)


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # presence rows, packed to bits
    weights: np.ndarray  # landmarks x languages
    least: float = 0.0  # score from which a text counts as written in a learned language

    def score(self, texts: list[bytes]) -> np.ndarray:
        return kernel(presence(texts), np.unpackbits(self.landmarks, axis=1)) @ self.weights

    def score_packed(self, bits: np.ndarray) -> np.ndarray:
        return kernel(np.unpackbits(bits, axis=1), np.unpackbits(self.landmarks, axis=1)) @ self.weights

    def predict(self, text: Column) -> Column:
        """(lang string, score double) of a text column; ``und`` and 0 where it is null or has no letter."""

        @F.arrow_udf(T.StructType().add("lang", T.StringType()).add("score", T.DoubleType()))
        def of_texts(texts: pa.Array) -> pa.Array:
            lang, best = [], []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                some = [t.as_py() or "" for t in texts[at : at + TEXTS_AT_ONCE]]
                known = [bool(self.languages) and any(map(str.isalpha, t)) for t in some]
                scores = self.score([t.encode() for t in some]) if any(known) else np.zeros((len(some), 1))
                top = scores.argmax(1)
                lang += [self.languages[i] if k else UNKNOWN for i, k in zip(top, known)]
                best += [float(min(1, max(0, s))) if k else 0.0 for s, k in zip(scores.max(1), known)]
            return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(best, pa.float64())], ["lang", "score"])

        return of_texts(text)


def fit(docs: DataFrame, labels: DataFrame, per_language: int = 300, landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
    """Learn from up to ``per_language`` texts of every language in ``labels`` (doc_id, label).

    The sample reaches the driver as about 2.5 kB per text, however long the texts are.
    Without labels, the model knows no language and answers ``und``. The least score of a
    known language comes from texts held out of the sample.
    """

    @F.arrow_udf(T.BinaryType())
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([np.packbits(presence([(t.as_py() or "").encode()])[0]).tobytes() for t in texts], pa.binary())

    sample = class_sample(docs, labels, per_language).select("doc_id", "label", packed("text").alias("bits")).toPandas()
    sample = sample.sort_values("doc_id")
    if not len(sample):
        return LanguageModel([], np.zeros((0, (PAIRS + TRIPLES) // 8), np.uint8), np.zeros((0, 0)))
    bits, label = np.frombuffer(b"".join(sample["bits"]), np.uint8).reshape(len(sample), -1), sample["label"].to_numpy()
    model, part = _solve(bits, label, landmarks, ridge), np.arange(len(sample)) % PARTS
    # each part is scored by a model that has not seen it
    held_out = [_solve(bits[part != i], label[part != i], landmarks, ridge).score_packed(bits[part == i]).max(1) for i in set(part) if len(sample) > 1]
    model.least = float(np.quantile(np.concatenate(held_out), REJECTED)) if held_out else 0.0
    return model


def _solve(bits: np.ndarray, label: np.ndarray, landmarks: int, ridge: float) -> LanguageModel:
    """Kernel ridge regression of the labels on the packed presence rows of their texts."""
    languages, which, size = np.unique(label.astype(str), return_inverse=True, return_counts=True)
    # landmarks take turns between the languages
    turn = pd.Series(which).groupby(which).cumcount().to_numpy()
    chosen = bits[np.argsort(turn, kind="stable")[:landmarks]]
    near = kernel(np.unpackbits(bits, axis=1), np.unpackbits(chosen, axis=1)).astype(float)
    own = kernel(np.unpackbits(chosen, axis=1), np.unpackbits(chosen, axis=1)).astype(float)
    target = (which[:, None] == np.arange(len(languages))[None, :]).astype(float)
    even = 1 / size[which][:, None]  # every language weighs the same
    left = near.T @ (near * even) + ridge * own + 1e-6 * np.eye(len(chosen))
    return LanguageModel(languages.tolist(), chosen, np.linalg.solve(left, near.T @ (target * even)).astype(np.float32))
