"""Score the quality of a text with a small convolutional network over its bytes.

Learned filters slide over the whole text. Each filter keeps its strongest response in
every chunk of 256 bytes, and chunks overlap by half. A hidden layer rates the chunks;
their mean and their maximum together give one probability. Training and scoring are plain
numpy: a filter is a table of one weight per byte value and place, so a response is a few
table lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinesift.llm.sampling import class_sample
from cinesift.session import materialise

FILTERS, WIDTH, HIDDEN = 32, 8, 16
#: Bytes in half a chunk, and from one filter position to the next.
HALF, STRIDE = 128, 2
#: Half chunks scored at a time (a long text is read in as many steps as it needs).
HALVES_AT_ONCE = 4_096
#: Half chunks whose responses are held at a time in training.
RESPONSES_AT_ONCE = 2_048
#: A text may take this share of the bytes that training reads; longer ones are not sampled.
LARGEST_SHARE = 1 / 16


def windows(text: bytes) -> np.ndarray:
    """Half chunks of a text, each with the bytes that filters reach beyond it."""
    count = max(1, -(-len(text) // HALF))
    padded = np.frombuffer(text.ljust(count * HALF + WIDTH, b"\0")[: count * HALF + WIDTH], np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, HALF + WIDTH)[: count * HALF : HALF]


@dataclass
class QualityModel:
    filters: np.ndarray  # place x byte x filter
    hidden: np.ndarray  # (filters + 1) x hidden
    out: np.ndarray  # 2 hidden + 1

    def tables(self) -> list[np.ndarray]:
        """Filter weights for each two neighbouring bytes, so that two places share a lookup."""
        return [(self.filters[k][:, None] + self.filters[k + 1][None]).reshape(-1, FILTERS) for k in range(0, WIDTH, 2)]

    @staticmethod
    def responses(halves: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Filter responses, position first (numpy takes maxima fastest that way): position x half chunk x filter."""
        wide = halves.T.astype(np.int32)
        codes = wide[:-1] * 256 + wide[1:]
        total = np.take(tables[0], codes[0:HALF:STRIDE], 0, mode="clip")
        for i, table in enumerate(tables[1:], 1):
            total += np.take(table, codes[2 * i : 2 * i + HALF : STRIDE], 0, mode="clip")
        return total

    def chunks(self, best: np.ndarray) -> np.ndarray:
        """Strongest response per chunk from those of its two halves, and a constant."""
        both = np.maximum(best[:-1], best[1:]) if len(best) > 1 else best
        return np.concatenate([both, np.ones((len(both), 1), both.dtype)], 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for each text."""
        tables, halves = self.tables(), [windows(t) for t in texts]
        ends = np.cumsum([len(h) for h in halves]).tolist()
        todo = np.concatenate(halves) if halves else np.empty((0, HALF + WIDTH), np.uint8)
        best = np.empty((len(todo), FILTERS), np.float32)
        for at in range(0, len(todo), 64):  # small enough to stay in the processor's cache
            best[at : at + 64] = self.responses(todo[at : at + 64], tables).max(0)
        out = np.empty(len(texts))
        for i, (a, b) in enumerate(zip([0, *ends], ends)):
            rated = np.maximum(self.chunks(best[a:b]) @ self.hidden, 0)
            out[i] = np.concatenate([rated.mean(0), rated.max(0), [1]]) @ self.out
        return 1 / (1 + np.exp(-out))

    def predict(self, text: Column) -> Column:
        """The probability of label 1 of a text column; null counts as empty."""

        @F.arrow_udf(T.DoubleType())
        def of_texts(texts: pa.Array) -> pa.Array:
            out, some, size = [], [], 0
            for t in texts:
                some.append((t.as_py() or "").encode())
                size += len(some[-1])
                if size > HALVES_AT_ONCE * HALF:
                    out.append(self.score(some))
                    some, size = [], 0
            return pa.array(np.concatenate([*out, self.score(some)]), pa.float64())

        return of_texts(text)


def _gradient(model: QualityModel, texts: list[np.ndarray], target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradient of the weighted logistic loss for filters, hidden and out."""
    grads = [np.zeros_like(x) for x in (model.filters, model.hidden, model.out)]
    halves, counts = np.concatenate(texts), [len(t) for t in texts]
    where, best, tables = np.empty((len(halves), FILTERS), int), np.empty((len(halves), FILTERS), np.float32), model.tables()
    for at in range(0, len(halves), RESPONSES_AT_ONCE):
        response = model.responses(halves[at : at + RESPONSES_AT_ONCE], tables)
        where[at : at + RESPONSES_AT_ONCE], best[at : at + RESPONSES_AT_ONCE] = response.argmax(0), response.max(0)
    back, at = np.zeros_like(best), 0
    for n, y, w in zip(counts, target, weight):
        own = best[at : at + n]
        z = model.chunks(own)
        raw = z @ model.hidden
        u = np.maximum(raw, 0)
        top = u.argmax(0)
        x = np.concatenate([u.mean(0), u.max(0), [1]])
        d = w * (1 / (1 + np.exp(-np.clip(x @ model.out, -30, 30))) - y)
        grads[2] += d * x
        du = np.repeat(d * model.out[None, :HIDDEN] / len(u), len(u), 0)
        du[top, np.arange(HIDDEN)] += d * model.out[HIDDEN:-1]
        du *= raw > 0
        grads[1] += z.T @ du
        dz = (du @ model.hidden.T)[:, :-1]
        if n == 1:
            back[at] = dz[0]
        else:
            first = own[:-1] >= own[1:]
            back[at : at + n - 1] += dz * first
            back[at + 1 : at + n] += dz * ~first
        at += n
    row, column = np.arange(len(halves))[:, None], np.arange(FILTERS)
    for k in range(WIDTH):
        byte = halves[row, where * STRIDE + k].astype(np.int64)
        grads[0][k] = np.bincount((byte * FILTERS + column).ravel(), back.ravel(), 256 * FILTERS).reshape(256, FILTERS)
    return grads


def train(texts: list[bytes], target: np.ndarray, weight: np.ndarray, rounds: int = 12, seed: int = 7) -> QualityModel:
    """Fit the network with Adam on texts labelled 0 or 1."""
    random = np.random.default_rng(seed)
    model = QualityModel(
        random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        random.normal(0, 0.2, (FILTERS + 1, HIDDEN)).astype(np.float32),
        random.normal(0, 0.2, 2 * HIDDEN + 1).astype(np.float32),
    )
    halves, step = [windows(t) for t in texts], 0
    params = [model.filters, model.hidden, model.out]
    mean, spread = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for done in range(rounds):
        order = random.permutation(len(texts))
        rate = 0.01 * (1 - done / rounds)
        for at in range(0, len(order), 64):
            some = order[at : at + 64]
            grads, step = _gradient(model, [halves[i] for i in some], target[some], weight[some] / len(some)), step + 1
            for p, g, m, v in zip(params, grads, mean, spread):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1_500, most_bytes: int = 1 << 24) -> QualityModel:
    """Learn from up to ``per_class`` documents of either label in ``labels`` (doc_id, label 0 or 1).

    Every sampled text is read whole; the sample ends where its texts reach ``most_bytes``.
    Documents weigh as much as their class has labels, so scores are probabilities in the
    labelled documents. Without labels, every score is one half.
    """
    sample = materialise(class_sample(docs, labels, per_class).withColumn("bytes", F.octet_length("text")).withColumn("place", F.xxhash64("doc_id")))
    sample = sample.where(F.coalesce("bytes", F.lit(0)) <= int(most_bytes * LARGEST_SHARE))
    sizes = sample.select("place", "bytes").toPandas().sort_values("place")
    taken = sizes[sizes["bytes"].fillna(0).cumsum() <= most_bytes]
    if taken.empty:
        return QualityModel(*(np.zeros(shape, np.float32) for shape in ((WIDTH, 256, FILTERS), (FILTERS + 1, HIDDEN), 2 * HIDDEN + 1)))
    sample = sample.where(F.col("place") <= int(taken["place"].max())).toPandas().sort_values("doc_id")
    weight = sample["n"] / sample.groupby("label")["label"].transform("size")
    texts = [(text or "").encode() for text in sample["text"]]
    return train(texts, sample["label"].to_numpy(float), (weight / weight.mean()).to_numpy())
