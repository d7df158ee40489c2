"""Choosing documents that resemble a target corpus, by hashed n-gram importance weights.

Every run of words falls into a bucket by the CRC-32 of its text. Comparing how often the
target and the corpus use a bucket gives its gain, a document's weight is the mean gain of
its runs, and documents are drawn without replacement in proportion to their weights'
exponentials, by adding Gumbel noise and keeping the highest.

CRCs come from prefixes: a text, its words separated by single blanks, is read once, and the
running CRC is kept at every word. The CRC of any run of words is the prefix CRC at its end,
combined with the one at its start after that is shifted by the run's length. As a CRC is
linear over GF(2), the shift is a few table look-ups, whatever the length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.operators.numbering import number_rows
from cinesift.session import materialise

#: Words taken at a time, which bounds the memory that a batch or one very long text takes.
WORDS_AT_ONCE = 200_000
#: Byte by byte: A-Z to a-z, everything that is no letter, digit or part of a longer character to a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _shift_tables() -> np.ndarray:
    """For every power of two, the shift of a CRC by that many bytes: 4 tables of 256 values."""
    zero = zlib.crc32(b"\0")
    basis = [zlib.crc32(b"\0", 1 << bit) ^ zero for bit in range(32)]
    tables = np.zeros((32, 4, 256), np.uint32)
    value = np.arange(256)
    for power in range(32):
        for bit in range(32):
            tables[power, bit // 8] ^= np.where(value >> bit % 8 & 1, basis[bit], 0).astype(np.uint32)
        basis = _look_up(tables[power], np.array(basis, np.uint32)).tolist()
    return tables


def _look_up(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


TABLES = _shift_tables()


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC adds to that of a text which goes on for ``lengths`` more bytes."""
    crc = crc.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(lengths >> power & 1)
        crc[some] = _look_up(TABLES[power], crc[some])
    return crc


def run_crcs(words: list[bytes], longest: int) -> list[np.ndarray]:
    """For n from 1 to ``longest``, the CRC-32 of every n consecutive words joined by blanks."""
    prefix = np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    end = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    start = end - np.diff(end, prepend=0) + 1
    before = shifted(prefix[:-1], np.ones(len(words), np.int64)) ^ np.uint32(zlib.crc32(b" "))
    found = []
    for n in range(1, min(longest, len(words)) + 1):
        last = len(words) - n + 1
        found.append(prefix[n:] ^ shifted(before[:last], end[n - 1 :] - start[:last]))
    return found


def _pieces(texts: list[bytes | None], longest: int) -> Iterator[tuple[int, list[bytes], int]]:
    """Number of the text, some of its words, and how many of these came at the end of its last piece."""
    for row, text in enumerate(texts):
        kept, rest = [], (text or b"").translate(WORD_BYTES)
        while rest is not None:
            words = rest.split(None, WORDS_AT_ONCE)
            rest = words.pop() if len(words) > WORDS_AT_ONCE else None
            yield row, kept + words, len(kept)
            kept = (kept + words)[1 - longest :] if longest > 1 else []


def runs(texts: list[bytes | None], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bucket of every run of 1 to ``longest`` words, with the number of its text and its length."""

    def of(some: list[tuple[int, list[bytes], int]]):
        row = np.repeat([r for r, _, _ in some], [len(w) for _, w, _ in some])
        piece = np.repeat(np.arange(len(some)), [len(w) for _, w, _ in some])
        fresh = np.concatenate([np.arange(len(w)) >= old for _, w, old in some])
        for n, crc in enumerate(run_crcs([word for _, words, _ in some for word in words], longest), 1):
            whole = (piece[: len(crc)] == piece[n - 1 :]) & fresh[n - 1 :]
            yield row[: len(crc)][whole], crc[whole] % np.uint32(buckets), n

    waiting, size = [], 0
    for piece in _pieces(texts, longest):
        waiting.append(piece)
        size += len(piece[1])
        if size >= WORDS_AT_ONCE:
            yield from of(waiting)
            waiting, size = [], 0
    if size:
        yield from of(waiting)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all ``texts`` (column text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket, _ in runs(batch.column(0).cast(pa.binary()).to_pylist(), longest, buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():  # at most one row a bucket
        total[row.bucket] = row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """In thousandths, the logarithm of how much likelier the target is to use each bucket; rounded down."""
    size, s, t = len(corpus), corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weights(text: Column, gain: np.ndarray, longest: int) -> Column:
    """A struct for each text: n_words, n_features (runs of words) and weight, their mean gain rounded down."""

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def of_texts(texts: pa.Array) -> pa.Array:
        words, features, total = np.zeros((3, len(texts)), np.int64)
        for row, bucket, n in runs(texts.cast(pa.binary()).to_pylist(), longest, len(gain)):
            found = np.bincount(row, minlength=len(texts))
            features += found
            words += found if n == 1 else 0
            np.add.at(total, row, gain[bucket])
        return pa.StructArray.from_arrays([pa.array(x) for x in (words, features, total // np.maximum(features, 1))], ["n_words", "n_features", "weight"])

    return of_texts(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from the seed and the id alone."""
    first = F.substring(F.sha2(F.encode(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), "UTF-8"), 256), 1, 8)
    uniform = (F.conv(first, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents by how much they resemble the texts of ``target``.

    Takes doc_id and text from ``docs`` and text from ``target``; other columns are ignored.
    Returns for every row doc_id, n_words, n_features, weight, score and rank: 1, 2, ... by score
    for those drawn, ties to the smaller doc_id, and null for the others. Only documents of
    ``least_words`` words or more are drawn, but all of them count in the statistics. Null
    and blank texts have no words and weight 0. A row without doc_id has no score and is never
    drawn. Repeated rows are drawn each for itself. No rows give no rows.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = docs.select("doc_id", weights(F.col("text"), gain, longest).alias("w")).select("doc_id", "w.*")
    scored = materialise(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    fit = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = percent * scored.where(fit).count() // 100
    placed = number_rows(scored.withColumn("unfit", ~fit), ["unfit", F.desc("score"), "doc_id"])
    rank = F.when(F.col("position") < drawn, F.col("position") + 1)
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
