"""TF-IDF term weights of synopses, kept sparse as (item, term, weight) rows.

Document-frequency limits adapt to the corpus size. Text is cleaned, accents
are stripped, tokens of two or more word characters are kept, English stop
words (Spark's built-in list) are removed before one- and two-word terms are
formed. The vocabulary is every term within the document-frequency limits; weights are raw term count times
ln((1 + N) / (1 + df)) + 1, scaled to unit length per item.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml.feature import NGram, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from cinesift.functions.text import clean_text


# A term in at least this share of the documents is common. With a hundred different terms a
# document, at most a hundred thousand can be, so their table is small enough to send to every task.
COMMON_SHARE = 0.001
# Documents whose terms one task counts, joins and scales, so its memory doesn't depend on their number.
DOCS_PER_TASK = 5_000


def frequency_limits(n_docs: int) -> tuple[int, float]:
    """Least number and greatest share of documents a term may occur in, for ``n_docs`` of them."""
    return (1 if n_docs < 100 else 2), (1.0 if n_docs < 10 else 0.95)


@pandas_udf(StringType())
def strip_accents(s: pd.Series) -> pd.Series:
    """Decompose characters and drop combining marks (Arrow-batched)."""
    return s.map(lambda t: None if t is None else "".join(ch for ch in unicodedata.normalize("NFKD", t) if not unicodedata.combining(ch)))


def with_terms(docs: DataFrame, text: str = "t", out: str = "terms") -> DataFrame:
    """Add ``out``: one- and two-word terms of ``text``, stop words removed first.

    Tokenising, stop-word removal and pairing run as Spark ML stages on the
    JVM, each linear in the length of the text.
    """
    tok = RegexTokenizer(inputCol=text, outputCol="_tok", pattern=r"(?U)\b\w\w+\b", gaps=False, toLowercase=True)
    stop = StopWordsRemover(inputCol="_tok", outputCol="_kept", stopWords=StopWordsRemover.loadDefaultStopWords("english"))
    pairs = NGram(n=2, inputCol="_kept", outputCol="_pairs")
    staged = pairs.transform(stop.transform(tok.transform(docs.where(F.col(text).isNotNull()))))
    return staged.withColumn(out, F.concat("_kept", "_pairs")).drop("_tok", "_kept", "_pairs")


def tfidf(docs: DataFrame, min_df: int | None = None, max_df: float | None = None) -> DataFrame:
    """(movie_id, term, weight) for documents ``(movie_id, text)``.

    ``min_df`` and ``max_df`` bound the number and the share of documents that hold a term; by
    default they follow from the number of documents (see ``frequency_limits``).
    """
    n_docs = docs.count()
    least, most = frequency_limits(n_docs)
    least, most = least if min_df is None else min_df, most if max_df is None else max_df
    tasks = -(-n_docs // DOCS_PER_TASK) or 1
    cleaned = docs.repartition(tasks, "movie_id").select("movie_id", strip_accents(clean_text(F.col("text"))).alias("t"))
    tf = (
        with_terms(cleaned).select("movie_id", F.explode("terms").alias("term"))
        .groupBy("movie_id", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    vocab = (
        tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
        .where((F.col("df") >= least) & (F.col("df") <= F.lit(most * n_docs)))
        .select("term", "df", (F.log((1 + F.lit(n_docs)) / (1 + F.col("df"))) + 1).alias("idf"))
    )
    # common terms are looked up in place; only rare ones, which no task gets many rows of, are shuffled
    common = F.col("df") >= max(COMMON_SHARE * n_docs, 2)
    marked = tf.join(F.broadcast(vocab.where(common).select("term", "idf")), "term", "left")
    rare = marked.where(F.col("idf").isNull()).drop("idf").repartition(tasks, "term")
    rare = rare.join(vocab.where(~common).select("term", "idf").repartition(tasks, "term"), "term")
    w = marked.where(F.col("idf").isNotNull()).unionByName(rare).select("movie_id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    w = w.repartition(tasks, "movie_id")
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("movie_id")))
    return w.select("movie_id", "term", (F.col("w") / norm).alias("weight"))
