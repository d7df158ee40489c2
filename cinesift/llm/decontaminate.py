"""Find and remove benchmark passages in training documents, with SQL functions only.

Benchmark texts become a set of normalised word windows, hashed by their longest word.
The scan looks every document word up in that set by a broadcast join, which runs while
the words are generated, and compares the windows around a match in full. Long words
are rare, so few windows are compared and only hits leave the scan. The set is broadcast
only while it has few enough rows; beyond that the same join shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.llm.dropping import without

#: Everything between words: ASCII characters that are neither digits nor letters.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows (about 200 bytes each) that are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in their own case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS), "")


def normal(words: Column) -> Column:
    """Words joined by blanks with A-Z as a-z and every other letter as it is."""
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows: words (normalised), n of them, items (ids as strings), anchor, offset.

    The anchor is the longest word in lower case, and offset its place in the window. An
    item shorter than ``size`` words is one window; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("w"))
    items = items.where("size(w) > 0").withColumn("n", F.least(F.size("w"), F.lit(size)))
    each = items.select("item", "n", F.explode(F.expr("transform(sequence(1, size(w) - n + 1), i -> slice(w, i, n))")).alias("w"))
    longest = F.array_max(F.transform("w", lambda w, i: F.struct(F.length(w).alias("long"), (-i).alias("back"), F.lower(w).alias("word"))))
    each = each.select("item", "n", normal(F.col("w")).alias("words"), longest.alias("a"))
    each = each.select("item", "n", "words", F.col("a.word").alias("anchor"), (-F.col("a.back")).alias("offset"))
    return each.groupBy("words", "n", "anchor", "offset").agg(F.collect_set("item").alias("items"))


def _each_word(split: DataFrame, size: int | None) -> DataFrame:
    """One row per word, with its place and the words w around it, which start at place first.

    These are all words of the document, or with ``size`` only those that share a window
    with the word, so that rows stay short where they are shuffled.
    """
    each = split.select("doc_id", "key", "n_words", "w", F.posexplode(F.concat("w", F.array(F.lit("")))).alias("at", "word"))
    if size is None:
        return each.withColumn("first", F.lit(0))
    each = each.withColumn("first", F.greatest(F.col("at") - (size - 1), F.lit(0)))
    return each.withColumn("w", F.slice("w", F.col("first") + 1, 2 * size - 1))


def _marked(docs: DataFrame, benchmark: DataFrame, size: int) -> DataFrame:
    """The result of ``contamination`` with the hash of each row's text as key."""
    windows = benchmark_windows(benchmark, size)
    # every document also ends in an empty word, which matches this row: so clean ones stay
    end = windows.sparkSession.range(1).selectExpr("'' words", "0 n", "'' anchor", "0 offset", "array('') items")
    windows = windows.unionByName(end.withColumn("items", F.array_remove("items", "")))
    few = windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    if few:
        windows = F.broadcast(windows)
    split = docs.select("doc_id", F.xxhash64("text").alias("key"), words_of(F.col("text")).alias("w"))
    split = split.withColumn("n_words", F.size("w"))
    each = _each_word(split, None if few else size)
    start = F.col("at") - F.col("offset")
    window = normal(F.slice("w", F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("n")))
    # not an equality, which the planner would make a join key and compute for every word
    same = F.array_contains(F.array("words"), window)
    found = each.join(windows, F.lower("word") == F.col("anchor")).where((start >= 0) & same)
    span = F.when(F.col("n") > 0, F.struct(start.alias("s"), (start + F.col("n")).alias("e")))
    found = found.select("doc_id", "key", "n_words", "n", span.alias("span"), "items")
    found = found.groupBy("doc_id", "key").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(F.col("n") == 0).alias("rows"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.collect_set("items").alias("items"),
    )
    # spans come by start: each adds the words beyond the furthest end so far
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct(
            (a.n + F.greatest(x.e - F.greatest(a.end, x.s), F.lit(0))).alias("n"), F.greatest(a.end, x.e).alias("end")
        ),
        lambda a: a.n.cast("long"),
    )
    return found.select(
        "doc_id",
        "key",
        F.col("n_words").cast("long"),
        covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        F.explode(F.expr("sequence(1L, rows)")).alias("copy"),
    ).drop("copy")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document, the words inside benchmark windows and the items those come from.

    Takes doc_id and text of ``docs``, item_id and text of ``benchmark``; other columns
    are ignored. Returns doc_id, n_words, n_hit and items (sorted ids as strings), one row
    per input row. Null and blank texts have no words and no hits. Repeated rows get the
    same figures, also where doc_id is null. Items without an id still mark words. An
    empty benchmark leaves all documents clean.
    """
    return _marked(docs, benchmark, size).drop("key")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents without any benchmark window, all columns kept.

    Every row is judged by its own text, also where rows share a doc_id or have none.
    """
    hit = _marked(docs, benchmark, size).where("n_hit > 0")
    return without(docs, hit.select(F.col("doc_id").alias("drop_id"), F.col("key").alias("drop_key")))
