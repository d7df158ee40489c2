"""Judge web captures by dated URL lists, as the lists stood when a page was fetched.

A list is a log: an entry is put on it or taken off at some time. The log becomes validity
intervals, and a capture is matched with the entries for its host, its parent domains and
its path that were active at its fetch time. A later change of the list never alters the
verdict on an earlier capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Intervals (about 100 bytes each) that are broadcast; more are joined by a shuffle.
BROADCAST_INTERVALS = 1_000_000
#: Host and path of a URL. Crawled ones may hold characters that the standard forbids, so nearly all are let through.
URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#]*\]|[^:/?#\\]*)(?::[0-9]*)?([^?#]*)"


def validity(log: DataFrame) -> DataFrame:
    """Intervals during which entries are on a list: list, entry, valid_from, valid_to.

    ``log`` has list, entry, changed_at and listed (true: put on, false: taken off). An
    interval holds its start and not its end, which is null while the entry stays. Of
    changes at the same time, taking off wins. Rows with a null take no part. Repeated
    rows are merged first, so an entry has at most one row per change date to order.
    """
    changes = log.select("list", "entry", "changed_at", "listed").dropna()
    changes = changes.groupBy("list", F.lower("entry").alias("entry"), "changed_at").agg(F.min("listed").alias("listed"))
    by_time = W.partitionBy("list", "entry").orderBy("changed_at")
    changes = changes.withColumn("before", F.lag("listed", 1, False).over(by_time)).where("listed <> before")
    intervals = changes.withColumn("valid_to", F.lead("changed_at").over(by_time)).where("listed")
    return intervals.select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to")


def keys(url: Column) -> Column:
    """What a list may name to cover a URL: its host, each parent domain, and each path below the host."""
    host = F.nullif(F.lower(F.rtrim(F.trim(F.regexp_extract(url, URL, 1)), F.lit("."))), F.lit(""))
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    steps = F.array_remove(F.split(F.lower(F.regexp_extract(url, URL, 2)), "/"), "")
    paths = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i + 1), "/")))
    return F.array_distinct(F.concat(F.coalesce(domains, F.array()), F.coalesce(paths, F.array())))


def judge(captures: DataFrame, log: DataFrame) -> DataFrame:
    """Every capture with the list entries that were active when it was fetched.

    ``captures`` has page_id, url and fetched_at; other columns are ignored. Returns those
    three, blocked, and entries (sorted, each as list:entry). A capture with a null url
    or one without a host, or without a fetch time, matches nothing and is kept; repeated rows stay,
    each with its verdict. An empty log blocks nothing.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    intervals = validity(log)
    if intervals.limit(BROADCAST_INTERVALS + 1).count() <= BROADCAST_INTERVALS:
        intervals = F.broadcast(intervals)
    # one row per distinct capture and key, so a host with many captures is not joined again for repeats
    asked = captures.distinct().select("url", "fetched_at", F.explode(keys(F.col("url"))).alias("key"))
    active = (F.col("key") == F.col("entry")) & (F.col("fetched_at") >= F.col("valid_from"))
    active &= F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    hits = asked.join(intervals, active).groupBy("url", "fetched_at")
    hits = hits.agg(F.array_sort(F.collect_set(F.concat_ws(":", "list", "entry"))).alias("entries"))
    judged = captures.join(hits, ["url", "fetched_at"], "left")
    entries = F.coalesce("entries", F.array().cast("array<string>"))
    return judged.select("page_id", "url", "fetched_at", F.col("entries").isNotNull().alias("blocked"), entries.alias("entries"))
