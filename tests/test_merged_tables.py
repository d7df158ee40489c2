"""Histories and releases that later runs add to: any order, reruns and failed runs."""

import random
from datetime import datetime

from pyspark.sql import functions as F

from cinesift.operators import encode
from cinesift.plans import sources
from cinesift.sources import people, serving
from cinesift.sources.tables import read_table
from cinesift.sources.written import next_version

RESPONSES = "person_id bigint, fetched_at timestamp, name string, birthday string, gender int, known_for_department string, popularity double"


def invented_responses():
    rng = random.Random(1)
    for person_id in range(30):
        for day in rng.sample(range(300), 1 + person_id % 9):
            yield person_id, datetime(2024, 1 + day // 28, 1 + day % 28), rng.choice("ab"), rng.choice([None, "1980"]), 1, "Acting", float(day)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_history_is_the_same_for_batches_in_any_order(spark, tmp_path):
    rows = list(invented_responses())
    want = rows_of(people.person_versions(spark.createDataFrame(rows, RESPONSES)))
    random.Random(2).shuffle(rows)
    folder = str(tmp_path)
    for batch in (rows[:60], rows[40:], rows[:10], []):  # overlapping, repeated and empty batches
        history = people.merge_responses(spark.createDataFrame(batch, RESPONSES), folder)
    assert rows_of(history) == want
    assert people.merge_responses(spark.createDataFrame([], RESPONSES), f"{folder}/new").count() == 0


def test_a_failed_release_leaves_the_last_one_in_place(spark, sf001, tmp_path):
    folder = str(tmp_path)
    assert serving.released(spark, folder) is None
    first = rows_of(sources.serving_tables(spark, sf001, folder))
    good = serving.released(spark, folder)
    spark.range(3).write.parquet(f"{next_version(spark, folder)}/films")  # a run that stopped after its first table
    assert serving.released(spark, folder) == good
    assert rows_of(sources.serving_tables(spark, sf001, folder)) == first
    release = serving.released(spark, folder)
    assert release != good
    report = {r.table_name: (r.n_loaded, r.n_dangling) for r in spark.read.parquet(f"{release}/report").collect()}
    for name, (loaded, dangling) in report.items():
        assert spark.read.parquet(f"{release}/{name}").count() == loaded
        assert spark.read.parquet(f"{release}/quarantine/{name}").count() == dangling
    genres = spark.read.parquet(f"{release}/film_genres").join(read_table(spark, sf001, "genre_list"), "genre_id", "left_anti")
    assert set(report) == {"films", "film_genres", "film_keywords", "film_companies", "credits"} and not genres.count()


def test_a_saved_fit_encodes_later_items(spark):
    schema = "movie_id string, words array<string>"
    items = spark.createDataFrame([("a", ["b", "B", "b", None, ""]), ("c", None), ("d", [])], schema)
    fitted = encode.fit_labels(items, F.col("words"))
    later = spark.createDataFrame([("x", ["new", "b", ""]), ("y", ["new"])], schema)
    got = {r.movie_id: (r.indices, r.n_values) for df in (items, later) for r in encode.encode_labels(df, F.col("words"), fitted).collect()}
    assert got == {"a": ([0, 1, 2], 3), "c": ([], 3), "d": ([], 3), "x": ([0, 2], 3), "y": ([], 3)}
