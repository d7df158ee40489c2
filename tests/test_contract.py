"""Current-contract validation: a valid record stays valid, and each single
broken rule (made-up edits of that record) rejects it with that rule."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cinesift.operators.contract import validate_v11

AS_OF = date(2026, 1, 1)

EDITS = {
    "ratings:average": lambda df: df.withColumn("ratings", F.col("ratings").withField("average", F.lit(15.0))),
    "ratings:count": lambda df: df.withColumn("ratings", F.col("ratings").withField("count", F.lit(-100).cast("bigint"))),
    "ratings:distribution": lambda df: df.withColumn(
        "ratings",
        F.col("ratings").withField("count", F.lit(3).cast("bigint")).withField("distribution", F.create_map(F.lit("8"), F.lit(5).cast("bigint"))),
    ),
    "metadata:runtime": lambda df: df.withColumn("metadata", F.col("metadata").withField("runtime", F.lit(1000))),
    "metadata:country": lambda df: df.withColumn("metadata", F.col("metadata").withField("origin_country", F.lit("usa"))),
    "metadata:companies": lambda df: df.withColumn("metadata", F.col("metadata").withField("production_companies", F.array_repeat(F.lit("A"), 21))),
    "metadata:keywords": lambda df: df.withColumn("metadata", F.col("metadata").withField("keywords", F.array_repeat(F.lit("a"), 51))),
    "metadata:vote_average": lambda df: df.withColumn("metadata", F.col("metadata").withField("vote_average", F.lit(10.5))),
    "metadata:vote_count": lambda df: df.withColumn("metadata", F.col("metadata").withField("vote_count", F.lit(-1).cast("bigint"))),
    "ratings:source_counts": lambda df: df.withColumn("ratings", F.col("ratings").withField("tmdb_count", F.lit(-1).cast("bigint"))),
    "unknown_field:mood": lambda df: df.withColumn("mood", F.lit("sunny")),
}


@pytest.fixture(scope="module")
def valid_record(spark, sf001):
    records = spark.read.parquet(f"{sf001}/catalog_records.parquet")
    checked = validate_v11(records, AS_OF).where("valid").select("record_id").limit(1).collect()
    assert checked, "the tables hold at least one valid record"
    return records.where(F.col("record_id") == checked[0].record_id).where(F.col("metadata").isNotNull())


@pytest.mark.parametrize("rule", sorted(EDITS))
def test_single_broken_rule_rejects(spark, valid_record, rule):
    if valid_record.count() == 0:
        pytest.skip("the chosen valid record has no metadata")
    row = validate_v11(EDITS[rule](valid_record), AS_OF).collect()[0]
    assert not row.valid
    assert rule in row.errors
    assert len(row.errors) == 1


def test_valid_record_stays_valid(valid_record):
    row = validate_v11(valid_record, AS_OF).collect()
    assert all(r.valid and r.errors == [] and r.first_error is None for r in row)


def test_cast_gender_and_foreign_ids_are_free(valid_record):
    free = valid_record.withColumn("cast", F.transform("cast", lambda m: m.withField("gender", F.lit("Woman")))).withColumn(
        "metadata", F.col("metadata").withField("tmdb_id", F.lit(0).cast("bigint")).withField("imdb_id", F.lit("nm1234567"))
    )
    assert all(r.valid for r in validate_v11(free, AS_OF).collect())
