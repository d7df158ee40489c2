from pyspark.sql import functions as F

from cinesift.operators.numbering import number_rows


def test_rows_are_numbered_across_ranges(spark):
    rows = [(i * 7919 % 1000, "x") for i in range(1000)] + [(None, "y"), (5, "x"), (5, "x")]
    df = spark.createDataFrame(rows, "v int, name string").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, [F.col("v").desc_nulls_last(), "name"])
        assert numbered.rdd.getNumPartitions() > 1
        got = sorted((r.position, r.v) for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == list(enumerate(sorted((v for v, _ in rows), key=lambda v: (v is None, -(v or 0)))))


def test_no_rows_give_no_numbers(spark):
    assert number_rows(spark.createDataFrame([], "v int"), ["v"], "n").columns == ["v", "n"]
    assert not number_rows(spark.createDataFrame([], "v int"), ["v"]).count()
