import pytest
from pyspark.sql import functions as F


@pytest.fixture
def make_docs(spark):
    """Documents from texts, with ids from 0 and columns whose names the operators use themselves."""

    def make(texts, ids=None):
        rows = [(i, t, 1.5, "x") for i, t in zip(ids or range(len(texts)), texts)]
        df = spark.createDataFrame(rows, "doc_id bigint, text string, score double, component_id string")
        return df.withColumn("fp", F.lit(None).cast("string"))

    return make
