"""Exact quantiles against NumPy, for few and many values, with ties and nulls."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinesift.operators.quantiles import exact_quantiles

SHARES = (0.0, 0.25, 0.5, 0.75, 1.0)


@pytest.mark.parametrize("size", [1, 2, 5, 6, 7, 1001])
def test_few_values(spark, size):
    values = np.random.default_rng(size).integers(0, size, size).astype(float)
    rows = [("a", float(v)) for v in values] + [("a", None), ("none", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "feature string, x double"), SHARES).collect()
    assert [r.feature for r in found] == ["a"]
    assert np.allclose(found[0].q, np.quantile(values, SHARES))


def test_many_values(spark):
    ids = spark.range(200_000)
    spread = ids.select(F.lit("spread").alias("feature"), F.pmod(F.xxhash64("id"), F.lit(10**9)).cast("double").alias("x"))
    tied = ids.select(F.lit("tied"), F.when(F.col("id") % 3 > 0, 7.0).otherwise(F.col("id")))
    rows = spread.union(tied).cache()
    found = {r.feature: r.q for r in exact_quantiles(rows, SHARES).collect()}
    for feature in found:
        values = rows.where(F.col("feature") == feature).toPandas()["x"]
        assert np.allclose(found[feature], np.quantile(values, SHARES), rtol=1e-12)
    rows.unpersist()
