"""Fixed-size batches: every row is seen once, and every batch but the last
of a task has exactly the batch size."""

import pandas as pd

from cinesift.operators.batches import process_in_batches


def test_batches_cover_rows_once(spark):
    df = spark.range(0, 2503, numPartitions=3).selectExpr("id", "CASE WHEN id % 7 = 0 THEN NULL ELSE id END AS v")

    def summarise(b: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(b)], "lo": [int(b.id.min())], "hi": [int(b.id.max())], "ids": [b.id.sum()]})

    out = process_in_batches(df, summarise, "n long, lo long, hi long, ids long", batch_size=100).toPandas()
    assert out.n.sum() == 2503
    assert out.ids.sum() == sum(range(2503))
    assert (out.n <= 100).all()
    # at most one short batch per partition
    assert (out.n < 100).sum() <= 3
