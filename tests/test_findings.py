"""Advice, importances, drift and the audit of recommendations."""

import numpy as np
import pytest

from cinesift.operators import features
from cinesift.plans import features as feature_jobs


def test_importances_are_correlations(spark, sf001):
    got = {r.feature: r for r in feature_jobs.feature_importance_summary(spark, sf001).collect()}
    assert sorted(r["rank"] for r in got.values()) == list(range(1, len(got) + 1))
    seen = set()
    for job in (feature_jobs.genre_multi_hot, feature_jobs.decade_features, feature_jobs.runtime_features):
        items = feature_jobs._items(spark, sf001, "ratings").selectExpr("movie_id", "ratings.average AS rating")
        table = job(spark, sf001).join(items, "movie_id").where("rating IS NOT NULL").toPandas()
        for name in table.columns.drop(["movie_id", "rating"]):
            x, y = table[[name, "rating"]].dropna().astype(float).to_numpy().T
            want = np.corrcoef(x, y)[0, 1] if x.std() and y.std() else 0.0
            assert got[name].importance == pytest.approx(want, abs=1e-9), name
            seen.add(name)
    assert seen == set(got)
    figures, top = features.importance_summary(feature_jobs.feature_importance_summary(spark, sf001))
    values = np.array([r.importance for r in got.values()])
    assert tuple(figures.first()) == pytest.approx((len(values), values.mean(), values.std(), values.max(), values.min()))
    assert {r.category for r in top.collect()} == {r.category for r in got.values() if r["rank"] <= 20}
