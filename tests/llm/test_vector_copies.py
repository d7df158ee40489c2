"""Near-duplicate vectors against all cosines of a plain version."""

import numpy as np
import pytest

from cinesift.llm import vector_copies


def plain_groups(rows, threshold):
    """(n_links, component_id) of every row (vec_id, vector, label), by comparing all of them."""

    def linked(a, b):
        if a[2] is None or a[2] != b[2] or a[1] is None or b[1] is None or len(a[1]) != len(b[1]):
            return False
        x, y = (np.array([np.nan if c is None else c for c in r[1]], float) for r in (a, b))
        if not (np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()):
            return False
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold

    near = [[j for j, b in enumerate(rows) if j != i and linked(a, b)] for i, a in enumerate(rows)]
    found = []
    for i in range(len(rows)):
        reached, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - reached
            reached |= new
            todo += new
        found.append((len(near[i]), min((rows[r][0] for r in reached if rows[r][0] is not None), default=None)))
    return found


def test_groups_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "CELL", 40)  # many cells meet, and some are too far apart
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 20)) * np.linspace(3, 0.2, 20)
    noise = random.choice([0.0, 0.05, 0.3], 400)[:, None] * random.normal(size=(400, 20))
    vectors = (centres[random.integers(0, 12, 400)] + noise).astype(np.float32)
    rows = [(900 - i, v.tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    rows += [(i, rows[0][1], 0) for i in range(1000, 1030)] + [rows[5], rows[5]]
    one, bad = rows[1][1], [None, [], [0.0] * 20, [float("nan")] * 20, [float("inf")] + [1.0] * 19, [None] + [1.0] * 19]
    rows += [(2000 + i, v, 1) for i, v in enumerate(bad)] + [(2010, one, None), (2011, one, None), (2012, one[:3], 1), (2013, one[:3], 1)]
    rows += [(None, one, 1), (None, [1.0, -9.0], 1), (2014, [-0.0, 2.0], 7), (2015, [0.0, 1.0], 7)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").selectExpr("*", "'x' AS node", "1.5 AS kind")
    got = vector_copies.near_vectors(df, 0.93).collect()
    want = [(r[0], *f) for r, f in zip(rows, plain_groups(rows, 0.93))]
    order = lambda row: tuple((v is None, v or 0) for v in row)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert vector_copies.near_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("least", [0.5, 0.93])
def test_no_pair_is_dropped_too_early(monkeypatch, least):
    random = np.random.default_rng(2)
    x = random.normal(size=(300, 33)) * np.linspace(4, 0.1, 33)
    x[150:] = x[:150] + random.normal(size=(150, 33)) * 0.2
    x = vector_copies._units(x)
    want = {(i, j) for i, j in zip(*np.nonzero(x @ x.T >= least))}
    for axes in (1, 8, 64):
        monkeypatch.setattr(vector_copies, "FIRST_AXES", axes)
        i, j = vector_copies.near_pairs(x, x, least - 1e-12)
        assert want <= set(zip(i, j)) and len(i) <= len(want) + 2


def test_a_cosine_at_the_threshold_links(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, [1e200, 0.0], 0)], "vec_id bigint, embedding array<double>, label int")
    assert {r.vec_id: r.n_links for r in vector_copies.near_vectors(df, 0.6).collect()} == {1: 2, 2: 2, 3: 2}
