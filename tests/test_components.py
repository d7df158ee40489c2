"""Components of made-up graphs against a plain union of sets."""

import random

from cinesift.operators.components import component_roots


def _plain(pairs):
    root = {}
    for a, b in pairs:
        members = {x for x, r in root.items() if r in (root.get(a, a), root.get(b, b))} | {a, b}
        root |= dict.fromkeys(members, min(members))
    return {x: r for x, r in root.items() if x != r}


def _found(spark, pairs):
    rows = component_roots(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.root for r in rows}


def test_long_chain_and_hub(spark):
    rng = random.Random(1)
    names = rng.sample(range(10_000), 600)
    chain = list(zip(names[:299], names[1:300]))
    hub = [(names[300], other) for other in names[301:]]
    pairs = chain + hub
    rng.shuffle(pairs)
    assert _found(spark, pairs) == _plain(pairs)


def test_random_graph_with_repeats_and_loops(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    pairs += pairs[:20] + [(7, 7)]
    assert _found(spark, pairs) == _plain(pairs)


def test_no_links(spark):
    assert _found(spark, []) == {}
