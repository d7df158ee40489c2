"""The language kernel and the quality network against plain versions of their definitions."""

import math
import random

import numpy as np

from cinesift.llm import language, quality


def _plain_kernel(a, b):
    def runs(text):
        codes = [int(language.CODES[byte]) for byte in text]
        return {tuple(codes[i : i + n]) for n in (2, 3) for i in range(len(codes) - n + 1)}

    a, b = runs(a), runs(b)
    return len(a & b) / math.sqrt(max(len(a) * len(b), 1))


def test_kernel_counts_shared_pairs_and_triples():
    texts = [b"", b"a", "Der Fluß fließt".encode(), b"the river runs", b"The RIVER, the river", "река течёт".encode()]
    rows = language.presence(texts)
    found = language.kernel(rows, rows)
    assert np.allclose(found, [[_plain_kernel(a, b) for b in texts] for a in texts], atol=1e-6)


def _model(seed):
    draw = np.random.default_rng(seed)
    shapes = ((quality.WIDTH, 256, quality.FILTERS), (quality.FILTERS + 1, quality.HIDDEN), 2 * quality.HIDDEN + 1)
    return quality.QualityModel(*(draw.normal(0, 0.3, shape).astype(np.float32) for shape in shapes))


def _plain_score(model, text):
    count = max(1, math.ceil(len(text) / quality.HALF))
    padded = text + bytes(count * quality.HALF + quality.WIDTH - len(text))
    at = lambda start: sum(model.filters[k, padded[start + k]] for k in range(quality.WIDTH))
    halves = [np.max([at(h * quality.HALF + p) for p in range(0, quality.HALF, quality.STRIDE)], 0) for h in range(count)]
    chunks = [np.maximum(a, b) for a, b in zip(halves, halves[1:])] or halves
    rated = np.array([np.maximum(np.append(chunk, 1) @ model.hidden, 0) for chunk in chunks])
    return 1 / (1 + math.exp(-np.concatenate([rated.mean(0), rated.max(0), [1]]) @ model.out))


def _texts():
    rng = random.Random(3)
    return [bytes(rng.choice(b"abc ,\xc3\xa4") for _ in range(n)) for n in (0, 1, 127, 128, 129, 700)]


def test_network_scores_are_those_of_a_plain_convolution():
    model, texts = _model(1), _texts()
    assert np.allclose(model.score(texts), [_plain_score(model, t) for t in texts], atol=1e-5)


def test_gradient_agrees_with_small_steps():
    model, texts = _model(2), _texts()
    target, weight = np.array([0, 1, 0, 1, 1, 0.0]), np.array([1, 2, 0.5, 1, 1, 1.5])
    found = quality._gradient(model, [quality.windows(t) for t in texts], target, weight)

    def loss():
        p = model.score(texts)
        return -(weight * (target * np.log(p) + (1 - target) * np.log(1 - p))).sum()

    for values, gradient in zip((model.filters, model.hidden, model.out), found):
        for place in np.argsort(-np.abs(gradient), axis=None)[:5]:
            place, step, sides = np.unravel_index(place, values.shape), 1e-3, []
            kept = values[place]
            for side in (step, -step):
                values[place] = kept + side
                sides.append(loss())
            values[place] = kept
            assert math.isclose((sides[0] - sides[1]) / (2 * step), gradient[place], rel_tol=0.03, abs_tol=1e-3)
