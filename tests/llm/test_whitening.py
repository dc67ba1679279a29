"""Whitening against plain matrix arithmetic. All vectors are made up for the test."""

import math
from fractions import Fraction

import numpy as np

from tallyspark.llm.whitening import cross_products, whitened

SCHEMA = "vec_id long, embedding array<float>, x string"


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(2)
    for top, rows in ((1, 5), (90, 1000), (2**41, 130)):
        x = rng.integers(0, top + 1, (rows, 7))
        assert (cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_components_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    made = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 20)) + 0.1 * rng.normal(size=(300, 20))).astype(np.float32).tolist()
    odd = [None, [None] + made[0][1:], [math.nan] + made[0][1:], [math.inf] + made[0][1:], made[0][:3], []]
    vectors = made + odd + [made[3]] * 50 + [[3e4] * 20]
    rows = [(k, v, "own") for k, v in enumerate(vectors)] + [(None, made[1], None), (0, made[0], None)]
    got = whitened(spark.createDataFrame(rows, SCHEMA)).collect()

    whole = lambda v: tuple(math.floor(64 * float(c)) + 1_000_000 for c in v)
    kept = [(k, whole(v)) for k, v, _ in rows if v and len(v) == 20 and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({x for _, x in kept})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    away = np.array([[float(c - Fraction(s, n)) for c, s in zip(x, sums)] for x in fit])
    covariance = away.T @ away / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert len(got) == 16 * len(kept) and {r.n for r in got} == {n}
    assert all(abs(r.explained / (values[r.component - 1] / values.sum()) - 1) < 1e-6 for r in got)
    apart = {k: sum((n * c - s) ** 2 for c, s in zip(x, sums)) for k, x in kept}
    assert all(r.deviation == apart[r.vec_id] for r in got if apart[r.vec_id] < 2**63)
    table = {(r.vec_id, r.component): r.whitened for r in got}
    first = {x: k for k, x in reversed(kept) if k is not None}
    white = np.array([[table[first[x], c] for c in range(1, 17)] for x in fit])
    assert np.abs(white.T @ white / n - np.eye(16)).max() < 1e-6 and got[0].identity_error < 1e-6
    directions = np.linalg.lstsq(away, white * np.sqrt(values[:16]), rcond=None)[0]
    assert np.abs(covariance @ directions - directions * values[:16]).max() < 1e-6 * values[0]


def test_too_few_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, 0.25], "")] * 3, SCHEMA)
    assert whitened(one).count() == 0 and whitened(one.limit(0)).count() == 0
    two = spark.createDataFrame([(1, [0.5, 0.25], ""), (2, [0.0, 0.25], "")], SCHEMA)
    assert sorted((r.component, abs(r.whitened), r.explained) for r in whitened(two).collect()) == [(1, 1.0, 1.0)] * 2
