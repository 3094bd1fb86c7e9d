"""Whitened vectors against exact sums, NumPy's decomposition and polynomials with known roots."""

import math
from fractions import Fraction

import numpy as np
import pytest

from cardlens.llm import whitening
from cardlens.llm.whitening import (
    PLACES, characteristic_polynomial, largest_roots, null_vectors, polynomial_modulo, whiten)

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def steps_of(vector):
    return [math.floor(64 * float(np.float32(x))) for x in vector]


def test_equals_numpy_and_exact_sums(spark):
    rng = np.random.default_rng(5)
    own = rng.normal(0, 1, (400, 7)) @ rng.normal(0, 1, (7, 7)) + 900
    own[:, 6] = own[:, 0]  # a direction without variance
    rows = [(i, v.tolist(), "x", None) for i, v in enumerate(own)] + [(3, own[3].tolist(), None, "")]
    bad = [None, [1.0] * 6 + [None], [math.nan] * 7, [math.inf] * 7, [3e38] * 7]
    frame = spark.createDataFrame(rows + [(900 + i, v, "", "") for i, v in enumerate(bad)],
                                  SCHEMA).repartition(3)
    got = whiten(frame, 64, 32).collect()
    x = np.array([steps_of(v) for _, v, _, _ in rows])
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(got) == n * 6
    expected = np.sort(np.abs(centred @ vectors[:, :6] / np.sqrt(values[:6])), 0)
    for k in range(6):
        part = [r for r in got if r.component == k + 1]
        assert np.allclose(np.sort([abs(r.whitened) for r in part]), expected[:, k], atol=1e-8)
        assert part[0].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert part[0].n == n and part[0].identity_error < 1e-9
    assert {(r.vec_id, int(r.deviation)) for r in got} == {
        (i, sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)))
        for (i, *_), v in zip(rows, x)}


def test_huge_components_are_summed_exactly(spark):
    rows = [(0, [2.0**40, 0.0]), (1, [2.0**40 + 2**20, 1.0]), (2, [0.0, 3.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 64, 1).collect()
    x = [steps_of(v) for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in got} == {
        i: sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}


def test_polynomial_and_repeated_roots(spark):
    rng = np.random.default_rng(2)
    base = [[int(v) for v in line] for line in rng.integers(-9, 9, (3, 3))]
    # The same block twice: every root occurs twice.
    square = [[sum(a * b for a, b in zip(r, s)) for s in base] for r in base]
    matrix = [[*r, 0, 0, 0] for r in square] + [[0, 0, 0, *r] for r in square]
    polynomial = characteristic_polynomial(spark, matrix)
    roots = np.linalg.eigvalsh(np.array(square, float))[::-1]
    assert np.allclose(polynomial[::-1], np.poly(np.repeat(roots, 2)), rtol=1e-6)
    found = largest_roots(polynomial, 6)
    assert found[::2] == found[1::2]
    assert np.allclose([r / 2**PLACES for r in found[::2]], roots)
    pair = null_vectors(matrix, found[0], 2)
    assert np.allclose(pair @ pair.T, np.eye(2), atol=1e-14)
    assert np.allclose(np.array(matrix, float) @ pair.T, roots[0] * pair.T)


def test_close_roots_stay_apart():
    """Roots that agree in more digits than a double holds still have their own components."""
    big = 10**20
    matrix = [[big, 1, 0], [1, big, 0], [0, 0, 5]]
    roots = largest_roots([-(big * big - 1) * 5, big * big - 1 + 10 * big, -2 * big - 5, 1], 3)
    assert [round(Fraction(r, 2**PLACES)) for r in roots] == [big + 1, big - 1, 5]
    first, second = (null_vectors(matrix, r, 1)[0] for r in roots[:2])
    assert np.allclose(np.abs(first), [0.5**0.5, 0.5**0.5, 0]) and abs(first @ second) < 1e-15


def test_polynomial_of_matrix_with_zero_columns():
    assert polynomial_modulo([[2, 0, 0], [0, 3, 0], [0, 0, 0]], 101).tolist() == [0, 6, 96, 1]
    assert len(set(whitening._primes(10**3000))) == len(whitening._primes(10**3000)) > 300


def test_equal_vectors_and_empty_table(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])],
                                  "vec_id long, embedding array<float>")
    assert whiten(frame).count() == whiten(frame.limit(0)).count() == 0
