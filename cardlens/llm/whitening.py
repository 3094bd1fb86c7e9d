"""Whitens vectors by the principal components of their covariance, found in exact arithmetic.

Components are rounded down to steps of 1 / `steps`, so all sums are whole numbers. With n vectors x
and their sum S, the scatter matrix A = n * sum(x x') - S S' is n^2 times the covariance, and exact.

- Its characteristic polynomial is found modulo many primes, each by reduction to Hessenberg form,
  and put together by the Chinese remainder theorem. The primes are dealt out over the tasks.
- All roots are real, so the sign changes in the coefficients of the polynomial moved to a point are
  the roots above it. Halving intervals by this count isolates the roots, repeated ones included.
- A step of inverse iteration on A minus the root gives each component. It runs on whole numbers with
  many more digits than a double has, so close roots don't blur their components.

The driver sees the scatter matrix and the roots, whose size depends on the vectors' dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.tables import stored

#: Vectors whose products are summed at once.
BLOCK = 2048
#: Below this size, the products of a block fit into 64 bits.
SMALL = 1 << 25
#: Whole numbers up to here are exact as doubles; larger components have no steps.
EXACT = 2.0**53
#: Binary places after the point of roots and components.
PLACES = 160

Matrix = list[list[int]]


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: `count` vectors with sums `sums`, and unit components in rows."""

    steps: int
    count: int
    sums: tuple[int, ...]
    deviations: np.ndarray  # of the vectors along each component
    shares: np.ndarray  # of the whole variance
    components: np.ndarray


def whole_vectors(column: pa.Array, width: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in whole steps, shorter ones filled up with 0, and which rows count."""
    rows, valid = np.zeros((len(column), width)), np.zeros(len(column), bool)
    for i, vector in enumerate(column):
        if vector.is_valid and not vector.values.null_count:
            own = np.floor(np.asarray(vector.values.to_numpy(zero_copy_only=False), float) * steps)
            valid[i] = bool((np.abs(own) < EXACT).all())
            if valid[i]:
                rows[i, :len(own)] = own
    return rows[valid].astype(np.int64), valid


def scatter(vectors: DataFrame, width: int, steps: int) -> tuple[int, list[int], Matrix]:
    """The number of vectors, their sums, and n * sum(x x') - S S', all exact."""
    row, column = np.triu_indices(width + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                own, _ = whole_vectors(batch.column(0).slice(a, BLOCK), width, steps)
                own = np.hstack([np.ones((len(own), 1), np.int64), own])
                if np.abs(own).max(initial=0) >= SMALL:
                    own = own.astype(object)
                total = total + own.T @ own
        yield pa.record_batch([pa.array(row, pa.int32()), pa.array(column, pa.int32()), pa.array(
            [Decimal(int(x)) for x in total[row, column]], pa.decimal128(38, 0))],
            ["row", "column", "value"])

    sums = (vectors.select("embedding").mapInArrow(run, "row int, column int, value decimal(38,0)")
            .groupBy("row", "column").agg(F.sum("value").alias("value")).collect())
    full = [[0] * (width + 1) for _ in range(width + 1)]
    for r in sums:
        full[r["row"]][r["column"]] = full[r["column"]][r["row"]] = int(r["value"])
    count, own = full[0][0], full[0][1:]
    return count, own, [[count * x - a * b for x, b in zip(line[1:], own)]
                        for line, a in zip(full[1:], own)]


def _primes(least_product: int) -> list[int]:
    """Primes below 2 ** 31 whose product exceeds the given number."""
    small = [p for p in range(3, 1 << 16, 2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
    found, bits, end = [], 0, 1 << 31
    while bits <= least_product.bit_length():
        start = end - (1 << 17)
        sieve = np.ones(1 << 17, bool)
        sieve[start % 2::2] = False
        for p in small:
            sieve[-start % p::p] = False
        for p in (start + np.flatnonzero(sieve)[::-1]).tolist():
            found.append(p)
            bits += p.bit_length() - 1
            if bits > least_product.bit_length():
                break
        end = start
    return found


def polynomial_modulo(matrix: Matrix, p: int) -> np.ndarray:
    """The characteristic polynomial det(x - A) modulo a prime below 2 ** 31, constant term first."""
    h = np.array([[x % p for x in line] for line in matrix], np.int64)
    n = len(h)
    for k in range(n - 2):  # similar matrices with ever more zeros below the second diagonal
        pivot = np.flatnonzero(h[k + 1:, k])
        if not len(pivot):
            continue
        swap = [k + 1, k + 1 + pivot[0]]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        for column, factor in enumerate(factors, k + 2):
            if factor:
                h[:, k + 1] = (h[:, k + 1] + factor * h[:, column]) % p
    found = np.zeros((n + 1, n + 1), np.int64)
    found[0, 0] = 1
    for k in range(n):
        found[k + 1, 1:] = found[k, :-1]
        below, scales = 1, [int(h[k, k])]
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % p
            scales.append(int(h[i, k]) * below % p)
        for i, scale in zip(range(k, -1, -1), scales):
            found[k + 1] = (found[k + 1] - scale * found[i]) % p
    return found[n]


def _in_tasks(spark: SparkSession, work: Callable, items: list) -> list:
    """The results of `work` for a few items, each made by a task."""
    if not items:
        return []
    return spark.sparkContext.parallelize(
        items, min(len(items), spark.sparkContext.defaultParallelism)).map(work).collect()


def characteristic_polynomial(spark: SparkSession, matrix: Matrix) -> list[int]:
    """det(x - A) of a symmetric matrix without negative roots, constant term first, exact."""
    # The sizes of the coefficients sum to at most those of (x + trace / n) ** n.
    n = len(matrix)
    bound = (sum(matrix[i][i] for i in range(n)) // n + 2) ** n
    primes = _primes(2 * bound)
    rests = _in_tasks(spark, lambda p: polynomial_modulo(matrix, p).tolist(), primes)
    whole = prod(primes)
    scales = [whole // p * pow(whole // p, -1, p) for p in primes]
    found = [sum(x * s for x, s in zip(own, scales)) % whole for own in zip(*rests)]
    return [x - whole if 2 * x > whole else x for x in found]


def _value(polynomial: list[int], point: int) -> int:
    out = 0
    for coefficient in reversed(polynomial):
        out = out * point + coefficient
    return out


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots are greater: sign changes after the move to the point, as all roots are real."""
    moved = polynomial[::-1]
    for end in range(len(moved), 1, -1):
        for i in range(1, end):
            moved[i] += point * moved[i - 1]
    signs = [x > 0 for x in moved if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """The greatest roots above 0 times 2 ** PLACES, falling, repeated as often as they occur.

    The polynomial has real roots only and none below 0, and its leading coefficient is 1.
    """
    n = len(polynomial) - 1
    scaled = [c << PLACES * (n - i) for i, c in enumerate(polynomial)]
    found: list[int] = []
    # Intervals (low, high] with the roots above and in them; the highest is the last.
    left = [(0, 1 << scaled[n - 1].bit_length(), 0, _roots_above(scaled, 0))]
    while left and len(found) < most:
        low, high, above, within = left.pop()
        if within == 1:  # the sign tells on which side of a point the only root is
            while high - low > 1:
                middle = (low + high) // 2
                if (_value(scaled, middle) > 0) == (above % 2 == 0):
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            found += [high] * within
        elif within:
            middle = (low + high) // 2
            upper = _roots_above(scaled, middle) - above
            left += [(low, middle, above + upper, within - upper), (middle, high, above, upper)]
    return found[:most]


def null_vectors(matrix: Matrix, root: int, count: int) -> np.ndarray:
    """Unit vectors, in rows, that A - root / 2 ** PLACES maps to nearly 0, at right angles.

    `count` is how often the root occurs. Elimination leaves as many rows of nearly 0, and each of
    them starts one step of inverse iteration.
    """
    n = len(matrix)
    left = np.array(matrix, object) * (1 << PLACES) - np.eye(n, dtype=int).astype(object) * root
    order = np.arange(n)
    for k in range(n - count):
        row, column = divmod(int(np.abs(left[k:, k:]).argmax()), n - k)
        left[[k, k + row]] = left[[k + row, k]]
        left[:, [k, k + column]] = left[:, [k + column, k]]
        order[[k, k + column]] = order[[k + column, k]]
        factors = (left[k + 1:, k] << PLACES) // left[k, k]
        left[k + 1:, k:] -= factors[:, None] * left[k, k:] >> PLACES
    found = np.zeros((count, n), object)
    for i, own in enumerate(found):
        own[n - count + i] = 1 << PLACES
        for k in range(n - count - 1, -1, -1):
            own[k] = -(left[k, k + 1:] @ own[k + 1:]) // left[k, k]
    vectors = np.zeros((count, n))
    vectors[:, order] = (found / (1 << PLACES)).astype(float)
    vectors = np.linalg.qr(vectors.T)[0].T
    largest = np.abs(vectors).argmax(1)
    return vectors * np.sign(vectors[np.arange(count), largest])[:, None]


def fit_whitening(vectors: DataFrame, steps: int, most: int) -> Whitening | None:
    """The components of the greatest variance, up to `most`; None without any usable vector."""
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    count, sums, matrix = scatter(vectors, max(1, width), steps)
    if not count:
        return None
    roots = largest_roots(characteristic_polynomial(spark, matrix), most + len(matrix))
    distinct = sorted(set(roots[:most]), reverse=True)
    components = _in_tasks(spark, lambda r: null_vectors(matrix, r, roots.count(r)), distinct)
    roots = roots[:most]
    trace = sum(matrix[i][i] for i in range(len(matrix))) << PLACES
    return Whitening(
        steps, count, tuple(sums), np.sqrt([r / (count * count << PLACES) for r in roots]),
        np.array([r / trace for r in roots]),
        np.concatenate([np.zeros((0, len(matrix))), *components])[:len(roots)])


def _projected(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """vec_id, deviation and the whitened vector of every usable row."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, valid = whole_vectors(batch.column("embedding"), len(fit.sums), fit.steps)
            centred = own.astype(object) * fit.count - np.array(fit.sums, object)
            flat = (centred / fit.count).astype(float) @ fit.components.T / fit.deviations
            yield pa.record_batch([
                batch.column("vec_id").filter(pa.array(valid)),
                pa.array(list(map(Decimal, (centred * centred).sum(1))), pa.decimal128(38, 0)),
                pa.array(list(flat), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "embedding").mapInArrow(
        run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(projected: DataFrame, count: int, width: int) -> float:
    """How far the covariance of whitened vectors is from the identity, at the worst entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            own = batch.column(0).flatten().to_numpy().reshape(-1, width)
            total += own.T @ own
        yield pa.record_batch([pa.array(range(width * width), pa.int32()), pa.array(total.ravel())],
                              ["place", "value"])

    sums = (projected.select("whitened").mapInArrow(run, "place int, value double")
            .groupBy("place").agg(F.sum("value")).collect())
    covariance = np.zeros(width * width)
    for place, value in sums:
        covariance[place] = value / count
    return float(np.abs(covariance.reshape(width, width) - np.eye(width)).max())


def whiten(vectors: DataFrame, steps: int = 64, most: int = 32) -> DataFrame:
    """Every vector's coordinates along the `most` components of greatest variance.

    Takes vec_id and embedding; other columns are ignored. Returns a row for each usable vector and
    component: vec_id, component from 1, n (the usable vectors), deviation (the squared distance
    from the mean, in steps and times n squared), whitened (the coordinate, of variance 1),
    explained (the component's share of the whole variance) and identity_error (the largest entry
    of the whitened covariance minus the identity).

    Vectors that are null or hold null, non-finite or huge components (2 ** 53 steps or more) are
    left out, and shorter ones are filled up with 0. Repeated rows count as often as they occur.
    Directions without variance are no components, so equal vectors, like no vectors, give no rows.
    """
    fit = fit_whitening(vectors, steps, most)
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, "
              "deviation decimal(38,0), whitened double, explained double, identity_error double")
    if fit is None or not len(fit.shares):
        return vectors.sparkSession.createDataFrame([], schema)
    projected = stored(_projected(vectors, fit), "whitened")
    error = identity_error(projected, fit.count, len(fit.shares))
    shares = F.array(*map(F.lit, fit.shares.tolist()))
    return (projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"),
                    F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))
