"""Nearest vectors by inner product against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from cardlens.llm.vector_search import top_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows, k):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, _ in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in usable:
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.4, (12, 6))
    rows = [(i, (centres[i % 12] * (1 + i % 3) + rng.normal(0, 0.05, 6)).tolist(), "x")
            for i in range(700)]
    rows += [(700 + i, centres[0].tolist(), None) for i in range(300)]
    rows += [(1000, None, "x"), (1010, [1.0, None] + [0.0] * 4, "x"), (1020, [math.nan] * 6, "x"),
             (1030, [math.inf] + [0.0] * 5, "x"), (1040, [0.5, 0.5], "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = top_inner_products(frame, F.col("vec_id") % 10 == 0, 5)
    assert sorted(map(tuple, got.collect())) == expected(rows, 5)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0], ""), (3, [-1.0], "")], SCHEMA)
    got = top_inner_products(few, F.col("vec_id") == 0, 5).collect()
    assert [tuple(r) for r in got] == [(0, 1, 3, -65536)]
    assert top_inner_products(few.limit(0), F.lit(True), 5).count() == 0
