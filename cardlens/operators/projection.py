"""Principal components of the standardized card matrix, and chart rescaling.

The covariance is one global aggregate of sums and cross-products (partial on every mapper);
only the f x f matrix reaches the driver, where NumPy decomposes it. Projection is a narrow
projection with the loadings as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "card_id"


@dataclass
class PCAFit:
    features: tuple[str, ...]
    components: np.ndarray  # n x f, rows in falling order of variance
    explained: np.ndarray   # n ratios of the total variance


def covariance(X: DataFrame, features) -> tuple[np.ndarray, int]:
    """Sample covariance matrix of the feature columns over all rows."""
    features = list(features)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(f).alias(f"s{i}") for i, f in enumerate(features)]
    for i, a in enumerate(features):
        for j in range(i, len(features)):
            aggs.append(F.sum(F.col(a) * F.col(features[j])).alias(f"p{i}_{j}"))
    r = X.agg(*aggs).first()
    n = r["n"]
    f = len(features)
    mean = np.array([(r[f"s{i}"] or 0.0) / max(n, 1) for i in range(f)])
    cov = np.zeros((f, f))
    for i in range(f):
        for j in range(i, f):
            v = ((r[f"p{i}_{j}"] or 0.0) - n * mean[i] * mean[j]) / max(n - 1, 1)
            cov[i, j] = cov[j, i] = v
    return cov, n


def fit_pca(X: DataFrame, features, n_components: int = 3) -> PCAFit:
    """Eigenvectors of the covariance with the largest eigenvalues; each is signed so that its
    largest-magnitude loading is positive."""
    cov, _ = covariance(X, features)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = []
    for j in range(n_components):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    total = float(np.clip(vals, 0, None).sum())
    explained = np.array([max(float(vals[j]), 0.0) / total if total > 0 else 0.0
                          for j in range(n_components)])
    return PCAFit(tuple(features), np.array(comps), explained)


def project(X: DataFrame, fit: PCAFit, keep=(KEY,)) -> DataFrame:
    """pc1..pcN: dot products of each row's features with the components."""
    cols = []
    for j, comp in enumerate(fit.components):
        total = None
        for f, w in zip(fit.features, comp):
            term = F.col(f) * F.lit(float(w))
            total = term if total is None else total + term
        cols.append(total.cast("double").alias(f"pc{j + 1}"))
    return X.select(*keep, *cols)


def explained_variance_table(spark, fit: PCAFit) -> DataFrame:
    return spark.createDataFrame([(j + 1, float(r)) for j, r in enumerate(fit.explained)],
                                 "component int, ratio double")


def minmax_bounds(df: DataFrame, columns) -> dict[str, tuple[float, float]]:
    r = df.agg(*[x for c in columns for x in (F.min(c).alias(f"lo_{c}"),
                                               F.max(c).alias(f"hi_{c}"))]).first()
    return {c: (r[f"lo_{c}"], r[f"hi_{c}"]) for c in columns}


def rescale(col: str, bounds: tuple, lo: float, hi: float, if_constant: float):
    """Linear map of [min, max] onto [lo, hi]; ``if_constant`` when min = max."""
    mn, mx = bounds
    if mn is None or mx is None or mn == mx:
        return F.lit(float(if_constant))
    return (F.lit(float(lo)) + F.lit(float(hi - lo))
            * (F.col(col) - F.lit(float(mn))) / F.lit(float(mx - mn))).cast("double")


def minmax_rescale(cf: DataFrame, bounds: dict | None = None) -> DataFrame:
    """marker_size in [10, 100] from total_amount (50 if constant) and opacity in [0.3, 0.8]
    from transaction_count (0.5 if constant)."""
    bounds = bounds or minmax_bounds(cf, ["total_amount", "transaction_count"])
    return cf.select(KEY, rescale("total_amount", bounds["total_amount"], 10, 100, 50)
                     .alias("marker_size"),
                     rescale("transaction_count", bounds["transaction_count"], 0.3, 0.8, 0.5)
                     .alias("opacity"))
