"""The model matrix: weighted, clipped, cleaned of non-finite values and z-scored features.

Fitted values (clip bounds, means, deviations) are small dictionaries kept apart from the steps
that apply them, so the same values can score cards outside the fitted sample. Fitting is a
global aggregate (partial on every mapper) whose few numbers come back to the driver; applying
is a narrow projection with the values as literals, so no join or broadcast is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG, SegmentationConfig
from cardlens.functions.columns import finite_or_zero
from cardlens.operators.quantiles import approx_quantiles, exact_quantiles

KEY = "card_id"


@dataclass
class MatrixParams:
    """Fitted preparation values per feature, in the space where they are applied."""

    features: tuple[str, ...]
    weights: dict[str, float] = field(default_factory=dict)
    clip_lo: dict[str, float] = field(default_factory=dict)
    clip_hi: dict[str, float] = field(default_factory=dict)
    center: dict[str, float] = field(default_factory=dict)
    scale: dict[str, float] = field(default_factory=dict)
    weights_first: bool = True


def weight_features(cf: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The model features, each multiplied by its weight (has_foreign_txn as 0/1)."""
    return cf.select(KEY, *[(F.col(f).cast("double") * F.lit(float(w))).alias(f)
                            for f, w in config.weights.items()])


def _long(X: DataFrame, features) -> DataFrame:
    return X.unpivot(KEY, list(features), "feature", "value")


def fit_clip_bounds(X: DataFrame, features, quantiles=(0.01, 0.99), exact: bool = True,
                    accuracy: int = 10_000) -> dict[str, tuple[float, float]]:
    """Per feature the (low, high) percentiles over all cards, linearly interpolated."""
    long = _long(X, features)
    if exact:
        q = exact_quantiles(long, ["feature"], "value", quantiles, ["p_lo", "p_hi"])
    else:
        q = approx_quantiles(long, ["feature"], "value", quantiles, ["p_lo", "p_hi"], accuracy)
    got = {r["feature"]: (r["p_lo"], r["p_hi"]) for r in q.collect()}
    return {f: got.get(f, (None, None)) for f in features}


def clip_bounds_table(X: DataFrame, features, quantiles=(0.01, 0.99), exact: bool = True,
                      accuracy: int = 10_000) -> DataFrame:
    """The clip bounds as a table (feature, p01, p99), computed on the cluster."""
    long = _long(X, features)
    fn = exact_quantiles if exact else approx_quantiles
    extra = {} if exact else {"accuracy": accuracy}
    return fn(long, ["feature"], "value", quantiles, ["p01", "p99"], **extra)


def clip(X: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Values above the high bound become it, values below the low bound become it."""
    cols = []
    for f in X.columns:
        if f not in bounds:
            cols.append(F.col(f))
            continue
        lo, hi = bounds[f]
        c = F.col(f)
        expr = c
        if hi is not None and lo is not None:
            expr = F.when(c > F.lit(hi), F.lit(hi)).when(c < F.lit(lo), F.lit(lo)).otherwise(c)
        cols.append(expr.alias(f))
    return X.select(*cols)


def sanitize_nonfinite(X: DataFrame, features) -> DataFrame:
    """NULL, NaN and infinite values become 0.0."""
    feats = set(features)
    return X.select(*[finite_or_zero(c).alias(c) if c in feats else F.col(c) for c in X.columns])


def fit_standardizer(X: DataFrame, features) -> tuple[dict, dict]:
    """Mean and population deviation per feature; a constant column (min = max) gets scale 0."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}"),
                 F.min(f).alias(f"lo_{f}"), F.max(f).alias(f"hi_{f}")]
    r = X.agg(*aggs).first()
    center, scale = {}, {}
    for f in features:
        center[f] = float(r[f"m_{f}"]) if r[f"m_{f}"] is not None else 0.0
        constant = r[f"lo_{f}"] is None or r[f"lo_{f}"] == r[f"hi_{f}"]
        scale[f] = 0.0 if constant else float(r[f"s_{f}"])
    return center, scale


def standardize(X: DataFrame, center: dict, scale: dict) -> DataFrame:
    """(x - center) / scale; 0 for a feature whose scale is 0."""
    cols = []
    for c in X.columns:
        if c in center:
            s = scale[c]
            e = (F.col(c) - F.lit(center[c])) / F.lit(s) if s else F.lit(0.0)
            cols.append(e.cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return X.select(*cols)


def fit_model_matrix(cf: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG,
                     exact: bool = True) -> tuple[DataFrame, MatrixParams]:
    """Weights, then percentile clipping, then non-finite to 0, then z-scores over all cards.

    Returns the matrix (card_id + model features) and the fitted values. As the weights are
    positive and applied before clipping and scaling, they cancel out of the result.
    """
    features = config.model_features
    W = weight_features(cf, config)
    bounds = fit_clip_bounds(W, features, config.clip_quantiles, exact)
    C = sanitize_nonfinite(clip(W, bounds), features)
    center, scale = fit_standardizer(C, features)
    Z = standardize(C, center, scale)
    params = MatrixParams(
        features=tuple(features), weights=dict(config.weights),
        clip_lo={f: bounds[f][0] for f in features}, clip_hi={f: bounds[f][1] for f in features},
        center=center, scale=scale, weights_first=True)
    return Z, params


def apply_model_matrix(cf: DataFrame, params: MatrixParams) -> DataFrame:
    """Apply fitted values to any card table: weights (when fitted so), clip, clean, scale."""
    feats = params.features
    if params.weights_first:
        X = cf.select(KEY, *[(F.col(f).cast("double") * F.lit(float(params.weights[f]))).alias(f)
                             for f in feats])
    else:
        X = cf.select(KEY, *[F.col(f).cast("double").alias(f) for f in feats])
    bounds = {f: (params.clip_lo[f], params.clip_hi[f]) for f in feats}
    X = sanitize_nonfinite(clip(X, bounds), feats)
    return standardize(X, params.center, params.scale)


def weight_after_scaling(Z: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The standardized matrix with each column multiplied by its weight, so that the weights
    change distances; each column's deviation becomes its weight (0 if constant)."""
    return Z.select(*[(F.col(c) * F.lit(float(config.weights[c]))).alias(c)
                      if c in config.weights else F.col(c) for c in Z.columns])
