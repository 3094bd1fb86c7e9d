"""Clipping, scaling, k-means, silhouette, PCA and sampling checked against brute force.

These jobs have no short SQL statement, so each is compared with a direct NumPy computation
over small rows built here, or with the laws its result must satisfy on the test tables.
"""

import datetime
import math

import numpy as np
import pytest

from cardlens.config import DEFAULT_CONFIG
from cardlens.operators import clustering, preparation, projection, sampling
from cardlens.plans import models as M

FEATS = list(DEFAULT_CONFIG.model_features)


def _matrix(df, features, key="card_id"):
    pdf = df.orderBy(key).toPandas()
    return pdf[key].to_numpy(), pdf[features].to_numpy(dtype=float)


def brute_silhouette(x, labels):
    """Mean silhouette with plain Euclidean distance, straight from the definition."""
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    present = sorted(set(labels.tolist()))
    if len(present) < 2:
        return None
    s = np.zeros(n)
    for i in range(n):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in present if c != labels[i])
        m = max(a, b)
        s[i] = 0.0 if m == 0 else (b - a) / m
    return float(s.mean())


# Clipping and scaling -------------------------------------------------------------------------


def test_clip_bounds_interpolate_linearly(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 100])],
                               "card_id bigint, v double")
    lo, hi = preparation.fit_clip_bounds(df, ["v"], (0.01, 0.99))["v"]
    assert lo == pytest.approx(1.03, abs=1e-12)
    assert hi == pytest.approx(97.09, abs=1e-12)


def test_standardizer_uses_population_deviation(spark):
    df = spark.createDataFrame([(i, float(v), 5.0) for i, v in enumerate([0, 1, 4, 6])],
                               "card_id bigint, v double, flat double")
    center, scale = preparation.fit_standardizer(df, ["v", "flat"])
    assert center["v"] == pytest.approx(2.75)
    assert scale["v"] == pytest.approx(2.384848, abs=1e-6)
    z = preparation.standardize(df, center, scale).orderBy("card_id").toPandas()
    assert (z["flat"] == 0.0).all()
    assert z["v"].mean() == pytest.approx(0.0, abs=1e-12)


def test_winsorize_matches_numpy_percentiles(spark, sf001):
    ids, w = _matrix(M.weight_features(spark, sf001), FEATS)
    ids2, got = _matrix(M.winsorize_features(spark, sf001), FEATS)
    assert (ids == ids2).all()
    for j in range(len(FEATS)):
        col = w[:, j]
        finite = col[~np.isnan(col)]
        lo, hi = np.percentile(finite, [1, 99])
        expect = np.where(np.isnan(col), np.nan, np.clip(col, lo, hi))
        np.testing.assert_allclose(got[:, j], expect, rtol=1e-12, atol=1e-9, equal_nan=True)


def test_model_matrix_laws(spark, sf001):
    ids, z = _matrix(M.model_matrix(spark, sf001), FEATS)
    _, c = _matrix(M.sanitize_nonfinite(spark, sf001), FEATS)
    assert np.isfinite(z).all()
    for j in range(len(FEATS)):
        if c[:, j].min() == c[:, j].max():
            assert (z[:, j] == 0).all()
            continue
        assert z[:, j].mean() == pytest.approx(0.0, abs=1e-9)
        assert z[:, j].var() == pytest.approx(1.0, abs=1e-9)
        expect = (c[:, j] - c[:, j].mean()) / c[:, j].std()
        np.testing.assert_allclose(z[:, j], expect, atol=1e-9)


# K-means --------------------------------------------------------------------------------------


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(3)
    centers = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    sizes = [40, 25, 10]
    rows, truth = [], []
    cid = 0
    for g, (c, n) in enumerate(zip(centers, sizes)):
        for p in c + rng.normal(scale=0.5, size=(n, 2)):
            rows.append((cid, float(p[0]), float(p[1])))
            truth.append(g)
            cid += 1
    # A repeated point: both copies count.
    rows.append((cid, rows[0][1], rows[0][2]))
    truth.append(0)
    df = spark.createDataFrame(rows, "card_id bigint, a double, b double")
    fit = clustering.kmeans_fit(df, ["a", "b"], 3, restarts=3, max_iter=50, seed=1)
    x = np.array([[r[1], r[2]] for r in rows])
    truth = np.array(truth)
    # Numbered by size: the groups of 41, 25 and 10 points.
    assert fit.sizes == [41, 25, 10]
    for c, g in zip(fit.centroids, [0, 1, 2]):
        np.testing.assert_allclose(c, x[truth == g].mean(axis=0), atol=1e-9)
    expect_inertia = sum(((x[truth == g] - x[truth == g].mean(axis=0)) ** 2).sum()
                         for g in range(3))
    assert fit.inertia == pytest.approx(expect_inertia, rel=1e-9)


def test_kmeans_fit_laws(spark, sf001):
    table = M.kmeans_fit(spark, sf001, k=4, restarts=3, max_iter=100).orderBy("cluster").toPandas()
    ids, z = _matrix(M.model_matrix(spark, sf001), FEATS)
    cents = np.stack(table["centroid"].to_numpy())
    assert list(table["cluster"]) == [0, 1, 2, 3]
    d = ((z[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    own = d.argmin(axis=1)
    sizes = np.bincount(own, minlength=4)
    assert list(table["size"]) == sizes.tolist()
    assert sizes.sum() == len(ids) and (sizes > 0).all()
    for c in range(4):
        np.testing.assert_allclose(cents[c], z[own == c].mean(axis=0), atol=1e-4)
    # Size descending, then the lowest card id.
    order = sorted(range(4), key=lambda c: (-sizes[c], ids[own == c].min()))
    assert order == [0, 1, 2, 3]
    assert table["inertia"].nunique() == 1
    assert table["inertia"][0] == pytest.approx(d.min(axis=1).sum(), rel=1e-9)


def test_select_k_takes_highest_silhouette_lowest_k_on_ties(spark):
    sweep = spark.createDataFrame(
        [(2, 10.0, 0.4), (3, 8.0, 0.6), (4, 7.0, 0.6), (5, 6.0, None)],
        "k int, inertia double, silhouette double")
    r = clustering.select_k(sweep).collect()
    assert [(x["k"], x["silhouette"]) for x in r] == [(3, 0.6)]


# Silhouette -----------------------------------------------------------------------------------


def test_silhouette_line_example(spark):
    df = spark.createDataFrame([(1, 0.0, [0]), (2, 1.0, [0]), (3, 4.0, [1]), (4, 6.0, [1])],
                               "card_id bigint, v double, labels array<int>")
    r = clustering.silhouette_scores(df, ["v"]).first()
    assert r["silhouette"] == pytest.approx(0.653734, abs=1e-6)
    assert r["cards"] == 4


@pytest.mark.parametrize("block_size", [3, 1024])
def test_silhouette_matches_brute_force(spark, block_size):
    rng = np.random.default_rng(11)
    n = 37
    x = rng.normal(size=(n, 3))
    x[5] = x[4]  # repeated identical vectors each count
    lab1 = rng.integers(0, 4, size=n)
    lab1[n - 1] = 7  # a cluster of one card
    lab2 = (x[:, 0] > 0).astype(int)
    rows = [(i, *map(float, x[i]), [int(lab1[i]), int(lab2[i])]) for i in range(n)]
    df = spark.createDataFrame(rows, "card_id bigint, a double, b double, c double, "
                                     "labels array<int>")
    got = {r["labeling"]: r for r in
           clustering.silhouette_scores(df, ["a", "b", "c"], block_size=block_size).collect()}
    assert got[0]["silhouette"] == pytest.approx(brute_silhouette(x, lab1), abs=1e-12)
    assert got[1]["silhouette"] == pytest.approx(brute_silhouette(x, lab2), abs=1e-12)
    assert got[0]["cards"] == n


def test_silhouette_sends_a_card_to_few_blocks():
    counts = [clustering._block_count(n, 2048) for n in (1, 5_000, 300_000, 2_000_000)]
    assert counts == [1, 3, clustering.BLOCKS, clustering.BLOCKS]
    assert clustering._block_count(100 * clustering.LARGEST_BLOCK, 2048) == 100


def test_distance_sums_by_tiles(monkeypatch):
    monkeypatch.setattr(clustering, "TILE", 7)
    rng = np.random.default_rng(4)
    one, two = rng.normal(size=(20, 3)), rng.normal(size=(9, 3))
    ones, twos = (np.eye(2)[rng.integers(0, 2, len(x))] for x in (one, two))
    far = np.sqrt(((one[:, None] - two) ** 2).sum(2))
    sums = clustering._distance_sums(one, two, ones, twos)
    assert np.allclose(sums[0], far @ twos) and np.allclose(sums[1], far.T @ ones)


def test_silhouette_single_cluster_is_null(spark):
    df = spark.createDataFrame([(1, 0.0, [0]), (2, 1.0, [0])],
                               "card_id bigint, v double, labels array<int>")
    assert clustering.silhouette_scores(df, ["v"]).first()["silhouette"] is None


def test_silhouette_from_centroids_matches_labels(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(30, 2))
    cents = [[[-1.0, 0.0], [1.0, 0.0]], [[0.0, -1.0], [0.0, 1.0], [2.0, 2.0]]]
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "card_id bigint, a double, b double")
    got = {r["labeling"]: r["silhouette"] for r in
           clustering.silhouette_scores(df, ["a", "b"], labels=None, centroid_sets=cents,
                                        block_size=8).collect()}
    for j, c in enumerate(cents):
        lab = ((x[:, None, :] - np.array(c)[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert got[j] == pytest.approx(brute_silhouette(x, lab), abs=1e-12)


def test_silhouette_exact_matches_brute_force_per_model(spark, sf001):
    from cardlens.operators import segments

    got = {r["model_id"]: r for r in M.silhouette_exact(spark, sf001).collect()}
    cards, models = M._cards_and_models(spark, sf001)
    for m in models:
        staged = segments.with_z_columns(cards, [m], ("card_id",))
        zc = [segments.z_name(m, j) for j in range(len(m.features))]
        ids, z = _matrix(staged, zc)
        lab = ((z[:, None, :] - np.array(m.centroids)[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert got[m.model_id]["cards"] == len(ids)
        assert got[m.model_id]["silhouette"] == pytest.approx(brute_silhouette(z, lab), abs=1e-9)
    assert set(got) == {m.model_id for m in models}


# PCA ------------------------------------------------------------------------------------------


def test_pca_matches_numpy_eigenvectors(spark, sf001):
    ids, z = _matrix(M.model_matrix(spark, sf001), FEATS)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    assert vals[0] > vals[1] > vals[2] > vals[3]
    pdf = M.pca_project(spark, sf001).orderBy("card_id").toPandas()
    assert (pdf["card_id"].to_numpy() == ids).all()
    for j in range(3):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        np.testing.assert_allclose(pdf[f"pc{j + 1}"].to_numpy(), z @ v, atol=1e-8)
    pcs = pdf[["pc1", "pc2", "pc3"]].to_numpy()
    assert np.abs(pcs.mean(axis=0)).max() < 1e-9
    ratios = M.pca_explained_variance(spark, sf001).orderBy("component").toPandas()["ratio"]
    np.testing.assert_allclose(ratios.to_numpy(), vals[:3] / vals.clip(0).sum(), atol=1e-9)


def test_projection_covariance_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 3)) @ np.array([[2.0, 0, 0], [0.5, 1.0, 0], [0, 0, 0.1]])
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)],
                               "card_id bigint, a double, b double, c double")
    cov, n = projection.covariance(df, ["a", "b", "c"])
    assert n == 50
    np.testing.assert_allclose(cov, np.cov(x, rowvar=False), atol=1e-10)


# Sampling -------------------------------------------------------------------------------------


def _tiers(spark, sizes, partitions=3):
    rows, cid = [], 100
    for tier, n in zip(sampling.TIER_NAMES, sizes):
        for _ in range(n):
            rows.append((cid, tier))
            cid += 1
    return spark.createDataFrame(rows, "card_id bigint, activity_tier string").repartition(
        partitions)


def test_stratified_sample_equal_quotas(spark):
    tiers = _tiers(spark, [1, 3, 5, 40])
    got = sampling.stratified_sample(tiers, cap=8, seed=9).toPandas()
    assert got["card_id"].is_unique
    counts = got.groupby("activity_tier").size().to_dict()
    assert counts == {"Low": 1, "Medium": 2, "High": 2, "VeryHigh": 2}
    truth = tiers.toPandas().set_index("card_id")["activity_tier"]
    assert (truth.loc[got["card_id"]].to_numpy() == got["activity_tier"].to_numpy()).all()


def test_sample_top_up_fills_cap_and_repeats_under_any_partitioning(spark):
    a = sampling.sample_top_up(_tiers(spark, [1, 3, 5, 40], 3), cap=12, seed=9).toPandas()
    b = sampling.sample_top_up(_tiers(spark, [1, 3, 5, 40], 7), cap=12, seed=9).toPandas()
    assert len(a) == 12 and a["card_id"].is_unique
    quota = a[a["drawn_by"] == "quota"].groupby("activity_tier").size().to_dict()
    assert quota == {"Low": 1, "Medium": 3, "High": 3, "VeryHigh": 3}
    assert (a["drawn_by"] == "top_up").sum() == 2
    assert sorted(a["card_id"]) == sorted(b["card_id"])


def test_sample_top_up_takes_everything_under_cap(spark):
    got = sampling.sample_top_up(_tiers(spark, [2, 2, 2, 2]), cap=100, seed=1).toPandas()
    assert len(got) == 8 and set(got["drawn_by"]) == {"quota"}


def test_sample_draw_is_uniform_enough(spark):
    # 2,000 cards, 500 drawn: each card's inclusion is a fair coin with p = 0.25, so the
    # drawn share of the lower half of ids stays near one half.
    tiers = spark.createDataFrame([(i, "VeryHigh") for i in range(2000)],
                                  "card_id bigint, activity_tier string")
    got = sampling.stratified_sample(tiers, cap=2000, seed=4).toPandas()
    assert len(got) == 500
    low = (got["card_id"] < 1000).mean()
    assert abs(low - 0.5) < 4 * math.sqrt(0.25 / 500)


def test_restrict_to_sample_without_cap_keeps_all(spark):
    clean = spark.range(40_000).selectExpr("id as card_id", "1.0 as transaction_amount_kzt",
                                           "timestamp'2024-01-01' as transaction_timestamp")
    assert sampling.restrict_to_sample(clean, cap=None).count() == 40_000


def test_restrict_to_sample_keeps_whole_cards(spark):
    day = datetime.datetime(2024, 1, 1)
    rows = [(c, float(a), day + datetime.timedelta(days=a))
            for c in range(30) for a in range(1, 1 + (c % 4) + 1)]
    clean = spark.createDataFrame(
        rows, "card_id bigint, transaction_amount_kzt double, transaction_timestamp timestamp_ntz")
    got = sampling.restrict_to_sample(clean, cap=10, seed=3).toPandas()
    cards = got["card_id"].unique()
    assert len(cards) == 10
    per_card = {c: (c % 4) + 1 for c in cards}
    assert got.groupby("card_id").size().to_dict() == per_card


def test_dataset_summary_above_the_cap(spark, sf001):
    from cardlens.plans import transactions as T

    full = T.dataset_summary(spark, sf001).first()
    capped = T.dataset_summary(spark, sf001, cap=100, seed=5).first()
    assert capped["cards_sampled"] == 100
    assert capped["rows_after"] == full["rows_after"]
    assert capped["cards_after"] == full["cards_after"] > 100
    kept = T.restrict_to_sample(spark, sf001, cap=100, seed=5).toPandas()
    assert capped["rows_sampled"] == len(kept)
    per_card = T.client_activity(spark, sf001).toPandas().set_index("card_id")["txn_count"]
    assert kept.groupby("card_id").size().equals(per_card.loc[kept["card_id"].unique()]
                                                 .sort_index().rename(None))
