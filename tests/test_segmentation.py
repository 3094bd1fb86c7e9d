"""The whole segmentation job: the laws its sweep, segments and profiles must satisfy."""

import dataclasses

import numpy as np
import pytest

from cardlens.config import DEFAULT_CONFIG, PROFILE_FEATURES
from cardlens.operators import segments
from cardlens.plans import segmentation as S
from cardlens.plans import tables


@pytest.fixture(scope="module")
def run(spark, sf001):
    return S.fit_segmentation(spark, sf001)


def test_sweep_covers_every_k_and_choice_is_best_silhouette(run):
    sweep = run.sweep.orderBy("k").toPandas()
    assert list(sweep["k"]) == list(DEFAULT_CONFIG.k_values)
    assert sweep["silhouette"].between(-1, 1).all()
    assert (sweep["inertia"] > 0).all()
    best = sweep[sweep["silhouette"] == sweep["silhouette"].max()]["k"].min()
    assert run.k == best
    assert run.fit.k == run.k and len(run.fit.centroids) == run.k


def test_every_clean_card_gets_one_segment_with_its_clusters_rule_label(spark, sf001, run):
    seg = S.segments_of(run).toPandas()
    n_cards = tables.clean(spark, sf001).select("card_id").distinct().count()
    assert len(seg) == n_cards and seg["card_id"].is_unique
    assert set(seg["cluster"]) == set(range(run.k))
    labels = segments.label_clusters(segments.cluster_means(run.assigned)).toPandas()
    by_cluster = dict(zip(labels["cluster"], labels["cluster_label"]))
    assert (seg["cluster_label"] == seg["cluster"].map(by_cluster)).all()
    assert seg["segment_description"].notna().all()
    # Cards of one label share one description.
    assert (seg.groupby("cluster_label")["segment_description"].nunique() == 1).all()


def test_profiles_agree_with_the_assignment(run):
    prof = S.profiles_of(run).orderBy("cluster").toPandas()
    assigned = run.assigned.toPandas()
    assert list(prof["cluster"]) == list(range(run.k))
    sizes = assigned.groupby("cluster").size()
    assert list(prof["clients_count"]) == sizes.tolist()
    for f in PROFILE_FEATURES:
        means = assigned.groupby("cluster")[f].mean().round(2)
        medians = assigned.groupby("cluster")[f].median().round(2)
        np.testing.assert_allclose(prof[f"{f}_mean"], means.to_numpy(), atol=0.0100001)
        np.testing.assert_allclose(prof[f"{f}_median"], medians.to_numpy(), atol=0.0100001)


def test_fitted_model_rescores_the_same_clusters(spark, sf001, run):
    cf = tables.card_features(spark, sf001, with_median=False)
    again = segments.score_cards(cf.select("card_id", *DEFAULT_CONFIG.model_features),
                                 [run.model]).toPandas().set_index("card_id")["cluster"]
    first = run.assigned.toPandas().set_index("card_id")["cluster"]
    assert again.sort_index().equals(first.sort_index())


def test_fit_on_capped_sample_then_score_every_card(spark, sf001, tmp_path):
    config = dataclasses.replace(DEFAULT_CONFIG, card_cap=120, k_values=(2, 3, 4))
    small = S.fit_segmentation(spark, sf001, config)
    assert small.cards.count() == 120
    out = S.segment_all_cards(spark, sf001, out_dir=str(tmp_path / "all"), config=config)
    got = out.toPandas()
    n_cards = tables.clean(spark, sf001).select("card_id").distinct().count()
    assert len(got) == n_cards and got["card_id"].is_unique
    assert set(got["cluster"]) <= set(range(4))
