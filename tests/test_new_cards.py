"""Cards that appear after a fit are placed by the stored model alone."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG
from cardlens.operators import features
from cardlens.plans import new_cards, tables
from cardlens.plans.segmentation import fit_cards

MOMENT = datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def fitted(spark, sf001, tmp_path_factory):
    clean = tables.clean(spark, sf001, ["ingested_at"])
    early = clean.where(F.col("ingested_at") < F.lit("2024-07-01").cast("timestamp_ntz"))
    run = fit_cards(early)
    path = str(tmp_path_factory.mktemp("fit"))
    new_cards.store_fit(run, path)
    return clean, early, run, path


def test_cards_of_the_fit_keep_their_clusters(fitted):
    _, early, run, path = fitted
    cards = features.client_features(early, with_median=False)
    again = new_cards.score_with_stored_fit(cards, path)
    first = run.assigned.select("card_id", "cluster", "sq_distance")
    assert again.count() == first.count() > 0
    assert again.select(first.columns).exceptAll(first).isEmpty()


def test_new_cards_equal_a_plain_computation(spark, sf001, fitted, tmp_path):
    clean, _, run, path = fitted
    got = new_cards.score_with_stored_fit(new_cards.cards_first_seen_since(clean, MOMENT), path)
    got = got.toPandas().set_index("card_id")
    seen = clean.groupBy("card_id").agg(F.min("ingested_at").alias("t")).toPandas()
    assert set(got.index) == set(seen[seen["t"] >= MOMENT]["card_id"].dropna()) and len(got)
    table = spark.read.parquet(f"{path}/model").toPandas().set_index("feature")
    table = table.loc[list(DEFAULT_CONFIG.model_features)]
    cards = features.client_features(clean, with_median=False).toPandas().set_index("card_id")
    x = cards.loc[got.index, table.index].astype(float).to_numpy()
    z = np.clip(x, table["clip_lo"].to_numpy(), table["clip_hi"].to_numpy()) - table["center"].to_numpy()
    scale = table["scale"].to_numpy()
    z = np.where(scale == 0, 0, z / np.where(scale == 0, 1, scale))
    far = ((z[:, None] - np.stack(table["centroid"]).T) ** 2).sum(2)
    assert (got["cluster"] == far.argmin(1)).all()
    np.testing.assert_allclose(got["sq_distance"], far.min(1), rtol=1e-9)
    assert (got["cluster_label"] == [run.labels[0, c] for c in got["cluster"]]).all()


def test_a_card_does_not_depend_on_others(fitted):
    clean, _, _, path = fitted
    cards = new_cards.cards_first_seen_since(clean, MOMENT)
    some = cards.where("card_id % 3 = 0")
    whole = new_cards.score_with_stored_fit(cards, path)
    part = new_cards.score_with_stored_fit(some, path)
    assert part.count() == some.count() > 0 and part.exceptAll(whole).isEmpty()
