"""Both text classifiers: held-out accuracy on texts made up for the test, and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardlens.llm.quality import GOOD, fit_quality, score_quality
from cardlens.llm.toxicity import Words, fit_toxicity, score_toxicity

WORDS = ["river", "der", "the", "maison", "casa", "walks", "und", "été", "blue", "seven", "gar"]


def text(rng, bad):
    words = [rng.choice(WORDS) + rng.choice(["", "s", "en"]) for _ in range(rng.randint(5, 80))]
    if bad:
        words[rng.randrange(len(words))] = "grobbel" + rng.choice(["", "ig", "um", "ons"])
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    rows = [(i, text(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    odd = [(5000, None, None), (5001, "", None), (5001, "", 1), (None, "river", None),
           (5002, "grobbel " * 30_000, None)]
    documents = spark.createDataFrame(
        [(i, t, "en", -1.0) for i, t, _ in rows + odd],
        "doc_id long, text string, lang string, label double").repartition(3)
    labels = spark.createDataFrame(
        [(i, y, 1 - y) for i, _, y in rows if i < 800] + [(3, None, None), (None, 1, 1), (4, 1, 0)],
        "doc_id long, toxic int, quality int")
    return documents, labels, rows


@pytest.mark.parametrize("fit,score,least,bad_is_high", [
    (fit_toxicity, score_toxicity, 0.5, True), (fit_quality, score_quality, GOOD, False)])
def test_held_out_accuracy_and_odd_rows(tables, fit, score, least, bad_is_high):
    documents, labels, rows = tables
    scored = score(documents, fit(documents, labels), "lang")
    assert scored.columns == ["doc_id", "text", "label", "lang"]
    got = scored.collect()
    assert len(got) == len(rows) + 5 and all(0 <= r.lang <= 1 for r in got)
    by_id = {r.doc_id: r.lang for r in got}
    right = [(by_id[i] >= least) == (bool(y) == bad_is_high) for i, _, y in rows if i >= 800]
    assert np.mean(right) > 0.9
    assert by_id[5000] == by_id[5001]


def test_no_labels_and_no_rows(tables):
    documents, labels, _ = tables
    for fit, score in ((fit_toxicity, score_toxicity), (fit_quality, score_quality)):
        model = fit(documents, labels.limit(0))
        assert score(documents.limit(0), model).count() == 0
        assert score(documents, model).count() == documents.count()


def test_text_scores_do_not_depend_on_the_batch(tables):
    documents, labels, rows = tables
    model = fit_toxicity(documents, labels)
    texts = [t for _, t, _ in rows[:50]] + ["", None]
    together = model.score(Words(pa.array(texts)))
    alone = [model.score(Words(pa.array([t], pa.string())))[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-5)
