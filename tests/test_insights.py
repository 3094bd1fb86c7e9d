"""What segments are good for and whether they still hold, against DuckDB statements and built rows."""

import pandas as pd
import pytest

from cardlens.operators.audience import holder_attributes, top_merchants
from cardlens.plans import insights, insights_sql
from tests.compare import assert_same_rows, duck


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_top_merchants(spark, folder):
    assert_same_rows(insights.segment_top_merchants(spark, folder),
                     duck(folder, insights_sql.SEGMENT_TOP_MERCHANTS), ["model_id", "cluster", "rank"])


def test_ties_that_fractions_of_doubles_would_break(spark):
    """Two merchants lead by the same share, worked out from different numbers of visitors."""
    visits, clusters = [], [(1, 0 if c < 7 else 1, c) for c in range(49)]
    # Of the 7 cards in cluster 0 and all 49: 2 and 2 visit merchant 9, 3 and 9 visit merchant 4.
    visits += [(c, 9, 1.0) for c in (0, 1)] + [(0, 9, 1.0)]
    visits += [(c, 4, 1.0) for c in (0, 1, 2, *range(7, 13))]
    clean = spark.createDataFrame(visits, "card_id long, merchant_id long, transaction_amount_kzt double")
    assigned = spark.createDataFrame(clusters, "model_id long, cluster int, card_id long")
    got = top_merchants(clean, assigned).where("cluster = 0").orderBy("rank").collect()
    assert 2 / 7 - 2 / 49 != 3 / 7 - 9 / 49
    assert [(r.merchant_id, r.cards, r.amount) for r in got] == [(4, 3, 3.0), (9, 2, 3.0)]


def test_holder_profiles(spark, folder):
    got = insights.segment_holder_profiles(spark, folder)
    assert_same_rows(got, duck(folder, insights_sql.SEGMENT_HOLDER_PROFILES))
    sizes = got.groupBy("model_id", "cluster", "attribute").sum("cards").toPandas()
    assert (sizes.groupby(["model_id", "cluster"])["sum(cards)"].nunique() == 1).all()


def test_tenure_counts_whole_years(spark):
    from datetime import date

    opened = {"2020-02-29": "3", "2020-02-28": "4", "2023-03-01": "0", "2024-02-28": "0",
              "2024-02-29": None, "1900-01-01": None}
    register = spark.createDataFrame(
        [(i, " Company ", 1987, " ", date.fromisoformat(d)) for i, d in enumerate(opened)],
        "card_id long, holder_type string, birth_year int, home_city string, opened_on date")
    got = holder_attributes(register, date(2024, 2, 28)).orderBy("card_id").collect()
    assert [r.tenure_years for r in got] == list(opened.values())
    assert set((r.birth_decade, r.holder_type, r.home_city) for r in got) == {("1980", "COMPANY", None)}


def test_cluster_drift(spark, folder):
    """Both states come from a statement over the table as it was at that time."""
    models = duck(folder, "SELECT model_id, max(k) AS k, max(trained_at) AS t FROM segment_models "
                          "GROUP BY ALL ORDER BY ALL")
    expect = []
    for model, k, trained_at in models.itertuples(index=False):
        now, then = (duck(folder, insights_sql.CLUSTER_FEATURE_MEANS, card_txns=rows,
                          segment_models=f"model_id = {model}").set_index(["feature", "cluster"])
                     for rows in ("true", f"ingested_at <= TIMESTAMP '{trained_at}'"))
        for feature in now.index.unique("feature"):
            for cluster in range(k):
                row = {"model_id": model, "cluster": cluster, "feature": feature}
                z = []
                for state, means in (("trained", then), ("current", now)):
                    total = means.loc[feature]["cards"].sum() if len(means) else 0
                    own = means.loc[(feature, cluster)] if (feature, cluster) in means.index else None
                    row[f"{state}_cards"] = 0 if own is None else int(own["cards"])
                    row[f"{state}_share"] = row[f"{state}_cards"] / total if total else None
                    row[f"{state}_mean"] = None if own is None else own["mean"]
                    z.append(None if own is None else own["z"])
                row["shift"] = None if None in z else z[1] - z[0] if abs(z[1] - z[0]) >= 1e-6 else 0.0
                expect.append(row)
    assert_same_rows(insights.cluster_drift(spark, folder), pd.DataFrame(expect),
                     ["model_id", "cluster", "feature"])
