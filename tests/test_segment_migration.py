"""Monthly segments: each month's rows alone give the same clusters as scoring a table that
holds only that month, and every previous cluster is the card's cluster in its previous month."""

import pytest
from pyspark.sql import functions as F

from cardlens.plans import models as M
from cardlens.plans import tables


@pytest.fixture(scope="module")
def migration(spark, sf001):
    return M.segment_migration(spark, sf001).toPandas()


def test_one_row_per_model_card_and_active_month(spark, sf001, migration):
    assert not migration.duplicated(["model_id", "card_id", "month"]).any()
    clean = tables.clean(spark, sf001)
    active = clean.select("card_id", F.trunc("transaction_timestamp", "month").alias("m")) \
        .distinct().count()
    n_models = migration["model_id"].nunique()
    assert len(migration) == active * n_models


def test_a_month_scores_like_a_table_of_that_month_alone(spark, sf001, tmp_path, migration):
    month = sorted(migration["month"].unique())[len(migration["month"].unique()) // 2]
    one = str(tmp_path / "one_month")
    txns = tables.transactions(spark, sf001)
    (txns.where(F.trunc("transaction_timestamp", "month") == F.lit(month))
     .write.parquet(f"{one}/card_txns.parquet"))
    spark.read.parquet(f"{sf001}/segment_models.parquet").write.parquet(
        f"{one}/segment_models.parquet")
    expect = M.score_cards_with_model(spark, one, out_dir=str(tmp_path / "scores")).toPandas()
    got = migration[migration["month"] == month]
    merged = got.merge(expect, on=["model_id", "card_id"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["cluster_x"] == merged["cluster_y"]).all()


def test_previous_cluster_is_the_previous_active_month(migration):
    for (model, card), rows in migration.sort_values("month").groupby(["model_id", "card_id"]):
        months, clusters = list(rows["month"]), list(rows["cluster"])
        assert rows["prev_month"].iloc[0] is None or rows["prev_month"].isna().iloc[0]
        assert list(rows["prev_month"].iloc[1:]) == months[:-1]
        assert list(rows["prev_cluster"].iloc[1:].astype(int)) == clusters[:-1]
