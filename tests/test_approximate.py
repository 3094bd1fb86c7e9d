"""Approximate card and cluster figures stay within their error of the exact ones."""

from pyspark.sql import functions as F

from cardlens.plans import models as M
from cardlens.plans import transactions as T


def test_unique_merchants(spark, tmp_path, sf001):
    few = spark.read.parquet(f"{sf001}/card_txns.parquet").where("transaction_amount_kzt > 0").limit(1)
    few = few.withColumn("transaction_timestamp", F.lit("2024-01-01").cast("timestamp_ntz"))
    cities = F.explode(F.array(F.lit(""), F.lit(" "), F.lit("Almaty"), F.lit(None)))
    rows = few.drop("merchant_city").select("*", cities.alias("merchant_city")).withColumn(
        "card_id", F.lit(1).cast("bigint"))
    many = few.drop("merchant_id").join(spark.range(60_000).withColumnRenamed("id", "merchant_id"))
    rows.unionByName(many.withColumn("card_id", F.lit(2).cast("bigint"))).write.parquet(
        f"{tmp_path}/card_txns.parquet")
    one, two = T.approx_unique_merchants(spark, str(tmp_path)).orderBy("card_id").collect()
    assert one.unique_cities == 3 and abs(two.unique_merchants / 60_000 - 1) < 0.05


def test_clip_bounds_and_medians(spark, sf001):
    exact = M.winsorize_features(spark, sf001).toPandas()
    for r in M.approx_winsorize_bounds(spark, sf001).collect():
        # With fewer cards than the sketch's accuracy, bounds are values next to the exact ones.
        assert r.p01 <= exact[r.feature].quantile(0.02) and r.p99 >= exact[r.feature].quantile(0.98)
    key = ["model_id", "cluster"]
    one, two = (f(spark, sf001).orderBy(*key).toPandas()
                for f in (M.cluster_profiles, M.approx_cluster_profiles))
    assert one[key].equals(two[key]) and one["clients_count"].equals(two["clients_count"])
    means = [c for c in one if c.endswith("_mean")]
    assert (one[means] - two[means]).abs().max().max() <= 0.0100001
