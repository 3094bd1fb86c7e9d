"""The feature table's distinct counts, and how they are planned."""

from datetime import datetime

from cardlens.operators.features import client_features


def test_distinct_counts_are_kept_apart_from_the_other_aggregates(spark):
    rows = [(card, i, datetime(2024, 1, 1 + i), 10.0 * (i + 1), i % merchants, f"city {i % 2}",
             "KAZ", "KZT", "5411", "POS", 12, 0, i % 7)
            for card, merchants in ((1, 3), (2, 5), (None, 2)) for i in range(6)]
    clean = spark.createDataFrame(
        rows, "card_id long, transaction_id long, transaction_timestamp timestamp, "
              "transaction_amount_kzt double, merchant_id long, merchant_city string, "
              "acquirer_country_iso string, transaction_currency string, merchant_mcc string, "
              "transaction_type string, hour int, is_weekend int, day_of_week int")
    table = client_features(clean)
    columns = ["card_id", "unique_merchants", "unique_cities", "total_amount", "median_amount"]
    assert sorted(map(tuple, table.select(columns).collect())) == [
        (1, 3.0, 2.0, 210.0, 35.0), (2, 5.0, 2.0, 210.0, 35.0)]
    plan = table._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_value = [line for line in plan if "Aggregate [" in line and "gid" in line]
    assert by_value and not any("sum(transaction_amount_kzt" in line for line in by_value)
