"""Data profiling of the transaction table: one-row summary, frequent values, group hits.

All three are global aggregates whose partial aggregation runs on every mapper, so the shuffle
carries a few rows per partition whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG, SegmentationConfig
from cardlens.functions.columns import is_positive_amount

TOP_VALUE_COLUMNS = ("merchant_mcc", "transaction_type", "transaction_currency")


def table_counts(tx: DataFrame) -> Row:
    """Rows and distinct cards of typed transactions, before and after cleaning, from one scan."""
    clean = is_positive_amount("transaction_amount_kzt") & F.col("transaction_timestamp").isNotNull()
    cards = tx.groupBy("card_id").agg(F.count("*").alias("rows"), F.count_if(clean).alias("clean"))
    return cards.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_before"),
        F.count("card_id").alias("cards_before"),
        F.coalesce(F.sum("clean"), F.lit(0)).alias("rows_after"),
        F.count(F.when(F.col("clean") > 0, F.col("card_id"))).alias("cards_after")).first()


def top_values(clean: DataFrame, columns=TOP_VALUE_COLUMNS, n: int = 10) -> DataFrame:
    """Per column, the n most frequent values as exact text (NULL is one value); ties by value
    ascending, NULL first."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in columns])
    counted = (clean.select(F.inline(pairs))
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_first("value"))
    # rank <= n lets Spark plan a per-partition group limit before the final window.
    return (counted.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("column_name", F.col("rank").cast("int"), "value", "count"))


def group_match_counts(clean: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean rows in each of the spending categories and transaction types, zeros included."""
    aggs = []
    names = []
    for g, codes in config.categories.items():
        aggs.append(F.count_if(F.coalesce(F.col("merchant_mcc").isin(list(codes)), F.lit(False)))
                    .alias(g))
        names.append(("category", g))
    for g, code in config.types.items():
        aggs.append(F.count_if(F.coalesce(F.col("transaction_type") == F.lit(code), F.lit(False)))
                    .alias(g))
        names.append(("type", g))
    rows = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(g).alias("name"),
                              F.col(g).cast("bigint").alias("count")) for kind, g in names])
    return clean.agg(*aggs).select(F.inline(rows))
