"""Each transaction once, however often its message or its file was delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.sources.transactions import TRANSACTION_COLUMNS


def from_source(transactions: DataFrame, source: str) -> DataFrame:
    """The ten transaction columns of every delivered row, with the name of its source."""
    return transactions.select(F.lit(source).alias("source"), *TRANSACTION_COLUMNS,
                               F.lit(1).cast("bigint").alias("deliveries"))


def consolidate(*tables: DataFrame) -> DataFrame:
    """One row per transaction: source, the ten transaction columns and deliveries.

    Rows of one source that are equal in all ten columns are one transaction; null equals null, and
    text is compared exactly. Rows of different sources are never merged. ``deliveries`` adds up, so
    new rows can be merged into a table that was consolidated before, with the same result as if
    everything were consolidated at once.
    """
    rows = reduce(DataFrame.unionByName, tables)
    return rows.groupBy("source", *TRANSACTION_COLUMNS).agg(F.sum("deliveries").alias("deliveries"))
