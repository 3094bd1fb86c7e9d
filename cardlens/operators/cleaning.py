"""Cleaning and tagging of card transactions.

A clean row has an amount above zero (NaN and NULL fail) and a known transaction time. Each
step is a narrow projection or filter, so Catalyst pushes ``amount > 0`` and ``IS NOT NULL``
into the Parquet scan and fuses the rest into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG, SegmentationConfig
from cardlens.functions.columns import (
    hour_of,
    is_positive_amount,
    mcc_code,
    tag_by_codes,
    weekday_of,
)
from cardlens.sources.transactions import TRANSACTION_COLUMNS

AMOUNT = "transaction_amount_kzt"
TS = "transaction_timestamp"


def filter_positive_amount(tx: DataFrame) -> DataFrame:
    """Rows with an amount above zero; zero, negative, NaN and NULL amounts are dropped."""
    return tx.where(is_positive_amount(AMOUNT))


def drop_missing_times(tx: DataFrame) -> DataFrame:
    """Rows whose transaction time is known."""
    return tx.where(F.col(TS).isNotNull())


def add_time_parts(tx: DataFrame) -> DataFrame:
    """hour (0-23), day_of_week (Monday 0 .. Sunday 6) and is_weekend (1 on Saturday and
    Sunday) of the wall-clock transaction time."""
    dow = weekday_of(TS)
    return tx.withColumns({
        "hour": hour_of(TS),
        "day_of_week": dow,
        "is_weekend": (dow >= 5).cast("int"),
    })


def clean_transactions(tx: DataFrame) -> DataFrame:
    """The table the segmentation works on: positive amounts, known times, with time parts."""
    return add_time_parts(drop_missing_times(filter_positive_amount(tx)))


def tag_transaction_type(tx: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """type_group of each row by exact, case-sensitive code; other codes give NULL."""
    return tx.withColumn("type_group", tag_by_codes("transaction_type", config.types))


def tag_mcc_category(df: DataFrame, mcc_col: str = "merchant_mcc",
                     config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """mcc_code (the MCC as int, whatever its spelling) and its spending category."""
    code = mcc_code(mcc_col)
    return df.withColumn("mcc_code", code).withColumn(
        "mcc_category", tag_by_codes("mcc_code", config.categories))


def clean_columns() -> list[str]:
    return list(TRANSACTION_COLUMNS) + ["hour", "day_of_week", "is_weekend"]


def write_clean_transactions(clean: DataFrame, path: str) -> None:
    """Store the cleaned table as Parquet, replacing earlier output."""
    clean.write.mode("overwrite").parquet(path)
