"""Where the jobs find their input tables: one Parquet file or folder per table in a data
folder (``<data_dir>/<table>.parquet``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cardlens.operators.cleaning import clean_transactions
from cardlens.operators.features import client_features
from cardlens.sources.transactions import (
    load_transactions,
    read_parquet_tree,
    read_segment_models,
    require_columns,
    typed_transactions,
)


REGISTER_COLUMNS = ("card_id", "holder_type", "birth_year", "home_city", "opened_on")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_tree(spark, table_path(data_dir, "card_txns"))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_transactions(spark, table_path(data_dir, "card_txns"))


def clean(spark: SparkSession, data_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Clean transactions, with the columns of ``keep`` besides the usual ones; the amount is
    filtered as stored, so that the scan can skip rows."""
    raw = raw_transactions(spark, data_dir)
    require_columns(raw, ["transaction_amount_kzt"])
    if isinstance(raw.schema["transaction_amount_kzt"].dataType, DoubleType):
        amount = F.col("transaction_amount_kzt")
        raw = raw.where((amount > 0) & ~F.isnan(amount))
    return clean_transactions(typed_transactions(raw, keep))


def text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_tree(spark, table_path(data_dir, "card_txns_text"))


def card_register(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = read_parquet_tree(spark, table_path(data_dir, "cards"))
    require_columns(cards, REGISTER_COLUMNS, "card register")
    return cards


def segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_segment_models(spark, table_path(data_dir, "segment_models"))


def card_features(spark: SparkSession, data_dir: str, with_median: bool = True,
                  with_diversity: bool = True) -> DataFrame:
    return client_features(clean(spark, data_dir), with_median=with_median,
                           with_diversity=with_diversity)
