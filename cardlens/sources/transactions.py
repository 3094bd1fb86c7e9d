"""Reading card transactions: the typed store, the branch text export and stored segment models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.columns import (
    TIMESTAMP_FORMATS,
    mcc_code,
    nan_to_null,
    parse_timestamp_text,
    time_of_nanos,
)

# The ten transaction columns the segmentation uses, with their Spark types.
TRANSACTION_SCHEMA: tuple[tuple[str, str], ...] = (
    ("transaction_id", "string"),
    ("card_id", "bigint"),
    ("transaction_timestamp", "timestamp_ntz"),
    ("transaction_amount_kzt", "double"),
    ("merchant_id", "bigint"),
    ("merchant_mcc", "int"),
    ("merchant_city", "string"),
    ("transaction_type", "string"),
    ("transaction_currency", "string"),
    ("acquirer_country_iso", "string"),
)
TRANSACTION_COLUMNS: tuple[str, ...] = tuple(n for n, _ in TRANSACTION_SCHEMA)


def read_parquet_tree(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet file under ``path`` (a file or a folder tree); a clear error when the path
    or its files are missing or unreadable.

    Times in nanoseconds, as pandas writes them, come as whole numbers. The session setting for
    this stays on, as Spark needs it again when it reads the rows.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    try:
        return (spark.read.option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").parquet(path))
    except AnalysisException as exc:
        raise FileNotFoundError(f"No readable Parquet transactions under {path!r}: {exc}") from exc


def require_columns(df: DataFrame, columns, what: str = "transactions") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"The {what} input lacks required column(s): {', '.join(missing)}")


def _typed(df: DataFrame, name: str, spark_type: str, time_formats: Sequence[str]) -> Column:
    """Column ``name`` in the type the jobs use, accepting the common source variants."""
    src = df.schema[name].dataType
    c = F.col(name)
    if spark_type == "timestamp_ntz":
        if isinstance(src, T.StringType):
            return parse_timestamp_text(c, time_formats)
        if isinstance(src, T.LongType):  # nanoseconds since 1970
            return time_of_nanos(c)
        return c.cast("timestamp_ntz")
    if spark_type == "double":
        return nan_to_null(c.cast("double") if isinstance(src, T.NumericType) else
                           F.trim(c.cast("string")).try_cast("double"))
    if name == "merchant_mcc":
        return c if isinstance(src, T.IntegerType) else mcc_code(c)
    if spark_type == "bigint":
        if isinstance(src, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return c.cast("bigint")
        return F.trim(c.cast("string")).try_cast("bigint")
    return c.cast(spark_type)


def typed_columns(df: DataFrame, time_formats: Sequence[str] = TIMESTAMP_FORMATS) -> list[Column]:
    """The ten transaction columns of ``df`` as expressions in their working types."""
    require_columns(df, TRANSACTION_COLUMNS)
    return [_typed(df, n, t, time_formats).alias(n) for n, t in TRANSACTION_SCHEMA]


def typed_transactions(df: DataFrame, keep: Sequence[str] = (),
                       time_formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """The ten columns of a transaction DataFrame in their working types, and the columns of
    ``keep`` as they are; NaN amounts become NULL, nothing else changes and no row is dropped."""
    require_columns(df, keep)
    return df.select(*typed_columns(df, time_formats), *keep)


def load_transactions(spark: SparkSession, *paths: str,
                      time_formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """The transaction files under all ``paths`` with the ten columns the jobs use, typed.

    Times may be timestamps, nanoseconds since 1970, or text in one of ``time_formats``; text in
    another form gives NULL. The files of one path have the same column types, those of different
    paths needn't. Fails early when a path, its files or any of the ten columns is missing.
    """
    return reduce(DataFrame.unionByName, [
        typed_transactions(read_parquet_tree(spark, path), time_formats=time_formats)
        for path in paths])


# ---------------------------------------------------------------------------------------------
# Branch text export


def _blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


_AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]+)?$"


def ingest_text_export(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the all-text branch export.

    Every field is trimmed and an empty field is NULL. A row passes when its card id is all
    digits, its time parses in one of the known layouts and its amount is a decimal number with
    a point (or 'NaN', kept as NULL). Returns ``(passed, quarantined)``: passed rows carry the
    ten typed columns plus ``source_file`` and ``line_no``; quarantined rows carry
    ``source_file``, ``line_no``, ``reason`` and the raw fields.
    """
    require_columns(text, TRANSACTION_COLUMNS + ("source_file", "line_no"), "text export")
    card = _blank_to_null(F.col("card_id"))
    ts_text = _blank_to_null(F.col("transaction_timestamp"))
    amt = _blank_to_null(F.col("transaction_amount_kzt"))
    ts = parse_timestamp_text(ts_text)
    reason = (
        F.when(card.isNull(), F.lit("card_id missing"))
        .when(~card.rlike(r"^[0-9]+$"), F.lit("card_id not digits"))
        .when(card.try_cast("bigint").isNull(), F.lit("card_id out of range"))
        .when(ts_text.isNull(), F.lit("timestamp missing"))
        .when(ts.isNull(), F.lit("timestamp unparseable"))
        .when(amt.isNull(), F.lit("amount missing"))
        .when(~(amt.rlike(_AMOUNT_SHAPE) | (amt == "NaN")), F.lit("amount unparseable"))
    )
    staged = text.select(
        "*",
        reason.alias("_reason"),
        card.try_cast("bigint").alias("_card_id"),
        ts.alias("_ts"),
        F.when(amt != "NaN", amt.try_cast("double")).alias("_amount"),
    )
    merchant = _blank_to_null(F.col("merchant_id"))
    passed = staged.where(F.col("_reason").isNull()).select(
        _blank_to_null(F.col("transaction_id")).alias("transaction_id"),
        F.col("_card_id").alias("card_id"),
        F.col("_ts").alias("transaction_timestamp"),
        F.col("_amount").alias("transaction_amount_kzt"),
        F.when(merchant.rlike(r"^[0-9]+$"), merchant.try_cast("bigint")).alias("merchant_id"),
        mcc_code(_blank_to_null(F.col("merchant_mcc"))).alias("merchant_mcc"),
        _blank_to_null(F.col("merchant_city")).alias("merchant_city"),
        _blank_to_null(F.col("transaction_type")).alias("transaction_type"),
        _blank_to_null(F.col("transaction_currency")).alias("transaction_currency"),
        _blank_to_null(F.col("acquirer_country_iso")).alias("acquirer_country_iso"),
        "source_file",
        "line_no",
    )
    quarantined = staged.where(F.col("_reason").isNotNull()).select(
        "source_file", "line_no", F.col("_reason").alias("reason"),
        *[F.col(c) for c in TRANSACTION_COLUMNS],
    )
    return passed, quarantined


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Store rejected export rows with their reason, replacing earlier output."""
    quarantined.write.mode("overwrite").parquet(path)


def parse_text_timestamps(text: DataFrame) -> DataFrame:
    """Export rows whose time text parses: source_file, line_no, raw_timestamp and the parsed
    wall-clock transaction_timestamp; rows with a missing or invalid time are dropped."""
    parsed = parse_timestamp_text(F.col("transaction_timestamp"))
    return text.select(
        "source_file", "line_no",
        F.col("transaction_timestamp").alias("raw_timestamp"),
        parsed.alias("transaction_timestamp"),
    ).where(F.col("transaction_timestamp").isNotNull())


# ---------------------------------------------------------------------------------------------
# Stored segment models


MODEL_COLUMNS = ("model_id", "k", "feature", "weight", "clip_lo", "clip_hi", "center", "scale",
                 "centroid")


def read_segment_models(spark: SparkSession, path: str) -> DataFrame:
    df = read_parquet_tree(spark, path)
    require_columns(df, MODEL_COLUMNS, "segment model")
    if "trained_at" in df.columns:
        df = df.withColumn("trained_at", F.col("trained_at").cast("timestamp_ntz"))
    return df
