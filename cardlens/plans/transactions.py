"""Jobs over the transaction tables: loading, cleaning, tagging, profiling and card features.

Each job takes a session and the data folder and returns a DataFrame; jobs with a sink also
take the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG
from cardlens.operators import cleaning, deliveries, features, profiling, sampling
from cardlens.operators.cleaning import clean_columns
from cardlens.plans import tables
from cardlens.session import work_path
from cardlens.sources import transactions as src


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten typed transaction columns, every row kept."""
    return tables.transactions(spark, data_dir)


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_positive_amount(tables.transactions(spark, data_dir))


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.clean(spark, data_dir).select(
        "transaction_id", "card_id", "transaction_timestamp", "hour", "day_of_week", "is_weekend")


def clean_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Clean rows with time parts, written as Parquet (replacing earlier output) and read back."""
    out = out_dir or work_path(spark, "clean_transactions")
    cleaning.write_clean_transactions(tables.clean(spark, data_dir).select(*clean_columns()), out)
    return spark.read.parquet(out)


def tag_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.tag_transaction_type(tables.clean(spark, data_dir)).select(
        "transaction_id", "card_id", "transaction_type", "type_group")


def tag_mcc_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """MCC text of the branch export, normalised and tagged with its spending category."""
    return cleaning.tag_mcc_category(tables.text_export(spark, data_dir)).select(
        "source_file", "line_no", "merchant_mcc", "mcc_code", "mcc_category")


def parse_text_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.parse_text_timestamps(tables.text_export(spark, data_dir))


def ingest_text_export(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
                       ) -> DataFrame:
    """Typed rows of the branch export; rejected rows are written to a quarantine table."""
    passed, quarantined = src.ingest_text_export(tables.text_export(spark, data_dir))
    src.write_quarantine(quarantined, quarantine_dir or work_path(spark, "text_quarantine"))
    return passed


def consolidate_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             quarantine_dir: str | None = None) -> DataFrame:
    """Card messages and branch exports as one table with each transaction once, written as Parquet
    (replacing earlier output) and read back; rejected export rows go to the quarantine table."""
    out = out_dir or work_path(spark, "consolidated_transactions")
    deliveries.consolidate(
        deliveries.from_source(tables.transactions(spark, data_dir), "messages"),
        deliveries.from_source(ingest_text_export(spark, data_dir, quarantine_dir), "export"),
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dataset_summary(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CONFIG.card_cap,
                    seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    """Columns of the input, and rows and distinct cards before cleaning, after cleaning and after
    the card-cap sampling, which changes nothing up to the cap."""
    raw = tables.raw_transactions(spark, data_dir)
    counts = profiling.table_counts(src.typed_transactions(raw))
    cards, rows = counts["cards_after"], counts["rows_after"]
    if cards > cap:
        sampled = sampling.restrict_to_sample(tables.clean(spark, data_dir), cap, seed)
        cards, rows = sampled.agg(F.count_distinct("card_id"), F.count("*")).first()
    return spark.createDataFrame(
        [(len(raw.columns), *counts, cards, rows)],
        "column_count bigint, rows_before bigint, cards_before bigint, rows_after bigint, "
        "cards_after bigint, cards_sampled bigint, rows_sampled bigint")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_values(tables.clean(spark, data_dir))


def group_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.group_match_counts(tables.clean(spark, data_dir))


# Card features -------------------------------------------------------------------------------


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.amount_stats(tables.clean(spark, data_dir))


def merchant_city_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.merchant_city_diversity(tables.clean(spark, data_dir))


def approx_unique_merchants(spark: SparkSession, data_dir: str, lg_entries: int = 14
                            ) -> DataFrame:
    """Per-card distinct merchants and cities from Theta sketches, for card populations too
    large for exact distinct counts. A sketch keeps at most 2^lg_entries hashes, so memory per
    card is bounded; below that many values the count is exact, above it the relative standard
    error is about 1 / sqrt(2^lg_entries) (0.8% for the default)."""
    # A sketch skips empty text, which is a city name like others.
    clean = tables.clean(spark, data_dir).where(F.col("card_id").isNotNull()).withColumn(
        "_city", F.concat(F.lit("="), F.col("merchant_city")))

    def est(c: str):
        return F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_entries)).cast("double")

    return clean.groupBy("card_id").agg(est("merchant_id").alias("unique_merchants"),
                                        est("_city").alias("unique_cities"))


def foreign_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.foreign_flag(tables.clean(spark, data_dir))


def currency_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.currency_diversity(tables.clean(spark, data_dir))


def time_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.time_habits(tables.clean(spark, data_dir))


def preferred_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.preferred_day(tables.clean(spark, data_dir))


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.category_spend(tables.clean(spark, data_dir))


def type_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.type_spend(tables.clean(spark, data_dir))


def spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.spend_shares(tables.clean(spark, data_dir))


def activity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.activity_rates(tables.clean(spark, data_dir))


def client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.card_features(spark, data_dir)


# Sampling ------------------------------------------------------------------------------------


def client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.client_activity(tables.clean(spark, data_dir))


def activity_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.activity_tier(sampling.client_activity(tables.clean(spark, data_dir)))


def stratified_sample(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CONFIG.card_cap,
                      seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    tiers = sampling.activity_tier(sampling.client_activity(tables.clean(spark, data_dir)))
    return sampling.stratified_sample(tiers, cap, seed)


def sample_top_up(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CONFIG.card_cap,
                  seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    tiers = sampling.activity_tier(sampling.client_activity(tables.clean(spark, data_dir)))
    return sampling.sample_top_up(tiers, cap, seed)


def restrict_to_sample(spark: SparkSession, data_dir: str, cap: int = DEFAULT_CONFIG.card_cap,
                       seed: int = DEFAULT_CONFIG.seed) -> DataFrame:
    clean = tables.clean(spark, data_dir)
    from cardlens.sources.transactions import TRANSACTION_COLUMNS

    return sampling.restrict_to_sample(clean, cap, seed).select(*TRANSACTION_COLUMNS)
