"""Per-card features, built from clean transactions in one aggregation on ``card_id``.

Each feature family is a list of aggregate expressions, so a caller can aggregate only what it
needs, and ``client_features`` runs the algebraic ones (sums, counts, min/max, flags) in a single
``groupBy`` instead of one aggregate and one join per family, so map-side partial aggregation
collapses even the hottest card before the shuffle. The distinct counts are planned by Spark as a
two-level aggregation on (card, value), which also stays partial. They are an aggregate of their
own: beside the others, each pair of card and value would hold a buffer for all of them. The exact median is the one holistic statistic; it goes through the skew-safe
``exact_quantiles`` operator and is joined back on the already co-partitioned ``card_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG, SegmentationConfig
from cardlens.functions.columns import finite_or_zero, safe_ratio, whole_days_between
from cardlens.operators.quantiles import exact_quantiles

AMOUNT = "transaction_amount_kzt"
KEY = "card_id"


def _keyed(clean: DataFrame) -> DataFrame:
    """Rows with a card; rows without one belong to no card group."""
    return clean.where(F.col(KEY).isNotNull())


def amount_aggs() -> list[Column]:
    return [
        F.sum(AMOUNT).alias("total_amount"),
        F.avg(AMOUNT).alias("avg_amount"),
        F.stddev_samp(AMOUNT).alias("_std"),
        F.count(F.lit(1)).alias("_count"),
        F.min("transaction_timestamp").alias("first_transaction"),
        F.max("transaction_timestamp").alias("last_transaction"),
    ]


def diversity_aggs() -> list[Column]:
    return [
        F.count_distinct("merchant_id").alias("_merchants"),
        F.count_distinct("merchant_city").alias("_cities"),
    ]


def foreign_aggs(config: SegmentationConfig = DEFAULT_CONFIG) -> list[Column]:
    home = F.lit(config.home_country)
    return [F.bool_or(~F.col("acquirer_country_iso").eqNullSafe(home)).alias("has_foreign_txn")]


def currency_aggs(config: SegmentationConfig = DEFAULT_CONFIG) -> list[Column]:
    # One presence flag per listed currency: ten algebraic maxima instead of a set.
    return [F.max((F.col("transaction_currency") == F.lit(c)).cast("int")).alias(f"_cur_{c}")
            for c in config.currencies]


WEEKDAYS = range(7)  # day_of_week values, Monday 0 .. Sunday 6


def time_aggs() -> list[Column]:
    # The preferred day is the argmax of seven algebraic day counts rather than ``mode``: a
    # holistic mode next to the distinct counts forces the whole aggregate onto the slower
    # object-hash path.
    return [
        F.avg("hour").alias("avg_hour"),
        F.avg("is_weekend").alias("weekend_ratio"),
        *[F.count_if(F.col("day_of_week") == F.lit(d)).alias(f"_day{d}") for d in WEEKDAYS],
    ]


def preferred_day_column() -> Column:
    """The day with the highest count; on a tie the lowest day (its negation is largest)."""
    best = F.array_max(F.array(*[
        F.struct(F.col(f"_day{d}").alias("n"), F.lit(-d).alias("neg_day")) for d in WEEKDAYS]))
    return F.when(best["n"] > 0, -best["neg_day"]).cast("double").alias("preferred_day")


def _group_predicates(config: SegmentationConfig) -> dict[str, Column]:
    preds = {g: F.col("merchant_mcc").isin(list(codes)) for g, codes in config.categories.items()}
    preds.update({g: F.col("transaction_type") == F.lit(code) for g, code in config.types.items()})
    return preds


def group_aggs(config: SegmentationConfig = DEFAULT_CONFIG, groups=None) -> list[Column]:
    """Amount and transaction count (non-NULL ids) per spending group; NULL when none."""
    out = []
    for g, p in _group_predicates(config).items():
        if groups is not None and g not in groups:
            continue
        out.append(F.sum(F.when(p, F.col(AMOUNT))).alias(f"_{g}_amount"))
        out.append(F.count(F.when(p, F.col("transaction_id"))).alias(f"_{g}_count"))
    return out


def card_aggregate(clean: DataFrame, aggs: list[Column]) -> DataFrame:
    return _keyed(clean).groupBy(KEY).agg(*aggs)


def card_medians(clean: DataFrame) -> DataFrame:
    """Exact median amount per card; the fleet card is handled without one huge buffer."""
    return exact_quantiles(_keyed(clean), [KEY], "transaction_amount_kzt", [0.5],
                           ["median_amount"])


# ---------------------------------------------------------------------------------------------
# Projections from the aggregate columns to the published feature columns.


def amount_columns() -> list[Column]:
    return [
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("avg_amount").cast("double").alias("avg_amount"),
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("std_amount"),
        F.col("_count").cast("double").alias("transaction_count"),
    ]


def diversity_columns() -> list[Column]:
    return [F.col("_merchants").cast("double").alias("unique_merchants"),
            F.col("_cities").cast("double").alias("unique_cities")]


def currency_column(config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    total = None
    for c in config.currencies:
        flag = F.coalesce(F.col(f"_cur_{c}"), F.lit(0))
        total = flag if total is None else total + flag
    return total.cast("double").alias("unique_currencies")


def group_columns(config: SegmentationConfig = DEFAULT_CONFIG, groups=None) -> list[Column]:
    out = []
    for g in config.groups:
        if groups is not None and g not in groups:
            continue
        out.append(F.coalesce(F.col(f"_{g}_amount"), F.lit(0.0)).cast("double")
                   .alias(f"{g}_spending_amount"))
        out.append(F.col(f"_{g}_count").cast("double").alias(f"{g}_transaction_count"))
    return out


def share_columns(config: SegmentationConfig = DEFAULT_CONFIG) -> list[Column]:
    """Per group amount / total_amount and count / transaction_count; non-finite gives 0."""
    out = []
    for g in config.groups:
        out.append(safe_ratio(f"{g}_spending_amount", "total_amount").alias(f"{g}_spending_ratio"))
        out.append(safe_ratio(f"{g}_transaction_count", "transaction_count")
                   .alias(f"{g}_transaction_ratio"))
    return out


def rate_columns() -> list[Column]:
    """activity_days (whole 24-hour periods + 1), daily rate, variation and monthly amount."""
    days = (whole_days_between("first_transaction", "last_transaction") + 1).cast("double")
    return [
        finite_or_zero(days).alias("activity_days"),
        safe_ratio("transaction_count", days).alias("avg_daily_transactions"),
        safe_ratio("std_amount", "avg_amount").alias("coefficient_variation"),
        safe_ratio("total_amount", days / F.lit(30.0)).alias("avg_monthly_amount"),
    ]


# ---------------------------------------------------------------------------------------------
# Feature families as tables, one row per card with clean rows.


def amount_stats(clean: DataFrame) -> DataFrame:
    agg = card_aggregate(clean, amount_aggs())
    med = card_medians(clean)
    return agg.join(med, KEY, "left").select(
        KEY, *amount_columns(), F.col("median_amount").cast("double").alias("median_amount"),
        "first_transaction", "last_transaction")


def merchant_city_diversity(clean: DataFrame) -> DataFrame:
    return card_aggregate(clean, diversity_aggs()).select(KEY, *diversity_columns())


def foreign_flag(clean: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    return card_aggregate(clean, foreign_aggs(config))


def currency_diversity(clean: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    return card_aggregate(clean, currency_aggs(config)).select(KEY, currency_column(config))


def time_habits(clean: DataFrame) -> DataFrame:
    return card_aggregate(clean, time_aggs()[:2]).select(
        KEY, F.col("avg_hour").cast("double"), F.col("weekend_ratio").cast("double"))


def preferred_day(clean: DataFrame) -> DataFrame:
    """The weekday with most clean rows of the card; the lowest day wins a tie."""
    return card_aggregate(clean, time_aggs()[2:]).select(KEY, preferred_day_column())


def category_spend(clean: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    cats = tuple(config.categories)
    return card_aggregate(clean, group_aggs(config, cats)).select(
        KEY, *group_columns(config, cats))


def type_spend(clean: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    types = tuple(config.types)
    return card_aggregate(clean, group_aggs(config, types)).select(
        KEY, *group_columns(config, types))


def spend_shares(clean: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    agg = card_aggregate(clean, amount_aggs() + group_aggs(config))
    base = agg.select(KEY, *amount_columns(), *group_columns(config))
    return base.select(KEY, *share_columns(config))


def activity_rates(clean: DataFrame) -> DataFrame:
    agg = card_aggregate(clean, amount_aggs())
    return agg.select(KEY, *amount_columns(), "first_transaction", "last_transaction").select(
        KEY, *rate_columns())


def client_features(clean: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG,
                    with_median: bool = True, with_diversity: bool = True) -> DataFrame:
    """The 75-column card table: key, amount statistics, times, diversity, foreign use,
    habits, 14 group amounts and counts, their shares and the activity rates.

    Every numeric feature is a non-NULL double; ``has_foreign_txn`` is boolean.
    ``with_median=False`` skips the one holistic statistic when a caller does not use it, and
    ``with_diversity=False`` the distinct merchants and cities; the columns are 0 then.
    """
    aggs = (amount_aggs() + foreign_aggs(config) + currency_aggs(config)
            + time_aggs() + group_aggs(config))
    agg = card_aggregate(clean, aggs)
    if with_diversity:
        agg = agg.join(card_aggregate(clean, diversity_aggs()), KEY)
    else:
        agg = agg.withColumns({"_merchants": F.lit(0), "_cities": F.lit(0)})
    if with_median:
        agg = agg.join(card_medians(clean), KEY, "left")
    else:
        agg = agg.withColumn("median_amount", F.lit(None).cast("double"))
    base = agg.select(
        KEY, *amount_columns(),
        F.coalesce(F.col("median_amount"), F.lit(0.0)).cast("double").alias("median_amount"),
        "first_transaction", "last_transaction",
        *diversity_columns(), "has_foreign_txn", currency_column(config),
        F.col("avg_hour").cast("double"), F.col("weekend_ratio").cast("double"),
        preferred_day_column(),
        *group_columns(config),
    )
    return base.select("*", *share_columns(config), *rate_columns())


def model_feature_values(cf: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> list[Column]:
    """The model features as doubles (has_foreign_txn as 0/1)."""
    return [F.col(f).cast("double").alias(f) for f in config.model_features]


# ---------------------------------------------------------------------------------------------
# The model features alone, from algebraic aggregates only. A running stream keeps these in its
# state store, and per-period segmentation groups them by (card, period); both merge partial
# results, which the distinct counts and medians of the full table could not.


def model_feature_aggs(config: SegmentationConfig = DEFAULT_CONFIG) -> list[Column]:
    """Algebraic per-card aggregates that the 18 model features derive from."""
    amt = F.col(AMOUNT)
    aggs = [F.sum(amt).alias("total_amount"), F.count(F.lit(1)).alias("_count"),
            F.max((~F.col("acquirer_country_iso").eqNullSafe(F.lit(config.home_country)))
                  .cast("int")).alias("_foreign")]
    aggs += [F.max((F.col("transaction_currency") == F.lit(c)).cast("int")).alias(f"_cur_{c}")
             for c in config.currencies]
    for g, codes in config.categories.items():
        aggs.append(F.sum(F.when(F.col("merchant_mcc").isin(list(codes)), amt)).alias(f"_{g}"))
    for g, code in config.types.items():
        aggs.append(F.sum(F.when(F.col("transaction_type") == F.lit(code), amt)).alias(f"_{g}"))
    return aggs


def merged_model_aggs(config: SegmentationConfig = DEFAULT_CONFIG) -> list[Column]:
    """Puts the columns of ``model_feature_aggs`` of several parts of a card's rows together."""
    flags = ["_foreign", *(f"_cur_{c}" for c in config.currencies)]
    sums = ["total_amount", "_count", *(f"_{g}" for g in config.groups)]
    return [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in flags]


def model_features_from_aggs(agg: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG,
                             keys=(KEY,)) -> DataFrame:
    """``keys`` plus the 18 model features, from the columns of ``model_feature_aggs``."""
    cur = None
    for c in config.currencies:
        flag = F.coalesce(F.col(f"_cur_{c}"), F.lit(0))
        cur = flag if cur is None else cur + flag
    base = agg.select(
        *keys, F.col("total_amount").cast("double").alias("total_amount"),
        F.col("_count").cast("double").alias("transaction_count"),
        F.coalesce(F.col("_foreign"), F.lit(0)).cast("double").alias("has_foreign_txn"),
        cur.cast("double").alias("unique_currencies"),
        *[F.coalesce(F.col(f"_{g}"), F.lit(0.0)).cast("double").alias(f"{g}_spending_amount")
          for g in config.groups],
        *[F.lit(0.0).alias(f"{g}_transaction_count") for g in config.groups])
    return base.select("*", *share_columns(config)).select(*keys, *config.model_features)
