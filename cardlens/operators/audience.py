"""Who is in a segment and where its cards shop, compared with all cards.

``assigned`` has one row per model and card: model_id, card_id and cluster.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "card_id"
GROUP = ["model_id", "cluster"]
#: Stands for an unknown opening date in the card register.
UNKNOWN_DATE = date(1900, 1, 1)


def _sizes(assigned: DataFrame) -> DataFrame:
    """Cards of each cluster, and of all clusters of its model."""
    return assigned.groupBy(*GROUP).agg(F.count("*").alias("size")).withColumn(
        "all_cards", F.sum("size").over(Window.partitionBy("model_id")))


def top_merchants(clean: DataFrame, assigned: DataFrame, most: int = 10) -> DataFrame:
    """Per cluster, the ``most`` merchants that its cards favour over all cards.

    reach is the share of the cluster's cards with a clean row at the merchant, overall_reach that of
    all cards. Merchants are ranked by how far reach exceeds overall_reach, the lower merchant_id
    first on ties; others than those with a higher reach have no row. amount is what the cluster's
    cards spent there. A card counts once per merchant, however many rows it has.
    """
    visits = (clean.where(F.col(KEY).isNotNull() & F.col("merchant_id").isNotNull())
              .groupBy(KEY, "merchant_id").agg(F.sum("transaction_amount_kzt").alias("amount")))
    counts = visits.join(assigned.select(*GROUP, KEY), KEY).groupBy(*GROUP, "merchant_id").agg(
        F.count("*").alias("cards"), F.sum("amount").cast("double").alias("amount"))
    # A card is in one cluster of a model, so the clusters' visitors add up to all visitors.
    visitors = F.sum("cards").over(Window.partitionBy("model_id", "merchant_id"))
    counts = counts.withColumn("visitors", visitors).join(_sizes(assigned), GROUP)

    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    # Within a cluster both shares have fixed denominators: cross-multiplied, they compare exactly.
    lead = whole("cards") * whole("all_cards") - whole("visitors") * whole("size")
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("lead"), "merchant_id"))
    return (counts.withColumn("lead", lead).where("lead > 0").withColumn("rank", rank)
            .where(F.col("rank") <= most).select(
                *GROUP, "rank", "merchant_id", "cards", "amount",
                (F.col("cards") / F.col("size")).alias("reach"),
                (F.col("visitors") / F.col("all_cards")).alias("overall_reach")))


def _whole_years(start: Column, end: date) -> Column:
    """Whole years from a date to a fixed one."""
    before_anniversary = F.month(start) * 100 + F.day(start) > end.month * 100 + end.day
    return F.lit(end.year) - F.year(start) - before_anniversary.cast("int")


def _tidy(name: str) -> Column:
    text = F.upper(F.trim(F.col(name)))
    return F.when(text != "", text)


def holder_attributes(register: DataFrame, as_of: date) -> DataFrame:
    """card_id with tenure_years, birth_decade, holder_type and home_city, all as text or null.

    Opening dates that stand for unknown ones or come after ``as_of`` give no tenure. Case and outer
    blanks of the last two don't matter, and empty text is null.
    """
    opened = F.col("opened_on")
    known = (opened != F.lit(UNKNOWN_DATE)) & (opened <= F.lit(as_of))
    decade = F.floor(F.col("birth_year") / 10) * 10
    return register.select(
        KEY, F.when(known, _whole_years(opened, as_of)).cast("string").alias("tenure_years"),
        decade.cast("string").alias("birth_decade"), _tidy("holder_type").alias("holder_type"),
        _tidy("home_city").alias("home_city"))


def holder_profiles(assigned: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per cluster, how many of its cards have each value of each attribute.

    ``attributes`` has text columns besides card_id, which it holds once; cards that it lacks have
    null for all of them. Null is a value like others. share is the part of the cluster's cards,
    overall_share that of all cards.
    """
    names = [c for c in attributes.columns if c != KEY]
    pairs = F.array(*[F.struct(F.lit(n).alias("attribute"), F.col(n).alias("value"))
                      for n in names])
    counts = (assigned.select(*GROUP, KEY).join(attributes, KEY, "left")
              .select(*GROUP, F.inline(pairs))
              .groupBy(*GROUP, "attribute", "value").agg(F.count("*").alias("cards")))
    alike = F.sum("cards").over(Window.partitionBy("model_id", "attribute", "value"))
    return counts.withColumn("alike", alike).join(_sizes(assigned), GROUP).select(
        *GROUP, "attribute", "value", "cards", (F.col("cards") / F.col("size")).alias("share"),
        (F.col("alike") / F.col("all_cards")).alias("overall_share"))
