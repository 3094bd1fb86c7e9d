"""How far the clusters of stored models have moved since the models were trained."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG, SegmentationConfig
from cardlens.operators.features import (
    merged_model_aggs,
    model_feature_aggs,
    model_features_from_aggs,
)
from cardlens.operators.segments import (
    SegmentModel,
    nearest_centroid,
    with_z_columns,
    z_name,
)
from cardlens.session import cut_lineage

KEY = "card_id"
#: Smaller shifts than this are rounding noise.
LEAST_SHIFT = 1e-6


def _features_at(clean: DataFrame, moments: Sequence, config: SegmentationConfig):
    """A function that gives the model features of all cards as of a moment, or as of now (None).

    One pass over the transactions sums up each card's rows between any two moments; the features as
    of a moment come from the sums up to it.
    """
    moments = sorted(set(moments))
    later = [(F.col("ingested_at") > F.lit(str(m)).cast("timestamp_ntz")).cast("int")
             for m in moments]
    period = F.coalesce(reduce(Column.__add__, later, F.lit(0)), F.lit(len(moments)))
    parts = cut_lineage(clean.where(F.col(KEY).isNotNull()).groupBy(KEY, period.alias("period"))
                        .agg(*model_feature_aggs(config)))

    def at(moment) -> DataFrame:
        own = parts if moment is None else parts.where(F.col("period") <= moments.index(moment))
        return model_features_from_aggs(own.groupBy(KEY).agg(*merged_model_aggs(config)), config)

    return at


def _cluster_means(cards: DataFrame, model: SegmentModel, state: str) -> DataFrame:
    """Per cluster that has cards and per feature: cards, mean, and mean standardized value."""
    staged = with_z_columns(cards, [model], model.features)
    cluster = nearest_centroid(model)["c"].cast("int").alias("cluster")
    means = staged.groupBy(cluster).agg(
        F.count("*").alias("cards"), *[F.avg(f).alias(f) for f in model.features],
        *[F.avg(z_name(model, j)).alias(z_name(model, j)) for j in range(len(model.features))])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col("cards").alias(f"{state}_cards"),
                              F.col(f).alias(f"{state}_mean"),
                              F.col(z_name(model, j)).alias(f"{state}_z"))
                     for j, f in enumerate(model.features)])
    return means.select(F.lit(model.model_id).cast("bigint").alias("model_id"), "cluster",
                        F.inline(rows))


def cluster_drift(clean: DataFrame, models: Sequence[SegmentModel],
                  config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Size and mean features of every cluster when its model was trained, and now.

    ``clean`` has ``ingested_at`` too. A model was trained on the rows that had arrived by its
    ``trained_at``. Each card's features and cluster are worked out anew from the rows of either
    time. One row per model, cluster (empty ones too) and feature: trained_cards and current_cards,
    their shares of all cards, trained_mean and current_mean of the feature, and ``shift``, by how
    many of the model's standard deviations the clipped feature's mean has moved.
    """
    if not models:
        raise ValueError("There are no segment models")
    undated = [m.model_id for m in models if m.trained_at is None]
    if undated:
        raise ValueError(f"No training time is stored for model(s) {undated}")
    spark = clean.sparkSession
    features_at = _features_at(clean, [m.trained_at for m in models], config)
    current = cut_lineage(features_at(None))
    key = ["model_id", "cluster", "feature"]
    drift = spark.createDataFrame(
        [(m.model_id, c, f) for m in models for c in range(m.k) for f in m.features],
        "model_id bigint, cluster int, feature string")
    for state, cards in (("trained", lambda m: features_at(m.trained_at)),
                         ("current", lambda m: current)):
        drift = drift.join(reduce(DataFrame.union, [_cluster_means(cards(m), m, state)
                                                    for m in models]), key, "left")

    def share(state: str) -> Column:
        cards = F.col(f"{state}_cards")
        return F.coalesce(cards, F.lit(0)) / F.sum(cards).over(
            Window.partitionBy("model_id", "feature"))

    shift = F.col("current_z") - F.col("trained_z")
    return drift.select(
        *key, *[F.coalesce(f"{s}_cards", F.lit(0).cast("bigint")).alias(f"{s}_cards")
                for s in ("trained", "current")],
        share("trained").alias("trained_share"), share("current").alias("current_share"),
        "trained_mean", "current_mean",
        F.when(F.abs(shift) < LEAST_SHIFT, 0.0).otherwise(shift).alias("shift"))
