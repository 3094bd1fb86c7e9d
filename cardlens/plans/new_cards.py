"""Segments for cards that appear after a fit, from the stored model alone.

A stored fit is a folder with ``model``, in the layout of the segment models, and ``labels``, the name
that each cluster got in the fit.
"""

from __future__ import annotations

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG, SegmentationConfig
from cardlens.operators import segments
from cardlens.operators.features import model_feature_aggs, model_features_from_aggs
from cardlens.plans import tables
from cardlens.plans.segmentation import SegmentationRun, fit_cards
from cardlens.session import work_path
from cardlens.sources.transactions import read_segment_models

KEY = "card_id"


def store_fit(run: SegmentationRun, path: str) -> None:
    """Writes the model and the names of its clusters, replacing what the folder held of them."""
    spark = run.cards.sparkSession
    segments.models_table(spark, [run.model]).write.mode("overwrite").parquet(f"{path}/model")
    spark.createDataFrame([(m, c, label) for (m, c), label in run.labels.items()],
                          "model_id bigint, cluster int, cluster_label string"
                          ).write.mode("overwrite").parquet(f"{path}/labels")


def score_with_stored_fit(cards: DataFrame, path: str, config: SegmentationConfig = DEFAULT_CONFIG
                          ) -> DataFrame:
    """card_id, cluster, sq_distance and cluster_label of every card, from its model features.

    Only the stored values are used, none of the given cards': each row depends on its card alone.
    """
    spark = cards.sparkSession
    models = segments.collect_models(read_segment_models(spark, f"{path}/model"), config)
    names = segments.label_lookup(spark.read.parquet(f"{path}/labels"))
    return segments.score_cards(cards, models).select(
        KEY, "cluster", "sq_distance", segments.label_column(names).alias("cluster_label"))


def cards_first_seen_since(clean: DataFrame, moment: datetime,
                           config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Model features of the cards whose clean rows have all arrived at the moment or later."""
    sums = clean.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.min("ingested_at").alias("first_seen"), *model_feature_aggs(config))
    return model_features_from_aggs(sums.where(F.col("first_seen") >= _ntz(moment)), config)


def _ntz(moment: datetime):
    return F.lit(str(moment)).cast("timestamp_ntz")


def score_new_cards_with_fitted_model(
        spark: SparkSession, data_dir: str, fitted_on: datetime = datetime(2024, 7, 1),
        out_dir: str | None = None, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fits the segmentation on what had arrived by a moment, stores it, and places the cards that
    have appeared since with the stored values."""
    out = (out_dir or work_path(spark, "stored_fit")).rstrip("/")
    clean = tables.clean(spark, data_dir, ["ingested_at"])
    early = clean.where(F.col("ingested_at") < _ntz(fitted_on))
    store_fit(fit_cards(early, dataclasses.replace(config, card_cap=None)), out)
    return score_with_stored_fit(cards_first_seen_since(clean, fitted_on, config), out, config)
