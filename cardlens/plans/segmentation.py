"""The segmentation job: clean, cap and sample cards, build features, prepare the matrix, sweep
k, refit at the best k, name the segments, and write segments, profiles and the sweep.

The fit never sees more than ``card_cap`` cards (25,000 by default): above the cap the
stratified sample is used. So k-means restarts, silhouettes and PCA run on a bounded, cached
matrix, while the parts that grow with the data (cleaning, sampling, card features, scoring
every card in ``segment_all_cards``) are plain distributed scans and aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG, SegmentationConfig
from cardlens.operators import clustering, features, preparation, projection, sampling, segments
from cardlens.operators.clustering import KMeansFit
from cardlens.plans import tables
from cardlens.plans.models import all_columns, model_cards, sweep_matrix
from cardlens.session import cut_lineage, work_path

KEY = "card_id"
FITTED_MODEL_ID = 0


@dataclass
class SegmentationRun:
    cards: DataFrame          # card features of the segmented cards (materialised)
    matrix: DataFrame         # standardized model matrix of those cards (materialised)
    sweep: DataFrame          # k, inertia, silhouette
    k: int
    fit: KMeansFit
    model: segments.SegmentModel
    assigned: DataFrame       # model_id, card_id, profile features, cluster, sq_distance
    labels: dict              # (model_id, cluster) -> label
    config: SegmentationConfig


def fit_segmentation(spark: SparkSession, data_dir: str,
                     config: SegmentationConfig = DEFAULT_CONFIG) -> SegmentationRun:
    """Segments all clean cards, or a sample of them if there are more than the card cap."""
    clean = tables.clean(spark, data_dir)
    return fit_cards(sampling.restrict_to_sample(clean, config.card_cap, config.seed), config)


def fit_cards(clean: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> SegmentationRun:
    """Segments all cards of the given clean rows."""
    cards = model_cards(clean, all_columns(config), config)
    Z, params = preparation.fit_model_matrix(cards, config)
    Z = cut_lineage(Z)
    sweep = sweep_matrix(Z, config)
    best = clustering.select_k(sweep).first()
    if best is None:
        raise ValueError("No k has a silhouette: the cards form fewer than two clusters")
    fit = clustering.kmeans_fit(Z, config.model_features, best["k"], config.final_restarts,
                                config.final_max_iter, config.seed)
    model = segments.model_from_fit(FITTED_MODEL_ID, fit, params)
    assigned = cut_lineage(segments.score_cards(cards, [model], keep=tuple(cards.columns)))
    labels = segments.label_lookup(segments.label_clusters(segments.cluster_means(assigned), config))
    return SegmentationRun(cards, Z, sweep, int(best["k"]), fit, model, assigned, labels, config)


def segments_of(run: SegmentationRun) -> DataFrame:
    """card_id, cluster, cluster_label and segment_description of the segmented cards."""
    d = segments.describe_segments(run.assigned, run.labels, run.config)
    return d.select(KEY, "cluster", "cluster_label", "segment_description")


def profiles_of(run: SegmentationRun) -> DataFrame:
    return segments.cluster_profiles(run.assigned, keys=["cluster"])


def write_profiles_csv(profiles: DataFrame, path: str) -> None:
    """One CSV file with a single flat header, ordered by cluster (k rows)."""
    (profiles.coalesce(1).sortWithinPartitions("cluster")
     .write.mode("overwrite").option("header", True).csv(path))


def segment_cards(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole job. Writes ``segments`` (Parquet), ``profiles`` (one CSV) and ``k_sweep``
    (Parquet) under ``out_dir`` and returns the segments."""
    out = (out_dir or work_path(spark, "segmentation")).rstrip("/")
    run = fit_segmentation(spark, data_dir, config)
    seg = segments_of(run).select(KEY, "cluster_label", "segment_description")
    seg.write.mode("overwrite").parquet(f"{out}/segments")
    write_profiles_csv(profiles_of(run), f"{out}/profiles")
    run.sweep.write.mode("overwrite").parquet(f"{out}/k_sweep")
    return spark.read.parquet(f"{out}/segments")


def segment_profiles_file(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    out = out_dir or work_path(spark, "segment_profiles")
    run = fit_segmentation(spark, data_dir, config)
    profiles = cut_lineage(profiles_of(run))
    write_profiles_csv(profiles, out)
    return profiles


def projection_charts(run: SegmentationRun) -> tuple[DataFrame, DataFrame]:
    """Per segmented card: pc1..pc3, cluster, label, marker size and opacity; and the
    explained-variance ratios of the three components."""
    spark = run.cards.sparkSession
    fit = projection.fit_pca(run.matrix, run.config.model_features, 3)
    pcs = projection.project(run.matrix, fit)
    bounds = projection.minmax_bounds(run.cards, ["total_amount", "transaction_count"])
    rescaled = projection.minmax_rescale(run.cards, bounds)
    seg = segments_of(run).select(KEY, "cluster", "cluster_label")
    charts = (seg.join(pcs, KEY).join(rescaled, KEY)
              .select(KEY, "cluster", "cluster_label", "pc1", "pc2", "pc3", "marker_size",
                      "opacity"))
    return charts, projection.explained_variance_table(spark, fit)


def segment_projection_charts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    out = (out_dir or work_path(spark, "segment_charts")).rstrip("/")
    run = fit_segmentation(spark, data_dir, config)
    charts, explained = projection_charts(run)
    explained.write.mode("overwrite").parquet(f"{out}/explained_variance")
    return charts


def segment_all_cards(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fit on the capped sample, store the fitted model, then segment every clean card with
    it (a narrow scoring pass; the model is a handful of literals)."""
    out = (out_dir or work_path(spark, "segment_all_cards")).rstrip("/")
    run = fit_segmentation(spark, data_dir, config)
    model = run.model
    segments.models_table(spark, [model]).write.mode("overwrite").parquet(f"{out}/model")
    cf_all = features.client_features(tables.clean(spark, data_dir), config, with_median=False,
                                      with_diversity=False)
    scored = segments.score_cards(cf_all.select(KEY, *config.model_features), [model])
    described = segments.describe_segments(scored, run.labels, config).select(
        KEY, "cluster", "cluster_label", "segment_description")
    described.write.mode("overwrite").parquet(f"{out}/segments")
    return spark.read.parquet(f"{out}/segments")
