"""Jobs over the model matrix and over stored segment models.

Stored models are scored against every clean card in one pass; the per-cluster analyses then
aggregate that assignment. The card table is materialised once per job because each analysis
reads it several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG, PROFILE_FEATURES, SegmentationConfig
from cardlens.operators import clustering, preparation, projection, sampling, segments
from cardlens.operators.features import client_features
from cardlens.operators.segments import SegmentModel
from cardlens.plans import tables
from cardlens.session import cut_lineage, work_path

KEY = "card_id"


# Model matrix ---------------------------------------------------------------------------------


def weight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.weight_features(tables.card_features(
        spark, data_dir, with_median=False, with_diversity=False))


def winsorize_features(spark: SparkSession, data_dir: str,
                       config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    W = cut_lineage(weight_features(spark, data_dir))
    bounds = preparation.fit_clip_bounds(W, config.model_features, config.clip_quantiles)
    return preparation.clip(W, bounds)


def approx_winsorize_bounds(spark: SparkSession, data_dir: str, accuracy: int = 10_000,
                            config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sketch-based clip bounds (rank error about cards / accuracy) per model feature."""
    W = weight_features(spark, data_dir)
    return preparation.clip_bounds_table(W, config.model_features, config.clip_quantiles,
                                         exact=False, accuracy=accuracy)


def sanitize_nonfinite(spark: SparkSession, data_dir: str,
                       config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    return preparation.sanitize_nonfinite(winsorize_features(spark, data_dir, config),
                                          config.model_features)


def model_cards(clean: DataFrame, columns, config: SegmentationConfig = DEFAULT_CONFIG
                ) -> DataFrame:
    """The named card features as doubles, materialised; no others are worked out."""
    cf = client_features(clean, config, with_median=False,
                         with_diversity=not {"unique_merchants", "unique_cities"}.isdisjoint(columns))
    return cut_lineage(cf.select(KEY, *[F.col(c).cast("double").alias(c) for c in columns]))


def model_matrix(spark: SparkSession, data_dir: str, config: SegmentationConfig = DEFAULT_CONFIG
                 ) -> DataFrame:
    """The standardized matrix, materialised for the repeated clustering passes."""
    cards = model_cards(tables.clean(spark, data_dir), config.model_features, config)
    return cut_lineage(preparation.fit_model_matrix(cards, config)[0])


def weighted_model_matrix(spark: SparkSession, data_dir: str,
                          config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    return preparation.weight_after_scaling(model_matrix(spark, data_dir, config), config)


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 5,
               restarts: int = DEFAULT_CONFIG.final_restarts,
               max_iter: int = DEFAULT_CONFIG.final_max_iter, seed: int = DEFAULT_CONFIG.seed,
               config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    Z = model_matrix(spark, data_dir, config)
    fit = clustering.kmeans_fit(Z, config.model_features, k, restarts, max_iter, seed)
    return fit.centroids_table(spark)


def kmeans_fit_weighted(spark: SparkSession, data_dir: str, k: int = 5,
                        restarts: int = DEFAULT_CONFIG.final_restarts,
                        max_iter: int = DEFAULT_CONFIG.final_max_iter,
                        seed: int = DEFAULT_CONFIG.seed,
                        config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    Zw = cut_lineage(weighted_model_matrix(spark, data_dir, config))
    fit = clustering.kmeans_fit(Zw, config.model_features, k, restarts, max_iter, seed)
    return fit.centroids_table(spark)


def k_sweep(spark: SparkSession, data_dir: str, config: SegmentationConfig = DEFAULT_CONFIG
            ) -> DataFrame:
    """Inertia and silhouette of every k, on the cards that a segmentation would be fitted on."""
    clean = sampling.restrict_to_sample(tables.clean(spark, data_dir), config.card_cap, config.seed)
    cards = model_cards(clean, config.model_features, config)
    return sweep_matrix(cut_lineage(preparation.fit_model_matrix(cards, config)[0]), config)


def sweep_matrix(matrix: DataFrame, config: SegmentationConfig) -> DataFrame:
    return clustering.k_sweep(
        matrix, config.model_features, config.k_values, config.sweep_restarts, config.sweep_max_iter,
        config.seed, config.silhouette_threshold, config.silhouette_sample)[0]


def select_k(spark: SparkSession, data_dir: str, config: SegmentationConfig = DEFAULT_CONFIG
             ) -> DataFrame:
    return clustering.select_k(k_sweep(spark, data_dir, config))


def pca_project(spark: SparkSession, data_dir: str, config: SegmentationConfig = DEFAULT_CONFIG
                ) -> DataFrame:
    Z = model_matrix(spark, data_dir, config)
    fit = projection.fit_pca(Z, config.model_features, 3)
    return projection.project(Z, fit)


def pca_explained_variance(spark: SparkSession, data_dir: str,
                           config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    Z = model_matrix(spark, data_dir, config)
    fit = projection.fit_pca(Z, config.model_features, 3)
    return projection.explained_variance_table(spark, fit)


def minmax_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    cf = tables.card_features(spark, data_dir, with_median=False, with_diversity=False)
    return projection.minmax_rescale(cut_lineage(cf.select(KEY, "total_amount",
                                                           "transaction_count")))


# Stored models --------------------------------------------------------------------------------


def all_columns(config: SegmentationConfig) -> list[str]:
    """The features that models are fitted on, and those that clusters are named and profiled by."""
    return sorted({*config.model_features, *PROFILE_FEATURES})


def _cards_and_models(spark: SparkSession, data_dir: str,
                      config: SegmentationConfig = DEFAULT_CONFIG, columns=None
                      ) -> tuple[DataFrame, list[SegmentModel]]:
    cards = model_cards(tables.clean(spark, data_dir), columns or config.model_features, config)
    models = segments.collect_models(tables.segment_models(spark, data_dir), config)
    return cards, models


def _assigned(spark, data_dir, config=DEFAULT_CONFIG):
    cards, models = _cards_and_models(spark, data_dir, config, all_columns(config))
    # Materialised: the per-cluster analyses read the assignment several times.
    assigned = cut_lineage(segments.score_cards(cards, models, keep=tuple(cards.columns)))
    return cards, models, assigned


def assigned_clusters(spark: SparkSession, data_dir: str,
                      config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """model_id, card_id, cluster and sq_distance of every clean card under each stored model."""
    cards, models = _cards_and_models(spark, data_dir, config)
    return segments.score_cards(cards, models)


def score_cards_with_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Nearest cluster of every clean card under each stored model; written as a table
    partitioned by model_id, replacing only the scored models' partitions."""
    cards, models = _cards_and_models(spark, data_dir, config)
    scores = segments.score_cards(cards, models)
    out = out_dir or work_path(spark, "card_segments")
    (scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model_id").parquet(out))
    return (spark.read.parquet(out).where(F.col("model_id").isin([m.model_id for m in models]))
            .select(F.col("model_id").cast("bigint"), KEY, "cluster", "sq_distance"))


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    cards, models = _cards_and_models(spark, data_dir)
    return segments.inertia_by_model(segments.score_cards(cards, models))


def _model_vectors(cards: DataFrame, models: list[SegmentModel]) -> DataFrame:
    """model_id, card_id, the model's z-vector (z0..), and labels = array(cluster)."""
    parts = []
    for m in models:
        staged = segments.with_z_columns(cards, [m], (KEY,))
        best = segments.nearest_centroid(m)
        parts.append(staged.select(
            F.lit(m.model_id).cast("bigint").alias("model_id"), KEY,
            *[F.col(segments.z_name(m, j)).alias(f"z{j}") for j in range(len(m.features))],
            F.array(best["c"].cast("int")).alias("labels")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silhouette_exact(spark: SparkSession, data_dir: str,
                     config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact mean Euclidean silhouette of each stored model over all clean cards. The work is
    quadratic in the number of cards by definition; silhouette_sampled bounds it."""
    cards, models = _cards_and_models(spark, data_dir, config)
    vec = _model_vectors(cards, models)
    feats = [f"z{j}" for j in range(len(config.model_features))]
    sil = clustering.silhouette_scores(vec, feats, "labels", space="model_id")
    return sil.select(F.col("space").alias("model_id"), "cards", "silhouette")


def silhouette_sampled(spark: SparkSession, data_dir: str,
                       config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Silhouette per stored model on one seeded sample of cards above the threshold."""
    cards, models = _cards_and_models(spark, data_dir, config)
    n = cards.count()
    if n > config.silhouette_threshold:
        cards = clustering.sample_cards(cards, config.silhouette_sample, config.seed + 7)
    vec = _model_vectors(cards, models)
    feats = [f"z{j}" for j in range(len(config.model_features))]
    sil = clustering.silhouette_scores(vec, feats, "labels", space="model_id")
    return sil.select(F.col("space").alias("model_id"), F.col("cards").alias("sample_cards"),
                      "silhouette")


def cluster_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, assigned = _assigned(spark, data_dir)
    return segments.cluster_distribution(assigned)


def cluster_means(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, assigned = _assigned(spark, data_dir)
    return segments.cluster_means(assigned)


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, assigned = _assigned(spark, data_dir)
    return segments.label_clusters(segments.cluster_means(assigned))


def significant_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, assigned = _assigned(spark, data_dir)
    return segments.significant_shares(segments.cluster_means(assigned))


def _labels(assigned: DataFrame) -> dict:
    return segments.label_lookup(segments.label_clusters(segments.cluster_means(assigned)))


def describe_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Every card's segment name and description per stored model; the segments (card_id,
    cluster_label, segment_description) are written as Parquet per model."""
    _, _, assigned = _assigned(spark, data_dir)
    described = segments.describe_segments(assigned, _labels(assigned))
    out = out_dir or work_path(spark, "segments_by_model")
    (described.select("model_id", KEY, "cluster_label", "segment_description")
     .write.mode("overwrite").partitionBy("model_id").parquet(out))
    return described


def cluster_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     exact: bool = True) -> DataFrame:
    """Rounded per-cluster means and medians of the profile features, one CSV per model."""
    _, _, assigned = _assigned(spark, data_dir)
    profiles = cut_lineage(segments.cluster_profiles(assigned, exact=exact))
    out = out_dir or work_path(spark, "cluster_profiles")
    (profiles.repartition(1, "model_id").sortWithinPartitions("model_id", "cluster")
     .write.mode("overwrite").partitionBy("model_id").option("header", True).csv(out))
    return profiles


def approx_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, assigned = _assigned(spark, data_dir)
    return segments.cluster_profiles(assigned, exact=False)


def cluster_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    cards, _, assigned = _assigned(spark, data_dir)
    bounds = projection.minmax_bounds(cards, ["transaction_count"])["transaction_count"]
    return segments.cluster_chart_data(assigned, _labels(assigned), bounds)


def segment_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, assigned = _assigned(spark, data_dir)
    return segments.segment_label_counts(assigned, _labels(assigned))


def compare_model_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    cards, models = _cards_and_models(spark, data_dir)
    return segments.compare_model_assignments(cards, models)


def tier_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, assigned = _assigned(spark, data_dir)
    return segments.tier_by_cluster(assigned)


def segment_migration(spark: SparkSession, data_dir: str,
                      config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every card's segment under each stored model per calendar month of its transactions,
    next to the segment of its previous active month: how cards move between segments."""
    models = segments.collect_models(tables.segment_models(spark, data_dir), config)
    return segments.monthly_segments(tables.clean(spark, data_dir), models, config)
