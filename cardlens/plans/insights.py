"""Jobs that tell what the segments of stored models are good for and whether they still hold."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardlens.config import DEFAULT_CONFIG, SegmentationConfig
from cardlens.operators import audience, drift, segments
from cardlens.plans import tables
from cardlens.plans.models import assigned_clusters
from cardlens.session import cut_lineage

#: The last day that the card register covers.
REGISTER_DAY = date(2024, 12, 31)


def cluster_drift(spark: SparkSession, data_dir: str,
                  config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """How far each stored model's clusters have moved since it was trained, to tell when it needs
    refitting."""
    models = segments.collect_models(tables.segment_models(spark, data_dir), config)
    return drift.cluster_drift(tables.clean(spark, data_dir, ["ingested_at"]), models, config)


def segment_top_merchants(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """The merchants that each segment favours most over all cards, for targeted offers."""
    assigned = cut_lineage(assigned_clusters(spark, data_dir))
    return audience.top_merchants(tables.clean(spark, data_dir), assigned, most)


def segment_holder_profiles(spark: SparkSession, data_dir: str, as_of: date = REGISTER_DAY
                            ) -> DataFrame:
    """Segments by how long their cards have been open and by who holds them."""
    attributes = audience.holder_attributes(tables.card_register(spark, data_dir), as_of)
    return audience.holder_profiles(cut_lineage(assigned_clusters(spark, data_dir)), attributes)
