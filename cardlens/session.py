"""Session helpers: build a session with sensible defaults and cut lineage on shared storage."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "cardlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with AQE and skew-join handling on and the web UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, or None when it is not set."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for derived tables of one run, under the shared checkpoint folder."""
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder for derived tables: set spark.checkpoint.dir "
            "(SparkContext.setCheckpointDir) or pass an explicit output path."
        )
    return f"{root.rstrip('/')}/cardlens/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that later steps read many times.

    With a shared checkpoint folder the rows are written there as a table and read back, so a lost
    executor does not force recomputing the whole lineage, and later joins know the table's size;
    without one they are persisted to memory and disk.
    """
    spark = df.sparkSession
    if checkpoint_root(spark):
        path = work_path(spark, "stage")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out
