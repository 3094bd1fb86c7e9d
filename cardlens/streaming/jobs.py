"""Structured Streaming jobs over transactions as they land.

The source is a folder that receives transaction Parquet files over time; files are read in
arrival order, a few per micro-batch. No watermark is set: a transaction may arrive any time
late and is never dropped. The jobs:

* ``stream_clean_transactions`` appends clean rows with their time parts to a Parquet table
  (the file sink and the checkpoint make every micro-batch land exactly once);
* ``stream_activity_tiers``, ``stream_group_match_counts`` and ``stream_score_cards`` keep
  running aggregates in the state store (update mode) and write the keys a micro-batch changed
  to a :class:`KeyedTable`.

All of them resume from their checkpoint after a stop: offsets and state are restored and a
replayed micro-batch rewrites exactly the folder it wrote before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG, SegmentationConfig
from cardlens.functions.columns import is_positive_amount
from cardlens.operators import segments
from cardlens.operators.cleaning import add_time_parts
from cardlens.operators.features import model_feature_aggs, model_features_from_aggs
from cardlens.operators.sampling import tier_of
from cardlens.sources.transactions import TRANSACTION_COLUMNS, typed_columns

KEY = "card_id"


#: After a run that leaves more batches than this since the last snapshot, a table is compacted.
COMPACT_AFTER = 50


class KeyedTable:
    """A table of the latest row per key, fed by micro-batches of changed keys.

    Each micro-batch is written to its own ``_batch=<id>`` folder with overwrite, so replaying a
    batch after a restart replaces its own output and nothing else. Readers keep, per key, the
    row of the highest batch.

    ``compact`` writes the latest rows up to a batch to a ``_snapshot=<id>`` folder. From the moment
    that the folder's success marker exists, readers take it and only the batches after it. Earlier
    folders are not read any more; they stay until whoever keeps the store removes them.
    """

    def __init__(self, path: str, keys):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")

    def _parts(self, spark: SparkSession) -> tuple[int | None, list[int]]:
        """The last finished snapshot, and the finished batches after it."""
        root = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        found = {"_snapshot": [], "_batch": []}
        for entry in files.listStatus(root):
            kind, _, number = entry.getPath().getName().partition("=")
            if kind in found and files.exists(entry.getPath().suffix("/_SUCCESS")):
                found[kind].append(int(number))
        snapshot = max(found["_snapshot"], default=None)
        return snapshot, sorted(b for b in found["_batch"] if snapshot is None or b > snapshot)

    def read(self, spark: SparkSession) -> DataFrame:
        snapshot, batches = self._parts(spark)
        parts = []
        if batches:
            parts.append(spark.read.option("basePath", self.path).parquet(
                *(f"{self.path}/_batch={b}" for b in batches))
                .withColumn("_batch", F.col("_batch").cast("bigint")))
        if snapshot is not None:
            parts.append(spark.read.parquet(f"{self.path}/_snapshot={snapshot}")
                         .withColumn("_batch", F.lit(snapshot).cast("bigint")))
        raw = reduce(DataFrame.unionByName, parts)
        values = [c for c in raw.columns if c not in self.keys and c != "_batch"]
        latest = raw.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("_batch")).alias("_row"))
        return latest.select(*self.keys, *[F.col("_row")[c].alias(c) for c in values])

    def compact(self, spark: SparkSession, after: int = 0) -> None:
        """Writes a snapshot if more than ``after`` batches have come since the last one."""
        _, batches = self._parts(spark)
        if len(batches) > after:
            self.read(spark).write.mode("overwrite").parquet(f"{self.path}/_snapshot={batches[-1]}")


def transaction_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Transactions landing in ``folder`` (ten typed columns plus ingested_at), oldest file
    first. The schema is taken from the files already there."""
    schema = spark.read.parquet(folder).schema
    raw = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
           .option("latestFirst", "false").parquet(folder))
    return raw.select(*typed_columns(raw),
                      F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"))


def clean_stream(stream: DataFrame) -> DataFrame:
    """Clean rows (amount above zero, known time) with hour, day_of_week and is_weekend."""
    kept = stream.where(is_positive_amount("transaction_amount_kzt")
                        & F.col("transaction_timestamp").isNotNull())
    return add_time_parts(kept)


def _run(writer, timeout: float | None = None) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination(timeout)
    if q.exception() is not None:
        raise q.exception()


def stream_clean_transactions(spark: SparkSession, source: str, table: str, checkpoint: str,
                              files_per_batch: int = 1) -> DataFrame:
    """Append clean rows of every new file to ``table``; returns the table."""
    clean = clean_stream(transaction_stream(spark, source, files_per_batch)).select(
        *TRANSACTION_COLUMNS, "ingested_at", "hour", "day_of_week", "is_weekend")
    _run(clean.writeStream.format("parquet").option("path", table)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(table)


def _upsert_stream(agg: DataFrame, table: KeyedTable, checkpoint: str, transform=None) -> None:
    def each(batch: DataFrame, batch_id: int) -> None:
        if transform is None:
            table.write_batch(batch, batch_id)
            return
        # A transform may read the batch more than once (one branch per stored model);
        # persisting it keeps the stateful aggregate to one execution per micro-batch.
        batch.persist()
        try:
            table.write_batch(transform(batch), batch_id)
        finally:
            batch.unpersist()

    _run(agg.writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", checkpoint))
    table.compact(agg.sparkSession, COMPACT_AFTER)


def stream_activity_tiers(spark: SparkSession, source: str, table: str, checkpoint: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Running clean-transaction count and activity tier per card."""
    clean = clean_stream(transaction_stream(spark, source, files_per_batch))
    counts = (clean.where(F.col(KEY).isNotNull()).groupBy(KEY)
              .agg(F.count(F.lit(1)).alias("txn_count")))
    keyed = KeyedTable(table, [KEY])
    _upsert_stream(counts, keyed, checkpoint,
                   lambda b: b.withColumn("activity_tier", tier_of("txn_count")))
    return keyed.read(spark).select(KEY, "txn_count", "activity_tier")


def _group_matches(config: SegmentationConfig):
    items = []
    for g, codes in config.categories.items():
        items.append(F.when(F.col("merchant_mcc").isin(list(codes)),
                            F.struct(F.lit("category").alias("kind"), F.lit(g).alias("name"))))
    for g, code in config.types.items():
        items.append(F.when(F.col("transaction_type") == F.lit(code),
                            F.struct(F.lit("type").alias("kind"), F.lit(g).alias("name"))))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def stream_group_match_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                              files_per_batch: int = 1,
                              config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running counts of clean rows per (transaction day, group); late rows update their day."""
    clean = clean_stream(transaction_stream(spark, source, files_per_batch))
    hits = clean.select(F.to_date("transaction_timestamp").alias("day"),
                        F.explode(_group_matches(config)).alias("g"))
    counts = (hits.groupBy("day", F.col("g.kind").alias("kind"), F.col("g.name").alias("name"))
              .agg(F.count(F.lit(1)).alias("count")))
    keyed = KeyedTable(table, ["day", "kind", "name"])
    _upsert_stream(counts, keyed, checkpoint)
    return keyed.read(spark).select("day", "kind", "name", "count")


def stream_score_cards(spark: SparkSession, source: str, models: DataFrame, table: str,
                       checkpoint: str, files_per_batch: int = 1,
                       config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each card's cluster under every stored model, re-scored whenever its rows arrive."""
    model_list = segments.collect_models(models, config)
    clean = clean_stream(transaction_stream(spark, source, files_per_batch))
    agg = clean.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*model_feature_aggs(config))
    keyed = KeyedTable(table, ["model_id", KEY])

    def score(batch: DataFrame) -> DataFrame:
        return segments.score_cards(model_features_from_aggs(batch, config), model_list)

    _upsert_stream(agg, keyed, checkpoint, score)
    return keyed.read(spark).select("model_id", KEY, "cluster", "sq_distance")
