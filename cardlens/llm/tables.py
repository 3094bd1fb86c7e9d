"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.session import work_path

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of queries that are built and run inside, as each one ends."""
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes the rows as Parquet in the shared checkpoint folder and returns them read back.

    Later steps then neither compute them again nor lose them with an executor. Once they are
    written, Spark deletes the shuffle files that led to them.
    """
    path = work_path(df.sparkSession, name)
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matching_rows(documents: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The documents that are (`left_semi`) or are not (`left_anti`) among the rows of `found`.

    `found` has doc_id and text_hash, Spark's xxhash64 of the text; null ids match each other.
    """
    found = found.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
    return documents.join(found, documents["doc_id"].eqNullSafe(found["_doc_id"])
                          & (F.xxhash64(documents["text"]) == found["_text_hash"]), how)


#: Bitmaps of hashes have 2 ** BITMAP_BITS bits (4 MB) unless a caller wants another size.
BITMAP_BITS = 25


def hash_bitmap(hashes: DataFrame, column: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """Packed bits that are set at the place of each 64-bit hash in the column.

    Spark gathers them in 64-bit words, so at most 2 ** (bits - 6) rows reach the driver.
    """
    place = f"shiftrightunsigned({column}, {64 - bits})"
    with _shuffles_freed(hashes.sparkSession):
        words = (hashes.where(F.col(column).isNotNull())
                 .select(F.expr(f"shiftright({place}, 6)").alias("word"),
                         F.expr(f"shiftleft(1L, cast({place} & 63 as int))").alias("bit"))
                 .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that the bitmap surely lacks."""
    place = hashes.view(np.uint64) >> np.uint64(65 - (8 * len(bitmap)).bit_length())
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).view(bool)
