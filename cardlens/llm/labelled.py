"""A bounded, balanced sample of labelled documents for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The row's fold: crc32 of the id written as text, modulo the number of folds."""
    return (F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds).cast("int")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    rows: int) -> DataFrame:
    """Texts with a label, about `rows` / 2 of each class at most: columns text and label.

    Takes doc_id and text, and doc_id and the 0/1 column `label`; a null label is left out. Rows
    are chosen by a hash of the id, so the same ones come back each time, and
    being so few, their ids are sent to all tasks.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label"))
    counts = dict(marked.groupBy("label").count().collect())
    share = F.when(F.col("label") == 1, rows / 2 / max(1, counts.get(1, 0))).otherwise(
        rows / 2 / max(1, counts.get(0, 0)))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return documents.select("doc_id", "text").join(
        F.broadcast(marked.where(place < share).dropDuplicates(["doc_id"])), "doc_id").select(
        "text", "label")
