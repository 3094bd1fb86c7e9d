"""Finds benchmark passages in documents by winnowed fingerprints.

Texts are compared as lower-cased words (letters, digits and all non-ASCII characters). A passage
counts as found where `window` consecutive words of a benchmark item occur in a document; an item
with fewer words counts as one passage of its own length.

Each side keeps the least hash of every few neighbouring word grams. Two texts that share a whole
window share one of the kept grams, so looking at these alone misses nothing. A bitmap of fixed
size holds the benchmark's grams; documents test theirs against it while they are read. Each hit
is extended to all windows around it, and these are joined with the benchmark's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import hash_bitmap, in_bitmap, matching_rows, stored
from cardlens.llm.textarrays import (
    LOWER, WORD, gram_hashes, prefix_sums, span_hashes, text_slices, utf8, winnow, word_spans)

WINDOW_WORDS = 10
GRAM_WORDS = 5


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, WORD)
    return span_hashes(prefix_sums(data), starts, ends), rows


def _lists(values: np.ndarray, rows: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    offsets = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS,
                      gram: int = GRAM_WORDS) -> DataFrame:
    """The windows of every item: item_id, length in words, hash, and the grams kept of them.

    Rows with a `hash` are windows, rows with a `gram` are kept grams.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, rows = _words(batch.column("text"))
            sizes = np.bincount(rows, minlength=batch.num_rows)[rows]
            grams, _ = gram_hashes(words, rows, gram)
            kept = winnow(grams, window - gram + 1)
            kept = kept[sizes[kept] >= window]
            found = [(rows[kept], np.full(len(kept), window), np.full(len(kept), None),
                      grams[kept])]
            for length in range(1, window + 1):
                hashes, whole = gram_hashes(words, rows, length)
                at = np.flatnonzero(whole & (sizes >= window if length == window
                                             else sizes == length))
                found.append((rows[at], np.full(len(at), length), hashes[at],
                              hashes[at] if length < window else np.full(len(at), None)))
            for rows_of, lengths, hashes, kept_grams in found:
                yield pa.record_batch([
                    batch.column("item_id").take(pa.array(rows_of)),
                    pa.array(lengths, pa.int32()),
                    pa.array(hashes.view(np.int64) if hashes.dtype != object else hashes,
                             pa.int64()),
                    pa.array(kept_grams.view(np.int64) if kept_grams.dtype != object
                             else kept_grams, pa.int64()),
                ], ["item_id", "length", "hash", "gram"])

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(read, "item_id string, length int, hash long, gram long").distinct()


def _candidates(documents: DataFrame, windows: DataFrame, window: int, gram: int) -> DataFrame:
    """Each document's word count and the windows around the grams that the bitmap has."""
    spark = documents.sparkSession
    known = spark.sparkContext.broadcast(hash_bitmap(windows, "gram"))
    short = [r.length for r in windows.where(F.col("length") < window)
             .select("length").distinct().collect()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, rows = _words(batch.column("text"))
            grams, _ = gram_hashes(words, rows, gram)
            kept = winnow(grams, window - gram + 1)
            kept = kept[in_bitmap(known.value, grams[kept])]
            near = np.unique(kept[:, None] - np.arange(window - gram + 1))
            near = near[near >= 0]
            hashes, whole = gram_hashes(words, rows, window)
            near = near[whole[near]]
            found = [(near, np.full(len(near), window), hashes[near])]
            for length in short:
                hashes, whole = gram_hashes(words, rows, length)
                at = np.flatnonzero(whole & in_bitmap(known.value, hashes))
                found.append((at, np.full(len(at), length), hashes[at]))
            at, lengths, hashes = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(at, kind="stable")
            at, lengths, hashes = at[order], lengths[order], hashes[order]
            first = np.searchsorted(rows, np.arange(batch.num_rows))
            of = rows[at]
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("text_hash"),
                pa.array(np.bincount(rows, minlength=batch.num_rows), pa.int64()),
                _lists(at - first[of], of, batch.num_rows, pa.int32()),
                _lists(lengths, of, batch.num_rows, pa.int32()),
                _lists(hashes.view(np.int64), of, batch.num_rows, pa.int64()),
            ], ["doc_id", "text_hash", "n_words", "at", "length", "hash"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(read, f"doc_id {kind}, text_hash long, n_words long, at array<int>, "
                              "length array<int>, hash array<long>")
            .withColumn("row", F.monotonically_increasing_id()))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      gram: int = GRAM_WORDS) -> DataFrame:
    """Where each document repeats benchmark passages.

    Takes doc_id and text, and item_id and text; other columns are ignored. Returns one row per
    row of `documents`: doc_id, text_hash (Spark's xxhash64 of the text), n_words, `spans` (array of first word and end, merged, in order)
    and `items` (ids of the items found, sorted as strings). A null or empty text has no words
    and no spans, an item without words is never found, repeated rows get a row each, and an
    empty benchmark leaves every document clean.
    """
    windows = stored(benchmark_windows(benchmark, window, gram), "benchmark-windows")
    docs = stored(_candidates(documents, windows, window, gram), "document-windows")
    windows = windows.where("hash is not null").select("item_id", "length", "hash")
    near = (docs.where(F.size("at") > 0)
            .select("row", F.explode(F.arrays_zip("at", "length", "hash")).alias("w"))
            .select("row", "w.*"))
    found = stored(near.join(windows.select("length", "hash").distinct(), ["length", "hash"]),
                   "benchmark-hits")

    before = Window.partitionBy("row").orderBy("at", "length")
    reach = F.max(F.col("at") + F.col("length")).over(
        before.rowsBetween(Window.unboundedPreceding, -1))
    spans = (found.withColumn("opens", (F.coalesce(reach, F.lit(-1)) < F.col("at")).cast("int"))
             .withColumn("span", F.sum("opens").over(before))
             .groupBy("row", "span")
             .agg(F.min("at").alias("start"), F.max(F.col("at") + F.col("length")).alias("end"))
             .groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    items = (found.select("row", "length", "hash").distinct()
             .join(windows, ["length", "hash"])
             .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (docs.select("row", "doc_id", "text_hash", "n_words")
            .join(spans.join(items, "row"), "row", "left")
            .select("doc_id", "text_hash", "n_words",
                    F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)"))
                    .alias("spans"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that repeat no benchmark passage."""
    found = benchmark_overlap(documents, benchmark).where(F.size("spans") > 0)
    return matching_rows(documents, stored(found.select("doc_id", "text_hash"), "contaminated"),
                         "left_anti")
