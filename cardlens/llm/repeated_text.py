"""Removes passages that documents with a smaller doc_id hold already, byte by byte.

A passage is repeated where LENGTH bytes, a window, are the same. Each window has an anchor, the
least hash among its short byte grams, so equal windows have equal anchors. A piece is the text of
neighbouring windows with the same anchor. Where all pieces of an anchor are the same, their windows
belong to the least document that has one. Where they differ, as at the edges of shared passages, one
copy of each piece is fetched, and the pieces of some anchors at a time are put in one string. Its
suffixes are sorted in two stages: those smaller than their successor directly, all others by scans
of the buckets of their first bytes, each placed in the order of its successor. Neighbours in that
order with a common prefix of LENGTH bytes are the same window.

An anchor with more than SORTED_PIECES different pieces, such as the last words of a line that a
large part of the documents share, is no group of its own: its windows are compared by their hashes,
which Spark spreads over all tasks.

The pieces of all texts take several times the room of the texts. So they are looked through in
ROUNDS parts, each with its own anchors, and only what documents share is kept of each part before
the next one is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardlens.llm.tables import stored
from cardlens.llm.textarrays import (
    gram_hashes_of_bytes, least_of_neighbours, prefix_sums, span_hashes, text_slices, utf8)

LENGTH = 50
#: Bytes of an anchor. Shorter ones make fewer pieces, but the more texts there are, the more of them
#: have a short gram in common and nothing around it.
GRAM = 24
#: Parts in which pieces are looked through.
ROUNDS = 2
#: Different pieces whose suffixes are sorted together, at most twice as many.
SORTED_PIECES = 20_000

_WINDOWS = LENGTH - GRAM + 1  # in one piece, at most
_END = b"\xff"  # not in UTF-8
_FIRSTS = "array<struct<at: int, n: int, first: bigint>>"


def sort_suffixes(text: bytes, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Starts of all suffixes, or of those `wanted`, in the order of at least `depth` bytes."""
    data, n = np.frombuffer(text, np.uint8), len(text)
    wanted = np.ones(n, bool) if wanted is None else wanted
    # A suffix is smaller than the next if the first byte that differs from its own is greater.
    change = np.flatnonzero(np.diff(data)) + 1
    after = np.append(change, n)[np.searchsorted(change, np.arange(n), "right")]
    smaller = np.append(data, 0)[after].astype(int) * (after < n) > data
    # Up to the next smaller one, each suffix takes its place from its successor.
    steps = np.zeros(n + 1, int)
    ends = np.append(np.flatnonzero(smaller), n - 1)
    starts = np.flatnonzero(wanted)
    steps[starts] += 1
    np.subtract.at(steps, ends[np.searchsorted(ends[:-1], starts)] + 1, 1)
    needed = np.cumsum(steps[:n]) > 0
    direct, larger = np.flatnonzero(smaller & needed), ~smaller & needed
    keys = sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)[direct]
    direct = direct[np.argsort(keys.view(f"S{depth}").ravel(), kind="stable")]
    bounds = np.searchsorted(data[direct], np.arange(257))
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n and larger[-1]:
        placed[text[-1]].append(np.array([n - 1]))
    order = [np.zeros(0, np.int64)]
    for byte in np.flatnonzero(np.bincount(data[needed], minlength=256)):
        # Within a first byte, suffixes larger than their successor come first.
        bucket = placed[byte]
        last = np.concatenate([order[0][:0], *bucket])
        while len(last):
            last = last[last > 0] - 1
            last = last[larger[last] & (data[last] == byte)]
            bucket.append(last)
        own = np.concatenate([order[0][:0], *bucket, direct[bounds[byte]:bounds[byte + 1]]])
        order.append(own)
        before = own[own > 0] - 1
        before = before[larger[before] & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else ():
            placed[data[part[0]]].append(part)
    order = np.concatenate(order)
    return order[wanted[order]]


def common_prefixes(text: bytes, order: np.ndarray, longest: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in the order, up to `longest`."""
    data = np.frombuffer(text + _END * longest, np.uint8)
    shared, left = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for i in range(longest):
        left = left[data[order[left] + i] == data[order[left - 1] + i]]
        shared[left] += 1
    return shared


def _pieces(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
    """Place, number of windows, anchor and hash of every piece whose anchor is in the part."""
    # The arrays of a small slice stay in the processor's cache.
    for batch in text_slices(batches, limit=1 << 16):
        data, offsets = utf8(batch.column("text"))
        if len(data) < LENGTH:
            continue
        sums = prefix_sums(data)
        anchors = least_of_neighbours(gram_hashes_of_bytes(sums, GRAM), _WINDOWS)
        cut = np.append(True, anchors[1:] != anchors[:-1])
        # The last windows of a text, which reach into the next one, are no part of a piece.
        edges = np.concatenate([offsets, np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])])
        cut[edges[edges < len(cut)]] = True
        cuts = np.flatnonzero(cut)
        rows = np.searchsorted(offsets, cuts, "right") - 1
        inside = (cuts + LENGTH <= offsets[rows + 1]) & (anchors[cuts] % np.uint64(ROUNDS) == part)
        sizes = np.diff(np.append(cuts, len(anchors)))[inside]
        cuts, rows = cuts[inside], rows[inside]
        # A text that repeats itself can keep an anchor for long.
        parts = -(-sizes // _WINDOWS)
        step = _WINDOWS * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        at, sizes = np.repeat(cuts, parts) + step, np.minimum(_WINDOWS, np.repeat(sizes, parts) - step)
        rows = np.repeat(rows, parts)
        own = pa.array(rows)
        yield pa.record_batch([
            pa.array(anchors[at].view(np.int64)),
            pa.array(span_hashes(sums, at, at + sizes + LENGTH - 1).view(np.int64)),
            batch.column("doc_id").take(own), batch.column("row").take(own),
            pa.array(at - offsets[rows], pa.int32()), pa.array(sizes, pa.int32())],
            ["anchor", "piece", "doc_id", "row", "start", "n"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the listed pieces."""
    for batch in text_slices(batches):
        data, offsets = utf8(batch.column("text"))
        data, places = data.tobytes(), batch.column("places")
        sizes = np.diff(places.offsets.to_numpy())
        places = places.flatten()
        starts = places.field("start").to_numpy() + np.repeat(offsets[:-1], sizes)
        ends = starts + places.field("n").to_numpy() + LENGTH - 1
        yield pa.record_batch(
            [*(places.field(c) for c in ("anchor", "piece", "crowded")),
             batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
             pa.array([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
            ["anchor", "piece", "crowded", "first", "text"])


def _first_documents(table: pa.Table) -> pa.RecordBatch:
    """For each piece, the least document that holds each of its windows, run by run."""
    pieces = table["text"].to_pylist()
    text = _END.join(pieces) + _END
    sizes = np.array([len(p) + 1 for p in pieces])
    of = np.repeat(np.arange(len(pieces)), sizes)
    wanted = np.cumsum(sizes)[of] - 1 - np.arange(len(text)) >= LENGTH
    order = sort_suffixes(text, LENGTH, wanted)
    opens = np.flatnonzero(common_prefixes(text, order, LENGTH) < LENGTH)
    documents = table["first"].to_numpy()[of[order]]
    least = np.empty(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(documents, opens),
                             np.diff(np.append(opens, len(order))))
    at = np.flatnonzero(wanted)
    least, of = least[at], of[at]
    runs = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (least[1:] != least[:-1])))
    firsts = pa.StructArray.from_arrays([
        pa.array((at - (np.cumsum(sizes) - sizes)[of])[runs], pa.int32()),
        pa.array(np.diff(np.append(runs, len(at))), pa.int32()), pa.array(least[runs])],
        ["at", "n", "first"])
    bounds = np.searchsorted(of[runs], np.arange(len(pieces) + 1))
    return pa.record_batch([
        *(table[c].combine_chunks() for c in ("anchor", "piece")),
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), firsts)], ["anchor", "piece", "firsts"])


def _sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes pieces in the order of their anchors, and sorts those of some anchors at a time."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count >= SORTED_PIECES:
            table = pa.Table.from_batches(waiting)
            anchors = table["anchor"].to_numpy()
            end = int(np.searchsorted(anchors, anchors[-1]))
            if end:
                yield _first_documents(table.slice(0, end))
            waiting, count = table.slice(end).to_batches(), count - end
    if count:
        yield _first_documents(pa.Table.from_batches(waiting))


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = utf8(batch.column("text"))
        sizes = np.diff(offsets) - LENGTH + 1
        own = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(own)) - (np.cumsum(sizes) - sizes)[own]
        starts = offsets[own] + at
        hashes = span_hashes(prefix_sums(data), starts, starts + LENGTH)
        yield pa.record_batch([
            *(batch.column(c).take(pa.array(own)) for c in ("anchor", "piece", "first")),
            pa.array(at, pa.int32()), pa.array(hashes.view(np.int64))],
            ["anchor", "piece", "first", "at", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        spans, kept = [], []
        for text, runs in zip(texts, batch.column("runs").to_pylist()):
            merged, parts, end = [], [], 0
            for start, n in sorted((r["start"], r["n"]) for r in runs or []):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], start + n + LENGTH - 1)
                else:
                    merged.append({"start": start, "end": start + n + LENGTH - 1})
            for span in merged:
                parts.append(text[end:span["start"]])
                end = span["end"]
            spans.append(merged)
            kept.append(b"".join([*parts, text[end:]]))
        yield pa.record_batch([
            batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def _shared_pieces(documents: DataFrame, part: int) -> DataFrame:
    """The pieces of a part that may repeat others; `differ` tells whether their anchor has several."""
    pieces = documents.where("doc_id is not null").mapInArrow(
        partial(_pieces, part=part), "anchor long, piece long, doc_id long, row int, start int, n int")
    # A window reads the pieces once and spills what an anchor has too many of.
    anchor = Window.partitionBy("anchor")
    found = pieces.select(
        "*", F.min("doc_id").over(anchor).alias("first"), F.max("doc_id").over(anchor).alias("last"),
        (F.min("piece").over(anchor) < F.max("piece").over(anchor)).alias("differ")).where(
        "first < last and (differ or first < doc_id)")
    # Equal pieces are told by their place alone from here on.
    return stored(found.select(*(F.when(F.col("differ"), F.col(c)).alias(c) for c in ("anchor", "piece")),
                               "doc_id", "row", "start", "n", "differ"), "shared-pieces")


def _firsts_of_differing(places: DataFrame, documents: DataFrame) -> DataFrame:
    """anchor, piece and `firsts` of all pieces whose anchor has others too."""
    pieces = places.groupBy("anchor", "piece").agg(
        F.min(F.struct("doc_id", "row", "start", "n")).alias("place"))
    crowded = (pieces.groupBy("anchor").count().where(F.col("count") > SORTED_PIECES)
               .select("anchor", F.lit(True).alias("crowded")))
    listed = (pieces.join(crowded, "anchor", "left").groupBy("place.doc_id", "place.row")
              .agg(F.collect_list(F.struct("anchor", "piece", F.coalesce("crowded", F.lit(False))
                                           .alias("crowded"), "place.start", "place.n")).alias("places")))
    texts = stored(documents.join(listed, ["doc_id", "row"]).select("doc_id", "text", "places").mapInArrow(
        _fetch, "anchor long, piece long, crowded boolean, first long, text binary"), "pieces")
    result = f"anchor long, piece long, firsts {_FIRSTS}"
    few = (texts.where("not crowded").select("anchor", "piece", "first", "text")
           .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted, result))
    windows = texts.where("crowded").mapInArrow(
        _window_hashes, "anchor long, piece long, first long, at int, window long")
    least = windows.groupBy("window").agg(F.min("first").alias("least"))
    many = windows.join(least, "window").groupBy("anchor", "piece").agg(F.collect_list(F.struct(
        "at", F.lit(1).alias("n"), F.col("least").alias("first"))).alias("firsts"))
    return few.unionByName(many)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What each document has that documents with a smaller doc_id do not.

    Returns one row per row of `documents`: doc_id, n_bytes, `spans` (start and end of each removed
    run of bytes, in order) and `kept` (the other bytes, put together). Runs are looked for in the
    texts as given, not in what is left of them.

    Takes doc_id (a whole number) and text; other columns are ignored. Null and empty texts have
    no bytes. Rows with the same doc_id are no earlier documents for each other, and rows with a
    null doc_id keep all their text and are no source for others.
    """
    # Rows with the same doc_id are told apart by `row`, a hash of their text.
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "row", F.hash("text"))
    shared = reduce(DataFrame.union, [_shared_pieces(documents, part) for part in range(ROUNDS)])

    def run(start: Column, n: Column) -> Column:
        return F.struct(start.alias("start"), n.alias("n"))

    differing = shared.where("differ")
    known = differing.join(_firsts_of_differing(differing, documents), ["anchor", "piece"]).select(
        "doc_id", "row", F.transform(F.filter("firsts", lambda f: f["first"] < F.col("doc_id")),
                           lambda f: run(F.col("start") + f["at"], f["n"])).alias("runs"))
    same = shared.where("not differ").select(
        "doc_id", "row", F.array(run(F.col("start"), F.col("n"))).alias("runs"))
    runs = stored(known.where(F.size("runs") > 0).unionByName(same).groupBy("doc_id", "row")
                  .agg(F.flatten(F.collect_list("runs")).alias("runs")), "repeated-runs")
    return (documents.join(runs, ["doc_id", "row"], "left").select("doc_id", "text", "runs")
            .mapInArrow(_cut, "doc_id long, n_bytes long, "
                              "spans array<struct<start: bigint, end: bigint>>, kept binary"))
