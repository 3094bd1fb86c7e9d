"""Groups documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints that differ in at most 2 * HALF bits have a common neighbour within HALF
bits of each. So every fingerprint is spread to all its variants within HALF bits, and those that
meet on a variant are linked.

A fingerprint has 2,081 variants. They are dealt out by their leading bits: only the fingerprint
travels, once for each value that the leading bits of its variants take, and the task that receives
it makes the variants that begin so. Equal fingerprints are one from the start. A task returns no
pairs, but links that hold each of its groups together, so a large group of copies costs no more
than its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardlens.llm.near_duplicates import components
from cardlens.llm.tables import stored
from cardlens.llm.textarrays import LOWER, NOT_BLANK, text_slices, utf8, word_spans

SHINGLE_WORDS = 4
SEED = 42
#: Variants differ from their fingerprint in at most so many bits, linked fingerprints in twice as many.
HALF = 2
#: Fingerprints that are dealt out at once.
DEALT = 1 << 16
#: Variants that are made at once, on average.
VARIANTS = 1 << 20

_LINK = "one long, two long"


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles of the texts, and where those of each text begin."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, NOT_BLANK)
    lengths = ends - starts
    joined = np.full(lengths.sum() + len(lengths), 32, np.uint8)
    joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = (
        data[NOT_BLANK[data]])
    ends = np.cumsum(lengths + 1) - 1
    bounds = np.searchsorted(rows, np.arange(len(column) + 1))
    # The last words of a text begin no shingle, unless it has too few for a whole one.
    last = np.arange(len(rows)) + SHINGLE_WORDS - 1
    first = np.flatnonzero((last < bounds[rows + 1]) | (np.arange(len(rows)) == bounds[rows]))
    last = np.minimum(last[first], bounds[rows[first] + 1] - 1)
    text = joined.tobytes()
    hashes = [xxh64_intdigest(text[a:b], SEED)
              for a, b in zip((ends - lengths)[first].tolist(), ends[last].tolist())]
    return (np.array(hashes, np.uint64),
            np.searchsorted(rows[first], np.arange(len(column) + 1)))


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // DEALT + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), 1, bitorder="little").sum(
            0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and the 64-bit fingerprint, as a signed number, of every document.

    A bit is set if it is set in over half of the XXH64 hashes of the text's four-word shingles,
    repeats included. Words are what stands between white space, with A-Z in lower case. A text of
    fewer words has one shingle of all of them; one without words, or null, has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, bounds = _shingles(batch.column("text"))
            yield pa.record_batch(
                [batch.column("doc_id"),
                 pa.array([_majority(hashes[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())],
                ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _masks(bits: int, most: int) -> np.ndarray:
    """All numbers of so many bits of which at most `most` are set, those with fewer first."""
    return np.array([sum(1 << i for i in chosen) for n in range(most + 1)
                     for chosen in combinations(range(bits), n)], np.uint64)


def _deal(own: np.ndarray, left: np.ndarray, known: int, bits: int) -> tuple[np.ndarray, ...]:
    """Index, remaining changes and next bits, for each value of the next `bits` after the first `known`."""
    place = (own << np.uint64(known)) >> np.uint64(64 - bits)
    parts = []
    for changes in range(HALF + 1):
        rows = np.flatnonzero(left == changes)
        masks = _masks(bits, changes)
        spent = np.bitwise_count(masks).astype(np.int8)
        parts.append((np.repeat(rows, len(masks)), np.tile(changes - spent, len(rows)),
                      (place[rows, None] ^ masks).ravel()))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _forest(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each number with the least one that it is connected with."""
    names, places = np.unique(np.concatenate([one, two]), return_inverse=True)
    a, b = np.split(places, 2)
    least, before = np.arange(len(names)), None
    while not np.array_equal(least, before):
        before = least.copy()
        low = np.minimum(least[a], least[b])
        for ends in (a, b, least[a], least[b]):
            np.minimum.at(least, ends, low)
        least = least[least]
    others = np.flatnonzero(least != np.arange(len(names)))
    return names[least[others]], names[others]


def _meet(own: np.ndarray, left: np.ndarray, known: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints that share a variant; these begin with the same `known` bits.

    A variant's other bits and the place of its fingerprint make one number to sort. Where there is
    no room for the place, or too much to sort, the variants are dealt out by their next bits.
    """
    if len(own) < 2:
        return
    made = sum(int((left == n).sum()) * len(_MASKS[64 - known, n]) for n in range(HALF + 1))
    if len(own) > 1 << known or made > 8 * VARIANTS and known < 56:
        rows, changes, place = _deal(own, left, known, 8)
        order = np.argsort(place, kind="stable")
        cuts = np.flatnonzero(np.diff(place[order])) + 1
        for group in np.split(order, cuts):
            yield from _meet(own[rows[group]], changes[group], known + 8)
        return
    shift = np.uint64(known)
    parts = []
    for changes in range(HALF + 1):
        rows = np.flatnonzero(left == changes)
        parts.append((((own[rows, None] ^ _MASKS[64 - known, changes]) << shift)
                      | rows[:, None].astype(np.uint64)).ravel())
    packed = np.sort(np.concatenate(parts))
    variant, place = packed >> shift, packed & ((np.uint64(1) << shift) - np.uint64(1))
    same = np.flatnonzero(variant[1:] == variant[:-1])
    if len(same):
        yield own[place[same]], own[place[same + 1]]


class _Masks(dict):
    def __missing__(self, key: tuple[int, int]) -> np.ndarray:
        self[key] = _masks(*key)
        return self[key]


_MASKS = _Masks()


def links(prints: DataFrame) -> DataFrame:
    """Pairs (one, two) that connect all fingerprints within 2 * HALF bits of each other.

    `prints` has each fingerprint once.
    """
    # The more fingerprints, the more groups: each stays small enough for one task.
    bits = max(8, min(24, prints.count().bit_length() - 5))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _gathered(batches, DEALT):
            rows, left, place = _deal(own, np.full(len(own), HALF, np.int8), 0, bits)
            order = np.argsort(place, kind="stable")
            rows, left, place = own[rows[order]], left[order], place[order].astype(np.int64)
            cuts = np.flatnonzero(np.diff(place, prepend=-1))
            spans = list(zip(cuts, [*cuts[1:], len(place)]))
            yield pa.record_batch([
                pa.array(place[cuts].astype(np.int32)),
                pa.array([rows[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([left[a:b].tobytes() for a, b in spans], pa.binary())],
                ["leading", "prints", "changes"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for own, left in _groups(batches):
            for pair in _meet(own, left, bits):
                found.append(pair)
                waiting += len(pair[0])
            if waiting > VARIANTS:
                found = [_forest(*map(np.concatenate, zip(*found)))]
                waiting = 0
        if found:
            one, two = _forest(*map(np.concatenate, zip(*found)))
            yield pa.record_batch([pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                                  ["one", "two"])

    return (prints.select("fingerprint")
            .mapInArrow(deal, "leading int, prints binary, changes binary")
            .repartition("leading").sortWithinPartitions("leading")
            .mapInArrow(meet, _LINK))


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The fingerprints of several batches together, so that fewer and larger rows are dealt out."""
    waiting: list[np.ndarray] = []
    for batch in batches:
        waiting.append(batch.column(0).to_numpy().view(np.uint64))
        if sum(map(len, waiting)) >= size:
            yield np.concatenate(waiting)
            waiting = []
    if waiting:
        yield np.concatenate(waiting)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The fingerprints with the same leading bits, and the changes that each has left."""
    leading, prints, changes = None, [], []
    for batch in batches:
        for place, own, left in zip(*(c.to_pylist() for c in batch.columns)):
            if place != leading and prints:
                yield np.frombuffer(b"".join(prints), np.uint64), np.frombuffer(
                    b"".join(changes), np.int8)
                prints, changes = [], []
            leading = place
            prints.append(own)
            changes.append(left)
    if prints:
        yield np.frombuffer(b"".join(prints), np.uint64), np.frombuffer(b"".join(changes), np.int8)


def near_copies(documents: DataFrame) -> DataFrame:
    """One row per row of `documents`: doc_id, fingerprint and component_id.

    `component_id` is the least doc_id of the documents that are connected by fingerprints at most
    2 * HALF bits apart, directly or through others. Takes doc_id and text; other columns are
    ignored. Texts without words have fingerprint 0 and are linked like others, so null, empty and
    blank texts belong together. Rows that repeat a doc_id are documents like others. The component
    of documents that all have a null doc_id is null.
    """
    signed = stored(fingerprints(documents), "fingerprints")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "prints")
    roots = components(stored(links(prints).distinct(), "print-links"))
    prints = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    prints = prints.select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = prints.groupBy("root").agg(F.min("least").alias("component_id"))
    found = prints.join(groups, "root").select("fingerprint", "component_id")
    return signed.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
