"""Text columns as numpy arrays: UTF-8 bytes, word positions, and hashes of words and word grams.

The functions work on Arrow batches inside `mapInArrow`. A batch is cut into slices of a few
megabytes of text first, so the memory of a task does not depend on how many rows Spark sends at
once, only on the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_STEP = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93
_GRAM = np.uint64(0xA0761D6478BD642F)
_LAST = np.uint64(2**64 - 1)


def release_memory() -> None:
    """Gives memory that this process has freed back to the system.

    Python workers outlive their tasks, and their allocators would keep it through all later steps.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `limit` bytes of text, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        release_memory()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column and the offset at which each row begins; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the closed ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8) + 32 * byte_class((65, 90)).astype(np.uint8)
#: Letters, digits and every byte of a non-ASCII character.
WORD = byte_class((48, 57), (65, 90), (97, 122), (128, 255))
#: Everything but ASCII white space.
NOT_BLANK = ~byte_class((9, 13), (32, 32))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of word bytes; a run never goes on into the next row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n + 1, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which `span_hashes` takes the hash of any span of `data`, bytes or hashes."""
    codes = _CODES[data] if data.dtype == np.uint8 else data
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * _powers_up_to(len(data))[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans; equal spans get equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers_up_to(len(sums) - 1)[1][starts]
               + (ends - starts).astype(np.uint64))


def gram_hashes_of_bytes(sums: np.ndarray, n: int) -> np.ndarray:
    """The hash, as in `span_hashes`, of every span of n bytes."""
    count = len(sums) - n
    return mix((sums[n:] - sums[:count]) * _powers_up_to(len(sums) - 1)[1][:count] + np.uint64(n))


def gram_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words from each word on, and whether these lie in one row.

    Both arrays are as long as `words`; where no whole gram begins, the hash is the largest one.
    """
    grams = np.full(len(words), _LAST)
    whole = np.zeros(len(words), bool)
    count = len(words) - n + 1
    if count > 0:
        total = words[:count].copy()
        for i in range(1, n):
            total *= _GRAM
            total += words[i:i + count]
        whole[:count] = rows[:count] == rows[n - 1:]
        grams[:count] = np.where(whole[:count], mix(total + np.uint64(n)), _LAST)
    return grams, whole


def winnow(grams: np.ndarray, width: int) -> np.ndarray:
    """Indices of the grams that are the least of some `width` neighbours, ties included.

    Two texts that share `width` neighbouring grams share a chosen one.
    """
    edge = np.full(width - 1, _LAST)
    least = least_of_neighbours(np.concatenate([edge, grams, edge]), width)
    highest = _sliding(np.maximum, least, width)
    return np.flatnonzero((grams == highest) & (grams != _LAST))


def least_of_neighbours(grams: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours."""
    return _sliding(np.minimum, grams, width)


def _sliding(least: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least (or highest) of every `width` neighbours, from that of ever longer runs."""
    size = 1
    while 2 * size <= width:
        values = least(values[:-size], values[size:])
        size *= 2
    return least(values[:-(width - size)], values[width - size:]) if width > size else values
