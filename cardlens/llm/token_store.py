"""Stores the token ids of documents as directly addressable codes.

A store is a Parquet table, written by Spark and sorted by doc_id, with one row per segment of a
few hundred thousand ids. Each id is split into chunks of eight bits. The first level has the
lowest chunk of every id; a bitmap marks the ids that go on, and the next level has only their
next chunks. A directory counts the set bits before every block of the bitmap, so the place of an
id's next chunk is found without decoding any other id. Columns are not compressed, for the same
reason.

Columns: `part` and `segment` give the order of segments, `doc_ids` and `ends` the documents of a
segment and where their ids end, `n_ids` the ids in it, and `levels` has for each level the
`chunks`, the bitmap `more` and the directory `before`.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlens.llm.pieces import NOT_LATIN, PieceIds, latin_pattern, spelled
from cardlens.llm.textarrays import text_slices

#: How byte-level vocabularies cut a text before merging, the most frequent case first.
PATTERN = (r" ?[\p{L}]+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+| ?[\p{N}]+"
           r"|\s+(?!\S)|\s+")
#: Bytes of bitmap between two counts of the directory.
BLOCK_BYTES = 64
#: Pieces of text whose ids a worker remembers at a time.
KNOWN_PIECES = 600_000

_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_STORE = ("part int, segment int, doc_ids array<long>, ends array<long>, n_ids long, "
          "levels array<struct<chunks: binary, more: binary, before: binary>>")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a segment's ids."""
    levels = []
    rest = ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(bitmap) // BLOCK_BYTES) * BLOCK_BYTES, np.uint8)
        padded[:len(bitmap)] = _BITS[bitmap]
        counts = padded.reshape(-1, BLOCK_BYTES).sum(axis=1, dtype=np.uint32)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bitmap.tobytes(),
                       "before": (np.cumsum(counts, dtype=np.uint32) - counts).tobytes()})
        rest = rest[more] >> np.uint32(8)
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if len(ids):
            more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks),
                                 bitorder="little").view(bool)
            chunks[more] |= ids << np.uint32(8)
        ids = chunks
    return ids


def id_at(levels: list[dict[str, bytes]], at: int) -> int:
    """One id of a segment; looks at one chunk and one block of the bitmap a level."""
    found = 0
    for depth, level in enumerate(levels):
        found |= level["chunks"][at] << 8 * depth
        bitmap = level["more"]
        if not bitmap[at // 8] >> at % 8 & 1:
            break
        block = at // 8 // BLOCK_BYTES
        own = int.from_bytes(bitmap[block * BLOCK_BYTES:at // 8 + 1], "little")
        own &= (1 << at - block * BLOCK_BYTES * 8) - 1
        at = int.from_bytes(level["before"][4 * block:4 * block + 4], "little") + own.bit_count()
    return found


class TextEncoder:
    """A byte-level tokenizer file; gives packed ids of single texts."""

    def __init__(self, file_text: str):
        self._tokenizer = Tokenizer.from_str(file_text)
        model = self._tokenizer.model
        self._ids = PieceIds(lambda piece: [t.id for t in model.tokenize(spelled(piece))],
                             KNOWN_PIECES)
        self._pattern = latin_pattern(PATTERN)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if NOT_LATIN.search(text) or any(s in text for s in self._special):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self._ids.__getitem__, self._pattern.findall(text)))


@lru_cache(maxsize=2)
def encoder(file_text: str) -> TextEncoder:
    """The encoder of a file, built once in each worker."""
    return TextEncoder(file_text)


def write_tokens(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encodes every text, ends each document with `end_id`, and writes a store to `path`.

    Takes doc_id and text; other columns are ignored. A null text counts as empty and has the end
    id alone. A null doc_id comes first; rows that repeat a doc_id are all kept, next to each
    other. An empty table gives an empty store.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = encoder(shared.value), TaskContext.get().partitionId()
        for segment, batch in enumerate(text_slices(batches)):
            texts = [own.encode(text or "") + end for text in batch.column("text").to_pylist()]
            ids = np.frombuffer(b"".join(texts), np.uint32)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "doc_ids": batch.column("doc_id").to_pylist(),
                "ends": np.cumsum([len(t) // 4 for t in texts]).tolist(), "n_ids": len(ids),
                "levels": pack(ids)}], schema)

    schema = pa.schema([
        ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())), ("n_ids", pa.int64()),
        ("levels", pa.list_(pa.struct([(c, pa.binary()) for c in ("chunks", "more", "before")])))])
    # The text's hash lets a doc_id with very many rows spread over several partitions.
    keys = [F.col("doc_id"), F.xxhash64("text")]
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .mapInArrow(run, _STORE).write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: part, segment, offset in the segment, doc_id, n_ids and ids.

    `ids` are little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(_STORE).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, segment, docs, ends, levels = (c[row].as_py() for c in batch.columns)
                ids = pa.py_buffer(unpack(levels).tobytes())
                starts = np.array([0, *ends[:-1]], np.int64)
                offsets = pa.array(4 * np.array([0, *ends], np.int64), pa.int32())
                yield pa.record_batch([
                    pa.array([part] * len(docs), pa.int32()),
                    pa.array([segment] * len(docs), pa.int32()),
                    pa.array(docs, pa.int64()), pa.array(starts),
                    pa.array(np.array(ends, np.int64) - starts),
                    pa.Array.from_buffers(pa.binary(), len(docs), [None, offsets.buffers()[1], ids]),
                ], ["part", "segment", "doc_id", "offset", "n_ids", "ids"])

    return store.select("part", "segment", "doc_ids", "ends", "levels").mapInArrow(
        run, "part int, segment int, doc_id long, offset long, n_ids long, ids binary")


def add_starts(tokens: DataFrame, path: str) -> DataFrame:
    """Rows of `read_tokens` with `start`, the number of ids of all documents before each.

    Drop `ids` first where only figures of them are needed: the rows are joined with the first
    position of each segment.
    """
    store = tokens.sparkSession.read.schema(_STORE).parquet(path)
    # One row for each writing task, then one for each segment of a task.
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    before = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    first = (store.select("part", "segment", before.alias("before")).join(parts, "part")
             .select("part", "segment", (F.col("part_start") + F.col("before")).alias("first")))
    return (tokens.join(first, ["part", "segment"])
            .withColumn("start", F.col("first") + F.col("offset"))
            .drop("part", "segment", "offset", "first"))
