"""Encodes texts with a byte-pair vocabulary that marks word ends, and decodes the ids again.

A pair of neighbouring bytes that occurs inside no vocabulary token can never be joined by a
merge. Words are cut at all such pairs, the fragments are encoded on their own, and their ids are
put together; the result is the same as for the whole word.
"""

from __future__ import annotations

import gc
import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from cardlens.llm.pieces import NOT_LATIN, PieceIds, latin_pattern, spelled
from cardlens.llm.textarrays import release_memory, text_slices

#: Words whose ids a task remembers at a time.
KNOWN_WORDS = 100_000


class ForcedCutCodec:
    """A tokenizer file's vocabulary; encodes and decodes single texts."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in model["merges"]]
        self._tokenizer = Tokenizer.from_str(file_text)
        self._closing = models.BPE(model["vocab"], merges, end_of_word_suffix=suffix)
        self._inner = models.BPE(model["vocab"], merges)
        tokens = (t.removesuffix(suffix) for t in model["vocab"])
        self._joined = {t[i:i + 2] for t in tokens for i in range(len(t) - 1)}
        self._pattern = latin_pattern(
            spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special = {t["content"]: array("I", [t["id"]]).tobytes()
                         for t in spec["added_tokens"]}
        self._around_special = re.compile(f"({'|'.join(map(re.escape, self._special))})")
        self._latin = PieceIds(lambda word: self._word_ids(spelled(word)), KNOWN_WORDS)
        self._any = PieceIds(self._word_ids, KNOWN_WORDS)
        self._names = {i: t for t, i in self._tokenizer.get_vocab(with_added_tokens=True).items()}

    def fragments(self, word: str) -> list[str]:
        """The word, in byte characters, cut wherever no token can reach across."""
        out, start = [], 0
        for i in range(1, len(word)):
            if word[i - 1:i + 1] not in self._joined:
                out.append(word[start:i])
                start = i
        return [*out, word[start:]]

    def _word_ids(self, word: str) -> list[int]:
        *inner, last = self.fragments(word)
        ids = [t.id for part in inner for t in self._inner.tokenize(part)]
        return ids + [t.id for t in self._closing.tokenize(last)]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if "<" in text and self._around_special.search(text):
            return b"".join(self._special.get(part) or self.encode(part)
                            for part in self._around_special.split(text))
        lower = text.lower()
        if not NOT_LATIN.search(lower):
            return b"".join(map(self._latin.__getitem__, self._pattern.findall(lower)))
        text = self._tokenizer.normalizer.normalize_str(text)
        words = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return b"".join(self._any[word] for word, _ in words)

    def decode(self, ids: bytes) -> str:
        """The tokens, special ones too, with a blank between them."""
        return " ".join(map(self._names.__getitem__, array("I", ids)))


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The `ids` (binary, little-endian unsigned 32-bit integers) and `decoded` text of every row.

    Takes doc_id and text and returns doc_id and the two results; other columns are ignored. A null text
    counts as empty, and an empty one has no ids and decodes to an empty text. The file is read
    on the driver and sent along, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ForcedCutCodec(shared.value)
        for batch in text_slices(batches):
            ids = [own.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()),
                                   pa.array(map(own.decode, ids), pa.string())],
                                  ["doc_id", "ids", "decoded"])
        # The worker goes on with other steps, which need the codec's memory.
        del own
        gc.collect()
        release_memory()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids binary, decoded string")
