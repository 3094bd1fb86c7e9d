"""Quality scores from learned word and character n-gram vectors.

Every word and every run of four bytes within or across words has a learned vector, found by
hash. A text is the mean of its vectors, and a softmax layer turns that into the probability of
good quality. Both are trained in numpy by stochastic gradient descent on a bounded sample of
labelled texts. As the last layer is linear, each vector's part in the result is one number;
scoring looks up these numbers and averages them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.labelled import labelled_sample
from cardlens.llm.textarrays import (
    NOT_BLANK, prefix_sums, span_hashes, text_slices, utf8, word_spans)

#: Labelled texts that the vectors are learned from, half of each class, and texts shown in all.
SAMPLE_TEXTS = 4_000
SHOWN_TEXTS = 24_000
SLOTS = 1 << 18
SIZE = 8
RATE = 2.0
#: Texts that score at least this much count as good.
GOOD = 0.7


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all words and byte runs, in the order of texts, and where each text begins."""
    data, offsets = utf8(column)
    starts, ends, rows = word_spans(data, offsets, NOT_BLANK)
    words = span_hashes(prefix_sums(data), starts, ends) >> np.uint64(46)
    wide = data.astype(np.uint32)
    runs = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    begins = np.arange(len(runs))
    of = np.repeat(np.arange(len(column)), np.diff(offsets))
    inside = of[:len(runs)] == of[3:] if len(runs) else begins.astype(bool)
    runs = (runs[inside] * np.uint32(2654435761)) >> np.uint32(14)
    all_rows = np.concatenate([rows, of[:len(inside)][inside]])
    order = np.argsort(all_rows, kind="stable")
    slots = np.concatenate([words.astype(np.int32), runs.astype(np.int32)])[order]
    return slots, np.searchsorted(all_rows[order], np.arange(len(column) + 1))


class SubwordClassifier:
    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 5):
        """`texts` has the slots of each text."""
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.05, (SLOTS, SIZE)).astype(np.float32)
        out = rng.normal(0, 0.5, (SIZE, 2)).astype(np.float32)
        bias = np.zeros(2, np.float32)
        shown = [np.unique(t, return_counts=True) for t in texts]
        rounds = max(4, SHOWN_TEXTS // max(1, len(texts)))
        for turn in range(rounds):
            rate = RATE * (1 - turn / rounds)
            for i in rng.permutation(len(texts)):
                slots, counts = shown[i]
                weights = (counts / max(1, counts.sum())).astype(np.float32)
                mean = weights @ vectors[slots]
                power = np.exp(mean @ out + bias)
                wrong = power / power.sum() - (np.arange(2) == labels[i])
                back = out @ wrong
                out -= 0.05 * rate * np.outer(mean, wrong)
                bias -= 0.01 * rate * wrong
                vectors[slots] -= rate * np.outer(weights, back)
        self.parts = vectors @ (out[:, 1] - out[:, 0])
        # Even odds come out as the least score of a good text.
        self.base = float(bias[1] - bias[0] + np.log(GOOD / (1 - GOOD)))

    def score(self, column: pa.Array) -> np.ndarray:
        """The score of each text; an empty one has the score of no evidence."""
        slots, bounds = _slots(column)
        sums = np.concatenate([[0], np.cumsum(self.parts[slots], dtype=np.float64)])
        means = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
        return 1 / (1 + np.exp(-(means + self.base)))


def fit_quality(documents: DataFrame, labels: DataFrame) -> SubwordClassifier:
    """Trains on at most about SAMPLE_TEXTS texts whose doc_id has a 0/1 value in `quality`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            slots, bounds = _slots(batch.column("text"))
            parts = [slots[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([pa.array(parts, pa.binary()),
                                   batch.column("label").cast(pa.int32())], ["slots", "label"])

    rows = (labelled_sample(documents, labels, "quality", SAMPLE_TEXTS)
            .mapInArrow(read, "slots binary, label int")
            .orderBy(F.xxhash64("slots"), "label").toArrow())
    return SubwordClassifier([np.frombuffer(s.as_py(), np.int32) for s in rows["slots"]],
                             rows["label"].to_numpy())


def score_quality(documents: DataFrame, model: SubwordClassifier,
                  column: str = "quality") -> DataFrame:
    """All rows and columns of `documents` with a score from 0 to 1 for each text.

    The score looks at `text` alone. A null text counts as empty. A column that has the name of
    the new one is replaced.
    """
    documents = documents.drop(column)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.append_column(column, pa.array(shared.value.score(batch.column("text"))))

    return documents.mapInArrow(run, documents.select("*", F.lit(0.0).alias(column)).schema)
