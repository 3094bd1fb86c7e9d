"""Toxicity scores from a convolutional text classifier.

Each word is the sum of three learned vectors: that of the word and those of its first four and
six bytes, which inflected forms of a stem share. All are found by hash. Filters of several
widths run over the words of a text, each keeps its highest answer, and a last layer turns these
into a score. The network is trained in numpy on a bounded sample of labelled texts; texts held
back from it set a threshold for each language, told by its function words, and scores are moved
so that this threshold is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.labelled import labelled_sample
from cardlens.llm.textarrays import (
    LOWER, WORD, prefix_sums, span_hashes, text_slices, utf8, word_spans)

#: Labelled texts that the network learns from, half of each class, and texts it is shown in all,
#: each at least four times.
SAMPLE_TEXTS = 8_000
SHOWN_TEXTS = 16_000
SLOTS = 1 << 18
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
RATE = 0.05
#: Weight of a word's odds in its first vector.
START = 0.2
#: A clean text taken for toxic weighs as much as so many toxic ones that are missed.
FALSE_ALARM = 4
#: A language needs so many held-back texts of each class for a threshold of its own.
LEAST_TEXTS = 20

#: Frequent function words that tell four languages apart; other texts share one threshold.
FUNCTION_WORDS = {
    "de": "der die und das ist nicht mit ein eine den",
    "en": "the of and to is that for was with it",
    "es": "el los que y las por una con del se",
    "fr": "le les et des est dans une pour du qui",
}
_PAD = max(WIDTHS) - 1


def _hash_words(words: str) -> np.ndarray:
    data, offsets = utf8(pa.array([words]))
    starts, ends, _ = word_spans(data, offsets, WORD)
    return np.sort(span_hashes(prefix_sums(data), starts, ends))


class Words:
    """The words of some texts: slots of their three vectors, bounds and language of each text."""

    def __init__(self, column: pa.Array):
        data, offsets = utf8(column)
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets, WORD)
        sums = prefix_sums(data)
        whole = span_hashes(sums, starts, ends)
        parts = [whole, *(span_hashes(sums, starts, np.minimum(ends, starts + n)) for n in (4, 6))]
        self.slots = (np.stack(parts, 1) >> np.uint64(46)).astype(np.int32)
        self.bounds = np.searchsorted(rows, np.arange(len(column) + 1))
        counts = [np.bincount(rows[np.isin(whole, _hash_words(w))], minlength=len(column))
                  for w in FUNCTION_WORDS.values()]
        self.language = np.where(np.max(counts, 0) > 0, np.argmax(counts, 0),
                                 len(FUNCTION_WORDS))


class ConvolutionalClassifier:
    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, languages: np.ndarray,
                 seed: int = 7):
        """`texts` has the word slots of each text."""
        rng = np.random.default_rng(seed)
        self.vectors = rng.normal(0, 0.01, (SLOTS, SIZE)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.biases = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.out = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.base = np.float32(0)
        self.shifts = np.zeros(len(FUNCTION_WORDS) + 1, np.float32)
        held = np.arange(len(texts)) % 5 == 0
        self._train([texts[i] for i in np.flatnonzero(~held)], labels[~held], rng)
        scores = np.array([self._answers(t)[0] @ self.out + self.base for t in texts
                           ])[held] if held.any() else np.zeros(0)
        common = self._threshold(scores, labels[held])
        for language in range(len(self.shifts)):
            own = languages[held] == language
            enough = min(np.bincount(labels[held][own], minlength=2)) >= LEAST_TEXTS
            self.shifts[language] = (self._threshold(scores[own], labels[held][own]) if enough
                                     else common)

    def _windows(self, slots: np.ndarray) -> np.ndarray:
        """Vectors of the words of one text with zeros after them."""
        words = np.zeros((max(1, len(slots)) + _PAD, SIZE), np.float32)
        words[:len(slots)] = self.vectors[slots].sum(1)
        return words

    def _answers(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Highest answer of every filter, where it was, and the word vectors."""
        words = self._windows(slots)
        count = len(words) - _PAD
        best, where = [], []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases):
            made = sum(words[i:i + count] @ filters[i * SIZE:(i + 1) * SIZE]
                       for i in range(width)) + bias
            at = made.argmax(0)
            best.append(np.maximum(made[at, np.arange(FILTERS)], 0))
            where.append(at)
        return np.concatenate(best), np.stack(where), words

    def _train(self, texts: list[np.ndarray], labels: np.ndarray, rng) -> None:
        """One text at a time; steps shrink with the squared gradients seen so far.

        The first number of a vector starts from the odds of finding its word in toxic texts, so
        that the filters look at telling words from the beginning.
        """
        for slot_of in range(3):
            found = [np.zeros(SLOTS), np.zeros(SLOTS)]
            for text, label in zip(texts, labels):
                found[label][np.unique(text[:, slot_of])] += 1
            odds = np.log((found[1] + 0.5) / (found[0] + 0.5)
                          * (len(texts) - labels.sum() + 1) / (labels.sum() + 1))
            self.vectors[:, 0] += np.where(found[0] + found[1] > 0, START * odds, 0)
        seen = {name: np.full_like(x, 1e-2) for name, x in
                [("vectors", self.vectors), ("out", self.out), ("biases", self.biases),
                 *enumerate(self.filters)]}

        def step(values: np.ndarray, squares: np.ndarray, at, gradient: np.ndarray) -> None:
            squares[at] += gradient**2
            values[at] -= RATE * gradient / np.sqrt(squares[at])

        for _ in range(max(4, SHOWN_TEXTS // max(1, len(texts)))):
            for i in rng.permutation(len(texts)):
                best, where, words = self._answers(texts[i])
                wrong = 1 / (1 + np.exp(-(best @ self.out + self.base))) - labels[i]
                inner = (wrong * self.out * (best > 0)).reshape(len(WIDTHS), FILTERS)
                step(self.out, seen["out"], slice(None), wrong * best)
                self.base -= np.float32(0.01 * wrong)
                moved = np.zeros_like(words)
                for k, width in enumerate(WIDTHS):
                    near = where[k][:, None] + np.arange(width)
                    taken = words[near].reshape(FILTERS, -1)
                    np.add.at(moved, near, (inner[k][:, None] * self.filters[k].T)
                              .reshape(FILTERS, width, SIZE))
                    step(self.filters[k], seen[k], slice(None), (inner[k][:, None] * taken).T)
                step(self.biases, seen["biases"], slice(None), inner)
                touched = np.flatnonzero(moved[:len(texts[i])].any(1))
                if len(touched):
                    for part in texts[i][touched].T:
                        step(self.vectors, seen["vectors"], part, moved[touched])

    @staticmethod
    def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
        """The score with the fewest texts on the wrong side, and of such scores that nearest 0.

        A clean text above it counts as much as FALSE_ALARM toxic ones below.
        """
        scores, labels = np.concatenate([[-30, 30], scores]), np.concatenate([[0, 1], labels])
        order = np.argsort(scores)
        scores, labels = scores[order], labels[order]
        missed = np.cumsum(labels) / labels.sum()
        alarms = 1 - np.cumsum(1 - labels) / (1 - labels).sum()
        wrong = (missed + FALSE_ALARM * alarms)[:-1]
        cuts = np.clip(0, scores[:-1] + 0.1 * np.diff(scores), scores[1:] - 0.1 * np.diff(scores))
        best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
        return float(cuts[best[np.abs(cuts[best]).argmin()]])

    def score(self, words: Words) -> np.ndarray:
        """The score of each text; an empty one is scored like a text of blanks."""
        sizes = np.maximum(np.diff(words.bounds), 1)
        begins = np.concatenate([[0], np.cumsum(sizes + _PAD)])
        rows = np.repeat(np.arange(len(sizes)), np.diff(words.bounds))
        vectors = np.zeros((begins[-1] + _PAD, SIZE), np.float32)
        at = np.arange(len(rows)) - words.bounds[rows] + begins[rows]
        vectors[at] = sum(self.vectors[part] for part in words.slots.T)
        # Answers in the blanks after a text are left out.
        edges = np.stack([begins[:-1], begins[:-1] + sizes], 1).ravel()
        best = []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases):
            made = sum(vectors[i:i + begins[-1]] @ filters[i * SIZE:(i + 1) * SIZE]
                       for i in range(width))
            best.append(np.maximum(np.maximum.reduceat(made, edges)[::2] + bias, 0))
        raw = np.concatenate(best, 1) @ self.out + self.base - self.shifts[words.language]
        return 1 / (1 + np.exp(-raw.astype(np.float64)))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ConvolutionalClassifier:
    """Trains on at most about SAMPLE_TEXTS texts whose doc_id has a 0/1 value in `toxic`.

    Without any labelled text the classifier is untrained and knows no toxic one.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words(batch.column("text"))
            slots = [words.slots[a:b].tobytes() for a, b in zip(words.bounds, words.bounds[1:])]
            yield pa.record_batch([pa.array(slots, pa.binary()), pa.array(words.language),
                                   batch.column("label").cast(pa.int32())],
                                  ["slots", "language", "label"])

    rows = (labelled_sample(documents, labels, "toxic", SAMPLE_TEXTS)
            .mapInArrow(read, "slots binary, language long, label int")
            .orderBy(F.xxhash64("slots"), "label").toArrow())
    texts = [np.frombuffer(s.as_py(), np.int32).reshape(-1, 3) for s in rows["slots"]]
    return ConvolutionalClassifier(texts, rows["label"].to_numpy(), rows["language"].to_numpy())


def score_toxicity(documents: DataFrame, model: ConvolutionalClassifier,
                   column: str = "toxicity") -> DataFrame:
    """All rows and columns of `documents` with a score from 0 to 1 for each text.

    The score looks at `text` alone. A null text counts as empty. A column that has the name of
    the new one is replaced.
    """
    documents = documents.drop(column)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = shared.value.score(Words(batch.column("text")))
            yield batch.append_column(column, pa.array(scores))

    schema = documents.select("*", F.lit(0.0).alias(column)).schema
    return documents.mapInArrow(run, schema)
