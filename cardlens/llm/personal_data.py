"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns find plain cases. They miss numbers that stand right beside others, numbers in
national or unusual formats, and addresses that are spelled out. So a generator proposes every
stretch of digit groups in a text that could be a number, overlapping ones too, and whatever reads
like a spelled-out address. Boosted trees score the proposals by format and context, and those above
a threshold set for each kind are kept, the best first.

The trees learn from the plain cases of all texts, at most a fixed number of different ones of each
kind, and from invented ones where a kind is rare. These are put side by side or written in other
formats, which gives texts whose true parts are known. Proposals in ordinary text are the
counterexamples, unless they have a format that personal data is written in.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.boosting import BoostedTrees
from cardlens.llm.tables import stored
from cardlens.llm.textarrays import text_slices

KINDS = ("email", "ip", "card", "phone")
#: Different plain cases of each kind that the trees learn from, at most, and the runs made of them.
TRAINING_CASES = 3_000
TRAINING_RUNS = 3_000
#: Invented cases make up for a kind with fewer plain ones.
LEAST_CASES = 200
#: Share of right choices that the threshold of each kind must reach on runs held back.
PRECISION = 0.99

_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_EMAIL_RUN = re.compile(r"[A-Za-z0-9._%+@-]*")
_EMAIL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+@-")
# Possessive, and tried only at the first digit of a run, so that long runs cost linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUP = re.compile(r"\+?\(?([0-9]+)")
_RUN = re.compile(r"\+?\(?[0-9]++(?:[^\w\n]{1,3}+[0-9]++)++|[0-9]{10,}+")
_SPELLED = re.compile(
    r"(?<![\w.%+-])([A-Za-z0-9._%+-]{1,64}+)(\s?[\[({<]\s?(?:at|@)\s?[\])}>]\s?|\sat\s|\s?@\s?)"
    r"([A-Za-z0-9-]{1,63}+(?:(?:\s?[\[({<]\s?(?:dot|\.)\s?[\])}>]\s?|\sdot\s|\s\.\s|\.)"
    r"[A-Za-z0-9-]{1,63}+){1,5})", re.I)
#: Ways to write the @ and the dots of an address, and the groups of a phone or card number.
_AT_DOT = ((" at ", " dot "), (" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", " (dot) "),
           ("(at)", "(dot)"), (" (at) ", "."), ("(at)", "."), ("[at]", "."), (" [at] ", "."),
           (" AT ", " DOT "), (" @ ", "."), (" @ ", " . "))
_PHONES = ("(999) 999-9999", "(999) 999 9999", "999-999-9999", "999.999.9999", "999 999 9999",
           "1-999-999-9999", "099 9999 9999", "0999 9999999", "0999/9999999", "099-9999-9999",
           "09 99 99 99 99", "0049 99 99999999", "(099) 9999 9999", "09999 999999")
_CARD_SEPARATORS = (".", "/", " - ", "  ", "_", " ", "-")
_CONTEXT = re.compile(r"card|visa|tel|phone|call|fax|mobil|ip|host|server", re.I)
_SPAN = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) < 4 and int(p or 0) < 256 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """A name, an @ and a host, looked for only in the runs of their characters around an @."""
    at = text.find("@")
    while at >= 0:
        start = at
        while start and text[start - 1] in _EMAIL_CHARACTERS:
            start -= 1
        end = _EMAIL_RUN.match(text, at).end()
        while 0 <= at < end:
            # The name begins after the last address or @.
            start = max(start, text.rfind("@", start, at) + 1)
            host = _HOST.match(text, at + 1, end)
            if host and start < at:
                yield Span("email", start, host.end())
                start = host.end()
            at = text.find("@", at + 1)


def plain_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """The strict patterns' spans by start and kind, and the runs that matched but failed."""
    found, failed = list(_emails(text)), []
    for kind, pattern, check in (("ip", _IP, _is_ip), ("card", _CARD, _is_card),
                                 ("phone", _PHONE, _is_phone)):
        for match in pattern.finditer(text):
            if check(match[0]):
                found.append(Span(kind, *match.span()))
            elif match.end() - match.start() > 14:
                failed.append(match.span())
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind))), failed


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Every stretch of whole digit groups with 4 to 19 digits, once for each possible kind.

    A number whose check digit is wrong is no card number in any format.
    """
    groups = [(*m.span(), m.end() - m.start(1)) for m in _GROUP.finditer(text, start, end)]
    for i, (first, *_) in enumerate(groups):
        digits = 0
        for n, (_, high, size) in enumerate(groups[i:i + 19], 1):
            digits += size
            if digits > 19:
                break
            if n == 4:
                parts = re.split("[^0-9]+", text[first:high])
                if text.count(".", first, high) == 3 and _is_ip(".".join(parts)):
                    yield Span("ip", first, high)
            if digits >= 14 and text[first] not in "+(" and _luhn(_digits(text[first:high])):
                yield Span("card", first, high)
            if 10 <= digits <= 15:
                yield Span("phone", first, high)


def _proposals(text: str, runs: list[tuple[int, int]] = ()) -> list[Span]:
    """All that could be personal data in the text; `runs` are looked through for numbers too."""
    runs = [*runs, *(m.span() for m in _RUN.finditer(text))]
    spans = [Span("email", *m.span()) for m in _SPELLED.finditer(text)]
    return list(dict.fromkeys(spans + [s for run in runs for s in _numbers(text, *run)]))


def _apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that overlap none of `taken`, which come in order of their start."""
    starts, reach = [t.start for t in taken], [0, *accumulate((t.end for t in taken), max)]
    return [s for s in spans if reach[bisect_left(starts, s.end)] <= s.start]


def _format(text: str, span: Span) -> tuple:
    """What is left of a proposal without its own letters and digits, and whether it stands alone."""
    part = text[span.start:span.end]
    if span.kind == "email":
        return tuple(re.findall(r"\W*\b(?:at|dot)\b\W*|\W+", part[len(_SPELLED.fullmatch(part)[1]):].lower()))
    beside = text[max(0, span.start - 1):span.start] + text[span.end:span.end + 1]
    return re.sub("[0-9]", "9", part), any(map(str.isalnum, beside))


def _features(text: str, span: Span) -> list[int]:
    part = text[span.start:span.end]
    before, after = text[max(0, span.start - 3):span.start], text[span.end:span.end + 3]
    signs = [part.count(c) for c in "+ .-()/_[]"]
    beside = [before[-1:].isalnum(), after[:1].isalnum(), bool(re.search("[0-9]", before)),
              bool(re.search("[0-9]", after))]
    if span.kind == "email":
        name, at, host = _SPELLED.fullmatch(part).groups()
        dots = len(re.findall(r"\bdot\b", host, re.I))
        return [0, len(at), "@" in at, dots, len(re.findall(r"[\w-]+", host)) - dots,
                len(re.findall("[A-Za-z0-9-]*$", host)[0]), len(name), not name.isalpha(),
                *signs, *beside, 0]
    sizes = [len(g) for g in re.findall("[0-9]+", part)]
    words = _CONTEXT.findall(text[max(0, span.start - 24):span.start])
    return [KINDS.index(span.kind), sum(sizes), len(sizes), min(sizes), max(sizes), sizes[0],
            sizes[-1], _luhn(_digits(part)), *signs, *beside, len(words)]


def _invented(kind: str, choose: random.Random) -> str:
    """A plain case of the kind that belongs to nobody in particular."""
    def some(characters: str, n: int) -> str:
        return "".join(choose.choices(characters, k=n))

    letters = "abcdefghijklmnopqrstuvwxyz"
    if kind == "email":
        return (some(letters, choose.randint(2, 9)) + choose.choice(("", ".", "_", "7"))
                + some(letters, choose.randint(1, 9)) + "@" + some(letters, choose.randint(3, 12))
                + choose.choice((".com", ".org", ".net", ".de", ".co.uk")))
    if kind == "ip":
        return ".".join(str(choose.randrange(256)) for _ in range(4))
    if kind == "card":
        body = choose.choice("3456") + some("0123456789", 14)
        return next(body + d for d in "0123456789" if _luhn(body + d))
    return f"+{choose.randint(1, 99)} {some('123456789', 3)} {some('0123456789', 3)} {some('0123456789', 4)}"


def _rewritten(kind: str, own: str, choose: random.Random) -> str:
    """The plain case in a format that the strict patterns do not know."""
    if kind == "email":
        at, dot = choose.choice(_AT_DOT)
        name, host = own.split("@", 1)
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return own.replace(".", choose.choice(("[.]", " . ", "(.)")))
    digits = _digits(own)
    if kind == "card":
        return choose.choice(_CARD_SEPARATORS).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    rest = iter(digits[::-1] * 2)
    return "".join(next(rest) if c == "9" else c for c in choose.choice(_PHONES))


class SpanModel:
    """Scores proposals; fitted on plain spans put side by side or rewritten, and ordinary text."""

    def __init__(self, cases: list[tuple[str, str]], ordinary: list[str], seed: int = 11):
        """`cases` has kind and text of plain spans, `ordinary` has text around other proposals."""
        choose = random.Random(seed)
        of = {k: [own for kind, own in cases if kind == k] for k in KINDS}
        for kind, own in of.items():
            own += [_invented(kind, choose) for _ in range(LEAST_CASES - len(own))]
        rows, labels, kinds, held, formats = [], [], [], [], set()

        def learn(text: str, truth: set[Span], i: int) -> None:
            for span in _proposals(text, [(0, len(text))] if truth else []):
                if not truth and (span.kind, _format(text, span)) in formats:
                    continue
                if span in truth:
                    formats.add((span.kind, _format(text, span)))
                rows.append(_features(text, span))
                labels.append(span in truth)
                kinds.append(span.kind)
                held.append(i % 4 == 0)

        for i in range(TRAINING_RUNS):
            text, truth = "", set()
            for _ in range(choose.randint(1, 3)):
                kind = choose.choice(KINDS[1:])
                own = choose.choice(of[kind])
                text += choose.choice((" ", " ", "-", "  ")) if text else ""
                truth.add(Span(kind, len(text), len(text) + len(own)))
                text += own
            learn(text, truth, i)
            kind = choose.choice(KINDS)
            own = _rewritten(kind, choose.choice(of[kind]), choose)
            text = choose.choice(("", "to: ", "call ", "; ", "(")) + own
            learn(text + choose.choice(("", ".", ", or", " now")),
                  {Span(kind, len(text) - len(own), len(text))}, i)
        # Hosts named in a sentence and digits within a token are not personal.
        ordinary = list(ordinary)
        for _ in range(LEAST_CASES):
            name, host = _invented("email", choose).split("@")
            digits = _digits(_invented(choose.choice(("card", "phone")), choose))
            before, after = choose.choice((("", "e"), ("c", ""), ("a", "f")))
            ordinary += [f"{name} at {host}", f" {before}{digits}{after}{digits[:3]} "
                         if after else f" {before}{digits} "]
        for i, text in enumerate(ordinary):
            learn(text, set(), i)
        rows, labels, kinds, held = map(np.array, (rows, labels, kinds, held))
        self._trees = BoostedTrees(rows[~held], labels[~held].astype(float))
        scores = self._trees.predict(rows)
        self._least = {k: self._threshold(scores[held & (kinds == k)], labels[held & (kinds == k)])
                       for k in KINDS}

    @staticmethod
    def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
        """The lowest score from which on the chosen spans are right often enough."""
        order = np.argsort(-scores, kind="stable")
        right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= PRECISION)
        return max(0.5, float(scores[order[good[-1]]])) if len(good) else 2.0

    def choose(self, text: str, runs: list[tuple[int, int]], taken: list[Span]) -> list[Span]:
        """The best proposals that overlap neither each other nor `taken`."""
        spans = _apart(_proposals(text, runs), taken)
        if not spans:
            return []
        scores = self._trees.predict(np.array([_features(text, s) for s in spans]))
        used = set()
        chosen = []
        for i in np.argsort(-scores, kind="stable"):
            span = spans[i]
            if scores[i] >= self._least[span.kind] and used.isdisjoint(range(*span[1:])):
                used.update(range(*span[1:]))
                chosen.append(span)
        return chosen


def _spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    plain, failed = plain_spans(text)
    return plain, model.choose(text, failed, plain)


def fit_model(documents: DataFrame) -> SpanModel:
    """Learns from the plain spans of all documents and from the text around other proposals."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = set()
            for text in filter(None, batch.column("text").to_pylist()):
                plain, _ = plain_spans(text)
                found.update((s.kind, text[s.start:s.end]) for s in plain)
                found.update(("", text[max(0, s.start - 24):s.end + 3])
                             for s in _apart(_proposals(text), plain))
            yield pa.record_batch([pa.array([f[i] for f in found], pa.string())
                                   for i in (0, 1)], ["kind", "part"])

    parts = stored(documents.select("text").mapInArrow(read, "kind string, part string")
                   .distinct(), "plain-cases")
    # The order is that of a hash, so the choice is random but the same each time.
    chosen = [(r.kind, r.part) for kind in (*KINDS, "") for r in parts.where(F.col("kind") == kind)
              .orderBy(F.xxhash64("part"), "part").limit(TRAINING_CASES).collect()]
    return SpanModel([c for c in chosen if c[0]], [part for kind, part in chosen if not kind])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every text: doc_id, `plain` and `added` spans in code points.

    `plain` has the strict patterns' spans, `added` those that the trees chose, each by start.
    Takes doc_id and text; other columns are ignored, and repeated rows get a row each. A null
    text counts as empty and has no spans.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_model(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        for batch in text_slices(batches):
            found = [_spans(text or "", shared.value) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [batch.column("doc_id")] + [pa.array([[s._asdict() for s in sorted(f[i], key=lambda s: s.start)]
                                                      for f in found], kind) for i in (0, 1)],
                ["doc_id", "plain", "added"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, plain {_SPAN}, added {_SPAN}")


def redact(documents: DataFrame) -> DataFrame:
    """The documents with each span of personal data in `text` replaced by its kind in brackets.

    Keeps all columns and rows; a null text stays null.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_model(documents))

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        out, end = [], 0
        for span in sorted((s for part in _spans(text, shared.value) for s in part),
                           key=lambda s: (s.start, -s.end)):
            if span.end > end:
                out += [text[end:span.start], f"[{span.kind.upper()}]"] if span.start >= end else []
                end = span.end
        return "".join([*out, text[end:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = pa.array(map(clean, batch.column("text").to_pylist()), pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return documents.mapInArrow(run, documents.schema)
