"""Repeated passages against a set of all 50-byte strings, and suffix order against sorting."""

import random

import numpy as np
from pyspark.sql import functions as F

from cardlens.llm import repeated_text
from cardlens.llm.repeated_text import common_prefixes, remove_repeats, sort_suffixes


def expected(rows):
    out, seen = [], {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            if doc is not None:
                seen[data[i:i + 50]] = min(doc, seen.get(data[i:i + 50], doc))
    for doc, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 49):
            if doc is not None and seen[data[i:i + 50]] < doc:
                gone.update(range(i, i + 50))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((str(doc), len(data), len(gone), spans,
                    bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(out)


def test_equals_all_windows(spark):
    rng = random.Random(12)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (49, 50, 51, 80, 300)]
    rows = [(i, text(rng.randrange(80)) + rng.choice(shared) + text(rng.randrange(200))
             + rng.choice(shared)[rng.randrange(9):]) for i in range(70)]
    rows += [(70, None), (71, ""), (72, rows[3][1]), (72, rows[3][1]), (72, rows[5][1]),
             (None, rows[8][1]), (73, "a" * 700), (74, "a" * 60), (75, "ab" * 200), (76, "ba" * 90),
             (77, text(3000) + rows[9][1])]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows],
                                  "doc_id long, text string, row string").repartition(4)
    got = sorted((str(r.doc_id), r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans),
                  bytes(r.kept)) for r in remove_repeats(frame).collect())
    assert got == expected(rows)
    assert remove_repeats(frame.limit(0)).count() == 0


def test_line_of_many_documents_with_other_text_beside_it(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "SORTED_PIECES", 100)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line = text(90)
    rows = [(i, text(rng.randrange(60)) + line + text(rng.randrange(60))) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = sorted((str(r.doc_id), r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans),
                  bytes(r.kept)) for r in remove_repeats(frame).collect())
    assert got == expected(rows)
    assert sum(removed >= 90 for _, _, removed, _, _ in got) == 2999


def test_texts_with_a_short_phrase_in_common_are_not_compared(spark):
    rng = random.Random(8)
    text = lambda n: "".join(chr(rng.randrange(33, 127)) for _ in range(n))
    phrase, passage = text(19), text(200)
    rows = [(i, text(60) + phrase + text(60)) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit(0))
    parts = range(repeated_text.ROUNDS)
    assert [repeated_text._shared_pieces(frame, part).count() for part in parts] == [0 for _ in parts]
    same = spark.createDataFrame([(1, passage), (2, passage)], "doc_id long, text string")
    found = [repeated_text._shared_pieces(same.withColumn("row", F.lit(0)), part)
             .agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] for part in parts]
    assert sum(found) == 151 and max(found) < 151


def test_suffix_order_and_prefixes():
    rng = random.Random(3)
    for n in (0, 1, 2, 50, 400):
        text = bytes(rng.choice(b"aabc\xff") for _ in range(n))
        order = sort_suffixes(text, n + 1)
        assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
        wanted = np.array([rng.random() < 0.3 for _ in range(n)], bool)
        assert sort_suffixes(text, n + 1, wanted).tolist() == [i for i in order if wanted[i]]
        for a, b, shared in zip(order, order[1:], common_prefixes(text, order, 9)[1:]):
            k = 0
            while k < 9 and text[a + k:a + k + 1] == text[b + k:b + k + 1] != b"":
                k += 1
            assert shared >= k
