"""Benchmark passages found in documents, against a direct comparison of every window."""

import random
import re

from cardlens.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        n = min(window, len(own))
        wanted = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in wanted:
                hit.update(range(i, i + n))
                found.add(item)
    return len(doc), len(hit), sorted(found)


def test_matches_window_by_window_comparison(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "Été", "x1", "run", "go", "a", "b"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(str(i), text(rng.choice([2, 4, 9, 10, 11, 14, 30]))) for i in range(25)]
    items += [("25", None), ("26", ""), ("27", "?!"), ("3", items[3][1])]
    docs = [(i, text(rng.choice([0, 1, 9, 10, 40, 300]))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, items[6][1].upper().replace(" ", ", ")), (62, "x1"),
             (None, "lone " + items[8][1]), (63, text(20000))]
    frame = spark.createDataFrame([(i, t, "1") for i, t in docs],
                                  "doc_id long, text string, item_id string").repartition(3)
    got = benchmark_overlap(frame, spark.createDataFrame(items, "item_id string, text string"))
    got = sorted((str(r.doc_id), r.n_words, sum(s.end - s.start for s in r.spans), r["items"])
                 for r in got.collect())
    assert got == sorted((str(i), *expected(t, items)) for i, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    row, = benchmark_overlap(docs, items).collect()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])
    assert benchmark_overlap(docs.limit(0), items).count() == 0
