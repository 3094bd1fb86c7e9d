"""Near-duplicate classes against a comparison of all pairs of texts made up for the test."""

import random
import re

import pytest

from cardlens.llm import near_duplicates as module
from cardlens.llm.near_duplicates import components, least_agreements, near_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def grams(text):
    words = [w.lower() for w in WORD.findall(text)]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words) or text}


def classes(rows):
    """Least id of each row's group of texts linked by a Jaccard similarity of 0.8."""
    sets, root = [grams(t or "") for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, least[find(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("small_bucket, block", [(3, 7), (module.SMALL_BUCKET, module.BUCKET_BLOCK)])
def test_equals_all_pairs(spark, monkeypatch, small_bucket, block):
    monkeypatch.setattr(module, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(module, "BUCKET_BLOCK", block)
    rng = random.Random(6)
    text = lambda n: [rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randrange(30))
                      for _ in range(n)]
    rows = []
    for size, length, edits in ((40, 400, 4), (25, 200, 6), (3, 60, 1), (2, 500, 8), (30, 90, 0)):
        base = text(length)
        for _ in range(size):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(length)] = "edit" + str(rng.randrange(1000))
            rows.append(" ".join(own))
    drifting = text(300)
    for _ in range(50):  # the last version is similar to the first only through others
        drifting[rng.randrange(300)] = "edit" + str(rng.randrange(1000))
        rows.append(" ".join(drifting))
    common = " ".join(text(60))
    rows += [common + " " + " ".join(text(100)) for _ in range(40)]
    rows += [" ".join(text(rng.randint(5, 300))) for _ in range(60)]
    rows += ["", None, "!!", "!!", "??", "one two", "One, two!", "one three", "x y z u v", "X-y z u v"]
    rng.shuffle(rows)
    rows = list(enumerate(rows)) + [(5, rows[9]), (500, " ".join(text(40_000)))]
    frame = spark.createDataFrame([(i, t, i) for i, t in rows],
                                  "doc_id long, text string, node long").repartition(4)
    got = near_duplicates(frame).collect()
    assert sorted((r.doc_id, r.class_id) for r in got) == classes(rows)


@pytest.mark.parametrize("size, block", [(32, 256), (33, 256), (90, 20)])
def test_links_are_all_similar_texts(spark, monkeypatch, size, block):
    monkeypatch.setattr(module, "BLOCK_TEXTS", block)
    rng = random.Random(size)
    base, rows = [f"word{rng.randrange(900)}" for _ in range(200)], []
    for i in range(size):  # some pairs are a little less similar than needed
        own = list(base)
        for _ in range(rng.randint(1, 4)):
            own[rng.randrange(200)] = f"edit{i}"
        rows.append((i, " ".join(own)))
    rows += [(size, rows[0][1]), (size + 1, "two of a kind " * 9 + "a"), (size + 2, "two of a kind " * 9),
             (size + 3, "alone")]
    texts = {t: grams(t) for _, t in rows}
    expected = {i: sum(len(texts[t] & g) >= 0.8 * len(texts[t] | g) for g in texts.values()) - 1
                for i, t in rows}
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == expected


def test_empty_table_and_null_ids(spark):
    frame = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c d")],
                                  "doc_id long, text string")
    got = near_duplicates(frame).collect()
    assert sorted((str(r.doc_id), str(r.class_id), r.n_links) for r in got) == [
        ("3", "3", 0), ("None", "None", 0), ("None", "None", 0)]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(-5, -9)],
                                  "one long, two long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, -5: -9}


def test_fewer_agreements_are_needed_early_on():
    needed = least_agreements()
    assert needed[16] < 0.5 * 16 and 0.5 * 128 < needed[128] < 0.8 * 128
