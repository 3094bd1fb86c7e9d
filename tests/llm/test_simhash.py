"""SimHash groups against fingerprints made with plain loops and a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cardlens.llm import simhash
from cardlens.llm.simhash import near_copies


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Least id of each row's group, from a comparison of all pairs."""
    least = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_equals_all_pairs_on_texts(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["Ab", "é", "c,", "Über", "zz", "K"]) + str(rng.randrange(40))
    texts = ["", None, " \t\n", "one", "one two", "ONE  two", "one two three four", "one\x0btwo",
             "a b c", " x y"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 80, 300]))]
        texts += [" ".join(base), "\n".join(base) + " "]
        for edits in (1, 1, 2, 5):
            for _ in range(edits):
                base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base))
    texts.append(" ".join(word() for _ in range(100_000)))
    prints = [(i, fingerprint(t)) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                  "doc_id long, text string, fingerprint int").repartition(3)
    got = near_copies(frame).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == dict(prints)
    assert {r.doc_id: r.component_id for r in got} == components(prints)


@pytest.mark.parametrize("known", [8, 12])
def test_finds_every_pair_in_a_dense_group(spark, known):
    """So many close fingerprints that their variants are dealt out again by more bits."""
    rng = np.random.default_rng(known)
    centre, far = (int(x) for x in rng.integers(0, 2**63, 2))
    own = {centre}
    while len(own) < 600:
        own.add(int(rng.choice(list(own)[:50])) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4))))
    own |= {far, far ^ 0b11111, far ^ 0b1111 << 60, 0}
    prints = [(i, p) for i, p in enumerate(sorted(own))]
    place = {p: i for i, p in prints}
    values = np.array([p for _, p in prints], np.uint64)
    left = np.full(len(values), simhash.HALF, np.int8)
    rows, changes, leading = simhash._deal(values, left, 0, known)
    found = []
    for lead in np.unique(leading):
        mine = leading == lead
        found += list(simhash._meet(values[rows[mine]], changes[mine], known))
    one, two = simhash._forest(*map(np.concatenate, zip(*found)))
    least = {i: i for i, _ in prints}
    for a, b in sorted(zip(one.tolist(), two.tolist())):
        least[place[b]] = place[a]
    assert least == components(prints)


def test_empty_table_and_null_ids(spark):
    frame = spark.createDataFrame([(None, "a b"), (None, "A  b"), (7, "")], "doc_id long, text string")
    got = near_copies(frame).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [
        ("7", "7"), ("None", "None"), ("None", "None")]
    assert near_copies(frame.limit(0)).count() == 0
