"""Text scores against counts made in plain Python, and laws of the suffix tree."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardlens.llm import suffix_tree_lm
from cardlens.llm.suffix_tree_lm import (
    DEPTH, DISCOUNT, DIVERGENCE, LEAST, _tokens, add_up, count_tokens, fit_tree, score_texts)
from cardlens.llm.textarrays import gram_hashes


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def test_counts_base_and_held_out_gain(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "FREQUENT_TOKENS", 40)
    rng = random.Random(9)
    word = lambda: "".join(rng.choice(["ba", "do", "ke", "lu", "Mi", "né"]) for _ in range(rng.randint(1, 5)))
    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 60)))) for i in range(400)]
    rows += [(400, None), (401, ""), (401, "\x00 a\x0bb\x85c"), (None, "bado"), (402, "x" * 70_000)]
    frame = spark.createDataFrame([(i, t, 0.5) for i, t in rows],
                                  "doc_id long, text string, score double").repartition(3)
    training = F.col("doc_id") % 5 != 0
    count = Counter(t for i, x in rows if i is not None and i % 5 for t in tokens(x))
    total, kinds = sum(count.values()), len(count)
    expect = sorted((str(i), len(tokens(x)), sum(count[t] > 0 for t in tokens(x)), total, round(sum(
        math.log10((count[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens(x)), 6))
        for i, x in rows)
    got = score_texts(frame, training).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in got) == expect
    held = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0 and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(math.isfinite(r.score) and r.score <= 0 for r in got)


def test_next_tokens_are_a_distribution_and_follow_context(spark):
    rng = random.Random(1)
    text = lambda: " ".join(rng.choice(["a b", "c d", "e"]) for _ in range(30))
    frame = spark.createDataFrame([(text(),) for _ in range(200)], "text string")
    counted = count_tokens(frame, F.lit(True))
    total = counted.agg(F.sum("count")).first()[0]
    known = {r.hash: r.count_ / total for r in counted.withColumnRenamed("count", "count_").collect()}
    runs, states = ({r.hash: r.score for r in part.collect()} for part in fit_tree(
        frame, F.lit(True), counted.withColumn("chance", F.col("count") / total)))
    names = dict(zip("abcde.", _tokens(pa.array(["a b c d e"]))[-1]))

    def key(run):
        hashes = np.array([names[x] for x in run], np.uint64)
        own = hashes if len(run) == 1 else gram_hashes(hashes, np.zeros(len(run)), len(run))[0]
        return int(own[:1].view(np.int64)[0])

    def chance(context, token):
        score = math.log10(known[key(token)])
        for suffix in (context[i:] for i in range(len(context)) if key(context[i:]) in states):
            score += states[key(suffix)] + runs.get(key(suffix + token), 0)
        return 10 ** score

    for context in ("", "a", "ab", "ca", ".", ".a", "bcd", "eee", "ace"):
        assert abs(sum(chance(context, token) for token in names) - 1) < 1e-9
    assert chance("a", "b") > 0.95


def test_scores_are_those_of_a_tree_in_plain_python(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "FREQUENT_TOKENS", 100)
    monkeypatch.setattr(suffix_tree_lm, "_GROUPED", 1_000)
    rng = random.Random(4)
    phrases = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randint(1, 6)))
               for _ in range(800)]
    rows = [(i, " ".join(phrases[int(800 * rng.random() ** 1.5)] for _ in range(rng.randint(0, 60))))
            for i in range(500)]
    rows += [(500, None), (501, "")] + [
        (i, f"rare{i // 2} p b c x q b c y rare{i}") for i in range(502, 540)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.score for r in score_texts(frame, F.col("doc_id") % 5 != 0).collect()}

    count = Counter()
    for i, text in rows:
        if i % 5:
            row = [None, *tokens(text)]
            count.update((x,) for x in row[1:])
            count.update(tuple(row[j:j + n]) for n in range(2, DEPTH + 2)
                         for j in range(len(row) - n + 1))
    single = [n for run, n in count.items() if len(run) == 1]
    total, once, twice = sum(single), single.count(1), single.count(2)
    discount = min(0.9, max(0.1, once / (once + 2 * twice)))
    followers, states = {}, {}
    for run, n in count.items():
        if len(run) > 1 and n >= LEAST:
            followers.setdefault(run[:-1], []).append(run[-1])

    def chance(context, token):
        if not context:
            return (count[token,] - discount if count[token,] else discount * len(single)) / total
        below = chance(context[1:], token)
        if context not in states:
            return below
        n = count[context + (token,)]
        return (n - DISCOUNT if n >= LEAST else 0) / count[context] + states[context] * below

    for context in sorted(followers, key=len):
        seen = [(count[context + (t,)], chance(context[1:], t)) for t in followers[context]]
        rest = count[context] - sum(n for n, _ in seen)
        gain = sum(n * math.log(n / count[context] / p) for n, p in seen)
        if rest:
            gain += rest * math.log(rest / count[context] / (1 - sum(p for _, p in seen)))
        if gain >= DIVERGENCE:
            states[context] = (rest + DISCOUNT * len(seen)) / count[context]
    assert len({len(context) for context in states}) == DEPTH
    assert sum(len(context) == 1 for context in states) > 1000
    for i, text in rows:
        row = [None, *tokens(text)]
        expect = sum(math.log10(chance(tuple(row[max(0, j - DEPTH):j]), row[j]))
                     for j in range(1, len(row)))
        assert math.isclose(got[i], expect, rel_tol=1e-9)


def test_sums_of_rare_hashes_make_no_row_for_each_of_them(spark):
    rng = random.Random(3)
    figures = {rng.getrandbits(64) - 2**63: (i % 2, i / 8, -i / 4) for i in range(300)}
    known = list(figures)
    texts = [(part * 2**33 + i, [rng.choice(known) for _ in range(rng.randint(0, 90))] + [0] * (i % 2))
             for part in (0, 1, 5) for i in range(50)]
    rated = spark.createDataFrame([(h, *f) for h, f in figures.items()],
                                  "hash long, known long, base double, score double")
    added = add_up(spark.createDataFrame(texts, "row long, rare array<long>").repartition(2), rated, 1)
    assert {r.row: tuple(r)[1:] for r in added.collect()} == {
        row: tuple(map(sum, zip(*(figures[h] for h in rare if h)))) for row, rare in texts if any(rare)}
    plan = added._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan


def test_no_rows_and_no_training_rows(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row, = score_texts(frame, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and np.isfinite(row.score)
    assert score_texts(frame.limit(0), F.lit(True)).count() == 0
