"""The trie of conversations against one made of nested loops. All turns are made up for the test."""

import hashlib
import random

import pytest

from cardlens.llm.conversation_trie import BLOCK, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, name string"


def expected(conversations):
    """{conv_id: [(role, text), ...]} -> rows of the trie."""
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    children = {}
    for path in nodes:
        if path:
            children.setdefault(path[:-1], []).append(path)

    def below(path):
        return [path] + [p for c in children.get(path, []) for p in below(c)]

    rows = []
    for path, members in nodes.items():
        under = below(path)
        ends = ",".join(str(c) for c in sorted(c for c in members if len(conversations[c]) == len(path)))
        rows.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                     len(children.get(path, [])), sum(p not in children for p in under),
                     sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in under if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(conversations, rng):
    rows = [(c, i, r or None, t or None, "x", None)
            for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [1, 2, 7, 64, BLOCK])
def test_equals_plain_loops(spark, block):
    rng = random.Random(block)
    turn = lambda: (rng.choice(["user", ""]), rng.choice(["", "a", "é" * 3, "long text"]))
    conversations = {c: [turn() for _ in range(rng.randrange(5))] for c in range(0, 160, 2)}
    conversations |= {c: [("user", "the same"), ("", "for all"), ("user", "of these")]
                      for c in range(-41, 60, 2)}
    conversations[1001] = [("user", "the same")] + [turn() for _ in range(60)]
    frame = spark.createDataFrame(rows_of(conversations, rng) + [(None, 0, "user", "x", "", "")],
                                  SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(frame, ids, block).collect()
    assert sorted(map(tuple, got), key=str) == expected(conversations)


def test_order_of_turns(spark):
    rows = [(1, 2, "b", "2"), (1, None, "a", "0"), (1, -1, None, "1"), (2, 5, "a", "0")]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == expected(
        {1: [("a", "0"), ("", "1"), ("b", "2")], 2: [("a", "0")]})


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
