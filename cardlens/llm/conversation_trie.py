"""The trie of shared beginnings of conversations, one row per distinct beginning.

Conversations are sorted by their turns, each turn as a digest of role and text, so all that begin
alike stand together. A block of neighbours is handled at once. From the number of turns that each
shares with the one before it, a sparse table gives the least such number of any range. With it,
every beginning finds the first and the last conversation that share it by two binary searches.

A beginning that reaches an edge of its block may go on in the next. Of these there are at most two
for each turn of depth and block; they are summed up over the blocks, and then along the trie that
they make themselves, from the deepest to the root. No conversation's text is needed after its turns
are digested, and no group of conversations has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import stored

#: Conversations in a block at most, and turns for each of these; a longer one is a block of its own.
BLOCK = 1 << 15
TURNS = 32
DIGEST = 16

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = ("name binary, parent_name binary, conv_id long, depth long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, last_tokens long, "
         "ends string")


def digested(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, the digests of all turns in order, and the length of each turn's text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(
        F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.char_length(text).alias("tokens"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("turn")))
    own = F.sort_array("turns")
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.collect_list("turn").alias("turns"))
            .select("conv_id", F.unhex(F.array_join(F.transform(own, lambda t: F.hex(t["digest"])), ""))
                    .alias("path"), F.transform(own, lambda t: t["tokens"]).alias("tokens")))


def _ranges(values: np.ndarray) -> list[np.ndarray]:
    """A sparse table: at level j, the least of 2 ** j values from each place on."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def _least(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value of each range, both ends included."""
    found = np.empty(len(first), table[0].dtype)
    levels = np.frexp(last - first + 1)[1] - 1
    for level in np.unique(levels):
        own = levels == level
        found[own] = np.minimum(table[level][first[own]], table[level][last[own] + 1 - (1 << level)])
    return found


def _first(shared: list[np.ndarray], place: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The first conversation that shares `depth` turns with the one at `place`."""
    place = place.copy()
    for level in range(len(shared) - 1, -1, -1):
        to = place - (1 << level)
        go = np.flatnonzero(to >= 0)
        go = go[shared[level][to[go] + 1] >= depth[go]]
        place[go] = to[go]
    return place


def _last(shared: list[np.ndarray], place: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last conversation that shares `depth` turns with the one at `place`."""
    place = place.copy()
    for level in range(len(shared) - 1, -1, -1):
        to = place + (1 << level)
        go = np.flatnonzero(to < len(shared[0]))
        go = go[shared[level][place[go] + 1] >= depth[go]]
        place[go] = to[go]
    return place


def _shared_turns(starts: np.ndarray, lengths: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """How many turns each conversation shares with the one before; -1 for the first."""
    shared = np.zeros(len(lengths), np.int64)
    left, depth = np.arange(1, len(lengths)), 0
    while len(left):
        left = left[np.minimum(lengths[left], lengths[left - 1]) > depth]
        left = left[(digests[starts[left] + depth] == digests[starts[left - 1] + depth]).all(1)]
        shared[left] += 1
        depth += 1
    shared[0] = -1
    return shared


def _names(path: bytes) -> list[bytes]:
    """A digest of each beginning of a conversation, the empty one first."""
    so_far = hashlib.md5()
    names = [so_far.digest()]
    for i in range(0, len(path), DIGEST):
        so_far.update(path[i:i + DIGEST])
        names.append(so_far.copy().digest())
    return names


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _nodes(block: pa.RecordBatch) -> pa.RecordBatch:
    """The beginnings of one block of sorted conversations.

    Those with a name reach an edge of the block. They have counts of what lies below them in this
    block alone, without other beginnings that have a name.
    """
    ids = block.column("conv_id").to_numpy()
    paths = block.column("path").to_pylist()
    digests = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    lengths = np.array([len(p) // DIGEST for p in paths])
    starts = np.cumsum(lengths) - lengths
    tokens = np.append(block.column("tokens").flatten().to_numpy(), 0).astype(np.int64)
    n = len(ids)

    before = _shared_turns(starts, lengths, digests)
    # The beginnings that occur first in each conversation, in the order of a walk down the trie.
    begin = np.concatenate([[0], np.cumsum(lengths - before)])
    at = np.repeat(np.arange(n), lengths - before)
    depth = np.arange(len(at)) - begin[at] + before[at] + 1
    shared = _ranges(before)
    last = _last(shared, at, depth)
    above = _first(shared, at, depth - 1)
    parent = begin[above] + depth - 1 - (before[above] + 1)
    parent[0] = 0
    edge = (at == 0) | (last == n - 1)
    members = last - at + 1
    last_tokens = np.where(depth > 0, tokens[starts[at] + depth - 1], 0)

    end = begin[last + 1]
    place = np.arange(len(at))
    inner = np.flatnonzero(~edge)
    counts = {"n_children": np.bincount(parent[inner], minlength=len(at))}
    hanging = inner[edge[parent[inner]]]
    for name, own in (("n_leaves", (end == place + 1) & ~edge),
                      ("saved_tokens", np.where(edge, 0, (members - 1) * last_tokens))):
        sums = np.concatenate([[0], np.cumsum(own, dtype=np.int64)])
        counts[name] = np.where(edge, 0, sums[end] - sums[place])
        np.add.at(counts[name], parent[hanging], counts[name][hanging])

    # Equal conversations follow each other; the last beginning of the first of them is the whole.
    runs = np.flatnonzero((before < lengths) | (np.arange(n) == 0))
    ends = np.full(len(at), "", object)
    for a, b in zip(runs, [*runs[1:], n]):
        ends[begin[a + 1] - 1] = ",".join(map(str, ids[a:b].tolist()))
    ends[inner] = [_sha256(text) for text in ends[inner]]

    first_names, last_names = _names(paths[0]), _names(paths[-1])
    named = [None] * len(at)
    for i in np.flatnonzero(edge):
        named[i] = (first_names if at[i] == 0 else last_names)[depth[i]]
    least = _least(_ranges(ids), at, last)
    inside = ~edge[parent] & (depth > 0)
    return pa.record_batch([
        pa.array(named, pa.binary()),
        pa.array([named[p] if d else None for p, d in zip(parent, depth)], pa.binary()),
        pa.array(least), pa.array(depth), pa.array(least[parent], mask=~inside), pa.array(members),
        *(pa.array(counts[c].astype(np.int64)) for c in _COUNTS[1:]), pa.array(last_tokens),
        pa.array(ends, pa.string())], [c.split()[0] for c in _NODE.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of a partition in blocks."""
    waiting, rows, turns = [], 0, 0
    for batch in batches:
        lengths = np.array([len(t) for t in batch.column("tokens")])
        start = 0
        while start < len(lengths):
            room = np.searchsorted(np.cumsum(lengths[start:]), TURNS * size - turns, "right")
            stop = start + min(int(room), size - rows)
            stop = stop if stop > start or waiting else start + 1
            if stop > start:
                waiting.append(batch.slice(start, stop - start))
                rows, turns = rows + stop - start, turns + int(lengths[start:stop].sum())
            if stop < len(lengths):
                yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
                waiting, rows, turns = [], 0, 0
            start = stop
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]


def _summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds what lies below the beginnings that reach over blocks, from the deepest to the root."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    column = {c: table[c].to_numpy().copy() for c in ["conv_id", "depth", "last_tokens", *_COUNTS]}
    place = {name: i for i, name in enumerate(table["name"].to_pylist())}
    parent = np.array([place.get(name, -1) for name in table["parent_name"].to_pylist()])
    below = parent >= 0
    column["n_children"] += np.bincount(parent[below], minlength=len(parent))
    column["n_leaves"] += column["n_children"] == 0
    column["saved_tokens"] += (column["n_convs"] - 1) * column["last_tokens"]
    order = np.argsort(-column["depth"], kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(column["depth"][order])) + 1):
        own = own[below[own]]
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(column[name], parent[own], column[name][own])
    yield pa.record_batch(
        [table["name"].combine_chunks(), pa.array(column["conv_id"]), pa.array(column["depth"]),
         pa.array(column["conv_id"][parent], mask=~below), *(pa.array(column[c]) for c in _COUNTS)],
        ["name", "conv_id", "depth", "parent_conv_id", *_COUNTS])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of the joined texts of each name; these come in order and may be many."""
    name, so_far = None, None
    for batch in batches:
        done = []
        for own, text in zip(batch.column("name").to_pylist(), batch.column("ends").to_pylist()):
            if own == name:
                so_far.update(b"," + text.encode())
                continue
            if so_far:
                done.append((name, so_far.hexdigest()))
            name, so_far = own, hashlib.sha256(text.encode())
        yield _named_digests(done)
    if so_far:
        yield _named_digests([(name, so_far.hexdigest())])


def _named_digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.binary()),
                            pa.array([r[1] for r in rows], pa.string())], ["name", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                block: int = BLOCK) -> DataFrame:
    """One row per distinct sequence of first turns, down from the empty one that all begin with.

    `turns` has conv_id (whole numbers), turn, role and text; other columns are ignored. Turns are in
    the order of `turn`, null first, and equal ones in a fixed order of their own. Null roles and
    texts are empty. Rows without a conv_id are left out. `conversations` may name further
    conversations by conv_id: those without turns. Without any conversation there are no rows.
    `block` is how many conversations are handled at once; it makes no difference to the result.

    conv_id: the least conversation that begins so; depth: the number of turns; parent_conv_id: the
    conv_id of the sequence without the last turn; n_convs: the conversations that begin so;
    n_children: sequences that are one turn longer; n_leaves: those without longer ones among these
    and their like, or the row itself; saved_tokens: the characters of text that need not be stored
    again from here on, if every beginning is stored once; ends_sha256: SHA-256 of the conv_ids,
    rising and joined by commas, of the conversations that end here.
    """
    paths = stored(digested(turns, conversations), "conversation-paths")
    nodes = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(lambda batches: map(_nodes, _blocks(batches, block)), _NODE), "trie-nodes")
    result = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]

    edges = nodes.where("name is not null")
    ends = (edges.where("ends != ''").select(
        "name", "ends", F.substring_index("ends", ",", 1).cast("long").alias("first"))
        .repartition("name").sortWithinPartitions("name", "first").select("name", "ends")
        .mapInArrow(_digest_ends, "name binary, ends_sha256 string"))
    counts = "".join(f", {c} long" for c in _COUNTS)
    over = (edges.groupBy("name", "parent_name", "depth", "last_tokens")
            .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _COUNTS))
            .repartition(1).mapInArrow(
                _summed_up, f"name binary, conv_id long, depth long, parent_conv_id long{counts}"))
    over = stored(over.join(ends, "name", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(_sha256("")))), "trie-edges")

    inner = nodes.where("name is null").withColumnRenamed("ends", "ends_sha256")
    parents = over.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("above"))
    return (inner.where("parent_name is null").select(result)
            .union(inner.where("parent_name is not null").join(parents, "parent_name")
                   .withColumn("parent_conv_id", F.col("above")).select(result))
            .union(over.select(result)))
