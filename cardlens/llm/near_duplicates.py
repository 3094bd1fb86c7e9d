"""Groups documents whose word 5-grams overlap by a Jaccard similarity of 0.8 or more.

Texts with the same words in the same order count as copies and are handled once. The others are
compared by MinHash: texts that agree on a band of hash values become candidates. Their values are
then compared a few at a time, and a pair is dropped as soon as the probability of reaching the
threshold, given the agreements so far, falls below a tolerance. Pairs that remain are checked on
the 5-grams themselves.

Within a band's bucket of a few texts all pairs are candidates. In a larger one, every text is
compared with the leader, the text that shares its bands with the most others: for edited copies
that is the one closest to their common source. What is not connected by then, be it through others,
is compared block by block inside tasks, which return only links that connect something new. So no
class is split, and no list of all pairs is ever made, though not every link within a class is found.

The links of each text are therefore counted once the classes are known: all texts of a class are
compared with each other on their 5-grams. They are dealt into blocks, and each pair of blocks is
compared in one task that returns a number for each text and no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import hash_bitmap, in_bitmap, matching_rows, stored
from cardlens.llm.textarrays import (
    LOWER, WORD, gram_hashes, mix, prefix_sums, span_hashes, text_slices, utf8, word_spans)

GRAM_WORDS = 5
SIMILARITY = 0.8
HASHES = 128
BAND = 5
BANDS = HASHES // BAND
#: Hash values compared before the odds of a pair are looked at again.
STEP = 16
#: Pairs less likely than this to be similar enough are dropped.
TOLERANCE = 1e-5
#: Up to this size, all pairs of a bucket are compared.
SMALL_BUCKET = 32
#: Texts of a larger bucket whose MinHash values are compared at once with as many others.
BUCKET_BLOCK = 2048
#: Texts, and bytes of text, in a block of a class whose links are counted, on average.
BLOCK_TEXTS = 256
BLOCK_BYTES = 2 << 20
#: Word grams that are compared at once.
BLOCK_GRAMS = 4096

_PAIR = "one long, two long"
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | 1
_SHIFTS = (mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word grams of each text and where they begin, and a hash of each text's words.

    A text of fewer words than a gram has one gram, of all its words, or of its bytes if none.
    """
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, WORD)
    sums = prefix_sums(data)
    words = span_hashes(sums, starts, ends)
    bounds = np.searchsorted(rows, np.arange(len(column) + 1))
    texts = span_hashes(prefix_sums(words), bounds[:-1], bounds[1:])
    blank = np.diff(bounds) == 0
    texts[blank] = span_hashes(sums, offsets[:-1], offsets[1:])[blank]
    grams, whole = gram_hashes(words, rows, GRAM_WORDS)
    short = np.flatnonzero(np.diff(bounds) < GRAM_WORDS)
    grams = np.concatenate([grams[whole], texts[short]])
    rows = np.concatenate([rows[whole], short])
    order = np.argsort(rows, kind="stable")
    return grams[order], np.searchsorted(rows[order], np.arange(len(column))), texts


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, a hash of the text, a hash of its words, and 16 bits of each MinHash value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=1 << 20):
            grams, begins, texts = _grams(batch.column("text"))
            grams = (grams >> np.uint64(32)).astype(np.uint32)
            least = np.empty((batch.num_rows, HASHES), np.uint16)
            for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                value = np.minimum.reduceat(grams * factor + shift, begins)
                least[:, i] = value ^ (value >> np.uint32(16))
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("text_hash"), pa.array(texts.view(np.int64)),
                pa.array([row.tobytes() for row in least], pa.binary())],
                ["doc_id", "text_hash", "words_hash", "signature"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, f"doc_id {kind}, text_hash long, words_hash long, signature binary")


def least_agreements() -> dict[int, int]:
    """For each number of compared values, the agreements below which a pair is dropped.

    With every similarity equally likely beforehand, m agreements in n values leave a probability
    of a similarity above s equal to that of at most m hits in n + 1 draws of chance s.
    """
    out = {}
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += comb(n + 1, m) * SIMILARITY**m * (1 - SIMILARITY)**(n + 1 - m)
        out[n] = m
    return out


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that keep a fair chance while more and more of their values are compared."""
    needed = least_agreements()
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                    .reshape(-1, HASHES) for c in ("one_signature", "two_signature"))
        left, agreed = np.arange(batch.num_rows), np.zeros(batch.num_rows, int)
        for n, least in needed.items():
            part = slice(n - STEP, n)
            agreed = agreed + (one[left, part] == two[left, part]).sum(1)
            left, agreed = left[agreed >= least], agreed[agreed >= least]
        yield batch.select(["one", "two"]).take(pa.array(left))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets of word grams are similar enough."""
    for batch in batches:
        for first in text_slices(iter([batch]), "one_text"):
            for part in text_slices(iter([first]), "two_text"):
                sets = []
                for name in ("one_text", "two_text"):
                    grams, begins, _ = _grams(part.column(name))
                    sets.append([np.unique(g) for g in np.split(grams, begins[1:])])
                kept = [i for i, (a, b) in enumerate(zip(*sets))
                        if (both := len(np.intersect1d(a, b, assume_unique=True)))
                        >= SIMILARITY * (len(a) + len(b) - both)]
                yield part.select(["one", "two"]).take(pa.array(kept, pa.int64()))


def _texts(documents: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and text of the given nodes; a bitmap of these drops most others while they are read."""
    wanted = documents.sparkSession.sparkContext.broadcast(hash_bitmap(nodes, "node"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_bitmap(wanted.value, batch.column("node").to_numpy())))

    texts = documents.select(F.xxhash64("text").alias("node"), "text").mapInArrow(
        read, "node long, text string")
    return stored(texts.join(nodes, "node", "left_semi").dropDuplicates(["node"])
                  .withColumn("length", F.octet_length("text")), "shared-texts")


def _with_both(pairs: DataFrame, frame: DataFrame, value: str) -> DataFrame:
    """Adds a value of either node to the pairs."""
    for side in ("one", "two"):
        pairs = pairs.join(frame.select(F.col("node").alias(side),
                                        F.col(value).alias(f"{side}_{value}")), side)
    return pairs


def _links(pairs: DataFrame, texts: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs (one, two) of nodes that are similar; `known` has their signatures."""
    likely = _with_both(pairs, known, "signature").mapInArrow(_likely, _PAIR)
    return stored(_with_both(likely, texts, "text").mapInArrow(_similar, _PAIR), "links")


def _connected(nodes: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The components that similar texts make, and the texts of all nodes that share a bucket."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("signature"), i * (2 * BAND) + 1, F.lit(2 * BAND))))
    buckets = nodes.select("node", F.explode(bands).alias("bucket"))
    shared = stored(buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("size")),
                                 "bucket").where("size > 1"), "buckets")
    several = shared.select("node").distinct()
    texts, nodes = _texts(documents, several), nodes.join(several, "node", "left_semi")

    def links(pairs: DataFrame) -> DataFrame:
        return _links(pairs.where("other != node").select(
            F.least("other", "node").alias("one"), F.greatest("other", "node").alias("two"))
            .distinct(), texts, nodes)

    small = (shared.where(F.col("size") <= SMALL_BUCKET).groupBy("bucket")
             .agg(F.collect_list("node").alias("members"))
             .select("members", F.explode("members").alias("node"))
             .select("node", F.explode("members").alias("other")))
    large = shared.where(F.col("size") > SMALL_BUCKET)
    weights = large.groupBy("node").agg(F.sum("size").alias("weight"))
    large = large.select("bucket", "node").join(weights, "node")
    leaders = large.groupBy("bucket").agg(
        F.max_by("node", F.struct("weight", "node")).alias("leader"))
    large = stored(large.join(leaders, "bucket"), "large-buckets")
    found = links(small.union(large.select("node", "leader")))
    roots = components(found)
    more = stored(_bridges(large.select("bucket", "node"), roots, nodes, texts), "links")
    return (roots if more.isEmpty() else _grown(roots, more)), texts


def _bridges(large: DataFrame, roots: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Similar pairs that connect the components in each bucket.

    Blocks hold texts of one component where they can, as these need no comparison.
    """
    members = _with_root(large, roots, "node")
    open_buckets = members.groupBy("bucket").agg(
        F.min("node_root").alias("low"), F.max("node_root").alias("high")).where("low != high")
    share = F.greatest(F.lit(1 / BUCKET_BLOCK), F.coalesce("length", F.lit(0)) / BLOCK_BYTES)
    before = F.sum(share).over(Window.partitionBy("bucket").orderBy("node_root", "node")) - share
    members = stored(members.join(open_buckets.select("bucket"), "bucket", "left_semi")
                     .join(texts.select("node", "length"), "node")
                     .withColumn("block", F.floor(before)).drop("length"), "open-buckets")
    blocks = members.groupBy("bucket", "block").agg(
        F.min("node_root").alias("low"), F.max("node_root").alias("high"))
    others = blocks.select("bucket", F.col("block").alias("other"), F.col("low").alias("other_low"),
                           F.col("high").alias("other_high"))
    both = blocks.join(others, "bucket").where(
        "block <= other and least(low, other_low) != greatest(high, other_high)")
    sides = both.select("bucket", F.col("block").alias("first"), F.col("other").alias("last"),
                        F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return (members.join(sides, ["bucket", "block"]).join(nodes, "node").join(texts, "node")
            .groupBy("bucket", "first", "last").applyInArrow(_connect, _PAIR).distinct())


def _likely_pairs(values: np.ndarray, apart: np.ndarray, one: np.ndarray, two: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts that keep a fair chance, the most alike first."""
    needed = least_agreements()
    agreed = np.zeros(apart.shape, np.int16)
    for i in range(STEP):
        agreed += values[one, i][:, None] == values[two, i]
    a, b = np.nonzero(apart & (agreed >= needed[STEP]))
    agreed, a, b = agreed[a, b].astype(int), one[a], two[b]
    for n, least in list(needed.items())[1:]:
        part = slice(n - STEP, n)
        for own in np.array_split(np.arange(len(a)), len(a) // (1 << 18) + 1):
            agreed[own] += (values[a[own], part] == values[b[own], part]).sum(1)
        left = agreed >= least
        a, b, agreed = a[left], b[left], agreed[left]
    order = np.argsort(-agreed, kind="stable")
    return a[order], b[order]


def _connect(rows: pa.Table) -> pa.Table:
    """Similar pairs from two blocks of texts, or within one, that connect their components."""
    block, node, root = (rows[c].to_numpy() for c in ("block", "node", "node_root"))
    values = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
    one, two = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    apart = root[one][:, None] != root[two]
    if block.min() == block.max():
        apart = np.triu(apart)
    a, b = _likely_pairs(values, apart, one, two)
    used = np.unique(np.concatenate([a, b]))
    sets = {}
    for part in text_slices(rows.select(["text"]).take(pa.array(used)).to_batches()):
        grams, begins, _ = _grams(part.column("text"))
        for own in np.split(grams, begins[1:]):
            sets[int(used[len(sets)])] = set(own.tolist())
    above = {int(r): int(r) for r in root}

    def top(r: int) -> int:
        while above[r] != r:
            r = above[r]
        return r

    found = []
    for i, j in zip(a.tolist(), b.tolist()):
        first, second = top(int(root[i])), top(int(root[j]))
        if first != second:
            shared = len(sets[i] & sets[j])
            if shared >= SIMILARITY * (len(sets[i]) + len(sets[j]) - shared):
                above[max(first, second)] = min(first, second)
                found.append(sorted((int(node[i]), int(node[j]))))
    return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["one", "two"])


def _grown(roots: DataFrame, more: DataFrame) -> DataFrame:
    """The roots after further links, which only the components that these join are gone over for."""
    between = _with_root(_with_root(more, roots, "one"), roots, "two").select(
        F.col("one_root").alias("one"), F.col("two_root").alias("two")).distinct()
    joined = components(between)
    return stored(_with_root(roots, joined, "root").select("node", F.col("root_root").alias("root"))
                  .union(joined), "roots")


def _partners(large: DataFrame, roots: DataFrame, nodes: DataFrame, tested: DataFrame, most: int
              ) -> DataFrame:
    """Pairs in the same bucket that are not connected and may be similar, without tested ones.

    Each text has at most `most` pairs, those with the most equal MinHash values, from each pair of
    blocks. Blocks hold texts of one component where they can, as these need no comparison.
    """
    members = _with_root(large, roots, "node")
    open_buckets = members.groupBy("bucket").agg(
        F.min("node_root").alias("low"), F.max("node_root").alias("high")).where("low != high")
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("node_root", "node"))
    members = stored(members.join(open_buckets.select("bucket"), "bucket", "left_semi").withColumn(
        "block", F.floor((place - 1) / BUCKET_BLOCK)), "open-buckets")
    blocks = members.groupBy("bucket", "block").agg(
        F.min("node_root").alias("low"), F.max("node_root").alias("high"))
    others = blocks.select("bucket", F.col("block").alias("other"), F.col("low").alias("other_low"),
                           F.col("high").alias("other_high"))
    both = blocks.join(others, "bucket").where(
        "block <= other and least(low, other_low) != greatest(high, other_high)")
    sides = both.select("bucket", F.col("block").alias("first"), F.col("other").alias("last"),
                        F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    done = (tested.union(tested.select("two", "one")).groupBy("one")
            .agg(F.collect_set("two").alias("done")).withColumnRenamed("one", "node"))
    return (members.join(nodes, "node").join(done, "node", "left").join(sides, ["bucket", "block"])
            .groupBy("bucket", "first", "last").applyInArrow(_most_alike(most), _PAIR).distinct())


def _most_alike(most: int) -> Callable[[pa.Table], pa.Table]:
    """For two blocks of texts, or one, the unconnected pairs that may be similar, the best for each."""
    needed = least_agreements()

    def find(rows: pa.Table) -> pa.Table:
        block, node, root = (rows[c].to_numpy() for c in ("block", "node", "node_root"))
        values = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
        one, two = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        agreed = np.zeros((len(one), len(two)), np.int16)
        for i in range(STEP):
            agreed += values[one, i][:, None] == values[two, i]
        apart = root[one][:, None] != root[two]
        if block.min() == block.max():
            apart = np.triu(apart)
        a, b = np.nonzero(apart & (agreed >= needed[STEP]))
        agreed, a, b = agreed[a, b].astype(int), one[a], two[b]
        for n, least in list(needed.items())[1:]:
            part = slice(n - STEP, n)
            for own in np.array_split(np.arange(len(a)), len(a) // (1 << 18) + 1):
                agreed[own] += (values[a[own], part] == values[b[own], part]).sum(1)
            left = agreed >= least
            a, b, agreed = a[left], b[left], agreed[left]
        done = rows["done"].to_pylist()
        known = {(int(node[i]), other) for i in np.unique(a) for other in done[i] or ()}
        if known:
            left = np.array([(x, y) not in known for x, y in zip(node[a].tolist(), node[b].tolist())], bool)
            a, b, agreed = a[left], b[left], agreed[left]
        kept = np.zeros(len(a), bool)
        for side in (a, b):
            order = np.lexsort((-agreed, side))
            starts = np.flatnonzero(np.diff(side[order], prepend=-1))
            rank = np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)]))
            kept[order[rank < most]] = True
        a, b = node[a[kept]], node[b[kept]]
        return pa.table({"one": np.minimum(a, b), "two": np.maximum(a, b)})

    return find


def _with_root(frame: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Adds the root of the node in `column`, which is the node itself where it has no links."""
    roots = roots.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return (frame.join(roots, column, "left")
            .withColumn(f"{column}_root", F.coalesce("_root", column)).drop("_root"))


def components(links: DataFrame) -> DataFrame:
    """Columns node and root: the least node of the connected group of each linked node.

    Each step ties every node's neighbours to the least of them, first the larger ones and then
    the smaller ones, until all hang on one root.
    """
    edges, before = links.select(F.greatest("one", "two").alias("node"),
                                 F.least("one", "two").alias("root")), None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        edges = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        edges = stored(edges.join(least, "node").where("root != least")
                       .select(F.col("root").alias("node"), F.col("least").alias("root"))
                       .union(least).distinct(), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return edges
        before = now


def _count_similar(table: pa.Table) -> pa.Table:
    """For each text of two blocks, the similar ones in the other block, or in its own if only one."""
    grams, rows, n = [], [], 0
    for batch in text_slices(table.select(["text"]).to_batches()):
        own, begins, _ = _grams(batch.column("text"))
        for part in np.split(own, begins[1:]):
            grams.append(np.unique(part))
            rows.append(np.full(len(grams[-1]), n))
            n += 1
    sizes = np.array([len(g) for g in grams])
    _, which, texts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = texts > 1
    left = shared[which]
    which, rows = (np.cumsum(shared) - 1)[which[left]], np.concatenate(rows)[left]
    order = np.argsort(which, kind="stable")
    which, rows = which[order], rows[order]
    both = np.zeros((n, n))
    for low in range(0, int(shared.sum()), BLOCK_GRAMS):
        part = slice(*np.searchsorted(which, (low, low + BLOCK_GRAMS)))
        holds = np.zeros((n, BLOCK_GRAMS), np.float32)
        holds[rows[part], which[part] - low] = 1
        both += holds @ holds.T
    similar = both >= SIMILARITY * (sizes[:, None] + sizes - both)
    blocks = table["block"].to_numpy()
    if table["low"][0] == table["high"][0]:
        np.fill_diagonal(similar, False)
    else:
        similar &= blocks[:, None] != blocks
    return pa.table({"node": table["node"], "n_links": pa.array(similar.sum(1), pa.int64())})


def _link_counts(roots: DataFrame, texts: DataFrame) -> DataFrame:
    """node and n_links, the similar texts in its component, for every node of a component."""
    members = roots.union(roots.select("root", "root").distinct())
    members = stored(members.join(texts, "node"), "linked-texts")
    sizes = members.groupBy("root").agg(
        F.count("*").alias("size"), F.sum(F.octet_length("text")).alias("bytes"))
    members = members.join(sizes, "root")
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK_TEXTS),
                        F.ceil(F.coalesce("bytes", F.lit(0)) / BLOCK_BYTES))
    counts = (members.where("size > 2").withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("root", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"), "block", "node", "text")
              .groupBy("root", "low", "high").applyInArrow(_count_similar, "node long, n_links long")
              .groupBy("node").agg(F.sum("n_links").alias("n_links")))
    return counts.union(members.where("size = 2").select("node", F.lit(1).cast("long")))


def _members(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """doc_id, text_hash, node and root of every document, and what `_connected` returns."""
    documents = documents.select("doc_id", "text")
    signed = stored(signatures(documents), "signatures")
    # Copies are one node: the least hash of their texts.
    same = ["words_hash", "signature_hash"]
    signed = signed.withColumn("signature_hash", F.xxhash64("signature"))
    groups = signed.groupBy(*same).agg(F.min("text_hash").alias("node"))
    members = stored(signed.join(groups, same), "members")
    nodes = (members.where("text_hash = node").select("node", "signature")
             .dropDuplicates(["node"]))
    roots, texts = _connected(stored(nodes, "nodes"), documents)
    return _with_root(members.select("doc_id", "text_hash", "node"), roots, "node").select(
        "doc_id", "text_hash", "node", F.col("node_root").alias("root")), roots, texts


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of `documents`: doc_id, text_hash, class_id and n_links.

    `class_id` is the least doc_id of the documents that are copies or similar, directly or
    through others; `n_links` counts the different texts of its class that a document is similar to.
    `text_hash` is Spark's xxhash64 of the text.

    Takes doc_id and text; other columns are ignored. Upper and lower case and everything between
    words make no difference. A text of fewer than five words is similar only to its copies, one
    without words only to the same text; null counts as a text of its own kind, equal to other
    nulls and to empty texts. Rows that repeat a doc_id are documents like others. The class of
    documents that all have a null doc_id is null.
    """
    members, roots, texts = _members(documents)
    classes = members.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    counts = stored(_link_counts(roots, texts), "link-counts")
    return members.join(classes, "root").join(counts, "node", "left").select(
        "doc_id", "text_hash", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents, all columns, with one row of each class: that with the least doc_id.

    Classes are those of `near_duplicates`; a class without any doc_id keeps a row too.
    """
    members = stored(_members(documents)[0], "classes")
    first = members.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    kept = matching_rows(documents, first.select("first.*"), "left_semi")
    repeated = members.groupBy("doc_id", "text_hash").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    text_hash = "_".join(["text_hash", *documents.columns])  # no column has this name
    return (kept.withColumn(text_hash, F.xxhash64("text"))
            .dropDuplicates(["doc_id", text_hash]).drop(text_hash))
