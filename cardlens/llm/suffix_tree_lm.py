"""Scores texts with a probabilistic suffix tree over tokens.

A text is a row of tokens: its words, split at ASCII white space with A-Z in lower case, and one
end. All tokens that no training text holds count as one unknown token.

The tree has a state for each context of up to DEPTH preceding tokens whose next tokens differ from
those after its own suffix by a likelihood ratio test. A state lowers the count of each run of its
context and a next token by DISCOUNT. What that frees goes, with the share of next tokens seen there
fewer than LEAST times, to the distribution of the suffix, so the chances of all next tokens sum to 1.
A token is scored in the longest state that fits.

All training texts and all tokens are counted, and the tree is a table that grows with the texts. The
score of a text is a sum over its tokens and runs of tokens, each with a fixed part. Parts of the most
frequent ones, a bounded number, are sent to all tasks, and the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import hash_bitmap, in_bitmap, stored
from cardlens.llm.textarrays import (
    LOWER, NOT_BLANK, gram_hashes, mix, prefix_sums, span_hashes, text_slices, utf8, word_spans)

#: Tokens in the longest context.
DEPTH = 3
#: A run of tokens has a count of its own in the tree if it occurs so often, however large the corpus.
LEAST = 4
DISCOUNT = 0.75
#: A context is a state if its next tokens are so much likelier by its own counts, in nats.
DIVERGENCE = 6.0
#: Tokens and runs whose figures are sent to all tasks, at most.
FREQUENT_TOKENS = 1_500_000
#: Runs that a task gathers before it counts them, and about how many are counted in one group.
_GATHERED, _GROUPED = 1 << 22, 1 << 20


def _tokens(column: pa.Array) -> tuple[np.ndarray, ...]:
    """The bytes, and start, end, text and hash of every token; an end of text is an empty one."""
    data, offsets = utf8(column)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets, NOT_BLANK)
    last = np.zeros(len(column), np.int64)
    starts, ends = np.concatenate([starts, last]), np.concatenate([ends, last])
    rows = np.concatenate([rows, np.arange(len(column))])
    return data, starts, ends, rows, span_hashes(prefix_sums(data), starts, ends)


def count_tokens(documents: DataFrame, training: Column) -> DataFrame:
    """hash and count of every token; `count` is that in rows selected by `training`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            *_, rows, hashes = _tokens(batch.column("text"))
            weights = batch.column("training").to_numpy(zero_copy_only=False)[rows]
            found, which = np.unique(hashes, return_inverse=True)
            yield pa.record_batch([
                pa.array(found.view(np.int64)),
                pa.array(np.bincount(which, weights, len(found)).astype(np.int64))],
                ["hash", "count"])

    return (documents.select("text", F.coalesce(training, F.lit(False)).alias("training"))
            .mapInArrow(run, "hash long, count long")
            .groupBy("hash").agg(F.sum("count").alias("count")))


def _sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every token in order; a text begins as if after the end of another one."""
    *_, rows, hashes = _tokens(column)
    texts, words = len(column), len(hashes) - len(column)
    ordered = np.zeros(words + 2 * texts, np.uint64)
    ordered[np.arange(words) + 2 * rows[:words] + 1] = hashes[:words]
    return ordered, np.repeat(np.arange(texts), np.bincount(rows, minlength=texts) + 1)


def _texts_of(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For every token a number under 65,536 that its text's tokens alone decide."""
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    return (mix(np.add.reduceat(hashes, first)) >> np.uint64(48))[rows]


def _places(runs: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes of runs together with numbers of texts."""
    return mix(runs + (texts << np.uint64(40)) + np.uint64(1))


def _group_bits(tokens: int) -> int:
    """Leading bits of a hash that number its group; groups grow in number, not in size."""
    return max(1, (tokens // _GROUPED).bit_length())


def _spread(arrays: list[np.ndarray], names: list[str], bits: int) -> pa.RecordBatch:
    """A row of lists for each group of hashes, from arrays in the order of the first one, hashes."""
    edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    bounds = pa.array(np.append(np.searchsorted(arrays[0], edges), len(arrays[0])), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in
             (arrays[0].view(np.int64), *arrays[1:])]
    filled = np.flatnonzero(np.diff(bounds.to_numpy()))
    return pa.record_batch([pa.array(np.arange(1 << bits)), *lists], ["group", *names]).take(
        pa.array(filled))


def count_runs(texts: DataFrame, length: int, parts: np.ndarray, tokens: int) -> DataFrame:
    """hash and count of all runs of some length that occur LEAST times, and a place of each.

    `parts` is a bitmap of the shorter runs that do, and `tokens` the number of tokens in the texts.
    The place is the hash of the run and of one text that holds it.
    """
    likely = texts.sparkSession.sparkContext.broadcast(parts)
    bits = _group_bits(tokens)

    def counted(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        runs, holders = map(np.concatenate, zip(*found))
        runs, first, counts = np.unique(runs, return_index=True, return_counts=True)
        return _spread([runs, counts.astype(np.int32), holders[first].astype(np.int16)],
                       ["hash", "count", "text"], bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in text_slices(batches):
            hashes, rows = _sequence(batch.column("text"))
            shorter = hashes if length == 2 else gram_hashes(hashes, rows, length - 1)[0]
            runs, whole = gram_hashes(hashes, rows, length)
            known = in_bitmap(likely.value, shorter)
            whole[:-1] &= known[:-1] & known[1:]
            found.append((runs[whole], _texts_of(hashes, rows)[whole]))
            size += len(found[-1][0])
            if size >= _GATHERED:
                yield counted(found)
                found, size = [], 0
        if size:
            yield counted(found)

    def total(rows: pa.Table) -> pa.Table:
        runs, counts, holders = (pc.list_flatten(rows[c]).to_numpy() for c in ("hash", "count", "text"))
        found, first, which = np.unique(runs, return_index=True, return_inverse=True)
        sums = np.bincount(which, counts, len(found)).astype(np.int64)
        often = sums >= LEAST
        places = _places(found.view(np.uint64), holders[first].astype(np.uint16).astype(np.uint64)).view(np.int64)
        return pa.table({"hash": found[often], "count": sums[often], "place": places[often]})

    return (texts.mapInArrow(spread, "group long, hash array<long>, count array<int>, text array<short>")
            .groupBy("group").applyInArrow(total, "hash long, count long, place long"))


def run_parts(texts: DataFrame, length: int, places: np.ndarray) -> DataFrame:
    """hash, context and suffix of the runs whose places a bitmap holds, and of a few others.

    As a place names one text, a run comes from few of the texts that hold it.
    """
    chosen = texts.sparkSession.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, rows = _sequence(batch.column("text"))
            shorter = hashes if length == 2 else gram_hashes(hashes, rows, length - 1)[0]
            runs, whole = gram_hashes(hashes, rows, length)
            at = np.flatnonzero(whole & in_bitmap(
                chosen.value, _places(runs, _texts_of(hashes, rows))))
            yield pa.record_batch([pa.array(x.view(np.int64)) for x in (
                runs[at], shorter[at], shorter[at + 1])], ["hash", "context", "suffix"])

    return (texts.mapInArrow(run, "hash long, context long, suffix long")
            .dropDuplicates(["hash"]))


def add_up(texts: DataFrame, rated: DataFrame, tokens: int) -> DataFrame:
    """Sums of `known`, `base` and `score` over the hashes in `rare` of each text, by `row`.

    `rated` has these figures of each hash, and `row` comes from `monotonically_increasing_id`.
    Hashes and sums travel as lists: a group of hashes meets its own part of `rated`, and then the
    texts of one partition meet their sums.
    """
    bits, figure = _group_bits(tokens // 4), {"known": np.int32, "base": float, "score": float}

    def sums(at: np.ndarray, values: dict[str, np.ndarray]) -> tuple[np.ndarray, dict]:
        found, which = np.unique(at, return_inverse=True)
        return found, {c: np.bincount(which, values[c], len(found)).astype(kind)
                       for c, kind in figure.items()}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("rare").flatten().to_numpy().view(np.uint64)
            rows = np.repeat(batch.column("row").to_numpy(),
                             pc.list_value_length(batch.column("rare")).to_numpy())
            order = np.argsort(hashes)
            hashes, rows = hashes[order], rows[order]
            for part in np.unique(rows >> 33):
                own = rows >> 33 == part
                lists = _spread([hashes[own], (rows[own] - (part << 33)).astype(np.int32)],
                                ["hash", "text"], bits)
                yield lists.append_column("part", pa.array(np.full(len(lists), part)))

    def meet(lists: pa.Table, figures: pa.Table) -> pa.Table:
        figures = figures.sort_by("hash")
        hashes, rows = (pc.list_flatten(lists[c]).to_numpy() for c in ("hash", "text"))
        rows = rows + (np.repeat(lists["part"].to_numpy(),
                                 pc.list_value_length(lists["hash"]).to_numpy()) << 33)
        # The last key stands for none.
        keys = np.append(figures["hash"].to_numpy(), 0)
        at = np.searchsorted(keys[:-1], hashes)
        same = (keys[at] == hashes) & (at < len(figures))
        found, summed = sums(rows[same], {c: figures[c].to_numpy()[at[same]] for c in figure})
        parts, first = np.unique(found >> 33, return_index=True)
        bounds = pa.array(np.append(first, len(found)), pa.int32())
        return pa.table({"part": parts} | {
            c: pa.ListArray.from_arrays(bounds, pa.array(x)) for c, x in
            {"text": (found & (1 << 33) - 1).astype(np.int32), **summed}.items()})

    def total(lists: pa.Table) -> pa.Table:
        texts, *values = (pc.list_flatten(lists[c]).to_numpy() for c in ("text", *figure))
        found, summed = sums(texts.astype(np.int64), dict(zip(figure, values)))
        return pa.table({"row": found + (lists["part"][0].as_py() << 33),
                         "more_known": summed["known"].astype(np.int64),
                         "more_base": summed["base"], "more": summed["score"]})

    group = F.expr(f"shiftrightunsigned(hash, {64 - bits})").alias("group")
    return (texts.select("row", "rare")
            .mapInArrow(spread, "group long, hash array<long>, text array<int>, part long")
            .groupBy("group")
            .cogroup(rated.select(group, "hash", *figure).groupBy("group"))
            .applyInArrow(meet, "part long, text array<int>, known array<int>, base array<double>, "
                                "score array<double>")
            .groupBy("part")
            .applyInArrow(total, "row long, more_known long, more_base double, more double"))


def fit_tree(documents: DataFrame, training: Column,
             tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs and states of the tree, each with hash, count and score.

    `tokens` has hash, count and chance of the tokens in the training texts. In a state, a next
    token's log10 chance is that in the state's suffix, plus the state's score, plus the score of the
    run that both make up, if the tree has it.
    """
    texts = documents.where(training).select("text")
    total = tokens.agg(F.sum("count")).first()[0] or 0
    bits = min(29, max(20, total.bit_length()))
    shorter = tokens.where(F.col("count") >= LEAST)
    likely, runs, states = hash_bitmap(shorter, "hash", bits), [], []
    for length in range(2, DEPTH + 2):
        counted = stored(count_runs(texts, length, likely, total), "counted")
        likely = hash_bitmap(counted, "hash", bits)
        # The parts of a run occur at least as often as the run, so both joins find all of them.
        counts = stored(
            counted.drop("place")
            .join(run_parts(texts, length, hash_bitmap(counted, "place", bits)), "hash")
            .join(shorter.select(F.col("hash").alias("context"), F.col("count").alias("total")),
                  "context")
            .join(shorter.select(F.col("hash").alias("suffix"), F.col("chance").alias("nearer")),
                  "suffix").drop("suffix"), "runs")
        rest = F.col("total") - F.sum("count")
        gain = (F.sum(F.col("count") * F.log(F.col("count") / F.col("total") / F.col("nearer")))
                + F.when(rest > 0, rest * F.log(
                    rest / F.col("total") / F.greatest(F.lit(1e-12), 1 - F.sum("nearer")))).otherwise(0))
        own = stored(counts.groupBy("context", "total").agg(
            gain.alias("gain"), ((rest + DISCOUNT * F.count("*")) / F.col("total")).alias("left"))
            .where(F.col("gain") >= DIVERGENCE).drop("gain"), "states")
        below = F.col("left") * F.col("nearer")
        chance = (F.col("count") - DISCOUNT) / F.col("total") + below
        shorter = stored(counts.join(own.drop("total"), "context", "left").select(
            "hash", "count", F.coalesce(chance, "nearer").alias("chance"),
            F.log10(chance / below).alias("score")), "chances")
        runs.append(shorter.where("score is not null").select("hash", "count", "score"))
        states.append(own.select(F.col("context").alias("hash"), F.col("total").alias("count"),
                                 F.log10("left").alias("score")))
    return reduce(DataFrame.union, runs), reduce(DataFrame.union, states)


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of the rows that `training` selects.

    Returns one row per row of `documents`: doc_id, n_tokens, n_known (tokens that the training
    texts hold), train_tokens, base_score (token counts alone, each with 0.1 added) and score.

    Takes doc_id and text and whatever `training` reads. A null text counts as empty and has its
    end alone; repeated rows get a row each. Without any training row every token is
    unknown.
    """
    tokens = stored(count_tokens(documents, training), "tokens")
    total, kinds, once, twice = tokens.where("count > 0").agg(
        F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1),
        F.count_if(F.col("count") == 2)).first()
    total = total or 0
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    share = F.when(F.col("count") > 0, F.col("count") - discount).otherwise(discount * max(1, kinds))
    tokens = tokens.withColumn("chance", share / max(1, total))
    runs, states = fit_tree(documents, training, tokens.where("count > 0"))

    # A run that is also a state has both scores wherever it occurs, as a token always follows it.
    nothing = F.lit(0.0).alias("base")
    rated = stored(
        tokens.select("hash", "count", F.lit(1).alias("token"), F.col("count").alias("known"),
                      F.log10((F.col("count") + 0.1) / (total + 0.1 * (kinds + 1))).alias("base"),
                      F.log10("chance").alias("score"))
        .union(runs.union(states).select("hash", "count", F.lit(0), F.lit(0), nothing, "score"))
        .groupBy("hash").agg(F.max("count").alias("count"), F.max("token").alias("token"),
                             (F.max("known") > 0).cast("long").alias("known"),
                             F.sum("base").alias("base"), F.sum("score").alias("score")), "rated")
    # Two bits for each run, from both halves of its hash, let fewer others through.
    bitmap = hash_bitmap(rated.where("token = 0").select(
        F.explode(F.array("hash", F.shiftleft("hash", 32))).alias("hash")), "hash",
        min(29, max(20, total.bit_length())))
    sizes = rated.groupBy(F.floor(F.log2(F.col("count") + 1) * 8).alias("size")).count().collect()
    least, room = 10_000, FREQUENT_TOKENS
    for row in sorted(sizes, reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    often = F.floor(F.log2(F.col("count") + 1) * 8) >= least
    top = rated.where(often).select("hash", "known", "base", "score").toArrow()
    order = np.argsort(top["hash"].to_numpy())
    table = documents.sparkSession.sparkContext.broadcast(
        [bitmap, *(top[c].to_numpy()[order] for c in top.column_names)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely, keys, known, bases, scores = table.value
        for batch in text_slices(batches):
            n = batch.num_rows
            hashes, rows = _sequence(batch.column("text"))
            # The end before each text is a context only.
            own = np.diff(rows, prepend=-1) == 0
            wanted, texts = [hashes[own]], [rows[own]]
            for length in range(2, DEPTH + 2):
                runs, whole = gram_hashes(hashes, rows, length)
                whole &= in_bitmap(likely, runs) & in_bitmap(likely, runs << np.uint64(32))
                wanted.append(runs[whole])
                texts.append(rows[whole])
            hashes, of = np.concatenate(wanted).view(np.int64), np.concatenate(texts)
            # Sorted ones are looked up several times faster.
            order = np.argsort(hashes)
            hashes, of = hashes[order], of[order]
            at = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
            found = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            rare, where = hashes[~found], of[~found]
            at, of = at[found], of[found]
            order = np.argsort(where, kind="stable")
            bounds = np.concatenate([[0], np.cumsum(np.bincount(where, minlength=n))])
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.bincount(texts[0], minlength=n)),
                pa.array(np.bincount(of, known[at], n).astype(np.int64)),
                pa.array(np.bincount(of, bases[at], n)), pa.array(np.bincount(of, scores[at], n)),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(rare[order]))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = stored(documents.select("doc_id", "text").mapInArrow(
        look_up, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double, "
                 "rare array<long>").withColumn("row", F.monotonically_increasing_id()), "texts")
    rest = add_up(texts, rated.where(~often), total)

    def plus(one: str, two: str) -> Column:
        return (F.col(one) + F.coalesce(two, F.lit(0))).alias(one)

    return texts.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known"),
        F.lit(total).cast("long").alias("train_tokens"), plus("base_score", "more_base"),
        plus("score", "more"))
