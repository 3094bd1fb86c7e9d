"""Exact and approximate grouped quantiles.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer. That is
the fastest way for groups of up to ``LARGE`` values. In a larger group, be it one card with a third
of all rows or a feature of all cards, ``exact_quantiles`` first narrows down where the wanted ranks
lie: it counts the values in equal parts of the group's range, goes on with the part that holds the
rank, and stops when that has few values or equal ones. So no task holds a large group, and nothing
is sorted but the last few values.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import cut_lineage

#: A group with more values than this is narrowed down before they are looked at.
LARGE = 100_000
#: Parts that a range is divided into at once.
PARTS = 4096
#: Up to so many ranges go to all tasks; more are joined by a shuffle.
MOST_BROADCAST = 100_000
GREATEST = sys.float_info.max


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float],
                    names: Sequence[str], large: int = LARGE) -> DataFrame:
    """Per group of ``keys``, the exact quantiles of ``value``.

    They interpolate linearly between the two nearest ranks around position q * (n - 1), as
    Spark's ``percentile`` and NumPy's default method do. NULL and NaN values are ignored. Returns
    ``keys`` + one double column per name; a group with no value has no row, and NULL keys form a
    group like others.
    """
    # Structs with NULL fields are equal to each other, so joins keep the groups of NULL keys.
    group = F.struct(*keys) if keys else F.struct(F.lit(0))
    rows = (df.select(group.alias("group"), F.col(value).cast("double").alias("value"))
            .where("value is not null and not isnan(value)"))
    groups = cut_lineage(rows.groupBy("group").agg(
        F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        .where(F.col("n") > large))
    count = groups.count()
    small = rows.join(_sent(groups, count), "group", "left_anti") if count else rows
    found = small.groupBy("group").agg(
        F.percentile("value", [float(q) for q in quantiles]).alias("found"))
    if count:
        found = found.union(_of_large_groups(rows, groups, quantiles, large))
    return found.select(*[F.col("group")[k].alias(k) for k in keys],
                        *[F.col("found")[i].alias(name) for i, name in enumerate(names)])


def _sent(frame: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(frame) if rows <= MOST_BROADCAST else frame


def _of_large_groups(rows: DataFrame, groups: DataFrame, quantiles: Sequence[float], large: int
                     ) -> DataFrame:
    """group and its quantiles, for groups with their number of values and their range."""
    places = [F.lit(float(q)) * (F.col("n") - 1) for q in quantiles]
    ranks = F.array_distinct(F.array(*[f(p) for p in places for f in (F.floor, F.ceil)]))
    # `left` is the rank within the values from low to high, of which there are `inside`.
    wanted = groups.select("group", "n", F.explode(ranks).alias("rank"), "low", "high").select(
        "*", F.col("rank").alias("left"), F.col("n").alias("inside"))
    done = []
    while True:
        wanted = cut_lineage(wanted)
        close = (F.col("inside") <= large) | (F.col("low") == F.col("high"))
        done.append(wanted.where(close))
        wanted = wanted.where(~close)
        if wanted.isEmpty():
            break
        wanted = _narrowed(rows, wanted)

    last = reduce(DataFrame.union, done)
    equal = last.where("low = high").select("group", "n", "rank", F.col("low").alias("value"))
    open_ranges = last.where("low < high")
    values = _within(rows, open_ranges).groupBy("group", "low", "high").agg(
        F.sort_array(F.collect_list("value")).alias("values"))
    found = equal.union(open_ranges.join(values, ["group", "low", "high"]).select(
        "group", "n", "rank", F.get("values", F.col("left").cast("int"))))
    ranked = found.groupBy("group", "n").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def between(place: Column) -> Column:
        low, high = (F.element_at("at", f(place)) for f in (F.floor, F.ceil))
        return F.when(F.floor(place) == F.ceil(place), low).otherwise(
            (F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return ranked.select("group", F.array(*map(between, places)))


def _within(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The values in each of the ranges from low to high."""
    ranges = wanted.select("group", "low", "high").distinct()
    return rows.join(_sent(ranges, wanted.count()), "group").where("value between low and high")


def _narrowed(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The same ranks, each with the part of its range that holds it."""
    # Halved and without infinities, the width of no range is too large for a double.
    value, low, high = (F.greatest(F.least(F.col(c), F.lit(GREATEST)), F.lit(-GREATEST)) / 2
                        for c in ("value", "low", "high"))
    part = F.floor((value - low) / (high - low) * PARTS)
    own = ["group", "low", "high"]
    parts = _within(rows, wanted).groupBy(*own, part.alias("part")).agg(
        F.count("*").alias("count"), F.min("value").alias("first"), F.max("value").alias("last"))
    end = F.sum("count").over(Window.partitionBy(*own).orderBy("part"))
    return (parts.withColumn("end", end).join(wanted, own)
            .where((F.col("left") < F.col("end")) & (F.col("left") >= F.col("end") - F.col("count")))
            .select("group", "n", "rank", F.col("first").alias("low"), F.col("last").alias("high"),
                    (F.col("left") - F.col("end") + F.col("count")).alias("left"),
                    F.col("count").alias("inside")))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group, sketch-based quantiles (rank error about n / accuracy), for groups too large
    for exact ones. The sketch is mergeable, so the aggregation is partial on every mapper."""
    keys = list(keys)
    p = F.percentile_approx(F.col(value).cast("double"), [float(q) for q in quantiles], accuracy)
    return (df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
            .groupBy(*keys).agg(p.alias("_p"))
            .select(*keys, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)]))
