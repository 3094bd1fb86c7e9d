"""K-means with restarts, nearest-centroid assignment, Euclidean silhouette and the k sweep.

* All restarts of all k are fitted together: each step is one scan of the cards that moves every
  centroid still on its way, and only the sums per cluster reach the driver.
* Assignment is a projection: squared distances to the k centroids are unrolled sums of
  built-in expressions and the argmin is ``array_min`` over (distance, cluster) structs, so it
  runs inside whole-stage code generation with no Python and no join.
* The silhouette uses plain Euclidean distance, which has no algebraic shortcut. Cards are
  hashed into blocks; each pair of blocks is one group whose distances are computed with NumPy
  inside the task, once for both sides, and only distance sums leave it. No pair of cards is ever
  a row, and no task holds more than two blocks. A card is sent once for every block, so there
  are no more than ``BLOCKS`` until these reach ``LARGEST_BLOCK`` cards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import sql_double, sql_name
from cardlens.session import cut_lineage

KEY = "card_id"
#: A fit has come to rest when no centroid's coordinate moves further than this.
AT_REST = 1e-6
#: Blocks of cards for the silhouette: enough pairs of them for a hundred tasks.
BLOCKS = 16
LARGEST_BLOCK = 250_000
#: Cards of each side whose distances are in memory together.
TILE = 2048


# ---------------------------------------------------------------------------------------------
# Assignment


def squared_distance_sql(features, centroid) -> str:
    """Squared Euclidean distance to a fixed point, as one SQL expression."""
    terms = []
    for f, c in zip(features, centroid):
        d = f"({sql_name(f)} - {sql_double(c)})"
        terms.append(f"{d} * {d}")
    return " + ".join(terms)


def nearest_sql(features, centroids) -> str:
    """SQL of struct(d, c): the lowest squared distance and its cluster; the lower cluster wins
    ties (structs compare field by field)."""
    cands = [f"named_struct('d', {squared_distance_sql(features, c)}, 'c', {i})"
             for i, c in enumerate(centroids)]
    return f"array_min(array({', '.join(cands)}))"


def nearest(features, centroids) -> Column:
    """struct(d, c): the lowest squared distance and its cluster; the lower cluster wins ties.

    The expression is written as SQL text and parsed once by Spark: building it from Column
    objects costs one JVM round trip per node, seconds for a model of ten clusters.
    """
    return F.expr(nearest_sql(features, centroids))


# ---------------------------------------------------------------------------------------------
# Fitting


@dataclass
class KMeansFit:
    k: int
    centroids: list[list[float]]
    sizes: list[int]
    inertia: float
    features: tuple[str, ...]

    def centroids_table(self, spark) -> DataFrame:
        rows = [(i, [float(x) for x in c], int(s), float(self.inertia))
                for i, (c, s) in enumerate(zip(self.centroids, self.sizes))]
        return spark.createDataFrame(
            rows, "cluster int, centroid array<double>, size bigint, inertia double")


def _blocks(X: DataFrame, features) -> DataFrame:
    """Cards as a few large rows, so that a step over them spends its time on arithmetic."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            yield pa.record_batch([pa.array([batch.column(0).to_numpy().tobytes()], pa.binary()),
                                   pa.array([own.tobytes()], pa.binary())], ["ids", "cards"])

    columns = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features]
    # All cores share each step, however few partitions the cards came in.
    return cut_lineage(X.select(F.col(KEY).cast("bigint"), *columns)
                       .repartition(X.sparkSession.sparkContext.defaultParallelism)
                       .mapInArrow(pack, "ids binary, cards binary"))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for ids, cards in zip(batch.column("ids").to_pylist(), batch.column("cards").to_pylist()):
            ids = np.frombuffer(ids, np.int64)
            yield ids, np.frombuffer(cards).reshape(len(ids), -1)


def _chance(ids: np.ndarray, seed: int) -> np.ndarray:
    """A number between 0 and 1 for each card, fixed by the seed wherever the card lies."""
    x = ids.view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53 + 2.0**-54


def _spread_centres(blocks: DataFrame, wanted: Sequence[tuple[int, int]]) -> list[np.ndarray]:
    """First centroids for all (k, seed) at once, one more for each in every scan.

    Each is a card drawn with a chance in proportion to its squared distance to those before: the
    card whose random waiting time, divided by that distance, ends first. A fit gets fewer than k
    centroids if the cards have fewer different values.
    """
    centres: list[list[np.ndarray]] = [[] for _ in wanted]
    for step in range(max((k for k, _ in wanted), default=0)):
        open_fits = [(i, seed, centres[i]) for i, (k, seed) in enumerate(wanted)
                     if len(centres[i]) == step < k]

        def draw(batches: Iterator[pa.RecordBatch], step=step, open_fits=open_fits
                 ) -> Iterator[pa.RecordBatch]:
            best: dict[int, tuple[float, bytes]] = {}
            for ids, cards in _unpacked(batches):
                for i, seed, own in open_fits:
                    far = np.ones(len(ids)) if not own else np.minimum.reduce(
                        [((cards - c) ** 2).sum(1) for c in own])
                    with np.errstate(divide="ignore"):
                        wait = -np.log(_chance(ids, seed * 1000 + step)) / far
                    first = int(wait.argmin())
                    if wait[first] < best.get(i, (np.inf,))[0]:
                        best[i] = float(wait[first]), cards[first].tobytes()
            yield pa.record_batch([pa.array(list(best), pa.int32()),
                                   pa.array([b[0] for b in best.values()], pa.float64()),
                                   pa.array([b[1] for b in best.values()], pa.binary())],
                                  ["fit", "wait", "card"])

        if open_fits:
            for i, card in (blocks.mapInArrow(draw, "fit int, wait double, card binary")
                            .groupBy("fit").agg(F.min_by("card", "wait")).collect()):
                centres[i].append(np.frombuffer(card))
    return [np.array(c) for c in centres]


def _cluster_sums(blocks: DataFrame, centres: dict[int, np.ndarray]
                  ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """One scan that moves all fits: per fit and cluster, the least id of its cards, and their count,
    squared distances and sums of features. Each card counts for its nearest cluster."""
    width = next(iter(centres.values())).shape[1]
    sums = [f"x{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = np.cumsum([len(c) for c in centres.values()])
        every = np.concatenate(list(centres.values()))
        total = np.zeros((len(every), 2 + width))
        least = np.full(len(every), np.iinfo(np.int64).max)
        for ids, cards in _unpacked(batches):
            # The cards' own squares are the same for all clusters and need not be added.
            far = (every * every).sum(1) - 2 * cards @ every.T
            for a, b in zip([0, *cut], cut):
                own = a + far[:, a:b].argmin(1)
                total[:, 0] += np.bincount(own, minlength=len(every))
                total[:, 1] += np.bincount(own, ((cards - every[own]) ** 2).sum(1), len(every))
                for j in range(width):
                    total[:, 2 + j] += np.bincount(own, cards[:, j], len(every))
                np.minimum.at(least, own, ids)
        fits = np.repeat(list(centres), [len(c) for c in centres.values()])
        clusters = np.concatenate([np.arange(len(c)) for c in centres.values()])
        yield pa.record_batch([pa.array(fits, pa.int32()), pa.array(clusters, pa.int32()),
                               pa.array(least), *map(pa.array, total.T)],
                              ["fit", "cluster", "first", "cards", "cost", *sums])

    found = {i: (np.zeros(len(c), np.int64), np.zeros((len(c), 2 + width)))
             for i, c in centres.items()}
    schema = "fit int, cluster int, first bigint, cards double, cost double, " + ", ".join(
        f"{s} double" for s in sums)
    for row in (blocks.mapInArrow(add, schema).groupBy("fit", "cluster")
                .agg(F.min("first"), F.sum("cards"), F.sum("cost"), *map(F.sum, sums)).collect()):
        found[row[0]][0][row[1]], found[row[0]][1][row[1]] = row[2], row[3:]
    return found


def kmeans_fits(X: DataFrame, features, ks, restarts: int = 10, max_iter: int = 300,
                seed: int = 42) -> dict[int, KMeansFit]:
    """Euclidean k-means for every k, keeping per k the restart with the lowest inertia.

    Every step is one scan of the cards, packed into blocks, that moves the centroids of all k and
    all restarts together; what has come to rest drops out. Clusters are numbered by size
    descending, then by their lowest card_id. A k above the number of different cards has no fit.
    """
    features = tuple(features)
    wanted = [(k, seed + r) for k in ks for r in range(restarts)]
    blocks = _blocks(X, features)
    moving = {i: c for i, ((k, _), c) in enumerate(zip(wanted, _spread_centres(blocks, wanted)))
              if len(c) == k}
    best: dict[int, KMeansFit] = {}
    for step in range(1, max_iter + 1):
        if not moving:
            break
        for i, (first, stats) in _cluster_sums(blocks, moving).items():
            cards, cost = stats[:, :2].T
            means = np.where(cards[:, None] > 0, stats[:, 2:] / np.maximum(cards, 1)[:, None],
                             moving[i])
            if np.abs(means - moving[i]).max() > AT_REST and step < max_iter:
                moving[i] = means
                continue
            # These sums belong to the centroids as they were before the step.
            centres, k = moving.pop(i), wanted[i][0]
            if (cards > 0).all() and (k not in best or cost.sum() < best[k].inertia):
                order = np.lexsort((first, -cards))
                best[k] = KMeansFit(k, centres[order].tolist(), cards[order].astype(int).tolist(),
                                    float(cost.sum()), features)
    return best


def kmeans_fit(X: DataFrame, features, k: int, restarts: int = 10, max_iter: int = 300,
               seed: int = 42) -> KMeansFit:
    """Euclidean k-means keeping the restart with the lowest inertia (see ``kmeans_fits``)."""
    fits = kmeans_fits(X, features, [k], restarts, max_iter, seed)
    if k not in fits:
        raise ValueError(f"k-means found no {k} distinct non-empty clusters in any restart")
    return fits[k]


# ---------------------------------------------------------------------------------------------
# Silhouette


def _distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Euclidean distances of all pairs, by a matrix product where that is exact enough."""
    squares = (one * one).sum(1)[:, None] + (two * two).sum(1)
    far = squares - 2 * one @ two.T
    close = np.nonzero(far < 1e-4 * squares)
    for a, b in zip(*(np.array_split(i, len(i) // 100_000 + 1) for i in close)):
        far[a, b] = ((one[a] - two[b]) ** 2).sum(1)
    return np.sqrt(far)


def _distance_sums(one: np.ndarray, two: np.ndarray, ones: np.ndarray, twos: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each card to the other side's cards, summed by their columns of members."""
    sums = np.zeros((len(one), twos.shape[1])), np.zeros((len(two), ones.shape[1]))
    for a in range(0, len(one), TILE):
        for b in range(0, len(two), TILE):
            i, j = slice(a, a + TILE), slice(b, b + TILE)
            far = _distances(one[i], two[j])
            sums[0][i] += far @ twos[j]
            if one is not two:
                sums[1][j] += far.T @ ones[i]
    return sums


def _block_count(cards: int, block_size: int) -> int:
    return max(min(math.ceil(cards / block_size), BLOCKS), math.ceil(cards / LARGEST_BLOCK))


def _members(labels: np.ndarray, clusters: int) -> np.ndarray:
    """A column for each cluster of each labeling that is 1 for its cards."""
    n, labelings = labels.shape
    out = np.zeros((n, labelings * clusters))
    out[np.arange(n)[:, None], labels + clusters * np.arange(labelings)] = 1
    return out


_SUMS = "space bigint, block int, labels binary, dist_sums binary, cards binary"
_SCHEMA = pa.schema([("space", pa.int64()), ("block", pa.int32()), ("labels", pa.binary()),
                     ("dist_sums", pa.binary()), ("cards", pa.binary())])


def _pair_sums(features: int, clusters: int, centroid_sets) -> Callable[[pa.Table], pa.Table]:
    """For two blocks of cards, the sums of distances of each card to each cluster of the other."""
    def labels_of(rows: pa.Table, cards: np.ndarray) -> np.ndarray:
        if centroid_sets is None:
            labels = rows["labels"].combine_chunks().flatten().to_numpy()
            return labels.reshape(len(cards), -1).astype(np.int64)
        return np.stack([_nearest_index(cards, np.asarray(c, float)) for c in centroid_sets], 1)

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(KEY)
        sides = []
        for block in dict.fromkeys([rows["low"][0].as_py(), rows["high"][0].as_py()]):
            own = rows.filter(pc.equal(rows["block"], block))
            if own.num_rows:
                cards = np.column_stack([own[f"x{i}"].to_numpy() for i in range(features)])
                labels = labels_of(own, cards)
                sides.append((block, cards, labels, _members(labels, clusters)))
        if len(sides) == 1 and rows["low"][0] != rows["high"][0]:
            return _SCHEMA.empty_table()
        first, second = sides[0], sides[-1]
        to_second, to_first = _distance_sums(first[1], second[1], first[3], second[3])
        out = [(first, to_second, second[3])]
        if len(sides) == 2:
            out.append((second, to_first, first[3]))
        return pa.table([
            pa.array([rows["space"][0].as_py()] * len(out), pa.int64()),
            pa.array([side[0] for side, _, _ in out], pa.int32()),
            *(pa.array([a.tobytes() for a in arrays], pa.binary()) for arrays in (
                [side[2] for side, _, _ in out], [s for _, s, _ in out],
                [m.sum(0) for _, _, m in out]))], schema=_SCHEMA)

    return add


def _nearest_index(cards: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Index of the nearest centroid per card; the lowest index wins ties."""
    return np.stack([((cards - c) ** 2).sum(1) for c in centroids]).argmin(0)


def _block_silhouettes(clusters: int) -> Callable[[pa.Table], pa.Table]:
    """Sum of the silhouettes of a block's cards, from their distances to the cards of all blocks."""
    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b) for b in rows["dist_sums"].to_pylist())
        sizes = sum(np.frombuffer(b) for b in rows["cards"].to_pylist()).reshape(-1, clusters)
        sums = total.reshape(-1, *sizes.shape)
        own = np.frombuffer(rows["labels"][0].as_py(), np.int64).reshape(-1, len(sizes), 1)
        mates = np.take_along_axis(sizes[None], own, 2)[..., 0] - 1
        a = np.take_along_axis(sums, own, 2)[..., 0] / np.maximum(mates, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            means = np.where(sizes > 0, sums / sizes, np.inf)
        np.put_along_axis(means, own, np.inf, 2)
        b = means.min(2)
        most = np.maximum(a, b)
        good = (mates > 0) & (most > 0) & np.isfinite(b)
        s = np.where(good, np.where(good, b - a, 0) / np.where(good, most, 1), 0)
        return pa.table({"space": pa.array([rows["space"][0].as_py()] * len(sizes), pa.int64()),
                         "labeling": pa.array(range(len(sizes)), pa.int32()),
                         "cards": pa.array([len(s)] * len(sizes), pa.int64()),
                         "total": s.sum(0), "clusters": pa.array((sizes > 0).sum(1), pa.int64())})

    return add


def silhouette_scores(df: DataFrame, features, labels: str | None = "labels",
                      space: str | None = None, block_size: int = 2048,
                      centroid_sets=None) -> DataFrame:
    """Mean Euclidean silhouette per (space, labeling).

    ``df`` holds ``card_id``, the feature columns, ``labels`` (array<int>: one cluster per
    labeling, e.g. one per k) and optionally ``space`` (cards of different spaces are never
    compared). Per card: a = mean distance to the rest of its cluster, b = lowest mean distance
    to another non-empty cluster, s = (b - a) / max(a, b), 0 for a card alone in its cluster or
    when max(a, b) = 0. Returns space, labeling, cards, silhouette (NULL with fewer than two
    non-empty clusters).

    Cards are dealt into blocks of about ``block_size``, or larger ones when there are many cards.

    With ``centroid_sets`` (one list of centroids per labeling) the labels are not read from a
    column but computed inside the tasks as each card's nearest centroid.
    """
    features = list(features)
    sp = F.col(space).cast("long") if space else F.lit(0).cast("long")
    own = F.col(labels) if centroid_sets is None else F.array(F.lit(0))
    base = df.select(sp.alias("space"), F.col(KEY).cast("long").alias(KEY), own.alias("labels"),
                     *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)])
    sizes = base.groupBy("space").agg(F.count("*"), F.max(F.array_max("labels"))).collect()
    if not sizes:
        return df.sparkSession.createDataFrame(
            [], "space bigint, labeling int, cards bigint, silhouette double")
    clusters = 1 + max(r[2] for r in sizes) if centroid_sets is None else max(map(len, centroid_sets))
    blocks = F.element_at(F.create_map(*[F.lit(x) for s, n, _ in sizes
                                         for x in (s, _block_count(n, block_size))]), F.col("space"))
    # A card goes to each pair of blocks that its own is in.
    pairs = (base.withColumn("block", F.pmod(F.xxhash64(KEY), blocks).cast("int"))
             .withColumn("peer", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("low", F.least("block", "peer"))
             .withColumn("high", F.greatest("block", "peer")).drop("peer"))
    sums = pairs.groupBy("space", "low", "high").applyInArrow(
        _pair_sums(len(features), clusters, centroid_sets), _SUMS)
    return (sums.groupBy("space", "block").applyInArrow(
                _block_silhouettes(clusters), "space bigint, labeling int, cards bigint, total double, "
                                              "clusters bigint")
            .groupBy("space", "labeling").agg(F.sum("cards").alias("cards"), F.sum("total").alias("total"),
                                              F.max("clusters").alias("clusters"))
            .select("space", "labeling", "cards", F.when(
                F.col("clusters") > 1, F.col("total") / F.col("cards")).alias("silhouette")))


def sample_cards(X: DataFrame, size: int, seed: int) -> DataFrame:
    """``size`` distinct cards drawn uniformly by a seeded hash, independent of partitioning."""
    from cardlens.operators.sampling import smallest_by_hash

    n = X.count()
    return smallest_by_hash(X, None, {None: size}, {None: n}, seed)


# ---------------------------------------------------------------------------------------------
# Sweep and choice of k


def k_sweep(X: DataFrame, features, ks=range(2, 11), restarts: int = 5, max_iter: int = 100,
            seed: int = 42, silhouette_threshold: int = 5000, silhouette_sample: int = 3000
            ) -> tuple[DataFrame, dict[int, KMeansFit]]:
    """Fit every k below the number of cards and score each fit by inertia and silhouette.

    A k above the number of different feature vectors has no fit and is left out.

    Silhouettes of all k are computed in one pass over one card sample (all cards up to the
    threshold), so they are comparable and the distances are computed once.
    """
    spark = X.sparkSession
    n = X.count()
    fits = kmeans_fits(X, features, [k for k in ks if k < n], restarts, max_iter, seed)
    ks = sorted(fits)
    if not ks:
        raise ValueError(f"No k has a fit: there are {n} cards, or too few different ones")
    scored = X if n <= silhouette_threshold else sample_cards(X, silhouette_sample, seed + 7)
    sil = silhouette_scores(scored, features, labels=None,
                            centroid_sets=[fits[k].centroids for k in ks]).collect()
    by_k = {ks[r["labeling"]]: r["silhouette"] for r in sil}
    rows = [(k, fits[k].inertia, by_k.get(k)) for k in ks]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double"), fits


def select_k(sweep: DataFrame) -> DataFrame:
    """The k with the highest silhouette; the lowest k on ties."""
    return (sweep.where(F.col("silhouette").isNotNull())
            .orderBy(F.desc("silhouette"), F.asc("k")).limit(1).select("k", "silhouette"))
