"""Card activity, activity tiers and the capped, stratified card sample.

Draws are exact-size and repeatable: a card's draw order is a 64-bit hash of (seed, card_id),
so the sample does not depend on partitioning or on task retries. To take the q cards with the
smallest hash in a tier without a window over the whole tier, each draw first keeps only cards
whose hash falls under a threshold chosen to leave slightly more than q candidates (a narrow
filter), and ranks just those. The tier sizes and the candidate counts are a few numbers on the
driver; the drawn ids are bounded by the card cap, which is what makes broadcasting them safe.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.config import TIER_EDGES, TIER_NAMES
from cardlens.functions.columns import whole_days_between
from cardlens.session import cut_lineage

# The id lists that sampling produces are broadcast only up to this many rows; a larger cap
# switches to a shuffled join.
MAX_BROADCAST_IDS = 2_000_000


def client_activity(clean: DataFrame) -> DataFrame:
    """Per card: txn_count, total_amount, first_txn, last_txn and activity_days."""
    agg = (clean.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("transaction_amount_kzt").alias("total_amount"),
        F.min("transaction_timestamp").alias("first_txn"),
        F.max("transaction_timestamp").alias("last_txn")))
    return agg.withColumn("activity_days",
                          (whole_days_between("first_txn", "last_txn") + 1).cast("bigint"))


def tier_of(count: str | Column, edges=TIER_EDGES, names=TIER_NAMES) -> Column:
    """Right-closed bins: Low (.., e1], Medium (e1, e2], High (e2, e3], VeryHigh above."""
    c = F.col(count) if isinstance(count, str) else count
    return (F.when(c <= edges[0], names[0]).when(c <= edges[1], names[1])
            .when(c <= edges[2], names[2]).otherwise(names[3]))


def activity_tier(activity: DataFrame, edges=TIER_EDGES) -> DataFrame:
    return activity.select("card_id", F.col("txn_count").cast("bigint"),
                           tier_of("txn_count", edges).alias("activity_tier"))


def draw_key(seed: int, key: str = "card_id") -> Column:
    """A uniform 64-bit draw order for each card, fixed by the seed."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def _unit(h: Column) -> Column:
    """The hash mapped to [0, 1)."""
    return h.cast("double") / F.lit(2.0**64) + F.lit(0.5)


def smallest_by_hash(df: DataFrame, group: str | None, quotas: dict, sizes: dict, seed: int,
                     key: str = "card_id") -> DataFrame:
    """Exactly min(quota, size) rows per group: those with the smallest draw hash.

    ``quotas`` and ``sizes`` map group value -> number (use ``None`` as the value when there
    is no group column). Only a thin band of candidates above the quota is ever ranked.
    """
    h = draw_key(seed, key)
    staged = df.withColumn("_h", h)
    pieces = []
    for g, quota in quotas.items():
        size = sizes.get(g, 0)
        take = min(quota, size)
        if take <= 0:
            continue
        part = staged if group is None else staged.where(F.col(group) == F.lit(g))
        if take == size:
            pieces.append(part)
            continue
        frac = min(1.0, (take + 8 * math.sqrt(take) + 64) / size)
        while True:
            cand = part.where(_unit(F.col("_h")) < F.lit(frac))
            if frac >= 1.0 or cand.count() >= take:
                break
            frac = min(1.0, frac * 2)
        w = Window.orderBy("_h", key) if group is None else \
            Window.partitionBy(group).orderBy("_h", key)
        pieces.append(cand.withColumn("_rn", F.row_number().over(w))
                      .where(F.col("_rn") <= take).drop("_rn"))
    if not pieces:
        return staged.limit(0).drop("_h")
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out.drop("_h")


def tier_sizes(tiers: DataFrame) -> dict:
    return {r["activity_tier"]: r["n"] for r in
            tiers.groupBy("activity_tier").agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_sample(tiers: DataFrame, cap: int = 25_000, seed: int = 42) -> DataFrame:
    """Equal quotas of cap // 4 cards per activity tier, drawn without replacement."""
    return _stratified(cut_lineage(tiers.select("card_id", "activity_tier")), cap, seed)


def _stratified(tiers: DataFrame, cap: int, seed: int) -> DataFrame:
    # ``tiers`` is materialised: the sizes, the candidate counts and the draw all read it.
    quota = cap // len(TIER_NAMES)
    sizes = tier_sizes(tiers)
    quotas = {t: quota for t in TIER_NAMES}
    return smallest_by_hash(tiers, "activity_tier", quotas, sizes, seed)


def _ids_join(df: DataFrame, ids: DataFrame, how: str, n_ids: int) -> DataFrame:
    ids = ids.select("card_id")
    if n_ids <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, "card_id", how)


def sample_top_up(tiers: DataFrame, cap: int = 25_000, seed: int = 42) -> DataFrame:
    """The quota draw plus a uniform top-up from undrawn cards up to the cap.

    Columns: card_id, activity_tier, drawn_by ('quota' or 'top_up').
    """
    return _top_up(cut_lineage(tiers.select("card_id", "activity_tier")), cap, seed)


def _top_up(tiers: DataFrame, cap: int, seed: int) -> DataFrame:
    # The per-card tier table is read several times, so it comes in materialised; so is the
    # quota draw (at most ``cap`` rows), which is counted, anti-joined and returned.
    drawn = cut_lineage(_stratified(tiers, cap, seed).withColumn("drawn_by", F.lit("quota")))
    n_drawn = drawn.count()
    remaining = cap - n_drawn
    if remaining <= 0:
        return drawn
    undrawn = _ids_join(tiers, drawn, "left_anti", n_drawn)
    n_undrawn = undrawn.count()
    extra = smallest_by_hash(undrawn, None, {None: remaining}, {None: n_undrawn}, seed + 1)
    return drawn.unionByName(extra.withColumn("drawn_by", F.lit("top_up")))


def restrict_to_sample(clean: DataFrame, cap: int | None = 25_000, seed: int = 42) -> DataFrame:
    """Every clean row when there are at most ``cap`` cards, else the rows of sampled cards.

    Without a cap (``None``) every clean row is kept, however many cards there are.

    One pass over the transactions builds the per-card tier table, which is materialised and
    gives the card count; the sample is drawn from it and semi-joined back.
    """
    if cap is None:
        return clean
    keyed = clean.where(F.col("card_id").isNotNull())
    tiers = cut_lineage(activity_tier(client_activity(clean)).select("card_id", "activity_tier"))
    n_cards = tiers.count()
    if n_cards <= cap:
        return clean
    sample = _top_up(tiers, cap, seed)
    return _ids_join(keyed, sample, "left_semi", cap)
