"""Segment models and the analyses built on a card -> cluster assignment.

A segment model is a small table: per feature its clip bounds, centre, scale and one centroid
coordinate per cluster. Models are read once (their size is checked) and compiled into column
expressions, so scoring every card under every model is a single narrow pass over the card
table: one struct per model, unrolled distance sums and an ``array_min`` argmin, then
``inline``. Per-cluster analyses are aggregations keyed by (model_id, cluster): few, but
possibly very large groups, so everything is algebraic except the medians, which use the
skew-safe quantile operator.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG, PROFILE_FEATURES, SegmentationConfig
from cardlens.functions.columns import decimal_text, round_half_even, sql_double, sql_name
from cardlens.operators.clustering import KMeansFit, nearest
from cardlens.operators.preparation import MatrixParams
from cardlens.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
)
from cardlens.operators.sampling import tier_of
from cardlens.session import cut_lineage

KEY = "card_id"
GROUP = ["model_id", "cluster"]


@dataclass
class SegmentModel:
    model_id: int
    k: int
    params: MatrixParams
    centroids: list[list[float]]
    trained_at: datetime | None = None

    @property
    def features(self) -> tuple[str, ...]:
        return self.params.features


def collect_models(models: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG
                   ) -> list[SegmentModel]:
    """Stored models as Python values. A scoring plan has an expression for every model, so there
    can't be more of them than a plan, and the driver that makes it, can hold."""
    by_model: dict[int, dict[str, object]] = defaultdict(dict)
    ks: dict[int, int] = {}
    for r in models.collect():
        by_model[r["model_id"]][r["feature"]] = r
        ks[r["model_id"]] = r["k"]
    out = []
    for mid in sorted(by_model):
        feats = by_model[mid]
        names = [f for f in config.model_features if f in feats]
        missing = [f for f in config.model_features if f not in feats]
        if missing:
            raise ValueError(f"Model {mid} lacks feature(s): {', '.join(missing)}")
        params = MatrixParams(
            features=tuple(names),
            weights={f: feats[f]["weight"] for f in names},
            clip_lo={f: feats[f]["clip_lo"] for f in names},
            clip_hi={f: feats[f]["clip_hi"] for f in names},
            center={f: feats[f]["center"] for f in names},
            scale={f: feats[f]["scale"] for f in names},
            weights_first=False,
        )
        k = ks[mid]
        cents = [[float(feats[f]["centroid"][i]) for f in names] for i in range(k)]
        trained_at = max((r["trained_at"] for r in feats.values()
                          if "trained_at" in r and r["trained_at"]), default=None)
        out.append(SegmentModel(int(mid), int(k), params, cents, trained_at))
    return out


def model_from_fit(model_id: int, fit: KMeansFit, params: MatrixParams) -> SegmentModel:
    """The fit in the form in which models are stored, so that it scores alike before and after.

    Clip bounds, centres and scales are those of the features themselves. Where they were fitted on
    features times weights, the weights are taken out; the standardised values stay the same.
    """
    def unweighted(values: dict[str, float]) -> dict[str, float]:
        return {f: v / params.weights[f] if params.weights_first else v for f, v in values.items()}

    plain = MatrixParams(
        features=params.features, weights=params.weights, clip_lo=unweighted(params.clip_lo),
        clip_hi=unweighted(params.clip_hi), center=unweighted(params.center),
        scale=unweighted(params.scale), weights_first=False)
    return SegmentModel(model_id, fit.k, plain, fit.centroids, datetime.now().replace(microsecond=0))


def models_table(spark, models: list[SegmentModel]) -> DataFrame:
    """Models in the stored layout: one row per model and feature."""
    rows = []
    for m in models:
        p = m.params
        rows += [(m.model_id, m.k, f, p.weights[f], p.clip_lo[f], p.clip_hi[f], p.center[f],
                  p.scale[f], [float(c[j]) for c in m.centroids], m.trained_at)
                 for j, f in enumerate(p.features)]
    return spark.createDataFrame(
        rows, "model_id bigint, k int, feature string, weight double, clip_lo double, "
              "clip_hi double, center double, scale double, centroid array<double>, "
              "trained_at timestamp_ntz")


def z_columns(model: SegmentModel) -> dict[str, Column]:
    """The model's standardized feature expressions over a card-feature table: weight (when
    the model weights first), clip, missing to 0, then centre and scale. Written as SQL text so
    that building them costs one JVM call per feature."""
    p = model.params
    out = {}
    for f in p.features:
        x = f"CAST({sql_name(f)} AS DOUBLE)"
        if p.weights_first:
            x = f"({x} * {sql_double(p.weights[f])})"
        v = f"least(greatest({x}, {sql_double(p.clip_lo[f])}), {sql_double(p.clip_hi[f])})"
        v = f"nanvl(coalesce({v}, 0D), 0D)"
        s = p.scale[f]
        expr = f"({v} - {sql_double(p.center[f])}) / {sql_double(s)}" if s else "0D"
        out[f] = F.expr(expr)
    return out


def z_name(model: SegmentModel, j: int) -> str:
    return f"_z{model.model_id}_{j}"


def with_z_columns(cf: DataFrame, models: list[SegmentModel], keep) -> DataFrame:
    """``keep`` columns plus every model's standardized features as _z<model>_<j> columns.

    Computing them in their own projection keeps each distance sum a short expression over
    columns, instead of repeating the clip-and-scale expression for every centroid.
    """
    zs = []
    for m in models:
        z = z_columns(m)
        zs += [z[f].alias(z_name(m, j)) for j, f in enumerate(m.features)]
    return cf.select(*keep, *zs)


def nearest_centroid(model: SegmentModel) -> Column:
    """Nearest centroid over the model's _z columns (see ``with_z_columns``)."""
    return nearest([z_name(model, j) for j in range(len(model.features))], model.centroids)


def score_cards(cf: DataFrame, models: list[SegmentModel], keep=(KEY,)) -> DataFrame:
    """One row per (model, card): the nearest cluster (lowest id on ties) and its squared
    distance in the model's standardized space.

    Each model is its own narrow projection over the card table (unioned), which keeps every
    generated method well inside the JVM's size limit however many models there are.
    """
    parts = []
    for m in models:
        staged = with_z_columns(cf, [m], keep)
        best = nearest_centroid(m)
        parts.append(staged.select(
            F.lit(m.model_id).cast("bigint").alias("model_id"), *keep,
            best["c"].cast("int").alias("cluster"), best["d"].cast("double").alias("sq_distance")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assigned_features(cf: DataFrame, models: list[SegmentModel], columns=PROFILE_FEATURES
                      ) -> DataFrame:
    """Card features (has_foreign_txn as 0/1) next to each model's cluster."""
    cols = [F.col(c).cast("double").alias(c) for c in columns]
    return score_cards(cf.select(KEY, *cols), models, keep=(KEY, *columns))


# ---------------------------------------------------------------------------------------------
# Per-cluster analyses. ``assigned`` has model_id, cluster, card_id and card features.


def cluster_distribution(assigned: DataFrame) -> DataFrame:
    counts = assigned.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("clients"))
    total = F.sum("clients").over(Window.partitionBy("model_id"))
    return counts.select(*GROUP, "clients",
                         (F.lit(100.0) * F.col("clients") / total).alias("percent"))


MEAN_FEATURES = ("total_amount", "transaction_count", "unique_merchants", "unique_cities",
                 "weekend_ratio", "has_foreign_txn", "unique_currencies")


def cluster_means(assigned: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unrounded per-cluster means that segment names are decided on; each card counts once."""
    ratios = [f"{g}_spending_ratio" for g in config.groups]
    shop = F.col("cosmetic_spending_ratio") + F.col("fashion_spending_ratio") + \
        F.col("beauty_salons_spending_ratio")
    means = assigned.groupBy(*GROUP).agg(
        *[F.avg(f).alias(f) for f in MEAN_FEATURES + tuple(ratios)],
        F.avg(shop).alias("shopping_ratio"))
    return means.select(*GROUP, *MEAN_FEATURES, *ratios,
                        (F.col("total_amount") / F.lit(1_000_000.0)).alias("amount_millions"),
                        "shopping_ratio")


def label_expr(config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    """struct(label, rule) of the first matching rule, over columns amt, cnt, cur, frn, cash,
    ecom, pos, shop and cluster."""
    out = None
    for i, (cond, label) in enumerate(config.label_rules):
        val = F.struct(F.lit(label).alias("label"), F.lit(i + 1).alias("rule"))
        c = F.coalesce(F.expr(cond), F.lit(False))
        out = F.when(c, val) if out is None else out.when(c, val)
    fallback = F.struct(F.concat(F.lit("Cluster "), F.col("cluster").cast("string")).alias("label"),
                        F.lit(len(config.label_rules) + 1).alias("rule"))
    return out.otherwise(fallback)


def label_clusters(means: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """cluster_label and rule number per (model_id, cluster)."""
    keys = [c for c in GROUP if c in means.columns]
    inputs = means.select(
        *keys,
        (F.col("total_amount") / F.lit(1_000_000.0)).alias("amt"),
        F.col("transaction_count").alias("cnt"),
        F.col("unique_currencies").alias("cur"),
        F.col("has_foreign_txn").alias("frn"),
        F.col("cash_withdrawal_spending_ratio").alias("cash"),
        F.col("ecom_spending_ratio").alias("ecom"),
        F.col("pos_spending_ratio").alias("pos"),
        F.col("shopping_ratio").alias("shop"),
    )
    lab = label_expr(config)
    return inputs.select(*keys, lab["label"].alias("cluster_label"),
                         lab["rule"].cast("int").alias("rule"))


def significant_shares(means: DataFrame, config: SegmentationConfig = DEFAULT_CONFIG,
                       category_min: float = 0.05, type_min: float = 0.10) -> DataFrame:
    """Groups whose mean spending share is strictly above the bound of their kind."""
    rows = F.array(*[
        F.struct(F.lit("category" if g in config.categories else "type").alias("kind"),
                 F.lit(g).alias("name"), F.col(f"{g}_spending_ratio").alias("ratio"))
        for g in config.groups])
    long = means.select(*GROUP, F.inline(rows))
    bound = F.when(F.col("kind") == "category", F.lit(category_min)).otherwise(F.lit(type_min))
    return long.where(F.col("ratio") > bound).select(*GROUP, "kind", "name",
                                                     F.col("ratio").cast("double"))


def label_lookup(labels: DataFrame) -> dict[tuple[int, int], str]:
    """The label of each cluster; there are no more than the scored models have clusters."""
    return {(r["model_id"], r["cluster"]): r["cluster_label"] for r in labels.collect()}


def label_column(lookup: dict[tuple[int, int], str]) -> Column:
    """The label of (model_id, cluster) from a small, collected lookup, as a map literal."""
    if not lookup:
        return F.lit(None).cast("string")
    m = F.create_map(*[x for (mid, c), lab in sorted(lookup.items())
                       for x in (F.lit(f"{mid}:{c}"), F.lit(lab))])
    return F.element_at(m, F.concat_ws(":", F.col("model_id").cast("string"),
                                       F.col("cluster").cast("string")))


def description_column(label: Column, config: SegmentationConfig = DEFAULT_CONFIG) -> Column:
    m = F.create_map(*[x for k, v in config.descriptions.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, label), F.lit(config.default_description))


def describe_segments(assigned: DataFrame, lookup, config: SegmentationConfig = DEFAULT_CONFIG
                      ) -> DataFrame:
    label = label_column(lookup)
    return assigned.select("model_id", KEY, "cluster", label.alias("cluster_label")).withColumn(
        "segment_description", description_column(F.col("cluster_label"), config))


def cluster_profiles(assigned: DataFrame, features=PROFILE_FEATURES, keys=GROUP,
                     exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Rounded mean and median of each profile feature per cluster, and the card count."""
    keys = list(keys)
    features = list(features)
    means = assigned.groupBy(*keys).agg(*[F.avg(f).alias(f"{f}_mean") for f in features],
                                        F.count(F.lit(1)).alias("clients_count"))
    long = assigned.unpivot([*keys, KEY], features, "feature", "value")
    if exact:
        med = exact_quantiles(long, keys + ["feature"], "value", [0.5], ["median"])
    else:
        med = approx_quantiles(long, keys + ["feature"], "value", [0.5], ["median"], accuracy)
    wide = med.groupBy(*keys).agg(*[
        F.max(F.when(F.col("feature") == f, F.col("median"))).alias(f"{f}_median")
        for f in features])
    joined = means.join(wide, keys, "left")
    cols = []
    for f in features:
        cols += [round_half_even(f"{f}_mean").alias(f"{f}_mean"),
                 round_half_even(f"{f}_median").alias(f"{f}_median")]
    return joined.select(*[F.col(k) for k in keys], *cols,
                         F.col("clients_count").cast("bigint"))


def cluster_chart_data(assigned: DataFrame, lookup, count_bounds: tuple) -> DataFrame:
    """Per cluster: clients, travel and auto shares, mean opacity and the legend text."""
    from cardlens.operators.projection import rescale

    opacity = rescale("transaction_count", count_bounds, 0.3, 0.8, 0.5)
    per = assigned.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("clients"),
        F.avg("travel_spending_ratio").alias("travel_share"),
        F.avg("auto_spending_ratio").alias("auto_share"),
        F.avg(opacity).alias("mean_opacity"),
        F.avg("total_amount").alias("_amt"),
        F.avg("transaction_count").alias("_cnt"))
    legend = F.concat(label_column(lookup), F.lit(" (Amount: "),
                      decimal_text(F.col("_amt") / F.lit(1_000_000.0), 1), F.lit("M KZT, Txns: "),
                      decimal_text(F.col("_cnt"), 0), F.lit(")"))
    return per.select(*GROUP, "clients", "travel_share", "auto_share",
                      F.col("mean_opacity").cast("double"), legend.alias("legend"))


def segment_label_counts(assigned: DataFrame, lookup) -> DataFrame:
    lab = assigned.select("model_id", "cluster", label_column(lookup).alias("cluster_label"))
    counts = lab.groupBy("model_id", "cluster_label").agg(
        F.count_distinct("cluster").alias("clusters"), F.count(F.lit(1)).alias("clients"))
    total = F.sum("clients").over(Window.partitionBy("model_id"))
    return counts.select("model_id", "cluster_label", "clusters", "clients",
                         (F.col("clients") / total).cast("double").alias("share"))


def compare_model_assignments(cf: DataFrame, models: list[SegmentModel]) -> DataFrame:
    """Cards per (cluster under model a, cluster under model b) for every pair a < b.

    Every model's cluster is computed in one projection over the card table, so each card row
    carries all its assignments and emits one (a, b) pair per pair of models: the number of
    pairs grows with the number of models, never with the cards. No join, and the shuffle moves
    only the partial counts.
    """
    ordered = sorted(models, key=lambda m: m.model_id)
    staged = with_z_columns(cf, ordered, (KEY,))
    clusters = staged.select(*[nearest_centroid(m)["c"].cast("int").alias(f"_c{m.model_id}")
                               for m in ordered])
    pairs = [F.struct(F.lit(a.model_id).cast("bigint").alias("model_a"),
                      F.lit(b.model_id).cast("bigint").alias("model_b"),
                      F.col(f"_c{a.model_id}").alias("cluster_a"),
                      F.col(f"_c{b.model_id}").alias("cluster_b"))
             for i, a in enumerate(ordered) for b in ordered[i + 1:]]
    schema = "model_a bigint, model_b bigint, cluster_a int, cluster_b int, cards bigint"
    if not pairs:
        return cf.sparkSession.createDataFrame([], schema)
    return (clusters.select(F.inline(F.array(*pairs)))
            .groupBy("model_a", "model_b", "cluster_a", "cluster_b")
            .agg(F.count(F.lit(1)).alias("cards")))


def tier_by_cluster(assigned: DataFrame) -> DataFrame:
    return (assigned.withColumn("activity_tier", tier_of("transaction_count"))
            .groupBy("model_id", "cluster", "activity_tier")
            .agg(F.count(F.lit(1)).alias("cards")))


def inertia_by_model(scores: DataFrame) -> DataFrame:
    return scores.groupBy("model_id").agg(F.count(F.lit(1)).alias("cards"),
                                          F.sum("sq_distance").cast("double").alias("inertia"))


def monthly_segments(clean: DataFrame, models: list[SegmentModel],
                     config: SegmentationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each card's cluster under each model, month by month, with the previous month's.

    The model features are rebuilt from each calendar month's clean rows alone (one algebraic
    ``groupBy`` on card and month, partial on every mapper) and scored like whole cards; the
    card-month table is materialised first, so scoring several models reads it, not the
    transactions, once per model. The
    previous cluster comes from a window over one card's months under one model, so a window
    partition holds one row per active month of one card. prev_month and prev_cluster are NULL
    in a card's first active month; a month without rows is skipped, not counted as a move.
    """
    from cardlens.operators.features import model_feature_aggs, model_features_from_aggs

    month = F.trunc(F.col("transaction_timestamp"), "month").alias("month")
    keyed = clean.where(F.col(KEY).isNotNull() & F.col("transaction_timestamp").isNotNull())
    agg = keyed.groupBy(KEY, month).agg(*model_feature_aggs(config))
    feats = cut_lineage(model_features_from_aggs(agg, config, keys=(KEY, "month")))
    scored = score_cards(feats, models, keep=(KEY, "month"))
    w = Window.partitionBy("model_id", KEY).orderBy("month")
    return scored.select(
        "model_id", KEY, "month", "cluster",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("cluster").over(w).alias("prev_cluster"))
