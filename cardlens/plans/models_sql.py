"""Reference SQL (DuckDB dialect) for the jobs over stored segment models and card features.

Scoring with a stored model is fully determined by the model table, so every per-cluster
analysis has an exact statement here. The tests run them in DuckDB over ``card_txns`` and
``segment_models`` and compare with the Spark jobs.
"""

from __future__ import annotations

from cardlens.config import (
    CATEGORY_MCC,
    DEFAULT_DESCRIPTION,
    FEATURE_WEIGHTS,
    GROUPS,
    LABEL_RULES,
    PROFILE_FEATURES,
    SEGMENT_DESCRIPTIONS,
)
from cardlens.plans.transactions_sql import CARD_FEATURES

_MODEL = list(FEATURE_WEIGHTS)
_RATIOS = [f"{g}_spending_ratio" for g in GROUPS]


def _feature_expr(f: str) -> str:
    if f == "has_foreign_txn":
        return "CASE WHEN has_foreign_txn THEN 1.0 ELSE 0.0 END AS has_foreign_txn"
    if f.endswith("_spending_ratio"):
        g = f[: -len("_spending_ratio")]
        return f"{g}_spending_amount / total_amount AS {f}"
    return f"{f}::DOUBLE AS {f}"


CARDS = CARD_FEATURES + """,
cards AS (SELECT card_id, """ + ", ".join(
    _feature_expr(f) for f in dict.fromkeys(_MODEL + list(PROFILE_FEATURES))) + " FROM feats)"

WEIGHT_FEATURES = f"WITH {CARDS} SELECT card_id, " + ", ".join(
    f"{f} * {w} AS {f}" for f, w in FEATURE_WEIGHTS.items()) + " FROM cards"

MINMAX_RESCALE = f"""WITH {CARDS},
b AS (SELECT min(total_amount) AS a0, max(total_amount) AS a1,
             min(transaction_count) AS c0, max(transaction_count) AS c1 FROM cards)
SELECT card_id,
       CASE WHEN a1 = a0 THEN 50.0 ELSE 10 + 90 * (total_amount - a0) / (a1 - a0) END
         AS marker_size,
       CASE WHEN c1 = c0 THEN 0.5 ELSE 0.3 + 0.5 * (transaction_count - c0) / (c1 - c0) END
         AS opacity
FROM cards, b"""

SCORES = CARDS + f""",
x AS (UNPIVOT (SELECT card_id, {', '.join(_MODEL)} FROM cards)
      ON {', '.join(_MODEL)} INTO NAME feature VALUE x),
z AS (SELECT m.model_id, m.k, x.card_id, m.feature, m.centroid,
             CASE WHEN m.scale = 0 THEN 0.0
                  ELSE (least(greatest(x.x, m.clip_lo), m.clip_hi) - m.center) / m.scale END AS z
      FROM x JOIN segment_models m USING (feature)),
d AS (SELECT model_id, card_id, i AS cluster,
             sum((z - centroid[i + 1]) * (z - centroid[i + 1])) AS sq_distance
      FROM (SELECT *, unnest(range(k)) AS i FROM z) GROUP BY ALL),
scores AS (
  SELECT model_id, card_id, CAST(cluster AS INTEGER) AS cluster, sq_distance FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, card_id
                                 ORDER BY sq_distance, cluster) AS rn FROM d)
  WHERE rn = 1),
assigned AS (SELECT s.model_id, s.cluster, s.sq_distance, c.* FROM scores s JOIN cards c
             USING (card_id))"""

SCORE_CARDS_WITH_MODEL = f"WITH {SCORES} SELECT model_id, card_id, cluster, sq_distance FROM scores"

CLUSTER_INERTIA = f"""WITH {SCORES}
SELECT model_id, count(*) AS cards, sum(sq_distance) AS inertia FROM scores GROUP BY model_id"""

CLUSTER_DISTRIBUTION = f"""WITH {SCORES},
c AS (SELECT model_id, cluster, count(*) AS clients FROM scores GROUP BY ALL)
SELECT model_id, cluster, clients,
       100.0 * clients / sum(clients) OVER (PARTITION BY model_id) AS percent
FROM c"""

_MEAN_FEATURES = ["total_amount", "transaction_count", "unique_merchants", "unique_cities",
                  "weekend_ratio", "has_foreign_txn", "unique_currencies"]

MEANS = SCORES + """,
means AS (
  SELECT model_id, cluster, """ + ", ".join(f"avg({f}) AS {f}" for f in _MEAN_FEATURES + _RATIOS) + """,
         avg(total_amount) / 1000000.0 AS amount_millions,
         avg(cosmetic_spending_ratio + fashion_spending_ratio + beauty_salons_spending_ratio)
           AS shopping_ratio
  FROM assigned GROUP BY model_id, cluster)"""

CLUSTER_MEANS = f"WITH {MEANS} SELECT * FROM means"

_RULE_CASE = "CASE " + " ".join(
    f"WHEN {cond} THEN {i + 1}" for i, (cond, _) in enumerate(LABEL_RULES)) + \
    f" ELSE {len(LABEL_RULES) + 1} END"
_LABEL_CASE = "CASE rule " + " ".join(
    f"WHEN {i + 1} THEN '{label}'" for i, (_, label) in enumerate(LABEL_RULES)) + \
    " ELSE 'Cluster ' || CAST(cluster AS VARCHAR) END"

LABELS = MEANS + f""",
rule_inputs AS (
  SELECT model_id, cluster, total_amount / 1000000.0 AS amt, transaction_count AS cnt,
         unique_currencies AS cur, has_foreign_txn AS frn, cash_withdrawal_spending_ratio AS cash,
         ecom_spending_ratio AS ecom, pos_spending_ratio AS pos, shopping_ratio AS shop
  FROM means),
ruled AS (SELECT model_id, cluster, {_RULE_CASE} AS rule FROM rule_inputs),
labels AS (SELECT model_id, cluster, {_LABEL_CASE} AS cluster_label, CAST(rule AS INTEGER) AS rule
           FROM ruled)"""

LABEL_CLUSTERS = f"WITH {LABELS} SELECT * FROM labels"

_KIND = {g: ("category" if g in CATEGORY_MCC else "type") for g in GROUPS}

SIGNIFICANT_SHARES = f"WITH {MEANS} " + " UNION ALL ".join(
    f"SELECT model_id, cluster, '{_KIND[g]}' AS kind, '{g}' AS name, {g}_spending_ratio AS ratio "
    f"FROM means WHERE {g}_spending_ratio > {0.05 if _KIND[g] == 'category' else 0.10}"
    for g in GROUPS)

_DESC_CASE = "CASE cluster_label " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in SEGMENT_DESCRIPTIONS.items()) + \
    f" ELSE '{DEFAULT_DESCRIPTION}' END"

SEGMENT_LABEL_COUNTS = f"""WITH {LABELS},
c AS (SELECT s.model_id, l.cluster_label, count(DISTINCT s.cluster) AS clusters,
             count(*) AS clients
      FROM scores s JOIN labels l USING (model_id, cluster) GROUP BY ALL)
SELECT model_id, cluster_label, clusters, clients,
       clients / sum(clients) OVER (PARTITION BY model_id) AS share
FROM c"""

COMPARE_MODEL_ASSIGNMENTS = f"""WITH {SCORES}
SELECT a.model_id AS model_a, b.model_id AS model_b, a.cluster AS cluster_a,
       b.cluster AS cluster_b, count(*) AS cards
FROM scores a JOIN scores b ON a.card_id = b.card_id AND a.model_id < b.model_id
GROUP BY ALL"""

TIER_BY_CLUSTER = f"""WITH {SCORES}
SELECT model_id, cluster,
       CASE WHEN transaction_count <= 10 THEN 'Low' WHEN transaction_count <= 50 THEN 'Medium'
            WHEN transaction_count <= 200 THEN 'High' ELSE 'VeryHigh' END AS activity_tier,
       count(*) AS cards
FROM assigned GROUP BY ALL"""


def _r2(x: str) -> str:
    return f"round_even({x} * 100, 0) / 100"


CLUSTER_PROFILES = f"""WITH {SCORES}
SELECT model_id, cluster, """ + ", ".join(
    f"{_r2(f'avg({f})')} AS {f}_mean, {_r2(f'median({f})')} AS {f}_median"
    for f in PROFILE_FEATURES) + """, count(*) AS clients_count
FROM assigned GROUP BY model_id, cluster"""

CLUSTER_CHART_DATA = f"""WITH {LABELS},
b AS (SELECT min(transaction_count) AS c0, max(transaction_count) AS c1 FROM cards),
per AS (
  SELECT a.model_id, a.cluster, count(*) AS clients,
         avg(a.travel_spending_ratio) AS travel_share, avg(a.auto_spending_ratio) AS auto_share,
         avg(CASE WHEN b.c1 = b.c0 THEN 0.5
                  ELSE 0.3 + 0.5 * (a.transaction_count - b.c0) / (b.c1 - b.c0) END)
           AS mean_opacity,
         avg(a.total_amount) AS amt, avg(a.transaction_count) AS cnt
  FROM assigned a, b GROUP BY ALL)
SELECT p.model_id, p.cluster, p.clients, p.travel_share, p.auto_share, p.mean_opacity,
       l.cluster_label || ' (Amount: ' || printf('%.1f', p.amt / 1000000.0) || 'M KZT, Txns: '
         || printf('%.0f', p.cnt) || ')' AS legend
FROM per p JOIN labels l USING (model_id, cluster)"""

DESCRIBE_SEGMENTS = f"""WITH {LABELS}
SELECT s.model_id, s.card_id, s.cluster, l.cluster_label,
       {_DESC_CASE.replace('cluster_label', 'l.cluster_label', 1)} AS segment_description
FROM scores s JOIN labels l USING (model_id, cluster)"""


# Model matrix: weights, 1st/99th percentile clipping (linear interpolation), non-finite to 0,
# then z-scores with the population deviation; a constant column becomes 0.
_Q_LO, _Q_HI = 0.01, 0.99

MATRIX = CARDS + """,
w AS (SELECT card_id, """ + ", ".join(f"{f} * {w} AS {f}" for f, w in FEATURE_WEIGHTS.items()) + """
      FROM cards),
q AS (SELECT """ + ", ".join(
    f"quantile_cont({f}, {_Q_LO}) AS lo_{f}, quantile_cont({f}, {_Q_HI}) AS hi_{f}"
    for f in _MODEL) + """ FROM w),
clipped AS (SELECT card_id, """ + ", ".join(
    f"CASE WHEN {f} > hi_{f} THEN hi_{f} WHEN {f} < lo_{f} THEN lo_{f} ELSE {f} END AS {f}"
    for f in _MODEL) + """ FROM w, q),
finite AS (SELECT card_id, """ + ", ".join(
    f"CASE WHEN isfinite({f}) THEN {f} ELSE 0.0 END AS {f}" for f in _MODEL) + """
      FROM clipped),
st AS (SELECT """ + ", ".join(
    f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}, min({f}) = max({f}) AS k_{f}"
    for f in _MODEL) + """ FROM finite),
matrix AS (SELECT card_id, """ + ", ".join(
    f"CASE WHEN k_{f} THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END AS {f}" for f in _MODEL) + """
      FROM finite, st)"""

WINSORIZE_FEATURES = f"WITH {MATRIX} SELECT * FROM clipped"

SANITIZE_NONFINITE = f"WITH {MATRIX} SELECT * FROM finite"

MODEL_MATRIX = f"WITH {MATRIX} SELECT * FROM matrix"

WEIGHTED_MODEL_MATRIX = f"WITH {MATRIX} SELECT card_id, " + ", ".join(
    f"{f} * {w} AS {f}" for f, w in FEATURE_WEIGHTS.items()) + " FROM matrix"

# Exact Euclidean silhouette of each stored model's assignment: every pair of cards (a card
# with itself adds 0 to its own cluster's sum and is left out of the count of others).
SILHOUETTES = SCORES + """,
zf AS (SELECT m.model_id, x.card_id, x.feature,
              CASE WHEN m.scale = 0 THEN 0.0
                   ELSE (least(greatest(x.x, m.clip_lo), m.clip_hi) - m.center) / m.scale END AS z
       FROM x JOIN segment_models m USING (feature)),
pair AS (SELECT a.model_id, a.card_id AS i, b.card_id AS j,
                sqrt(sum((a.z - b.z) * (a.z - b.z))) AS dist
         FROM zf a JOIN zf b ON a.model_id = b.model_id AND a.feature = b.feature
         GROUP BY ALL),
per AS (SELECT p.model_id, p.i, si.cluster AS ci, sj.cluster AS cj,
               sum(p.dist) AS dsum, count(*) AS n
        FROM pair p
        JOIN scores si ON si.model_id = p.model_id AND si.card_id = p.i
        JOIN scores sj ON sj.model_id = p.model_id AND sj.card_id = p.j
        GROUP BY ALL),
card AS (SELECT model_id, i,
                max(CASE WHEN ci = cj THEN n END) AS own_n,
                max(CASE WHEN ci = cj THEN dsum END) AS own_sum,
                min(CASE WHEN ci <> cj THEN dsum / n END) AS b,
                count(*) AS clusters
         FROM per GROUP BY ALL),
s AS (SELECT model_id, clusters,
             CASE WHEN own_n <= 1 OR b IS NULL THEN 0.0
                  WHEN greatest(own_sum / (own_n - 1), b) = 0 THEN 0.0
                  ELSE (b - own_sum / (own_n - 1)) / greatest(own_sum / (own_n - 1), b)
             END AS s
      FROM card),
sil AS (SELECT model_id, count(*) AS cards,
               CASE WHEN max(clusters) >= 2 THEN avg(s) END AS silhouette
        FROM s GROUP BY model_id)"""

SILHOUETTE_EXACT = f"WITH {SILHOUETTES} SELECT model_id, cards, silhouette FROM sil"

# At 5,000 clean cards or fewer the sampled silhouette scores every card, so it is exact.
SILHOUETTE_SAMPLED_UNDER_THRESHOLD = (
    f"WITH {SILHOUETTES} SELECT model_id, cards AS sample_cards, silhouette FROM sil")
