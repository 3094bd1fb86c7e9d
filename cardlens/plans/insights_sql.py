"""Reference SQL (DuckDB dialect) for the jobs that compare segments with all cards."""

from __future__ import annotations

from cardlens.plans.models_sql import SCORES

SIZES = SCORES + """,
sizes AS (SELECT model_id, cluster, count(*) AS size,
                 sum(count(*)) OVER (PARTITION BY model_id) AS all_cards
          FROM scores GROUP BY model_id, cluster)"""

SEGMENT_TOP_MERCHANTS = f"""WITH {SIZES},
visits AS (SELECT card_id, merchant_id, sum(transaction_amount_kzt) AS amount FROM clean
           WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY ALL),
overall AS (SELECT merchant_id, count(*) AS visitors FROM visits GROUP BY ALL),
counts AS (SELECT model_id, cluster, merchant_id, count(*) AS cards, sum(amount) AS amount
           FROM visits JOIN scores USING (card_id) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_id, cluster ORDER BY
              cards::HUGEINT * all_cards - visitors::HUGEINT * size DESC, merchant_id) AS rank
  FROM counts JOIN overall USING (merchant_id) JOIN sizes USING (model_id, cluster)
  WHERE cards::HUGEINT * all_cards > visitors::HUGEINT * size)
SELECT model_id, cluster, rank, merchant_id, cards, amount, cards / size AS reach,
       visitors / all_cards AS overall_reach
FROM ranked WHERE rank <= 10"""

# The register comes first, as later steps call the card features `cards` too.
SEGMENT_HOLDER_PROFILES = f"""WITH holders AS (
  SELECT card_id,
         CASE WHEN opened_on <> DATE '1900-01-01' AND opened_on <= DATE '2024-12-31'
              THEN date_sub('year', opened_on, DATE '2024-12-31') END::VARCHAR AS tenure_years,
         (birth_year // 10 * 10)::VARCHAR AS birth_decade,
         nullif(upper(trim(holder_type)), '') AS holder_type,
         nullif(upper(trim(home_city)), '') AS home_city
  FROM cards), {SIZES},
attributes AS (
  SELECT model_id, cluster, unnest(['tenure_years', 'birth_decade', 'holder_type', 'home_city'])
           AS attribute, unnest([tenure_years, birth_decade, holder_type, home_city]) AS value
  FROM scores LEFT JOIN holders USING (card_id)),
counts AS (SELECT model_id, cluster, attribute, value, count(*) AS cards FROM attributes
           GROUP BY ALL)
SELECT model_id, cluster, attribute, value, cards, cards / size AS share,
       sum(cards) OVER (PARTITION BY model_id, attribute, value) / all_cards AS overall_share
FROM counts JOIN sizes USING (model_id, cluster)"""

# What drift compares, for the cards and models that the tables hold.
CLUSTER_FEATURE_MEANS = f"""WITH {SCORES},
values AS (SELECT s.model_id, s.cluster, z.feature, x.x, z.z FROM scores s
           JOIN z USING (model_id, card_id) JOIN x USING (card_id, feature))
SELECT model_id, cluster, feature, count(*) AS cards, avg(x) AS mean, avg(z) AS z
FROM values GROUP BY ALL"""
