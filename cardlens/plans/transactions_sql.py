"""Reference SQL (DuckDB dialect) for the transaction and card-feature jobs.

Each constant states, in plain SQL over the tables ``card_txns`` and ``card_txns_text``, what the
job of the same name returns. The tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from cardlens.config import CATEGORY_MCC, FOREIGN_CURRENCIES, TYPE_CODES


def _codes(codes) -> str:
    return ", ".join(str(c) for c in codes)


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


TYPED_ROWS = """
typed AS (
  SELECT transaction_id, card_id, transaction_timestamp,
         CASE WHEN isnan(transaction_amount_kzt) THEN NULL ELSE transaction_amount_kzt END
           AS transaction_amount_kzt,
         merchant_id, merchant_mcc, merchant_city, transaction_type, transaction_currency,
         acquirer_country_iso
  FROM card_txns)"""

CLEAN_ROWS = TYPED_ROWS + """,
clean AS (
  SELECT *, hour(transaction_timestamp) AS hour,
         isodow(transaction_timestamp) - 1 AS day_of_week,
         CASE WHEN isodow(transaction_timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM typed
  WHERE transaction_amount_kzt > 0 AND transaction_timestamp IS NOT NULL)"""

TEN = ("transaction_id, card_id, transaction_timestamp, transaction_amount_kzt, merchant_id, "
       "merchant_mcc, merchant_city, transaction_type, transaction_currency, acquirer_country_iso")

LOAD_TRANSACTIONS = f"WITH {TYPED_ROWS} SELECT * FROM typed"

FILTER_POSITIVE_AMOUNT = f"WITH {TYPED_ROWS} SELECT * FROM typed WHERE transaction_amount_kzt > 0"

TIME_PARTS = f"""WITH {CLEAN_ROWS}
SELECT transaction_id, card_id, transaction_timestamp, hour, day_of_week, is_weekend FROM clean"""

CLEAN_TRANSACTIONS = f"WITH {CLEAN_ROWS} SELECT * FROM clean"

_TYPE_CASE = " ".join(f"WHEN '{code}' THEN '{g}'" for g, code in TYPE_CODES.items())

TAG_TRANSACTION_TYPE = f"""WITH {CLEAN_ROWS}
SELECT transaction_id, card_id, transaction_type,
       CASE transaction_type {_TYPE_CASE} END AS type_group
FROM clean"""

_MCC_CASE = " ".join(f"WHEN mcc_code IN ({_codes(c)}) THEN '{g}'" for g, c in CATEGORY_MCC.items())

TAG_MCC_CATEGORY = f"""WITH t AS (
  SELECT source_file, line_no, merchant_mcc,
         TRY_CAST(trim(merchant_mcc) AS DOUBLE) AS d
  FROM card_txns_text),
c AS (
  SELECT *, CASE WHEN d IS NOT NULL AND NOT isnan(d) AND d = floor(d) AND abs(d) < 2147483648
                 THEN CAST(d AS INTEGER) END AS mcc_code
  FROM t)
SELECT source_file, line_no, merchant_mcc, mcc_code, CASE {_MCC_CASE} END AS mcc_category
FROM c"""

# Text layouts of transaction times in the export, tried in order (see functions.columns).
_TS_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "%Y-%m-%d %H:%M:%S"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "%Y-%m-%dT%H:%M:%S"),
    (r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}:\d{2}$", "%d.%m.%Y %H:%M:%S"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", "%m/%d/%Y %H:%M"),
    (r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"),
]
_TS_PARSE = "coalesce(" + ", ".join(
    f"CASE WHEN regexp_full_match(trim(transaction_timestamp), '{shape}') "
    f"THEN try_strptime(trim(transaction_timestamp), '{fmt}') END"
    for shape, fmt in _TS_LAYOUTS) + ")"

PARSE_TEXT_TIMESTAMPS = f"""SELECT * FROM (
  SELECT source_file, line_no, transaction_timestamp AS raw_timestamp,
         CAST({_TS_PARSE} AS TIMESTAMP) AS transaction_timestamp
  FROM card_txns_text) WHERE transaction_timestamp IS NOT NULL"""

TOP_VALUES = f"""WITH {CLEAN_ROWS},
v AS (
  SELECT 'merchant_mcc' AS column_name, CAST(merchant_mcc AS VARCHAR) AS value FROM clean
  UNION ALL SELECT 'transaction_type', transaction_type FROM clean
  UNION ALL SELECT 'transaction_currency', transaction_currency FROM clean),
c AS (SELECT column_name, value, count(*) AS count FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name
                                   ORDER BY count DESC, value ASC NULLS FIRST) AS rank FROM c)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM r WHERE rank <= 10"""

GROUP_MATCH_COUNTS = f"WITH {CLEAN_ROWS} " + " UNION ALL ".join(
    [f"SELECT 'category' AS kind, '{g}' AS name, count(*) FILTER (WHERE merchant_mcc IN "
     f"({_codes(c)})) AS count FROM clean" for g, c in CATEGORY_MCC.items()]
    + [f"SELECT 'type', '{g}', count(*) FILTER (WHERE transaction_type = '{code}') FROM clean"
       for g, code in TYPE_CODES.items()])

_PRED = {**{g: f"merchant_mcc IN ({_codes(c)})" for g, c in CATEGORY_MCC.items()},
         **{g: f"transaction_type = '{code}'" for g, code in TYPE_CODES.items()}}

_GROUP_AGGS = ",\n    ".join(
    f"coalesce(sum(transaction_amount_kzt) FILTER (WHERE {p}), 0)::DOUBLE AS {g}_spending_amount,"
    f" count(transaction_id) FILTER (WHERE {p})::DOUBLE AS {g}_transaction_count"
    for g, p in _PRED.items())

CARD_FEATURES = CLEAN_ROWS + f""",
feats AS (
  SELECT card_id,
    sum(transaction_amount_kzt) AS total_amount,
    avg(transaction_amount_kzt) AS avg_amount,
    coalesce(stddev_samp(transaction_amount_kzt), 0) AS std_amount,
    count(*)::DOUBLE AS transaction_count,
    median(transaction_amount_kzt) AS median_amount,
    min(transaction_timestamp) AS first_transaction,
    max(transaction_timestamp) AS last_transaction,
    count(DISTINCT merchant_id)::DOUBLE AS unique_merchants,
    count(DISTINCT merchant_city)::DOUBLE AS unique_cities,
    bool_or(acquirer_country_iso IS DISTINCT FROM 'KAZ') AS has_foreign_txn,
    count(DISTINCT transaction_currency) FILTER (
      WHERE transaction_currency IN ({_quoted(FOREIGN_CURRENCIES)}))::DOUBLE AS unique_currencies,
    avg(hour)::DOUBLE AS avg_hour,
    avg(is_weekend)::DOUBLE AS weekend_ratio,
    {_GROUP_AGGS}
  FROM clean WHERE card_id IS NOT NULL GROUP BY card_id)"""

AMOUNT_STATS = f"""WITH {CARD_FEATURES}
SELECT card_id, total_amount, avg_amount, std_amount, transaction_count, median_amount,
       first_transaction, last_transaction FROM feats"""

MERCHANT_CITY_DIVERSITY = f"""WITH {CARD_FEATURES}
SELECT card_id, unique_merchants, unique_cities FROM feats"""

FOREIGN_FLAG = f"WITH {CARD_FEATURES} SELECT card_id, has_foreign_txn FROM feats"

CURRENCY_DIVERSITY = f"WITH {CARD_FEATURES} SELECT card_id, unique_currencies FROM feats"

TIME_HABITS = f"WITH {CARD_FEATURES} SELECT card_id, avg_hour, weekend_ratio FROM feats"

PREFERRED_DAY = f"""WITH {CLEAN_ROWS},
d AS (SELECT card_id, day_of_week, count(*) AS n FROM clean WHERE card_id IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY n DESC, day_of_week) AS rn
      FROM d)
SELECT card_id, day_of_week::DOUBLE AS preferred_day FROM r WHERE rn = 1"""

CATEGORY_SPEND = f"WITH {CARD_FEATURES} SELECT card_id, " + ", ".join(
    f"{g}_spending_amount, {g}_transaction_count" for g in CATEGORY_MCC) + " FROM feats"

TYPE_SPEND = f"WITH {CARD_FEATURES} SELECT card_id, " + ", ".join(
    f"{g}_spending_amount, {g}_transaction_count" for g in TYPE_CODES) + " FROM feats"

SPEND_SHARES = f"WITH {CARD_FEATURES} SELECT card_id, " + ", ".join(
    f"{g}_spending_amount / total_amount AS {g}_spending_ratio, "
    f"{g}_transaction_count / transaction_count AS {g}_transaction_ratio" for g in _PRED
) + " FROM feats"

# Whole 24-hour periods between two times: epoch-second difference divided by a day.
_WHOLE_DAYS = ("floor((epoch(last_transaction) - epoch(first_transaction)) / 86400)")

ACTIVITY_RATES = f"""WITH {CARD_FEATURES},
a AS (SELECT *, ({_WHOLE_DAYS} + 1)::DOUBLE AS activity_days FROM feats)
SELECT card_id, activity_days,
       transaction_count / activity_days AS avg_daily_transactions,
       CASE WHEN avg_amount = 0 THEN 0 ELSE std_amount / avg_amount END
         AS coefficient_variation,
       total_amount / (activity_days / 30) AS avg_monthly_amount
FROM a"""

CLIENT_ACTIVITY = f"""WITH {CLEAN_ROWS}
SELECT card_id, count(*) AS txn_count, sum(transaction_amount_kzt) AS total_amount,
       min(transaction_timestamp) AS first_txn, max(transaction_timestamp) AS last_txn,
       CAST(floor((epoch(max(transaction_timestamp)) - epoch(min(transaction_timestamp)))
                  / 86400) + 1 AS BIGINT) AS activity_days
FROM clean WHERE card_id IS NOT NULL GROUP BY card_id"""

ACTIVITY_TIER = f"""WITH {CLEAN_ROWS}
SELECT card_id, count(*) AS txn_count,
       CASE WHEN count(*) <= 10 THEN 'Low' WHEN count(*) <= 50 THEN 'Medium'
            WHEN count(*) <= 200 THEN 'High' ELSE 'VeryHigh' END AS activity_tier
FROM clean WHERE card_id IS NOT NULL GROUP BY card_id"""

# With at most 25,000 clean cards, the card cap keeps every clean row.
RESTRICT_TO_SAMPLE_UNDER_CAP = f"WITH {CLEAN_ROWS} SELECT {TEN} FROM clean"

DATASET_SUMMARY_UNDER_CAP = f"""WITH {CLEAN_ROWS}
SELECT (SELECT count(*) FROM (DESCRIBE card_txns))::BIGINT AS column_count,
       (SELECT count(*) FROM card_txns) AS rows_before,
       (SELECT count(DISTINCT card_id) FROM card_txns) AS cards_before,
       (SELECT count(*) FROM clean) AS rows_after,
       (SELECT count(DISTINCT card_id) FROM clean) AS cards_after,
       (SELECT count(DISTINCT card_id) FROM clean) AS cards_sampled,
       (SELECT count(*) FROM clean) AS rows_sampled"""


# The branch text export typed: fields trimmed, empty as NULL; rows whose card id, time or
# amount is missing or unparseable are left out (they go to the quarantine).
_TEXT_FIELDS = ("transaction_id", "card_id", "transaction_timestamp", "transaction_amount_kzt",
                "merchant_id", "merchant_mcc", "merchant_city", "transaction_type",
                "transaction_currency", "acquirer_country_iso")

INGEST_TEXT_EXPORT = """WITH t AS (
  SELECT source_file, line_no, """ + ", ".join(
    f"nullif(trim({c}), '') AS {c}" for c in _TEXT_FIELDS) + """
  FROM card_txns_text),
p AS (SELECT *, CAST(""" + _TS_PARSE.replace("trim(transaction_timestamp)",
                                             "transaction_timestamp") + """ AS TIMESTAMP) AS ts,
             TRY_CAST(merchant_mcc AS DOUBLE) AS mcc_d
      FROM t)
SELECT transaction_id,
       CAST(card_id AS BIGINT) AS card_id,
       ts AS transaction_timestamp,
       CASE WHEN transaction_amount_kzt = 'NaN' THEN NULL
            ELSE CAST(transaction_amount_kzt AS DOUBLE) END AS transaction_amount_kzt,
       CASE WHEN regexp_full_match(merchant_id, '[0-9]+') THEN TRY_CAST(merchant_id AS BIGINT)
       END AS merchant_id,
       CASE WHEN mcc_d IS NOT NULL AND NOT isnan(mcc_d) AND mcc_d = floor(mcc_d)
                 AND abs(mcc_d) < 2147483648 THEN CAST(mcc_d AS INTEGER) END AS merchant_mcc,
       merchant_city, transaction_type, transaction_currency, acquirer_country_iso,
       source_file, line_no
FROM p
WHERE card_id IS NOT NULL AND regexp_full_match(card_id, '[0-9]+')
  AND TRY_CAST(card_id AS BIGINT) IS NOT NULL
  AND ts IS NOT NULL
  AND transaction_amount_kzt IS NOT NULL
  AND (regexp_full_match(transaction_amount_kzt, '-?[0-9]+(\\.[0-9]+)?')
       OR transaction_amount_kzt = 'NaN')"""

CONSOLIDATE_TRANSACTIONS = f"""WITH messages AS ({LOAD_TRANSACTIONS}),
export AS ({INGEST_TEXT_EXPORT})
SELECT 'messages' AS source, {TEN}, count(*) AS deliveries FROM messages GROUP BY ALL
UNION ALL SELECT 'export', {TEN}, count(*) FROM export GROUP BY ALL"""
