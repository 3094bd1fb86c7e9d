"""The Spark jobs against plain DuckDB statements of what they return."""

import pytest

from cardlens.plans import models as M
from cardlens.plans import models_sql as MS
from cardlens.plans import transactions as T
from cardlens.plans import transactions_sql as TS
from tests.compare import assert_same_rows, duck

CASES = [
    ("load_transactions", T.load_transactions, TS.LOAD_TRANSACTIONS, None),
    ("filter_positive_amount", T.filter_positive_amount, TS.FILTER_POSITIVE_AMOUNT, None),
    ("time_parts", T.time_parts, TS.TIME_PARTS, None),
    ("clean_transactions", T.clean_transactions, TS.CLEAN_TRANSACTIONS, None),
    ("tag_transaction_type", T.tag_transaction_type, TS.TAG_TRANSACTION_TYPE, None),
    ("tag_mcc_category", T.tag_mcc_category, TS.TAG_MCC_CATEGORY, None),
    ("parse_text_timestamps", T.parse_text_timestamps, TS.PARSE_TEXT_TIMESTAMPS, None),
    ("top_values", T.top_values, TS.TOP_VALUES, ["column_name", "rank"]),
    ("group_match_counts", T.group_match_counts, TS.GROUP_MATCH_COUNTS, ["kind", "name"]),
    ("amount_stats", T.amount_stats, TS.AMOUNT_STATS, ["card_id"]),
    ("merchant_city_diversity", T.merchant_city_diversity, TS.MERCHANT_CITY_DIVERSITY,
     ["card_id"]),
    ("foreign_flag", T.foreign_flag, TS.FOREIGN_FLAG, ["card_id"]),
    ("currency_diversity", T.currency_diversity, TS.CURRENCY_DIVERSITY, ["card_id"]),
    ("time_habits", T.time_habits, TS.TIME_HABITS, ["card_id"]),
    ("preferred_day", T.preferred_day, TS.PREFERRED_DAY, ["card_id"]),
    ("category_spend", T.category_spend, TS.CATEGORY_SPEND, ["card_id"]),
    ("type_spend", T.type_spend, TS.TYPE_SPEND, ["card_id"]),
    ("spend_shares", T.spend_shares, TS.SPEND_SHARES, ["card_id"]),
    ("activity_rates", T.activity_rates, TS.ACTIVITY_RATES, ["card_id"]),
    ("client_activity", T.client_activity, TS.CLIENT_ACTIVITY, ["card_id"]),
    ("activity_tier", T.activity_tier, TS.ACTIVITY_TIER, ["card_id"]),
    ("restrict_to_sample", T.restrict_to_sample, TS.RESTRICT_TO_SAMPLE_UNDER_CAP, None),
    ("dataset_summary", T.dataset_summary, TS.DATASET_SUMMARY_UNDER_CAP, None),
    ("ingest_text_export", T.ingest_text_export, TS.INGEST_TEXT_EXPORT, None),
    ("consolidate_transactions", T.consolidate_transactions, TS.CONSOLIDATE_TRANSACTIONS, None),
    ("weight_features", M.weight_features, MS.WEIGHT_FEATURES, ["card_id"]),
    ("winsorize_features", M.winsorize_features, MS.WINSORIZE_FEATURES, ["card_id"]),
    ("sanitize_nonfinite", M.sanitize_nonfinite, MS.SANITIZE_NONFINITE, ["card_id"]),
    ("model_matrix", M.model_matrix, MS.MODEL_MATRIX, ["card_id"]),
    ("weighted_model_matrix", M.weighted_model_matrix, MS.WEIGHTED_MODEL_MATRIX, ["card_id"]),
    ("silhouette_exact", M.silhouette_exact, MS.SILHOUETTE_EXACT, ["model_id"]),
    ("silhouette_sampled", M.silhouette_sampled, MS.SILHOUETTE_SAMPLED_UNDER_THRESHOLD,
     ["model_id"]),
    ("minmax_rescale", M.minmax_rescale, MS.MINMAX_RESCALE, ["card_id"]),
    ("score_cards_with_model", M.score_cards_with_model, MS.SCORE_CARDS_WITH_MODEL,
     ["model_id", "card_id"]),
    ("cluster_inertia", M.cluster_inertia, MS.CLUSTER_INERTIA, ["model_id"]),
    ("cluster_distribution", M.cluster_distribution, MS.CLUSTER_DISTRIBUTION,
     ["model_id", "cluster"]),
    ("cluster_means", M.cluster_means, MS.CLUSTER_MEANS, ["model_id", "cluster"]),
    ("label_clusters", M.label_clusters, MS.LABEL_CLUSTERS, ["model_id", "cluster"]),
    ("significant_shares", M.significant_shares, MS.SIGNIFICANT_SHARES,
     ["model_id", "cluster", "name"]),
    ("describe_segments", M.describe_segments, MS.DESCRIBE_SEGMENTS, ["model_id", "card_id"]),
    ("cluster_profiles", M.cluster_profiles, MS.CLUSTER_PROFILES, ["model_id", "cluster"]),
    ("cluster_chart_data", M.cluster_chart_data, MS.CLUSTER_CHART_DATA, ["model_id", "cluster"]),
    ("segment_label_counts", M.segment_label_counts, MS.SEGMENT_LABEL_COUNTS,
     ["model_id", "cluster_label"]),
    ("compare_model_assignments", M.compare_model_assignments, MS.COMPARE_MODEL_ASSIGNMENTS,
     ["model_a", "model_b", "cluster_a", "cluster_b"]),
    ("tier_by_cluster", M.tier_by_cluster, MS.TIER_BY_CLUSTER,
     ["model_id", "cluster", "activity_tier"]),
]


# These round means to cents. Two engines add the same doubles in a different order, so a
# mean that sits on a half cent can round either way; allow one cent there and nowhere else.
ROUNDED_TO_CENTS = {"cluster_profiles", "cluster_chart_data", "cluster_distribution"}


def _tolerance(name):
    return 0.0100001 if name in ROUNDED_TO_CENTS else 1e-9


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql, key):
    assert_same_rows(job(spark, sf001), duck(sf001, sql), key, abs_=_tolerance(name))


ODD_CASES = [c for c in CASES if c[0] in {
    "load_transactions", "clean_transactions", "top_values", "amount_stats",
    "merchant_city_diversity", "spend_shares", "activity_rates", "preferred_day",
    "score_cards_with_model", "cluster_profiles", "tag_mcc_category", "parse_text_timestamps",
    "ingest_text_export", "consolidate_transactions", "model_matrix", "silhouette_exact"}]


@pytest.mark.parametrize("name,job,sql,key", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql), key, abs_=_tolerance(name))
