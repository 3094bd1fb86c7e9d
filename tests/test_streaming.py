"""Stream jobs: feed part of the table, stop, feed the rest, resume from the checkpoint, and
compare the final tables with the batch jobs over the whole table."""

import pytest
from pyspark.sql import functions as F

from cardlens.config import DEFAULT_CONFIG
from cardlens.plans import models as M
from cardlens.plans import transactions as T
from cardlens.streaming import jobs
from tests.compare import assert_same_rows


def _months(spark, data_dir):
    src = spark.read.parquet(f"{data_dir}/card_txns.parquet")
    month = F.date_trunc("month", F.col("ingested_at"))
    months = sorted(r[0] for r in src.select(month.alias("m")).distinct().collect())
    return src, month, months


def _land(src, month, months, folder):
    for m in months:
        src.where(month == F.lit(m)).coalesce(2).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def halves(spark, sf001):
    src, month, months = _months(spark, sf001)
    cut = len(months) // 2
    return src, month, months[:cut], months[cut:]


def _two_runs(spark, tmp_path, halves, run, between=lambda: None):
    src, month, first, second = halves
    feed = str(tmp_path / "landing")
    _land(src, month, first, feed)
    partial = run(feed).toPandas()
    between()
    _land(src, month, second, feed)
    return partial, run(feed)


def test_stream_clean_transactions_resumes_without_loss_or_repeats(spark, sf001, tmp_path, halves):
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    partial, final = _two_runs(
        spark, tmp_path, halves,
        lambda feed: jobs.stream_clean_transactions(spark, feed, table, ckpt, files_per_batch=3))
    expect = T.clean_transactions(spark, sf001)
    assert 0 < len(partial) < expect.count()
    cols = expect.columns
    assert_same_rows(final.select(*cols), expect.toPandas(), None)


def test_stream_activity_tiers_match_batch_and_only_rise(spark, sf001, tmp_path, halves):
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    partial, final = _two_runs(
        spark, tmp_path, halves,
        lambda feed: jobs.stream_activity_tiers(spark, feed, table, ckpt, files_per_batch=3),
        between=lambda: jobs.KeyedTable(table, ["card_id"]).compact(spark))
    assert_same_rows(final, T.activity_tier(spark, sf001).toPandas(), ["card_id"])
    order = {"Low": 0, "Medium": 1, "High": 2, "VeryHigh": 3}
    now = final.toPandas().set_index("card_id")
    for cid, tier in zip(partial["card_id"], partial["activity_tier"]):
        assert order[now.loc[cid, "activity_tier"]] >= order[tier]


def test_stream_group_match_counts_sum_to_batch_counts(spark, sf001, tmp_path, halves):
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _, final = _two_runs(
        spark, tmp_path, halves,
        lambda feed: jobs.stream_group_match_counts(spark, feed, table, ckpt, files_per_batch=3))
    pdf = final.toPandas()
    assert not pdf.duplicated(["day", "kind", "name"]).any()
    clean = T.clean_transactions(spark, sf001).toPandas()
    day = clean["transaction_timestamp"].dt.date
    expect = {}
    for g, codes in DEFAULT_CONFIG.categories.items():
        for d, n in clean[clean["merchant_mcc"].isin(codes)].groupby(day).size().items():
            expect[(d, "category", g)] = n
    for g, code in DEFAULT_CONFIG.types.items():
        for d, n in clean[clean["transaction_type"] == code].groupby(day).size().items():
            expect[(d, "type", g)] = n
    got = {(r.day, r.kind, r.name): r.count for r in pdf.itertuples()}
    assert got == expect
    totals = pdf.groupby(["kind", "name"])["count"].sum().to_dict()
    batch = {(r["kind"], r["name"]): r["count"]
             for r in T.group_match_counts(spark, sf001).collect() if r["count"]}
    assert totals == batch


def test_stream_score_cards_match_batch_scores(spark, sf001, tmp_path, halves):
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    models = spark.read.parquet(f"{sf001}/segment_models.parquet")
    _, final = _two_runs(
        spark, tmp_path, halves,
        lambda feed: jobs.stream_score_cards(spark, feed, models, table, ckpt, files_per_batch=3))
    expect = M.score_cards_with_model(spark, sf001, out_dir=str(tmp_path / "batch")).toPandas()
    assert_same_rows(final, expect, ["model_id", "card_id"], abs_=1e-9)


def test_keyed_table_keeps_latest_batch_per_key(spark, tmp_path):
    kt = jobs.KeyedTable(str(tmp_path / "kt"), ["card_id"])
    kt.write_batch(spark.createDataFrame([(1, 5), (2, 7)], "card_id bigint, n bigint"), 0)
    kt.write_batch(spark.createDataFrame([(1, 9)], "card_id bigint, n bigint"), 1)
    # Replaying batch 1 replaces its own output only.
    kt.write_batch(spark.createDataFrame([(1, 11)], "card_id bigint, n bigint"), 1)
    got = sorted((r["card_id"], r["n"]) for r in kt.read(spark).collect())
    assert got == [(1, 11), (2, 7)]


def test_compacted_table_reads_the_same_from_fewer_folders(spark, tmp_path):
    kt, schema = jobs.KeyedTable(str(tmp_path / "kt"), ["card_id"]), "card_id bigint, n bigint"
    rows = lambda: sorted(tuple(r) for r in kt.read(spark).collect())
    for batch in range(12):
        kt.write_batch(spark.createDataFrame([(batch % 5, batch), (9, -batch)], schema), batch)
    before = rows()
    kt.compact(spark, after=12)
    assert kt._parts(spark) == (None, list(range(12)))
    kt.compact(spark)
    assert rows() == before and kt._parts(spark) == (11, [])
    # A snapshot that was not finished is no snapshot, and a replayed batch changes nothing.
    (tmp_path / "kt" / "_snapshot=99").mkdir()
    kt.write_batch(spark.createDataFrame([(1, 11), (9, -11)], schema), 11)
    kt.write_batch(spark.createDataFrame([(2, 50)], schema), 12)
    assert kt._parts(spark) == (11, [12])
    assert rows() == [(2, 50) if key == 2 else (key, n) for key, n in before]
