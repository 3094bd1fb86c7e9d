"""Rules for single values and plans: times without a zone, category codes, amount filter."""

import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlens.functions.columns import mcc_code, parse_timestamp_text, whole_days_between
from cardlens.operators.clustering import KMeansFit, k_sweep
from cardlens.operators.deliveries import consolidate, from_source
from cardlens.operators.preparation import MatrixParams, apply_model_matrix
from cardlens.operators.segments import collect_models, model_from_fit, models_table
from cardlens.plans import tables
from cardlens.sources.transactions import load_transactions


@pytest.fixture
def summer_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_times_ignore_the_session_zone(spark, summer_time_zone):
    texts = ["2024-03-31 02:30:00", "31.03.2024 02:30:00", "03/31/2024 02:30", "2024-02-30", "n/a"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_timestamp_text("t").cast("string")).collect()
    assert [r[0] for r in got] == ["2024-03-31 02:30:00"] * 3 + [None] * 2
    days = spark.sql("select timestamp_ntz'2024-03-31 02:30:00' a, timestamp_ntz'2024-04-01 02:45:00' b,"
                     " timestamp_ntz'2024-04-01 02:15:00' c")
    assert tuple(days.select(whole_days_between("a", "b"), whole_days_between("a", "c")).first()) == (1, 0)


def test_exact_times_from_nanoseconds_and_a_named_format(spark, sf001, tmp_path, summer_time_zone):
    rng = random.Random(4)
    rows = pq.read_table(f"{sf001}/card_txns.parquet").slice(0, 2000)
    at = rows.column_names.index("transaction_timestamp")
    micros = [rng.randrange(-9 * 10**15, 9 * 10**15) for _ in range(rows.num_rows)]
    micros[:4] = [-1, 0, 1_711_852_200_123_457, None]  # the third is in the gap of summer time
    exact = pa.array(micros, pa.timestamp("us"))
    # Digits below a microsecond, which are to be dropped.
    nanos = pa.array([None if m is None else m * 1000 + rng.randrange(1000) for m in micros],
                     pa.int64()).cast(pa.timestamp("ns"))
    text = pc.strftime(exact, "%Y.%m.%d %H-%M-%S")
    for name, column in {"us": exact, "ns": nanos, "text": text}.items():
        pq.write_table(rows.set_column(at, "transaction_timestamp", column),
                       tmp_path / f"{name}.parquet", version="2.6")
    loaded = {name: load_transactions(spark, str(tmp_path / f"{name}.parquet"), time_formats=[
        "dd.MM.yyyy", "yyyy.MM.dd HH-mm-ss.SSSSSS"]) for name in ("us", "ns", "text")}
    assert all(frame.schema == loaded["us"].schema for frame in loaded.values())
    for name in ("ns", "text"):
        assert loaded[name].exceptAll(loaded["us"]).isEmpty()
        assert loaded["us"].exceptAll(loaded[name]).isEmpty()


def test_text_in_no_named_format_keeps_its_row(spark):
    texts = ["2024.02.30 10-00-00", "2024-02-01 10:00:00", "2024.02.01 10-00-00", None, ""]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_timestamp_text("t", ["yyyy.MM.dd HH-mm-ss"]).cast("string")).collect()
    assert [r[0] for r in got] == [None, None, "2024-02-01 10:00:00", None, None]


def test_delivering_again_changes_only_deliveries(spark, sf001, odd_dir):
    first, again = (from_source(tables.transactions(spark, d), "messages") for d in (sf001, odd_dir))
    other = from_source(tables.transactions(spark, odd_dir), "export")
    whole = consolidate(first, again, again, other)
    assert whole.agg(F.sum("deliveries")).first()[0] == first.count() + 3 * other.count()
    step_by_step = consolidate(consolidate(first, again), again, consolidate(other))
    assert whole.exceptAll(step_by_step).isEmpty() and step_by_step.exceptAll(whole).isEmpty()
    once, twice = consolidate(again), consolidate(again, again)
    assert once.drop("deliveries").exceptAll(twice.drop("deliveries")).isEmpty()
    assert once.count() == twice.count() == again.drop("deliveries").distinct().count()


def test_only_numbers_are_category_codes(spark):
    texts = ["5541", " 5541", "5541.0", "5541d", "5541f", "0x15A5p0", "5541.5", "", None, "NaN"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(mcc_code("t")).collect()
    assert [r[0] for r in got] == [5541] * 3 + [None] * 7


def test_amount_filter_reaches_the_scan(spark, sf001):
    clean = tables.clean(spark, sf001)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(transaction_amount_kzt" in plan
    assert clean.where(F.isnan("transaction_amount_kzt")).isEmpty()


def test_sweep_leaves_out_more_clusters_than_different_cards(spark):
    cards = spark.createDataFrame([(i, float(i % 3), 0.0) for i in range(30)],
                                  "card_id long, x double, y double")
    sweep, _ = k_sweep(cards, ["x", "y"], range(2, 6), restarts=3)
    assert [r.k for r in sweep.orderBy("k").collect()] == [2, 3]


def test_stored_model_gives_the_same_matrix(spark):
    from cardlens.config import DEFAULT_CONFIG

    names = tuple(DEFAULT_CONFIG.weights)
    params = MatrixParams(names, dict(DEFAULT_CONFIG.weights), {f: 0.1 for f in names},
                          {f: 4.0 for f in names}, {f: 1.5 for f in names}, {f: 0.7 for f in names})
    fit = KMeansFit(2, [[0.0] * len(names), [1.0] * len(names)], [6, 6], 0.0, names)
    stored, = collect_models(models_table(spark, [model_from_fit(1, fit, params)]))
    cards = spark.createDataFrame([(i, *[i * 0.37] * len(names)) for i in range(12)],
                                  "card_id long, " + ", ".join(f"{f} double" for f in names))
    one, two = (apply_model_matrix(cards, p).orderBy("card_id").toPandas() for p in (params, stored.params))
    assert ((one[list(names)] - two[list(names)]).abs().max() < 1e-9).all()
