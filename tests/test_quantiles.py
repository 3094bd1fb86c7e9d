"""Exact grouped quantiles against NumPy, with groups that spread over several partitions."""

import numpy as np
import pytest

from cardlens.operators import quantiles
from cardlens.operators.quantiles import exact_quantiles

QUANTILES = [0.0, 0.01, 0.5, 0.99, 1.0]
NAMES = ["least", "p01", "median", "p99", "most"]


@pytest.fixture()
def many_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield spark
    spark.conf.set(name, before)


@pytest.mark.parametrize("large, parts", [(100_000, 4096), (900, 4096), (5, 256), (0, 256)])
def test_groups_of_every_size(many_partitions, monkeypatch, large, parts):
    """Small groups are looked at as a whole, large ones are narrowed down in a few or many steps."""
    monkeypatch.setattr(quantiles, "PARTS", parts)
    random = np.random.default_rng(7)
    groups = {
        "most rows": random.normal(size=5000).round(2),
        "mostly zero": np.where(random.random(1000) < 0.9, 0.0, random.random(1000)),
        "heavy tail": np.exp(random.normal(size=1500) * 9),
        "endless": np.array([-np.inf, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]),
        "one value": np.array([3.5]),
        "two values": np.array([-1.0, 4.0]),
        None: np.array([1.0, 2.0, 10.0]),
    }
    rows = [(k, float(v)) for k, values in groups.items() for v in values]
    rows += [("two values", None), ("two values", float("nan")), ("no value", None)]
    df = many_partitions.createDataFrame(rows, "name string, x double")
    found = {r["name"]: r[1:] for r in
             exact_quantiles(df, ["name"], "x", QUANTILES, NAMES, large).collect()}
    assert found.keys() == groups.keys()
    for name, values in groups.items():
        expected = np.quantile(values, QUANTILES)
        known = ~np.isnan(expected)  # between an endless and another value nothing is defined
        assert np.array(found[name])[known] == pytest.approx(
            expected[known], rel=1e-12, abs=1e-12), name


def test_without_keys_and_without_rows(many_partitions):
    df = many_partitions.range(101).selectExpr("id % 50 as x")
    found = exact_quantiles(df, [], "x", [0.25, 0.5], ["low", "middle"])
    assert found.columns == ["low", "middle"]
    assert tuple(found.first()) == pytest.approx(
        np.quantile(np.arange(101) % 50, [0.25, 0.5]))
    assert exact_quantiles(df.where("x < 0"), [], "x", [0.5], ["middle"]).isEmpty()
