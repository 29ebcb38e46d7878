"""Exact quantiles against numpy, with one group that spreads over several partitions."""

import numpy as np

from urnestat.operators.quantiles import quantiles, value_counts

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def test_quantiles(spark, many_partitions):
    rng = np.random.default_rng(4)
    groups = {("a", 1): rng.normal(size=6000).round(3), ("a", None): rng.integers(0, 3, 501).astype(float), (None, None): np.array([7.0]),
              ("b", 2): np.array([1.0, 2.0]), ("none", 1): np.array([])}
    rows = [(*key, float(v)) for key, values in groups.items() for v in values] + [(*key, None) for key in groups] * 3
    table = spark.createDataFrame(rows, "name string, year int, value double").repartition(6)
    counts = value_counts(table, ["name", "year"], "value")
    assert counts.where("group.name = 'a' and group.year = 1").select("part").distinct().count() > 1
    found = {tuple(r["group"]): r["quantiles"] for r in quantiles(counts, SHARES).collect()}
    assert found.keys() == {k for k, v in groups.items() if len(v)}
    for key, values in found.items():
        np.testing.assert_allclose(values, np.quantile(groups[key], SHARES), rtol=1e-12, atol=1e-12)


def test_no_values(spark):
    assert quantiles(value_counts(spark.createDataFrame([], "k string, value double"), ["k"], "value"), SHARES).count() == 0
