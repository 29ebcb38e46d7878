"""Joined insights and the replayed count against plain recomputation on the odd-rows tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from urnestat.ml.prep import FEATURES, model_rows
from urnestat.plans import insights
from urnestat.plans.dataset import Inputs


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("odd"))


def test_feature_drift(inputs):
    rows = model_rows(inputs.dataset()).cache()
    table, found = rows.toPandas(), {r["feature"]: r for r in insights.feature_drift(rows).collect()}
    assert set(found) == set(FEATURES)
    for name, row in found.items():
        train, test = (np.sort(table[table.annee == year][name].dropna().to_numpy(float)) for year in (2017, 2022))
        every = np.concatenate([train, test])
        distance = np.abs(np.searchsorted(train, every, "right") / len(train) - np.searchsorted(test, every, "right") / len(test)).max()
        assert (row["n_train"], row["n_test"]) == (len(train), len(test))
        np.testing.assert_allclose([row["mean_train"], row["mean_test"], row["ks_distance"]], [train.mean(), test.mean(), distance], rtol=1e-9)


def test_drift_of_a_feature_without_values(spark):
    rows = spark.createDataFrame([(2017, 1.0, None), (2022, 2.0, None), (2022, 1.0, 5.0)], "annee int, a double, b double")
    assert {tuple(r) for r in insights.feature_drift(rows, ["a", "b"]).collect()} == {("a", 1, 2, 1.0, 1.5, 0.5), ("b", 0, 1, None, 5.0, None)}


def test_shares_by_indicator(spark):
    communes = spark.createDataFrame([(f"c{i}", 2017, 100 * i) for i in range(1, 8)], "code_geo string, annee int, exprimes long")
    shares = spark.createDataFrame([(f"c{i}", 2017, b, 10 * i) for i in range(1, 8) for b in "AB"], "code_geo string, annee int, bloc string, voix long")
    # c7 has no rate, c1 two, and c2 and c3 the same.
    rates = [("c1", 9.0), ("c1", 1.0), ("c2", 2.0), ("c3", 2.0), ("c4", 0.5), ("c5", 7.0), ("c6", 8.0)]
    socio = spark.createDataFrame([(c, 2016, v, None, None) for c, v in rates], "code_geo string, annee_socio int, taux_chomage double, taux_delinquance double, population_mun long")
    found = {(r["fifth"], r["bloc"]): tuple(r)[4:] for r in insights.bloc_shares_by_indicator(communes, shares, socio).collect()}
    groups = {math.ceil(5 * n / 6): [] for n in range(1, 7)}
    for n, c in enumerate(["c4", "c1", "c2", "c3", "c5", "c6"], 1):
        groups[math.ceil(5 * n / 6)].append(c)
    value = {"c4": 0.5, "c1": 1.0, "c2": 2.0, "c3": 2.0, "c5": 7.0, "c6": 8.0}
    assert found == {(k, b): (len(cs), value[cs[0]], value[cs[-1]], sum(10 * int(c[1]) for c in cs), 10.0) for k, cs in groups.items() for b in "AB"}


def test_dossiers_hold_every_row(spark, inputs):
    population = inputs.national.select(F.col("code_commune").alias("code_geo"), "libelle_commune", "annee", "population_municipale")
    found = insights.commune_dossiers(inputs.features, population, inputs.unemployment, inputs.crime).toPandas()
    assert found["code_geo"].is_unique
    for name, source in {"elections": inputs.features, "population": population, "unemployment": inputs.unemployment, "crime": inputs.crime}.items():
        assert found[name].map(len).sum() == source.count()
        assert all(list(years) == sorted(years) for years in found[name].map(lambda entries: [e["annee"] for e in entries]))
