"""Saved models are used again for the same rows, in any order, and only for those."""

import random

import pytest
from pyspark.sql import functions as F

from tests.test_model_comparison import SCHEMA, row
from urnestat.ml.store import ModelStore, rows_digest
from urnestat.plans.models import ModelSuite

NAMES = ["knn", "logistic", "rbf_svm"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    return [row(f"59{i:03}", year, "ABC"[i % 3], inscrits=float(i % 3) + rng.random(), votants=rng.choice([None, 1.0, 2.0]))
            for year in (2017, 2022) for i in range(90)]


def test_models_are_reused_until_a_training_row_changes(spark, rows, scratch):
    store = ModelStore(spark, f"{scratch}/models")

    def run(data):
        suite = ModelSuite(spark.createDataFrame(data, SCHEMA), store=store)
        found = {m: sorted(map(str, suite.predictions(m).collect())) for m in NAMES}
        return suite.reused, found

    reused, first = run(rows)
    assert reused == dict.fromkeys(NAMES, False)
    reused, again = run(rows[::-1])
    assert reused == dict.fromkeys(NAMES, True) and again == first
    changed = [(*rows[0][:3], rows[0][3] + 1, *rows[0][4:]), *rows[1:]]
    assert run(changed)[0] == dict.fromkeys(NAMES, False)
    # A test row doesn't matter for the fit.
    assert run(rows[:-1])[0] == dict.fromkeys(NAMES, True)


def test_digest(spark):
    table = lambda data: spark.createDataFrame(data, "a int, b int")
    same = rows_digest(table([(1, None), (2, 3), (2, 3)]))
    assert rows_digest(table([(2, 3), (1, None), (2, 3)]).select("b", "a")) == same
    others = [[(1, None), (2, 3)], [(None, 1), (2, 3), (2, 3)], [(1, 0), (2, 3), (2, 3)], []]
    assert len({same, *(rows_digest(table(rows)) for rows in others)}) == 5
    assert rows_digest(table([(1, 2)]).withColumnRenamed("a", "c")) != rows_digest(table([(1, 2)]))


def test_values_are_computed_once(spark, scratch):
    store, calls = ModelStore(spark, f"{scratch}/values"), []
    for _ in range(2):
        assert store.value("knn", ["x", 1], lambda: calls.append(1) or 0.5) == 0.5
    assert store.value("knn", ["x", 2], lambda: None) is None and len(calls) == 1
