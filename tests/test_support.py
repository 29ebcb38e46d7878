"""Support vectors: the fit's loss against its lower bound, and the number of jobs."""

import numpy as np
from pyspark.ml.linalg import Vectors

from urnestat.ml import models, support
from urnestat.ml.support import WIDTHS, fit_hinge


def test_the_fit_is_the_optimum(spark, monkeypatch):
    monkeypatch.setattr(support, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(4)
    y, x = np.arange(150) % 3, rng.normal(size=(150, 4))
    x[:, 0] += y
    rows = spark.createDataFrame([(float(k), Vectors.dense(v)) for k, v in zip(y, x)], ["_y", "features"]).repartition(3)
    for label, weights in enumerate(fit_hinge(rows, 3, 1.0)):
        sign, w = np.where(y == label, 1, -1), weights[:-1]
        missing = 1 - sign * (x @ w + weights[-1])
        loss = np.maximum(0, missing).sum() + w @ w / 2
        # Any shares of the rows in 0..1 that balance both sides give a lower bound for every loss.
        share = np.exp(-np.logaddexp(0, -missing / WIDTHS[-1]))
        assert abs(share @ sign) < 0.01
        bound = share.sum() - ((share * sign) @ x) @ ((share * sign) @ x) / 2
        assert loss - bound < 1e-3 * loss


def test_a_fit_takes_few_jobs(spark):
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(str(i), "ABCD"[i % 4], *map(float, v + i % 4)) for i, v in enumerate(rng.normal(size=(300, 3)))],
                                 "code_geo string, y string, a double, b double, c double")
    spark.sparkContext.setJobGroup("support vectors", "a fit")
    models.fit("rbf_svm", rows, ["a", "b", "c"], "y", "code_geo")
    spark.sparkContext.setJobGroup("other", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("support vectors")) < 200


def test_a_single_label_is_always_predicted(spark):
    rows = spark.range(9).selectExpr("string(id) code_geo", "'A' y", "double(id) a")
    found, _ = models.fit_predict("rbf_svm", rows, rows, ["a"], "y", ["code_geo"])
    assert {r["predicted"] for r in found.collect()} == {"A"}
