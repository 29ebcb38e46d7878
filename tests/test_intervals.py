"""Bootstrap intervals against plain resampling of the rows."""

import numpy as np
import pytest

from urnestat.ml.intervals import score_intervals

MODELS = ["good", "poor", "right"]


def weighted_f1(actual, predicted):
    total = 0.0
    for label in set(actual):
        hits = ((actual == label) & (predicted == label)).sum()
        total += (actual == label).sum() * 2 * hits / ((actual == label).sum() + (predicted == label).sum())
    return total / len(actual)


@pytest.mark.parametrize("n", [12, 300])
def test_intervals_agree_with_plain_resampling(spark, n):
    rng = np.random.default_rng(n)
    actual = rng.choice(list("ABC"), n, p=[0.6, 0.3, 0.1])
    noisy = lambda share: np.where(rng.random(n) < share, rng.choice(list("ABCD"), n), actual)
    predicted = {"good": noisy(0.3), "poor": noisy(0.8), "right": actual}
    rows = [(i, m, str(actual[i]), str(p[i])) for m, p in predicted.items() for i in range(n)]
    table = spark.createDataFrame(rows, "row long, model string, actual string, predicted string")
    found = {r["model"]: r.asDict() for r in score_intervals(table, MODELS, "good").collect()}

    drawn = rng.integers(0, n, (4000, n))
    accuracy = {m: (p == actual)[drawn].mean(axis=1) for m, p in predicted.items()}
    tolerance = 1 / n + 0.2 / n**0.5
    for m, p in predicted.items():
        plain = {"accuracy": accuracy[m], "lead": accuracy["good"] - accuracy[m],
                 "f1": [weighted_f1(actual[d], p[d]) for d in drawn[:2000]]}
        for score, values in plain.items():
            low, high = np.quantile(values, [0.025, 0.975])
            assert abs(found[m][f"{score}_low"] - low) <= tolerance and abs(found[m][f"{score}_high"] - high) <= tolerance
    assert found["right"]["accuracy_low"] == found["right"]["accuracy_high"] == 1
    assert found["good"]["lead_low"] == found["good"]["lead_high"] == 0


def test_no_predictions(spark):
    none = spark.createDataFrame([], "row long, model string, actual string, predicted string")
    assert score_intervals(none, MODELS, "good").count() == 0
