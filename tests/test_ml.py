"""Model preparation, exact nearest neighbours, folds and metrics against plain
Python/NumPy versions on small made-up rows."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from urnestat.ml import knn, metrics, models
from urnestat.ml.cell_tree import CellTree
from urnestat.ml.folds import stratified_folds
from urnestat.ml.knn import approx_knn_predict, knn_predict
from urnestat.ml.models import fit_predict
from urnestat.ml.prep import MeanImputer, PopulationScaler


def brute_knn(train, test, k=7):
    out = []
    for q in test:
        d = sorted(((float(np.sum((np.array(q[1]) - np.array(t[2])) ** 2)), t[0], t[1]) for t in train))
        votes = Counter(lbl for _, _, lbl in d[:k])
        best = max(votes.values())
        out.append(min(lbl for lbl, n in votes.items() if n == best))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_knn_matches_brute_force(spark, seed):
    rng = np.random.RandomState(seed)
    labels = ["A", "B", "C"]
    train = [(f"t{i:03d}", labels[rng.randint(3)], np.round(rng.normal(size=3), 1).tolist())
             for i in range(150)]
    # Integer-valued copies create exact distance ties, broken by training id.
    train += [(f"u{i:03d}", labels[i % 3], [1.0, 0.0, 0.0]) for i in range(6)]
    test = [(f"q{i:03d}", np.round(rng.normal(size=3), 1).tolist()) for i in range(40)] + [("qtie", [1.0, 0.0, 1.0])]
    tr = spark.createDataFrame([(i, l, *v) for i, l, v in train], "code_geo string, y string, a double, b double, c double")
    te = spark.createDataFrame([(i, *v) for i, v in test], "code_geo string, a double, b double, c double")
    got = {r.code_geo: r.predicted for r in knn_predict(tr, te, ["a", "b", "c"], "y", n_pivots=8).collect()}
    want = dict(zip([q[0] for q in test], brute_knn(train, test)))
    assert got == want


def test_imputer_and_scaler(spark):
    train = spark.createDataFrame([("a", 1.0, 5.0, None), ("b", 3.0, 5.0, None)], "code_geo string, x double, c double, z double")
    test = spark.createDataFrame([("c", 100.0, 5.0, 1.0), ("d", None, None, None)], "code_geo string, x double, c double, z double")
    imp = MeanImputer.fit(train, ["x", "c", "z"])
    t = {r.code_geo: r for r in imp.transform(test, ["code_geo"]).collect()}
    assert t["d"].x == 2.0 and t["c"].x == 100.0 and t["d"].z is None
    assert imp.usable() == ["x", "c"]
    filled = imp.transform(train, ["code_geo"])
    sc = PopulationScaler.fit(filled, ["x", "c", "z"])
    z = {r.code_geo: r for r in sc.transform(filled, ["code_geo"]).collect()}
    assert (z["a"].x, z["b"].x, z["a"].c, z["a"].z) == (-1.0, 1.0, 0.0, None)


def test_stratified_folds_balance(spark):
    rows = [(f"c{i}", "A" if i % 3 else "B", float(i)) for i in range(103)]
    df = spark.createDataFrame(rows, "code_geo string, y string, v double")
    f1 = stratified_folds(df, "y", 5, 42, buckets=4)
    counts = f1.groupBy("y", "fold").count().collect()
    for lbl in ("A", "B"):
        n = [r["count"] for r in counts if r.y == lbl]
        assert len(n) == 5 and max(n) - min(n) <= 1
    again = {r.code_geo: r.fold for r in stratified_folds(df, "y", 5, 42, buckets=4).collect()}
    assert again == {r.code_geo: r.fold for r in f1.collect()}
    other = {r.code_geo: r.fold for r in stratified_folds(df, "y", 5, 7, buckets=4).collect()}
    assert other != again


def test_metrics_by_hand(spark):
    pred = spark.createDataFrame([("A", "A"), ("A", "B"), ("B", "B"), ("C", "B")], "actual string, predicted string")
    rep = {r.label: r for r in metrics.class_report(pred).collect()}
    assert rep["C"].precision == 0.0 and rep["C"].f1 == 0.0 and rep["C"].support == 1
    assert rep["B"].precision == pytest.approx(1 / 3) and rep["B"].recall == 1.0
    assert rep["A"].precision == 1.0 and rep["A"].recall == 0.5
    assert rep["weighted avg"].support == 4
    f1 = {"A": 2 / 3, "B": 0.5, "C": 0.0}
    assert rep["macro avg"].f1 == pytest.approx(sum(f1.values()) / 3)
    conf = {(r.actual, r.predicted): r.n for r in metrics.confusion(pred).collect()}
    assert len(conf) == 9 and sum(conf.values()) == 4 and conf[("C", "C")] == 0
    s = metrics.scores(pred).first()
    assert s.accuracy == 0.5 and s.f1_weighted == pytest.approx((2 / 3 * 2 + 0.5 * 1) / 4)


@pytest.mark.parametrize("model", ["random_forest", "logistic", "rbf_svm"])
def test_models_beat_majority_on_separable_data(spark, model):
    rng = np.random.RandomState(0)
    def rows(n, year):
        out = []
        for i in range(n):
            lbl = ["GAUCHE", "DROITE", "CENTRE"][i % 3]
            centre = {"GAUCHE": -3.0, "DROITE": 0.0, "CENTRE": 3.0}[lbl]
            out.append((f"{year}-{i}", year, lbl, float(centre + rng.normal(0, 0.5)), float(rng.normal())))
        return out
    schema = "code_geo string, annee int, y string, a double, b double"
    train = spark.createDataFrame(rows(90, 2017), schema)
    test = spark.createDataFrame(rows(30, 2022), schema)
    pred, _ = fit_predict(model, train, test, ["a", "b"], "y", ["code_geo", "annee", "y"])
    acc = pred.agg(F.avg((F.col("y") == F.col("predicted")).cast("double"))).first()[0]
    assert acc > 0.5


def test_approximate_knn_agrees_with_exact_on_a_large_table(spark):
    """50,000 made-up training rows in overlapping groups, a tenth of them copies of one row."""
    rng, names = np.random.default_rng(5), [f"x{i}" for i in range(17)]
    centres, mixing = rng.normal(size=(40, 17)), rng.normal(size=(17, 17)) / 3
    group = rng.integers(0, 40, 50_400)
    points = (centres[group] + 0.7 * rng.normal(size=(len(group), 17))) @ mixing
    points[:5000] = points[0]
    labels = np.array(list("ABCD"))[(group + (rng.random(len(group)) < 0.1)) % 4]
    frame = pd.DataFrame(points, columns=names).assign(y=labels, code_geo=[f"{i:05d}" for i in range(len(group))])
    train, test = frame[:50_000], frame[50_000:]

    found = approx_knn_predict(spark.createDataFrame(train), spark.createDataFrame(test.drop(columns="y")), names, "y")
    found = {r["code_geo"]: r["predicted"] for r in found.collect()}
    same = 0
    for code, point in zip(test["code_geo"], points[50_000:]):
        near = np.argsort(((points[:50_000] - point) ** 2).sum(axis=1), kind="stable")[:7]
        votes = Counter(labels[near])
        same += found[code] == min(votes, key=lambda label: (-votes[label], label))
    assert len(found) == 400 and same >= 0.95 * 400


@pytest.mark.parametrize("size", [7, 3000])
def test_a_search_meets_a_bounded_number_of_rows(spark, size):
    rng = np.random.default_rng(6)
    rows = spark.createDataFrame([(i, rng.normal(size=3).tolist()) for i in range(size)], "id long, v array<double>")
    tree = CellTree.build(rows, "v", cell_rows=50)
    assert sorted(r["id"] for r in tree.rows.collect()) == list(range(size))
    assert tree.rows.groupBy("cell").count().agg(F.max("count")).first()[0] <= 50
    cells = tree.nearest_cells(rows, "id", "v", width=4)
    assert cells.groupBy("id").count().agg(F.max("count")).first()[0] <= 4
    # At the usual width nearly every row finds the cell that it lies in itself.
    cells = tree.nearest_cells(rows, "id", "v")
    assert cells.join(tree.rows.select("id", "cell"), ["id", "cell"]).count() >= 0.99 * size


def test_correlations_pairwise_complete(spark):
    from urnestat.ml.prep import correlations
    rows = [(1.0, 2.0, 5.0, None), (2.0, 4.1, 5.0, 1.0), (3.0, 5.9, 5.0, 2.0), (None, 8.0, 5.0, 2.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.feature_a, r.feature_b): r.corr for r in correlations(df, ["a", "b", "c", "d"]).collect()}
    import pandas as pd
    pdf = pd.DataFrame(rows, columns=list("abcd"))
    for (x, y), v in got.items():
        sub = pdf[[x, y]].dropna()
        want = sub[x].corr(sub[y]) if len(sub) >= 2 and sub[x].std() > 0 and sub[y].std() > 0 else None
        assert (v is None and (want is None or np.isnan(want))) or abs(v - want) < 1e-9, (x, y, v, want)
    assert got[("a", "c")] is None and len(got) == 6


def test_logistic_fit_is_the_optimum(spark):
    rng = np.random.RandomState(3)
    x, y = rng.normal(size=(120, 2)), rng.randint(3, size=120)
    x[:, 0] += y
    rows = spark.createDataFrame([(str(i), "ABC"[k], *map(float, v)) for i, (k, v) in enumerate(zip(y, x))],
                                 "code_geo string, y string, a double, b double")
    _, model = fit_predict("logistic", rows, rows, ["a", "b"], "y", ["code_geo"])
    w = model.coefficientMatrix.toArray()
    score = np.exp(x @ w.T + model.interceptVector.toArray())
    error = score / score.sum(axis=1, keepdims=True) - np.eye(3)[y]
    # Slopes of the summed loss with a penalty of half the squared weights.
    assert np.abs(error.T @ x + w).max() < 1e-2 and np.abs(error.sum(axis=0)).max() < 1e-2


def test_the_query_stays_small_with_many_cells(spark, monkeypatch):
    """Training data of any size must not end up as values in the query."""
    rng = np.random.default_rng(7)
    rows = [(f"{i:04d}", "AB"[i % 2], *map(float, v)) for i, v in enumerate(rng.normal(size=(400, 3)))]
    table = spark.createDataFrame(rows, "code_geo string, y string, a double, b double, c double")
    values, literal = [], F.lit
    monkeypatch.setattr(F, "lit", lambda value: values.append(value) or literal(value))
    used = []
    for n_pivots in (8, 200):
        values.clear()
        found = {r.code_geo: r.predicted for r in knn_predict(table, table.drop("y"), ["a", "b", "c"], "y", k=1, n_pivots=n_pivots).collect()}
        assert found == {r[0]: r[1] for r in rows}
        used.append(len(values))
    assert used[0] == used[1]


def test_a_fit_reads_few_rows_in_one_part_without_their_lineage(spark, monkeypatch):
    seen = []
    fit_logistic = models.LogisticRegression.fit
    monkeypatch.setattr(models.LogisticRegression, "fit", lambda self, rows: seen.append(rows) or fit_logistic(self, rows))
    rows = spark.range(40).selectExpr("cast(id as string) code_geo", "cast(id % 7 as double) x", "if(id % 7 > 3, 'a', 'b') label")
    models.fit("logistic", rows.repartition(8, "code_geo").orderBy("x"), ["x"], "label", "code_geo")
    assert seen[0].rdd.getNumPartitions() == 1
    assert "Sort" not in seen[0]._jdf.queryExecution().executedPlan().toString()


def test_approximate_search_takes_only_the_nearest_rows_of_a_cell(spark, monkeypatch):
    pairs = []
    vote = knn._vote
    monkeypatch.setattr(knn, "_vote", lambda test, found, k: pairs.append(found) or vote(test, found, k))
    rows = spark.range(250).selectExpr("cast(id as string) code_geo", "cast(id as double) x", "if(id < 125, 'a', 'b') label")
    got = approx_knn_predict(rows, rows.where("x in (3, 240)"), ["x"], "label")
    assert {r["x"]: r["predicted"] for r in got.collect()} == {3.0: "a", 240.0: "b"}
    assert pairs[0].count() == 2 * knn.K
