"""The comparison's tables from made-up predictions and fold scores, with results worked out
by hand, and the forecast of the next election."""

import pytest
from pyspark.sql import functions as F

from urnestat.ml.models import MODELS
from urnestat.ml.prep import FEATURES, LABEL, prepare
from urnestat.plans.models import ModelSuite, label_index, misclassified_communes, next_election_forecast

SCHEMA = f"code_geo string, annee int, {LABEL} string, " + ", ".join(f"{c} double" for c in FEATURES)
TEST_YEAR = {"59001": "A", "59002": "A", "59003": "B", "59004": "B"}
# Wrong communes per model, and its accuracy in fold 0; it is 0.5 in the four others.
WRONG = {"random_forest": ["59001"], "logistic": ["59001", "59003"], "rbf_svm": ["59004"], "knn": list(TEST_YEAR),
         "boosted_trees": ["59002", "59003", "59004"]}
FIRST_FOLD = {"random_forest": 1.0, "logistic": 0.5, "rbf_svm": 0.0, "knn": None, "boosted_trees": 0.5}


def row(code, year, label, value=0.0, **features):
    return (code, year, label, *[features.get(c, value) for c in FEATURES])


class MadeUpSuite(ModelSuite):
    def _fit_test_year(self, name):
        test = self.inputs("random_forest")[1].withColumnRenamed(LABEL, "actual")
        other = F.when(F.col("actual") == "A", "B").otherwise("A")
        predicted = F.when(F.col("code_geo").isin(WRONG[name]), other).otherwise(F.col("actual"))
        return test.select("code_geo", "annee", "actual", predicted.alias("predicted"), "context"), None

    def _fit_fold(self, name, fold):
        return 0.5 if fold else FIRST_FOLD[name]


@pytest.fixture(scope="module")
def suite(spark):
    rows = [row(f"59{i:03}", 2017, "AB"[i % 2], float(i), taux_chomage=10.0) for i in range(10)]
    rows += [row(c, 2022, label, 1.0, taux_chomage=None, population_mun=float(c)) for c, label in TEST_YEAR.items()]
    return MadeUpSuite(spark.createDataFrame(rows, SCHEMA))


def test_leaderboard(suite):
    board = {r.model: r for r in suite.leaderboard().collect()}
    assert {m: board[m].test_accuracy for m in MODELS} == {
        "random_forest": 0.75, "logistic": 0.5, "rbf_svm": 0.75, "knn": 0.0, "boosted_trees": 0.25}
    # Equal accuracies are ranked by name.
    assert sorted(board, key=lambda m: board[m].rank) == ["random_forest", "rbf_svm", "logistic", "boosted_trees", "knn"]
    assert [m for m in board if board[m].best] == ["random_forest"]
    assert board["random_forest"].cv_mean == pytest.approx(0.6) and board["random_forest"].cv_std == pytest.approx(0.2)
    assert board["knn"].cv_mean == 0.5 and board["logistic"].cv_std == 0.0
    assert suite.cross_validation().count() == 25


def test_errors_of_the_best_model(spark, suite):
    assert [tuple(r) for r in suite.error_analysis().collect()] == [("random_forest", "A", "B", 1, 0.25)]
    names = spark.createDataFrame([("59001", "Abancourt")], "code_geo string, libelle_commune string")
    # The missing unemployment rate is the training mean.
    assert [tuple(r) for r in misclassified_communes(suite, names).collect()] == [
        ("random_forest", "59001", "Abancourt", "A", "B", 10.0, 59001.0, 1.0)]


def test_a_commune_listed_twice_keeps_its_own_indicators(spark):
    rows = [row(f"59{i:03}", 2017, "AB"[i % 2], float(i)) for i in range(10)]
    rows += [row("59001", 2022, "A", taux_chomage=5.0), row("59001", 2022, "A", taux_chomage=99.0), row("59002", 2022, "B")]
    suite = MadeUpSuite(spark.createDataFrame(rows, SCHEMA))
    suite.best_model = lambda: "random_forest"
    errors = misclassified_communes(suite, spark.createDataFrame([], "code_geo string, libelle_commune string"))
    assert sorted((r.code_geo, r.taux_chomage) for r in errors.collect()) == [("59001", 5.0), ("59001", 99.0)]


def test_label_index(spark):
    train = spark.createDataFrame([("b",), ("a",), ("b",)], f"{LABEL} string")
    assert [tuple(r) for r in label_index(train, train.where(f"{LABEL} = 'b'")).orderBy("label").collect()] == [
        ("a", 0, 1, 0), ("b", 1, 2, 2)]
    with pytest.raises(Exception, match="not seen in training: c"):
        label_index(train, spark.createDataFrame([("c",)], f"{LABEL} string")).collect()


def test_forecast_learns_the_following_winner(spark):
    # Whoever won in 2017, communes with a high value went to C and the others to D.
    rows = [row(f"59{i:03}", 2017, "AB"[i % 2], float(i)) for i in range(40)]
    rows += [row("59005", 2022, "D", 5.0), row("59035", 2022, "C", 35.0), row("59999", 2022, "C", 2.0)]
    prep = prepare(spark.createDataFrame(rows, SCHEMA))
    winners = spark.createDataFrame([(f"59{i:03}", "C" if i >= 20 else "D") for i in range(40)], "code_geo string, next_winner string")
    found = {r.code_geo: (r.current, r.forecast) for r in next_election_forecast(prep, winners).collect()}
    assert found == {"59005": ("D", "D"), "59035": ("C", "C"), "59999": ("C", "D")}
    one = next_election_forecast(prep, winners.withColumn("next_winner", F.lit("C"))).collect()
    assert {(r.forecast, r.p_forecast) for r in one} == {("C", 1.0)}
