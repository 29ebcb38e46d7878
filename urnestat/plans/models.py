"""Model comparison: prepare features, fit five classifiers, cross-validate, score the
out-of-time test year and explain the best model.

A :class:`ModelSuite` prepares the training and test rows once, writes them to the
shared checkpoint folder (cutting the long cleaning lineage before 30 model fits), and
memoises predictions so that a job asking for several results fits each model once.
"""

from __future__ import annotations

import weakref
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnestat.ml import metrics
from urnestat.ml.folds import stratified_folds
from urnestat.ml.intervals import score_intervals
from urnestat.ml.knn import approx_knn_predict
from urnestat.ml.models import MODELS, SCALED, Classifier, fit, fit_predict, importances
from urnestat.ml.prep import (FEATURES, IDS, LABEL, LEAK_FREE_FEATURES, Prepared, correlations,
                               fit_preparation, model_rows, prepare, split)
from urnestat.ml.store import ModelStore, rows_digest
from urnestat.operators import profile
from urnestat.plans.ballots import lines
from urnestat.plans.dataset import Inputs, model_table
from urnestat.session import materialize, shared_dir
from urnestat.sources.tables import Tables

N_FOLDS = 5
# Model fits submitted at the same time (each is a chain of small jobs): at most this
# many, and no more than one per FIT_HEAP_BYTES of driver heap (fitted forests and the
# per-level split statistics of every concurrent fit live in the driver).
PARALLEL_FITS = 8
FIT_HEAP_BYTES = 512 * 1024 * 1024
# Submission order: the longest fits start first.
SLOWEST_FIRST = ["boosted_trees", "rbf_svm", "knn", "random_forest", "logistic"]
SEED = 42
# Indicators that are reported with each error.
CONTEXT = ["taux_chomage", "population_mun", "taux_delinquance"]


def fit_slots(spark: SparkSession) -> int:
    """Concurrent fits the driver heap allows."""
    heap = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return max(1, min(PARALLEL_FITS, int(heap // FIT_HEAP_BYTES)))


class ModelSuite:
    """The five models for one modelling table. With a ``store``, models and fold scores that
    an earlier suite has saved for the same training rows are used again."""

    def __init__(self, dataset: DataFrame, features: list[str] = FEATURES, store: ModelStore | None = None,
                 parallel_fits: int | None = None):
        rows = materialize(model_rows(dataset))
        self.store, self.digest, fitted = store, "", None
        if store:
            self.digest = rows_digest(split(rows)[0].select(*IDS, *features))
            # The sums behind these differ in their last digits with the order of the rows.
            fitted = store.value("preparation", [self.digest], lambda: fit_preparation(rows, features))
        self.prep: Prepared = prepare(rows, features, fitted=fitted)
        self.features = self.prep.usable
        self.reused: dict[str, bool] = {}
        self._pool = ThreadPoolExecutor(max_workers=parallel_fits or fit_slots(dataset.sparkSession))
        weakref.finalize(self, self._pool.shutdown, wait=False)
        self._pred: dict[str, Future] = {}
        self._cv: dict[tuple[str, int], Future] = {}
        self._folds: tuple[DataFrame, DataFrame] | None = None
        self._folding = Lock()

    def inputs(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Training and test rows as the model takes them; test rows keep their indicators and
        a number."""
        p = self.prep
        test = p.test.withColumn("context", F.struct(*CONTEXT, F.monotonically_increasing_id().alias("row")))
        return (p.train_z, p.scaler.transform(test, [*IDS, "context"])) if name in SCALED else (p.train, test)

    # Fits are submitted to one pool, slowest models first: each fit is a chain of small
    # Spark jobs, so concurrent fits keep the executors busy.

    def _fit_test_year(self, name: str) -> tuple[DataFrame, Classifier]:
        train, test = self.inputs(name)
        new = lambda: fit(name, train, self.features, LABEL, IDS[0])
        model, self.reused[name] = self.store.model(name, self.digest, self.features, new) if self.store else (new(), False)
        return materialize(model.predict(test, [*IDS, "context"]).withColumnRenamed(LABEL, "actual")), model

    def submit_predictions(self, names: list[str] = MODELS) -> list[Future]:
        for name in sorted(names, key=SLOWEST_FIRST.index):
            if name not in self._pred:
                self._pred[name] = self._pool.submit(self._fit_test_year, name)
        return [self._pred[n] for n in names]

    def predictions_in_context(self, name: str) -> DataFrame:
        """``predictions`` with each row's filled indicators in the struct ``context``."""
        return self.submit_predictions([name])[0].result()[0]

    def predictions(self, name: str) -> DataFrame:
        """Test-year predictions: code_geo, annee, actual, predicted (+ p_predicted)."""
        return self.predictions_in_context(name).drop("context")

    def fitted(self, name: str) -> Classifier:
        return self.submit_predictions([name])[0].result()[1]

    def folds(self) -> DataFrame:
        """Unscaled training rows with their fold."""
        return stratified_folds(self.prep.train, LABEL, N_FOLDS, SEED)

    def _fold_data(self) -> tuple[DataFrame, DataFrame]:
        """Fold-tagged training rows, unscaled and scaled with the scaler fitted once on
        all training rows."""
        with self._folding:
            if self._folds is None:
                folds = materialize(self.folds())
                scaled = materialize(self.prep.scaler.transform(folds, IDS + ["fold"]))
                self._folds = (folds, scaled)
        return self._folds

    def _fold_score(self, name: str, fold: int) -> float | None:
        new = lambda: self._fit_fold(name, fold)
        return self.store.value(name, [self.digest, N_FOLDS, SEED, fold], new) if self.store else new()

    def _fit_fold(self, name: str, fold: int) -> float | None:
        folds, scaled = self._fold_data()
        data = scaled if name in SCALED else folds
        tr, te = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        pred, _ = fit_predict(name, tr, te, self.features, LABEL, IDS)
        acc = pred.agg(F.avg((F.col(LABEL) == F.col("predicted")).cast("double"))).first()[0]
        return None if acc is None else float(acc)

    def submit_cross_validation(self, models: list[str] = MODELS) -> list[Future]:
        for name in sorted(models, key=SLOWEST_FIRST.index):
            for f in range(N_FOLDS):
                if (name, f) not in self._cv:
                    self._cv[(name, f)] = self._pool.submit(self._fold_score, name, f)
        return [self._cv[(m, f)] for m in models for f in range(N_FOLDS)]

    def cross_validation(self, models: list[str] = MODELS) -> DataFrame:
        """Accuracy of every model on every fold, fitted on the four other folds."""
        futures = self.submit_cross_validation(models)
        rows = [(m, f, fut.result()) for (m, f), fut in
                zip([(m, f) for m in models for f in range(N_FOLDS)], futures)]
        spark = self.prep.train.sparkSession
        return spark.createDataFrame(rows, "model string, fold int, accuracy double")

    def out_of_time(self, models: list[str] = MODELS) -> DataFrame:
        self.submit_predictions(models)
        parts = [metrics.scores(self.predictions(m)).select(F.lit(m).alias("model"), "*")
                 for m in models]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def leaderboard(self) -> DataFrame:
        self.submit_cross_validation()
        self.submit_predictions()
        cv = self.cross_validation().groupBy("model").agg(
            F.avg("accuracy").alias("cv_mean"), F.stddev_pop("accuracy").alias("cv_std"))
        test = self.out_of_time().select("model", F.col("accuracy").alias("test_accuracy"),
                                         F.col("f1_weighted").alias("test_f1_weighted"))
        df = cv.join(test, "model", "full")
        w = Window.orderBy(F.col("test_accuracy").desc_nulls_last(), F.col("model"))
        df = df.withColumn("rank", F.row_number().over(w))
        return df.withColumn("best", F.col("rank") == 1).select(
            "model", "cv_mean", "cv_std", "test_accuracy", "test_f1_weighted", "rank", "best")

    def best_model(self) -> str:
        """The first of the leaderboard, which doesn't depend on the cross-validation."""
        return self.out_of_time().orderBy(F.col("accuracy").desc_nulls_last(), "model").first()["model"]

    def score_intervals(self) -> DataFrame:
        """Scores on the test year with 95 % intervals, also of the best model's lead."""
        self.submit_predictions()
        each = [self.predictions_in_context(m).select("context.row", F.lit(m).alias("model"), "actual", "predicted") for m in MODELS]
        limits = score_intervals(reduce(DataFrame.union, each), MODELS, self.best_model())
        return self.out_of_time().join(limits, "model", "left").select(
            "model", "accuracy", "accuracy_low", "accuracy_high", "f1_weighted", "f1_low", "f1_high", "lead_low", "lead_high")

    def importances(self, top: int = 15) -> DataFrame:
        rows = []
        for name in ("random_forest", "boosted_trees"):
            ranked = sorted(importances(name, self.fitted(name).model, self.features),
                            key=lambda t: (-t[1], t[0]))
            rows += [(name, i + 1, f, v) for i, (f, v) in enumerate(ranked[:top])]
        spark = self.prep.train.sparkSession
        return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")

    def error_analysis(self) -> DataFrame:
        best = self.best_model()
        pred = self.predictions(best)
        n = pred.agg(F.count(F.lit(1))).scalar()
        errs = (pred.where(F.col("actual") != F.col("predicted"))
                .groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n_errors")))
        return errs.select(F.lit(best).alias("model"), "actual", "predicted", "n_errors",
                           F.try_divide(F.col("n_errors").cast("double"), n).alias("error_share"))


def misclassified_communes(suite: ModelSuite, names: DataFrame) -> DataFrame:
    """Test communes whose winning bloc the best model gets wrong, with their indicators.

    ``names(code_geo, libelle_commune)`` has one row per commune."""
    best = suite.best_model()
    wrong = suite.predictions_in_context(best).where("actual <> predicted")
    return (wrong.join(names, "code_geo", "left")
            .select(F.lit(best).alias("model"), "code_geo", "libelle_commune", "actual", "predicted",
                    *[F.col("context")[c].cast("double").alias(c) for c in CONTEXT]))


def next_election_forecast(prep: Prepared, winners: DataFrame) -> DataFrame:
    """The bloc expected to win each test-year commune at the following election.

    The regression learns how a training-year commune's features led to its winner in the
    test year, ``winners(code_geo, next_winner)``, and is applied one election later."""
    known = prep.train_z.join(winners.where("next_winner is not null"), "code_geo")
    forecast, _ = fit_predict("logistic", materialize(known), prep.test_z, prep.usable, "next_winner", IDS)
    return forecast.select("code_geo", F.col(LABEL).alias("current"), F.col("predicted").alias("forecast"),
                           F.col("p_predicted").alias("p_forecast"))


def _measures(section: str, df: DataFrame, subject: list[str], values: list[str]) -> DataFrame:
    """Part of a report: one row per subject and measure."""
    pairs = F.array(*[F.struct(F.lit(v).alias("measure"), F.col(v).cast("double").alias("value")) for v in values])
    return df.select(F.lit(section).alias("section"),
                     F.concat_ws(" / ", *[F.col(c).cast("string") for c in subject]).alias("subject"), F.inline(pairs))


def model_comparison(dataset: DataFrame, names: DataFrame, n_errors: int = 10, store: ModelStore | None = None) -> DataFrame:
    """The whole comparison as one report ``(section, subject, measure, value)``: nulls and
    duplicates of the training and test tables, the leaderboard, a report per class for each
    model, the importances, and the first errors of the best model with their context."""
    dataset = materialize(dataset)
    suite = ModelSuite(dataset, store=store)
    leaderboard = materialize(suite.leaderboard())
    errors = misclassified_communes(suite, names).orderBy("code_geo", "predicted").limit(n_errors)
    parts = [
        _measures("nulls", profile.null_report(dataset, "annee"), ["annee", "column"], ["n_null", "pct_null"]),
        _measures("duplicates", profile.duplicate_count(dataset, "annee", "code_geo"), ["annee"],
                  ["n_rows", "dup_code_geo", "dup_rows"]),
        _measures("leaderboard", leaderboard, ["model"], ["rank", "cv_mean", "cv_std", "test_accuracy", "test_f1_weighted"]),
        *[_measures("classes", metrics.class_report(suite.predictions(m)).withColumn("model", F.lit(m)), ["model", "label"],
                    ["precision", "recall", "f1", "support"]) for m in MODELS],
        _measures("importances", suite.importances(), ["model", "feature"], ["rank", "importance"]),
        _measures("errors", errors, ["code_geo", "libelle_commune", "actual", "predicted"],
                  CONTEXT),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def scores_with_store(dataset: DataFrame, store: ModelStore) -> DataFrame:
    """``(model, status, accuracy)`` on the test year: whether each model was ``fitted`` for
    this table or ``reused`` from the store."""
    suite = ModelSuite(dataset, store=store)
    found = suite.out_of_time().select("model", "accuracy")
    status = F.element_at(F.create_map(*[F.lit(x) for m in MODELS for x in (m, "reused" if suite.reused[m] else "fitted")]), F.col("model"))
    return found.select("model", status.alias("status"), "accuracy")


def label_index(train: DataFrame, test: DataFrame, label: str = LABEL) -> DataFrame:
    """Alphabetical index of the training labels with train and test counts; fails on a
    test label that training never saw."""
    tr = train.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_train"))
    te = test.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_test"))
    df = tr.join(te, "label", "full")
    unseen = F.raise_error(F.concat(F.lit("test label not seen in training: "), F.col("label")))
    df = df.withColumn("n_train", F.when(F.col("n_train").isNull(), unseen.cast("bigint"))
                       .otherwise(F.col("n_train")))
    idx = F.row_number().over(Window.orderBy("label")) - 1
    return df.select("label", idx.cast("int").alias("label_index"), "n_train",
                     F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"))


# --- jobs ---------------------------------------------------------------------------------

def _model_rows(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated model rows, written once to the checkpoint folder."""
    return materialize(model_rows(model_table(spark, root)))


def _prepared(spark: SparkSession, root: str, features: list[str] = FEATURES) -> Prepared:
    return prepare(_model_rows(spark, root), features)


def impute_training_means_job(spark: SparkSession, root: str) -> DataFrame:
    p = _prepared(spark, root)
    return p.train.unionByName(p.test)


def standardized_features_job(spark: SparkSession, root: str) -> DataFrame:
    p = _prepared(spark, root)
    return p.train_z.unionByName(p.test_z)


def feature_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    train, _ = split(model_rows(model_table(spark, root)))
    return correlations(train)


def label_index_job(spark: SparkSession, root: str) -> DataFrame:
    p = _prepared(spark, root)
    return label_index(p.train, p.test)


def stratified_folds_job(spark: SparkSession, root: str) -> DataFrame:
    p = _prepared(spark, root)
    return stratified_folds(p.train, LABEL, N_FOLDS, SEED).select("code_geo", LABEL, "fold")


def commune_names(sheets: DataFrame, year: int = 2022) -> DataFrame:
    """One name for each commune of an election."""
    return lines(sheets, years=[year]).groupBy("code_geo").agg(F.min("libelle_commune").alias("libelle_commune"))


def _commune_names(spark: SparkSession, root: str) -> DataFrame:
    return commune_names(Tables(spark, root).ballot_sheets())


def shared_store(spark: SparkSession) -> ModelStore:
    """The models and scores that all comparisons of this cluster share."""
    return ModelStore(spark, f"{shared_dir(spark)}/urnestat/models")


def _suite(spark: SparkSession, root: str, features: list[str] = FEATURES) -> ModelSuite:
    return ModelSuite(model_table(spark, root), features)


def _comparison(spark: SparkSession, root: str, features: list[str] = FEATURES) -> ModelSuite:
    """A suite that saves its models, for jobs that need all five."""
    return ModelSuite(model_table(spark, root), features, shared_store(spark))


def knn_bloc_job(spark: SparkSession, root: str) -> DataFrame:
    pred = _suite(spark, root).predictions("knn")
    return pred.select("code_geo", "annee", "actual", "predicted",
                       (F.col("actual") == F.col("predicted")).alias("correct"))


def approx_knn_bloc_job(spark: SparkSession, root: str) -> DataFrame:
    p = _prepared(spark, root)
    pred = approx_knn_predict(p.train_z.select("code_geo", LABEL, *p.usable), p.test_z.select(*IDS, *p.usable), p.usable, LABEL)
    return pred.select("code_geo", "annee", F.col(LABEL).alias("actual"), "predicted")


def knn_class_report_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.class_report(_suite(spark, root).predictions("knn"))


def knn_confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion(_suite(spark, root).predictions("knn"))


def random_forest_bloc_job(spark: SparkSession, root: str) -> DataFrame:
    return _suite(spark, root).predictions("random_forest")


def logistic_bloc_job(spark: SparkSession, root: str) -> DataFrame:
    return _suite(spark, root).predictions("logistic")


def rbf_svm_bloc_job(spark: SparkSession, root: str) -> DataFrame:
    return _suite(spark, root).predictions("rbf_svm")


def boosted_trees_bloc_job(spark: SparkSession, root: str) -> DataFrame:
    return _suite(spark, root).predictions("boosted_trees")


def cross_validation_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return _comparison(spark, root).cross_validation()


def out_of_time_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return _comparison(spark, root).out_of_time()


def model_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    return _comparison(spark, root).leaderboard()


def feature_importances_job(spark: SparkSession, root: str) -> DataFrame:
    return _comparison(spark, root).importances()


def error_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return _comparison(spark, root).error_analysis()


def model_score_intervals_job(spark: SparkSession, root: str) -> DataFrame:
    return _comparison(spark, root).score_intervals()


def leak_free_models_job(spark: SparkSession, root: str) -> DataFrame:
    return _comparison(spark, root, LEAK_FREE_FEATURES).out_of_time()


def next_election_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    winners = Inputs(spark, root).features.where("annee = 2022").select("code_geo", F.col(LABEL).alias("next_winner"))
    return next_election_forecast(_prepared(spark, root), winners)


def model_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    """Audits, scores, class reports, importances and errors of the five models."""
    return model_comparison(model_table(spark, root), _commune_names(spark, root), store=shared_store(spark))


def misclassified_communes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every error of the best model with its socio-economic context."""
    return misclassified_communes(_comparison(spark, root), _commune_names(spark, root))
