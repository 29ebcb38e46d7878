"""The five classifiers on MLlib, and their predictions as DataFrames.

- random forest: ``RandomForestClassifier`` (200 trees, depth 8, floor(sqrt(features))
  candidates per split, Gini).
- logistic: multinomial ``LogisticRegression``; MLlib minimises mean loss +
  regParam/2 |w|^2, so regParam = 1 / (C n) gives the C-weighted summed-loss optimum.
- rbf_svm: random Fourier features (Rahimi and Recht, 2007) approximating the Gaussian
  kernel, computed as JVM column expressions, then the linear classifiers of
  :mod:`urnestat.ml.support`, one for each label.
- boosted_trees: ``OneVsRest(GBTClassifier)`` (150 rounds, depth 4, step 0.1); MLlib's
  gradient boosting is binary.
- knn: the pruned distance join of :mod:`urnestat.ml.knn`.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier, LogisticRegression, OneVsRest, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.ml import knn as knn_search
from urnestat.ml.support import WIDTHS, fit_hinge
from urnestat.session import materialize

MODELS = ["random_forest", "logistic", "rbf_svm", "knn", "boosted_trees"]
SEED = 42
C = 1.0
RFF_COMPONENTS = 100
# Model settings of the comparison.
FOREST = dict(numTrees=200, maxDepth=8, impurity="gini", bootstrap=True, seed=SEED,
              maxMemoryInMB=128)
BOOSTING = dict(maxIter=150, maxDepth=4, stepSize=0.1, seed=SEED)
SCALED = {"logistic", "rbf_svm", "knn"}
# Models that are tables: training rows, or the weights of each label.
TABLES = {"knn", "rbf_svm"}
# A fit reads its rows thousands of times. They are written first, so that its tasks don't carry
# their lineage, in parts of up to this many rows, since starting a task costs more than reading few.
TASK_ROWS = 20_000


def settings(name: str) -> dict:
    """What a fit depends on besides its rows."""
    return {"random_forest": FOREST, "logistic": {"C": C}, "rbf_svm": {"C": C, "components": RFF_COMPONENTS, "seed": SEED, "width": WIDTHS[-1]},
            "knn": {"k": knn_search.K}, "boosted_trees": BOOSTING}.get(name, {})


def _labels(train: DataFrame, label: str) -> tuple[StringIndexer, list[str]]:
    idx = StringIndexer(inputCol=label, outputCol="_y", stringOrderType="alphabetAsc").fit(train)
    return idx, list(idx.labels)


def rff_gamma(train: DataFrame, features: list[str]) -> float:
    """gamma = 1 / (number of features x variance of all training feature values)."""
    n = len(features)
    agg = train.agg(*[F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(features)],
                    *[F.sum(F.col(c) * F.col(c)).alias(f"q{i}") for i, c in enumerate(features)],
                    F.count(F.lit(1)).alias("n")).first()
    cells = agg["n"] * n
    if not cells:
        return 1.0
    total = sum(agg[f"s{i}"] or 0.0 for i in range(n))
    squares = sum(agg[f"q{i}"] or 0.0 for i in range(n))
    var = squares / cells - (total / cells) ** 2
    return 1.0 / (n * var) if var > 0 else 1.0


def rff_columns(features: list[str], gamma: float, components: int = RFF_COMPONENTS,
                seed: int = SEED):
    """z(x) = sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi).

    W and b are literal arrays and the projection is a higher-order function over them,
    so the expression keeps the same small size whatever D and the feature count.
    """
    rng = np.random.RandomState(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, len(features)))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    scale = math.sqrt(2.0 / components)
    x = F.array(*[F.col(c).cast("double") for c in features])
    rows = F.array(*[F.array(*[F.lit(float(v)) for v in row]) for row in w])
    offsets = F.array(*[F.lit(float(v)) for v in b])
    z = F.transform(rows, lambda row, d: F.cos(F.aggregate(
        F.zip_with(x, row, lambda a, c: a * c), offsets[d], lambda acc, v: acc + v)) * F.lit(scale))
    return array_to_vector(z)


def _one_vs_rest(binary, labels: list[str]):
    """One-vs-rest over a binary learner; with exactly two labels the two one-vs-rest
    members mirror each other, so the binary learner is fitted once instead."""
    if len(labels) <= 2:
        return binary
    return OneVsRest(classifier=binary, labelCol="_y", featuresCol="features", parallelism=4)


@dataclass
class Classifier:
    """A fitted model with all that it takes to predict new rows."""
    name: str
    features: list[str]
    labels: list[str]
    gamma: float | None
    # The MLlib model, or the table of one of ``TABLES``.
    model: object

    def predict(self, test: DataFrame, ids: list[str]) -> DataFrame:
        """``ids + [predicted]`` of the test rows, plus ``p_predicted`` for the logistic model."""
        if self.name == "knn":
            return knn_search.knn_predict(self.model, test.select(*ids, *self.features), self.features, "label", "id").select(*ids, "predicted")
        if self.name == "rbf_svm":
            x = F.concat(vector_to_array("features"), F.array(F.lit(1.0)))
            scores = F.array(*[F.aggregate(F.zip_with(x, F.lit(r["weights"]), lambda a, w: a * w), F.lit(0.0), lambda acc, v: acc + v)
                               for r in self.model.orderBy("label").collect()])
            out = _vectors(test, self.features, self.gamma).withColumn("_scores", scores)
            best = F.array_position("_scores", F.array_max("_scores")).cast("int")
            return out.select(*ids, F.element_at(F.lit(self.labels), best).alias("predicted"))
        out = self.model.transform(_vectors(test, self.features, self.gamma))
        out = IndexToString(inputCol="prediction", outputCol="predicted", labels=self.labels).transform(out)
        if self.name == "logistic":
            return out.select(*ids, "predicted", F.array_max(vector_to_array("probability")).alias("p_predicted"))
        return out.select(*ids, "predicted")

    def save(self, path: str, spark: SparkSession) -> None:
        """Write the model into the new folder ``path``; the settings come last, so a folder
        that has them is complete."""
        if self.name in TABLES:
            self.model.write.parquet(f"{path}/model")
        else:
            self.model.save(f"{path}/model")
        about = json.dumps({"name": self.name, "features": self.features, "labels": self.labels, "gamma": self.gamma})
        spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/settings")

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> "Classifier":
        about = json.loads(spark.read.text(f"{path}/settings").first()[0])
        model = (spark.read.parquet(f"{path}/model") if about["name"] in TABLES
                 else DefaultParamsReader.loadParamsInstance(f"{path}/model", spark))
        return cls(**about, model=model)


def _vectors(rows: DataFrame, features: list[str], gamma: float | None) -> DataFrame:
    if gamma is None:
        return VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    return rows.withColumn("features", rff_columns(features, gamma))


def fit(name: str, train: DataFrame, features: list[str], label: str, id_col: str) -> Classifier:
    """Fit one of ``MODELS`` on the training rows."""
    if name == "knn":
        return Classifier(name, features, [], None, train.select(F.col(id_col).alias("id"), F.col(label).alias("label"), *features))
    indexer, labels = _labels(train, label)
    n = train.count()
    gamma = rff_gamma(train, features) if name == "rbf_svm" else None
    parts = -(-n // TASK_ROWS) or 1
    tr = materialize(_vectors(indexer.transform(train), features, gamma).select("_y", "features").coalesce(parts))
    if name == "rbf_svm":
        weights = enumerate(fit_hinge(tr.repartition(parts), len(labels), C).tolist())
        return Classifier(name, features, labels, gamma, train.sparkSession.createDataFrame(list(weights), "label int, weights array<double>"))
    if name == "random_forest":
        # floor(sqrt(features)) candidates per split (MLlib's "sqrt" rounds up).
        per_split = str(max(1, math.isqrt(len(features))))
        est = RandomForestClassifier(labelCol="_y", featuresCol="features", featureSubsetStrategy=per_split, **FOREST)
    elif name == "logistic":
        est = LogisticRegression(labelCol="_y", featuresCol="features", family="multinomial",
                                 regParam=1.0 / (C * max(n, 1)), elasticNetParam=0.0,
                                 standardization=False, maxIter=1000, tol=1e-10)
    elif name == "boosted_trees":
        est = _one_vs_rest(GBTClassifier(labelCol="_y", featuresCol="features", **BOOSTING), labels)
    else:
        raise ValueError(f"unknown model {name}")
    return Classifier(name, features, labels, gamma, est.fit(tr))


def fit_predict(name: str, train: DataFrame, test: DataFrame, features: list[str], label: str,
                ids: list[str]) -> tuple[DataFrame, object]:
    """Fit one model on ``train`` and predict ``test``: the predictions and the MLlib model."""
    fitted = fit(name, train, features, label, ids[0])
    return fitted.predict(test, ids), fitted.model


def importances(name: str, model, features: list[str]) -> list[tuple[str, float]]:
    """Impurity importances normalised to sum 1 (one-vs-rest members averaged)."""
    if name == "random_forest":
        vals = np.asarray(model.featureImportances.toArray())
    elif name == "boosted_trees":
        members = model.models if hasattr(model, "models") else [model]
        vals = np.mean([m.featureImportances.toArray() for m in members], axis=0)
    else:
        raise ValueError(f"{name} has no impurity importances")
    total = vals.sum()
    if total > 0:
        vals = vals / total
    return list(zip(features, [float(v) for v in vals]))
