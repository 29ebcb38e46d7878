"""How far scores on the test rows would vary with other test rows: bootstrap intervals.

Scores depend only on how often each combination of the actual and the predicted labels
occurs. So the predictions are counted once, and drawing test rows with replacement is a
multinomial draw of those counts, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 20_000
RESAMPLES_AT_ONCE = 250
LEVEL = 0.95
SEED = 42


def _scores(draws: np.ndarray, actual: np.ndarray, predicted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Accuracy and support-weighted F1 of one model for each row of drawn counts."""
    n, f1 = draws.sum(axis=1), np.zeros(len(draws))
    for label in np.unique(actual):
        support, hits = draws @ (actual == label), draws @ ((actual == label) & (predicted == label))
        f1 += support * 2 * hits / np.maximum(support + draws @ (predicted == label), 1)
    return draws @ (actual == predicted) / n, f1 / n


def score_intervals(predictions: DataFrame, models: Sequence[str], best: str, resamples: int = RESAMPLES) -> DataFrame:
    """``(model, accuracy_low, accuracy_high, f1_low, f1_high, lead_low, lead_high)`` from
    ``predictions(row, model, actual, predicted)``.

    ``lead`` is how much more accurate ``best`` is than the model on the same drawn rows. The
    combinations of labels are planned on the driver: at most labels ^ (models + 1), 4,096
    for four blocs and five models.
    """
    each = predictions.groupBy("row").agg(F.first("actual").alias("actual"), *[
        F.max(F.when(F.col("model") == m, F.col("predicted"))).alias(f"m{i}") for i, m in enumerate(models)])
    columns = ["actual", *[f"m{i}" for i in range(len(models))]]
    counted = each.groupBy(*columns).count().orderBy(*columns).toPandas()
    counts, actual = counted["count"].to_numpy(), counted["actual"].to_numpy()
    predicted = [counted[c].to_numpy() for c in columns[1:]]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["id"]:
                draws = np.random.default_rng([SEED, block]).multinomial(counts.sum(), counts / counts.sum(), RESAMPLES_AT_ONCE)
                scores = [_scores(draws, actual, p) for p in predicted]
                top = scores[models.index(best)][0]
                for model, (accuracy, f1) in zip(models, scores):
                    yield pd.DataFrame({"model": model, "accuracy": accuracy, "f1": f1, "lead": top - accuracy})

    spark, ends = predictions.sparkSession, [(1 - LEVEL) / 2, (1 + LEVEL) / 2]
    blocks = spark.range(-(-resamples // RESAMPLES_AT_ONCE) if len(counts) else 0)
    drawn = blocks.mapInPandas(draw, "model string, accuracy double, f1 double, lead double")
    limits = drawn.groupBy("model").agg(*[F.percentile(c, ends).alias(c) for c in ("accuracy", "f1", "lead")])
    return limits.select("model", *[F.col(c)[i].alias(f"{c}_{end}") for c in ("accuracy", "f1", "lead") for i, end in enumerate(("low", "high"))])
