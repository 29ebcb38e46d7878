"""Model rows, mean imputation and standardisation fitted on the training rows.

Fitted statistics are model parameters: one aggregate over the training rows returns a
single row (two numbers per feature) to the driver, like MLlib's ``Imputer`` surrogate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "bloc_vainqueur"
# The seventeen model features: ballot counts and shares, then socio-economic indicators.
FEATURES = ["inscrits", "abstentions", "votants", "exprimes", "pct_abstention",
            "pct_cand1", "pct_cand2", "pct_cand3", "pct_cand4", "pct_cand5",
            "pct_CENTRE", "pct_DIVERS", "pct_DROITE", "pct_GAUCHE",
            "taux_chomage", "population_mun", "taux_delinquance"]
# Features that do not derive from the election being predicted.
LEAK_FREE_FEATURES = ["inscrits", "abstentions", "votants", "exprimes", "pct_abstention",
                      "taux_chomage", "population_mun", "taux_delinquance"]
IDS = ["code_geo", "annee", LABEL]


def model_rows(dataset: DataFrame) -> DataFrame:
    """Identical rows count once."""
    return dataset.distinct()


def split(rows: DataFrame, train_year: int = 2017, test_year: int = 2022) -> tuple[DataFrame, DataFrame]:
    return rows.where(F.col("annee") == train_year), rows.where(F.col("annee") == test_year)


@dataclass
class MeanImputer:
    means: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, cols: list[str]) -> "MeanImputer":
        row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
        return cls({c: row[c] for c in cols})

    def transform(self, df: DataFrame, ids: list[str] = IDS) -> DataFrame:
        out = [F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")).alias(c)
               for c, m in self.means.items()]
        return df.select(*[F.col(i) for i in ids], *out)

    def usable(self) -> list[str]:
        """Features with at least one training value."""
        return [c for c, m in self.means.items() if m is not None]


@dataclass
class PopulationScaler:
    """z = (x - mean) / population std of the training rows; a zero std counts as 1."""
    means: dict[str, float | None]
    stds: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, cols: list[str]) -> "PopulationScaler":
        aggs = []
        for c in cols:
            aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
        row = train.agg(*aggs).first()
        return cls({c: row[f"{c}__m"] for c in cols}, {c: row[f"{c}__s"] for c in cols})

    def column(self, c: str) -> Column:
        m, s = self.means[c], self.stds[c]
        if m is None:
            return F.lit(None).cast("double").alias(c)
        scale = s if s not in (None, 0.0) else 1.0
        return ((F.col(c) - F.lit(m)) / F.lit(scale)).alias(c)

    def transform(self, df: DataFrame, ids: list[str] = IDS) -> DataFrame:
        return df.select(*[F.col(i) for i in ids], *[self.column(c) for c in self.means])


@dataclass
class Prepared:
    """Training and test rows, filled (unscaled) and standardised."""
    features: list[str]
    usable: list[str]
    train: DataFrame
    test: DataFrame
    train_z: DataFrame
    test_z: DataFrame
    scaler: PopulationScaler


def fit_preparation(rows: DataFrame, features: list[str] = FEATURES, train_year: int = 2017) -> dict:
    """Means that fill gaps, then means and deviations of the filled training rows."""
    train = rows.where(F.col("annee") == train_year)
    imputer = MeanImputer.fit(train, features)
    scaler = PopulationScaler.fit(imputer.transform(train), features)
    return {"fill": imputer.means, "means": scaler.means, "stds": scaler.stds}


def prepare(rows: DataFrame, features: list[str] = FEATURES, train_year: int = 2017,
            test_year: int = 2022, fitted: dict | None = None) -> Prepared:
    """Fit the imputer and scaler on the training year of ``rows`` (model rows, i.e.
    already de-duplicated), unless given, and derive the four views as projections."""
    fitted = fitted or fit_preparation(rows, features, train_year)
    imputer, scaler = MeanImputer(fitted["fill"]), PopulationScaler(fitted["means"], fitted["stds"])
    train, test = [imputer.transform(part) for part in split(rows, train_year, test_year)]
    return Prepared(features, imputer.usable(), train, test,
                    scaler.transform(train), scaler.transform(test), scaler)


# A side whose spread is this small a share of its squares is constant but for rounding.
CONSTANT = 1e-12


def correlations(train: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Pearson correlation of every feature pair over its pairwise complete rows; null
    when fewer than two rows or a constant side.

    Each partition is reduced to one set of sums and cross-products, five matrix products
    over a batch of rows, and the sets are added up.
    """
    columns = [F.col(f).cast("double").alias(f) for f in features]
    # Values are taken from their mean, so that the sums don't cancel out.
    centre = np.array([m or 0.0 for m in train.select(*columns).agg(*[F.avg(f) for f in features]).first()])
    one, other = np.triu_indices(len(features), 1)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((4, len(features), len(features)))
        for batch in batches:
            x = batch.to_numpy(dtype=float) - centre
            known = ~np.isnan(x)
            x, known = np.where(known, x, 0.0), known.astype(float)
            sums += [known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x]
        n, total, squares, products = sums
        yield pd.DataFrame({"a": one, "b": other, "n": n[one, other], "xy": products[one, other],
                            "x": total[one, other], "y": total[other, one], "xx": squares[one, other], "yy": squares[other, one]})

    sums = (train.select(*columns).mapInPandas(add_up, "a int, b int, n double, xy double, x double, y double, xx double, yy double")
            .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "xy", "x", "y", "xx", "yy")]))

    def spread(total: str, squares: str) -> Column:
        found = F.col(squares) - F.try_divide(F.col(total) * F.col(total), F.col("n"))
        return F.when(found > CONSTANT * F.col(squares), found)

    shared = F.col("xy") - F.try_divide(F.col("x") * F.col("y"), F.col("n"))
    found = F.when(F.col("n") >= 2, shared / F.sqrt(spread("x", "xx")) / F.sqrt(spread("y", "yy")))
    name = lambda c: F.array(*[F.lit(f) for f in features])[F.col(c)]
    return sums.select(name("a").alias("feature_a"), name("b").alias("feature_b"), found.alias("corr"))
