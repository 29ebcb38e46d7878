"""Modelling table steps against pandas versions of the same rules, on the odd-rows copy."""

import math

import pandas as pd
import pytest

from tests.conftest import data_dir
from urnestat.plans import dataset
from urnestat.plans.dataset import IMPUTED, Inputs

BLOC_CODES = {"GAUCHE": 0, "CENTRE": 1, "DROITE": 2, "DIVERS": 3}


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("odd"))


def same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


def test_model_dataset_imputes_per_year_medians(inputs):
    joined = inputs.joined().toPandas()
    got = inputs.dataset().toPandas()
    want = joined.copy()
    for c in IMPUTED:
        want[c] = want.groupby("annee")[c].transform(lambda s: s.fillna(s.median()))
    for i in range(1, 6):
        want[f"pct_cand{i}"] = want[f"pct_cand{i}"].fillna(0.0)
        want[f"nom_cand{i}"] = want[f"nom_cand{i}"].fillna("ABSENT")
        want[f"bloc_cand{i}"] = want[f"bloc_cand{i}"].fillna("ABSENT")
    want["bloc_vainqueur_encoded"] = want["bloc_vainqueur"].map(BLOC_CODES)
    key = lambda df: sorted(tuple(None if pd.isna(v) else v for v in r)
                            for r in df[dataset.DATASET_COLUMNS].itertuples(index=False))
    a, b = key(got), key(want)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert all(same(x, y) for x, y in zip(ra, rb)), (ra, rb)


def test_quick_merge_fills_numeric_gaps_with_means(inputs):
    out = dataset.quick_merge_2017(inputs.features, inputs.national, inputs.unemployment).toPandas()
    assert set(out.annee) == {2017} and out.code_geo.is_unique
    numeric = [c for c in out.columns if c not in ("annee",) and out[c].dtype.kind in "if"]
    assert not out[numeric].isna().any().any()
    counted = inputs.national.where("annee = 2016 and population_totale is not null").toPandas().code_commune
    known = out.code_geo.isin(set(counted))
    mean = out[known].population_totale.mean()
    assert out[~known].population_totale.tolist() == pytest.approx([mean] * int((~known).sum()))


def test_join_coverage_counts(inputs):
    joined = inputs.joined().toPandas()
    got = {r.annee: (r.n_rows, r.missing_unemployment, r.missing_population)
           for r in dataset.join_coverage(inputs.joined()).collect()}
    for y, g in joined.groupby("annee"):
        assert got[y] == (len(g), int(g.taux_chomage.isna().sum()), int(g.population_mun.isna().sum()))
