"""Approximate jobs stay within their stated error: each quantile is a value of its group
whose rank is within 0.01 n + 1 of the exact rank, and distinct counts within 5 %."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from urnestat.plans import ballots, crime
from urnestat.sources.tables import Tables


def rank_ok(values, got, p):
    v = sorted(values)
    n = len(v)
    if n == 0:
        return got is None
    exact = p * (n - 1)
    ranks = [i for i, x in enumerate(v) if x == got]
    return bool(ranks) and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_approx_crime_totals(spark):
    facts = Tables(spark, data_dir("odd")).crime_facts()
    kept = crime.kept_rows(facts).toPandas()
    got = {(r.code_geo, r.annee): r for r in crime.approx_crime_totals(facts).collect()}
    exact = {(r.code_geo, r.annee): r for r in crime.crime_totals(facts).collect()}
    assert got.keys() == exact.keys()
    for (geo, year), g in kept.groupby(["code_geo", "annee"]):
        r = got[(geo, year)]
        assert r.nb_faits_total == exact[(geo, year)].nb_faits_total
        assert rank_ok(g.insee_pop.dropna().tolist(), r.population_insee, 0.5)
        n = g.indicateur.nunique()
        assert abs(r.nb_indicateurs - n) <= 0.05 * n


def test_approx_station_turnout_quantiles(spark):
    sheets = Tables(spark, data_dir("odd")).ballot_sheets()
    lines = ballots.lines(sheets, years=[2022]).where(F.col("inscrits") > 0)
    pdf = lines.select(ballots.department_code(F.col("code_departement")).alias("d"),
                       (F.col("votants") / F.col("inscrits")).alias("t")).toPandas()
    got = {r.code_departement: r for r in ballots.approx_station_turnout_quantiles(sheets).collect()}
    for d, g in pdf.groupby("d"):
        r = got[d]
        assert r.n == len(g)
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert rank_ok(g.t.tolist(), v, p), (d, p)
