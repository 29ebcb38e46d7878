"""Keyed upserts of crime totals and population history: merge semantics and
idempotent reloads, checked against batch computations."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from urnestat.plans import census, crime
from urnestat.sources.tables import Tables


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_population_history_reload_replaces_vintage(spark, scratch):
    sheets = Tables(spark, data_dir("odd")).census_sheets()
    vintages = census.population_vintages(census.clean_national_census(sheets), census.clean_local_census(sheets))
    path = f"{scratch}/history"
    for y in (2011, 2016, 2021):
        census.upsert_population_history(vintages.where(F.col("annee") == y), path)
    before = rows_of(census.read_population_history(spark, path))
    census.upsert_population_history(vintages.where(F.col("annee") == 2016), path)
    after = census.read_population_history(spark, path)
    assert rows_of(after) == before
    assert after.groupBy("code_geo", "annee").count().where("count > 1").count() == 0
    census.upsert_population_history(vintages.where((F.col("annee") == 2016) & (F.col("code_geo") < "59050")), path)
    kept = census.read_population_history(spark, path)
    assert kept.where((F.col("annee") == 2016) & (F.col("code_geo") >= "59050")).count() == 0
    assert kept.where(F.col("annee") == 2011).count() == after.where(F.col("annee") == 2011).count()
