"""Whole jobs on the smallest tables: what they write and report."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from urnestat.plans import census, crime, dataset, labour, models, refresh
from urnestat.sources.tables import Tables

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_refresh_writes_every_table(spark, scratch):
    report = {r["table"]: r["n_rows"] for r in refresh.refresh(spark, ROOT, scratch, with_models=False).collect()}
    assert {"station_results_2022", "crime_indicators", "quick_merge_2017", "features", "dataset_all"} <= set(report)
    assert report["dataset_all"] == report["dataset_train"] + report["dataset_test"] > 0
    assert report["station_results_2022"] == Tables(spark, ROOT).station_feed().select(
        F.trim("code_departement"), F.trim("code_commune"), "code_bvote").distinct().count()


@pytest.mark.parametrize("job, rows", [
    (census.clean_local_census_job, lambda spark: census.clean_local_census(Tables(spark, ROOT).census_sheets())),
    (labour.unemployment_rates_job, lambda spark: labour.unemployment_rates(Tables(spark, ROOT).labour_cube())),
    (crime.crime_totals_job, lambda spark: crime.crime_totals(Tables(spark, ROOT).crime_facts())),
    (dataset.election_model_dataset_job, lambda spark: dataset.Inputs(spark, ROOT).dataset())])
def test_written_tables_hold_the_rows(spark, job, rows):
    found, expected = job(spark, ROOT), rows(spark)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_modelling_table_is_built_once_per_input(spark, scratch):
    root = shutil.copytree(ROOT, f"{scratch}/raw")
    files = lambda: sorted(dataset.model_table(spark, root).inputFiles())
    first = files()
    assert first and files() == first
    os.utime(f"{root}/party_blocs.parquet", (1, 1))
    assert not set(files()) & set(first)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_approximate_neighbours_agree_with_exact_ones(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    key = ["code_geo", "annee", "actual"]
    exact, approximate = models.knn_bloc_job(spark, root).select(*key, "predicted"), models.approx_knn_bloc_job(spark, root)
    assert exact.exceptAll(approximate).count() <= 0.05 * exact.count()
