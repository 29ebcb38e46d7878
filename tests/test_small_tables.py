"""Derived tables on small made-up rows, with expected values worked out by hand."""

import pytest

from tests.builders import frame
from urnestat.plans import census, dataset
from urnestat.plans.models import label_index


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def sources(spark):
    populations = "annee int, population_municipale long, population_totale long"
    return {
        "unemployment": spark.createDataFrame(
            [("59001", 2016, 10.0, 5.0, 50.0), ("59001", 2022, 8.0, 4.0, 50.0), ("59002", 2011, 1.0, 1.0, 100.0)],
            "code_geo string, annee int, taux_chomage double, nb_chomeurs double, nb_actifs double"),
        "national": spark.createDataFrame([("59001", 2016, 900, 1000), ("59003", 2011, 1, 2)],
                                          "code_commune string, " + populations),
        "local": spark.createDataFrame([("59001", 2021, 950, 1050), ("59002", 2021, 70, 80)],
                                       "code_geo string, " + populations),
        "crime_totals": spark.createDataFrame(
            [("59002", 2022, 4.0, 2.0, 1), ("59001", 2017, 9.0, 9.0, 1)],
            "code_geo string, annee int, taux_delinquance double, nb_faits_total double, nb_indicateurs long")}


def test_indicators_meet_in_their_period(sources):
    assert rows_of(dataset.socio_indicators(sources["unemployment"], sources["national"], sources["local"],
                                            sources["crime_totals"])) == [
        ("59001", 2016, 10.0, 5.0, 50.0, 900, 1000, None, None, None),
        ("59001", 2021, 8.0, 4.0, 50.0, 950, 1050, None, None, None),
        ("59002", 2021, None, None, None, 70, 80, 4.0, 2.0, 1)]


def test_source_coverage_flags_every_commune(spark, sources):
    features = spark.createDataFrame([("59001",), ("59004",), (None,)], "code_geo string")
    assert rows_of(dataset.source_coverage(features, **sources)) == [
        ("59001", True, True, True, True, True, 5),
        ("59002", False, False, True, True, True, 3),
        ("59004", True, False, False, False, False, 1)]


def test_imputation_medians_count_filled_cells(spark):
    others = [c for c in dataset.IMPUTED if c != "taux_chomage"]
    joined = spark.createDataFrame([(2017, 1.0), (2017, 4.0), (2017, None), (2022, None)], "annee int, taux_chomage double")
    joined = joined.selectExpr("*", *[f"cast(null as double) {c}" for c in others])
    found = {(r["annee"], r["column"]): (r["n_values"], r["median"], r["n_filled"])
             for r in dataset.imputation_medians(joined).collect()}
    assert len(found) == 2 * len(dataset.IMPUTED)
    assert found[2017, "taux_chomage"] == (2, 2.5, 1)
    assert found[2022, "taux_chomage"] == found[2017, others[0]] == (0, None, 0)


@pytest.fixture(scope="module")
def department_sheet(spark):
    cells = [["Code département", "Code commune", "Nom de la commune", "Population\nmunicipale", "Population  totale"],
             ["59", "1", "A", "1 000", "1 010"], ["59", "12", "B", "n.d.", "5.9"], ["59", None, "C", "1", "1"],
             ["59", "013", "D", None, "7"]]
    return frame(spark, "census_sheets", [{"source_file": "d.xlsx", "sheet": "Communes", "row_idx": 7 + i,
                                           "annee": 2021, "cells": c} for i, c in enumerate(cells)])


def test_department_census_finds_columns_by_keyword(department_sheet):
    assert rows_of(census.clean_local_census(department_sheet)) == [
        ("59001", "001", "A", 1000, 1010, 2021), ("59012", "012", "B", None, 5, 2021),
        ("59013", "013", "D", None, 7, 2021)]


def test_unreadable_populations_are_counted(department_sheet):
    assert rows_of(census.population_parse_failures(department_sheet)) == [
        ("d.xlsx", "population_municipale", 3, 1, 1), ("d.xlsx", "population_totale", 3, 0, 0)]


def test_population_summary_and_vintages(sources):
    assert rows_of(census.population_summary(sources["national"], sources["local"])) == [
        (2011, 1, 1.0, 1.0, 1.0, 1.0, 1.0), (2016, 1, 900.0, 900.0, 900.0, 900.0, 900.0),
        (2021, 2, 70.0, 950.0, 510.0, 510.0, 1020.0)]
    assert rows_of(census.census_vintage_status(sources["national"])) == [(2011, 1, "ok", True), (2016, 1, "ok", True)]
    assert rows_of(census.census_vintage_status(sources["national"].where("annee = 2016"))) == [
        (2011, 0, "empty", False), (2016, 1, "ok", False)]


def test_label_index_is_alphabetical_and_refuses_unseen_labels(spark):
    labels = lambda *values: spark.createDataFrame([(v,) for v in values], "bloc_vainqueur string")
    train = labels("GAUCHE", "DROITE", "GAUCHE")
    assert rows_of(label_index(train, labels("GAUCHE"))) == [("DROITE", 0, 1, 0), ("GAUCHE", 1, 2, 1)]
    with pytest.raises(Exception, match="test label not seen in training: CENTRE"):
        label_index(train, labels("CENTRE")).collect()
