"""Census header detection, crime disclosure rule, keyed tables and sinks."""

import io
import zipfile

import pytest

from tests.builders import frame
from urnestat.plans import census, crime
from urnestat.sources.files import read_table, write_by_period, write_table
from urnestat.sources.workbook import read_workbooks

HEADER = ["Code région", "Code département", "Code arrondissement", "Code canton", "Code commune",
          "Nom de la commune", "Population municipale", "Population\ncomptée à part", " Population totale "]


def national_rows(spark, header_at, source, annee=2016):
    rows = [{"source_file": source, "sheet": "Communes", "row_idx": i, "annee": annee,
             "cells": ["Titre", None]} for i in range(header_at)]
    rows.append({"source_file": source, "sheet": "Communes", "row_idx": header_at, "annee": annee,
                 "cells": HEADER})
    data = [["32", " 59 ", "1", "01", "1", "A", "100", "5", "105"],
            ["32", "59", "1", "01", "002", "B", "n.d.", "5", "1.0"],
            ["32", "62", "1", "01", "003", "C", "1", "1", "2"],
            ["32", "59", "1", "01", None, "D", "1", "1", "2"],
            ["32", "59", "1", "01", "004", "E", "10", "1", "12"]]
    for j, d in enumerate(data):
        rows.append({"source_file": source, "sheet": "Communes", "row_idx": header_at + 1 + j,
                     "annee": annee, "cells": d})
    return rows


def test_header_by_marker_or_default(spark):
    rows = national_rows(spark, 5, "a.xlsx") + [
        {"source_file": "b.xlsx", "sheet": "Communes", "row_idx": i, "annee": 2011,
         "cells": ["sans entête", None]} for i in range(12)]
    sheets = frame(spark, "census_sheets", rows)
    got = {r.source_file: (r.header_row, r.marker_found, r.data_rows)
           for r in census.census_header_rows(sheets).collect()}
    assert got == {"a.xlsx": (5, True, 5), "b.xlsx": (8, False, 3)}
    out = census.clean_national_census(sheets).orderBy("code_commune").collect()
    assert [(r.code_commune, r.population_municipale, r.population_totale) for r in out] == [
        ("59001", 100, 105), ("59002", None, 1), ("59004", 10, 12)]
    bad = census.census_population_consistency(census.clean_national_census(sheets)).collect()
    assert [(r.diff) for r in bad] == [1]


def test_local_census_fails_without_column(spark):
    rows = [{"source_file": "d.xlsx", "sheet": "Communes", "row_idx": 7, "annee": 2021,
             "cells": ["Code  département", "Code commune", "Nom de la commune", "Population\nmunicipale"]},
            {"source_file": "d.xlsx", "sheet": "Communes", "row_idx": 8, "annee": 2021,
             "cells": ["59", "1", "A", "1 000"]}]
    with pytest.raises(Exception, match="census column not found"):
        census.clean_local_census(frame(spark, "census_sheets", rows)).collect()


def facts(spark, rows):
    base = {"codgeo_2025": "59001", "annee": 2016, "indicateur": "Vols", "unite_de_compte": "x",
            "insee_pop": 1000.0, "insee_pop_millesime": 2015}
    return frame(spark, "crime_facts", [{**base, **r} for r in rows])


def test_disclosure_rule(spark):
    flagged = facts(spark, [{"nombre": 3.0, "est_diffuse": "DIFF"}, {"nombre": 4.0, "est_diffuse": "ndiff"},
                            {"nombre": 5.0, "est_diffuse": None}, {"nombre": None, "taux_pour_mille": None}])
    assert crime.crime_totals(flagged).first().nb_faits_total == 3.0
    unflagged = facts(spark, [{"nombre": 3.0}, {"nombre": 4.0}, {"nombre": None, "taux_pour_mille": 2.0,
                                                                 "insee_pop": 3000.0}])
    r = crime.crime_totals(unflagged).first()
    assert (r.nb_faits_total, r.population_insee, r.taux_delinquance) == (7.0, 1000.0, 7.0)
    zero = facts(spark, [{"nombre": None, "taux_pour_mille": 1.0}, {"code_geo": None, "codgeo_2025": "59001 ",
                                                                     "nombre": None, "taux_pour_mille": 1.0}])
    r = crime.crime_totals(zero).first()
    assert r.nb_faits_total == 0.0 and r.code_geo == "59001"


def test_write_by_period_reports_empty_years(spark, scratch):
    df = spark.createDataFrame([("a", 2016, 1.0)], "code_geo string, annee int, v double")
    report = {r.annee: (r.n_rows, r.status) for r in write_by_period(df, f"{scratch}/u", "annee", [2016, 2022]).collect()}
    assert report == {2016: (1, "ok"), 2022: (0, "empty")}
    assert spark.read.parquet(f"{scratch}/u/all").count() == 1


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([("00001", 1.5), ("59350", None)], "code_geo string, taux double")
    write_table(df, f"{scratch}/c", fmt="csv")
    back = read_table(spark, f"{scratch}/c", schema="code_geo string, taux double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def _xlsx(rows):
    shared = sorted({c for r in rows for c in r if isinstance(c, str)})
    sx = "".join(f"<si><t>{s}</t></si>" for s in shared)
    body = []
    for i, r in enumerate(rows):
        cells = []
        for j, v in enumerate(r):
            ref = f"{chr(65 + j)}{i + 1}"
            if v is None:
                continue
            if isinstance(v, str):
                cells.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        body.append(f'<row r="{i + 1}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="Communes" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sx}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(body)}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_rows(spark, scratch):
    with open(f"{scratch}/w.xlsx", "wb") as fh:
        fh.write(_xlsx([["Titre", None], [None, None], ["Code", "Nom"], ["001", 12.5]]))
    rows = [tuple(r) for r in read_workbooks(spark, f"{scratch}/*.xlsx").orderBy("row_idx").collect()]
    assert rows == [("w.xlsx", "Communes", 0, ["Titre"]), ("w.xlsx", "Communes", 1, []),
                    ("w.xlsx", "Communes", 2, ["Code", "Nom"]), ("w.xlsx", "Communes", 3, ["001", "12.5"])]


def test_read_table_keeps_codes_as_text(spark, scratch):
    with open(f"{scratch}/t.csv", "w", encoding="utf-8") as fh:
        fh.write("code_geo,annee,taux_chomage\n00001,2016,12.5\n59350,2016,\n")
    df = read_table(spark, f"{scratch}/t.csv", string_cols=["code_geo"])
    assert dict(df.dtypes) == {"code_geo": "string", "annee": "int", "taux_chomage": "double"}
    assert sorted(r.code_geo for r in df.collect()) == ["00001", "59350"]


def test_read_delimited_latin1(spark, scratch):
    from urnestat.sources.files import peek_columns, read_delimited
    # Made-up offence rows, written in Latin-1 with semicolons and quotes.
    text = 'CODGEO_2025;indicateur;nombre\n"59001";"Vols de véhicules";3\n"59002";"Dégradations";\n'
    with open(f"{scratch}/f.csv", "wb") as fh:
        fh.write(text.encode("latin-1"))
    assert peek_columns(spark, f"{scratch}/f.csv", sep=";", encoding="ISO-8859-1") == ["CODGEO_2025", "indicateur", "nombre"]
    df = read_delimited(spark, f"{scratch}/f.csv", encoding="ISO-8859-1",
                        schema="CODGEO_2025 string, indicateur string, nombre double")
    assert [tuple(r) for r in df.orderBy("CODGEO_2025").collect()] == [
        ("59001", "Vols de véhicules", 3.0), ("59002", "Dégradations", None)]


def test_write_by_period_without_any_rows(spark, scratch):
    none = spark.createDataFrame([], "code_geo string, annee int, v double")
    report = write_by_period(none, f"{scratch}/u", "annee", [2016, 2022]).collect()
    assert [r.status for r in report] == ["empty", "empty"]
    assert spark.read.parquet(f"{scratch}/u/annee_2016").columns == ["code_geo", "annee", "v"]


FACTS = "codgeo_2025 string, annee int, indicateur string, nombre double, taux_pour_mille double, est_diffuse string, insee_pop double"


def test_labels_with_one_slug_are_one_indicator(spark):
    # The second label is deliberately mis-decoded.
    facts = spark.createDataFrame([("59001", 2016, "Vols à la tire", 3.0, None, "diff", 1000.0),
                                   ("59001", 2016, "Vols � la tire", 1.0, None, "diff", 1000.0),
                                   ("59002", 2022, "Violences", 2.0, None, "diff", 500.0)], FACTS)
    wide = crime.crime_indicator_pivot(facts)
    assert len(wide.columns) == 4
    rows = {r["code_geo"]: r for r in wide.collect()}
    assert sorted(v for v in rows["59001"][2:] if v is not None) == [4.0] and rows["59002"]["violences"] == 4.0


def test_crime_rate_trend(spark):
    totals = [("a", 2016, 1.0), ("a", 2017, None), ("a", 2018, 5.0), ("b", 2016, 2.0), ("b", 2020, 2.0), ("c", 2019, 3.0), ("d", 2016, None)]
    found = crime.crime_rate_trend(spark.createDataFrame(totals, "code_geo string, annee int, taux_delinquance double"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", 2, 2016, 2018, 1.0, 5.0, 4.0, 2.0), ("b", 2, 2016, 2020, 2.0, 2.0, 0.0, 0.0),
        ("c", 1, 2019, 2019, 3.0, 3.0, None, None), ("d", 0, None, None, None, None, None, None)]
