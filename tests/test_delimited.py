"""Raw files that differ in encoding, header and column order. All rows are made up."""

import pytest

from urnestat.sources.delimited import good_records, load_records, read_records

SCHEMA = {"code": "string", "year": "int", "label": "string", "rate": "double"}
ALIASES = {"code": ("codgeo", "cod_geo")}
# The last lines are broken on purpose.
UTF_8 = 'year;Cod_Geo;label;rate\n2016;"007";" a ""b""; c\r\nd ";1.5\n2017;"x\\";"";NaN\n2018;"é";"œ";\noops\n2016;c;d;much\n1;2;3;4;5\n'
LATIN_1 = 'LABEL;CODGEO_2025;other;year\n"é;";"01";"x";2016\n"same";"02";;2016\n"same";"02";;2016\n"short";1\n'


@pytest.fixture()
def files(scratch):
    for name, text, encoding in [("a.csv", UTF_8, "utf-8"), ("b.csv", LATIN_1, "latin-1")]:
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(text.encode(encoding))
    return {f"{scratch}/a.csv": "UTF-8", f"{scratch}/b.csv": "ISO-8859-1"}


GOOD = {("a.csv", "007", 2016, ' a "b"; c\r\nd ', 1.5), ("a.csv", "x\\", 2017, None, None), ("a.csv", "é", 2018, "œ", None),
        ("b.csv", "01", 2016, "é;", None), ("b.csv", "02", 2016, "same", None)}
BAD = {("a.csv", "oops"), ("a.csv", "2016;c;d;much"), ("a.csv", "1;2;3;4;5"), ("b.csv", '"short";1')}


def test_records_and_quarantine(spark, files, scratch):
    loaded = load_records(read_records(spark, files, SCHEMA, ALIASES), f"{scratch}/out").collect()
    assert len(loaded) == 6 + len(BAD)
    assert {tuple(r)[:5] for r in loaded if r["broken_line"] is None} == GOOD
    assert {tuple(r) for r in loaded if r["broken_line"] is not None} == {(f, None, None, None, None, line) for f, line in BAD}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()} == BAD


def test_a_record_is_judged_whole_and_filters_reach_the_scan(spark, files):
    good = good_records(read_records(spark, files, SCHEMA, ALIASES)).where("year = 2016").select("code")
    assert sorted(r["code"] for r in good.collect()) == ["007", "01", "02", "02"]
    plan = good._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(year,2016)") == 2


def test_a_file_without_the_code_column_is_refused(spark, scratch):
    with open(f"{scratch}/c.csv", "w") as file:
        file.write("year;label\n2016;x\n")
    with pytest.raises(ValueError, match="code"):
        read_records(spark, {f"{scratch}/c.csv": "UTF-8"}, SCHEMA, ALIASES)
