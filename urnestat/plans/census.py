"""Census workbooks (one row per sheet row, cells as text) -> population tables.

National files hold every commune of the country under a title preamble; their header
row is found by marker text. Department files have a fixed header row and thousands
separators in numbers; their columns are found by keyword. Header detection and column
resolution run as Spark expressions per file (a per-sheet header table joined back to
the rows), so files with different layouts are cleaned in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.functions.codes import pad_code
from urnestat.functions.numbers import parse_decimal, truncate_to_long
from urnestat.functions.text import collapse_ws, strip_ws, tidy_header_national
from urnestat.operators.joins import bounded_broadcast
from urnestat.operators.stats import summarize
from urnestat.session import fresh_dir, materialize
from urnestat.sources.files import written
from urnestat.sources.keyed import replace_partitions
from urnestat.sources.tables import Tables

DATA_SHEET = "Communes"
NATIONAL_YEARS = [2011, 2016]
LOCAL_YEAR = 2021
# Text that marks the header row of a national census sheet (case-sensitive).
HEADER_MARKERS = ["Code région", "Code département", "Nom de la commune"]
DEFAULT_HEADER_ROW = 8
LOCAL_HEADER_ROW = 7
# Sheets whose headers are sent to every task.
MAX_SHEETS = 100_000
# Output column -> header label in the national files.
NATIONAL_COLUMNS = {
    "code_region": "Code région",
    "code_departement": "Code département",
    "code_arrondissement": "Code arrondissement",
    "code_canton": "Code canton",
    "code_commune": "Code commune",
    "libelle_commune": "Nom de la commune",
    "population_municipale": "Population municipale",
    "population_comptee_a_part": "Population comptée à part",
    "population_totale": "Population totale",
}
# Output column -> keywords that must all occur (ignoring case) in the department header.
LOCAL_KEYWORDS = {
    "code": ["code", "commune"],
    "nom": ["nom", "commune"],
    "municipale": ["municipale"],
    "totale": ["totale"],
}
NATIONAL_SCHEMA_COLUMNS = ["code_commune", "libelle_commune", "code_region", "code_departement",
                           "code_arrondissement", "code_canton", "population_municipale",
                           "population_comptee_a_part", "population_totale", "annee"]


def _has_marker(cells: Column, markers: list[str]) -> Column:
    joined = F.array_join(cells, " ")
    cond = F.lit(False)
    for m in markers:
        cond = cond | joined.contains(m)
    return cond


def national_sheets(sheets: DataFrame, years: list[int] = NATIONAL_YEARS) -> DataFrame:
    return sheets.where((F.col("sheet") == DATA_SHEET) & F.col("annee").isin(years))


def header_rows(rows: DataFrame, markers: list[str] = HEADER_MARKERS,
                default_row: int = DEFAULT_HEADER_ROW) -> DataFrame:
    """One row per (source_file, sheet): the first row holding a marker, else ``default_row``."""
    first = F.min(F.when(_has_marker(F.col("cells"), markers), F.col("row_idx")))
    g = rows.groupBy("source_file", "sheet").agg(first.alias("_marker_row"))
    return g.select("source_file", "sheet",
                    F.coalesce("_marker_row", F.lit(default_row)).cast("int").alias("header_row"),
                    F.col("_marker_row").isNotNull().alias("marker_found"))


def census_header_rows(sheets: DataFrame) -> DataFrame:
    rows = national_sheets(sheets)
    h = header_rows(rows)
    below = (rows.join(h, ["source_file", "sheet"])
             .groupBy("source_file", "sheet")
             .agg(F.count(F.when(F.col("row_idx") > F.col("header_row"), F.lit(1))).alias("data_rows")))
    return h.join(below, ["source_file", "sheet"], "left").select(
        "source_file", "sheet", "header_row", "marker_found",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"))


def _with_header(rows: DataFrame, headers: DataFrame, tidy) -> DataFrame:
    """Attach each sheet's header cells (tidied) and keep the rows below the header.

    There is one header per sheet, so headers are broadcast while their number is bounded: a
    national workbook is a single key that would otherwise be shuffled into one task."""
    sheet = ["source_file", "sheet"]
    headers = bounded_broadcast(headers, MAX_SHEETS)
    names = (rows.join(headers, sheet).where(F.col("row_idx") == F.col("header_row"))
             .select(*sheet, F.transform("cells", tidy).alias("_names")))
    return (rows.join(headers, sheet).where(F.col("row_idx") > F.col("header_row"))
            .join(bounded_broadcast(names, MAX_SHEETS), sheet, "left"))


def _cell(label: str) -> Column:
    """Cell under the header named exactly ``label`` (null when absent)."""
    pos = F.array_position(F.col("_names"), label)
    return F.get(F.col("cells"), (pos - 1).cast("int"))


def clean_national_census(sheets: DataFrame, department: str = "59",
                          years: list[int] = NATIONAL_YEARS) -> DataFrame:
    rows = national_sheets(sheets, years)
    df = _with_header(rows, header_rows(rows), tidy_header_national)
    df = df.select("annee", *[_cell(label).alias(name) for name, label in NATIONAL_COLUMNS.items()])
    dept = strip_ws(F.col("code_departement"))
    df = df.where(F.col("code_commune").isNotNull() & F.col("libelle_commune").isNotNull()
                  & (dept == department))
    pops = ["population_municipale", "population_comptee_a_part", "population_totale"]
    return df.select(
        F.concat(pad_code(dept, 2), pad_code(F.col("code_commune"), 3)).alias("code_commune"),
        "libelle_commune", "code_region", "code_departement", "code_arrondissement", "code_canton",
        *[truncate_to_long(parse_decimal(F.col(p))).alias(p) for p in pops],
        F.col("annee").cast("int").alias("annee"))


def _first_matching(names: Column, keywords: list[str]) -> Column:
    """1-based position of the first header containing every keyword (ignoring case)."""
    indexed = F.transform(names, lambda x, i: F.struct(i.alias("i"), F.lower(x).alias("n")))
    def ok(s):
        cond = s.getField("n").isNotNull()
        for k in keywords:
            cond = cond & s.getField("n").contains(k)
        return cond
    found = F.filter(indexed, ok)
    return F.when(F.size(found) > 0, found[0].getField("i") + 1)


def _local_rows(sheets: DataFrame, year: int = LOCAL_YEAR) -> DataFrame:
    rows = sheets.where((F.col("sheet") == DATA_SHEET) & (F.col("annee") == year))
    headers = rows.select("source_file", "sheet").distinct().withColumn(
        "header_row", F.lit(LOCAL_HEADER_ROW))
    df = _with_header(rows, headers, collapse_ws)
    resolved = {}
    for name, kws in LOCAL_KEYWORDS.items():
        pos = _first_matching(F.col("_names"), kws)
        missing = F.raise_error(F.concat(F.lit(f"census column not found ({' + '.join(kws)}) in "),
                                         F.col("source_file")))
        resolved[name] = F.get(F.col("cells"), (F.coalesce(pos, missing.cast("int")) - 1).cast("int"))
    return df.select("source_file", "annee", *[v.alias(k) for k, v in resolved.items()])


def local_population(cell: Column) -> Column:
    """Population text without spaces or U+00A0, truncated toward zero."""
    return truncate_to_long(parse_decimal(F.regexp_replace(cell, "[ \\u00a0]", "")))


def clean_local_census(sheets: DataFrame, department: str = "59", year: int = LOCAL_YEAR) -> DataFrame:
    df = _local_rows(sheets, year).where(F.col("code").isNotNull())
    code = pad_code(strip_ws(F.col("code")), 3)
    return df.select(
        F.concat(F.lit(department), code).alias("code_geo"), code.alias("code_commune"),
        F.col("nom").alias("libelle_commune"),
        local_population(F.col("municipale")).alias("population_municipale"),
        local_population(F.col("totale")).alias("population_totale"),
        F.lit(year).alias("annee"))


def population_parse_failures(sheets: DataFrame, year: int = LOCAL_YEAR) -> DataFrame:
    df = _local_rows(sheets, year).where(F.col("code").isNotNull())
    long = df.select("source_file", F.inline(F.array(
        F.struct(F.lit("population_municipale").alias("column"), F.col("municipale").alias("cell")),
        F.struct(F.lit("population_totale").alias("column"), F.col("totale").alias("cell")))))
    return long.groupBy("source_file", "column").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("cell").isNull(), F.lit(1))).alias("n_null"),
        F.count(F.when(F.col("cell").isNotNull() & local_population(F.col("cell")).isNull(),
                       F.lit(1))).alias("n_invalid"))


def census_vintage_status(national: DataFrame, years: list[int] = NATIONAL_YEARS) -> DataFrame:
    """Rows per requested vintage, ``ok``/``empty``, and whether both can be combined."""
    spark = national.sparkSession
    wanted = spark.createDataFrame([(y,) for y in years], "annee int")
    counts = national.groupBy("annee").agg(F.count(F.lit(1)).alias("n_rows"))
    df = (wanted.join(counts, "annee", "left")
          .withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
          .withColumn("status", F.when(F.col("n_rows") > 0, "ok").otherwise("empty")))
    all_ok = df.agg(F.min(F.col("n_rows") > 0).alias("c")).scalar()
    return df.withColumn("combined", all_ok).select("annee", "n_rows", "status", "combined")


def write_national_census(national: DataFrame, path: str, years: list[int] = NATIONAL_YEARS) -> DataFrame:
    """One table per vintage; the combined table only when every vintage has rows."""
    status = census_vintage_status(national, years)
    for y in years:
        national.where(F.col("annee") == y).write.mode("overwrite").parquet(f"{path}/population_{y}")
    if all(r["status"] == "ok" for r in status.collect()):  # one row per vintage
        national.write.mode("overwrite").parquet(f"{path}/population_{min(years)}_{max(years)}")
    return status


def census_population_consistency(national: DataFrame) -> DataFrame:
    m, c, t = (F.col("population_municipale"), F.col("population_comptee_a_part"),
               F.col("population_totale"))
    ok = m.isNotNull() & c.isNotNull() & t.isNotNull()
    return (national.where(ok & (t != m + c))
            .select("code_commune", "annee", "population_municipale", "population_comptee_a_part",
                    "population_totale", (t - (m + c)).alias("diff")))


def population_summary(national: DataFrame, local: DataFrame) -> DataFrame:
    both = national.select("annee", "population_municipale").unionByName(
        local.select("annee", "population_municipale"))
    return summarize(both, "population_municipale", ["annee"])


def population_vintages(national: DataFrame, local: DataFrame) -> DataFrame:
    """Both census shapes as ``(code_geo, annee, libelle_commune, populations)``."""
    cols = ["code_geo", "annee", "libelle_commune", "population_municipale", "population_totale"]
    return national.withColumnRenamed("code_commune", "code_geo").select(*cols).unionByName(
        local.select(*cols))


def best_population_row(df: DataFrame) -> DataFrame:
    """One row per (code_geo, annee): larger total, then larger municipal; nulls lose."""
    order = F.struct(F.col("population_totale").isNotNull(), F.col("population_totale"),
                     F.col("population_municipale").isNotNull(), F.col("population_municipale"))
    best = F.max_by(F.struct("libelle_commune", "population_municipale", "population_totale"), order)
    g = df.groupBy("code_geo", "annee").agg(best.alias("_r"))
    return g.select("code_geo", "annee", *[F.col("_r").getField(c).alias(c) for c in
                                            ("libelle_commune", "population_municipale", "population_totale")])


def upsert_population_history(vintage: DataFrame, path: str) -> None:
    """Load one vintage into the history: its year's partition is replaced whole, so a
    reload is idempotent and leaves other vintages untouched."""
    replace_partitions(best_population_row(vintage), path, ["annee"])


def read_population_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("code_geo", F.col("annee").cast("int").alias("annee"),
                                           "libelle_commune", "population_municipale",
                                           "population_totale")


# --- jobs ---------------------------------------------------------------------------------

def clean_national_census_job(spark: SparkSession, root: str) -> DataFrame:
    """National populations, written as one table per vintage."""
    national = materialize(clean_national_census(Tables(spark, root).census_sheets()))
    path = fresh_dir(spark, "national_census")
    write_national_census(national, path)
    return spark.read.schema(national.schema).parquet(*[f"{path}/population_{y}" for y in NATIONAL_YEARS])


def clean_local_census_job(spark: SparkSession, root: str) -> DataFrame:
    """The latest populations, written as one table."""
    return written(clean_local_census(Tables(spark, root).census_sheets()),
                   f"{fresh_dir(spark, 'local_census')}/population_{LOCAL_YEAR}")


def census_header_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return census_header_rows(Tables(spark, root).census_sheets())


def census_vintage_status_job(spark: SparkSession, root: str) -> DataFrame:
    return census_vintage_status(clean_national_census(Tables(spark, root).census_sheets()))


def population_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return population_parse_failures(Tables(spark, root).census_sheets())


def census_population_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return census_population_consistency(clean_national_census(Tables(spark, root).census_sheets()))


def population_summary_job(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).census_sheets()
    return population_summary(clean_national_census(s), clean_local_census(s))


def population_history_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Load 2011, 2016 and 2021 into a fresh history table, then reload 2016 to show the
    reload is idempotent, and return the table."""
    from urnestat.session import fresh_dir
    s = Tables(spark, root).census_sheets()
    vintages = population_vintages(clean_national_census(s), clean_local_census(s))
    path = fresh_dir(spark, "population_history")
    for y in NATIONAL_YEARS + [LOCAL_YEAR]:
        upsert_population_history(vintages.where(F.col("annee") == y), path)
    upsert_population_history(vintages.where(F.col("annee") == NATIONAL_YEARS[-1]), path)
    return read_population_history(spark, path)
