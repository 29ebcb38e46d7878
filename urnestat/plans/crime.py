"""Recorded offences -> commune crime totals, rates and per-indicator detail.

Kept rows: the department and years (pushed into the Parquet scan as ``StartsWith`` and
``In`` filters), rows with a count or a rate, then the disclosure rule: when any kept
row carries a disclosure flag, only rows flagged ``diff`` (any case) count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.functions.codes import pad_code
from urnestat.functions.numbers import rate
from urnestat.functions.text import slugify, strip_ws
from urnestat.operators.rows import top_k
from urnestat.operators.stats import APPROX_ACCURACY, summarize, with_share
from urnestat.session import fresh_dir
from urnestat.sources.delimited import read_records
from urnestat.sources.files import write_by_period
from urnestat.sources.keyed import KeyedTable
from urnestat.sources.tables import Tables

CRIME_YEARS = [2016, 2022]
ALL_CRIME_YEARS = list(range(2016, 2025))
DISCLOSED = "diff"
PER = 1000.0
FACTS = {"codgeo_2025": "string", "annee": "int", "indicateur": "string", "unite_de_compte": "string", "secteur": "string",
         "nombre": "double", "taux_pour_mille": "double", "est_diffuse": "string", "insee_pop": "double", "insee_pop_millesime": "int"}
# The commune code's column is named after the year of the code list.
CODE_HEADERS = ("codgeo", "cod_geo")


def read_crime_files(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """The records of raw crime files (path to encoding), with the text of broken lines."""
    return read_records(spark, files, FACTS, {"codgeo_2025": CODE_HEADERS})


def crime_code_geo(col: Column) -> Column:
    return pad_code(strip_ws(col), 5)


def area_rows(facts: DataFrame, department: str = "59", years: list[int] = CRIME_YEARS) -> DataFrame:
    """Rows of the department and years, before any other filter."""
    return facts.where(F.col("codgeo_2025").startswith(department) & F.col("annee").isin(years))


def with_measure(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("nombre").isNotNull() | F.col("taux_pour_mille").isNotNull())


def disclosed(rows: DataFrame, per_year: bool = False) -> DataFrame:
    """Apply the disclosure rule over all rows, or separately per year.

    The "any row has a flag" test is a scalar subquery (overall) or a one-row-per-year
    aggregate joined back (per year); neither sends rows to the driver.
    """
    is_diff = F.lower(F.col("est_diffuse")) == DISCLOSED
    if per_year:
        flags = rows.groupBy("annee").agg((F.count("est_diffuse") > 0).alias("_flagged"))
        return (rows.join(F.broadcast(flags), "annee", "left")
                    .where(~F.col("_flagged") | is_diff).drop("_flagged"))
    flagged = rows.agg((F.count("est_diffuse") > 0).alias("f")).scalar()
    return rows.where(~flagged | is_diff)


def kept_rows(facts: DataFrame, department: str = "59", years: list[int] = CRIME_YEARS,
              per_year: bool = False) -> DataFrame:
    rows = with_measure(area_rows(facts, department, years))
    return disclosed(rows, per_year).withColumn("code_geo", crime_code_geo(F.col("codgeo_2025")))


def totals(kept: DataFrame, approximate: bool = False) -> DataFrame:
    """Per commune and year: offences, median population, distinct indicators, rate.

    Exact mode buffers each group's distinct population values (partially merged),
    approximate mode uses a quantile sketch and HyperLogLog++ instead.
    """
    pop = F.col("insee_pop").cast("double")
    if approximate:
        median = F.percentile_approx(pop, 0.5, APPROX_ACCURACY)
        n_ind = F.approx_count_distinct("indicateur", 0.02)
    else:
        median = F.median(pop)
        n_ind = F.count_distinct("indicateur")
    g = kept.groupBy("code_geo", "annee").agg(
        F.coalesce(F.sum("nombre"), F.lit(0.0)).cast("double").alias("nb_faits_total"),
        median.cast("double").alias("population_insee"),
        n_ind.cast("bigint").alias("nb_indicateurs"))
    return g.select("code_geo", F.col("annee").cast("int").alias("annee"), "nb_faits_total",
                    "population_insee", "nb_indicateurs",
                    rate(F.col("nb_faits_total"), F.col("population_insee"), PER).alias("taux_delinquance"))


def crime_totals(facts: DataFrame, department: str = "59", years: list[int] = CRIME_YEARS) -> DataFrame:
    return totals(kept_rows(facts, department, years))


def approx_crime_totals(facts: DataFrame, department: str = "59",
                        years: list[int] = CRIME_YEARS) -> DataFrame:
    return totals(kept_rows(facts, department, years), approximate=True)


def crime_indicator_detail(facts: DataFrame, department: str = "59",
                           years: list[int] = CRIME_YEARS) -> DataFrame:
    kept = kept_rows(facts, department, years)
    g = kept.groupBy("code_geo", "annee", "indicateur").agg(
        F.coalesce(F.sum("nombre"), F.lit(0.0)).cast("double").alias("nb_faits"),
        F.median(F.col("insee_pop").cast("double")).alias("pop"))
    return g.select("code_geo", F.col("annee").cast("int").alias("annee"), "indicateur",
                    slugify(F.col("indicateur")).alias("indicator_slug"), "nb_faits", "pop",
                    rate(F.col("nb_faits"), F.col("pop"), PER).alias("taux"))


def crime_indicator_slugs(facts: DataFrame) -> DataFrame:
    g = (facts.groupBy("indicateur").agg(F.count(F.lit(1)).alias("n_rows"))
         .withColumn("indicator_slug", slugify(F.col("indicateur"))))
    per_slug = g.groupBy("indicator_slug").agg(F.count(F.lit(1)).alias("_labels"))
    return (g.join(per_slug, "indicator_slug", "left")
             .select("indicateur", "indicator_slug", (F.col("_labels") > 1).alias("collides"),
                     "n_rows"))


def crime_indicator_pivot(facts: DataFrame, department: str = "59",
                          years: list[int] = CRIME_YEARS) -> DataFrame:
    """One rate column per indicator slug found in the data (the distinct slugs reach the
    driver as column names). Labels with the same slug, such as a mis-decoded one and its
    correct form, are one indicator: their counts are summed before the rate is taken."""
    rows = kept_rows(facts, department, years).where(F.col("indicateur").isNotNull())
    rows = rows.withColumn("slug", F.coalesce(F.nullif(slugify(F.col("indicateur")), F.lit("")), F.lit("indicateur")))
    rates = rows.groupBy("code_geo", "annee", "slug").agg(
        rate(F.coalesce(F.sum("nombre"), F.lit(0.0)).cast("double"),
             F.median(F.col("insee_pop").cast("double")), PER).alias("taux"))
    slugs = sorted(r["slug"] for r in rows.select("slug").distinct().collect())
    return rates.groupBy("code_geo", F.col("annee").cast("int").alias("annee")).pivot("slug", slugs).agg(F.first("taux"))


def crime_rate_trend(totals: DataFrame) -> DataFrame:
    """Per commune, the first and last known crime rate, their difference and the
    least-squares slope per year. Years without a rate are left out, not taken as zero."""
    known = F.col("taux_delinquance").isNotNull()
    year, value = F.when(known, F.col("annee")), F.col("taux_delinquance")
    g = totals.groupBy("code_geo").agg(
        F.count("taux_delinquance").alias("n_years"), F.min(year).alias("first_year"), F.max(year).alias("last_year"),
        F.min_by("taux_delinquance", year).alias("first_rate"), F.max_by("taux_delinquance", year).alias("last_rate"),
        F.regr_slope(value, year.cast("double")).alias("slope"))
    several = F.col("n_years") >= 2
    return g.select("code_geo", "n_years", "first_year", "last_year", "first_rate", "last_rate",
                    F.when(several, F.round(F.col("last_rate") - F.col("first_rate"), 2)).alias("change"),
                    F.when(several, F.bround("slope", 6)).alias("slope_per_year"))


def crime_indicator_counts(facts: DataFrame, department: str = "59",
                           years: list[int] = CRIME_YEARS) -> DataFrame:
    g = (area_rows(facts, department, years).where(F.col("indicateur").isNotNull())
         .groupBy("indicateur").agg(F.count(F.lit(1)).alias("n_rows")))
    return with_share(g, "n_rows")


def crime_disclosure_summary(facts: DataFrame, department: str = "59",
                             years: list[int] = CRIME_YEARS) -> DataFrame:
    rows = with_measure(area_rows(facts, department, years))
    return rows.groupBy(F.col("annee").cast("int").alias("annee"),
                        F.lower(F.col("est_diffuse")).alias("flag")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("nombre").alias("n_with_count"))


def crime_rate_summary(crime: DataFrame) -> DataFrame:
    s = summarize(crime, "taux_delinquance", ["annee"])
    zeros = crime.groupBy("annee").agg(
        F.count(F.when(F.col("taux_delinquance") == 0, F.lit(1))).alias("n_zero"))
    return zeros.join(s, "annee").select("annee", "n_zero", "n", "min", "max", "median", "mean", "total")


def top_crime_communes(crime: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(crime.where(F.col("taux_delinquance").isNotNull()), ["annee"],
                   [F.col("taux_delinquance").desc(), F.col("code_geo")], k, "rank")
    return ranked.select("annee", "rank", "code_geo", "taux_delinquance", "nb_faits_total",
                         "population_insee")


def merge_crime_year(table: KeyedTable, facts: DataFrame, year: int, version: int,
                     department: str = "59") -> None:
    """Merge one year's batch of facts into the keyed totals table."""
    batch = totals(kept_rows(facts.where(F.col("annee") == year), department, [year], per_year=True))
    table.merge(batch, version)


# --- jobs ---------------------------------------------------------------------------------

def _facts(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).crime_facts()


def crime_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Crime totals, written per year and for all years."""
    found = crime_totals(_facts(spark, root))
    path = fresh_dir(spark, "crime")
    write_by_period(found, path, "annee", CRIME_YEARS)
    return spark.read.schema(found.schema).parquet(f"{path}/all").select(*found.columns)


def approx_crime_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_crime_totals(_facts(spark, root))


def crime_indicator_detail_job(spark: SparkSession, root: str) -> DataFrame:
    return crime_indicator_detail(_facts(spark, root))


def crime_indicator_pivot_job(spark: SparkSession, root: str) -> DataFrame:
    return crime_indicator_pivot(_facts(spark, root))


def crime_indicator_slugs_job(spark: SparkSession, root: str) -> DataFrame:
    return crime_indicator_slugs(_facts(spark, root))


def crime_indicator_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return crime_indicator_counts(_facts(spark, root))


def crime_disclosure_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return crime_disclosure_summary(_facts(spark, root))


def crime_rate_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return crime_rate_summary(crime_totals(_facts(spark, root)))


def top_crime_communes_job(spark: SparkSession, root: str) -> DataFrame:
    return top_crime_communes(crime_totals(_facts(spark, root)))


def crime_totals_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every year 2016-2024 as its own batch into a fresh keyed table, merge the
    first batch again (idempotent), and return the resolved table."""
    facts = _facts(spark, root)
    table = KeyedTable(spark, fresh_dir(spark, "crime_totals"), ["code_geo", "annee"])
    version = 0
    for year in ALL_CRIME_YEARS:
        version += 1
        merge_crime_year(table, facts, year, version)
    merge_crime_year(table, facts, ALL_CRIME_YEARS[0], version + 1)
    return table.read().select("code_geo", F.col("annee").cast("int").alias("annee"),
                               "nb_faits_total", "population_insee", "nb_indicateurs",
                               "taux_delinquance")


def crime_rate_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Trend of every commune over the upserted totals of all years."""
    return crime_rate_trend(crime_totals_upsert_job(spark, root))
