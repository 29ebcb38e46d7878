"""Labour statistics cube -> commune unemployment rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.functions.codes import pad_code
from urnestat.functions.numbers import rate
from urnestat.functions.text import remove_ws
from urnestat.operators.stats import summarize
from urnestat.session import fresh_dir
from urnestat.sources.files import write_by_period
from urnestat.sources.tables import Tables

UNEMPLOYMENT_YEARS = [2016, 2022]
UNEMPLOYED = "2"
LABOUR_FORCE = "1T2"


def labour_code_geo(geo):
    return pad_code(remove_ws(geo), 5)


def unemployment_rates(cube: DataFrame, department: str = "59",
                       years: list[int] = UNEMPLOYMENT_YEARS, occupation: str = "_T",
                       age: str = "Y15T64") -> DataFrame:
    """Unemployed over labour force per commune and year, as a percentage.

    The two statuses are paired by an inner join on (code_geo, year): a commune-year
    missing on either side gives no row, and a repeated observation pairs with every
    partner, as in the source cube's semantics. Each side is first collapsed to
    (key, value, copies), so the shuffle and the join see distinct values only, however
    often an observation is repeated; the pairs are then restored by a narrow explode
    of copies_a x copies_b.
    """
    df = (cube.where((F.col("geo_object") == "COM") & (F.col("pcs") == occupation)
                     & (F.col("age") == age) & F.col("time_period").isin(years)
                     & F.col("empsta_enq").isin(UNEMPLOYED, LABOUR_FORCE))
              .withColumn("code_geo", labour_code_geo(F.col("geo")))
              .where(F.col("code_geo").startswith(department)))
    def side(status: str, name: str) -> DataFrame:
        return (df.where(F.col("empsta_enq") == status)
                  .groupBy("code_geo", "time_period", F.col("obs_value").alias(name))
                  .agg(F.count(F.lit(1)).alias(f"_n_{name}")))
    chom, act = side(UNEMPLOYED, "nb_chomeurs"), side(LABOUR_FORCE, "nb_actifs")
    joined = chom.join(act, ["code_geo", "time_period"], "inner")
    copies = F.col("_n_nb_chomeurs") * F.col("_n_nb_actifs")
    pairs = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    return pairs.select("code_geo", F.col("time_period").cast("int").alias("annee"),
                        F.col("nb_chomeurs").cast("double").alias("nb_chomeurs"),
                        F.col("nb_actifs").cast("double").alias("nb_actifs"),
                        rate(F.col("nb_chomeurs"), F.col("nb_actifs")).alias("taux_chomage"))


def write_unemployment(rates: DataFrame, path: str, years: list[int] = UNEMPLOYMENT_YEARS) -> DataFrame:
    """One table per year (empty years included) and one all-years table; returns the
    per-year report that names empty years."""
    return write_by_period(rates, path, "annee", years)


def unemployment_summary(rates: DataFrame) -> DataFrame:
    return summarize(rates, "taux_chomage", ["annee"])


def unemployment_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Unemployment rates, written per year and for all years."""
    rates = unemployment_rates(Tables(spark, root).labour_cube())
    path = fresh_dir(spark, "unemployment")
    write_unemployment(rates, path)
    return spark.read.schema(rates.schema).parquet(f"{path}/all").select(*rates.columns)


def unemployment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return unemployment_summary(unemployment_rates(Tables(spark, root).labour_cube()))
