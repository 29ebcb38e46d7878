"""Audits of the modelling tables and of the raw commune keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.functions.codes import pad_code
from urnestat.functions.text import remove_ws
from urnestat.operators import profile
from urnestat.plans.dataset import model_table
from urnestat.sources.tables import Tables


def commune_key_crosswalk(cube: DataFrame, facts: DataFrame) -> DataFrame:
    """Raw commune code texts of the labour and crime sources and their normal form."""
    raw = (cube.where(F.col("geo_object") == "COM").select(F.lit("labour").alias("source"),
                                                           F.col("geo").alias("raw_code"))
           .unionByName(facts.select(F.lit("crime").alias("source"),
                                     F.col("codgeo_2025").alias("raw_code"))))
    g = (raw.where(F.col("raw_code").isNotNull())
         .groupBy("source", "raw_code").agg(F.count(F.lit(1)).alias("n_rows")))
    code = pad_code(remove_ws(F.col("raw_code")), 5)
    return g.select("source", "raw_code", code.alias("code_geo"),
                    (code != F.col("raw_code")).alias("changed"), "n_rows")


def commune_key_crosswalk_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return commune_key_crosswalk(t.labour_cube(), t.crime_facts())


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_profile(model_table(spark, root), "annee")


def approx_column_quartiles_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_quartiles(model_table(spark, root), "annee")


def null_report_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_report(model_table(spark, root), "annee")


def null_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_patterns(model_table(spark, root), "annee")


def duplicate_count_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.duplicate_count(model_table(spark, root), "annee", "code_geo")
