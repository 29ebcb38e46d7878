"""Crime totals maintained incrementally from the facts read as a stream.

The disclosure rule depends on all kept rows (flags present anywhere -> only ``diff``
rows count), which a stream cannot know in advance. The stream therefore aggregates per
(commune, year, flag class) with class ``diff``, ``other`` or ``none`` (no flag); the
final table takes the ``diff`` groups when any flagged group exists and the ``none``
groups otherwise, which equals the batch rule over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.functions.numbers import rate
from urnestat.plans.crime import CRIME_YEARS, PER, area_rows, crime_code_geo, with_measure
from urnestat.sources.keyed import KeyedTable

KEY = ["code_geo", "annee", "flag_class"]


def flag_class(col):
    low = F.lower(col)
    return F.when(col.isNull(), "none").when(low == "diff", "diff").otherwise("other")


def partial_totals(facts: DataFrame, department: str = "59",
                   years: list[int] = CRIME_YEARS) -> DataFrame:
    rows = with_measure(area_rows(facts, department, years))
    rows = (rows.withColumn("code_geo", crime_code_geo(F.col("codgeo_2025")))
                .withColumn("flag_class", flag_class(F.col("est_diffuse"))))
    return rows.groupBy(*KEY).agg(
        F.coalesce(F.sum("nombre"), F.lit(0.0)).cast("double").alias("nb_faits_total"),
        F.median(F.col("insee_pop").cast("double")).alias("population_insee"),
        F.size(F.collect_set("indicateur")).cast("bigint").alias("nb_indicateurs"))


def resolve(partials: DataFrame) -> DataFrame:
    flagged = partials.agg(F.max(F.col("flag_class") != "none").alias("f")).scalar()
    wanted = F.when(F.coalesce(flagged, F.lit(False)), F.lit("diff")).otherwise(F.lit("none"))
    df = partials.where(F.col("flag_class") == wanted)
    return df.select("code_geo", F.col("annee").cast("int").alias("annee"), "nb_faits_total",
                     "population_insee", "nb_indicateurs",
                     rate(F.col("nb_faits_total"), F.col("population_insee"), PER).alias("taux_delinquance"))


class CrimeStream:
    def __init__(self, spark: SparkSession, facts_path: str, state_dir: str):
        self.spark = spark
        self.facts_path = facts_path
        self.state_dir = state_dir.rstrip("/")
        self.table = KeyedTable(spark, f"{self.state_dir}/partials", KEY)

    def run(self, max_files_per_trigger: int | None = None):
        schema = self.spark.read.parquet(self.facts_path).schema
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(self.facts_path)
        q = (partial_totals(stream).writeStream.outputMode("update")
             .foreachBatch(lambda b, i: self.table.merge(b, i + 1))
             .option("checkpointLocation", f"{self.state_dir}/_checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return q

    def totals(self) -> DataFrame:
        return resolve(self.table.read())
