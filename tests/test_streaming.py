"""Streaming jobs: restart from the checkpoint after new files arrive, without losing or
double counting rows, and agreement with the batch computations."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from urnestat.plans import crime
from urnestat.streaming.crime import CrimeStream


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_crime_stream_restarts_without_double_counting(spark, scratch):
    facts = spark.read.parquet(f"{data_dir('odd')}/crime_facts.parquet")
    src = f"{scratch}/facts"
    facts.where(F.col("annee") <= 2018).write.parquet(f"{src}/part=1")
    job = CrimeStream(spark, src + "/*", f"{scratch}/state")
    job.run()
    facts.where(F.col("annee") > 2018).write.parquet(f"{src}/part=2")
    job.run()
    job.run()
    want = crime.crime_totals(facts)
    assert rows_of(job.totals()) == rows_of(want.select(*job.totals().columns))
