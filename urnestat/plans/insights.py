"""What the joined tables say about communes: votes by living conditions, how far the model
features have moved between elections, and everything known about one commune."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.functions.numbers import rate
from urnestat.ml.prep import FEATURES, model_rows
from urnestat.operators.quantiles import distribution_distance
from urnestat.operators.ranks import numbered
from urnestat.plans import census, crime, features
from urnestat.plans.dataset import ELECTION_PERIODS, Inputs, model_table
from urnestat.session import fresh_dir, materialize
from urnestat.sources.files import write_table

INDICATORS = ["taux_chomage", "taux_delinquance", "population_mun"]


def bloc_shares_by_indicator(communes: DataFrame, shares: DataFrame, socio: DataFrame) -> DataFrame:
    """The blocs' votes in five equal groups of communes, from the lowest to the highest value
    of each indicator. Large communes weigh by their votes.

    ``communes(code_geo, annee, exprimes)`` and ``shares(code_geo, annee, bloc, voix)`` are
    paired with the indicators of the election's period. Of several values of a commune the
    smallest counts; a commune without one is left out for that indicator.
    """
    period = F.create_map(*[F.lit(x) for pair in ELECTION_PERIODS.items() for x in pair])
    values = socio.select("code_geo", "annee_socio", F.inline(F.array(*[
        F.struct(F.lit(i).alias("indicator"), F.col(i).cast("double").alias("value")) for i in INDICATORS])))
    values = values.groupBy("code_geo", "annee_socio", "indicator").agg(F.min("value").alias("value")).where("value is not null")
    placed = numbered(communes.select("code_geo", "annee", "exprimes", period[F.col("annee")].alias("annee_socio"))
                      .join(values, ["code_geo", "annee_socio"]), ["annee", "indicator"], ["value", "code_geo"])
    sizes = placed.groupBy("annee", "indicator").agg(F.count("*").alias("n"))
    placed = placed.join(sizes, ["annee", "indicator"]).withColumn("fifth", F.expr("int((5 * (position + 1) + n - 1) div n)"))
    group = ["annee", "indicator", "fifth"]
    ends = placed.groupBy(*group).agg(F.count("*").alias("n_communes"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
                                      F.sum("exprimes").alias("exprimes"))
    votes = placed.select(*group, "code_geo").join(shares, ["code_geo", "annee"]).groupBy(*group, "bloc").agg(F.sum("voix").alias("voix"))
    return ends.join(votes, group).select(*group, "bloc", "n_communes", "lowest", "highest", "voix",
                                          rate(F.col("voix"), F.col("exprimes")).alias("pct"))


def feature_drift(rows: DataFrame, names: list[str] = FEATURES, train_year: int = 2017, test_year: int = 2022) -> DataFrame:
    """Per feature: values and means of the training and the test rows, and the largest
    difference between the shares of values up to any number (Kolmogorov-Smirnov)."""
    long = rows.where(F.col("annee").isin(train_year, test_year)).select(
        (F.col("annee") == train_year).alias("train"), F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in names])))
    known = {side: F.when(F.col("train") if side == "train" else ~F.col("train"), F.col("value")) for side in ("train", "test")}
    about = long.groupBy("feature").agg(*[F.count(v).alias(f"n_{s}") for s, v in known.items()], *[F.avg(v).alias(f"mean_{s}") for s, v in known.items()])
    distance = distribution_distance(long, "feature", "value", "train").withColumnRenamed("distance", "ks_distance")
    return about.join(distance, "feature", "left").select("feature", "n_train", "n_test", "mean_train", "mean_test", "ks_distance")


def commune_dossiers(elections: DataFrame, population: DataFrame, unemployment: DataFrame, crimes: DataFrame) -> DataFrame:
    """One row per commune with the history from each source, by year. A source that doesn't
    know the commune gives an empty list."""
    sources = {"elections": (elections, ["annee", "inscrits", "pct_abstention", "bloc_vainqueur"]),
               "population": (population, ["annee", "population_municipale"]),
               "unemployment": (unemployment, ["annee", "taux_chomage"]), "crime": (crimes, ["annee", "taux_delinquance"])}
    parts = [df.select("code_geo", (F.col("libelle_commune") if "libelle_commune" in df.columns else F.lit(None).cast("string")).alias("libelle_commune"),
                       F.struct(*fields).alias(name)) for name, (df, fields) in sources.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("code_geo").agg(F.min("libelle_commune").alias("libelle_commune"),
                                        *[F.array_sort(F.collect_list(name)).alias(name) for name in sources])


# --- jobs ---------------------------------------------------------------------------------

def bloc_shares_by_indicator_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    shares = features.bloc_vote_shares(i.tables.ballot_sheets(), i.tables.candidate_parties(), i.tables.party_blocs())
    return bloc_shares_by_indicator(i.features, shares, i.socio())


def feature_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_drift(materialize(model_rows(model_table(spark, root))))


def commune_dossiers_job(spark: SparkSession, root: str) -> DataFrame:
    """The dossiers, also written as JSON with one document per line."""
    i = Inputs(spark, root)
    dossiers = materialize(commune_dossiers(i.features, census.population_history_upsert_job(spark, root), i.unemployment,
                                            crime.crime_totals_upsert_job(spark, root)))
    write_table(dossiers, fresh_dir(spark, "dossiers"), fmt="json")
    return dossiers
