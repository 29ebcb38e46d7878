"""End-to-end refresh: every cleaning, feature, dataset and modelling job in dependency
order, rewriting the curated and final tables under one output folder.

Each stage writes its table and later stages read the written copy, so every stage
boundary also cuts the lineage (a lost executor recomputes from the last written table,
not from the raw inputs).

Layout under ``out``::

    curated/elections/commune        2012 and 2017 long results, by annee
    curated/elections/station_2022   2022 constituency x commune x candidate
    curated/elections/unmapped       candidate spellings without a party
    curated/demographie/...          population per vintage (+ combined), 2021 table
    curated/emploi/...               unemployment per year and all years
    curated/securite/...             crime totals per year and all years, rates per indicator
    curated/elections/night_2022     current station results of the election-night feed
    final/features                   commune features, by annee
    final/socio                      indicator sets
    final/dataset/{train,test,all}   modelling tables
    final/quick_merge_2017           features with census and unemployment, gaps filled by means
    final/models/...                 leaderboard, score intervals, importances, error analysis,
                                     every error, whole comparison, forecast of the next election
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.ml.prep import LABEL
from urnestat.plans import ballots, census, crime, dataset, features, labour, models, streams
from urnestat.plans.models import ModelSuite
from urnestat.session import fresh_dir
from urnestat.sources.files import write_by_period, write_table
from urnestat.sources.tables import Tables


def refresh(spark: SparkSession, root: str, out: str, with_models: bool = True,
            csv_copies: bool = False) -> DataFrame:
    """Run everything; returns one row per written table with its row count.

    With ``csv_copies`` every table is also exported as UTF-8 CSV with a header under
    ``out/csv/<table>``, for consumers that read text files.
    """
    t = Tables(spark, root)
    out = out.rstrip("/")
    written: list[tuple[str, str]] = []

    def save(name: str, df: DataFrame, path: str, partition_by=()) -> DataFrame:
        write_table(df, path, partition_by=partition_by)
        written.append((name, path))
        return spark.read.parquet(path)

    sheets = t.ballot_sheets()
    save("commune_ballots", ballots.clean_commune_ballots(sheets),
         f"{out}/curated/elections/commune", ["annee"])
    save("station_ballots_2022", ballots.clean_station_ballots(sheets),
         f"{out}/curated/elections/station_2022")
    save("unmapped_candidates", ballots.unmapped_candidates(sheets, t.candidate_parties()),
         f"{out}/curated/elections/unmapped")

    save("station_results_2022", streams.station_results_stream_job(spark, root),
         f"{out}/curated/elections/night_2022")

    census_sheets = t.census_sheets()
    demo = f"{out}/curated/demographie"
    census.write_national_census(census.clean_national_census(census_sheets), demo)
    national = spark.read.parquet(*[f"{demo}/population_{y}" for y in census.NATIONAL_YEARS])
    written += [(f"population_{y}", f"{demo}/population_{y}") for y in census.NATIONAL_YEARS]
    local = save("population_2021", census.clean_local_census(census_sheets),
                 f"{demo}/population_{census.LOCAL_YEAR}")

    emploi = f"{out}/curated/emploi"
    write_by_period(labour.unemployment_rates(t.labour_cube()), emploi, "annee",
                    labour.UNEMPLOYMENT_YEARS)
    unemployment = spark.read.parquet(f"{emploi}/all")
    written.append(("unemployment", f"{emploi}/all"))

    securite = f"{out}/curated/securite"
    write_by_period(crime.crime_totals(t.crime_facts()), securite, "annee", crime.CRIME_YEARS)
    crime_totals = spark.read.parquet(f"{securite}/all")
    written.append(("crime_totals", f"{securite}/all"))
    save("crime_indicators", crime.crime_indicator_pivot(t.crime_facts()), f"{securite}/indicators")

    feats = save("features", features.commune_election_features(
        sheets, t.candidate_parties(), t.party_blocs()), f"{out}/final/features", ["annee"])
    socio = save("socio", dataset.socio_indicators(unemployment, national, local, crime_totals),
                 f"{out}/final/socio")
    save("quick_merge_2017", dataset.quick_merge_2017(feats, national, unemployment), f"{out}/final/quick_merge_2017")
    ds = dataset.election_model_dataset(dataset.joined_dataset(feats, socio))
    paths = dataset.write_model_dataset(ds, f"{out}/final/dataset")
    written += [(f"dataset_{k}", v) for k, v in paths.items()]

    if with_models:
        table, names, store = spark.read.parquet(paths["all"]), models.commune_names(sheets), models.shared_store(spark)
        suite = ModelSuite(table, store=store)
        save("leaderboard", suite.leaderboard(), f"{out}/final/models/leaderboard")
        save("importances", suite.importances(), f"{out}/final/models/importances")
        save("error_analysis", suite.error_analysis(), f"{out}/final/models/error_analysis")
        save("score_intervals", suite.score_intervals(), f"{out}/final/models/score_intervals")
        save("misclassified", models.misclassified_communes(suite, names), f"{out}/final/models/misclassified")
        save("comparison", models.model_comparison(table, names, store=store), f"{out}/final/models/comparison")
        winners = feats.where("annee = 2022").select("code_geo", F.col(LABEL).alias("next_winner"))
        save("forecast", models.next_election_forecast(suite.prep, winners), f"{out}/final/models/forecast")

    if csv_copies:
        for name, path in written:
            write_table(spark.read.parquet(path), f"{out}/csv/{name}", fmt="csv")
    counts = [(name, path, spark.read.parquet(path).count()) for name, path in written]
    return spark.createDataFrame(counts, "table string, path string, n_rows bigint")


def end_to_end_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh(spark, root, fresh_dir(spark, "refresh"))
