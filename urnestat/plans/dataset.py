"""Socio-economic indicators, the modelling dataset and its alternative quick merge.

Elections are paired with the indicators of a fixed earlier period (2017 with 2016,
2022 with 2021). The pairing is a literal period map, so the indicator join runs on
``(code_geo, period)`` for both elections in one pass instead of once per election.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.functions.labels import encode_bloc, map_values
from urnestat.functions.numbers import rate
from urnestat.operators.quantiles import quantiles, value_counts, with_quantiles
from urnestat.operators.rows import keep_first, nulls_last_key
from urnestat.operators.stats import APPROX_ACCURACY
from urnestat.plans import census, crime, features, labour
from urnestat.session import fresh_dir, materialize
from urnestat.sources.files import write_table
from urnestat.sources.tables import Tables

# Indicator year each source contributes to each indicator period.
UNEMPLOYMENT_PERIODS = {2016: 2016, 2022: 2021}
CENSUS_PERIODS = {2016: 2016, 2021: 2021}
CRIME_PERIODS = {2016: 2016, 2022: 2021}
# Election year -> indicator period joined to it.
ELECTION_PERIODS = {2017: 2016, 2022: 2021}
IMPUTED = ["taux_chomage", "population_mun", "population_tot", "taux_delinquance",
           "nb_chomeurs", "nb_actifs", "nb_faits_total"]
SOCIO_COLUMNS = ["taux_chomage", "nb_chomeurs", "nb_actifs", "population_mun", "population_tot",
                 "taux_delinquance", "nb_faits_total", "nb_indicateurs"]
ABSENT = "ABSENT"


def _period(col: str, mapping: dict[int, int]):
    return map_values(F.col(col), mapping).cast("int")


def socio_indicators(unemployment: DataFrame, national: DataFrame, local: DataFrame,
                     crime_totals: DataFrame) -> DataFrame:
    """Full outer join of the three sources on (code_geo, period)."""
    u = (unemployment.withColumn("annee_socio", _period("annee", UNEMPLOYMENT_PERIODS))
         .where(F.col("annee_socio").isNotNull())
         .select("code_geo", "annee_socio", "taux_chomage", "nb_chomeurs", "nb_actifs"))
    pop = (national.select(F.col("code_commune").alias("code_geo"), "annee",
                           "population_municipale", "population_totale")
           .unionByName(local.select("code_geo", "annee", "population_municipale",
                                     "population_totale"))
           .withColumn("annee_socio", _period("annee", CENSUS_PERIODS))
           .where(F.col("annee_socio").isNotNull())
           .select("code_geo", "annee_socio", F.col("population_municipale").alias("population_mun"),
                   F.col("population_totale").alias("population_tot")))
    c = (crime_totals.withColumn("annee_socio", _period("annee", CRIME_PERIODS))
         .where(F.col("annee_socio").isNotNull())
         .select("code_geo", "annee_socio", "taux_delinquance", "nb_faits_total", "nb_indicateurs"))
    keys = ["code_geo", "annee_socio"]
    df = u.join(pop, keys, "full").join(c, keys, "full")
    return df.select("code_geo", F.col("annee_socio").cast("int").alias("annee_socio"),
                     *SOCIO_COLUMNS)


def joined_dataset(feats: DataFrame, socio: DataFrame) -> DataFrame:
    """Election features left-joined to their indicator period; unlabelled rows dropped."""
    f = feats.withColumn("annee_socio", _period("annee", ELECTION_PERIODS))
    df = f.join(socio, ["code_geo", "annee_socio"], "left").drop("annee_socio")
    df = df.where(F.col("bloc_vainqueur").isNotNull())
    return df.withColumns({"population_mun": F.col("population_mun").cast("double"),
                           "population_tot": F.col("population_tot").cast("double")})


def _long(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """One row per group, column and value."""
    return df.select(by, F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])))


def impute_medians(df: DataFrame, cols: list[str] = IMPUTED, by: str = "annee") -> DataFrame:
    """Fill nulls with the median of their group. ``df`` is written first, since it is read
    once for the medians and once to be filled."""
    df = materialize(df)
    medians = (quantiles(value_counts(_long(df, cols, by), [by, "column"], "value"), [0.5])
               .groupBy(F.col("group")[by].alias(by))
               .agg(*[F.max(F.when(F.col("group.column") == c, F.col("quantiles")[0])).alias(f"_med_{c}") for c in cols]))
    # One row per election year, so the rows to fill are never shuffled by year.
    out = df.join(F.broadcast(medians), by, "left")
    out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")) for c in cols})
    return out.drop(*[f"_med_{c}" for c in cols])


def fill_absent_candidates(df: DataFrame, k: int = features.TOP_K) -> DataFrame:
    fills = {f"pct_cand{i}": 0.0 for i in range(1, k + 1)}
    fills.update({f"nom_cand{i}": ABSENT for i in range(1, k + 1)})
    fills.update({f"bloc_cand{i}": ABSENT for i in range(1, k + 1)})
    return df.fillna(fills)


DATASET_COLUMNS = features.FEATURE_COLUMNS + [
    "taux_chomage", "nb_chomeurs", "nb_actifs", "population_mun", "population_tot",
    "taux_delinquance", "nb_faits_total", "nb_indicateurs", "bloc_vainqueur_encoded"]


def election_model_dataset(joined: DataFrame) -> DataFrame:
    df = fill_absent_candidates(impute_medians(joined))
    df = df.withColumn("bloc_vainqueur_encoded", encode_bloc(F.col("bloc_vainqueur")))
    return df.select(*DATASET_COLUMNS)


def write_model_dataset(dataset: DataFrame, path: str, train_year: int = 2017,
                        test_year: int = 2022) -> dict[str, str]:
    """Training table, test table and both years stacked by column name."""
    train = dataset.where(F.col("annee") == train_year)
    test = dataset.where(F.col("annee") == test_year)
    out = {"train": write_table(train, f"{path}/train"), "test": write_table(test, f"{path}/test")}
    out["all"] = write_table(train.unionByName(test, allowMissingColumns=True), f"{path}/all",
                             partition_by=["annee"])
    return out


def join_coverage(joined: DataFrame) -> DataFrame:
    g = joined.groupBy("annee").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("taux_chomage").isNull(), F.lit(1))).alias("missing_unemployment"),
        F.count(F.when(F.col("population_mun").isNull(), F.lit(1))).alias("missing_population"))
    return g.select("annee", "n_rows", "missing_unemployment",
                    rate(F.col("missing_unemployment"), F.col("n_rows")).alias("pct_missing_unemployment"),
                    "missing_population",
                    rate(F.col("missing_population"), F.col("n_rows")).alias("pct_missing_population"))


def imputation_medians(joined: DataFrame) -> DataFrame:
    """The medians that fill each election's gaps, and how many cells take them. A year
    without values has no median, so none of its null cells is filled."""
    counts = value_counts(_long(joined, IMPUTED, "annee"), ["annee", "column"], "value")
    n = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    groups = counts.groupBy("group").agg(n(F.col("value").isNotNull()).alias("n_values"), n(F.col("value").isNull()).alias("nulls"))
    return with_quantiles(groups, counts, [0.5]).select(
        "group.*", "n_values", F.col("quantiles")[0].alias("median"),
        F.when(F.col("n_values") > 0, F.col("nulls")).otherwise(0).alias("n_filled"))


def approx_imputation_medians(joined: DataFrame) -> DataFrame:
    """The same from one pass with quantile sketches."""
    v = F.col("value")
    found = _long(joined, IMPUTED, "annee").groupBy("annee", "column").agg(
        F.count(v).alias("n_values"), F.percentile_approx(v, 0.5, APPROX_ACCURACY).alias("median"), F.count_if(v.isNull()).alias("nulls"))
    return found.select("annee", "column", "n_values", "median", F.when(F.col("n_values") > 0, F.col("nulls")).otherwise(0).alias("n_filled"))


def quick_merge_2017(feats: DataFrame, national: DataFrame, unemployment: DataFrame,
                     year: int = 2017, census_year: int = 2016,
                     labour_year: int = 2016) -> DataFrame:
    """2017 features + one 2016 census row and one 2016 unemployment row per commune,
    then every numeric gap (except the year) filled with its column mean."""
    f = feats.where(F.col("annee") == year)
    pop = national.where(F.col("annee") == census_year).select(
        F.col("code_commune").alias("code_geo"), "population_municipale", "population_totale")
    pop = keep_first(pop, ["code_geo"], nulls_last_key(F.col("population_totale"))
                     + nulls_last_key(F.col("population_municipale")))
    u = unemployment.where(F.col("annee") == labour_year).select(
        "code_geo", "taux_chomage", "nb_chomeurs", "nb_actifs")
    u = keep_first(u, ["code_geo"], nulls_last_key(F.col("nb_actifs"))
                   + nulls_last_key(F.col("nb_chomeurs")))
    df = f.join(pop, "code_geo", "left").join(u, "code_geo", "left")
    df = df.withColumns({"population_municipale": F.col("population_municipale").cast("double"),
                         "population_totale": F.col("population_totale").cast("double")})
    numeric = [fld.name for fld in df.schema.fields
               if fld.dataType.typeName() in ("long", "integer", "double") and fld.name != "annee"]
    # All means are one row of one subquery; whole-number columns take the truncated mean.
    types = dict(df.dtypes)
    df = df.withColumn("_means", df.agg(F.struct(*[F.avg(c).alias(c) for c in numeric])).scalar())
    df = df.withColumns({c: F.coalesce(F.col(c), F.col("_means").getField(c).cast(types[c])) for c in numeric})
    df = df.withColumn("annee", F.lit(year))
    return df.select(*features.FEATURE_COLUMNS, "population_municipale", "population_totale",
                     "taux_chomage", "nb_chomeurs", "nb_actifs")


def source_coverage(feats: DataFrame, national: DataFrame, local: DataFrame,
                    unemployment: DataFrame, crime_totals: DataFrame,
                    census_year: int = 2016) -> DataFrame:
    flags = ["in_elections", "in_census_2016", "in_census_2021", "in_unemployment", "in_crime"]
    parts = [
        feats.select("code_geo").withColumn("_src", F.lit(0)),
        national.where(F.col("annee") == census_year)
                .select(F.col("code_commune").alias("code_geo")).withColumn("_src", F.lit(1)),
        local.select("code_geo").withColumn("_src", F.lit(2)),
        unemployment.select("code_geo").withColumn("_src", F.lit(3)),
        crime_totals.select("code_geo").withColumn("_src", F.lit(4)),
    ]
    allsrc = parts[0]
    for p in parts[1:]:
        allsrc = allsrc.unionByName(p)
    g = (allsrc.where(F.col("code_geo").isNotNull())
         .groupBy("code_geo").agg(*[F.max(F.col("_src") == i).alias(n) for i, n in enumerate(flags)]))
    n = sum(F.col(c).cast("int") for c in flags)
    return g.withColumn("n_sources", n.cast("int"))


# --- inputs shared by the jobs ------------------------------------------------------------

class Inputs:
    """Cleaned sources derived from the raw tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        t = Tables(spark, root)
        self.tables = t
        sheets = t.census_sheets()
        self.national = census.clean_national_census(sheets)
        self.local = census.clean_local_census(sheets)
        self.unemployment = labour.unemployment_rates(t.labour_cube())
        self.crime = crime.crime_totals(t.crime_facts())
        self.features = features.commune_election_features(
            t.ballot_sheets(), t.candidate_parties(), t.party_blocs())

    def socio(self) -> DataFrame:
        return socio_indicators(self.unemployment, self.national, self.local, self.crime)

    def joined(self) -> DataFrame:
        return joined_dataset(self.features, self.socio())

    def dataset(self) -> DataFrame:
        return election_model_dataset(self.joined())


# Folder and schema of the modelling tables that this process has written, by session and
# input files.
_written: dict[tuple, tuple] = {}
RAW_TABLES = ["ballot_sheets", "candidate_parties", "party_blocs", "labour_cube", "census_sheets", "crime_facts"]


def _input_files(spark: SparkSession, root: str) -> tuple:
    """Number and digest of the names, sizes and times of the raw tables' files."""
    tables = Tables(spark, root)
    files = spark.read.format("binaryFile").load([tables.path(t) for t in RAW_TABLES])
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def model_table(spark: SparkSession, root: str, rebuild: bool = False) -> DataFrame:
    """The modelling table, written as training, test and stacked tables. Later calls of the
    session read the written table for as long as the input files stay the same."""
    key = (spark.sparkContext.applicationId, root, *_input_files(spark, root))
    if key in _written and not rebuild:
        path, schema = _written[key]
        try:
            return spark.read.schema(schema).parquet(path).select(*schema.names)
        except AnalysisException:  # the written folder has been cleared since
            pass
    dataset = Inputs(spark, root).dataset()
    _written[key] = write_model_dataset(dataset, fresh_dir(spark, "dataset"))["all"], dataset.schema
    return model_table(spark, root)


def socio_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).socio()


def election_model_dataset_job(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table, built and written anew."""
    return model_table(spark, root, rebuild=True)


def join_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return join_coverage(Inputs(spark, root).joined())


def imputation_medians_job(spark: SparkSession, root: str) -> DataFrame:
    return imputation_medians(Inputs(spark, root).joined())


def approx_imputation_medians_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_imputation_medians(Inputs(spark, root).joined())


def quick_merge_2017_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quick_merge_2017(i.features, i.national, i.unemployment)


def source_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return source_coverage(i.features, i.national, i.local, i.unemployment, i.crime)
