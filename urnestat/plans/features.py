"""Commune feature table per election: turnout, top five, bloc shares and winner.

Plan shape (one commune key throughout): distinct lines -> items (a totals item per line
and one item per named candidate) -> one aggregate per (commune, year, item) -> one
``row_number`` window -> one conditional aggregate that builds the totals, the top-five
columns and the four bloc sums. The window and the last aggregate share the commune
partitioning, so the pivot adds no shuffle, the lines are read and de-duplicated once,
and votes are pre-aggregated per candidate before any commune-wide step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnestat.functions.codes import padded_commune
from urnestat.functions.labels import BLOCS, argmax_label
from urnestat.functions.numbers import rate
from urnestat.functions.text import fold_name
from urnestat.functions.labels import UNKNOWN
from urnestat.operators.joins import bounded_broadcast
from urnestat.plans.ballots import lines, party_lookup, unmapped_candidates
from urnestat.session import fresh_dir
from urnestat.sources.files import write_table, written
from urnestat.sources.tables import Tables

FEATURE_YEARS = [2017, 2022]
TOP_K = 5
FEATURE_COLUMNS = (
    ["code_geo", "code_commune", "libelle_commune", "annee", "inscrits", "abstentions",
     "votants", "exprimes", "pct_abstention"]
    + [f"nom_cand{i}" for i in range(1, TOP_K + 1)]
    + [f"pct_cand{i}" for i in range(1, TOP_K + 1)]
    + [f"bloc_cand{i}" for i in range(1, TOP_K + 1)]
    + [f"pct_{b}" for b in BLOCS] + ["bloc_vainqueur"])


def election_lines(sheets: DataFrame, department: str = "59",
                   years: list[int] = FEATURE_YEARS) -> DataFrame:
    return lines(sheets, years=years, department=department)


LINE_COUNTS = ["inscrits", "abstentions", "votants", "exprimes"]


def commune_items(ls: DataFrame, lookup: DataFrame) -> DataFrame:
    """One aggregated row per (commune, year, item): a totals item (line counts summed,
    code and label kept) and one item per folded candidate name (votes summed, bloc).

    Every line emits its totals item plus one item per named block, so a single
    aggregate (partial before its shuffle) serves both the commune totals and the
    candidate votes, and the lines are scanned and de-duplicated once.
    """
    named = F.filter("candidats", lambda c: c.getField("nom").isNotNull())
    total = F.struct(F.lit(True).alias("_total"), F.lit(None).cast("string").alias("nom"),
                     F.lit(None).cast("long").alias("voix"))
    cands = F.transform(named, lambda c: F.struct(F.lit(False).alias("_total"), c.getField("nom").alias("nom"),
                                                  F.coalesce(c.getField("voix"), F.lit(0).cast("long")).alias("voix")))
    items = ls.select("code_geo", "annee", padded_commune(F.col("code_commune")).alias("code_commune"),
                      "libelle_commune", *LINE_COUNTS,
                      F.inline(F.concat(F.array(total), cands)))
    items = items.withColumn("nom_key", fold_name(F.col("nom")))
    on_total = lambda c: F.when(F.col("_total"), F.col(c))
    g = items.groupBy("code_geo", "annee", "_total", "nom_key").agg(
        *[F.sum(on_total(c)).cast("bigint").alias(c) for c in LINE_COUNTS],
        F.min(on_total("code_commune")).alias("code_commune"),
        F.min(on_total("libelle_commune")).alias("libelle_commune"),
        F.sum("voix").cast("bigint").alias("voix"))
    g = g.join(bounded_broadcast(lookup.select("nom_key", "bloc")), "nom_key", "left")
    return g.withColumn("bloc", F.when(~F.col("_total"), F.coalesce("bloc", F.lit(UNKNOWN))))


def ranked_items(items: DataFrame) -> DataFrame:
    """Candidate rank per commune-year (votes descending, then folded name); the totals
    item sorts first and gets rank 0. The window shares the commune partitioning with
    every later per-commune step."""
    w = Window.partitionBy("code_geo", "annee").orderBy(
        F.col("_total").desc(), F.col("voix").desc(), F.col("nom_key"))
    return items.withColumn("rang", (F.row_number().over(w) - 1).cast("int"))


def commune_election_features(sheets: DataFrame, parties: DataFrame, blocs: DataFrame,
                              department: str = "59",
                              years: list[int] = FEATURE_YEARS) -> DataFrame:
    ls = election_lines(sheets, department, years)
    ranked = ranked_items(commune_items(ls, party_lookup(parties, blocs)))
    top = []
    for i in range(1, TOP_K + 1):
        at = F.col("rang") == i
        top += [F.max(F.when(at, F.col("nom_key"))).alias(f"nom_cand{i}"),
                F.max(F.when(at, F.col("voix"))).alias(f"_voix{i}"),
                F.max(F.when(at, F.col("bloc"))).alias(f"bloc_cand{i}")]
    per_bloc = [F.sum(F.when(F.col("bloc") == b, F.col("voix"))).alias(f"_voix_{b}") for b in BLOCS]
    totals = [F.max(F.when(F.col("_total"), F.col(c))).alias(c)
              for c in LINE_COUNTS + ["code_commune", "libelle_commune"]]
    df = ranked.groupBy("code_geo", "annee").agg(*totals, *top, *per_bloc)
    exp = F.col("exprimes")
    df = df.withColumns({f"pct_{b}": rate(F.coalesce(F.col(f"_voix_{b}"), F.lit(0)), exp) for b in BLOCS})
    df = df.withColumns({
        "pct_abstention": rate(F.col("abstentions"), F.col("inscrits")),
        **{f"pct_cand{i}": rate(F.col(f"_voix{i}"), exp) for i in range(1, TOP_K + 1)},
        "bloc_vainqueur": argmax_label({b: F.col(f"pct_{b}") for b in BLOCS}),
    })
    return df.select(*FEATURE_COLUMNS).withColumn("annee", F.col("annee").cast("int"))


def candidate_top5(sheets: DataFrame, parties: DataFrame, blocs: DataFrame,
                   department: str = "59", years: list[int] = FEATURE_YEARS) -> DataFrame:
    ls = election_lines(sheets, department, years)
    ranked = ranked_items(commune_items(ls, party_lookup(parties, blocs)))
    w = Window.partitionBy("code_geo", "annee")
    exp = F.max(F.when(F.col("_total"), F.col("exprimes"))).over(w)
    return (ranked.withColumn("_exp", exp)
            .where((F.col("rang") >= 1) & (F.col("rang") <= TOP_K))
            .select("code_geo", F.col("annee").cast("int").alias("annee"), "rang",
                    F.col("nom_key").alias("nom"), "voix",
                    rate(F.col("voix"), F.col("_exp")).alias("pct_voix_exp"), "bloc"))


def bloc_vote_shares(sheets: DataFrame, parties: DataFrame, blocs: DataFrame,
                     department: str = "59", years: list[int] = FEATURE_YEARS) -> DataFrame:
    """Votes and share per commune, year and each of the four blocs (0 when absent)."""
    ls = election_lines(sheets, department, years)
    items = commune_items(ls, party_lookup(parties, blocs))
    df = items.groupBy("code_geo", "annee").agg(
        F.max(F.when(F.col("_total"), F.col("exprimes"))).alias("exprimes"),
        *[F.sum(F.when(F.col("bloc") == b, F.col("voix"))).alias(f"_v_{b}") for b in BLOCS])
    rows = F.array(*[F.struct(F.lit(b).alias("bloc"),
                              F.coalesce(F.col(f"_v_{b}"), F.lit(0)).cast("bigint").alias("voix"))
                     for b in BLOCS])
    return (df.select("code_geo", F.col("annee").cast("int").alias("annee"), "exprimes",
                      F.inline(rows))
              .select("code_geo", "annee", "bloc", "voix",
                      rate(F.col("voix"), F.col("exprimes")).alias("pct")))


def mean_candidates_per_commune(top5: DataFrame) -> DataFrame:
    per = top5.groupBy("annee", "code_geo").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("annee").agg(F.avg("n").alias("mean_candidates"))


def winner_bloc_counts(features: DataFrame) -> DataFrame:
    g = features.groupBy("annee", "bloc_vainqueur").agg(F.count(F.lit(1)).alias("n_communes"))
    totals = features.groupBy("annee").agg(F.count(F.lit(1)).alias("_n"))
    return (g.join(totals, "annee")
             .withColumn("share", F.try_divide(F.col("n_communes").cast("double"), F.col("_n"))).drop("_n"))


def bloc_share_change(features: DataFrame, before: int = 2017, after: int = 2022) -> DataFrame:
    cols = ["code_geo", "bloc_vainqueur"] + [f"pct_{b}" for b in BLOCS]
    a = features.where(F.col("annee") == before).select(*[F.col(c).alias(f"a_{c}") if c != "code_geo" else c for c in cols])
    b = features.where(F.col("annee") == after).select(*[F.col(c).alias(f"b_{c}") if c != "code_geo" else c for c in cols])
    df = a.join(b, "code_geo", "inner")
    return df.select(
        "code_geo",
        *[(F.col(f"b_pct_{x}") - F.col(f"a_pct_{x}")).alias(f"d_{x.lower()}") for x in BLOCS],
        F.col("a_bloc_vainqueur").alias(f"winner_{before}"),
        F.col("b_bloc_vainqueur").alias(f"winner_{after}"),
        (~F.col("a_bloc_vainqueur").eqNullSafe(F.col("b_bloc_vainqueur"))).alias("changed"))


def winner_margin(features: DataFrame) -> DataFrame:
    """Lead of the winning bloc over the runner-up, per commune and election, in points
    of the rounded shares (nulls as 0, ties to the alphabetically first bloc, as for the
    winner). A small margin marks a commune that could swing."""
    ordered = F.array_sort(F.array(*[
        F.struct((-F.coalesce(F.col(f"pct_{b}"), F.lit(0.0))).alias("neg"), F.lit(b).alias("bloc"))
        for b in BLOCS]))
    return features.select(
        "code_geo", "annee", ordered[0].getField("bloc").alias("bloc_vainqueur"),
        ordered[1].getField("bloc").alias("bloc_second"),
        (ordered[1].getField("neg") - ordered[0].getField("neg")).alias("margin"))


def write_features(features: DataFrame, path: str) -> str:
    """The feature table, partitioned by election year."""
    return write_table(features, path, partition_by=["annee"])


# --- jobs ---------------------------------------------------------------------------------

def _inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.ballot_sheets(), t.candidate_parties(), t.party_blocs()


def commune_election_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Commune features, written by election year beside the candidates without a party."""
    sheets, parties, blocs = _inputs(spark, root)
    path = fresh_dir(spark, "features")
    write_table(unmapped_candidates(sheets, parties), f"{path}/unmapped_candidates")
    return written(commune_election_features(sheets, parties, blocs), f"{path}/features", ["annee"])


def candidate_top5_job(spark: SparkSession, root: str) -> DataFrame:
    return candidate_top5(*_inputs(spark, root))


def bloc_vote_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return bloc_vote_shares(*_inputs(spark, root))


def mean_candidates_per_commune_job(spark: SparkSession, root: str) -> DataFrame:
    return mean_candidates_per_commune(candidate_top5(*_inputs(spark, root)))


def winner_bloc_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return winner_bloc_counts(commune_election_features(*_inputs(spark, root)))


def winner_margin_job(spark: SparkSession, root: str) -> DataFrame:
    return winner_margin(commune_election_features(*_inputs(spark, root)))


def bloc_share_change_job(spark: SparkSession, root: str) -> DataFrame:
    return bloc_share_change(commune_election_features(*_inputs(spark, root)))
