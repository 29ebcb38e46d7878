"""Ballot sheets: cleaning, roll-ups, audits and the party lookup.

A ballot sheet row (a "line") is a commune (2012, 2017) or a polling station (2022)
with its counts and an array of candidate blocks in sheet order. Lines pasted twice
differ only in their row position and count once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.functions.codes import ballot_code_geo, pad_code, padded_commune, strip_leading_zeros
from urnestat.functions.labels import UNKNOWN
from urnestat.functions.numbers import parse_decimal, rate, truncate_to_long
from urnestat.functions.text import fold_name, remove_ws, repair_decoding
from urnestat.operators.fuzzy import nearest_texts
from urnestat.operators.joins import bounded_broadcast
from urnestat.operators.rows import drop_repeated_lines
from urnestat.session import fresh_dir
from urnestat.sources.files import written
from urnestat.sources.tables import Tables

COUNT_COLS = ["inscrits", "abstentions", "votants", "blancs", "nuls", "blancs_nuls", "exprimes"]
# Edits between a misspelt candidate name and the known one.
TYPING_ERRORS = 2
BLOCK_FIELDS = ["numero_panneau", "sexe", "nom", "prenom", "voix", "pct_voix_ins", "pct_voix_exp"]


# Fixed columns of the results workbooks, left to right, under their table names.
_COUNTS_SPLIT = ["inscrits", "abstentions", "pct_abs_ins", "votants", "pct_vot_ins",
                 "blancs", "pct_blancs_ins", "pct_blancs_vot", "nuls", "pct_nuls_ins", "pct_nuls_vot",
                 "exprimes", "pct_exp_ins", "pct_exp_vot"]
_COUNTS_MERGED = ["inscrits", "abstentions", "pct_abs_ins", "votants", "pct_vot_ins",
                  "blancs_nuls", "pct_blnuls_ins", "pct_blnuls_vot", "exprimes", "pct_exp_ins",
                  "pct_exp_vot"]
FIXED_2012 = ["code_departement", "libelle_departement", "code_commune", "libelle_commune"] + _COUNTS_MERGED
FIXED_2017 = ["code_departement", "libelle_departement", "code_commune", "libelle_commune"] + _COUNTS_SPLIT
FIXED_2022 = ["code_departement", "libelle_departement", "code_circonscription",
              "libelle_circonscription", "code_commune", "libelle_commune", "code_bvote"] + _COUNTS_SPLIT
# Cells of one candidate block, in sheet order.
BLOCK_2012 = ["sexe", "nom", "prenom", "voix", "pct_voix_ins", "pct_voix_exp"]
BLOCK_PANEL = ["numero_panneau", "sexe", "nom", "prenom", "voix", "pct_voix_ins", "pct_voix_exp"]


@dataclass(frozen=True)
class BallotLayout:
    """How one election's workbook is laid out."""
    year: int
    sheet: str
    grain: str              # "commune" or "station"
    blank_split: bool       # separate blank and spoilt counts (else one merged count)
    has_panel: bool         # candidate blocks carry a panel number
    header_row: int = 0     # sheet row holding the column titles
    fixed: tuple = ()       # fixed columns, left to right
    block: tuple = ()       # cells of one candidate block


# Sheet names and layouts of the three first-round results workbooks.
LAYOUTS = {
    2012: BallotLayout(2012, "Tour 1", "commune", blank_split=False, has_panel=False,
                       header_row=0, fixed=tuple(FIXED_2012), block=tuple(BLOCK_2012)),
    2017: BallotLayout(2017, "Feuil1", "commune", blank_split=True, has_panel=True,
                       header_row=3, fixed=tuple(FIXED_2017), block=tuple(BLOCK_PANEL)),
    2022: BallotLayout(2022, "Tour1", "station", blank_split=True, has_panel=True,
                       header_row=0, fixed=tuple(FIXED_2022), block=tuple(BLOCK_PANEL)),
}

_LONG_FIELDS = {"inscrits", "abstentions", "votants", "blancs", "nuls", "blancs_nuls", "exprimes", "voix"}
_INT_FIELDS = {"numero_panneau"}
_TEXT_FIELDS = {"code_departement", "libelle_departement", "code_circonscription",
                "libelle_circonscription", "code_commune", "libelle_commune", "code_bvote",
                "sexe", "nom", "prenom"}


def _typed(cell: Column, name: str) -> Column:
    if name in _TEXT_FIELDS:
        return cell.alias(name)
    number = parse_decimal(cell)
    if name in _LONG_FIELDS:
        return truncate_to_long(number).alias(name)
    if name in _INT_FIELDS:
        return truncate_to_long(number).cast("int").alias(name)
    return number.alias(name)


def ballot_lines_from_rows(rows: DataFrame, layout: BallotLayout) -> DataFrame:
    """Workbook rows ``(source_file, sheet, row_idx, cells)`` -> ballot lines.

    Fixed columns are named by position (dotted or ``%`` titles never become column
    names). The cells after them are cut into blocks of the layout's width; a trailing
    partial block is ignored, and blocks stay in sheet order in ``candidats``. Rows whose
    fixed cells are all empty (blank or footer rows) are dropped.
    """
    n_fixed, width = len(layout.fixed), len(layout.block)
    df = rows.where((F.col("sheet") == layout.sheet) & (F.col("row_idx") > layout.header_row))
    cell = lambda i: F.get(F.col("cells"), F.lit(i) if isinstance(i, int) else i)
    n_blocks = F.greatest(F.floor((F.size("cells") - F.lit(n_fixed)) / F.lit(width)).cast("int"), F.lit(0))
    position = {f: j for j, f in enumerate(layout.block)}

    def block(b: Column) -> Column:
        # Every block has all candidate fields; a field the layout lacks is null.
        return F.struct(*[_typed(cell(b * width + F.lit(n_fixed + position[f])), f) if f in position
                          else _typed(F.lit(None).cast("string"), f) for f in BLOCK_FIELDS])

    starts = F.sequence(F.lit(0), F.greatest(n_blocks, F.lit(1)) - 1)
    blocks = F.slice(F.transform(starts, block), 1, n_blocks)
    out = df.select("source_file", "sheet", "row_idx", F.lit(layout.year).alias("annee"),
                    *[_typed(cell(i), name) for i, name in enumerate(layout.fixed)],
                    blocks.alias("candidats"))
    any_fixed = F.lit(False)
    for name in layout.fixed:
        any_fixed = any_fixed | F.col(name).isNotNull()
    return out.where(any_fixed)


def ballot_sheets_from_rows(rows: DataFrame, layouts: dict[int, BallotLayout] = LAYOUTS) -> DataFrame:
    """All elections' workbook rows -> one table in the shape the ballot jobs read, with
    the candidate blocks as ``array<struct>`` and the columns a layout lacks as null."""
    parts = [ballot_lines_from_rows(rows.where(F.col("annee") == y) if "annee" in rows.columns else rows, lay)
             for y, lay in layouts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def department_code(col: Column) -> Column:
    return remove_ws(col)


def lines(sheets: DataFrame, years: list[int] | None = None, department: str | None = None,
          use_layout: bool = False) -> DataFrame:
    """Distinct ballot lines, optionally restricted to years, their declared sheet and a
    department. Adds ``code_geo``."""
    df = sheets
    if years is not None:
        df = df.where(F.col("annee").isin(years))
        if use_layout:
            cond = F.lit(False)
            for y in years:
                cond = cond | ((F.col("annee") == y) & (F.col("sheet") == LAYOUTS[y].sheet))
            df = df.where(cond)
    if department is not None:
        df = df.where(department_code(F.col("code_departement")) == department)
    df = drop_repeated_lines(df)
    return df.withColumn("code_geo", ballot_code_geo(F.col("code_departement"), F.col("code_commune")))


def named_blocks(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per candidate block with a non-null name (a narrow ``Generate``)."""
    blocks = F.filter("candidats", lambda c: c.getField("nom").isNotNull())
    out = df.select(*keep, F.explode(blocks).alias("_c"))
    return out.select(*keep, *[F.col("_c").getField(f).alias(f) for f in BLOCK_FIELDS])


def line_votes(candidats: Column) -> Column:
    """Sum of the votes of a line's named blocks, nulls as 0 (no explode needed)."""
    named = F.filter(candidats, lambda c: c.getField("nom").isNotNull())
    return F.aggregate(named, F.lit(0).cast("long"),
                       lambda acc, c: acc + F.coalesce(c.getField("voix"), F.lit(0).cast("long")))


# --- party lookup -------------------------------------------------------------------------

def party_lookup(parties: DataFrame, blocs: DataFrame) -> DataFrame:
    """``nom_key -> parti, bloc``. Spellings folding to the same key take the
    alphabetically first party; a party without a bloc is ``DIVERS``."""
    by_key = (parties.select(fold_name(F.col("nom")).alias("nom_key"), "parti")
              .where(F.col("nom_key").isNotNull())
              .groupBy("nom_key").agg(F.min("parti").alias("parti")))
    b = blocs.groupBy("parti").agg(F.min("bloc").alias("bloc"))
    return (by_key.join(b, "parti", "left")
            .select("nom_key", "parti", F.coalesce("bloc", F.lit(UNKNOWN)).alias("bloc")))


def attach_party(df: DataFrame, lookup: DataFrame, key: str = "nom_key") -> DataFrame:
    """Left-join the (size-checked, broadcast) lookup; unknown names get ``DIVERS``."""
    small = bounded_broadcast(lookup.withColumnRenamed("nom_key", key))
    out = df.join(small, key, "left")
    return (out.withColumn("parti", F.coalesce("parti", F.lit(UNKNOWN)))
               .withColumn("bloc", F.coalesce("bloc", F.lit(UNKNOWN))))


def candidate_party_blocs(sheets: DataFrame, parties: DataFrame, blocs: DataFrame) -> DataFrame:
    """Every exact spelling of a candidate name with its folded key, party and bloc."""
    spellings = (sheets.select(F.explode("candidats").alias("_c"))
                 .groupBy(F.col("_c").getField("nom").alias("nom"))
                 .agg(F.count(F.lit(1)).alias("n_blocks")))
    keyed = spellings.withColumn("nom_key", fold_name(F.col("nom")))
    out = attach_party(keyed, party_lookup(parties, blocs))
    return out.select("nom", "nom_key", "parti", "bloc", "n_blocks")


def unmapped_candidates(sheets: DataFrame, parties: DataFrame) -> DataFrame:
    """Spellings per year whose folded name matches no lookup entry."""
    known = (parties.select(fold_name(F.col("nom")).alias("nom_key"))
             .where(F.col("nom_key").isNotNull()).distinct())
    blocks = (sheets.select("annee", F.explode("candidats").alias("_c"))
              .select("annee", F.col("_c").getField("nom").alias("nom"))
              .where(F.col("nom").isNotNull())
              .groupBy("annee", "nom").agg(F.count(F.lit(1)).alias("n_blocks"))
              .withColumn("nom_key", fold_name(F.col("nom"))))
    missing = blocks.join(bounded_broadcast(known), "nom_key", "left_anti")
    return missing.select("annee", "nom", "nom_key", "n_blocks")


def candidate_name_proposals(sheets: DataFrame, parties: DataFrame, blocs: DataFrame) -> DataFrame:
    """For every spelling that the lookup misses the known name that was probably meant.

    Wrong decoding is undone first; then up to ``TYPING_ERRORS`` wrong, missing or additional
    characters are forgiven. Equally near names are settled by code point."""
    missing = unmapped_candidates(sheets, parties).groupBy("nom").agg(F.sum("n_blocks").alias("n_blocks"))
    missing = missing.withColumn("repaired", repair_decoding(F.col("nom"))).withColumn("nom_key", fold_name(F.col("repaired")))
    known = party_lookup(parties, blocs).select(F.col("nom_key").alias("proposal"), "parti")
    near = nearest_texts(missing, "nom_key", known, "proposal", TYPING_ERRORS)
    return (missing.join(near, "nom_key", "left").join(known, "proposal", "left")
            .select("nom", "repaired", "proposal", "distance", "parti", "n_blocks"))


# --- cleaning -----------------------------------------------------------------------------

def _commune_codes(df: DataFrame, department: str) -> DataFrame:
    code5 = padded_commune(F.col("code_commune"))
    geo = F.concat(F.lit(department), pad_code(strip_leading_zeros(code5), 3))
    return (df.withColumn("code_departement", F.lit(department))
              .withColumn("code_commune", code5)
              .withColumn("code_geo", geo))


def clean_commune_ballots(sheets: DataFrame, department: str = "59",
                          years: tuple[int, ...] = (2012, 2017)) -> DataFrame:
    """Commune-level sheets (2012, 2017) -> long results, one row per line and named block.

    Source percentages pass through under their long names. Columns that a year's
    layout does not have (merged blank+spoilt in 2012, separate ones in 2017) are null.
    """
    df = drop_repeated_lines(
        sheets.where(F.col("annee").isin(list(years)))
              .where(department_code(F.col("code_departement")) == department))
    sheet_ok = F.lit(False)
    for y in years:
        sheet_ok = sheet_ok | ((F.col("annee") == y) & (F.col("sheet") == LAYOUTS[y].sheet))
    df = _commune_codes(df.where(sheet_ok), department)
    split = F.col("annee").isin([y for y in years if LAYOUTS[y].blank_split])
    panel = F.col("annee").isin([y for y in years if LAYOUTS[y].has_panel])

    def only(cond: Column, c: str, t: str) -> Column:
        return F.when(cond, F.col(c)).cast(t)

    fixed = [
        "code_departement", "libelle_departement", "code_commune", "libelle_commune", "code_geo",
        "inscrits", "abstentions", F.col("pct_abs_ins").alias("pct_abstention"), "votants",
        F.col("pct_vot_ins").alias("pct_votants"),
        only(split, "blancs", "bigint").alias("blancs"),
        only(split, "pct_blancs_ins", "double").alias("pct_blancs_ins"),
        only(split, "pct_blancs_vot", "double").alias("pct_blancs_vot"),
        only(split, "nuls", "bigint").alias("nuls"),
        only(split, "pct_nuls_ins", "double").alias("pct_nuls_ins"),
        only(split, "pct_nuls_vot", "double").alias("pct_nuls_vot"),
        only(~split, "blancs_nuls", "bigint").alias("blancs_nuls"),
        only(~split, "pct_blnuls_ins", "double").alias("pct_blancs_nuls_ins"),
        only(~split, "pct_blnuls_vot", "double").alias("pct_blancs_nuls_vot"),
        "exprimes", F.col("pct_exp_ins").alias("pct_exprimes_ins"),
        F.col("pct_exp_vot").alias("pct_exprimes_vot"),
    ]
    wide = df.select(*fixed, "annee", "candidats")
    keep = [c for c in wide.columns if c != "candidats"]
    long = named_blocks(wide, keep)
    return long.select(
        *[c for c in keep if c != "annee"],
        F.when(panel, F.col("numero_panneau")).cast("int").alias("numero_panneau"),
        "sexe", "nom", "prenom", F.col("voix").cast("bigint").alias("voix"),
        "pct_voix_ins", "pct_voix_exp", F.col("annee").cast("int").alias("annee"),
        F.lit(1).alias("tour"))


STATION_KEYS = ["code_departement", "libelle_departement", "code_circonscription",
                "libelle_circonscription", "code_commune", "libelle_commune",
                "nom", "prenom", "sexe", "numero_panneau"]
STATION_SUMS = ["inscrits", "abstentions", "votants", "blancs", "nuls", "exprimes"]


def clean_station_ballots(sheets: DataFrame, department: str = "59", year: int = 2022) -> DataFrame:
    """Polling-station sheets -> constituency x commune x candidate, with every rate
    recomputed from the summed counts.

    Nulls add nothing, so a group without any votes has 0. Line counts are summed once per line even if a candidate appears in two of its
    blocks: votes are first summed per (group, line), then per group. Both aggregates
    are partial before their shuffle, which keeps a very large commune from landing
    whole on one task.
    """
    df = drop_repeated_lines(
        sheets.where((F.col("annee") == year) & (F.col("sheet") == LAYOUTS[year].sheet))
              .where(department_code(F.col("code_departement")) == department))
    df = _commune_codes(df, department)
    line_id = ["source_file", "sheet", "row_idx"]
    items = named_blocks(df, [c for c in df.columns if c not in ("candidats",)])
    per_line = (items.groupBy(*STATION_KEYS, "code_geo", *line_id)
                .agg(*[F.first(c).alias(c) for c in STATION_SUMS],
                     F.sum("voix").alias("voix")))
    g = (per_line.groupBy(*STATION_KEYS)
         .agg(F.first("code_geo").alias("code_geo"),
              *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*STATION_SUMS, "voix"]]))
    return g.select(
        "code_departement", "libelle_departement", "code_circonscription",
        "libelle_circonscription", "code_commune", "libelle_commune", "code_geo",
        "nom", "prenom", "sexe", F.col("numero_panneau").cast("int").alias("numero_panneau"),
        *[F.col(c).cast("bigint").alias(c) for c in STATION_SUMS],
        F.col("voix").cast("bigint").alias("voix"),
        rate(F.col("abstentions"), F.col("inscrits")).alias("pct_abstention"),
        rate(F.col("votants"), F.col("inscrits")).alias("pct_votants"),
        rate(F.col("blancs"), F.col("inscrits")).alias("pct_blancs_ins"),
        rate(F.col("blancs"), F.col("votants")).alias("pct_blancs_vot"),
        rate(F.col("nuls"), F.col("inscrits")).alias("pct_nuls_ins"),
        rate(F.col("nuls"), F.col("votants")).alias("pct_nuls_vot"),
        rate(F.col("exprimes"), F.col("inscrits")).alias("pct_exprimes_ins"),
        rate(F.col("exprimes"), F.col("votants")).alias("pct_exprimes_vot"),
        rate(F.col("voix"), F.col("inscrits")).alias("pct_voix_ins"),
        rate(F.col("voix"), F.col("exprimes")).alias("pct_voix_exp"),
        F.lit(year).alias("annee"), F.lit(1).alias("tour"))


# --- totals and audits --------------------------------------------------------------------

def commune_ballot_totals(sheets: DataFrame) -> DataFrame:
    """Registered, turnout, blank, spoilt and valid totals per commune and year."""
    df = lines(sheets)
    return (df.groupBy("annee", "code_geo")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 *[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLS])
            .withColumn("pct_votants", rate(F.col("votants"), F.col("inscrits"))))


def vote_conservation_check(sheets: DataFrame) -> DataFrame:
    """Commune-years whose named candidates' votes differ from the valid votes."""
    df = lines(sheets).withColumn("_voix", line_votes(F.col("candidats")))
    g = (df.groupBy("annee", "code_geo")
         .agg(F.sum("exprimes").cast("bigint").alias("exprimes"),
              F.sum("_voix").cast("bigint").alias("voix_total")))
    return (g.where(~F.col("exprimes").eqNullSafe(F.col("voix_total")))
             .withColumn("diff", F.col("exprimes") - F.col("voix_total")))


# Source percentage column -> (numerator, denominator) it is computed from.
PERCENT_SOURCES = {
    "pct_abs_ins": ("abstentions", "inscrits"),
    "pct_vot_ins": ("votants", "inscrits"),
    "pct_blancs_ins": ("blancs", "inscrits"),
    "pct_nuls_ins": ("nuls", "inscrits"),
    "pct_blnuls_ins": ("blancs_nuls", "inscrits"),
    "pct_exp_ins": ("exprimes", "inscrits"),
    "pct_blancs_vot": ("blancs", "votants"),
    "pct_nuls_vot": ("nuls", "votants"),
    "pct_blnuls_vot": ("blancs_nuls", "votants"),
    "pct_exp_vot": ("exprimes", "votants"),
}


def ballot_percentage_drift(sheets: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Every (line, source percentage) whose value disagrees with its recomputation."""
    checks = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("source"),
                 rate(F.col(n), F.col(d)).alias("recomputed"))
        for c, (n, d) in PERCENT_SOURCES.items()])
    df = sheets.select("source_file", "sheet", "row_idx", F.inline(checks))
    s, r = F.col("source"), F.col("recomputed")
    bad = (F.abs(s - r) > tolerance) | (s.isNull() != r.isNull())
    return df.where(bad)


def department_turnout(sheets: DataFrame) -> DataFrame:
    df = lines(sheets).withColumn("code_departement", department_code(F.col("code_departement")))
    return (df.groupBy("annee", "code_departement")
            .agg(F.count_distinct("code_geo").alias("n_communes"),
                 *[F.sum(c).cast("bigint").alias(c) for c in ("inscrits", "votants", "exprimes")])
            .withColumn("pct_votants", rate(F.col("votants"), F.col("inscrits"))))


def candidate_vote_totals(sheets: DataFrame, parties: DataFrame, blocs: DataFrame) -> DataFrame:
    """National votes per folded candidate name and year, with the share of valid votes."""
    df = lines(sheets)
    year_valid = df.groupBy("annee").agg(F.sum("exprimes").alias("_year_exprimes"))
    items = (named_blocks(df, ["annee", "code_geo"])
             .withColumn("nom_key", fold_name(F.col("nom")))
             .withColumn("voix", F.coalesce(F.col("voix"), F.lit(0))))
    per_commune = items.groupBy("annee", "nom_key", "code_geo").agg(F.sum("voix").alias("voix"))
    g = (per_commune.groupBy("annee", "nom_key")
         .agg(F.sum("voix").cast("bigint").alias("voix"),
              F.count(F.when(F.col("voix") > 0, F.lit(1))).alias("n_communes")))
    g = attach_party(g, party_lookup(parties, blocs))
    return (g.join(year_valid, "annee", "left")
             .withColumn("pct_exprimes", rate(F.col("voix"), F.col("_year_exprimes")))
             .select("annee", "nom_key", "parti", "bloc", "voix", "n_communes", "pct_exprimes"))


def approx_station_turnout_quantiles(sheets: DataFrame, year: int = 2022,
                                     accuracy: int = 10_000) -> DataFrame:
    df = drop_repeated_lines(sheets.where(F.col("annee") == year)).where(F.col("inscrits") > 0)
    t = F.col("votants").cast("double") / F.col("inscrits").cast("double")
    q = F.percentile_approx(t, [0.1, 0.5, 0.9], accuracy)
    g = (df.groupBy(department_code(F.col("code_departement")).alias("code_departement"))
         .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return g.select("code_departement", "n", *[F.col("_q")[i].alias(n)
                                                for i, n in enumerate(["p10", "p50", "p90"])])


def station_turnout_outliers(sheets: DataFrame, year: int = 2022, threshold: float = 10.0) -> DataFrame:
    """Polling stations whose turnout differs from their commune's by more than
    ``threshold`` points (both as percentages of registered voters, rounded half to even).

    The commune turnout is an aggregate joined back on ``code_geo`` rather than a window,
    so a very large commune's stations are not sorted in one task (AQE splits a skewed
    join side instead).
    """
    ls = lines(sheets, years=[year]).where(F.col("inscrits") > 0)
    communes = ls.groupBy("code_geo").agg(
        rate(F.sum("votants"), F.sum("inscrits")).alias("pct_commune"))
    stations = ls.select("code_geo", "code_bvote", rate(F.col("votants"), F.col("inscrits")).alias("pct_station"))
    out = stations.join(communes, "code_geo")
    gap = F.col("pct_station") - F.col("pct_commune")
    return out.withColumn("gap", gap).where(F.abs(F.col("gap")) > threshold).select(
        "code_geo", "code_bvote", "pct_station", "pct_commune", "gap")


# --- jobs ---------------------------------------------------------------------------------

def clean_commune_ballots_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean long results, written partitioned by election year."""
    return written(clean_commune_ballots(Tables(spark, root).ballot_sheets()),
                   fresh_dir(spark, "commune_ballots"), ["annee"])


def clean_station_ballots_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2022 results rolled up from polling stations, written as one table."""
    return written(clean_station_ballots(Tables(spark, root).ballot_sheets()),
                   fresh_dir(spark, "station_ballots"))


def commune_ballot_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return commune_ballot_totals(Tables(spark, root).ballot_sheets())


def vote_conservation_check_job(spark: SparkSession, root: str) -> DataFrame:
    return vote_conservation_check(Tables(spark, root).ballot_sheets())


def ballot_percentage_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return ballot_percentage_drift(Tables(spark, root).ballot_sheets())


def department_turnout_job(spark: SparkSession, root: str) -> DataFrame:
    return department_turnout(Tables(spark, root).ballot_sheets())


def candidate_vote_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return candidate_vote_totals(t.ballot_sheets(), t.candidate_parties(), t.party_blocs())


def candidate_name_proposals_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return candidate_name_proposals(t.ballot_sheets(), t.candidate_parties(), t.party_blocs())


def candidate_party_blocs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return candidate_party_blocs(t.ballot_sheets(), t.candidate_parties(), t.party_blocs())


def unmapped_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return unmapped_candidates(t.ballot_sheets(), t.candidate_parties())


def station_turnout_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return station_turnout_outliers(Tables(spark, root).ballot_sheets())


def approx_station_turnout_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_station_turnout_quantiles(Tables(spark, root).ballot_sheets())
