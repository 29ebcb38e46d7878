"""Ballot cleaning and the commune feature table on small built sheets.

Candidate surnames and party codes below are made up for the tests.
"""

from pyspark.sql import functions as F

from tests.builders import cand, frame, line
from urnestat.plans import ballots, features


def lookup(spark, second_spelling=False):
    rows = [{"nom": "NATIONALE", "parti": "NAT"}, {"nom": "LIBÉRAL", "parti": "LIB"},
            {"nom": "CENTRAL", "parti": "CEN"}]
    if second_spelling:
        rows.append({"nom": "Libéral", "parti": "ALB"})
    parties = frame(spark, "candidate_parties", rows)
    blocs = frame(spark, "party_blocs", [
        {"parti": "NAT", "bloc": "DROITE"}, {"parti": "LIB", "bloc": "DROITE"},
        {"parti": "CEN", "bloc": "CENTRE"}])
    return parties, blocs


def test_unpivot_skips_unnamed_and_repeated_lines(spark):
    blocks = [cand("A", 10, 1), cand(None, 5, 2), cand("B", 3, 3), cand(None, None)]
    sheets = frame(spark, "ballot_sheets", [
        line(2017, "7", blocks, row_idx=1), line(2017, "7", blocks, row_idx=2),
        line(2012, "00008", [cand("A", 1, 9)], row_idx=1, blancs_nuls=4, blancs=99),
        line(2017, "9", blocks, dept="62")])
    out = ballots.clean_commune_ballots(sheets)
    rows = out.orderBy("annee", "nom").collect()
    assert [(r.annee, r.nom, r.code_geo, r.code_commune) for r in rows] == [
        (2012, "A", "59008", "00008"), (2017, "A", "59007", "00007"), (2017, "B", "59007", "00007")]
    assert rows[0].numero_panneau is None and rows[0].blancs is None and rows[0].blancs_nuls == 4
    assert rows[1].numero_panneau == 1 and rows[1].tour == 1


def test_station_rollup_recomputes_rates(spark):
    sheets = frame(spark, "ballot_sheets", [
        line(2022, "1", [cand("A", 30, 1), cand("B", 20, 2)], row_idx=1, station="1", circ="1",
             inscrits=80, votants=60, exprimes=50),
        line(2022, "1", [cand("A", 10, 1), cand("B", 40, 2)], row_idx=2, station="2", circ="1",
             inscrits=120, votants=60, exprimes=50),
        line(2022, "1", [cand("A", 5, 1), cand("A", 5, 1)], row_idx=3, station="3", circ="2",
             inscrits=10, votants=10, exprimes=10)])
    out = {(r.code_circonscription, r.nom): r for r in ballots.clean_station_ballots(sheets).collect()}
    a1 = out[("1", "A")]
    assert (a1.inscrits, a1.votants, a1.exprimes, a1.voix) == (200, 120, 100, 40)
    assert a1.pct_votants == 60.0 and a1.pct_voix_exp == 40.0
    a2 = out[("2", "A")]   # the same candidate twice on one line: line counts once
    assert (a2.inscrits, a2.voix) == (10, 10)


def test_stations_without_votes_count_as_zero(spark):
    sheets = frame(spark, "ballot_sheets", [line(2022, "1", [cand("A", None), cand("B", 3)], station="1", circ="1", blancs=None)])
    found = {r["nom"]: (r["voix"], r["pct_voix_exp"], r["blancs"]) for r in ballots.clean_station_ballots(sheets).collect()}
    assert found == {"A": (0, 0.0, 0), "B": (3, 3.0, 0)}


def test_features_example_and_split_commune(spark):
    parties, blocs = lookup(spark)
    sheets = frame(spark, "ballot_sheets", [
        line(2022, "5", [cand("Nationale", 30), cand("LIBERAL", 25), cand("CENTRAL", 45)],
             station="1", circ="1"),
        line(2022, "6", [cand("CENTRAL", 40), cand("NATIONALE", 60)], station="1", circ="1",
             inscrits=200, votants=150, exprimes=100),
        line(2022, "6", [cand("CENTRAL", 60), cand("INCONNU", 40)], station="2", circ="2",
             row_idx=7, inscrits=100, votants=90, exprimes=100)])
    f = {r.code_geo: r for r in features.commune_election_features(sheets, parties, blocs).collect()}
    r = f["59005"]
    assert r.nom_cand1 == "CENTRAL" and r.pct_cand1 == 45.0 and r.bloc_cand1 == "CENTRE"
    assert r.bloc_vainqueur == "DROITE" and r.pct_DROITE == 55.0
    assert r.nom_cand4 is None and r.pct_cand4 is None
    s = f["59006"]   # one commune over two constituencies: one row, shares over all its votes
    assert s.exprimes == 200 and s.pct_CENTRE == 50.0 and s.pct_DROITE == 30.0 and s.pct_DIVERS == 20.0
    assert abs(s.pct_CENTRE + s.pct_DIVERS + s.pct_DROITE + s.pct_GAUCHE - 100.0) < 1e-9


def test_party_lookup_folds_and_takes_first_party(spark):
    parties, blocs = lookup(spark, second_spelling=True)
    sheets = frame(spark, "ballot_sheets", [
        line(2017, "1", [cand(" libéral ", 1), cand("LIBERAL", 1), cand(None, None), cand("ZZZ", 1)])])
    got = {r.nom: (r.nom_key, r.parti, r.bloc, r.n_blocks)
           for r in ballots.candidate_party_blocs(sheets, parties, blocs).collect()}
    # "LIBÉRAL" and "Libéral" fold to one key: the alphabetically first party wins.
    assert got[" libéral "] == ("LIBERAL", "ALB", "DIVERS", 1)
    assert got["LIBERAL"] == ("LIBERAL", "ALB", "DIVERS", 1)
    assert got[None] == (None, "DIVERS", "DIVERS", 1)
    assert got["ZZZ"] == ("ZZZ", "DIVERS", "DIVERS", 1)
    unmapped = [(r.annee, r.nom) for r in ballots.unmapped_candidates(sheets, parties).collect()]
    assert unmapped == [(2017, "ZZZ")]


def test_votes_are_conserved(spark):
    from tests.conftest import data_dir
    from urnestat.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.001"))
    sheets = t.ballot_sheets()
    long = ballots.clean_commune_ballots(sheets)
    lines = ballots.lines(sheets, years=[2012, 2017], department="59")
    named = lines.select(F.aggregate(F.filter("candidats", lambda c: c.nom.isNotNull()), F.lit(0).cast("long"),
                                     lambda a, c: a + F.coalesce(c.voix, F.lit(0).cast("long"))).alias("v"))
    assert long.agg(F.sum(F.coalesce("voix", F.lit(0)))).first()[0] == named.agg(F.sum("v")).first()[0]
    shares = features.bloc_vote_shares(sheets, t.candidate_parties(), t.party_blocs())
    top = features.commune_election_features(sheets, t.candidate_parties(), t.party_blocs())
    assert shares.count() == 4 * top.count()
    assert top.repartition(7).exceptAll(top).count() == 0


def test_workbook_rows_become_ballot_lines(spark):
    """Positional naming and block cutting on made-up sheet rows (2017 layout: titles on
    row 3, 18 fixed columns, blocks of 7 cells)."""
    fixed = ["59", "Nord", "7", "Ville", "100", "10", "10.0", "90", "90.0", "2", "2.0", "2.22",
             "3", "3.0", "3.33", "85", "85.0", "94.44"]
    block_a = ["1", "M", "Alpha", "Ann", "50", "50.0", "58.82"]
    block_b = ["2", "F", None, None, None, None, None]
    rows = [("f.xlsx", "Feuil1", 3, ["Code du département"] + [None] * 17),
            ("f.xlsx", "Feuil1", 4, fixed + block_a + block_b + ["35", "x"]),
            ("f.xlsx", "Feuil1", 5, [None] * 10)]
    df = spark.createDataFrame(rows, "source_file string, sheet string, row_idx int, cells array<string>")
    out = ballots.ballot_lines_from_rows(df, ballots.LAYOUTS[2017]).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.code_commune, r.inscrits, r.pct_exp_vot, r.blancs, r.annee) == ("7", 100, 94.44, 2, 2017)
    assert [(c.numero_panneau, c.nom, c.voix) for c in r.candidats] == [(1, "Alpha", 50), (2, None, None)]
    long = ballots.clean_commune_ballots(ballots.ballot_sheets_from_rows(
        df.withColumn("annee", F.lit(2017))))
    assert [(x.nom, x.voix, x.code_geo) for x in long.collect()] == [("Alpha", 50, "59007")]


def test_winner_margin(spark):
    df = spark.createDataFrame([("a", 2017, 40.0, 0.0, 20.0, 40.0), ("b", 2017, None, 10.0, 55.5, 34.5)],
                               "code_geo string, annee int, pct_CENTRE double, pct_DIVERS double, "
                               "pct_DROITE double, pct_GAUCHE double")
    got = {r.code_geo: (r.bloc_vainqueur, r.bloc_second, r.margin) for r in features.winner_margin(df).collect()}
    assert got == {"a": ("CENTRE", "GAUCHE", 0.0), "b": ("DROITE", "GAUCHE", 21.0)}


def test_station_turnout_outliers(spark):
    sheets = frame(spark, "ballot_sheets", [
        line(2022, "1", [cand("A", 1)], row_idx=1, station="1", inscrits=100, votants=90, exprimes=90),
        line(2022, "1", [cand("A", 1)], row_idx=2, station="2", inscrits=100, votants=50, exprimes=50),
        line(2022, "1", [cand("A", 1)], row_idx=3, station="3", inscrits=100, votants=70, exprimes=70),
        line(2022, "2", [cand("A", 1)], row_idx=4, station="1", inscrits=0, votants=0, exprimes=0)])
    got = {r.code_bvote: (r.pct_station, r.pct_commune, r.gap)
           for r in ballots.station_turnout_outliers(sheets).collect()}
    assert got == {"1": (90.0, 70.0, 20.0), "2": (50.0, 70.0, -20.0)}
