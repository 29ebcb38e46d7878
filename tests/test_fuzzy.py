"""Repaired decoding and nearest names against plain versions. All names are made up."""

import random

from pyspark.sql import functions as F

from tests.builders import cand, frame, line
from urnestat.functions.text import repair_decoding
from urnestat.operators.fuzzy import nearest_texts
from urnestat.plans.ballots import candidate_name_proposals


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_texts(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abÉ-") for _ in range(rng.randint(0, 9)))
    given, asked = {word() for _ in range(150)}, {word() for _ in range(400)} | {"x" * 500, None}
    table = lambda texts, name: spark.createDataFrame([(t,) for t in texts], f"{name} string")
    for most in (0, 1, 2):
        found = {r[0]: (r["distance"], r["known"]) for r in
                 nearest_texts(table(asked, "text"), "text", table([*given, None], "known"), "known", most).collect()}
        best = {a: min((edits(a, g), g) for g in given) for a in asked if a is not None}
        assert found == {a: b for a, b in best.items() if b[0] <= most}


def test_repaired_decoding(spark):
    names = ["Héloïse", "Œuvray", "Zoé €", "plain", "", "Łukasz"]
    wrong = {n: n.encode().decode(code) for code in ("latin-1", "cp1252") for n in names if not any(b in n.encode() for b in (0x81, 0x8D, 0x8F, 0x90, 0x9D))}
    rows = [(w, n) for n, w in wrong.items()] + [(n, n) for n in names] + [("é", "é"), (None, None)]
    found = spark.createDataFrame(rows, "text string, want string").withColumn("text", repair_decoding(F.col("text")))
    assert found.where("not text <=> want").collect() == []


def test_proposals(spark):
    names = ["DUPONT", "DUPOND", "dupomt", "MÃ©lin", "Hamonn", "Nobody", None]
    sheets = frame(spark, "ballot_sheets", [line(2017, "1", [cand(n, 1) for n in names]), line(2022, "1", [cand("dupomt", 1)])])
    parties = frame(spark, "candidate_parties", [{"nom": "Dupont", "parti": "B"}, {"nom": "DUPONT", "parti": "A"}, {"nom": "Mélin", "parti": "C"},
                                                 {"nom": "Hamon", "parti": "D"}, {"nom": "Hamonx", "parti": "E"}])
    blocs = frame(spark, "party_blocs", [])
    found = {tuple(r) for r in candidate_name_proposals(sheets, parties, blocs).collect()}
    assert found == {("DUPOND", "DUPOND", "DUPONT", 1, "A", 1), ("dupomt", "dupomt", "DUPONT", 1, "A", 2), ("MÃ©lin", "Mélin", "MELIN", 0, "C", 1),
                     ("Hamonn", "Hamonn", "HAMON", 1, "D", 1), ("Nobody", "Nobody", None, None, None, 1)}
