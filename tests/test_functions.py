"""Column functions against plain-Python versions of the same rules."""

import unicodedata

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from urnestat.functions.codes import ballot_code_geo, pad_code
from urnestat.functions.labels import argmax_label, encode_bloc
from urnestat.functions.numbers import rate
from urnestat.functions.text import fold_name, remove_ws, slugify, strip_ws
from urnestat.plans.census import local_population


def fold_py(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s) if ord(c) < 128).upper().strip()


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


ODD_NAMES = [" Mélenchon ", "Annœullin", None, "", "MÃ‰LENCHON", "Ébrard", "cœur ",
             "\tZÉLANDRE\n", "ǅemal", "Å", "İstanbul", "ß", "x́", "ẛ"]


def test_fold_name_examples(spark):
    got = one_col(spark, [" Mélenchon ", "Annœullin", None], fold_name)
    assert got == ["MELENCHON", "ANNULLIN", None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=60))
def test_fold_name_matches_nfd_rule(spark, words):
    values = ODD_NAMES + words
    assert one_col(spark, values, fold_name) == [fold_py(v) for v in values]


def test_codes(spark):
    assert one_col(spark, [" 1001 ", "123456", "2A004"], lambda c: pad_code(remove_ws(c), 5)) == \
        ["01001", "123456", "2A004"]
    df = spark.createDataFrame([("59", "00001"), (" 59", "7"), ("2A", "004"), ("59", "000")], "d string, c string")
    got = [r[0] for r in df.select(ballot_code_geo(F.col("d"), F.col("c"))).collect()]
    assert got == ["59001", "59007", "2A004", "59000"]


def test_strip_and_slug(spark):
    assert one_col(spark, ["  a b\t", None], strip_ws) == ["a b", None]
    assert one_col(spark, ["Vols de véhicules", " __A--b__ ", "Vols à la tire"], slugify) == \
        ["vols_de_v_hicules", "a_b", "vols_la_tire"]


def test_population_parse(spark):
    vals = ["1 234", "1 234", "-12.9", "12,5", "1d", None, "1590.0", "n.d.", ""]
    assert one_col(spark, vals, local_population) == [1234, 1234, -12, None, None, None, 1590, None, None]


def test_rate_examples(spark):
    df = spark.createDataFrame([(1, 800, 100.0), (183, 4440, 1000.0), (1, 0, 100.0), (None, 5, 100.0)],
                               "n long, d long, p double")
    got = [r[0] for r in df.select(rate(F.col("n"), F.col("d"), 100.0)).collect()]
    assert got[0] == 0.12 and got[2] is None and got[3] is None
    got = df.select(rate(F.col("n"), F.col("d"), 1000.0)).collect()[1][0]
    assert got == 41.22


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_rate_rounds_like_numpy(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rate(F.col("n"), F.col("d"))).collect()]
    want = [float(np.round(n / d * 100, 2)) for n, d in pairs]
    assert got == want


def test_argmax_and_encoding(spark):
    df = spark.createDataFrame([(40.0, 0.0, 20.0, 40.0), (None, None, None, None), (1.0, 2.0, 2.0, 0.0)],
                               "c double, dv double, dr double, g double")
    winner = argmax_label({"CENTRE": F.col("c"), "DIVERS": F.col("dv"), "DROITE": F.col("dr"),
                           "GAUCHE": F.col("g")})
    assert [r[0] for r in df.select(winner).collect()] == ["CENTRE", "CENTRE", "DIVERS"]
    assert one_col(spark, ["GAUCHE", "CENTRE", "DROITE", "DIVERS", "ABSENT"], encode_bloc) == [0, 1, 2, 3, None]
