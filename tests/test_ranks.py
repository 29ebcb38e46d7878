"""Positions in groups against a plain sort."""

import random

from urnestat.operators.ranks import numbered


def test_positions_in_groups(spark, many_partitions):
    rng = random.Random(3)
    rows = [(rng.choice([None, "a", "a", "a", "b"]), rng.choice([None, 1, 2, 3, 50]), i) for i in range(3000)]
    # One key and one value hold most rows, so that several partitions share a group.
    rows += [("a", 2, 7)] * 2000
    table = spark.createDataFrame(rows, "key string, value int, _group int").repartition(5)
    found = numbered(table, ["key"], ["value"]).collect()
    assert sorted(map(str, (tuple(r)[:3] for r in found))) == sorted(map(str, rows))
    for key in (None, "a", "b"):
        some = sorted((r["position"], r["value"]) for r in found if r["key"] == key)
        assert [p for p, _ in some] == list(range(len(some)))
        values = [v for _, v in some]
        assert values == sorted(values, key=lambda v: (v is not None, v))


def test_no_rows(spark):
    assert numbered(spark.createDataFrame([], "key string, value int"), ["key"], ["value"]).count() == 0
