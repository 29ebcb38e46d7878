"""Neighbour search and embedding groups against exhaustive comparison."""

import numpy as np
from pyspark.sql import functions as F

from urnestat.llm import embedding_groups, neighbours

SCHEMA = "vec_id long, vector array<float>, score string"
ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]


def table(spark, lengths=False):
    """Vectors around a few centres, some exact copies, and ones that have no direction."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    data = centres[rng.integers(0, 12, 1500)] + 0.3 * rng.standard_normal((1500, 16))
    data[:300] = rng.standard_normal((300, 16))
    data[700:760] = data[700]
    if lengths:
        data *= rng.uniform(0.2, 3, (1500, 1))
    data = data.astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)] + [(2000 + i * 20, v, None) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows + [(None, data[0].tolist(), "x")], SCHEMA), data.astype(float)


def test_neighbours(spark):
    rows, data = table(spark, lengths=True)
    found = neighbours.nearest(rows, rows.where("vec_id % 20 = 0"), 10).toPandas()
    assert sorted(found["query_id"].unique()) == list(range(0, 1500, 20))
    hits = 0
    for q, near in found.groupby("query_id"):
        near = near.sort_values("rank")
        score = (data * data[q]).sum(axis=1)
        assert list(near["rank"]) == list(range(1, 11)) and q not in set(near["vec_id"])
        assert np.allclose(near["score"], score[near["vec_id"]], rtol=0, atol=1e-12)
        pairs = list(zip(-near["score"], near["vec_id"]))
        assert pairs == sorted(pairs)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -score))[:10]) & set(near["vec_id"]))
    assert hits >= 0.9 * 750


def test_a_small_table_is_returned_whole(spark):
    """Fewer candidates than asked for: every query gets them all."""
    rng = np.random.default_rng(7)
    rows = [(i, (d + rng.standard_normal(d)).tolist(), "x") for d in range(1, 60) for i in range(20 * 1000 * d, 20 * 1000 * d + 20 * (7 + d % 13), 20)]
    table = spark.createDataFrame(rows, SCHEMA)
    others = {}
    for _, v, _ in rows:
        others[len(v)] = others.get(len(v), -1) + 1
    found = {r["query_id"]: r["count"] for r in neighbours.nearest(table, table).groupBy("query_id").count().collect()}
    assert found == {i: others[len(v)] for i, v, _ in rows}


def test_embedding_groups(spark, monkeypatch):
    rows, data = table(spark)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    linked = data @ data.T >= embedding_groups.LEAST_COSINE
    root = np.arange(1500)
    while True:
        low = np.where(linked, root, 1500).min(axis=1)
        if (low == root).all():
            break
        root = low
    for block in (embedding_groups.BLOCK_ROWS, 40):  # once with buckets cut into blocks
        monkeypatch.setattr(embedding_groups, "BLOCK_ROWS", block)
        found = embedding_groups.near_duplicate_vectors(rows).toPandas()
        assert len(found) == 1500 + len(ODD) + 1
        some = found[found["vec_id"] < 1500].sort_values("vec_id")
        links = some["n_links"].to_numpy()
        assert (links <= linked.sum(axis=1) - 1).all() and links.sum() >= 0.98 * (linked.sum() - 1500)
        assert (some["component_id"].to_numpy() == root).mean() > 0.98
        assert (some["kept"] == (some["vec_id"] == some["component_id"])).all()
        odd = found[found["vec_id"] >= 2000]
        assert (odd["n_links"] == 0).all() and odd["kept"].all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest(none, none).count() == 0
    assert embedding_groups.near_duplicate_vectors(none).count() == 0
