"""Manifests against a plain recursive version."""

import hashlib

import pytest
from pyspark.sql import functions as F

from urnestat.llm.merkle import FIELDS, folded, leaf_digest, manifest, proof_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, top string, left string, row string, _tree int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS])


def plain_tree(nodes):
    """The root, and every node's siblings level by level."""
    level, proofs = [(n, [i]) for i, n in enumerate(nodes)], [[] for _ in nodes]
    while len(level) > 1:
        above = []
        for k in range(0, len(level), 3):
            run = level[k:k + 3]
            for j, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf] += [d for i, (d, _) in enumerate(run) if i != j]
            above.append((sha(*[d for d, _ in run]), sum((leaves for _, leaves in run), [])))
        level = above
    return level[0][0], proofs


def plain_manifest(rows):
    first_null = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    sources = sorted({r["source"] for r in rows}, key=first_null)
    leaves = {s: sorted((first_null(r["doc_id"]), plain_leaf(r)) for r in rows if r["source"] == s) for s in sources}
    trees = {s: plain_tree([leaf for _, leaf in leaves[s]]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    return sorted((leaf, trees[s][0], root, sha(*own, *top)) for s, top in zip(sources, above)
                  for (_, leaf), own in zip(leaves[s], trees[s][1]))


def documents(sizes):
    return [(i if i % 9 else None, source, "en", i, None if i % 5 == 0 else f"é{i}\n", "x", "x", "x", 1)
            for source, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("levels", [1, 2, 7])  # blocks of 3 and 9 documents, and all in one
def test_roots_and_proofs(spark, levels):
    rows = documents({"b": 40, None: 28, "a": 27, "é": 3, "one": 1, "": 2}) + [(5, "a", None, None, "twice", *["x"] * 3, 1)] * 3
    table = spark.createDataFrame(rows, SCHEMA)
    found = manifest(table.withColumn("leaf", leaf_digest()), levels)
    plain = [r.asDict() for r in table.collect()]
    assert sorted(map(tuple, found.select("leaf", "subroot", "root", proof_digest()).collect())) == plain_manifest(plain)
    assert found.where(folded("leaf") != F.col("root")).count() == 0


def test_changed_documents_are_found(spark):
    table = spark.createDataFrame(documents({"a": 20, "b": 5}), SCHEMA)
    changed = F.when(F.col("n_chars") == 7, F.lit("other")).otherwise(F.col("text"))
    leaves = table.select("source", "doc_id", "n_chars", leaf_digest().alias("leaf"), leaf_digest(text=changed).alias("delivered"))
    false = manifest(leaves).where(folded("delivered") != F.col("root")).collect()
    assert [r["n_chars"] for r in false] == [7]


def test_no_documents(spark):
    assert manifest(spark.createDataFrame([], SCHEMA).withColumn("leaf", leaf_digest())).count() == 0
