"""Near-duplicate embeddings: random-hyperplane sign hashing, exact cosines, components."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.llm.components import connected_components, smallest_reachable
from urnestat.llm.vectors import matrix, unit, usable
from urnestat.session import materialize
from urnestat.sources.tables import Tables

LEAST_COSINE = 0.9
# Share of the pairs just at the least cosine that meet in some table.
RECALL = 0.995
# Vectors that share a signature on average, if spread evenly.
BUCKET_ROWS = 200
# Fuller buckets are compared in blocks of this many vectors.
BLOCK_ROWS = 2048
ROWS_AT_ONCE = 128
SEED = 11


def table_sizes(n: int) -> tuple[int, int]:
    """Bits per signature, growing with the logarithm of ``n``, and the number of tables in
    which a pair at the least cosine meets with the wanted probability."""
    bits = max(4, round(math.log2(max(n, 1) / BUCKET_ROWS + 1)))
    same = (1 - math.acos(LEAST_COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - same))


def _signatures(bits: int, tables: int):
    @F.pandas_udf("array<long>")
    def signed(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        sizes = vectors.map(len).to_numpy()
        for dims in np.unique(sizes):
            at = np.flatnonzero(sizes == dims)
            planes = np.random.default_rng([SEED, int(dims)]).standard_normal((dims, bits * tables))
            sides = (unit(matrix(vectors.iloc[at])) @ planes >= 0).reshape(len(at), tables, bits)
            for k, code in zip(at, sides @ (1 << np.arange(bits))):
                out.iloc[k] = code
        return out

    return signed


def _compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links of one bucket, or of two blocks of it: for each vector how many others it links
    to that no earlier table has brought together, and the smallest one reachable here."""
    table, one, other = key[1], key[3], key[4]
    rows = rows.sort_values("vec_id")
    ids, copies = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    data, signs = unit(matrix(rows["vector"])), np.stack(rows["signs"].to_numpy())[:, :table]
    block = rows["block"].to_numpy()
    links = np.zeros(len(ids), np.int64)
    left, right = [], []
    for start in range(0, len(ids), ROWS_AT_ONCE):
        i, j = np.nonzero(data[start:start + ROWS_AT_ONCE] @ data[start:].T >= LEAST_COSINE)
        i, j = (i + start)[i < j], (j + start)[i < j]
        new = ~(signs[i] == signs[j]).any(axis=1)
        if one != other:
            new &= block[i] != block[j]
        i, j = i[new], j[new]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        left.append(i)
        right.append(j)
    root = smallest_reachable(len(ids), np.concatenate(left), np.concatenate(right))
    met = links > 0
    return pd.DataFrame({"vec_id": ids[met], "links": links[met], "root": ids[root[met]]})


def near_duplicate_vectors(rows: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row of ``rows(vec_id, vector)``.

    Vectors link at a cosine of at least ``LEAST_COSINE``, checked in double precision.
    n_links counts the other rows linked directly, component_id is the smallest vec_id
    reachable. Equal vectors are compared once and counted by their number, so copies cost
    nothing. Null, empty, zero and non-finite vectors link with nothing; vectors of different
    lengths don't link; rows without an id are returned with no links.
    """
    rows = rows.select("vec_id", "vector")
    ok = usable("vector") & F.col("vec_id").isNotNull()
    classes = materialize(rows.where(ok).groupBy("vector")
                          .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")))
    bits, tables = table_sizes(classes.count())
    signed = materialize(classes.select(F.col("class_id").alias("vec_id"), "copies", "vector",
                                        F.size("vector").alias("dims"), _signatures(bits, tables)("vector").alias("signs")))
    placed = signed.select("*", F.posexplode("signs").alias("table", "sign"))
    keys = ["dims", "table", "sign"]
    full = (placed.groupBy(*keys).count().where(F.col("count") > BLOCK_ROWS)
            .select(*keys, F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")))
    # Every two blocks of a full bucket meet in a group of their own.
    placed = (placed.join(full, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("one", F.least("block", "with")).withColumn("other", F.greatest("block", "with")))
    found = materialize(placed.groupBy(*keys, "one", "other").applyInPandas(_compare, "vec_id long, links long, root long"))
    groups = connected_components(found.select(F.col("root").alias("a"), F.col("vec_id").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (classes.join(links.withColumnRenamed("vec_id", "class_id"), "class_id", "left")
               .join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
               .select(F.col("vector").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "class_id").alias("component_id")))
    return (rows.join(classes, ok & (F.col("vector") == F.col("class")), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicate_vectors(Tables(spark, root).read("embeddings")
                                  .select("vec_id", F.col("embedding").alias("vector")))
