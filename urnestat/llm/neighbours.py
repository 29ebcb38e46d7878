"""Approximate nearest neighbours by inner product with forests of hash prefixes.

The rows are dealt into shards of bounded size. In a shard each tree is a sorted array of
long hash strings, one bit per random hyperplane. A query descends to its longest match in
every tree, then ascends in all trees at once, to shorter and shorter common prefixes, until
it has met enough candidates. These are scored exactly. How many are enough is measured in
each shard: some of its queries are searched exhaustively, and the number is set so that
their true neighbours are met.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnestat.llm.vectors import matrix, usable
from urnestat.sources.tables import Tables

NEAREST = 20
TREES = 24
BITS = 24
SHARD_ROWS = 8192
QUERY_BLOCK = 8192
MEASURED_QUERIES = 48
RECALL = 0.97
SEED = 5


def _hashes(rows: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Hash strings as numbers, first bit highest: one row per tree."""
    bits = (rows @ planes).reshape(len(rows), TREES, BITS) >= 0
    return (bits @ (1 << np.arange(BITS - 1, -1, -1))).T


class Forest:
    """The trees of one shard. Rows get one more coordinate that levels their lengths, so
    that a small angle means a large inner product."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows.astype(np.float32)
        lengths = (rows * rows).sum(axis=1)
        self.scale = max(np.sqrt(lengths.max()), 1e-300)
        rest = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        self.planes = np.random.default_rng(SEED).standard_normal((rows.shape[1] + 1, TREES * BITS))
        keys = _hashes(np.column_stack([rows, rest]) / self.scale, self.planes)
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.keys = np.take_along_axis(keys, self.order, axis=1)
        self.place = np.argsort(self.order, axis=1)

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows sharing a query's first ``level`` bits lie: (level, tree, query)."""
        keys = _hashes(np.column_stack([queries, np.zeros(len(queries))]), self.planes)
        first = np.empty((BITS + 1, TREES, len(queries)), np.int32)
        last = np.empty_like(first)
        for level in range(BITS + 1):
            low = keys >> (BITS - level) << (BITS - level)
            for t in range(TREES):
                first[level, t] = np.searchsorted(self.keys[t], low[t])
                last[level, t] = np.searchsorted(self.keys[t], low[t] + (1 << (BITS - level)))
        return first, last

    def enough(self, queries: np.ndarray, first: np.ndarray, last: np.ndarray, k: int) -> int:
        """Matches, summed over the trees, after which most true neighbours are met."""
        met = (last - first).sum(axis=1)
        needed = []
        for q in np.linspace(0, len(queries) - 1, min(MEASURED_QUERIES, len(queries))).astype(int):
            best = np.argsort(-(self.rows @ queries[q].astype(np.float32)), kind="stable")[:k]
            place = self.place[:, best]
            inside = ((place >= first[:, :, q, None]) & (place < last[:, :, q, None])).any(axis=1)
            deepest = inside.cumsum(axis=0).argmax(axis=0)
            needed.extend(met[deepest, q])
        return int(np.quantile(needed, RECALL, method="higher"))

    def _met(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The different rows in one range of each tree."""
        found = np.zeros(len(self.rows), bool)
        for tree, low, high in zip(self.order, first, last):
            found[tree[low:high]] = True
        return np.flatnonzero(found)

    def search(self, queries: np.ndarray, k: int):
        """Yields each query's candidates: row numbers of at least the ``k`` best met."""
        first, last = self.ranges(queries)
        met = (last - first).sum(axis=1)
        goal = max(self.enough(queries, first, last, k), k)
        levels = BITS - (met[::-1] >= min(goal, met[0].min())).argmax(axis=0)
        for q, level in enumerate(levels):
            found = self._met(first[level, :, q], last[level, :, q])
            # One row may have been met in many trees.
            while len(found) < min(k, len(self.rows)):
                level -= 1
                found = self._met(first[level, :, q], last[level, :, q])
            if len(found) > 4 * k:
                near = self.rows[found] @ queries[q].astype(np.float32)
                least = np.partition(near, -k - 1)[-k - 1]
                # Single precision only sorts out rows that are clearly worse.
                found = found[near >= least - 1e-5 * self.scale * np.sqrt((queries[q] ** 2).sum())]
            yield found


def _search_shard(k: int):
    def searched(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        if len(rows) and len(queries):
            ids, data = rows["vec_id"].to_numpy(), matrix(rows["vector"])
            asked, wanted = queries["vec_id"].to_numpy(), matrix(queries["vector"])
            # One more than asked for, as a query may find itself.
            for q, near in enumerate(Forest(data).search(wanted, k + 1)):
                near = near[ids[near] != asked[q]]
                score = (data[near] * wanted[q]).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found["query_id"].append(np.full(len(best), asked[q]))
                found["vec_id"].append(ids[near][best])
                found["score"].append(score[best])
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in found.items()})

    return searched


def nearest(rows: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each of ``queries(vec_id, vector)`` the ``k``
    rows of ``rows(vec_id, vector)`` with the largest inner product among those met, nearest
    first, ties to the smaller id, never the query's own id.

    Vectors that are null, empty, zero or not finite, and rows without an id, take no part.
    Vectors are compared with those of their own length. Blocks of queries meet every shard,
    so no task holds more than one shard and one block.
    """
    rows, queries = (t.select("vec_id", "vector").where(usable("vector") & F.col("vec_id").isNotNull())
                     .withColumn("dims", F.size("vector")) for t in (rows, queries))
    shards = 1 + rows.count() // SHARD_ROWS
    blocks = 1 + queries.count() // QUERY_BLOCK
    all_numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    data = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("block", all_numbers(blocks))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
             .withColumn("shard", all_numbers(shards)))
    keys = ["dims", "shard", "block"]
    found = (data.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInPandas(_search_shard(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    rows = Tables(spark, root).read("embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(rows, rows.where("vec_id % 20 = 0"))
