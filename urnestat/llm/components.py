"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnestat.session import materialize


def _ordered(links: DataFrame) -> DataFrame:
    return (links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where("a <> b").distinct())


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every end of ``links(a, b)``, component_id being the
    smallest id reachable.

    Large-star and small-star steps alternate until every component is a star around its
    smallest member. A step keeps at most one link per node and neighbourhood minimum, the
    minima are pre-aggregated before the shuffle, and each step is checkpointed, so neither
    a hub nor a lost executor is a problem. Links with a null end are ignored.
    """
    stars = materialize(_ordered(links))
    before = _state(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.least("a", "m").alias("a"), "b").distinct())
        roots = large.groupBy("b").agg(F.min("a").alias("m"))
        small = (large.join(roots, "b").where("a <> m").select("m", "a")
                 .unionByName(roots.select("m", F.col("b").alias("a"))))
        stars = materialize(_ordered(small.select(F.col("m").alias("a"), F.col("a").alias("b"))))
        after = _state(stars)
        if after == before:
            break
        before = after
    return (stars.select(F.col("b").alias("id"), F.col("a").alias("component_id"))
            .unionByName(stars.select(F.col("a").alias("id"), F.col("a").alias("component_id"))
                         .distinct()))


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked pairwise by ``i`` and ``j``, the smallest node reachable."""
    root = np.arange(n)
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, low[i])
        low = low[low]
        if np.array_equal(low, root):
            return root
        root = low
