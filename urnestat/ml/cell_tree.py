"""A tree of cells over vectors, for searches that cost the same in a table of any size.

A cell with too many rows is split among some of its own rows, the pivots: every row goes to
the nearest one's cell. That repeats level by level until every cell is small. A search walks
down with a fixed number of cells, always the nearest ones, so it meets a bounded number of
rows. Cells and their pivots are tables that are joined by cell, not values in the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urnestat.operators.rows import top_k
from urnestat.session import materialize

CELL_ROWS = 256
PIVOTS = 16
# Cells that a search keeps on its way down.
WIDTH = 24
# Split cells whose pivots (some KB each) are sent to every task; more are joined by shuffle.
BROADCAST_CELLS = 2048
SEED = 42


def _distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, d: total + d)


@dataclass
class CellTree:
    """``rows`` with the small ``cell`` that each belongs to, and per level the split cells."""
    rows: DataFrame
    levels: list[DataFrame]

    @classmethod
    def build(cls, rows: DataFrame, vector: str, cell_rows: int = CELL_ROWS) -> "CellTree":
        """Vectors of the same length without nulls; no more than ``PIVOTS`` / 2 equal ones."""
        left, done, levels = materialize(rows.withColumn("cell", F.lit(0).cast("long"))), [], []
        while True:
            full = materialize(left.groupBy("cell").count().where(F.col("count") > cell_rows).select("cell"))
            n_full = full.count()
            sent = full if n_full > BROADCAST_CELLS else F.broadcast(full)
            done.append(left.join(sent, "cell", "left_anti"))
            if not n_full:
                break
            left = left.join(sent, "cell")
            order = [F.xxhash64(F.lit(SEED), vector), F.col(vector)]
            pivots = top_k(left.select("cell", vector), ["cell"], order, PIVOTS, "nth")
            # Each split cell has its children in one row.
            child = F.struct((F.col("cell") * PIVOTS + F.col("nth")).alias("cell"), F.col(vector).alias("pivot"))
            split = materialize(pivots.groupBy("cell").agg(F.collect_list(child).alias("children")))
            split = split if n_full > BROADCAST_CELLS else F.broadcast(split)
            levels.append(split)
            near = F.array_min(F.transform("children", lambda c: F.struct(_distance(F.col(vector), c["pivot"]), c["cell"])))
            left = materialize(left.join(split, "cell").withColumn("cell", near["cell"]).drop("children"))
        small = done[0]
        for part in done[1:]:
            small = small.unionByName(part)
        return cls(small, levels)

    def nearest_cells(self, points: DataFrame, key: str, vector: str, width: int = WIDTH) -> DataFrame:
        """``points(key, vector)`` once for each of the small cells to search, at most ``width``."""
        start = F.array(F.struct(F.lit(0.0).alias("d"), F.lit(0).cast("long").alias("cell")))
        # Dealt out once: the levels' joins and groups by key keep the points where they are.
        beams = points.select(key, vector, start.alias("near")).repartition(key)
        for split in self.levels:
            met = beams.select(key, vector, F.inline("near")).join(split, "cell", "left")
            # A cell that isn't split stays as it is.
            below = F.when(F.col("children").isNull(), F.array(F.struct("d", "cell"))).otherwise(
                F.transform("children", lambda c: F.struct(_distance(F.col(vector), c["pivot"]).alias("d"), c["cell"].alias("cell"))))
            beams = (met.withColumn("below", below).groupBy(key).agg(F.first(vector).alias(vector), F.flatten(F.collect_list("below")).alias("near"))
                     .withColumn("near", F.slice(F.array_sort("near"), 1, width)))
        return beams.select(key, vector, F.inline("near")).drop("d")
