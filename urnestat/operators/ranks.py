"""Positions in sorted groups, without a group ever meeting in one task.

Rows are range-partitioned by group and order, so a large group spreads over many
partitions; only one count per group and partition is summed up to number them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urnestat.session import materialize

# monotonically_increasing_id counts a partition's rows in the lower 33 bits.
PLACE_BITS = 33


def numbered(rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """``rows`` with each row's position in its group, from 0, as the column ``name``.

    Nulls come first and a null key is a group of its own. Rows that are equal in ``order``
    are numbered in any order, and keep it when a lost task is run again.
    """
    # The tie-breaker spreads equal rows too.
    packed = materialize(rows.select(F.struct(*rows.columns).alias("row"), F.monotonically_increasing_id().alias("tie")))
    group, by = F.struct(*[F.col("row")[k] for k in keys]), [F.col("row")[c] for c in [*keys, *order]] + [F.col("tie")]
    placed = materialize(packed.repartitionByRange(*by).sortWithinPartitions(*by)
                         .select("row", F.monotonically_increasing_id().alias("at")))
    starts = (placed.groupBy(group.alias("group"), F.shiftright("at", PLACE_BITS).alias("part"))
              .agg(F.min("at").alias("first"), F.count("*").alias("n")))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("group", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    here = group.eqNullSafe(F.col("group")) & (F.shiftright("at", PLACE_BITS) == F.col("part"))
    return placed.join(starts, here).select("row.*", (F.col("at") + F.col("shift")).alias(name))
