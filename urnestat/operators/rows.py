"""Row-level operators: repeated-line removal, keep-first, top-k and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_repeated_lines(df: DataFrame, position: str = "row_idx") -> DataFrame:
    """A line equal to an earlier one in every column except ``position`` counts once.

    One aggregate keyed by the whole line; the earliest position is kept. The key is
    the full row, so no value can concentrate the work on one task, and the partial
    aggregation removes most repeats before the shuffle.
    """
    others = [c for c in df.columns if c != position]
    return (df.groupBy(*others).agg(F.min(position).alias(position))
              .select(*df.columns))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key under an explicit order (``min_by`` over an ordering struct).

    Written as an aggregate rather than ``row_number`` so that a hot key is reduced
    map-side instead of being sorted in one task.
    """
    values = [c for c in df.columns if c not in keys]
    order = F.struct(*order_by)
    best = F.min_by(F.struct(*[F.col(c) for c in values]), order)
    return (df.groupBy(*keys).agg(best.alias("_row"))
              .select(*keys, *[F.col("_row").getField(c).alias(c) for c in values]))


def nulls_last_key(col: Column, descending: bool = False) -> list[Column]:
    """Ordering fields for a struct key: nulls after every value."""
    return [col.isNull(), -col if descending else col]


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str = "rang") -> DataFrame:
    """The first ``k`` rows per group with a gap-free, tie-free rank from 1.

    ``row_number() <= k`` lets Spark insert a partial per-partition limit
    (WindowGroupLimit) before the shuffle, so only ``k`` rows per group and map task move.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
