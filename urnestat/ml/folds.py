"""Seeded stratified k-fold assignment without a per-label hot partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_folds(rows: DataFrame, label: str, k: int = 5, seed: int = 42,
                     buckets: int = 64) -> DataFrame:
    """Add ``fold`` in ``0..k-1`` so that, per label, fold sizes differ by at most one.

    Each row gets a seeded hash; rows are numbered inside (label, hash bucket) and the
    bucket's offset (from a labels x buckets count table) turns that into a position
    within the label, so no label is ever sorted in a single task. ``fold = position
    mod k`` over a hash-shuffled order is the stratified shuffle.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    df = rows.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    order = [F.col("_h")] + [F.col(c) for c in rows.columns]
    df = df.withColumn("_rn", F.row_number().over(Window.partitionBy(label, "_b").orderBy(*order)))
    counts = df.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    df = df.join(offsets.select(label, "_b", "_off"), [label, "_b"])
    fold = F.pmod(F.col("_off") + F.col("_rn") - 1, F.lit(k)).cast("int")
    return df.withColumn("fold", fold).drop("_h", "_b", "_rn", "_off")
