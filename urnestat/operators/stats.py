"""Aggregate statistics: summaries, shares, exact and approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnestat.operators.quantiles import value_counts, with_quantiles

# Relative-rank accuracy of approximate quantiles: rank error <= n / accuracy.
APPROX_ACCURACY = 10_000


def summarize(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Count of non-null values, min, max, exact median, mean and sum per group, all from one
    count of equal values."""
    counts, v = value_counts(df, by, value), F.col("value")
    n, total = F.coalesce(F.sum(F.when(v.isNotNull(), F.col("n"))), F.lit(0)), F.sum(v * F.col("n"))
    groups = counts.groupBy("group").agg(n.alias("n"), F.min("value").alias("min"), F.max("value").alias("max"),
                                         F.try_divide(total, n).alias("mean"), total.alias("total"))
    return with_quantiles(groups, counts, [0.5]).select("group.*", "n", "min", "max", F.col("quantiles")[0].alias("median"), "mean", "total")


def with_share(agg: DataFrame, count_col: str, share_col: str = "share",
               by: Sequence[str] = ()) -> DataFrame:
    """Add ``count / total count`` (per ``by`` group, or overall)."""
    if by:
        totals = agg.groupBy(*by).agg(F.sum(count_col).alias("_total"))
        out = agg.join(totals, list(by), "left")
    else:
        total = agg.agg(F.sum(count_col)).scalar()
        out = agg.withColumn("_total", total)
    return out.withColumn(share_col, F.try_divide(F.col(count_col).cast("double"),
                                                  F.col("_total"))).drop("_total")
