"""Exact quantiles of groups of any size.

Equal values are counted first. The counts are range-partitioned by group and value, and the
sum per partition tells which partitions hold the wanted positions; only those are searched.
So neither a task nor a buffer ever holds all values of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urnestat.session import materialize


def value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(group, value, n, part)``: how often each group has each value, null included.

    ``group`` is a struct of the keys, and ``part`` rises with group and value. The counts are
    written, so that ``rows`` are computed once for all that is derived from them.
    """
    counts = rows.groupBy(F.struct(*keys).alias("group"), F.col(value).cast("double").alias("value")).agg(F.count("*").alias("n"))
    return materialize(counts.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()))


def quantiles(counts: DataFrame, shares: Sequence[float]) -> DataFrame:
    """``(group, quantiles)`` of ``value_counts``: for each share p the value at position
    p x (n - 1) of the group's n sorted values, interpolated between its neighbours. Nulls are
    left out, and so are groups without values."""
    counts = counts.where("value is not null")
    by_part = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = (counts.groupBy("group", "part").agg(F.sum("n").alias("rows"))
             .withColumn("end", F.sum("rows").over(by_part))
             .withColumn("last", F.sum("rows").over(Window.partitionBy("group")) - 1)
             .select("group", "part", "rows", "end", F.posexplode(F.array(*[F.col("last") * float(p) for p in shares])).alias("nth", "position"))
             .select("*", F.explode(F.array(F.floor("position"), F.ceil("position"))).alias("at"))
             .where("at < end and at >= end - rows").distinct())
    wanted = parts.select(F.col("group").alias("in_group"), F.col("part").alias("in_part"), "nth", "position", "at",
                          (F.col("at") - F.col("end") + F.col("rows")).alias("place"))
    here = F.col("group").eqNullSafe(F.col("in_group")) & (F.col("part") == F.col("in_part"))
    running = Window.partitionBy("group", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    found = (counts.join(wanted, here, "left_semi").withColumn("upto", F.sum("n").over(running))
             .join(wanted, here).where("place < upto and place >= upto - n"))
    # The nearer neighbour weighs more; a whole position has one neighbour only.
    weight = F.when(F.col("position") == F.col("at"), 1.0).otherwise(1 - F.abs(F.col("position") - F.col("at")))
    each = found.groupBy("group", "nth").agg(F.sum(F.col("value") * weight).alias("quantile"))
    return each.groupBy("group").agg(F.transform(F.array_sort(F.collect_list(F.struct("nth", "quantile"))),
                                                 lambda q: q["quantile"]).alias("quantiles"))


def with_quantiles(groups: DataFrame, counts: DataFrame, shares: Sequence[float]) -> DataFrame:
    """``groups(group, ...)`` with the ``quantiles`` of each; null where it has no values."""
    found = quantiles(counts, shares).withColumnRenamed("group", "of_group")
    return groups.join(found, F.col("group").eqNullSafe(F.col("of_group")), "left").drop("of_group")


def distribution_distance(rows: DataFrame, key: str, value: str, side: str) -> DataFrame:
    """``(key, distance)``: the largest difference, over all numbers x, between the share of
    values up to x where the boolean ``side`` is true and where it is false. Nulls are left
    out; the distance is null when either side has no values."""
    sides = {"a": F.count_if(F.col(side)), "b": F.count_if(~F.col(side))}
    counts = (rows.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("key"), F.col(value).alias("value"))
              .agg(*[n.alias(s) for s, n in sides.items()]))
    counts = materialize(counts.repartitionByRange("key", "value").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (counts.groupBy("key", "part").agg(*[F.sum(s).alias(s) for s in sides])
             .select(F.col("key").alias("of_key"), F.col("part").alias("of_part"),
                     *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides],
                     *[F.sum(s).over(Window.partitionBy("key")).alias(f"{s}_all") for s in sides]))
    running = Window.partitionBy("key", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda s: F.try_divide(F.col(f"{s}_before") + F.sum(s).over(running), F.col(f"{s}_all"))
    here = F.col("key").eqNullSafe(F.col("of_key")) & (F.col("part") == F.col("of_part"))
    return (counts.join(parts, here).select("key", F.abs(share("a") - share("b")).alias("distance"))
            .groupBy(F.col("key").alias(key)).agg(F.max("distance").alias("distance")))
