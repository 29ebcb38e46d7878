"""Classification metrics from a predictions DataFrame (``actual``, ``predicted``).

Everything starts from the (actual, predicted) count table, which has at most
labels x labels rows, so the metrics never revisit the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(pred: DataFrame) -> DataFrame:
    return pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def _labels(counts: DataFrame):
    return counts.agg(F.array_sort(F.array_union(F.collect_set("actual"),
                                                 F.collect_set("predicted")))).scalar()


def confusion(pred: DataFrame) -> DataFrame:
    """Every (actual, predicted) pair of labels, zero cells included."""
    counts = pair_counts(pred)
    labels = _labels(counts)
    grid = (counts.limit(1).select(F.explode(labels).alias("actual"))
            .select("actual", F.explode(labels).alias("predicted")))
    return (grid.join(counts, ["actual", "predicted"], "left")
                .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def _per_label(counts: DataFrame) -> DataFrame:
    labels = _labels(counts)
    base = counts.limit(1).select(F.explode(labels).alias("label"))
    support = counts.groupBy(F.col("actual").alias("label")).agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("n_pred"))
    tp = counts.where(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("label"), F.col("n").alias("tp"))
    df = (base.join(support, "label", "left").join(predicted, "label", "left")
          .join(tp, "label", "left").fillna(0, ["support", "n_pred", "tp"]))
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    df = df.withColumn("precision", p).withColumn("recall", r)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return df.withColumn("f1", f1).withColumn("support", F.col("support").cast("bigint"))


def class_report(pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per label, then macro and weighted averages."""
    per = _per_label(pair_counts(pred))
    total = F.sum("support")
    avgs = per.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), total).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), total).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), total).alias("wf"),
        total.cast("bigint").alias("n"))
    extra = avgs.select(F.inline(F.array(
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                 F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").alias("support")))))
    return per.select("label", "precision", "recall", "f1", "support").unionByName(extra)


def scores(pred: DataFrame) -> DataFrame:
    """One row: accuracy and support-weighted F1."""
    per = _per_label(pair_counts(pred))
    f1w = per.agg(F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1_weighted"))
    acc = pred.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
    return acc.select("accuracy", f1w.scalar().alias("f1_weighted"))
