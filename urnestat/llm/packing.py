"""Length buckets with least padding, and batches of a fixed token budget inside them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnestat.session import materialize
from urnestat.sources.tables import Tables

BUCKETS = 16
TOKEN_BUDGET = 65_536
# Batches that are cut from one window; each window leaves one batch partly filled.
BATCHES_PER_WINDOW = 64

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def padded_width(length):
    """A length rounded up to its eight leading bits: exact up to 256, then within 0.8 %.
    It bounds the histogram to 128 entries for each doubling of the longest text."""
    step = F.expr(f"shiftleft(1L, greatest(0, int(floor(log2(greatest({length}, 1)))) - 7))")
    return F.greatest(F.lit(1), F.ceil(F.col(length) / step) * step).cast("long")


def bucket_boundaries(widths: list[int], counts: list[int], buckets: int = BUCKETS) -> list[int]:
    """The upper bounds of at most ``buckets`` buckets over a histogram that minimise the
    total padding, by dynamic programming over the widths in ascending order."""
    if not widths:
        return []
    w, n = np.array(widths, float), np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    cost = np.where(np.arange(len(w) + 1) == 0, 0.0, np.inf)
    cuts = []
    for _ in range(min(buckets, len(w))):
        # Padded tokens if the last bucket starts after width i and ends with width k.
        best, cut = np.zeros(len(w) + 1), np.zeros(len(w) + 1, int)
        for k in range(1, len(w) + 1):
            total = cost[:k] + w[k - 1] * (n[k] - n[:k])
            cut[k] = total.argmin()
            best[k] = total[cut[k]]
        cost = best
        cuts.append(cut)
    bounds, k = [], len(w)
    for cut in reversed(cuts):
        if k:
            bounds.append(int(w[k - 1]))
            k = cut[k]
    return bounds[::-1]


def pack(docs: DataFrame, length: str = "n_tokens", key: str = "doc_id", buckets: int = BUCKETS,
         token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """Every row of ``docs`` with its bucket and its place in a batch.

    Adds ``bucket_tokens`` (the padded length), ``batch_id`` and ``slot`` (from 1), replacing
    columns of those names. The padded size of a batch stays within ``token_budget``; a text
    longer than that has a batch of its own. Null lengths count as 0, repeated rows are
    packed as often as they occur, and an empty table gives no batches.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns
                                  if c not in ("bucket_tokens", "batch_id", "slot")]).alias("doc"),
                       F.coalesce(F.col(length), F.lit(0)).alias("length"),
                       F.xxhash64(key, length).alias("place"))
    rows = rows.withColumn("width", padded_width("length"))
    histogram = rows.groupBy("width").count().orderBy("width").collect()
    bounds = bucket_boundaries([h["width"] for h in histogram], [h["count"] for h in histogram], buckets)
    bucket, windows = F.lit(None).cast("long"), F.lit(1)
    for bound, below in reversed(list(zip(bounds, [0, *bounds]))):
        size = sum(h["count"] for h in histogram if below < h["width"] <= bound)
        inside = F.col("width") <= bound
        bucket = F.when(inside, F.lit(bound)).otherwise(bucket)
        per_window = BATCHES_PER_WINDOW * max(1, token_budget // bound)
        windows = F.when(inside, F.lit(1 + size // per_window)).otherwise(windows)
    rows = (rows.withColumn("bucket_tokens", bucket.cast("long"))
            .withColumn("window", F.pmod("place", windows)))
    nth = F.row_number().over(Window.partitionBy("bucket_tokens", "window").orderBy("place")) - 1
    capacity = F.expr(f"greatest(1, {token_budget} div bucket_tokens)")
    return (rows.withColumn("nth", nth)
            .select("doc.*", "bucket_tokens",
                    F.concat_ws("-", "bucket_tokens", "window", F.floor(F.col("nth") / capacity)).alias("batch_id"),
                    (F.col("nth") % capacity + 1).cast("int").alias("slot")))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Whole documents with their word counts (``n_tokens``), packed into batches."""
    return pack(docs.withColumn("n_tokens", word_count()))


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The batch of every document, by word count."""
    docs = Tables(spark, root).read("documents")
    return pack(materialize(docs.select("doc_id", word_count().alias("n_tokens"))))
