"""Mixing sources to target weights, with exact quotas of blocks for every output shard.

Each source is cut into blocks of documents in hashed order. Blocks are taken until the
source's target is met, and a tree of multivariate hypergeometric draws splits them among
the output shards, as if all blocks had been shuffled and dealt out. Rows move only once,
to their shard, and are shuffled there.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnestat.llm.packing import word_count
from urnestat.session import materialize
from urnestat.sources.tables import Tables

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
# A source has this many blocks, and twice, four times ... as many while they are larger.
BLOCKS = 4096
WORDS_PER_BLOCK = 250_000
MOST_BLOCKS = 1 << 22
# A block with more than this part of its source is large: there are at most 15.
LARGE = 16
# Blocks on either side of the cut in hashed order that are chosen to meet the target.
LAST = 8
WORDS_PER_SHARD = 4_000_000
# Beyond this number the shards get larger instead.
MOST_SHARDS = 16_384
SEED = 17


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources(key, source, source_size)`` with each source's ``target``.

    In code point order, nulls last, the sources take the repeating ``weights``. Together
    they get ``share`` times all sizes; a target stops at ``most_repeats`` times its source's
    size and the excess goes to the others by weight, until none is above. Sources fill up
    in the order of size to weight. The level that is left for the others rises with every
    source that fills up and falls after that, so its maximum is the one that holds.
    """
    everything = Window.partitionBy()
    by_fill = Window.orderBy("fill", "key")
    after = by_fill.rowsBetween(0, Window.unboundedFollowing)
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(most_repeats)
    level = ((F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sources.withColumn("weight", weight).withColumn("most", most)
            .withColumn("fill", F.col("most") / F.col("weight"))
            .withColumn("budget", F.sum("source_size").over(everything) * float(share))
            .withColumn("level", level)
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
            .select("key", "source", "source_size", "target"))


def taken_blocks(blocks: DataFrame, targets: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``(key, block, repeats)``: how often the mix takes each block of
    ``blocks(key, block, words)``.

    Whole passes over a source come first, and then blocks in hashed order, until the target
    is met. A few blocks at the end of that and the largest ones of the source are left open:
    of these the choice is taken that comes nearest to the target.
    """
    source = Window.partitionBy("key")
    in_order = source.orderBy(F.xxhash64(F.lit(SEED), "key", "block"), "block").rowsBetween(Window.unboundedPreceding, 0)
    words, passes, rest, n = F.col("words"), F.col("passes"), F.col("rest"), F.col("n")
    small = (words > 0) & (words * LARGE <= F.col("source_size"))
    of_small = lambda value: F.when(small, value).otherwise(0)
    # A draw below the share of one more pass that the target allows: the usual fate of a block.
    drawn = (F.pmod(F.xxhash64(F.lit(SEED + 3), "key", "block"), F.lit(1 << 20)) / (1 << 20)) < F.try_divide(rest, F.col("source_size"))
    rows = (blocks.join(targets.select("key", "source_size", "target"), "key")
            .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("rest", F.col("target") - passes * F.col("source_size"))
            .withColumn("usual", passes + F.coalesce(drawn, F.lit(False)).cast("int"))
            # Large blocks count as taken, for now, as long as they fit; small ones get what is left.
            .withColumn("large", F.sum(F.when(small, 0).otherwise(words * F.col("usual"))).over(in_order))
            .withColumn("rest", F.col("target") - F.coalesce(F.max(F.when(F.col("large") <= F.col("target"), F.col("large"))).over(source), F.lit(0)))
            .withColumn("n", F.sum(of_small(words)).over(source))
            .withColumn("passes", F.when(n > 0, F.least(F.lit(most_repeats), F.floor(rest / n))).otherwise(0))
            .withColumn("fits", small & (passes < most_repeats) & (F.sum(of_small(words)).over(in_order) <= rest - passes * n))
            # Near either end of the order the choice reaches further to the other side.
            .withColumn("cut", F.greatest(F.lit(LAST), F.least(F.count_if("fits").over(source), F.count_if(small).over(source) - LAST)))
            .withColumn("before", F.col("cut") - F.sum(of_small(1)).over(in_order))
            .withColumn("open", (words > 0) & (~small | F.col("before").between(-LAST, LAST - 1)))
            .withColumn("repeats", F.when(F.col("open"), 0).when(small, F.least(F.lit(most_repeats), passes + (F.col("before") > 0).cast("int")))
                        .otherwise(F.col("usual")))
            .withColumn("missing", F.col("target") - F.sum(F.col("repeats") * words).over(source)))
    chosen = (rows.where("open").groupBy("key", "missing")
              .agg(F.array_sort(F.collect_list(F.struct((-words).alias("less"), "block"))).alias("open"))
              .select("key", "open", _nearest_choice(F.transform("open", lambda b: -b["less"]), F.round("missing").cast("long"),
                                                     F.lit(most_repeats)).alias("choice"))
              .select("key", F.posexplode("open").alias("nth", "of"), "choice")
              .select("key", "of.block", F.expr("int(shiftright(choice, 2 * nth) & 3)").alias("times")))
    return (rows.select("key", "block", "repeats").join(chosen, ["key", "block"], "left")
            .select("key", "block", F.coalesce("times", "repeats").cast("int").alias("repeats")))


def _nearest_choice(sizes: Column, wanted: Column, most: Column) -> Column:
    """How often to take each of at most 31 sizes so that their sum comes nearest to
    ``wanted``; two bits for each size, the first one lowest.

    Sums are built up size by size. Of those that agree but for a thousandth of ``wanted``
    one is kept, so there are never more than two thousand.
    """
    grid = F.greatest(F.lit(1), F.ceil(wanted / 1000)).cast("long")
    start = F.array(F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("choice")))

    def grown(sums: Column, size: Column) -> Column:
        more = F.flatten(F.transform(F.sequence(F.lit(0), most), lambda times: F.transform(sums, lambda s: F.struct(
            (s["sum"] + times * size["words"]).alias("sum"), (s["choice"] + times * size["unit"]).alias("choice")))))
        in_order = F.array(F.array_sort(F.filter(more, lambda s: s["sum"] <= 2 * wanted)))
        bucket = lambda s: F.floor(s["sum"] / grid)
        return F.transform(in_order, lambda all_sums: F.filter(
            all_sums, lambda s, i: (i == 0) | (bucket(s) > bucket(F.get(all_sums, i - 1)))))[0]

    each = F.transform(sizes, lambda words, i: F.struct(words.alias("words"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), 2 * i).alias("unit")))
    sums = F.aggregate(each, start, grown)
    return F.array_min(F.transform(sums, lambda s: F.struct(F.abs(s["sum"] - wanted).alias("off"), s["choice"].alias("choice"))))["choice"]


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) for each shard (row), their totals as even as possible."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(part, left, rng), split_quotas(quotas - part, shards - left, rng)])


def _shards_of_blocks(taken: DataFrame, shards: int) -> DataFrame:
    """``(key, block, shards)``: the output shard of every time that a block is taken."""
    copies = taken.where("repeats > 0").select("key", "block", F.explode(F.sequence(F.lit(1), "repeats")).alias("copy"))
    drawn = copies.withColumn("nth", F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.lit(SEED + 1), "key", "block", "copy"), "block", "copy")))
    sources = drawn.groupBy("key").count().orderBy("key").collect()
    # Only one count a source is planned here.
    plan = []
    if sources:
        dealt = split_quotas(np.array([s["count"] for s in sources]), shards, np.random.default_rng(SEED))
        last = dealt.cumsum(axis=0)
        plan = [{"key": s["key"], "shard": int(i), "first": int(last[i, k] - dealt[i, k] + 1), "last": int(last[i, k])}
                for k, s in enumerate(sources) for i in np.flatnonzero(dealt[:, k])]
    schema = "array<struct<key string, shard int, first int, last int>>"
    ranges = taken.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), schema)))
    places = ranges.select("key", "shard", F.explode(F.sequence("first", "last")).alias("nth"))
    return (drawn.join(places, ["key", "nth"]).groupBy("key", "block")
            .agg(F.sort_array(F.collect_list("shard")).alias("shards")))


def _marked(docs: DataFrame) -> DataFrame:
    """The documents with the key of their source, so that null is a source too, their
    smallest possible block in it and their size in words."""
    return docs.select(F.struct(*docs.columns).alias("doc"), "source",
                       F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
                       F.pmod(F.xxhash64(F.lit(SEED), "doc_id", F.length("text")), F.lit(MOST_BLOCKS)).alias("part"),
                       word_count().alias("size"))


def in_blocks(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``rows(key, part, ...)`` with their ``block``: as many parts as the source is large."""
    return rows.join(targets.select("key", "blocks"), "key").withColumn("block", F.col("part") % F.col("blocks")).drop("part", "blocks")


def draw(sizes: DataFrame, shards: int | None = None) -> tuple[DataFrame, DataFrame, int]:
    """The plan of a mix of ``sizes(key, source, part, size)``: targets ``(key, source,
    source_size, target, blocks)``, for each block that is taken ``(key, block, shards)``, and
    the number of shards."""
    parts = materialize(sizes.groupBy("key", "source", "part").agg(F.sum("size").alias("words")))
    doublings = F.ceil(F.log2(F.greatest(F.lit(1.0), F.col("source_size") / (BLOCKS * WORDS_PER_BLOCK))))
    targets = materialize(source_targets(parts.groupBy("key", "source").agg(F.sum("words").alias("source_size")))
                          .withColumn("blocks", F.least(F.lit(MOST_BLOCKS), F.pow(F.lit(2.0), doublings) * BLOCKS).cast("long")))
    if shards is None:
        words = targets.agg(F.sum("target")).first()[0] or 0
        shards = min(MOST_SHARDS, 1 + int(words // WORDS_PER_SHARD))
    blocks = in_blocks(parts.select("key", "part", "words"), targets).groupBy("key", "block").agg(F.sum("words").alias("words"))
    taken = materialize(taken_blocks(blocks, targets))
    return targets, _shards_of_blocks(taken, shards), shards


def mix(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for every time it is taken, shuffled within its
    output shard. Columns are those of ``docs``.

    Documents are taken whole. Null and empty texts have size 0 and come along with their
    block; a null source is a source of its own; reruns give the same mix.
    """
    rows = _marked(docs)
    targets, places, shards = draw(rows, shards)
    return (in_blocks(rows, targets).join(places, ["key", "block"])
            .select("doc", F.posexplode("shards").alias("copy", "shard"))
            .withColumn("order", F.xxhash64(F.lit(SEED + 2), "doc.doc_id", "copy"))
            .repartition(shards, "shard").sortWithinPartitions("shard", "order")
            .select("doc.*"))


def mixed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = Tables(spark, root).read("documents").select("doc_id", "source", "text")
    sizes = materialize(_marked(docs).select("doc.doc_id", "source", "key", "part", "size"))
    targets, places, _ = draw(sizes)
    times = F.coalesce(F.size("shards"), F.lit(0))
    return (in_blocks(sizes, targets).join(targets.drop("source", "blocks"), "key").join(places, ["key", "block"], "left")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"),
                    "source", "shards"))
