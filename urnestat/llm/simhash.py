"""SimHash near-duplicate groups, found with anchor points of a covering code.

Fingerprints that differ in at most two of 64 bits differ in at most one bit of the lower
or of the upper half. Each half is covered by the [31, 26] Hamming code, with the 32nd bit
left free: every half-word lies within one bit (the covering radius) of exactly one anchor.
A fingerprint goes to every anchor within radius plus threshold, two bits, which is at most
17 anchors per half, and fingerprints are compared with those whose nearest anchor it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from urnestat.llm.components import connected_components, smallest_reachable
from urnestat.session import materialize
from urnestat.sources.tables import Tables

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Anchor rows that one task compares at a time.
ROWS_PER_GROUP = 1 << 19
# Members of one anchor that are compared pair by pair; larger ones are searched outward.
SMALL_ANCHOR = 64
SHINGLES_AT_ONCE = 1 << 15

# Bit k of a code position's number is checked by mask k.
CHECKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)]


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = [words[k:] for k in range(min(shingle_words, len(words)))]
    n = len(parts[-1])
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), map(b" ".join, zip(*parts))),
                         np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
                  .cast("binary"))


def _anchors(half: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(row numbers, anchors, nearest) of 32-bit words, for all anchors within two bits."""
    error = np.zeros_like(half)
    for k, mask in enumerate(CHECKS):
        error |= (np.bitwise_count(half & np.uint64(mask)) & np.uint8(1)).astype(np.uint64) << np.uint64(k)
    one, rows = np.uint64(1), np.arange(len(half))
    nearest = half ^ ((one << error) >> one)
    yield rows, nearest, True
    yield rows, nearest ^ (one << np.uint64(31)), False
    for p in range(1, 32):
        other = error ^ np.uint64(p)
        two = (error > 0) & (other > p)
        yield (rows[two], half[two] ^ np.uint64(1 << (p - 1)) ^ (one << (other[two] - one)), False)


def _to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        code = batch["fingerprint"].to_numpy().view(np.uint64)
        for upper in (0, 1):
            half = code >> np.uint64(32) if upper else code & np.uint64(0xFFFFFFFF)
            for rows, anchor, nearest in _anchors(half):
                yield pd.DataFrame({"anchor": anchor.astype(np.int64) << 1 | upper,
                                    "fingerprint": code[rows].view(np.int64), "nearest": nearest})


def _outward(codes: np.ndarray) -> np.ndarray:
    """Root row of each code's component, by breadth-first search. Codes that are reached
    leave the search, so a dense group takes few comparisons."""
    root = np.arange(len(codes))
    left = np.arange(len(codes))
    while len(left):
        start, left = left[0], left[1:]
        edge = np.array([start])
        while len(edge) and len(left):
            near = np.zeros(len(left), bool)
            for code in codes[edge]:
                near |= np.bitwise_count(codes[left] ^ code) <= MAX_BITS
            edge, left = left[near], left[~near]
            root[edge] = start
    return root


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links inside each anchor as one star per component: linear in the members."""
    anchor = rows["anchor"].to_numpy()
    order = np.lexsort((rows["fingerprint"].to_numpy(), anchor))
    anchor = anchor[order]
    code = rows["fingerprint"].to_numpy()[order].view(np.uint64)
    near = rows["nearest"].to_numpy()[order]
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    size = np.repeat(sizes, sizes)
    i, j = [], []
    small = size <= SMALL_ANCHOR
    for lag in range(1, min(SMALL_ANCHOR, int(sizes.max()))):
        at = np.flatnonzero(small[:-lag] & (anchor[lag:] == anchor[:-lag]) & (near[lag:] | near[:-lag]))
        at = at[np.bitwise_count(code[at] ^ code[at + lag]) <= MAX_BITS]
        i.append(at)
        j.append(at + lag)
    none = np.zeros(0, np.int64)
    root = smallest_reachable(len(code), np.concatenate([none, *i]), np.concatenate([none, *j]))
    for start, n in zip(starts[sizes > SMALL_ANCHOR], sizes[sizes > SMALL_ANCHOR]):
        root[start:start + n] = start + _outward(code[start:start + n])
    linked = np.flatnonzero(root != np.arange(len(root)))
    signed = code.view(np.int64)
    return pd.DataFrame({"a": signed[root[linked]], "b": signed[linked]}).drop_duplicates()


def linked_fingerprints(codes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between distinct ``fingerprint`` values that join everything within
    ``MAX_BITS`` bits, as stars instead of all pairs."""
    parts = 1 + 34 * codes.count() // ROWS_PER_GROUP
    at_anchor = codes.select("fingerprint").mapInPandas(
        _to_anchors, "anchor long, fingerprint long, nearest boolean")
    return (at_anchor.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(parts)).alias("part"))
            .applyInPandas(_compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row of ``docs(doc_id, text)``.

    component_id is the smallest doc_id reachable over fingerprints at most two bits apart.
    Null, empty and blank texts have fingerprint 0 and form one group with its neighbours.
    A repeated row is returned as often as it occurs; in a group whose ids are all null,
    component_id is null.
    """
    marked = materialize(docs.select("doc_id", fingerprint_column("text", shingle_words)
                                     .alias("fingerprint")))
    codes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(linked_fingerprints(codes)).withColumnRenamed("id", "fingerprint")
    codes = (codes.join(groups, "fingerprint", "left")
             .withColumn("component", F.coalesce("component_id", "fingerprint")))
    lowest = codes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = codes.select("fingerprint", "component").join(lowest, "component")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id.

    Rows without a doc_id can't be named by a group and stay. Of repeated doc_ids one row
    stays. Other columns pass through unchanged, whatever their names.
    """
    kept = (near_duplicates(docs, shingle_words).where("doc_id = component_id")
            .select(F.col("doc_id").alias("kept_id")).distinct())
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("doc"))
    first = Window.partitionBy("kept_id").orderBy(F.xxhash64("doc"))
    once = (rows.join(kept, F.col("doc_id") == F.col("kept_id"))
            .withColumn("nth", F.row_number().over(first)).where("nth = 1"))
    return once.select("doc").unionByName(rows.where("doc_id is null").select("doc")).select("doc.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hex digits."""
    found = near_duplicates(Tables(spark, root).read("documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
