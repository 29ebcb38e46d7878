"""Quality classifier: cumulative-link (ordinal) regression on graded ratings.

One set of weights over hashed text features serves all grades; ordered thresholds turn a
text's score into the probability of each grade. Documents are selected by the probability
of the top grade.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from urnestat.sources.tables import Tables

FEATURES = 1 << 20
# Rated documents that the model is fitted on, chosen by hash.
MAX_RATED = 12_000
# Features found in a smaller share of the rated documents carry no weight.
LEAST_DOCS = 0.004
# So do those found in a larger share, which say more about a text's length than its grade.
MOST_DOCS = 0.5
STEPS = 80
RATE = 0.03
PENALTY = 0.05
LEAST_PROBABILITY = 0.6
MARKS = b"".join(bytes([c]) for c in range(33, 127) if not chr(c).isalnum())


def _word_features(word: bytes) -> tuple[int, ...]:
    """The bare word in lower case; its beginnings, which related words share; its closing
    marks and whether it is in capitals."""
    bare = word.strip(MARKS)
    tail = word[len(word.rstrip(MARKS)):]
    shape = tail[:4] + (b"^" if len(bare) > 2 and bare.isupper() else b"")
    bare = bare.lower()
    return tuple(xxh32_intdigest(part) % FEATURES for part in (bare, b"^" + bare[:4], b"^" + bare[:5], b" " + shape))


def text_features(text: bytes | None, seen: dict[bytes, tuple[int, ...]]) -> np.ndarray:
    """Distinct feature numbers of a whole text: its words, their marks, and steps of how
    much it repeats itself and of how often marks close its words."""
    words = (text or b"").split()
    if len(seen) > 1 << 18:
        seen.clear()
    ids = []
    for word in set(words):
        found = seen.get(word)
        if found is None:
            found = seen[word] = _word_features(word)
        ids.extend(found)
    n = max(1, len(words))
    lines = (text or b"").split(b"\n")
    shares = {"same": sum(map(eq, words, words[1:])) / n, "new": len(set(words)) / n,
              "lines": 1 - len(set(lines)) / len(lines),
              "marks": sum(text.count(m) for m in (b"!!", b"%%%", b"***", b"$$$", b"###", b"&&&", b" | ")) / n if text else 0}
    for name, share in shares.items():
        ids.extend(xxh32_intdigest(f" {name} {k}") % FEATURES for k in range(1, 11) if share * 10 >= k)
        ids.extend(xxh32_intdigest(f" {name} some {k}") % FEATURES for k in (1, 2, 5) if share * 100 >= k)
    return np.unique(np.array(ids, dtype=np.int32))


@dataclass
class GradeModel:
    """``thresholds[k]`` parts grade k from grade k+1 on the scale of the summed weights."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``expected_grade`` and ``top_probability``; null and empty texts are
        scored as texts without words. Columns of those names are replaced."""
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @F.pandas_udf("double")
        def summed(texts: pd.Series) -> pd.Series:
            seen: dict[bytes, tuple[int, ...]] = {}
            return pd.Series([float(weights.value[text_features(t, seen)].sum(dtype=np.float64)) for t in texts],
                             dtype="float64")

        others = [c for c in docs.columns if c not in ("expected_grade", "top_probability")]
        scored = docs.select(F.struct(*others).alias("doc"),
                             summed(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("score"))
        above = [1 / (1 + F.exp(F.lit(float(t)) - F.col("score"))) for t in self.thresholds]
        return scored.select("doc.*", sum(above, F.lit(0.0)).alias("expected_grade"),
                             (above[-1] if above else F.lit(1.0)).alias("top_probability"))


def fit(ids: np.ndarray, counts: np.ndarray, grades: np.ndarray) -> GradeModel:
    """Penalised maximum likelihood by full-batch Adam steps. ``ids`` holds the features of
    all texts in turn, ``counts`` how many belong to each."""
    levels = int(grades.max()) if len(grades) else 0
    weights = np.zeros(FEATURES, np.float32)
    if levels == 0 or len(set(grades.tolist())) < 2:
        return GradeModel(weights, np.zeros(0))
    n = len(grades)
    found = np.bincount(ids, minlength=FEATURES)
    used = np.flatnonzero((found >= max(2, LEAST_DOCS * n)) & (found <= MOST_DOCS * n))
    # Rare features count for more, by the logarithm of their inverse document frequency.
    weight = np.log(n / found[used])
    number = np.full(FEATURES, -1, np.int32)
    number[used] = np.arange(len(used))
    at, ids = np.repeat(np.arange(n, dtype=np.int32), counts), number[ids]
    at, ids = at[ids >= 0], ids[ids >= 0]
    w = np.zeros(len(used))
    share = np.array([np.clip((grades > k).mean(), 1e-3, 1 - 1e-3) for k in range(levels)])
    cuts = np.maximum.accumulate(np.log((1 - share) / share) + 1e-3 * np.arange(levels))
    # Thresholds are kept in order as a first one and the logarithms of the gaps.
    theta = np.concatenate([cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    x = np.concatenate([w, theta])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    row = np.arange(n)
    for step in range(1, STEPS + 1):
        w, theta = x[:len(used)], x[len(used):]
        cuts = np.cumsum(np.concatenate([theta[:1], np.exp(theta[1:])]))
        score = np.bincount(at, (w * weight)[ids], minlength=n)
        below = 1 / (1 + np.exp(np.clip(score[:, None] - np.concatenate([[-np.inf], cuts, [np.inf]]), -40, 40)))
        below[:, 0], below[:, -1] = 0, 1
        slope = below * (1 - below)
        p = np.maximum(below[row, grades + 1] - below[row, grades], 1e-9)
        upper, lower = slope[row, grades + 1] / p, slope[row, grades] / p
        by_cut = np.array([(lower[grades == k + 1].sum() - upper[grades == k].sum()) / n for k in range(levels)])
        tail = by_cut[::-1].cumsum()[::-1]
        slopes = np.concatenate([weight * np.bincount(ids, ((upper - lower) / n)[at], minlength=len(used)) + PENALTY * w,
                                 tail[:1], tail[1:] * np.exp(theta[1:])])
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes ** 2
        x = x - RATE * (1 - step / (STEPS + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights[used] = x[:len(used)] * weight
    return GradeModel(weights, np.cumsum(np.concatenate([x[len(used):][:1], np.exp(x[len(used) + 1:])])))


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> GradeModel:
    """The model for ``docs(doc_id, text)`` rated by ``ratings(doc_id, grade)``, grades from 0.

    At most ``max_rated`` ratings are used, chosen by hash; rows without a grade are left out.
    Without two different grades every document gets the top grade."""
    sample = (ratings.where("doc_id is not null and grade is not null").select("doc_id", "grade")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rated))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        seen: dict[bytes, tuple[int, ...]] = {}
        return pd.Series([text_features(t, seen) for t in texts])

    text = F.coalesce("text", F.lit("")).cast("binary")
    rated = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("doc_id", "grade", features(text).alias("ids")).toArrow().sort_by([("doc_id", "ascending"), ("grade", "ascending")])
             .combine_chunks())
    if not rated.num_rows:
        return fit(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64))
    ids = rated["ids"].chunk(0)
    return fit(ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()), rated["grade"].to_numpy().astype(np.int64))


def grades(labels: DataFrame) -> DataFrame:
    """``(doc_id, grade)``: a grade each for good quality and for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))


def graded_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade and selection of every document."""
    tables = Tables(spark, root)
    docs = tables.read("documents").select("doc_id", "text")
    return (fit_on_ratings(docs, grades(tables.read("labels"))).score(docs).drop("text")
            .withColumn("selected", F.col("top_probability") >= LEAST_PROBABILITY))


def select_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that probably deserve the top grade, with their own columns."""
    scored = fit_on_ratings(docs, grades(labels)).score(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    return scored.where(F.col("top_probability") >= LEAST_PROBABILITY).select("row.*")
