"""Repeated passages against a search that tries every period."""

import random

import numpy as np
import pytest

from urnestat.llm.repetitions import find_runs, repetitions


def plain_runs(words, least=24):
    """Every stretch that repeats with a period of at most a third of its length."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_words(rng, n, letters):
    """Made-up words that fall into a loop now and then, at times with a slip."""
    words = [rng.choice(letters) for _ in range(n)]
    for _ in range(rng.randint(0, 3)):
        start = rng.randrange(n)
        period = rng.randint(1, max(1, (n - start) // 3))
        for i in range(start + period, min(n, start + rng.randint(24, 200))):
            words[i] = words[i - period] if rng.random() < 0.995 else "slip"
    return words


def test_runs_of_numbers():
    rng = random.Random(5)
    for _ in range(1500):
        words = looping_words(rng, rng.randint(1, 150), range(rng.choice([1, 2, 3, 30])))
        numbers = np.unique([str(w) for w in words], return_inverse=True)[1].astype(np.int64)
        assert find_runs(numbers) == plain_runs(words)


@pytest.mark.parametrize("partitions", [1, 4])
def test_runs_and_collapsed_texts(spark, partitions):
    rng = random.Random(6)
    texts = [" \n".join(looping_words(rng, rng.randint(1, 300), ["a", "é", "b c", "d."])) for _ in range(60)]
    texts += [None, "", " \t\x0b", "x " * 300_000, texts[0], texts[0], "end of one " * 20, "end of one " * 20]
    table = spark.createDataFrame([(i if i else None, t, "x", 1) for i, t in enumerate(texts)],
                                  "doc_id long, text string, runs string, start int").repartition(partitions)
    found = {r["doc_id"]: r for r in repetitions(table).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words, row = (text or "").encode().split(), found[i or None]
        runs = [tuple(r) for r in row["runs"]]
        if len(words) > 10_000:
            assert runs == [(0, 300_000, 1)]
        else:
            assert runs == plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row["n_words"] == len(words)
        assert row["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_no_documents(spark):
    assert repetitions(spark.createDataFrame([], "doc_id long, text string")).count() == 0
