"""Repeated passages: every run of words that repeats with a fixed period, and texts without it.

A text that got stuck in a loop says the same words again and again. Such runs are found with
a suffix array of the text's words. Each interval of suffixes that share their first ``depth``
words splits where they go on differently; a suffix whose text goes on with itself after
``depth`` words is the last square of a run. For every suffix on the smaller side of a split
the inverse array tells whether the suffix ``depth`` words further on, or back, is on the
other side. Each square is then rotated to the left as far as it still repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

LEAST_WORDS = 24
LEAST_TURNS = 3
# Words that are sorted at once; a longer text is sorted alone.
WORDS_AT_ONCE = 1 << 18
# Suffixes that are looked up at once.
SUFFIXES_AT_ONCE = 1 << 21

RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
FOUND = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "runs": pa.list_(RUN), "collapsed": pa.string()})


def suffix_array(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes in order, each one's place, and how many letters it shares with the one
    before it. Sorts by the first 1, 2, 4, ... letters, and only what is still tied."""
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    place = np.empty(n + 1, np.int64)
    place[n] = n  # the end of the text, unlike any letter
    levels, tied, step = [], np.arange(n), 0
    key = letters[order]
    while True:
        new = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, len(key)])
        place[order[tied]] = np.repeat(tied[first], size)
        tied = tied[np.repeat(size > 1, size)]
        if not len(tied):
            break
        levels.append(place.astype(np.int32 if n < 2**31 else np.int64))
        step = 1 << (len(levels) - 1)
        at = order[tied]
        key = place[at] * (n + 1) + place[np.minimum(at + step, n)]
        by = np.argsort(key, kind="stable")
        order[tied], key = at[by], key[by]
    shared = np.zeros(n, np.int64)
    if levels:
        before = levels[0][order]
        slot = np.flatnonzero(before[1:] == before[:-1]) + 1
        one, other, length = order[slot - 1], order[slot], np.zeros(len(slot), np.int64)
        for level in reversed(range(len(levels))):
            same = levels[level][np.minimum(one + length, n)] == levels[level][np.minimum(other + length, n)]
            length[same] += 1 << level
        shared[slot] = length
    return order, place[:n], shared


def _reach(shared: np.ndarray, slots: np.ndarray, step: int) -> np.ndarray:
    """For each slot the next one in direction ``step`` that shares less; backwards also one
    that shares as much. Slots jump over what the slots they meet have already passed."""
    padded = np.r_[shared, -1]  # also stands before the first slot
    jump = np.arange(len(shared) + 1) + step
    jump[-1] = -1 if step < 0 else len(shared)
    passes = np.greater if step < 0 else np.greater_equal
    going = slots
    while len(going):
        going = going[passes(padded[jump[going]], padded[going])]
        jump[going] = jump[jump[going]]
    return jump[slots]


def last_squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square whose next letter breaks the repetition."""
    split = np.flatnonzero(shared > 0)
    depth, low, high = shared[split], _reach(shared, split, -1), _reach(shared, split, 1)
    # Suffixes low..split-1 and split..high-1 share just ``depth`` letters with each other.
    smaller_left = split - low <= high - split
    begin, end = np.where(smaller_left, low, split), np.where(smaller_left, split, high)
    other_begin, other_end = np.where(smaller_left, split, low), np.where(smaller_left, high, split)
    total = np.cumsum(end - begin)
    starts, halves, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], len(order)
    cut = 0
    while cut < len(split):
        until = max(cut + 1, int(np.searchsorted(total, (total[cut - 1] if cut else 0) + SUFFIXES_AT_ONCE)))
        some = slice(cut, until)
        size = (end - begin)[some]
        which = np.repeat(np.arange(cut, min(until, len(split))), size)
        slot = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + begin[which]
        at, half = order[slot], depth[which]
        for other in (at + half, at - half):
            inside = np.flatnonzero((other >= 0) & (other < n))
            there = place[other[inside]]
            found = inside[(there >= other_begin[which[inside]]) & (there < other_end[which[inside]])]
            starts.append(np.minimum(at[found], other[found]))
            halves.append(half[found])
        cut = until
    return np.concatenate(starts), np.concatenate(halves)


def _rotated(letters: np.ndarray, start: int, period: int) -> int:
    """The first start from which the letters repeat with ``period`` up to ``start``."""
    size = period
    while start > 0:
        low = max(0, start - size)
        differ = np.flatnonzero(letters[low:start] != letters[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, size = low, size * 2
    return start


def find_runs(letters: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run of at least ``LEAST_WORDS`` letters and
    ``LEAST_TURNS`` turns of its smallest period, by start and period."""
    starts, periods = last_squares(*suffix_array(letters))
    # A long enough run also repeats this far to the left of its last square.
    back = np.maximum(LEAST_WORDS, LEAST_TURNS * periods) - 2 * periods
    for step in (back, 1):
        far = starts - step
        long = (far >= 0) & (letters[far.clip(0)] == letters[far.clip(0) + periods])
        starts, periods, back = starts[long], periods[long], back[long]
    ends = starts + 2 * periods
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for k in np.lexsort((periods, ends)):
        start, period, end = int(starts[k]), int(periods[k]), int(ends[k])
        known = runs.setdefault(end, [])
        # A square of several turns belongs to the run of a single one.
        if any(period % p == 0 and first <= start for first, _, p in known):
            continue
        first = _rotated(letters, start, period)
        known.append((first, end - first, period))
    return sorted((first, length, p) for found in runs.values() for first, length, p in found
                  if length >= max(LEAST_WORDS, LEAST_TURNS * p))


def _letters(texts: list[list[bytes]]) -> np.ndarray:
    """The words as numbers that no two texts share, so that nothing repeats across texts."""
    codes = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
    number = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    return number * (len(codes.dictionary) + 1) + codes.indices.to_numpy()


def _search(texts: list[list[bytes]]) -> Iterator[tuple[int, list[dict], str]]:
    """Number of words, runs and collapsed text of each text."""
    runs = find_runs(_letters(texts)) if any(texts) else []
    first = np.cumsum([0] + [len(words) for words in texts])
    owner = np.searchsorted(first, [start for start, _, _ in runs], "right") - 1
    found: dict[int, list[dict]] = {}
    for text, (start, length, period) in zip(owner, runs):
        found.setdefault(int(text), []).append({"start": start - int(first[text]), "length": length, "period": period})
    for text, words in enumerate(texts):
        mine = found.get(text, [])
        if mine:
            keep = np.ones(len(words), bool)
            for run in mine:
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            kept = [words[i] for i in np.flatnonzero(keep)]
        yield len(words), mine, b" ".join(kept if mine else words).decode()


def repetitions(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, collapsed)`` of each row of ``docs(doc_id, text)``.

    Words lie between ASCII white space. A run is a stretch of at least ``LEAST_WORDS`` words
    and ``LEAST_TURNS`` turns in which every word equals the one ``period`` words before, as
    long as it can be; ``period`` is its smallest. ``collapsed`` keeps only the first turn of
    every run, its words joined by single spaces. Null and empty texts have no words and no
    runs. Each row is searched by itself: repeated rows and null ids give a row each, and
    other columns are left out.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, words = [], [(text or "").encode().split() for text in batch["text"].to_pylist()]
            cuts = np.cumsum([len(w) for w in words]) // WORDS_AT_ONCE
            for cut in np.unique(cuts):
                some = np.flatnonzero(cuts == cut)
                rows += _search(words[some[0]:some[-1] + 1])
            found = zip(*rows) if rows else [[]] * 3
            yield pa.record_batch([batch["doc_id"], *[pa.array(c, t) for c, t in zip(found, FOUND.types[1:])]], FOUND)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, from_arrow_schema(FOUND))
