"""SimHash groups, source mixing and length packing against plain-Python versions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from urnestat.llm import mixing, packing, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, batch_id string"


def corpus():
    """Made-up texts: copies, near copies, odd spaces, capitals, null, empty and very long ones."""
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 300, 60)]
    long = " ".join(rng.choice(words, 30_000))
    texts += [texts[3], texts[3].upper(), texts[4] + " end", long, long + " end", None, "", " \n\t", "One", "one\u00a0two É"]
    return [(i, t, "en", [None, "", "a", "b", "é"][i % 5], len(t or ""), "old") for i, t in enumerate(texts)]


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes):
    """Smallest id reachable, by repeated comparison of all pairs."""
    ids = sorted(codes)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            low = min(root[j] for j in ids if (codes[i] ^ codes[j]).bit_count() <= 2)
            changed |= low != root[i]
            root[i] = low
    return root


def test_fingerprints_and_groups(spark):
    rows = corpus()
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    codes = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == codes
    assert {r["doc_id"]: r["component_id"] for r in found} == plain_groups(codes)


def test_anchors_lose_no_link_in_dense_groups(spark):
    rng = np.random.default_rng(2)
    codes = [int(c) for c in rng.integers(0, 2**63, 300)]
    near = [codes[0] ^ sum(1 << int(b) for b in set(rng.integers(0, 9, 4))) for _ in range(400)]
    codes = sorted(set(codes + near + [c ^ 1 << 63 ^ 1 << 31 for c in codes[:40]]))
    signed = [(c - 2**64 if c >= 2**63 else c,) for c in codes]
    from urnestat.llm.components import connected_components
    links = connected_components(simhash.linked_fingerprints(spark.createDataFrame(signed, "fingerprint long")))
    got = {r["id"] % 2**64: r["component_id"] for r in links.collect()}
    plain = plain_groups(dict(enumerate(codes)))
    groups = {}
    for i, root in plain.items():
        groups.setdefault(root, set()).add(got.get(codes[i], ("alone", i)))
    assert all(len(g) == 1 for g in groups.values()) and len(set().union(*groups.values())) == len(groups)


def test_one_document_of_each_group_stays(spark):
    rows = corpus() + [(3, corpus()[3][1], "en", "a", 1, "old"), (None, "lost", "en", "a", 4, "x")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    groups = plain_groups({r[0]: plain_fingerprint(r[1]) for r in corpus()})
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([*set(groups.values()), None], key=str)


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Share out by weight and reshare what is above the limits until nothing is."""
    order = sorted((k for k in sizes if k is not None)) + [k for k in sizes if k is None]
    weight = {k: weights[i % 3] for i, k in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        rest = {k: left * weight[k] / sum(weight[j] for j in order if j not in full) for k in order if k not in full}
        above = [k for k in rest if rest[k] > most * sizes[k]]
        if not above:
            return full | rest
        full |= {k: most * sizes[k] for k in above}
        left = share * sum(sizes.values()) - sum(full.values())


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(0, 60)), "en", [None, "", "a", "b", "c", "é", "\U0001f600"][int(s)], 0, "")
            for i, s in enumerate(np.minimum(rng.geometric(0.35, 1500) - 1, 6))] + [(9999, None, "en", "empty", None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + len((r[1] or "").split())
    mixed = mixing.mix(docs, shards=5).collect()
    taken, times = {}, {}
    for r in mixed:
        taken[r["source"]] = taken.get(r["source"], 0) + len((r["text"] or "").split())
        times[r["doc_id"]] = times.get(r["doc_id"], 0) + 1
    for source, target in plain_targets(sizes).items():
        assert abs(taken.get(source, 0) - target) <= 30
    assert max(times.values()) <= 2
    assert sorted(mixing.mix(docs, shards=5).collect(), key=str) == sorted(mixed, key=str)


def test_small_sources_come_as_near_as_whole_documents_allow(spark):
    """Sources of a few documents, some with one that holds nearly everything."""
    rng = np.random.default_rng(9)
    rows = [(s * 1000 + i, "w " * int(words), "en", f"s{s:02}", 0, "") for s in range(24)
            for i, words in enumerate(rng.geometric(1 / 150, rng.integers(1, 60)))]
    rows += [(s * 1000 + 999, "w " * 9000, "en", f"s{s:02}", 0, "") for s in range(0, 24, 4)]
    sizes, taken = {}, {}
    for r in rows:
        sizes.setdefault(r[3], []).append(len(r[1].split()))
    for r in mixing.mix(spark.createDataFrame(rows, SCHEMA)).select("source", "text").collect():
        taken[r["source"]] = taken.get(r["source"], 0) + len(r["text"].split())
    for source, target in plain_targets({s: sum(n) for s, n in sizes.items()}).items():
        sums = 1  # bit n: n words can be reached
        for words in sizes[source] * 2:
            sums |= sums << words
        best = next(off for off in range(int(target) + 2) if sums >> (round(target) - off) & 1 or sums >> (round(target) + off) & 1)
        assert abs(taken.get(source, 0) - target) <= best + 1 + 0.01 * target


def test_quotas_are_split_exactly():
    quotas = np.array([50, 0, 7, 1])
    dealt = mixing.split_quotas(quotas, 6, np.random.default_rng(0))
    assert (dealt.sum(axis=0) == quotas).all() and np.ptp(dealt.sum(axis=1)) <= 2 and (dealt >= 0).all()


def padding(widths, counts, bounds):
    return sum(n * (min(b for b in bounds if b >= w) - w) for w, n in zip(widths, counts))


def test_boundaries_have_the_least_padding():
    from itertools import combinations
    rng = np.random.default_rng(4)
    widths, counts = sorted(rng.choice(100, 9, replace=False) + 1), list(rng.integers(1, 20, 9))
    for buckets in (1, 2, 3, 20):
        best = min(padding(widths, counts, [*c, widths[-1]]) for k in range(min(buckets, 9))
                   for c in combinations(widths[:-1], k))
        bounds = packing.bucket_boundaries(widths, counts, buckets)
        assert len(bounds) <= buckets and padding(widths, counts, bounds) == best


def test_batches_keep_their_budget(spark):
    packed = packing.pack_texts(spark.createDataFrame(corpus() * 2, SCHEMA)).collect()
    assert len(packed) == 2 * len(corpus()) and packed[0]["lang"] == "en"
    batches = {}
    for r in packed:
        assert r["n_tokens"] == len(WORD.findall(r["text"] or "")) <= r["bucket_tokens"]
        batches.setdefault(r["batch_id"], []).append(r)
    for rows in batches.values():
        assert len({r["bucket_tokens"] for r in rows}) == 1
        assert len(rows) == 1 or len(rows) * rows[0]["bucket_tokens"] <= packing.TOKEN_BUDGET
        assert sorted(r["slot"] for r in rows) == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("operator", [simhash.near_duplicates, simhash.drop_near_duplicates, mixing.mix, packing.pack_texts])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
