"""Near duplicates by fingerprint against a comparison of all pairs."""

import random

import xxhash

from immolake.llm import simhash
from immolake.operators.components import connected_components


def fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[at: at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(values, near):
    """Smallest member of each value's group, by comparing all pairs."""
    root = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if near(values[a], values[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def make_texts():
    rng = random.Random(11)
    texts = [None, "", " \n", "One", "one", "É é", "é é", "a b", "a  b"]
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(250)]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(250)] = "changed"
    return texts


def test_groups(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, fp string")
    rows = sorted(simhash.near_duplicate_groups(docs).collect())
    prints = [fingerprint(t) for t in texts]
    assert [r.fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    wanted = groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert [r.component_id for r in rows] == wanted and len(set(wanted)) < len(texts) - 20
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(wanted))


def test_full_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(2)
    values = [0]
    for _ in range(300):
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(20), 2)) ^ (rng.randrange(3) == 0) << 40)
    values = sorted(set(values))
    found = {r.node: r.component for r in simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long")).collect()}
    wanted = groups(values, lambda a, b: (a ^ b).bit_count() <= 3)
    for a, v in enumerate(values):
        for b, w in enumerate(values[:a]):
            assert (found.get(v, v) == found.get(w, w)) == (wanted[a] == wanted[b])


def test_every_near_pair_meets_in_some_table():
    masks = simhash.covering_masks()
    rng = random.Random(4)
    for _ in range(2000):
        differ = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(differ & m == 0 for m in masks)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x y z"), (5, "x y z"), (5, "x y z"), (7, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(docs).collect()) == [5, 7]
    assert simhash.near_duplicate_groups(docs).count() == 4
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == simhash.keep_one_per_group(docs.limit(0)).collect() == []


def test_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(300)] + [(1000, 1001), (5, 5)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(301), 0), 1000: 1000, 1001: 1000}
