"""Fingerprints by content words after common words, against plain Python."""

import itertools
import random
import re

from pyspark.sql import functions as F

from immolake.llm import spotsigs


def chains(text):
    """The chains that the signatures stand for."""
    words = re.split(r"[^\w]+", (text or "").lower())
    found = {tuple([w for w in words[at + 1: at + 10] if w and w not in spotsigs.ANCHORS][:3]) for at, w in enumerate(words) if w in spotsigs.ANCHORS}
    words = [w for w in words if w]
    return found or {tuple(words[at: at + 3]) for at in range(len(words))} or {()}


def alike(a, b):
    return len(a & b) / len(a | b)


def test_signatures_and_likeness(spark):
    texts = [None, "", " ", "word", "the", "The quick, brown fox of a lazy dog!", "the QUICK brown fox\nof a lazy dog", "cats dogs birds fish",
             "de la maison à côté du château", "the " * 100, "the cat " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = docs.withColumn("s", spotsigs.signatures(F.col("text"))).withColumn("fp", spotsigs.fingerprint(F.col("s")))
    rows = marked.orderBy("doc_id").collect()
    assert [len(r.s) for r in rows] == [len(chains(t)) for t in texts]
    assert rows[0].fp == rows[1].fp and rows[5].fp == rows[6].fp and rows[3].fp != rows[1].fp
    pairs = marked.alias("a").join(marked.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    for a, b, x in pairs.select("a.doc_id", "b.doc_id", spotsigs.likeness(F.col("a.s"), F.col("b.s"))).collect():
        assert x == alike(chains(texts[a]), chains(texts[b])), (a, b)


def test_search_finds_what_brute_force_finds(spark):
    rng = random.Random(5)
    texts = [None, "", "x"]
    for length in (3, 8, 30, 100):
        for _ in range(8):
            words = [w for _ in range(length) for w in ("the", f"w{rng.randrange(60)}", f"v{rng.randrange(60)}")]
            texts.append(" ".join(words))
            for _ in range(4):
                words[rng.randrange(len(words))] = "changed"
                texts.append(" ".join(words))
    texts += texts[3:6]
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, class int")
    members, classes = spotsigs.signature_classes(docs)
    own = {r["doc_id"]: r["class"] for r in members.collect()}
    found = {frozenset((r.a, r.b)): r.likeness for r in spotsigs.similar_classes(classes).collect()}
    wanted = {}
    for a, b in itertools.combinations(range(len(texts)), 2):
        x = alike(chains(texts[a]), chains(texts[b]))
        assert (own[a] == own[b]) == (x == 1)
        if 0.8 <= x < 1:
            wanted[frozenset((own[a], own[b]))] = x
    assert found == wanted and len(wanted) > 20
    members, classes = spotsigs.signature_classes(docs.limit(0))
    assert members.collect() == spotsigs.similar_classes(classes).collect() == []
