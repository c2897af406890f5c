"""Toxicity learned from documents. The offending words here are invented ones."""

import random

import pytest
from pyspark.sql import functions as F

from immolake.llm import toxicity

BAD = ["grobbel", "snurkface", "plimwit", "dratskull"]


def make_documents(count, seed):
    rng = random.Random(seed)
    rows = []
    for n in range(count):
        sentences = [" ".join(f"w{rng.randrange(300)}" for _ in range(8)) for _ in range(rng.randrange(2, 20))]
        toxic = n % 4 == 0
        if toxic:
            sentences.insert(rng.randrange(len(sentences)), f"you w{rng.randrange(300)} {rng.choice(BAD)} go")
        rows.append((n, ". ".join(sentences), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(make_documents(800, 1), "doc_id long, text string, toxic int")
    return toxicity.fit(*toxicity.training_sample(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")))


def test_held_out_documents(spark, model):
    docs = spark.createDataFrame(make_documents(400, 2), "doc_id long, text string, toxic int")
    rows = docs.select("toxic", toxicity.score(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= toxicity.TOXIC_AT) == bool(r.toxic) for r in rows) >= 0.97 * len(rows)


def test_finds_the_sentence(spark, model):
    docs = spark.createDataFrame([(1, "w1 w2 w3. you w4 plimwit go! w5 w6"), (2, "w1 w2."), (3, None)], "doc_id long, text string")
    (found,) = toxicity.offending_sentences(docs, model).collect()
    assert (found.doc_id, found.start, found.sentence) == (1, 9, " you w4 plimwit go")


def test_odd_texts(spark, model):
    docs = spark.createDataFrame([(None,), ("",), ("...",), ("w1 w2 w3. " * 50_000,)], "text string")
    scores = [r[0] for r in docs.select(toxicity.score(F.col("text"), model)).collect()]
    assert scores[:3] == [0, 0, 0] and 0 <= scores[3] < toxicity.TOXIC_AT
    nothing = toxicity.fit(*toxicity.training_sample(docs.selectExpr("1L AS doc_id", "text").limit(0), spark.createDataFrame([], "doc_id long, toxic int")))
    assert [r[0] for r in docs.select(toxicity.score(F.col("text"), nothing)).collect()] == [0, 0, 0, 0]
    assert docs.limit(0).select(toxicity.score(F.col("text"), model)).collect() == []
