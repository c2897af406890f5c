"""The corpus pipeline on made-up documents that each stage should treat differently."""

import random

import corpus_pipeline


def test_stages(spark, scratch):
    rng = random.Random(6)

    def text(words=60):
        return ". ".join(" ".join(f"w{rng.randrange(4000)}" for _ in range(10)) for _ in range(words // 10))

    rows = [(n, text() + (". you utter grobbel" if n % 4 == 0 else ""), "en", "s", 0) for n in range(400)]
    rows += [(400, rows[1][1], "en", "s", 0), (401, "too short", "en", "s", 0), (402, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality", "int(doc_id % 4 = 0) AS toxic").where("doc_id < 400").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {n for n in range(400) if n % 4}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name
        assert stage(spark, docs.limit(0), scratch).collect() == [], name
