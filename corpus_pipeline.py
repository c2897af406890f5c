"""From raw documents to packed training sequences.

Four stages, each a function ``(spark, docs, tables_dir) -> DataFrame``: drop documents of
poor quality, drop toxic ones, keep one of each group of near duplicates, and pack the rest
into sequences. All but the last return the columns of ``docs`` as they came. Null texts,
repeated rows and empty tables pass through as each operator defines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm import bpe, packing, quality, simhash, toxicity
from immolake.session import fresh_path, read_table, scratch_tables, stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents within the usual range of their language and source."""
    return quality.keep_good(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on all labels doesn't find toxic."""
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.fit(*toxicity.training_sample(read_table(spark, tables_dir, "documents"), labels))
    return docs.where(toxicity.score(F.col("text"), model) < toxicity.TOXIC_AT)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 2048 tokens."""
    return packing.pack(docs, bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again.

    Only the last result stays: a stage's input and its intermediate tables go once it is written.
    """
    docs = read_table(spark, tables_dir, "documents")
    path = fresh_path(spark, "corpus")
    with scratch_tables(spark):
        for _, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, tables_dir))
        STAGES[-1][1](spark, docs, tables_dir).write.parquet(path)
    return spark.read.parquet(path)
