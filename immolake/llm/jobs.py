"""Jobs that apply the text operators to whole tables: ``(spark, tables_dir) -> DataFrame``.

Texts and ids are returned as digests, so that results stay small and can be compared.
``vocabulary`` is the path of a tokenizer file; by default the one in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm import (
    bpe, chat, hard_negatives, html_text, licenses, packing, quality, repeats, simhash, spotsigs, toxicity, url_filter, whitening,
)
from immolake.session import read_table

#: Addresses to take or to leave whatever their words are.
ADDRESS_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def judged_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl the address of each page, and the rule that says so."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    texts = read_table(spark, tables_dir, "documents").select("text")
    return url_filter.judge(pages, ADDRESS_RULES, texts=texts).drop("url")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and wording."""
    return licenses.scan(read_table(spark, tables_dir, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text), read them back, and return digests."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def digests(formatted: pd.Series, mask: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(formatted, mask):
            turns = chat.read_turns(text)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            learned = "".join(chat.unescape(text[s["start"]: s["end"]]) for s in spans)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    chats = chat.format_records(chat.turns_to_records(turns))
    return (chats.withColumn("digests", digests("formatted", "mask"))
            .select("conv_id", "digests.*", F.length("formatted").cast("long").alias("formatted_chars")))


def compared_fingerprints(pairs: DataFrame) -> DataFrame:
    """Compare each text's signatures with those of an edited text and of another document.

    ``pairs`` has doc_id, text, its ``signatures``, ``edited`` text and ``next_signatures``.
    """
    marked = pairs.withColumn("edited_signatures", spotsigs.signatures(F.col("edited")))
    return marked.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        spotsigs.fingerprint(F.col("signatures")).alias("fingerprint"),
        spotsigs.fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        spotsigs.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        spotsigs.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again; return digests of its ids and decoded text."""
    tokenizer = bpe.load_tokenizer(_vocabulary(vocabulary))
    encoded = bpe.encode(read_table(spark, tables_dir, "documents"), tokenizer)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), bpe.load_tokenizer(_vocabulary(vocabulary)))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and decide by the thresholds of its language and source whether to keep it."""
    judged = quality.judge(read_table(spark, tables_dir, "documents"))
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"counts.{c}" for c in shown], "base_failed", "kept")


def _held_out(doc_id):
    """A quarter of the ids, kept from training so that scores can be checked against their labels."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn toxicity from the labels outside the held-out quarter and score every document."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit(*toxicity.training_sample(docs, labels.where(~_held_out("doc_id"))))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_AT).cast("int"))


def _whole_numbers(vector: str, factor: int, shift: int = 0):
    """Entries as whole numbers; null for entries that are not finite or leave the range of a long."""
    def one(c):
        scaled = F.floor(c.cast("double") * factor)
        return F.when(F.abs(c.cast("double") * factor) < 2.0 ** 62, scaled.cast("long") + shift)
    return F.transform(vector, one)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has the next label, so that labels and places disagree."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", label.alias("label"), _whole_numbers("embedding", 256).alias("vector"))
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings, as whole numbers far from zero, whitened on their eight leading components."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", _whole_numbers("embedding", 1024, 100_000).alias("vector"))
    white = whitening.whiten(rows, 8)
    # A deviation beyond the range of a long is null.
    return white.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier document holds."""
    cut = repeats.without_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
