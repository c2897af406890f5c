"""Word-table encoding against the tokenizer on whole texts, and decoding."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from immolake.llm import bpe

ODD_TEXTS = [None, "", " ", "\n\t", "a", "The THE the", "don't we'll I'M", "x<|endoftext|>y <|startoftext|>", "é é ﬁ İstanbul ΣΑΣ", "a b c\u0085d",
             "日本語テキスト 12345 3.14", "###*** %%%&&& !!", "\x00\x1c\x1f a", "😀👍🏽 ok", "word " * 70_000, "q" * 3000, "the the unheardofword the", "<| endoftext |>",
             "A<|ENDOFTEXT|>B <|endoftext|>", "<|EndOfText|> C"]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("common", [0, 4, bpe.COMMON_WORDS])
def test_encodes_and_decodes_like_the_tokenizer(spark, tokenizer, monkeypatch, common):
    monkeypatch.setattr(bpe, "COMMON_WORDS", common)
    texts = ODD_TEXTS + ODD_TEXTS[-3:]
    docs = spark.createDataFrame([(n, t, 7) for n, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = bpe.encode(docs, tokenizer).withColumn("decoded", bpe.decode(F.col("ids"), tokenizer)).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.ids == ids, text
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, tokenizer):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []


@settings(max_examples=500, deadline=None)
@given(st.text(st.characters(codec="utf-8") | st.sampled_from("aeé'sS \n<|>́ "), max_size=40))
def test_words_can_be_encoded_apart(tokenizer, text):
    assert bpe.WordIds(tokenizer).of_text(text.encode()) == b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids)


def test_forgets_only_words_out_of_use(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 3)
    known = bpe.WordIds(tokenizer, {b"the": b"kept"})
    text = " ".join(f"the cat w{n % 7}" for n in range(50))
    wanted = b"".join(b"kept" if w == "the" else bpe.WordIds(tokenizer)[w.encode()] for w in text.split())
    assert known.of_text(text.encode()) == wanted
    assert len(known) <= 4 and len(known.older) <= 4
