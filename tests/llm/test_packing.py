"""Packing of made-up documents: nothing lost, nothing overlapping, and hardly any room left."""

import os
import random
import zlib

import numpy as np
import pytest

from immolake.llm import bpe, packing


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_every_piece_has_its_place(spark, tokenizer):
    rng = random.Random(3)
    texts = [None, "", " ", *(" ".join(rng.choices(["the", "cat", "hippopotamus", "x9"], k=rng.randrange(1, 90))) for _ in range(300)), "the " * 64, "the " * 63, "cat " * 1000]
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, length int").repartition(7)
    rows = packing.pack(docs, tokenizer, capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for n, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = [ids[at: at + 64] for at in range(0, len(ids), 64)]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[n]] == [
            (k, 64 * k, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(parts)]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 64) + 1


def test_empty_table(spark, tokenizer):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []


def test_smallest_piece_makes_room_for_two():
    """8 + 1 leaves a gap of 1; in place of the 1, a pair of 1s fills it."""
    counts = np.zeros(11, np.int64)
    counts[8], counts[1] = 1, 3
    assert sorted(map(sorted, (own for _, own in packing.plan_sequences(counts)))) == [[1], [1, 1, 8]]


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    for _ in range(50):
        counts = np.concatenate(([0], rng.integers(0, 5, 40)))
        used = np.zeros_like(counts)
        for times, own in packing.plan_sequences(counts):
            assert sum(own) <= 40
            np.add.at(used, own, times)
        assert (used == counts).all()
