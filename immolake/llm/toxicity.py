"""Toxic documents and sentences by multiple-instance learning.

Labels exist for documents only. Each sentence gets a logistic score from its words, and a
document's score is the noisy-or of its sentences: it is toxic unless none of them is. The
weights are trained through that combination, so the labels of whole documents teach which
sentences offend. A word counts by itself and by its beginnings, which covers inflected
forms that the labelled documents lack.

The model is fitted on a bounded sample of labelled documents and applied to all texts.

Odd input: a null or blank text scores 0; repeated rows score
alike; without labelled texts of both kinds every text scores 0; an empty table gives an
empty result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bounds of the training sample: documents of each label, and features of the model.
MAX_DOCS = 4000
MAX_FEATURES = 50_000
#: Training documents that must hold a feature, and lengths of word beginnings.
MIN_DOCS = 3
STEMS = (4, 5, 6)
TOXIC_AT = 0.3
STEPS = 120
BASE = -9.0
#: Training documents whose pull a weight must outdo to leave zero.
PENALTY = 0.3
#: Words whose scores a task keeps at once.
KNOWN_WORDS = 300_000

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")


class ToxicityModel(NamedTuple):
    """``base``: the log-odds that the weights of a sentence's words add to; ``weights``: by feature."""

    base: float
    weights: dict[str, float]


def word_features(word: str) -> list[str]:
    """The word, and its beginnings marked by a dash."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)]


def training_sample(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> tuple[pd.DataFrame, dict[int, float]]:
    """Up to about ``max_docs`` labelled texts of each label, chosen by a hash of the id, and each label's share taken."""
    labelled = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    shares = {r["label"]: min(1.0, max_docs / r["count"]) for r in labelled.groupBy("label").count().collect() if r["label"] in (0, 1)}
    at = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    share = F.when(F.col("label") == 1, shares.get(1, 0.0)).when(F.col("label") == 0, shares.get(0, 0.0))
    chosen = labelled.where(at < share)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # ``chosen`` holds some thousands of ids by construction.
    return texts.join(F.broadcast(chosen), "id").orderBy("id").select("text", "label").toPandas(), shares


def fit(sample: pd.DataFrame, shares: dict[int, float]) -> ToxicityModel:
    """Weights that make the noisy-or of sentence scores most likely; ``sample``: rows (text, label)."""
    label = sample["label"].to_numpy(float)
    if not 0 < label.sum() < len(label):
        return ToxicityModel(BASE, {})
    vocabulary: dict[str, int] = {}
    words, sentence_of, doc_of = array("i"), array("i"), array("i")
    for doc, text in enumerate(sample["text"]):
        for sentence in SENTENCE_END.split((text or "").lower()):
            own = {vocabulary.setdefault(w, len(vocabulary)) for w in WORD.findall(sentence)}
            words.extend(own)
            sentence_of.extend(repeat(len(doc_of), len(own)))
            doc_of.append(doc)
    words, sentence_of, doc_of = (np.array(x, np.int32) for x in (words, sentence_of, doc_of))

    # Features held by enough documents; number 0 stands for none.
    numbers: dict[str, int] = {}
    table = np.full((len(vocabulary), len(STEMS) + 1), -1, np.int32)
    for row, word in enumerate(vocabulary):
        own = [numbers.setdefault(f, len(numbers)) for f in word_features(word)]
        table[row, : len(own)] = own
    del vocabulary
    held = np.unique(words * np.int64(len(sample)) + doc_of[sentence_of])
    df, toxic = np.zeros(len(numbers)), np.zeros(len(numbers))
    for column in table.T:  # beginnings of different lengths are different features
        pairs = column[held // len(sample)] * np.int64(len(sample)) + held % len(sample)
        pairs = np.unique(pairs[pairs >= 0])
        feature = pairs // len(sample)
        df += np.bincount(feature, minlength=len(numbers))
        toxic += np.bincount(feature, label[pairs % len(sample)], len(numbers))
    weight = np.where(label > 0, 1 / shares.get(1, 1.0), 1 / shares.get(0, 1.0))
    telling = np.where(df >= MIN_DOCS, np.abs(toxic / np.maximum(df, 1) - label.mean()) * np.sqrt(df), 0)
    kept = np.argsort(-telling, kind="stable")[: min(MAX_FEATURES, int((telling > 0).sum()))]
    renumbered = np.zeros(len(numbers) + 1, np.int32)
    renumbered[kept] = np.arange(1, len(kept) + 1)
    table = renumbered[table]
    # Words without any such feature add nothing to their sentences.
    used = table.any(axis=1)[words]
    words, sentence_of = words[used].astype(np.int64), sentence_of[used].astype(np.int64)

    theta, speed = np.zeros(len(kept) + 1), np.full(len(kept) + 1, 1e-8)
    weight = weight / weight.sum()
    for _ in range(STEPS):
        score = BASE + np.bincount(sentence_of, theta[table].sum(axis=1)[words], len(doc_of))
        none_toxic = np.exp(-np.bincount(doc_of, np.logaddexp(0, score), len(label)))
        pull = np.where(label > 0, -none_toxic / np.maximum(1 - none_toxic, 1e-6), 1.0) * weight
        slope = pull[doc_of] / (1 + np.exp(-score))
        by_word = np.bincount(words, slope[sentence_of], len(table))
        step = sum(np.bincount(table[:, k], by_word, len(theta)) for k in range(table.shape[1]))
        speed += step**2
        rate_now = 0.5 / np.sqrt(speed)
        theta -= rate_now * step
        theta = np.sign(theta) * np.maximum(np.abs(theta) - rate_now * PENALTY / len(label), 0)
        theta[0] = 0
    feature_names = list(numbers)
    return ToxicityModel(BASE, {feature_names[f]: float(theta[n]) for n, f in enumerate(kept, 1) if abs(theta[n]) > 1e-3})


def sentence_scores(text: str | None, base: float, weights: dict[str, float], known: dict[str, float]) -> np.ndarray:
    """Log-odds of each sentence, minus infinity without a word that speaks for toxicity.

    So the many plain sentences of a long text add nothing. ``known`` keeps the scores of
    words already met.
    """
    sentences = [set(WORD.findall(s)) for s in SENTENCE_END.split((text or "").lower())]
    if len(known) > KNOWN_WORDS:
        known.clear()
    for word in set().union(*sentences).difference(known):
        known[word] = sum(weights.get(f, 0.0) for f in word_features(word))
    found = np.array([sum(map(known.__getitem__, s)) for s in sentences])
    return np.where(found > 0, base + found, -np.inf)


def score(text, model: ToxicityModel):
    """Column of document scores from 0 to 1 for a column of texts."""
    base, weights = model

    @F.arrow_udf("double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = {}
        for texts in batches:
            odds = (sentence_scores(t.as_py(), base, weights, known) for t in texts)
            yield pa.array([float(-np.expm1(-np.logaddexp(0, x).sum())) for x in odds], pa.float64())

    return of(text)


def offending_sentences(docs: DataFrame, model: ToxicityModel, least: float = 0.5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Rows (id, ``start``, ``sentence``, ``score``) of the sentences that score ``least`` or more."""
    base, weights = model

    def find(batches):
        known = {}
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ends = [(m.start(), m.end()) for m in SENTENCE_END.finditer(text or "")] + [(len(text or ""),) * 2]
                start = 0
                for stop, after in ends:
                    odds = sentence_scores(text[start:stop] if text else "", base, weights, known)[0]
                    if (p := float(1 / (1 + np.exp(-odds)))) >= least:
                        rows.append((doc, start, text[start:stop] if text else "", p))
                    start = after
            yield pd.DataFrame(rows, columns=["id", "start", "sentence", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(find, f"id {kind}, start long, sentence string, score double").withColumnRenamed("id", id_col)
