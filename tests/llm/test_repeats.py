import random

import pytest

from immolake.llm import repeats


def _brute_force(rows, window):
    """Kept words by comparing every window of every text."""
    texts = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, words in texts:
        for at in range(len(words) - window + 1):
            key = tuple(words[at: at + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at: at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    return sorted(out)


def _cut(spark, rows, window=repeats.WINDOW):
    df = spark.createDataFrame([(i, t, "clashes", "clashes") for i, t in rows], "doc_id bigint, text string, id string, digest string")
    return sorted((tuple(r) for r in repeats.without_repeats(df, window).select("doc_id", "n_words", "n_removed", "kept").collect()),
                  key=lambda r: (r[0] is None, r))


def _texts(seed, letters):
    """Made-up documents: random words, shared passages, copies with small changes, and runs of one word."""
    rng = random.Random(seed)
    words = lambda n: [f"w{rng.randrange(letters)}" for _ in range(n)]
    passages = [words(rng.randrange(10, 60)) for _ in range(5)]
    rows = []
    for i in range(120):
        text = words(rng.randrange(40))
        for _ in range(rng.randrange(3)):
            text += rng.choice(passages) + words(rng.randrange(20))
        if rows and rng.random() < 0.3:
            text = rng.choice(rows)[1].split() + ["é"]
            text[rng.randrange(len(text))] = "changed"
        if rng.random() < 0.1:
            text += ["same"] * rng.randrange(40)
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(text)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("letters", [2, 1000])
@pytest.mark.parametrize("crowded", [10, 10 ** 9])
@pytest.mark.parametrize("window", [5, 13])
def test_against_all_windows(spark, monkeypatch, letters, crowded, window):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 4000)
    monkeypatch.setattr(repeats, "DEALT_BYTES", 3000)
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "SAMPLED", 2)
    rows = _texts(letters, letters)
    assert _cut(spark, rows, window) == _brute_force(rows, window)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage), (2, None), (3, ""), (4, " \n "), (5, passage + " end"), (5, passage), (None, passage), (7, "w0 w1"), (8, "a b " + passage)]
    assert _cut(spark, rows) == [
        (1, 20, 0, passage), (2, 0, 0, ""), (3, 0, 0, ""), (4, 0, 0, ""), (5, 20, 20, ""), (5, 21, 20, "end"),
        (7, 2, 0, "w0 w1"), (8, 21, 20, "a b"), (None, 20, 0, passage)]
    assert _cut(spark, []) == []
    assert _cut(spark, [(2, passage), (2, passage)]) == [(2, 20, 0, passage)] * 2
