"""Quality counts against a plain count, and thresholds that follow each group."""

import random
import re

from immolake.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[at: at + 8]) for at in range(len(words) - 7)]
    repeated = {at + k for at, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_counts():
    rng = random.Random(9)
    texts = [None, "", "\n \n", "é é x\x1cy", "a b c d e f g h", "a " * 9, "a b c d e f g h a b c d e f g h", "x\nx\n x\nx "]
    texts += ["".join(rng.choice(["a", "b", " ", "\n", "#", "é "]) for _ in range(rng.randrange(200))) for _ in range(200)]
    for text in texts:
        assert quality.text_counts(text) == plain_counts(text), text
    assert quality.text_counts("word " * 400_000)[5] == 400_000


def test_thresholds_follow_the_group(spark):
    rng = random.Random(1)

    def text(symbols):
        return " ".join(f"w{rng.randrange(10**6)}" + "#" * (rng.random() < symbols) for _ in range(100))

    rows = [(n, text(0.02), "en", "news", 0) for n in range(400)] + [(n, text(0.9), "en", "code", 0) for n in range(400, 800)]
    rows += [(800, text(0.9), "en", "news", 0), (801, text(0.9), "en", "code", 0), (802, text(0.02), "en", "tiny", 0), (803, "short", "en", "news", 0),
             (804, "the same eight words again and again here " * 5, "en", "news", 0), (805, text(0.0), None, None, 0), (806, None, None, "news", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, counts int")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(docs).collect()}
    assert judged[800] == (False, False) and judged[801] == judged[802] == judged[805] == (False, True)
    assert judged[803] == judged[804] == judged[806] == (True, False)
    assert all(judged[n][1] for n in range(800))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {n for n, (_, good) in judged.items() if good}
    assert quality.judge(docs.limit(0)).collect() == quality.keep_good(docs.limit(0)).collect() == []


def test_junk_heavy_sources_keep_their_limits(spark):
    """Made-up texts; in some sources many share a fault: symbols in three of ten words, or half of the lines repeated."""
    rng = random.Random(2)

    def text(fault):
        words = [f"w{rng.randrange(10**6)}" + "#" * (fault == "symbols" and n % 10 < 3) for n in range(60)]
        lines = [" ".join(words[at: at + 6]) for at in range(0, 60, 6)]
        return "\n".join(lines + words[:1] * 12 if fault == "lines" else lines)

    made = [(source, fault if n % 10 < tenths else None) for source, size, tenths, fault in [
        ("clean", 1500, 0, None), ("mixed", 400, 4, "lines"), ("spam", 350, 8, "symbols"), ("small", 40, 4, "symbols")] for n in range(size)]
    docs = spark.createDataFrame([(n, text(fault), "en", source) for n, (source, fault) in enumerate(made)] + [(-1, None, "xx", "empty")],
                                 "doc_id long, text string, lang string, source string")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(docs).collect()}
    assert judged.pop(-1) == (True, False)
    assert judged == {n: (False, fault is None) for n, (_, fault) in enumerate(made)}
