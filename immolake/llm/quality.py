"""Quality rules whose thresholds adapt to each language and source.

Each document gets a few measures: symbols, repeated lines and repeated passages per word,
and the mean word length. Quantile sketches of these measures are built per language and
source in one pass and merged upwards. The fewer documents a source has, the more its
thresholds are those of its language, and a small language leans on the whole corpus alike.

A document far outside the usual range of its group is rejected. The upper limit is reckoned
from the median and the lower quartile, the lower limit from the median and the upper one, so
junk does not widen a limit until it makes up half of the source. Beyond that the language
decides: no limit lies further out than a fixed margin from its quartiles. A kind of text that
is odd for its language is therefore kept only where it makes up a quarter of the language.

Odd input: a null text has no words; documents below ``MIN_WORDS`` words or with too many
repeated words are rejected whatever their group; null languages and sources form groups of
their own; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.session import stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
#: Documents that a group needs for thresholds entirely of its own.
MIN_GROUP = 300
#: A threshold lies this many middle ranges (twice the way from the median to a quartile) from the median.
REACH = 6.0

COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

#: Measure: (expression over the counts, least middle range, whether low values are odd too).
MEASURES = {
    "symbols": ("n_symbols / n_words", 0.02, False),
    "dup_lines": ("n_dup_lines / n_lines", 0.06, False),
    "repeats": ("n_repeat_words / n_words", 0.045, False),
    "word_length": ("word_chars / n_words", 0.5, True),
}


def text_counts(text: str | None) -> tuple[int, ...]:
    """The numbers of ``COUNTS`` for one text. Words are runs without ASCII white space."""
    text = text or ""
    words = text.encode().split()
    blank = sum(map(text.count, " \t\n\r\x0b\x0c"))
    lines = [line for line in text.split("\n") if line.encode().split()]
    repeated = 0
    if len(words) > WINDOW_WORDS:
        codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        n = len(words) - WINDOW_WORDS + 1
        windows = np.zeros(n, np.uint64)
        for at in range(WINDOW_WORDS):
            windows = (windows ^ codes[at: at + n]) * np.uint64(0x9E3779B97F4A7C15)
            windows ^= windows >> np.uint64(29)
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            edges = np.zeros(len(words) + 1, np.int64)
            again = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
            np.add.at(edges, again, 1)
            np.add.at(edges, again + WINDOW_WORDS, -1)
            repeated = int((np.cumsum(edges) > 0).sum())
    return (len(words), len(text) - blank, sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)), repeated)


def counts(text):
    """Column of the struct ``COUNTS`` for a column of texts."""

    @F.arrow_udf(COUNTS)
    def of(texts: pa.Array) -> pa.Array:
        names = [c.split()[0] for c in COUNTS.split(", ")]
        found = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(names))
        return pa.StructArray.from_arrays([pa.array(column) for column in found.T], names)

    return of(text)


def base_failed(c):
    """Whether a document fails the rules that hold for every group; ``c``: its counts."""
    return (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])


def _measures(c: str) -> dict:
    parts = {name: rule[0].split(" / ") for name, rule in MEASURES.items()}
    return {name: F.try_divide(F.col(f"{c}.{a}"), F.col(f"{c}.{b}")) for name, (a, b) in parts.items()}


def _ranges() -> list:
    """For each sketched measure its usual range, the range around its quartiles, and how far the group stands for itself."""
    ranges = []
    for name, (_, least, _) in MEASURES.items():
        low, mid, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.5, 0.75))
        measured, margin = F.kll_sketch_get_n_double(F.col(name)), F.lit(REACH * least)
        ranges.append(F.when(measured > 0, F.struct(
            F.least(measured / MIN_GROUP, F.lit(1.0)).alias("share"),
            (mid - F.greatest(2 * REACH * (high - mid), margin)).alias("least"), (mid + F.greatest(2 * REACH * (mid - low), margin)).alias("most"),
            (low - margin).alias("floor"), (high + margin).alias("ceiling"))).alias(name))
    return ranges


def _blended(name: str, bound: str, own: str, broader: str):
    """A bound of a group, moved towards that of the broader group where it has few documents."""
    share, value, other = F.col(f"{own}.{name}.share"), F.col(f"{own}.{name}.{bound}"), F.col(f"{broader}.{name}.{bound}")
    return F.coalesce(share * value + (1 - share) * other, other)


def group_thresholds(measured: DataFrame) -> DataFrame:
    """Rows (lang, source, ``limits``) from rows (lang, source, ``counts``).

    ``limits`` has for each measure the least and the greatest usual value.
    """
    sketches = stored(measured.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(m).alias(name) for name, m in _measures("counts").items()]))

    def merged(*keys):
        return sketches.groupBy(*keys).agg(*[F.kll_merge_agg_double(name).alias(name) for name in MEASURES])

    overall = merged().select(F.struct(*_ranges()).alias("overall"))
    languages = merged("lang").select("lang", F.struct(*_ranges()).alias("own")).join(F.broadcast(overall)).select("lang", F.struct(*[
        F.struct(*[_blended(name, bound, "own", "overall").alias(bound) for bound in ("least", "most", "floor", "ceiling")]).alias(name)
        for name in MEASURES]).alias("by_lang"))
    sources = sketches.select("lang", "source", F.struct(*_ranges()).alias("own"))
    limits = []
    for name, (_, _, both) in MEASURES.items():
        least = F.greatest(_blended(name, "least", "own", "by_lang"), F.col(f"by_lang.{name}.floor")) if both else F.lit(float("-inf"))
        most = F.least(_blended(name, "most", "own", "by_lang"), F.col(f"by_lang.{name}.ceiling"))
        limits.append(F.struct(least.alias("least"), most.alias("most")).alias(name))
    return (sources.alias("s").join(languages.alias("l"), F.expr("s.lang <=> l.lang"))
            .select("s.lang", "s.source", F.struct(*limits).alias("limits")))


def _usual(c: str, limits: str):
    """Whether all measures lie within the limits of the document's group."""
    inside = F.lit(True)
    for name, value in _measures(c).items():
        inside &= F.coalesce(value.between(F.col(f"{limits}.{name}.least"), F.col(f"{limits}.{name}.most")), F.lit(True))
    return inside


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """One row per document: id, the ``counts``, ``base_failed`` and ``kept``."""
    measured = stored(docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                                  counts(F.col(text_col)).alias("counts")))
    limits = group_thresholds(measured)
    judged = (measured.alias("d").join(limits.alias("g"), F.expr("d.lang <=> g.lang AND d.source <=> g.source"))
              .withColumn("base_failed", base_failed(F.col("counts"))))
    return judged.select(F.col("id").alias(id_col), "counts", "base_failed",
                         (~F.col("base_failed") & _usual("counts", "limits")).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The documents that pass, with all their columns.

    Texts are measured once for the thresholds and again for the verdict, which costs less
    than moving them through a join with their measures.
    """
    rows = docs.select(F.struct(*[F.col(c).alias(f"c{n}") for n, c in enumerate(docs.columns)]).alias("row"),
                       F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), counts(F.col(text_col)).alias("counts"))
    limits = stored(group_thresholds(rows.select("lang", "source", "counts")))
    passed = (rows.alias("d").join(limits.alias("g"), F.expr("d.lang <=> g.lang AND d.source <=> g.source"))
              .where(~base_failed(F.col("counts")) & _usual("counts", "limits")))
    return passed.select(*[F.col(f"row.c{n}").alias(c) for n, c in enumerate(docs.columns)])
