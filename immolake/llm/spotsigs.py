"""Document fingerprints by SpotSigs: which content words follow the common ones.

Common words such as *the* or *and* are spread evenly over running text and rare in menus,
lists and markup. Each of them anchors a signature: the chain of the next content words,
common words skipped. The set of a text's signatures is its fingerprint, and the likeness
of two texts is the Jaccard similarity of their sets. Texts without any anchor use every
word as one.

Near duplicates are searched among sets of similar length only, since sets whose lengths
differ by more than the threshold allows cannot be alike. Two sets that are alike also
share one of their rarest signatures, so only these are joined, and what they find is
compared whole. Everything runs as built-in column expressions.

Odd input: null texts count as empty; texts without a word are alike; texts that differ only
in case, punctuation or white space have equal fingerprints; repeated rows are members of
one class; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.session import stored

#: Common words of English, French, German and Spanish.
ANCHORS = """
the of and to in a is that it for was on as be with by
de la le les et des du un une que en est
der die das und den von zu mit ist nicht
el los las y se del por es
""".split()
CHAIN_WORDS = 3
SIMILARITY = 0.8


def _with(value, expression):
    """``expression`` of a value that is computed once, however often it occurs in there."""
    return F.transform(F.array(value), expression)[0]


def signatures(text, chain_words: int = CHAIN_WORDS):
    """Column of a text's signatures: a sorted array of distinct 64-bit hashes, never empty."""

    def from_words(words):
        def anchored(word, at):
            # Of the next few words, the first ones that are not common themselves.
            following = F.slice(words, at + 2, 3 * chain_words)
            return F.when(word.isin(ANCHORS), F.xxhash64(F.slice(F.filter(following, lambda w: ~w.isin("", *ANCHORS)), 1, chain_words)))

        def any_word(all_words):
            return F.transform(F.when(F.size(all_words) > 0, all_words).otherwise(F.array(F.lit(""))),
                               lambda word, at: F.xxhash64(F.slice(all_words, at + 1, chain_words)))

        return _with(F.array_compact(F.transform(words, anchored)),
                     lambda found: F.when(F.size(found) > 0, found).otherwise(_with(F.array_remove(words, ""), any_word)))

    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.sort_array(F.array_distinct(_with(words, from_words)))


def likeness(a, b):
    """Jaccard similarity, from 0 to 1, of two columns of signatures."""
    return _with(F.size(F.array_intersect(a, b)), lambda shared: shared / (F.size(a) + F.size(b) - shared))


def fingerprint(signatures):
    """A column of signatures as text: hexadecimal numbers in order."""
    return F.array_join(F.transform(signatures, F.hex), " ")


def signature_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Membership (id, ``class``) of all documents, and each distinct set once (``class``, ``signatures``)."""
    marked = stored(docs.select(F.col(id_col).alias("id"), signatures(F.col(text_col)).alias("signatures"))
                    .withColumn("class", F.xxhash64("signatures")))
    return (marked.select(F.col("id").alias(id_col), "class"),
            stored(marked.groupBy("class").agg(F.any_value("signatures").alias("signatures"))))


def similar_classes(classes: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (``a``, ``b``, ``likeness``) of distinct signature sets at least that alike.

    Sets are partitioned by length so that like sets lie in one partition or in neighbours.
    """
    each = classes.select("class", F.size("signatures").alias("n"), F.explode("signatures").alias("signature"))
    found_in = each.groupBy("signature").agg(F.count("*").alias("found_in"))
    rarest = F.sort_array(F.collect_list(F.struct("found_in", "signature")))
    # Two like sets share a signature among as many of their rarest as may be missing from the other, and one more.
    needed = F.col("n") - F.ceil(F.round(F.col("n") * similarity, 6)).cast("int") + 1
    keys = (each.join(found_in.where("found_in > 1"), "signature").groupBy("class", "n").agg(rarest.alias("rarest"))
            # Signatures found once only stand before all others and meet nothing.
            .withColumn("left", needed - (F.col("n") - F.size("rarest"))).where("left > 0")
            .select("class", "n", F.explode(F.slice("rarest", F.lit(1), F.col("left"))["signature"]).alias("signature")))
    keys = stored(keys.withColumn("part", F.floor(F.log(1 / similarity, F.col("n")) + 1e-9)))
    shorter = keys.select("signature", F.col("class").alias("a"), F.col("n").alias("n_a"), F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    longer = keys.select("signature", F.col("class").alias("b"), F.col("n").alias("n_b"), "part")
    pairs = (shorter.join(longer, ["signature", "part"])
             .where((F.col("n_a") < F.col("n_b")) | (F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b")))
             .where(F.col("n_a") >= F.col("n_b") * similarity - 1e-9).select("a", "b").distinct())
    sets_a, sets_b = (classes.select(F.col("class").alias(c), F.col("signatures").alias(f"of_{c}")) for c in "ab")
    return (pairs.join(sets_a, "a").join(sets_b, "b").select("a", "b", likeness(F.col("of_a"), F.col("of_b")).alias("likeness"))
            .where(F.col("likeness") >= similarity))
