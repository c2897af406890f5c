"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, decided by majority over the XXH64 hashes of its
word shingles. Two fingerprints are linked when they differ in at most ``RADIUS`` bits.

Candidates come from masks with a guarantee. Every bit position gets a non-zero vector of
RADIUS + 1 bits; the mask for vector v keeps the positions whose vector has an odd product
with v. For any RADIUS positions some v is orthogonal to all of their vectors, so that
mask hides exactly where two linked fingerprints differ: the pair meets in its table.

Odd input: a null or blank text has fingerprint 0 and links like any other; repeated rows
share their fingerprint; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.llm.batches import small_batches
from immolake.operators.components import connected_components
from immolake.session import cut_lineage

RADIUS = 3
SHINGLE_WORDS = 3
#: Distinct fingerprints compared at once. A fuller bucket is dealt out as pairs of blocks.
BLOCK = 8192


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit majority fingerprint of a text, as an unsigned number."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1:]
    spans = map(slice, starts[: len(last)].tolist(), last.tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[s], 42) for s in spans), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at: at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text, shingle_words: int = SHINGLE_WORDS):
    """Column of fingerprints as signed 64-bit numbers, for a column of texts."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(text)


def covering_masks(radius: int = RADIUS) -> list[int]:
    """The 2^(radius + 1) - 1 masks, as signed numbers."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for v in range(1, vectors + 1):
        bits = sum(1 << i for i in range(64) if (v & (i % vectors + 1)).bit_count() % 2)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def _spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``values``: one for each value but the roots."""
    found, rest = [], values
    while len(rest) > 1:
        root, rest, front = rest[0], rest[1:], [rest[0]]
        while front and len(rest):
            near = np.bitwise_count(rest ^ front.pop()) <= radius
            if near.any():
                hit = rest[near]
                found += [(root, x) for x in hit]
                front += list(hit)
                rest = rest[~near]
    return found


def _link_buckets(radius: int):
    keys = ["mask_no", "bucket", "block_a", "block_b"]

    def run(batches):
        held = None
        for batch in batches:
            if not len(batch):
                continue
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            key = held[keys].to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            if len(cuts):
                yield links(held["fp"].to_numpy(np.int64)[: cuts[-1]], cuts[:-1])
                held = held.iloc[cuts[-1]:]
        if held is not None:
            yield links(held["fp"].to_numpy(np.int64), [])

    def links(fps, cuts):
        found = [x for group in np.split(fps.view(np.uint64), cuts) for x in _spanning_links(group, radius)]
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return run


def linked_fingerprints(fps: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Components of the distinct fingerprints in column ``fp``: rows (node, component).

    Fingerprints without a link have no row. Each bucket returns a spanning set of links,
    never all its pairs. Buckets above ``BLOCK`` fingerprints are compared block by block,
    each pair of blocks in its own task, so none is cut short or held whole.
    """
    tables = F.array(*[F.struct(F.lit(n).alias("mask_no"), F.col("fp").bitwiseAND(F.lit(m)).alias("bucket"))
                       for n, m in enumerate(covering_masks(radius))])
    rows = fps.select("fp").distinct().select("fp", F.inline(tables))
    sizes = rows.groupBy("mask_no", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = (rows.join(sizes, ["mask_no", "bucket"]).withColumn("blocks", blocks).withColumn("own", own)
             .select("mask_no", "bucket", "fp", "own", F.explode(others).alias("other"))
             .select("mask_no", "bucket", F.least("own", "other").alias("block_a"),
                     F.greatest("own", "other").alias("block_b"), "fp"))
    keys = ["mask_no", "bucket", "block_a", "block_b"]
    links = (dealt.repartition(*keys).sortWithinPartitions(*keys)
             .mapInPandas(_link_buckets(radius), "a long, b long"))
    return connected_components(links)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: id, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, itself included.
    """
    with small_batches(docs.sparkSession):
        prints = cut_lineage(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    groups = fingerprint_groups(prints, radius).withColumnRenamed("first_id", "component_id")
    return prints.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For rows (id, fp): each distinct ``fp`` with ``root``, its group, and the group's smallest id."""
    first = prints.groupBy("fp").agg(F.min("id").alias("id"))
    nodes = linked_fingerprints(first, radius).withColumnRenamed("node", "fp")
    rooted = first.join(nodes, "fp", "left").select("fp", "id", F.coalesce("component", "fp").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("id").alias("first_id"))
    return rooted.join(roots, "root").select("fp", "root", "first_id")


def keep_one_per_group(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                       radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest id stays.

    Rows come back with all their columns. Of rows that share the smallest id one stays, the
    same on every run; a null id loses to any other. Texts are read once for their fingerprints
    and moved once, to the keys of the rows that stay.
    """
    key = [F.xxhash64(*docs.columns).alias("h1"), F.hash(*docs.columns).alias("h2")]
    with small_batches(docs.sparkSession):
        prints = cut_lineage(docs.select(F.col(id_col).alias("id"), *key, fingerprint(F.col(text_col), shingle_words).alias("fp")))
    groups = fingerprint_groups(prints, radius).select("fp", "root")
    first = F.min(F.struct(F.col("id").isNull(), "id", "h1", "h2")).alias("first")
    chosen = prints.join(groups, "fp").groupBy("root").agg(first).select("first.h1", "first.h2")
    rows = docs.select(*key, F.struct(*[F.col(c).alias(f"c{n}") for n, c in enumerate(docs.columns)]).alias("row"))
    kept = rows.join(chosen, ["h1", "h2"]).groupBy("h1", "h2").agg(F.any_value("row").alias("row"))
    return kept.select(*[F.col(f"row.c{n}").alias(c) for n, c in enumerate(docs.columns)])
