"""Passages that repeat across documents, and texts without them.

A passage repeats where ``WINDOW`` words or more in a row also stand in a document with a
smaller id. Every word starts a suffix; suffixes with the same first words belong to one
subtree, and its nodes at depth ``WINDOW`` or deeper are the repeats.

Sending each suffix to the group of its own prefix would copy a text as many times as a window
has words. So suffixes are sampled: of the prefixes of ``PREFIX`` words inside a window, the one
with the smallest hash names the group. Equal windows choose alike, and neighbouring windows
mostly share their choice and travel together as one segment. Groups hold a bounded amount of
text. Where a prefix alone would overfill its group, as in a passage that a large part of all
documents share, it is lengthened to the whole window, and such windows are counted by Spark's
own aggregation, which combines copies before they are sent.

Odd input: a null or blank text has no words; texts shorter than a window lose nothing; rows
with the same id don't take words from each other; a row without id keeps all its words; an
empty table gives an empty result. Ids are whole numbers.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolake.llm.batches import small_batches
from immolake.session import stored

WINDOW = 13
PREFIX = 3
#: Text in bytes that one group of suffixes holds on average.
GROUP_BYTES = 16 << 20
#: Text that a task collects before it deals segments to their groups.
DEALT_BYTES = 8 << 20
#: A prefix with more segments than this is lengthened. They are estimated on one document in SAMPLED.
CROWDED = 50_000
SAMPLED = 64

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Windows:
    """The windows of several texts in UTF-8, as positions in one line of all their words."""

    def __init__(self, line: bytes, counts: np.ndarray, window: int):
        """``line``: the words of all texts with a space between them; ``counts``: how many words each text has."""
        self.line, words = line, line.split()
        self.first_word = np.cumsum(counts) - counts
        ends = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" ")) + 1
        self.begins = np.concatenate(([0], ends, [len(line) + 1])) if words else np.zeros(1, np.int64)
        self.hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
        lengths = np.maximum(counts - window + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), lengths)
        #: The place of each window in the line, and in its own text.
        self.own_start = np.arange(len(self.text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.start = self.first_word[self.text] + self.own_start
        self.window = window

    @classmethod
    def of_texts(cls, texts: list[bytes], window: int) -> Windows:
        words = [text.split() for text in texts]
        return cls(b" ".join([b" ".join(own) for own in words if own]), np.array([len(own) for own in words], np.int64), window)

    def gram_hashes(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each place of the line on."""
        total = np.zeros(max(len(self.hashes) - size + 1, 0), np.uint64)
        for at in range(size):
            total = (total ^ self.hashes[at: at + len(total)]) * _ODD
            total ^= total >> np.uint64(31)
        return total

    def words(self, first: int, past: int) -> bytes:
        return self.line[self.begins[first]: self.begins[past] - 1]

    def segments(self, prefix: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows that choose the same prefix: its hash, the first window, and the one past the last."""
        if not len(self.start):
            return (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
        grams, low = self.gram_hashes(prefix), np.uint64(255)
        chosen = np.full(len(self.start), ~np.uint64(0))
        for at in range(self.window - prefix + 1):
            # The place stands in the lowest bits, so the first of equal prefixes wins.
            np.minimum(chosen, grams[self.start + at] & ~low | np.uint64(at), out=chosen)
        place = self.start + (chosen & low).astype(np.int64)
        cuts = np.flatnonzero(np.diff(place, prepend=-1))
        return grams[place[cuts]], cuts, np.append(cuts[1:], len(place))


def _collected(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            held.append(batch.slice(at, 256))
            size += held[-1].column("text").nbytes
            if size >= most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _deal_segments(groups: int, crowded: np.ndarray, window: int):
    """Task: pack the segments of some texts into one compressed piece for each group."""

    def run(batches):
        packer = pa.Codec("zstd", 3)
        for table in _collected(batches, DEALT_BYTES):
            windows = Windows.of_texts(table["text"].to_pylist(), window)
            prefix, first, past = windows.segments(PREFIX)
            plain = ~np.isin(prefix, crowded)
            prefix, first, past = prefix[plain], first[plain], past[plain]
            group = ((prefix * _ODD >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            ids, digests = (table[c].to_numpy()[windows.text[first]] for c in ("id", "digest"))
            starts = windows.own_start[first]
            begins, ends = windows.begins[windows.start[first]], windows.begins[windows.start[past - 1] + window] - 1
            rows = []
            for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                if len(own):
                    line, texts = windows.line, [slice(*cut) for cut in zip(begins[own].tolist(), ends[own].tolist())]
                    # Differences of rising ids pack better than the ids.
                    head = np.stack([np.diff(ids[own], prepend=0), digests[own], starts[own], past[own] - first[own] + window - 1])
                    body = head.tobytes() + b" ".join([line[cut] for cut in texts])
                    rows.append((int(group[own[0]]), len(own), len(body), packer.compress(body, asbytes=True)))
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["group", "segments", "size", "packed"])

    return run


def _repeats_in_groups(window: int):
    """Task: one group of segments; return the stretches of words that repeat."""

    def run(batches):
        packer, heads, texts = pa.Codec("zstd"), [], []
        for batch in batches:
            for n, size, packed in zip(*(batch.column(c).to_pylist() for c in ("segments", "size", "packed"))):
                body = packer.decompress(packed, size, asbytes=True)
                steps, digests, starts, counts = np.frombuffer(body, np.int64, 4 * n).reshape(4, n)
                heads.append(np.stack([np.cumsum(steps), digests, starts, counts]))
                texts.append(body[32 * n:])
        if texts:
            ids, digests, starts, counts = np.concatenate(heads, axis=1)
            own, first, past = repeated_runs(Windows(b" ".join(texts), counts, window), ids)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[own], digests[own], starts[own] + first, starts[own] + past)],
                                             ["id", "digest", "start", "end"])

    return run


def repeated_runs(windows: Windows, ids: np.ndarray) -> np.ndarray:
    """Text number, first word and the word past the last of each run of windows that also stand under a smaller id.

    A hash tells which suffixes can meet at the depth of a window; the nodes there are told apart
    by their words.
    """
    if not len(windows.start):
        return np.zeros((3, 0), np.int64)
    hashes = windows.gram_hashes(windows.window)[windows.start]
    order = np.argsort(hashes, kind="stable")
    sorted_hashes, own_ids = hashes[order], ids[windows.text]
    cuts = np.flatnonzero(np.diff(sorted_hashes, prepend=~sorted_hashes[:1]))
    sizes = np.diff(cuts, append=len(order))
    by_hash = own_ids[order]
    several = np.minimum.reduceat(by_hash, cuts) != np.maximum.reduceat(by_hash, cuts)
    meeting = order[np.repeat(several, sizes)]
    meeting = meeting[np.argsort(own_ids[meeting], kind="stable")]
    nodes: dict[bytes, int] = {}
    begins = windows.begins[windows.start[meeting]].tolist()
    ends = (windows.begins[windows.start[meeting] + windows.window] - 1).tolist()
    line, own = windows.line, own_ids[meeting].tolist()
    again = np.fromiter((nodes.setdefault(line[a:b], i) < i for a, b, i in zip(begins, ends, own)), bool, len(own))
    repeated = np.sort(meeting[again])
    starts, text = windows.own_start[repeated], windows.text[repeated]
    new = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(text, prepend=-1) != 0))
    last = np.append(new[1:], len(repeated)) - 1 if len(new) else new
    return np.stack([text[new], starts[new], starts[last] + windows.window])


def _crowded_prefixes(texts: DataFrame, window: int) -> np.ndarray:
    """Hashes of the prefixes that would overfill their group; each stands for more than ``CROWDED`` segments."""

    def prefixes(batches):
        for table in _collected(batches, DEALT_BYTES):
            found = Windows.of_texts(table["text"].to_pylist(), window).segments(PREFIX)[0]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["prefix"])

    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0)
    counts = sample.mapInArrow(prefixes, "prefix long").groupBy("prefix").count()
    return counts.where(F.col("count") * SAMPLED > CROWDED).toPandas()["prefix"].to_numpy(np.int64).view(np.uint64)


def _crowded_windows(crowded: np.ndarray, window: int):
    """Task: every window with a crowded prefix, by a digest of its words."""

    def run(batches):
        import xxhash

        for table in _collected(batches, DEALT_BYTES):
            windows = Windows.of_texts(table["text"].to_pylist(), window)
            prefix, first, past = windows.segments(PREFIX)
            own = np.flatnonzero(np.repeat(np.isin(prefix, crowded), past - first))
            words = [xxhash.xxh3_128_digest(windows.words(at, at + window)) for at in windows.start[own].tolist()]
            text = windows.text[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(table["id"].to_numpy()[text]), pa.array(table["digest"].to_numpy()[text]), pa.array(windows.own_start[own]),
                 pa.array(words, pa.binary())], ["id", "digest", "start", "words"])

    return run


def _with_digest(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (id, digest, text); the digest tells rows with the same id apart, and is 0 if there are none."""
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    unique = ids.groupBy("id").count().where("id is not null and count > 1").isEmpty()
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.lit(0).cast("long") if unique else F.xxhash64(text)
    return docs.select(F.col(id_col).cast("long").alias("id"), digest.alias("digest"), text.cast("binary").alias("text"))


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """For texts (id, digest, text) the stretches of words that repeat: (id, digest, start, end), overlapping ones apart."""
    texts = texts.where("id is not null")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    copies = (2 * window - PREFIX) // 4  # a segment has about so many words for each word it moves on
    groups = max(1, -(-size * max(copies, 1) // GROUP_BYTES))
    crowded = _crowded_prefixes(texts, window)
    dealt = texts.mapInArrow(_deal_segments(groups, crowded, window), "group long, segments long, size long, packed binary")
    kind = "id long, digest long, start long, end long"
    spans = dealt.repartitionById(groups, F.col("group").cast("int")).mapInArrow(_repeats_in_groups(window), kind)
    if len(crowded):
        windows = stored(texts.mapInArrow(_crowded_windows(crowded, window), "id long, digest long, start long, words binary"))
        first = windows.groupBy("words").agg(F.min("id").alias("first"))
        again = windows.join(first, "words").where("id > first")
        spans = spans.union(again.select("id", "digest", "start", F.col("start") + window))
    return spans


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed``, the ``spans`` removed, and the ``kept`` words joined by a space."""
    texts = _with_digest(docs, id_col, text_col)
    with small_batches(docs.sparkSession):
        spans = stored(repeated_spans(texts, window))
    span = F.struct("start", "end")
    by_text = spans.groupBy("id", "digest").agg(F.sort_array(F.collect_set(span)).alias("spans"))

    @F.arrow_udf("n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept string")
    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(column, spans):
            words, merged, kept, at = text.as_py().split(), [], [], 0
            for start, end in ((s["start"], s["end"]) for s in own.as_py() or []):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            for s in merged:
                kept += words[at: s["start"]]
                at = s["end"]
            kept += words[at:]
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "spans": merged, "kept": b" ".join(kept).decode()})
        long, text = pa.int64(), pa.string()
        return pa.array(rows, pa.struct([("n_words", long), ("n_removed", long), ("spans", pa.list_(pa.struct([("start", long), ("end", long)]))), ("kept", text)]))

    joined = texts.join(by_text, ["id", "digest"], "left")
    return joined.select(F.col("id").alias(id_col), cut("text", "spans").alias("cut")).select(id_col, "cut.*")
