"""Hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

The search is exact and uses an inverted multi-index. Each half of a vector has a codebook, and
a pair of codes is a cell. For an anchor, a heap visits cells by the sum of two half-score
bounds: the product with the code's centre plus what the code's radius can add. It stops once
no unvisited cell can hold a row that a window of scores still wants.

Rows are dealt to index parts by their id, so that no crowded cell falls to one task, and each
part answers every anchor. The codebooks come from a bounded sample of ``SAMPLE`` rows; they
decide how soon a search can stop, never what it finds.

Vectors hold whole numbers, and so do scores. Odd input: rows without a label or vector, with
null entries, of another length than most, or longer than 2^31 take no part; of rows with the
same id only the first by label and vector counts; equal scores go by the smaller id; an empty
table gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolake.llm.vectors import as_matrix, sample_matrix, whole_vectors

SAMPLE = 4096
CODES = 16
#: Rows scored at once between two looks at the heap.
LUMP = 2048
#: Vector entries that one index part may hold.
PART_ENTRIES = 1 << 25

BEST = "array<struct<minus: bigint, id: bigint>>"


def codebook(points: np.ndarray, codes: int = CODES, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by Lloyd's rounds."""
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(0).permutation(len(centres))[:codes]]
    for _ in range(rounds):
        own = nearest(points, centres)
        for code in range(len(centres)):
            if (own == code).any():
                centres[code] = points[own == code].mean(axis=0)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The closest centre of each point."""
    own = np.empty(len(points), np.int64)
    for at in range(0, len(points), 1 << 14):
        part = points[at: at + (1 << 14)]
        own[at: at + len(part)] = ((centres ** 2).sum(axis=1) - 2 * part @ centres.T).argmin(axis=1)
    return own


class MultiIndex:
    """Rows in the cells of two half-vector codebooks."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, books: list[np.ndarray]):
        self.cut, self.books = books[0].shape[1], books
        halves = [vectors[:, : self.cut].astype(float), vectors[:, self.cut:].astype(float)]
        codes = [nearest(half, book) for half, book in zip(halves, books)]
        self.radii = []
        for half, book, own in zip(halves, books, codes):
            radius = np.full(len(book), -np.inf)  # a code without rows never leads anywhere
            np.maximum.at(radius, own, np.sqrt(((half - book[own]) ** 2).sum(axis=1)))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def search(self, query: np.ndarray, own_id: int, label: int, same_label: bool,
               windows: list[tuple[int, int]], take: int) -> list[list[tuple[int, int]]]:
        """For each window (lowest, highest score) the first ``take`` rows as (-score, id)."""
        bounds = []
        for half, book, radius in zip((query[: self.cut], query[self.cut:]), self.books, self.radii):
            half = half.astype(float)
            reach = np.where(np.isfinite(radius), radius, 0) * np.linalg.norm(half)
            bounds.append(np.where(np.isfinite(radius), book @ half + reach, -np.inf))
        slack = 1 + 1e-9 * sum(np.abs(b[np.isfinite(b)]).max() for b in bounds)  # scores are whole, bounds are rounded
        codes = [np.argsort(-b, kind="stable")[: np.isfinite(b).sum()] for b in bounds]
        (first, first_codes), (second, second_codes) = [(b[c].tolist(), c.tolist()) for b, c in zip(bounds, codes)]
        best: list[list[tuple[int, int]]] = [[] for _ in windows]

        def bound(a, b):
            return first[a] + second[b] + slack

        heap = [(-bound(0, 0), 0, 0)]
        while heap:
            wanted = min(low if len(found) < take else max(low, -found[-1][0]) for (low, _), found in zip(windows, best))
            lump, size = [], 0
            while heap and size < LUMP and -heap[0][0] >= wanted:
                _, a, b = heapq.heappop(heap)
                if b + 1 < len(second):
                    heapq.heappush(heap, (-bound(a, b + 1), a, b + 1))
                if b == 0 and a + 1 < len(first):
                    heapq.heappush(heap, (-bound(a + 1, 0), a + 1, 0))
                cell = first_codes[a] * len(self.books[1]) + second_codes[b]
                start, end = self.starts[cell], self.starts[cell + 1]
                if start < end:
                    lump.append(slice(start, end))
                    size += end - start
            if not lump:
                break
            vectors, ids, labels = (np.concatenate([column[s] for s in lump]) for column in (self.vectors, self.ids, self.labels))
            scores = (vectors @ query).astype(np.int64)
            fit = ((labels == label) == same_label) & (ids != own_id)
            ids, scores = ids[fit], scores[fit]
            for n, (low, high) in enumerate(windows):
                inside = (scores >= low) & (scores <= high)
                own_ids, own_scores = ids[inside], scores[inside]
                if len(own_ids) > take:
                    near = own_scores >= np.partition(own_scores, -take)[-take]
                    own_ids, own_scores = own_ids[near], own_scores[near]
                best[n] = sorted([*best[n], *zip((-own_scores).tolist(), own_ids.tolist())])[:take]
        return best


def _search_parts(books, kind, same_label: bool, take: int):
    """Task: the rows of an index part come first, then the queries that it answers."""

    def run(batches):
        part, held, index = None, [], None
        for batch in batches:
            numbers = batch.column("part").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for at, end in zip(cuts, cuts[1:]):
                if at == end:
                    continue
                rows, number = batch.slice(at, end - at), numbers[at]
                if part != number // 2:
                    part, held, index = number // 2, [], None
                if number % 2 == 0:
                    held.append(rows)
                    continue
                if held:
                    table = pa.Table.from_batches(held)
                    ids, first = np.unique(table["id"].to_numpy(), return_index=True)
                    index = MultiIndex(as_matrix(table["vector"], kind)[first], ids, table["label"].to_numpy()[first], books)
                    held = []
                if index is not None:
                    yield answers(index, rows)

    def answers(index, rows):
        out = []
        vectors = as_matrix(rows.column("vector"), kind)
        for vector, own_id, label, windows in zip(vectors, *(rows.column(c).to_pylist() for c in ("id", "label", "windows"))):
            found = index.search(vector, own_id, label, same_label, [(w["low"], w["high"]) for w in windows], take)
            out += [(own_id, n, [{"minus": m, "id": i} for m, i in best]) for n, best in enumerate(found) if best]
        best = pa.list_(pa.struct([("minus", pa.int64()), ("id", pa.int64())]))
        columns = list(zip(*out)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), best))], ["id", "window", "best"])

    return run


class Searcher:
    """Searches a table of rows (id, label, vector) for many queries at once."""

    def __init__(self, rows: DataFrame):
        n, dimension, square = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(_square("vector"))).first()
        self.empty = n == 0
        if self.empty:
            return
        # The narrowest numbers in which products and their sums are exact.
        spark_kind, self.kind = next((s, k) for s, k, limit in (
            ("float", np.float32, 2 ** 24), ("double", np.float64, 2 ** 53), ("bigint", object, np.inf)) if square < limit)
        self.exact = f"array<{spark_kind}>"
        # Queries that are a hundredth of the rows weigh no more than the rows when sent to 100 parts.
        self.parts = max(-(-n * dimension // PART_ENTRIES), min(100, -(-n // 4096)))
        sample = sample_matrix(rows, [F.xxhash64("id"), "id", "label", "vector"], "vector", SAMPLE)
        self.books = [codebook(half) for half in (sample[:, : dimension // 2], sample[:, dimension // 2:])]
        self.rows = rows

    def best(self, queries: DataFrame, same_label: bool, take: int) -> DataFrame:
        """For queries (id, label, vector, windows) the first ``take`` rows in each window: (id, window, best)."""
        columns = ["id", F.col("label").cast("long").alias("label"), F.col("vector").cast(self.exact).alias("vector")]
        own = F.pmod(F.xxhash64("id"), F.lit(self.parts)).cast("int").alias("part")
        every = F.explode(F.sequence(F.lit(0), F.lit(self.parts - 1))).alias("part")
        none = F.lit(None).cast(queries.schema["windows"].dataType).alias("windows")
        dealt = (self.rows.select(own, F.lit(0).alias("asks"), *columns, none)
                 .union(queries.select(every, F.lit(1).alias("asks"), *columns, "windows"))
                 .repartitionById(self.parts, F.col("part")).sortWithinPartitions("part", "asks", "id", "label", "vector"))
        found = dealt.mapInArrow(_search_parts(self.books, self.kind, same_label, take), f"id bigint, window int, best {BEST}")
        # One short list from each part.
        merged = found.groupBy("id", "window").agg(F.flatten(F.collect_list("best")).alias("best"))
        return merged.select("id", "window", F.slice(F.array_sort("best"), 1, take).alias("best"))


def _square(vector: str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, c: total + c.cast("double") * c)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_share: str = "0.8",
         id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector") -> DataFrame:
    """Hard negatives of each anchor and positive.

    An anchor's positives are its ``positives`` most similar rows of the same label. For each of
    them, the negatives are the first ``negatives`` rows of other labels whose score lies between
    ``least_share`` (a decimal number) of the positive's score and that score. Rows: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.
    """
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = whole_vectors(named.where("id is not null and label is not null"), "vector").where(_square("vector") < 2.0 ** 62)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    search = Searcher(usable.drop("is_anchor"))
    if search.empty:
        return rows.sparkSession.createDataFrame([], schema)
    first = F.min(F.struct("label", "vector")).alias("row")
    anchors = usable.where("is_anchor").groupBy("id").agg(first).select("id", "row.*")

    everything = F.expr(f"array(struct({-2 ** 62}L as low, {2 ** 62}L as high))")
    found = search.best(anchors.withColumn("windows", everything), True, positives).select("id", F.col("best").alias("positives"))
    low = f"cast(ceil(-p.minus * cast('{least_share}' as decimal(9, 8))) as bigint)"
    wanted = (found.join(anchors, "id")
              .withColumn("windows", F.expr(f"transform(positives, p -> struct({low} as low, -p.minus as high))")))
    negative = search.best(wanted.select("id", "label", "vector", "windows"), False, negatives)
    pairs = negative.join(found, "id").select("id", F.get("positives", F.col("window")).alias("p"), F.posexplode("best").alias("at", "n"))
    return pairs.select(
        F.col("id").alias("anchor_id"), F.col("p.id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
        F.col("n.id").alias("negative_id"), (-F.col("p.minus")).alias("positive_score"), (-F.col("n.minus")).alias("negative_score"))
