"""Packing tokenised documents into training sequences of a fixed capacity.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit; then its
smallest piece makes room for two unpacked pieces that fill the gap more tightly.

Pieces of equal length are interchangeable, so the plan is made on the counts of each length
alone: at most ``capacity`` numbers, however large the corpus. Each task numbers its own
pieces by length, running totals over the tasks make these numbers global, and a piece finds
its place by its length and number. Texts are read once and never shuffled.

Odd input: a null text counts as empty and packs as its end mark alone; repeated rows are
packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.llm.batches import release_memory, small_batches
from immolake.llm.bpe import WordIds
from immolake.session import stored

CAPACITY = 2048
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents, with ``task`` and ``number``: the how-manieth of its length there."""
    # A broadcast value lives as long as its worker process, and so do the words met there.
    shared = docs.sparkSession.sparkContext.broadcast(WordIds(tokenizer))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        release_memory()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for n, text in enumerate(part.column("text").to_pylist()):
                    ids = shared.value.of_text(text) + end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start: 4 * (start + capacity)]
                        rows.append((n, piece, start, len(own) // 4, zlib.crc32(own), task, seen[len(own)]))
                        seen[len(own)] += 1
                columns = np.array(rows, np.int64).reshape(-1, 7).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(columns[0])), *(pa.array(c) for c in columns[1:])],
                    ["id", "piece", "start", "length", "ids_crc32", "task", "number"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    return source.mapInArrow(cut, f"id {source.schema['id'].dataType.simpleString()}, piece long, start long, "
                                  "length long, ids_crc32 long, task long, number long")


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Sequences for ``counts[length]`` pieces of each length: (how many alike, lengths in each)."""
    capacity, left, plan = len(counts) - 1, counts.copy(), []
    while left.any():
        own, gap = [], capacity

        def take(length):
            own.append(length)
            left[length] -= 1

        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            take(int(fits[-1]))
            gap -= own[-1]
        while gap and (pair := _tighter_pair(left, room := gap + min(own), min(own))):
            left[min(own)] += 1
            own.remove(min(own))
            for length in pair:
                take(length)
            gap = room - sum(pair)
        need = Counter(own)
        times = 1 + min(int(left[length]) // n for length, n in need.items())
        for length, n in need.items():
            left[length] -= n * (times - 1)
        plan.append((times, own))
    return plan


def _tighter_pair(left: np.ndarray, room: int, least: int) -> tuple[int, int] | None:
    """Two unpacked lengths whose sum is over ``least`` and as near to ``room`` as can be."""
    there = left[: room + 1] > 0
    for total in range(room, least, -1):
        both = there[1:total] & there[1:total][::-1]
        if total % 2 == 0 and left[total // 2] < 2:
            both[total // 2 - 1] = False
        if both.any():
            a = int(both.argmax()) + 1
            return a, total - a
    return None


def pack(docs: DataFrame, tokenizer, capacity: int = CAPACITY, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: where it lies in its document, and in which sequence at what offset.

    Documents end with ``end_id``; only those longer than ``capacity`` are cut.
    """
    spark = docs.sparkSession
    with small_batches(spark):
        pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col))
    by_task = pieces.groupBy("length", "task").count()
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]

    slots, sequence, taken = [], 0, Counter()
    for times, lengths in plan_sequences(counts):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + times, sequence - taken[length], offset))
            taken[length] += times
            offset += length
        sequence += times
    places = spark.createDataFrame(slots, "length long, first long, past long, shift long, offset long")

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("number") + F.col("before"))
    # The slots number some thousands at most: each exhausts a length or ends a sequence's pattern.
    placed = numbered.join(F.broadcast(places), "length").where("number >= first AND number < past")
    return placed.select(F.col("id").alias(id_col), F.col("piece").cast("int").alias("piece"), "start", "length",
                         "ids_crc32", (F.col("number") + F.col("shift")).alias("sequence_id"), "offset")
