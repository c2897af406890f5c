"""Dense surrogate keys 1..N in a given order, without a single-partition window.

A global ``row_number()`` moves every row to one task. Instead the rows are
range-partitioned and sorted on the order columns, the result is checkpointed so
that every later read sees the same partitions, each partition is counted, and a
running offset per partition (one row per partition, so its size is bounded by the
partition count) is broadcast back and added to the position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immolake.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _running_offsets(counts: DataFrame, part: str) -> DataFrame:
    """Rows before each part (one row per part, so bounded by the part count)."""
    running = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(part, F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))


def dense_keys(df: DataFrame, order_cols: Sequence[str], key_col: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` numbering the rows 1..N ascending by ``order_cols`` (nulls first).

    Ties in ``order_cols`` get distinct keys in an unspecified order, so callers pass
    a unique order (a row id, or the distinct values of a dimension). The input is
    materialised once, so its plan runs a single time however the keys are assigned.
    """
    spark = df.sparkSession
    n = max(1, partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    base = cut_lineage(df)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ordered = cut_lineage(base.repartitionByRange(n, *order).sortWithinPartitions(*order))
    pos = ordered.withColumns({
        "_part": F.spark_partition_id(),
        "_mono": F.monotonically_increasing_id(),
    })
    counts = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (
        pos.join(F.broadcast(_running_offsets(counts, "_part")), on="_part", how="inner")
        .withColumn(key_col, (local + F.col("_offset") + 1).cast("bigint"))
        .drop("_part", "_mono", "_offset")
    )
