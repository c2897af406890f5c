"""First-copy and latest-copy selection, built to survive one key holding many rows.

A sponsored link can account for a large share of all rows. A window partitioned by
link would send all of its rows to one task. Both selections are one aggregation that
carries the whole chosen row: it is combined map-side, so a hot key costs one row per
input partition. Exactly one row per key comes back, also when rows arrive twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, *keys: str, order: str = "row_id") -> DataFrame:
    """Keep, for each exact value of ``keys`` (the link by default), one row with the lowest ``order``.

    Nulls are equal. The kept rows are returned whole and unchanged.
    """
    return _chosen(df, keys or ("link",), F.min_by, order)


def latest_per_key(df: DataFrame, key: str = "link", time_col: str = "seen_at",
                   tiebreak: str = "row_id") -> DataFrame:
    """Keep, for each non-null ``key``, one row latest by ``(time_col, tiebreak)``."""
    return _chosen(df.where(F.col(key).isNotNull()), (key,), F.max_by, F.struct(time_col, tiebreak))


def _chosen(df: DataFrame, keys: tuple[str, ...], choose: Callable[..., Column], order: str | Column) -> DataFrame:
    # The keys are not repeated in the row: links are long, and a later join on them then needs no new shuffle.
    row = F.struct(*[c for c in df.columns if c not in keys])
    return df.groupBy(*keys).agg(choose(row, order).alias("_row")).select(*[c if c in keys else f"_row.{c}" for c in df.columns])
