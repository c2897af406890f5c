"""Helpers for columns of embedding vectors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has the table's dimension and only finite entries.

    The dimension is the commonest length, of equally common ones the greatest. Null and
    empty vectors drop out.
    """
    lengths = rows.groupBy(F.size(vector_col).alias("size")).count().where("size > 0")
    commonest = lengths.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    finite = F.forall(vector_col, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN counts as greater
    return rows.where((F.size(vector_col) == F.lit(commonest)) & finite)


def as_matrix(column: pa.ListArray | pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def sample_matrix(rows: DataFrame, order: Sequence, vector_col: str, size: int) -> np.ndarray:
    """At most ``size`` vectors, the first in ``order``."""
    table = rows.orderBy(*order).select(vector_col).limit(size).toArrow()
    return as_matrix(table[vector_col])
