"""Columns of vectors: which rows can be used, and their numbers as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str, largest: float) -> Column:
    """Whether a vector is there and all its entries are numbers below ``largest`` in size."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < largest)), F.lit(False))


def common_length(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have, the longer one on a tie; 0 for an empty table."""
    lengths = rows.groupBy(F.size(vector).alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else 0


def matrix(column: pa.Array | pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(kind)
