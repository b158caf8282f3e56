"""Top-n rows per group.

``row_number() <= n`` over a group lets Spark insert a partial group limit
before the shuffle, so each task forwards at most ``n`` rows per group and a
hot group never reaches a single task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols, order_cols, n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under a total order, numbered from 1."""
    g = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    w = Window.partitionBy(*g).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
