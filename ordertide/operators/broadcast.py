"""Broadcast only what is proven small.

Dimension tables and per-run tables are small by nature, but a broadcast that
grows with the data fails executors, so their size is measured before the hint
is given; beyond the limit Spark plans a shuffle join instead.  Tables are
measured each time, since they may have grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df
