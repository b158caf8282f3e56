"""Money arithmetic on decimals; amounts are never summed as floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_AMOUNT = T.DecimalType(38, 2)


def line_amount(qty="qty", unit_price="unit_price") -> Column:
    """qty x unit_price as decimal(38,2); null when either side is null."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q.cast(T.DecimalType(10, 0)) * p).cast(LINE_AMOUNT)


def zero_if_null(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast(LINE_AMOUNT))
