"""Running totals that no single task has to compute for a whole group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys, order: str, value: str, out: str, block: int) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's rows up to this one's ``order``, itself included.

    ``order`` is a whole number, such as a minute, and ``block`` of them form a block.
    Blocks are totalled first, so a task orders the few block totals of a group or the
    rows of one block, but never all rows of a group.  Rows of equal ``order`` get the
    same total.  Null keys form a group of their own; rows with a null ``order`` are left out.
    """
    keys = list(keys)
    rows = df.where(F.col(order).isNotNull()).withColumn("_block", F.floor(F.col(order) / block))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "_block").agg(F.sum(value).alias("_total")).withColumn("_start", F.sum("_total").over(earlier))
    starts = starts.select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_block").alias("_of_block"), "_start")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], F.col("_block") == F.col("_of_block"))
    within = Window.partitionBy(*keys, "_block").orderBy(order)  # up to the last row of equal order
    total = F.coalesce("_start", F.lit(0)) + F.coalesce(F.sum(value).over(within), F.lit(0))
    return rows.join(starts, same).withColumn(out, total).select(*df.columns, out)
