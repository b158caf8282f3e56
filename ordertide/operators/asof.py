"""As-of lookup of an instant in a small, ordered set of intervals.

Spark has no as-of join, and a range join compares every row with every
interval.  Here time is cut into buckets that are numbered in a cycle, like the
minutes of a week.  Each interval ``(lo, hi]`` is listed once for every bucket
number it meets, and rows find theirs with an equi-join on the number plus a
range check.  However long an interval is, it meets at most ``CYCLE`` numbers, so
the lookup table is bounded by the number of intervals and not by the time span:
an event dated far in the future costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_SECONDS = 60
CYCLE = 7 * 24 * 60


def _bucket(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(BUCKET_SECONDS * 1_000_000)).cast("long")


def _number(bucket: Column) -> Column:
    return F.pmod(bucket, F.lit(CYCLE).cast("long")).cast("int")


def interval_lookup(df: DataFrame, at_col: str, intervals: DataFrame, lo: str, hi: str, payload, few: bool = False) -> DataFrame:
    """Attach ``payload`` columns of the interval with ``lo < at <= hi``.

    Intervals must not overlap.  A null ``lo`` opens the earliest interval to
    the past.  Rows in no interval get nulls.  Spark broadcasts the lookup if its
    statistics prove it small; ``few`` says that the caller knows it to be, where
    the intervals are computed and have no statistics.
    """
    payload = list(payload)
    last = _bucket(F.col(hi))
    first = F.greatest(_bucket(F.col(lo)), last - F.lit(CYCLE - 1))
    buckets = intervals.where(F.col(hi).isNotNull()).select(
        F.explode(F.sequence(first, last)).alias("_bucket"),
        F.col(lo).alias("_lo"),
        F.col(hi).alias("_hi"),
        *[F.col(c).alias(f"_p_{c}") for c in payload],
    ).withColumn("_bucket", _number(F.col("_bucket")))
    if few:
        buckets = F.broadcast(buckets)
    at = F.col(at_col)
    keyed = df.withColumn("_bk", _number(_bucket(at)))
    cond = (keyed["_bk"] == buckets["_bucket"]) & (at <= buckets["_hi"]) & (buckets["_lo"].isNull() | (at > buckets["_lo"]))
    joined = keyed.join(buckets, cond, "left")
    return joined.select(*[keyed[c] for c in df.columns], *[F.col(f"_p_{c}").alias(c) for c in payload])
