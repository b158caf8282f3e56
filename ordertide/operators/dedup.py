"""Deduplication of landed records.

Records land at least once: the producer re-sends orders at new offsets and
the landing bridge re-lands whole files.  Copies of an order carry the same
payload, so one row per key is kept, chosen deterministically as the copy that
was read first (earliest upload, then file name, partition and offset).

Both helpers are hash-partitioned aggregations on the key with a map-side
partial step, so repeated keys collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order in which landed copies are read: earliest upload first, then file,
# partition and offset.  Runs pick files in upload order, so this is also the
# order of first reading.
READ_ORDER = ("uploaded_at", "file_name", "kafka_partition", "kafka_offset")


def first_copy(df: DataFrame, keys, order=READ_ORDER) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    All columns of ``df`` are kept.  Rows with a null key form one group.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    chosen = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(chosen.alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])


def one_per_key(df: DataFrame, keys) -> DataFrame:
    """One row per key when all copies of a key are known to be equal."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.dropDuplicates(keys)
