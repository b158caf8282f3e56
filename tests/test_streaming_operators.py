"""Cutoff, window and deduplication behaviour of the streaming operators,
fed one hand-written batch per pass against one checkpoint."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

TICKET = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("event_time", T.StringType()), T.StructField("cents", T.LongType())])

# Tickets of a lunch counter on one day, made up for these tests: (id, clock time, cents).
# With six minutes of delay, the second pass moves the cutoff to 12:46 and the fourth to 13:01.
BATCHES = [
    [("soup", "12:31", 250), ("tea", "12:33", 40), ("platter", "12:38", 1250)],
    [("bun", "12:52", 75)],
    [("gum", "12:47", 10), ("cake", "12:41", 999)],
    [("mint", "13:07", 5)],
]


def _rows(batch):
    return [(i, f"2026-03-07 {t}:00", cents) for i, t, cents in batch]


def _stream(spark, landing):
    s = spark.readStream.schema(TICKET).json(landing)
    return s.withColumn("event_time", F.to_timestamp("event_time"))


def test_stream_stream_anti_join_is_rejected_so_unpaid_uses_outer_join(spark, tmp_path):
    from pyspark.errors import AnalysisException

    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    os.makedirs(a)
    os.makedirs(b)
    left = _stream(spark, a).withWatermark("event_time", "5 minutes")
    right = _stream(spark, b).withWatermark("event_time", "5 minutes").select(F.col("order_id").alias("rid"), F.col("event_time").alias("rt"))
    cond = (left["order_id"] == right["rid"]) & (right["rt"] >= left["event_time"]) & (right["rt"] <= left["event_time"] + F.expr("INTERVAL 15 MINUTES"))
    try:
        q = left.join(right, cond, "left_anti").writeStream.format("memory").queryName("anti_probe").start()
        q.stop()
        rejected = False
    except AnalysisException:
        rejected = True
    assert rejected
    q = left.join(right, cond, "left_outer").where(F.col("rid").isNull()).writeStream.format("memory").queryName("outer_probe").start()
    q.stop()
