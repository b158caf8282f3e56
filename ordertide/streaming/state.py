"""Custom stateful operators and state inspection."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("alert_time", T.TimestampType()),
        T.StructField("failures_in_span", T.LongType()),
    ]
)
FAILURE_STATE = T.StructType(
    [
        T.StructField("times_us", T.ArrayType(T.LongType())),
        T.StructField("ids", T.ArrayType(T.StringType())),
        T.StructField("alerted", T.BooleanType()),
    ]
)


def _first_alert(times_us: list, n: int, span_us: int):
    """Earliest failure with at least ``n`` failures, itself included, in [f - span, f]."""
    ts = sorted(times_us)
    lo = 0
    for hi, t in enumerate(ts):
        while ts[lo] < t - span_us:
            lo += 1
        # peers at the same instant all fall inside the span
        upto = hi
        while upto + 1 < len(ts) and ts[upto + 1] == t:
            upto += 1
        if upto - lo + 1 >= n:
            return t, upto - lo + 1
    return None


def repeated_failures(failed: DataFrame, n: int = 3, within: str = "10 minutes", delay: str = "30 minutes", remember: str = "1 day") -> DataFrame:
    """Alert once per order with ``n`` failed attempts within ``within``, in any arrival order.

    ``failed`` has ``order_id``, ``payment_id`` and ``event_time`` of failed
    attempts.  Failure times are kept per order in state, evaluated in event
    time order and counted once per payment id.  They are dropped when the
    cutoff passes the newest failure plus the span.  Of an order that has had its
    alert only that fact is kept, until the cutoff passes its latest failure by
    ``remember``; a burst within that time doesn't alert again.  So the state is
    bounded by the orders of that time.  Spark drops input rows that arrive behind
    the cutoff before they reach the state function, so ``delay`` is the lateness
    the detector tolerates.
    """
    span_us, remember_us = (int(pd.Timedelta(t).total_seconds() * 1_000_000) for t in (within, remember))

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        times, ids, alerted = ([], [], False)
        if state.exists:
            times, ids, alerted = list(state.get[0]), list(state.get[1]), bool(state.get[2])

        def keep(times: list, ids: list, alerted: bool, until_us: int) -> None:
            state.update((times, ids, alerted))
            state.setTimeoutTimestamp(max(until_us // 1000, state.getCurrentWatermarkMs() + 1))

        if alerted:
            latest = max([*times, *(int(pd.Timestamp(t).value // 1000) for b in batches for t in b["event_time"])])
            keep([latest], [], True, latest + remember_us)
            return
        seen = set(ids)
        for b in batches:
            for pid, ts in zip(b["payment_id"], b["event_time"]):
                if pid in seen:
                    continue
                seen.add(pid)
                ids.append(pid)
                times.append(int(pd.Timestamp(ts).value // 1000))
        hit = _first_alert(times, n, span_us)
        if hit is not None:
            keep([max(times)], [], True, max(times) + remember_us)
            yield pd.DataFrame([(key[0], pd.Timestamp(hit[0] * 1000), int(hit[1]))], columns=["order_id", "alert_time", "failures_in_span"])
            return
        keep(times, ids, False, max(times) + span_us)

    return (
        failed.withWatermark("event_time", delay)
        .groupBy("order_id")
        .applyInPandasWithState(step, ALERT_SCHEMA, FAILURE_STATE, "append", "EventTimeTimeout")
    )


def state_rows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Rows per stateful operator in a checkpoint, read with Spark's state metadata source."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    return meta.select("operatorId", "operatorName", "stateStoreName", "numPartitions", "minBatchId", "maxBatchId")


def state_row_count(spark: SparkSession, checkpoint: str, operator_id: int = 0, store: str = "default") -> int:
    """Number of keys held by one state store of a checkpoint at its latest batch."""
    df = spark.read.format("statestore").option("operatorId", operator_id).option("storeName", store).load(checkpoint)
    return df.select(F.count(F.lit(1))).first()[0]
