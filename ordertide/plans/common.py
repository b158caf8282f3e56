"""Inputs shared by the jobs: landed orders and payments with their run,
parsed event time and deduplicated forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.time import local_date, parse_event_time
from ordertide.operators.dedup import READ_ORDER, first_copy, one_per_key
from ordertide.operators.runs import assign_runs, successful_runs
from ordertide.sources import tables

ORDER_PAYLOAD_COLS = ["order_id", "store_id", "channel", "payment_method", "order_ts", "currency", "order_total", "items"]
PAYMENT_PAYLOAD_COLS = ["payment_id", "order_id", "payment_ts", "status", "amount", "method"]
LINEAGE_COLS = ["file_name", "kafka_partition", "kafka_offset"]


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful runs of the schedule, in order."""
    return successful_runs(tables.job_runs(spark, data_dir))


def read_orders(spark: SparkSession, data_dir: str, cols=None) -> DataFrame:
    """Landed order rows that a run has read, with ``event_time`` and run columns."""
    df = tables.order_landing(spark, data_dir)
    if cols is not None:
        needed = list(dict.fromkeys(list(cols) + ["uploaded_at", "order_ts"]))
        df = df.select(*needed)
    df = df.withColumn("event_time", parse_event_time("order_ts"))
    df = assign_runs(df, "uploaded_at", runs(spark, data_dir))
    return df.where(F.col("run_id").isNotNull())


def read_payments(spark: SparkSession, data_dir: str, cols=None) -> DataFrame:
    """Landed payment rows that a run has read, with ``event_time`` and run columns."""
    df = tables.payment_landing(spark, data_dir)
    if cols is not None:
        needed = list(dict.fromkeys(list(cols) + ["uploaded_at", "payment_ts"]))
        df = df.select(*needed)
    df = df.withColumn("event_time", parse_event_time("payment_ts"))
    df = assign_runs(df, "uploaded_at", runs(spark, data_dir))
    return df.where(F.col("run_id").isNotNull())


def distinct_orders(spark: SparkSession, data_dir: str, cols=ORDER_PAYLOAD_COLS, valid_time: bool = True, totals: dict | None = None) -> DataFrame:
    """One row per order_id (copies carry the same payload), with ``event_time``.

    With ``valid_time`` only orders whose event time parses are kept, and
    ``order_date`` (the business date at +05:30) is added.  Payload filters
    run before the deduplication, since every copy carries the same payload,
    so fewer rows are shuffled.  ``totals`` (name -> expression) are computed on
    every copy too: a total is one number to shuffle, an array of lines is many.
    Where the lines themselves are wanted, copies are dropped only after the shuffle.
    """
    cols = list(dict.fromkeys(["order_id", "order_ts"] + list(cols)))
    df = tables.order_landing(spark, data_dir).select(*cols, *[c.alias(name) for name, c in (totals or {}).items()]).withColumn("event_time", parse_event_time("order_ts"))
    if valid_time:
        df = df.where(F.col("event_time").isNotNull())
    if "items" in cols:
        df = df.repartition("order_id")  # else each part of a file is sorted with all its lines in memory, to drop few copies
    df = one_per_key(df, "order_id")
    if valid_time:
        df = df.withColumn("order_date", local_date("event_time"))
    return df


def distinct_payments(spark: SparkSession, data_dir: str, cols=PAYMENT_PAYLOAD_COLS, valid_time: bool = True, status: str | None = None) -> DataFrame:
    """One row per payment_id (copies carry the same payload), with ``payment_time``.

    ``status`` keeps only payments with exactly that status; the predicate
    reaches the Parquet scan.
    """
    cols = list(dict.fromkeys(["payment_id", "payment_ts"] + list(cols) + (["status"] if status else [])))
    df = tables.payment_landing(spark, data_dir).select(*cols)
    if status is not None:
        df = df.where(F.col("status") == status)
    df = df.withColumn("payment_time", parse_event_time("payment_ts"))
    if valid_time:
        df = df.where(F.col("payment_time").isNotNull())
    return one_per_key(df, "payment_id")


def first_read(df: DataFrame, key: str) -> DataFrame:
    """The first-read copy per key among rows tagged with a run."""
    return first_copy(df, key, READ_ORDER)
