"""Reports over the raw customer order topic, decoded from its Kafka records.

Records are decoded once with ``from_json`` against an explicit schema; a
truncated or malformed value gives nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.payload import customer_order, with_parsed
from ordertide.functions.time import local_date
from ordertide.operators.runs import assign_runs
from ordertide.operators.topk import top_n
from ordertide.operators.cutoff import attach, run_cutoffs
from ordertide.operators.windows import sliding_totals, with_window
from ordertide.plans import common
from ordertide.plans.layers import decode_topic
from ordertide.sources import tables

TOPIC_DELAY_SECONDS = 30


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_topic(tables.topic_records(spark, data_dir))


def topic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-null order_id from its record with the smallest (partition, offset)."""
    d = decoded(spark, data_dir).where(F.col("order_id").isNotNull())
    first = d.groupBy("order_id").agg(
        F.min_by(F.struct("customer", "amount", "order_ts", "event_time"), F.struct("partition", "offset")).alias("_f")
    )
    return first.select("order_id", "_f.customer", "_f.amount", "_f.order_ts", "_f.event_time")


def customer_spend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and spend per customer, each order id counted once."""
    o = topic_orders(spark, data_dir).where(F.col("order_ts").isNotNull())
    return o.groupBy("customer", local_date("event_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total_amount")
    )


def customer_record_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids carried by more than one record, with every copy's position."""
    recs = tables.topic_records(spark, data_dir)
    keyed = with_parsed(recs).select(
        customer_order()["order_id"].alias("order_id"),
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("_pos"),
        "value",
    ).where(F.col("order_id").isNotNull())
    agg = keyed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("_pos")).alias("positions"),
        (F.min("value") == F.max("value")).alias("same_value"),
    )
    return agg.where(F.col("copies") >= 2)


def top_customers_per_window(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` biggest-spending customers in each 10-minute window."""
    o = topic_orders(spark, data_dir).where(F.col("order_ts").isNotNull() & F.col("customer").isNotNull())
    win = with_window(o, "event_time", "10 minutes")
    per = win.groupBy("window_start", "window_end", "customer").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("spend"), F.count(F.lit(1)).alias("orders")
    )
    ranked = top_n(per, ["window_start"], [F.col("spend").desc(), F.col("customer").asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "customer", "spend", "orders")


def approx_distinct_customers_by_window(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact records and approximate distinct customers per 10-minute window."""
    d = decoded(spark, data_dir).where(F.col("order_ts").isNotNull())
    win = with_window(d, "event_time", "10 minutes")
    return win.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("customer", rsd).alias("customers")
    )


def _customer_windows(spark: SparkSession, data_dir: str, slide_s: int) -> DataFrame:
    d = decoded(spark, data_dir).where(F.col("order_ts").isNotNull())
    d = assign_runs(d, "kafka_ts", common.runs(spark, data_dir)).where(F.col("run_id").isNotNull())
    marks = run_cutoffs(d, common.runs(spark, data_dir), "event_time", TOPIC_DELAY_SECONDS)
    tagged = attach(d.select("customer", "amount", "event_time", "run_id"), marks, cols=("wm_before", "final_wm"))
    sums = {"order_count": F.lit(1), "total_amount": F.col("amount")}
    return sliding_totals(tagged, "event_time", 60, slide_s, ["customer"], sums, wm_col="wm_before")


def customer_spend_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and spend per customer per emitted 1-minute window, 30-second cutoff."""
    return _customer_windows(spark, data_dir, 60)


def customer_spend_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and spend per customer per emitted 1-minute window sliding by 30 seconds."""
    return _customer_windows(spark, data_dir, 30)
