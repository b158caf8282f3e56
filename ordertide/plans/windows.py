"""Running counts and order totals by event-time window under a cutoff.

These are the basic windowing jobs on landed orders: a running count with no
cutoff, a running distinct count, and 10-minute tumbling and sliding totals
whose windows are emitted once, when the cutoff has passed their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.operators.broadcast import small
from ordertide.operators.cutoff import attach, run_cutoffs
from ordertide.operators.windows import sliding_totals, with_window
from ordertide.plans import common
from ordertide.sources import tables
from ordertide.operators.dedup import READ_ORDER

TOTALS_DELAY_SECONDS = 5 * 60


def _cumulative_per_run(spark: SparkSession, data_dir: str, per_run: DataFrame, value: str) -> DataFrame:
    runs = common.runs(spark, data_dir).select("run_id", "run_seq")
    upto = Window.orderBy("run_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # per_run has at most one row per successful run, a bound set by the schedule
    j = runs.join(F.broadcast(per_run), "run_id", "left")
    return j.select("run_id", F.coalesce(F.sum("_n").over(upto), F.lit(0)).cast("long").alias(value))


def running_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each successful run: landed order rows read so far, however late."""
    rows = common.read_orders(spark, data_dir, cols=[])
    per_run = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    return _cumulative_per_run(spark, data_dir, per_run, "total_rows")


def running_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each successful run: distinct order ids read so far."""
    rows = common.read_orders(spark, data_dir, cols=["order_id"])
    first = rows.groupBy("order_id").agg(F.min("run_seq").alias("_seq"))
    runs = common.runs(spark, data_dir).select("run_id", F.col("run_seq").alias("_seq"))
    per_run = first.groupBy("_seq").agg(F.count(F.lit(1)).alias("_n")).join(small(runs), "_seq").select("run_id", "_n")
    return _cumulative_per_run(spark, data_dir, per_run, "distinct_orders")


def _order_totals(spark: SparkSession, data_dir: str, slide_s: int) -> DataFrame:
    rows = common.read_orders(spark, data_dir, cols=["order_total"]).where(F.col("event_time").isNotNull())
    marks = run_cutoffs(rows, common.runs(spark, data_dir), "event_time", TOTALS_DELAY_SECONDS)
    tagged = attach(rows.select("order_total", "event_time", "run_id"), marks, cols=("wm_before", "final_wm"))
    sums = {"order_count": F.lit(1), "total_amount": F.col("order_total")}
    totals = sliding_totals(tagged, "event_time", 600, slide_s, [], sums, wm_col="wm_before")
    return totals.withColumn("total_amount", F.col("total_amount").cast("decimal(38,2)"))


def tumbling_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and total per emitted 10-minute window, 5-minute cutoff."""
    return _order_totals(spark, data_dir, 600)


def sliding_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and total per emitted 10-minute window sliding by 5 minutes."""
    return _order_totals(spark, data_dir, 300)


def window_results_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling and sliding totals side by side, tagged and sorted."""
    t = tumbling_order_totals(spark, data_dir).withColumn("window_type", F.lit("TUMBLING"))
    s = sliding_order_totals(spark, data_dir).withColumn("window_type", F.lit("SLIDING"))
    cols = ["window_type", "window_start", "window_end", "order_count", "total_amount"]
    return t.select(*cols).unionByName(s.select(*cols)).orderBy("window_type", "window_start")


def window_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2-minute window, sliding by 30 seconds, that each order falls in."""
    from ordertide.functions.time import parse_event_time
    from ordertide.operators.dedup import first_copy

    rows = tables.order_landing(spark, data_dir).select("order_id", "order_ts", *READ_ORDER)
    first = first_copy(rows, "order_id").withColumn("event_time", parse_event_time("order_ts")).where(F.col("event_time").isNotNull())
    return with_window(first.select("order_id", "event_time"), "event_time", "2 minutes", "30 seconds")
