"""What each scheduled run did: rows per stream, and the board it left behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.operators.cutoff import attach, is_late, run_cutoffs
from ordertide.operators.lines import line_count, lines_total
from ordertide.plans import common
from ordertide.plans.gold import DELAY_SECONDS


def progress_per_run(rows: DataFrame, runs: DataFrame, delay_seconds: int = DELAY_SECONDS, since: dt.datetime | None = None) -> DataFrame:
    """One row per run of ``runs``, also for runs that took nothing.

    ``rows`` carry ``run_id``, ``event_time``, and how many rows each stands for:
    ``taken`` from the stream's input and ``written`` to its table.  ``event_limit`` is the
    latest event time written so far minus the delay, and ``late_rows`` are those written
    at or before the limit of the run before.  ``since`` is the limit that earlier runs
    reached.
    """
    marks = run_cutoffs(rows.where("written > 0"), runs, "event_time", delay_seconds)
    reached = F.lit(since).cast("timestamp")
    marks = marks.withColumns({c: F.greatest(reached, c) for c in ("wm_before", "wm_after")})
    late = F.when(is_late("event_time", "wm_before"), F.col("written"))
    counts = attach(rows, marks, cols=("wm_before",)).groupBy("run_id").agg(
        F.sum("taken").alias("_in"), F.sum("written").alias("_out"), F.sum(late).alias("_late")
    )
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return marks.join(F.broadcast(counts), "run_id", "left").select(  # at most one row per run
        "run_id", number("_in").alias("rows_in"), number("_out").alias("rows_written"), F.col("wm_after").alias("event_limit"), number("_late").alias("late_rows")
    )


def scheduled_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and stream of the two-minute ingest: rows taken, rows written, the event-time limit and late rows.

    This computes for a whole history of runs what :func:`ordertide.streaming.jobs.scheduled_run`
    enters in its ledger run by run.
    """
    runs = common.runs(spark, data_dir).where(F.col("started_at").isNotNull())
    one = F.lit(1).alias("taken")
    orders = common.read_orders(spark, data_dir, cols=["items"]).select("run_id", "event_time", one, line_count("items").alias("lines"))
    payments = common.read_payments(spark, data_dir, cols=[]).select("run_id", "event_time", one, F.lit(1).alias("written"))
    streams = {
        "bronze_orders": orders.select("run_id", "event_time", "taken", F.lit(1).alias("written")),
        "bronze_payments": payments,
        "silver_order_lines": orders.withColumnRenamed("lines", "written"),
    }
    parts = [progress_per_run(rows, runs).withColumn("stream", F.lit(name)) for name, rows in streams.items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("run_id", "stream", "rows_in", "rows_written", "event_limit", "late_rows")


def outlet_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board after every run: orders, revenue and latest order time per outlet so far.

    Outlets appear from the run that reads their first order.  The streamed board is
    :func:`ordertide.streaming.outputs.board_batch`.
    """
    runs = common.runs(spark, data_dir).where(F.col("started_at").isNotNull()).select("run_id", "run_seq")
    rows = common.read_orders(spark, data_dir, cols=["order_id", "store_id", "items", *common.LINEAGE_COLS])
    rows = rows.select("order_id", "store_id", "event_time", "run_seq", lines_total("items").alias("revenue"), "uploaded_at", *common.LINEAGE_COLS)
    steps = common.first_read(rows, "order_id").groupBy("store_id", "run_seq").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.max("event_time").alias("last_order_time")
    )
    # An outlet has at most one step per run, and its totals stand until the next step.
    order = Window.partitionBy("store_id").orderBy("run_seq")
    totals = steps.select(
        "store_id",
        "run_seq",
        F.lead("run_seq").over(order).alias("_next"),
        F.sum("orders").over(order).alias("orders"),
        F.sum("revenue").over(order).cast("decimal(38,2)").alias("revenue"),
        F.max("last_order_time").over(order).alias("last_order_time"),
    )
    last = runs.select(F.max("run_seq")).scalar()
    shown = totals.withColumn("run_seq", F.explode(F.sequence("run_seq", F.coalesce(F.col("_next") - 1, last))))
    return shown.join(F.broadcast(runs), "run_seq").select("run_id", "store_id", "orders", "revenue", "last_order_time")
