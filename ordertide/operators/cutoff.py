"""Run-indexed cutoffs: the batch form of a streaming cutoff.

In a micro-batch stream with one batch per scheduled run, the cutoff in
force while run ``k`` executes is the latest event time read in runs before
``k`` minus the allowed delay; it never moves back.  After run ``k`` it is the
latest event time read up to and including ``k`` minus the delay.

Given rows already tagged with their run, these helpers compute both values
per run from a per-run maximum (a partial aggregate whose output has one row
per run), so replaying a whole day of runs costs one extra narrow pass over
the event-time column instead of hundreds of micro-batches.  The per-run table
is bounded by the run schedule and is broadcast back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def run_cutoffs(rows: DataFrame, runs: DataFrame, time_col: str, delay_seconds: int, run_col: str = "run_id") -> DataFrame:
    """Per successful run: ``run_max``, ``wm_before``, ``wm_after`` and ``final_wm``.

    ``rows`` are the rows that feed the cutoff (tagged with ``run_col``);
    ``runs`` comes from :func:`ordertide.operators.runs.successful_runs`.
    ``final_wm`` is the cutoff after the last run.
    """
    per_run = (
        rows.where(F.col(time_col).isNotNull() & F.col(run_col).isNotNull())
        .groupBy(F.col(run_col).alias("run_id"))
        .agg(F.max(time_col).alias("run_max"))
    )
    delay = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    order = Window.orderBy("run_seq")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    through = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        runs.select("run_id", "run_seq", "started_at", "finished_at")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            "run_seq",
            "started_at",
            "finished_at",
            "run_max",
            (F.max("run_max").over(before) - delay).alias("wm_before"),
            (F.max("run_max").over(through) - delay).alias("wm_after"),
            (F.max("run_max").over(everything) - delay).alias("final_wm"),
        )
    )


def combine_min(left: DataFrame, right: DataFrame) -> DataFrame:
    """Global cutoff of two inputs under the min policy, per run.

    An input that has seen no data yet holds the global cutoff back, so the
    result is null until both inputs have one.
    """
    def smaller(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.least(a, b))

    l = left.select("run_id", "run_seq", "started_at", "finished_at", *[F.col(c).alias(f"l_{c}") for c in ("wm_before", "wm_after", "final_wm")])
    r = right.select("run_id", *[F.col(c).alias(f"r_{c}") for c in ("wm_before", "wm_after", "final_wm")])
    j = l.join(r, "run_id")
    return j.select(
        "run_id",
        "run_seq",
        "started_at",
        "finished_at",
        smaller(F.col("l_wm_before"), F.col("r_wm_before")).alias("wm_before"),
        smaller(F.col("l_wm_after"), F.col("r_wm_after")).alias("wm_after"),
        smaller(F.col("l_final_wm"), F.col("r_final_wm")).alias("final_wm"),
    )


def attach(rows: DataFrame, marks: DataFrame, cols=("wm_before", "final_wm"), run_col: str = "run_id") -> DataFrame:
    """Broadcast the per-run cutoff table back onto the rows.

    The table has exactly one row per successful run, a bound set by the
    schedule rather than the data, so it is broadcast without measuring it
    (measuring would force the per-run aggregate over the data early).
    """
    small = marks.select(F.col("run_id").alias(run_col), *cols)
    return rows.join(F.broadcast(small), run_col, "left")


def is_late(time_col: str = "event_time", wm_col: str = "wm_before") -> Column:
    """A row is late when its event time is at or before the cutoff in force."""
    return F.coalesce(F.col(time_col) <= F.col(wm_col), F.lit(False))
