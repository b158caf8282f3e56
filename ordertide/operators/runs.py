"""Which scheduled run picks up a landed file.

A scheduled job starts every two minutes and reads the files that became
visible since the previous successful run.  A file uploaded at ``u`` is read by
the earliest SUCCEEDED run whose ``started_at`` is at or after ``u``; failed and
skipped runs read nothing.  Each successful run therefore owns the interval
``(previous start, own start]`` of upload times, and the lookup is an as-of
join on that interval (:func:`ordertide.operators.asof.interval_lookup`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.asof import interval_lookup


def successful_runs(job_runs: DataFrame) -> DataFrame:
    """SUCCEEDED runs in schedule order, with ``run_seq`` counting from 1.

    The job history is a small table with one row per scheduled run, so
    ordering it in a single window is cheap.  A run whose start wasn't recorded
    keeps its place in the schedule, but no file can be assigned to it.
    """
    ok = job_runs.where(F.col("status") == "SUCCEEDED").select("run_id", "scheduled_at", "started_at", "finished_at")
    order = Window.orderBy(F.coalesce("started_at", "scheduled_at"), "run_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return ok.withColumn("run_seq", F.row_number().over(order)).withColumn(
        "prev_started_at", F.max("started_at").over(earlier)
    ).drop("scheduled_at")


def assign_runs(df: DataFrame, at_col: str, runs: DataFrame, prefix: str = "run") -> DataFrame:
    """Add ``run_id``, ``run_seq``, ``run_started_at`` and ``run_finished_at``.

    ``runs`` comes from :func:`successful_runs`.  Rows that became visible after
    the last successful run started are not read yet and get nulls.
    """
    src = runs.select(
        "prev_started_at",
        "started_at",
        F.col("run_id").alias(f"{prefix}_id"),
        F.col("run_seq").alias(f"{prefix}_seq"),
        F.col("started_at").alias(f"{prefix}_started_at"),
        F.col("finished_at").alias(f"{prefix}_finished_at"),
    )
    return interval_lookup(
        df,
        at_col,
        src,
        lo="prev_started_at",
        hi="started_at",
        payload=[f"{prefix}_id", f"{prefix}_seq", f"{prefix}_started_at", f"{prefix}_finished_at"],
    )


def first_run_reaching(df: DataFrame, deadline_col: str, marks: DataFrame, level_col: str = "wm_after", prefix: str = "emitted") -> DataFrame:
    """The first run after which ``level_col`` (a non-decreasing cutoff) is at or past ``deadline``.

    Adds ``<prefix>_run_id``, ``<prefix>_run_seq`` and ``<prefix>_at`` (the
    run's finish); nulls when no run gets there.  The steps table has at
    most one row per run, so it is known to be small.
    """
    order = Window.orderBy("run_seq")
    steps = (
        marks.where(F.col(level_col).isNotNull())
        .withColumn("_prev", F.lag(level_col).over(order))
        .where(F.col("_prev").isNull() | (F.col(level_col) > F.col("_prev")))
        .select(
            F.col("_prev").alias("_lo"),
            F.col(level_col).alias("_hi"),
            F.col("run_id").alias(f"{prefix}_run_id"),
            F.col("run_seq").alias(f"{prefix}_run_seq"),
            F.col("finished_at").alias(f"{prefix}_at"),
        )
    )
    return interval_lookup(df, deadline_col, steps, lo="_lo", hi="_hi", payload=[f"{prefix}_run_id", f"{prefix}_run_seq", f"{prefix}_at"], few=True)
