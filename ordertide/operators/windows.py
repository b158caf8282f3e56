"""Event-time windows: tumbling and sliding, half-open ``[start, end)``.

Windows are aligned to the epoch, so 1-, 2-, 5-, 10- and 15-minute windows
start on whole minutes and quarter hours in UTC and in India time alike.
Totals of sliding windows are put together from panes (:func:`sliding_totals`);
only jobs that list windows per row copy the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_window(df: DataFrame, time_col: str, length: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (one row per window a row falls in)."""
    w = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    return (
        df.withColumn("_window", w)
        .withColumn("window_start", F.col("_window.start"))
        .withColumn("window_end", F.col("_window.end"))
        .drop("_window")
    )


def keep_open_windows(df: DataFrame, wm_col: str = "wm_before") -> DataFrame:
    """Drop a row from those of its windows that had closed when it arrived.

    A window is closed once the cutoff in force has reached its end; a row
    behind the cutoff still counts in windows that are open.
    """
    wm = F.col(wm_col)
    return df.where(wm.isNull() | (F.col("window_end") > wm))


def keep_final_windows(df: DataFrame, final_col: str = "final_wm") -> DataFrame:
    """Keep windows that append mode has emitted: end at or before the final cutoff."""
    return df.where(F.col("window_end") <= F.col(final_col))


def sliding_totals(df: DataFrame, time_col: str, length_s: int, slide_s: int, keys, sums: dict[str, Column], wm_col: str | None = None, final_col: str = "final_wm") -> DataFrame:
    """Sums per emitted sliding window and key, from totals of panes.

    A pane is as long as the slide.  Rows are totalled once per pane, and the few pane
    totals, not the rows, are then added to each of the windows that cover the pane.

    With ``wm_col``, a row doesn't count in windows that had closed when it arrived.  A
    pane's rows are therefore totalled apart by how many of its windows they missed.
    ``final_col`` is the cutoff after the last run; windows that end later aren't final.
    """
    windows, slide_us = length_s // slide_s, slide_s * 1_000_000
    start = F.floor(F.unix_micros(time_col) / slide_us) * slide_us
    missed = F.floor((F.unix_micros(wm_col) - start) / slide_us) if wm_col else F.lit(0)
    panes = df.groupBy(*keys, start.alias("_pane"), F.greatest(F.coalesce(missed, F.lit(0)), F.lit(0)).alias("_missed")).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()], F.max(F.unix_micros(final_col)).alias("_final")
    )
    covering = panes.where(F.col("_missed") < windows).withColumn("_step", F.explode(F.sequence(F.col("_missed") + 1, F.lit(windows).cast("long"))))
    covering = covering.withColumn("_end", F.col("_pane") + F.col("_step") * slide_us).where(F.col("_end") <= F.col("_final"))
    ends = F.timestamp_micros("_end").alias("window_end")
    return covering.groupBy(F.timestamp_micros(F.col("_end") - length_s * 1_000_000).alias("window_start"), ends, *keys).agg(
        *[F.sum(name).alias(name) for name in sums]
    )
