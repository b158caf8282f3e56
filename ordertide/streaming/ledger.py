"""The run ledger: what every scheduled run read and wrote, per stream.

Entries are counted in the written tables, whose rows carry their run, and not taken from
the memory of the job.  So a run that stopped after some of its streams is entered in full
once it, or the next run, gets to the end, and a run without new files has its entries too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.plans.progress import progress_per_run
from ordertide.sources.schemas import RUN_LEDGER
from ordertide.sources.versions import VersionedTable


def record_runs(ledger: VersionedTable, tables: dict[str, tuple[DataFrame, DataFrame]], run_id: int) -> None:
    """Enter all runs up to ``run_id`` that the ledger lacks.

    ``tables`` maps each stream to its input and its written table, both with ``run_id``
    and ``event_time``.  Run ids grow with every run; only rows of new runs are read.
    The entries of all streams appear in one step.
    """
    spark, before = ledger.spark, ledger.latest()
    done = before.note.get("run_id")
    if done is not None and done >= run_id:
        return
    new = (F.col("run_id") > done) if done is not None else F.lit(True)
    # The latest limit per stream: one row each.
    limits = {r["stream"]: r["limit"] for r in ledger.read(before).groupBy("stream").agg(F.max("event_limit").alias("limit")).collect()}
    entries = spark.createDataFrame([], RUN_LEDGER)
    for stream, (source, written) in tables.items():
        rows = source.where(new).select("run_id", F.lit(None).cast("timestamp").alias("event_time"), F.lit(1).alias("taken"), F.lit(0).alias("written"))
        rows = rows.unionByName(written.where(new).select("run_id", "event_time", F.lit(0).alias("taken"), F.lit(1).alias("written")))
        runs = rows.select("run_id").union(spark.range(run_id, run_id + 1)).distinct().where(F.col("run_id") <= run_id)
        runs = runs.select("run_id", F.col("run_id").alias("run_seq"), *[F.lit(None).cast("timestamp").alias(c) for c in ("started_at", "finished_at")])
        entries = entries.unionByName(progress_per_run(rows, runs, since=limits.get(stream)).withColumn("stream", F.lit(stream)))
    ledger.change(entries.coalesce(1), note={"run_id": run_id})


def ledger_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, RUN_LEDGER)
