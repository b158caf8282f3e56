"""Micro-batch outputs that a plain file sink can't give: late rows kept apart, and a board that is replaced as a whole.

Each is a ``foreachBatch`` body over a :class:`~ordertide.sources.versions.VersionedTable`.
The number of the last batch is part of the version that the batch publishes, so a batch
that Spark repeats after a stop changes nothing a second time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.time import local_date, seconds_between
from ordertide.operators.lines import has_lines, lines_revenue, lines_total, lines_units
from ordertide.plans import common
from ordertide.sources.versions import Version, VersionedTable


def first_orders(bronze_orders: DataFrame, with_lines: bool = True) -> DataFrame:
    """The first row of each order, however late; keys are kept for ever.

    ``with_lines`` passes over rows without lines or a valid time, as revenue jobs do.
    """
    rows = bronze_orders.where(F.col("event_time").isNotNull() & has_lines("items")) if with_lines else bronze_orders
    return rows.dropDuplicates(["order_id"])


def _done(version: Version, batch: DataFrame, batch_id: int) -> bool:
    """Whether the version includes this batch of this stream."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if version.note.get("stream", stream) != stream:
        raise RuntimeError("this table belongs to a stream with another checkpoint")
    return version.note.get("batch", -1) >= batch_id


def _note(batch: DataFrame, batch_id: int, **more) -> dict:
    return {"stream": batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"), "batch": batch_id, **more}


def split_late_batch(on_time: VersionedTable, late: VersionedTable, delay_seconds: int) -> Callable[[DataFrame, int], None]:
    """Write each batch of :func:`first_orders` to two tables of schema ``COUNTED_ORDERS``: orders on time, and orders behind the cutoff.

    The cutoff is the latest event time of earlier batches minus the delay.  It is kept
    with the late orders, so it survives a restart together with them.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        before = late.latest()
        if _done(before, batch, batch_id):
            return
        latest = before.note.get("latest_us")
        cutoff = F.timestamp_micros(F.lit(None if latest is None else latest - delay_seconds * 1_000_000).cast("long"))
        orders = batch.select(
            "order_id", "store_id", "event_time", local_date("event_time").alias("order_date"), "run_id", cutoff.alias("cutoff"),
            seconds_between(cutoff, "event_time").alias("behind_s"), lines_revenue("items").alias("revenue"), lines_units("items").alias("units"), *common.LINEAGE_COLS,
        ).persist()
        try:
            behind = F.coalesce(F.col("event_time") <= F.col("cutoff"), F.lit(False))
            reached = orders.agg(F.max(F.unix_micros("event_time"))).first()[0]
            if not _done(on_time.latest(), batch, batch_id):
                on_time.change(orders.where(~behind), note=_note(batch, batch_id))
            # Last, since a repeated batch needs the cutoff of the version before.
            late.change(orders.where(behind), note=_note(batch, batch_id, latest_us=max(filter(None, (latest, reached)), default=None)))
        finally:
            orders.unpersist()

    return body


def board_batch(board: VersionedTable) -> Callable[[DataFrame, int], None]:
    """Add each batch of :func:`first_orders` to a board of orders, revenue and latest order per outlet.

    The board is published as a whole.  Readers see the last complete one, also after a
    restart and while the next one is being written.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        before = board.latest()
        if _done(before, batch, batch_id):
            return
        new = batch.select("store_id", F.lit(1).cast("long").alias("orders"), lines_total("items").alias("revenue"), F.col("event_time").alias("last_order_time"))
        totals = board.read(before).unionByName(new).groupBy("store_id").agg(
            F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.max("last_order_time").alias("last_order_time")
        )
        board.replace(totals, _note(batch, batch_id))

    return body
