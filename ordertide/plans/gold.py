"""Gold tables with streaming semantics, evaluated run by run over whole tables.

The streaming jobs read new files every scheduled run, keep a cutoff two
minutes behind the latest event time, drop rows that are late when they
arrive, and emit each window or unmatched order once the cutoff has passed
it.  The functions here reproduce that outcome exactly: every row is tagged
with its run, the cutoff in force at each run comes from per-run maxima,
and late and final are plain predicates.  Nothing is collected; the per-run
table is bounded by the schedule and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.broadcast import small
from ordertide.functions.time import millis_between, parse_event_time, seconds_between
from ordertide.operators.dedup import READ_ORDER, first_copy
from ordertide.operators.lines import explode_lines, has_lines, lines_revenue, lines_units
from ordertide.operators.runs import first_run_reaching
from ordertide.operators.cutoff import attach, combine_min, is_late, run_cutoffs
from ordertide.operators.windows import keep_final_windows, sliding_totals, with_window
from ordertide.plans import common
from ordertide.sources import tables

DELAY_SECONDS = 120
PAY_WITHIN_MINUTES = 15


def _within():
    return F.expr(f"INTERVAL {PAY_WITHIN_MINUTES} MINUTES")


def counted_orders(spark: SparkSession, data_dir: str, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """First-read copy of every order with lines and a valid time, flagged ``late``.

    The cutoff follows the line stream: the latest event time among lines
    read before a run, minus the delay.  An order is late when its first-read
    copy is at or behind the cutoff of the run that read it.

    Copies of an order carry its event time, and a copy is never read before
    the first one, so the running maximum over first-read copies equals the
    running maximum over all rows: the cutoff is computed from the
    deduplicated orders, and both branches share one shuffle of the landing
    table.
    """
    rows = common.read_orders(spark, data_dir, cols=["order_id", "store_id", "items", *common.LINEAGE_COLS])
    rows = rows.where(F.col("event_time").isNotNull() & has_lines("items"))
    first = common.first_read(
        rows.select(
            "order_id", "store_id", lines_revenue("items").alias("revenue"), lines_units("items").alias("units"),
            "event_time", "run_id", "uploaded_at", *common.LINEAGE_COLS,
        ),
        "order_id",
    )
    marks = run_cutoffs(first, common.runs(spark, data_dir), "event_time", delay_seconds)
    first = attach(first, marks, cols=("wm_before", "final_wm"))
    return first.withColumn("late", is_late("event_time", "wm_before"))


def _tumbling(counted: DataFrame) -> DataFrame:
    on_time = counted.where(~F.col("late")).select("order_id", "store_id", "event_time", "revenue", "units", "final_wm")
    win = keep_final_windows(with_window(on_time, "event_time", "1 minute"))
    return win.groupBy("window_start", "window_end", "store_id").agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("units").alias("units"),
    )


def _sliding(counted: DataFrame) -> DataFrame:
    sums = {"revenue": F.col("revenue"), "order_count": F.lit(1), "units": F.col("units")}
    return sliding_totals(counted.where(~F.col("late")), "event_time", 120, 30, ["store_id"], sums)


def gold_store_revenue_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units per outlet per emitted 1-minute window."""
    return _tumbling(counted_orders(spark, data_dir))


def gold_store_revenue_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and units per outlet per emitted 2-minute window sliding by 30 seconds."""
    return _sliding(counted_orders(spark, data_dir))


def sliding_overcount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet: sliding revenue over tumbling revenue (near 4 for 2 min / 30 s)."""
    counted = counted_orders(spark, data_dir)
    zero = F.lit(0).cast("decimal(38,2)")
    sliding = _sliding(counted).groupBy("store_id").agg(F.sum("revenue").alias("sliding_revenue"))
    tumbling = _tumbling(counted).groupBy("store_id").agg(F.sum("revenue").alias("tumbling_revenue"))
    # Grouped together, not joined, so that orders without an outlet are one row too.
    both = sliding.unionByName(tumbling, allowMissingColumns=True).groupBy("store_id").agg(
        *[F.coalesce(F.sum(c), zero).cast("decimal(38,2)").alias(c) for c in ("sliding_revenue", "tumbling_revenue")]
    )
    return both.withColumn(
        "ratio",
        F.when(F.col("tumbling_revenue") != 0, F.col("sliding_revenue").cast("double") / F.col("tumbling_revenue").cast("double")),
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet: gold revenue against a direct sum, gap split into late and open parts."""
    counted = counted_orders(spark, data_dir).withColumn("window_end", F.window("event_time", "1 minute").end)
    zero = F.lit(0).cast("decimal(38,2)")
    emitted = F.col("window_end") <= F.col("final_wm")
    per_store = counted.groupBy("store_id").agg(
        F.sum(F.when(~F.col("late") & emitted, F.col("revenue"))).alias("gold_revenue"),
        F.sum(F.when(F.col("late"), F.col("revenue"))).alias("late_revenue"),
        F.sum(F.when(~F.col("late") & ~emitted, F.col("revenue"))).alias("open_revenue"),
    )
    # The direct sum takes the copy that the windows take: the first one with a time and lines.
    landed = tables.order_landing(spark, data_dir).where(parse_event_time("order_ts").isNotNull())
    copies = landed.select("order_id", "store_id", lines_revenue("items").alias("rev"), (~has_lines("items")).alias("_empty"), *READ_ORDER)
    silver = first_copy(copies, "order_id", ("_empty", *READ_ORDER)).groupBy("store_id").agg(F.sum("rev").alias("silver_revenue"))
    measures = ("gold_revenue", "silver_revenue", "late_revenue", "open_revenue")
    out = silver.unionByName(per_store, allowMissingColumns=True).groupBy("store_id").agg(
        *[F.coalesce(F.sum(c), zero).cast("decimal(38,2)").alias(c) for c in measures]
    )
    return out.withColumn(
        "difference", (F.col("silver_revenue") - F.col("gold_revenue")).cast("decimal(38,2)")
    )


def late_order_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders the gold windows dropped as late: a side table for later correction.

    Spark has no side output for rows a cutoff drops, so they are found by
    comparing each order's first-read copy with the cutoff of its run.
    """
    from ordertide.functions.time import local_date

    late = counted_orders(spark, data_dir).where(F.col("late"))
    return late.select(
        "order_id",
        "store_id",
        "event_time",
        local_date("event_time").alias("order_date"),
        "run_id",
        F.col("wm_before").alias("cutoff"),
        seconds_between("wm_before", "event_time").alias("behind_s"),
        "revenue",
        "units",
        *common.LINEAGE_COLS,
    )


def corrected_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outlet revenue with recovered late orders added and shown apart."""
    from ordertide.functions.time import local_date

    counted = counted_orders(spark, data_dir).withColumn("order_date", local_date("event_time"))
    zero = F.lit(0).cast("decimal(38,2)")
    return counted.groupBy("order_date", "store_id").agg(
        F.coalesce(F.sum("revenue"), zero).alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("revenue"))), zero).alias("late_revenue"),
        F.count_if(F.col("late")).alias("late_orders"),
    )


def backfill_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute outlet revenue recomputed in one batch, so that nothing is late."""
    totals = {"rev": lines_revenue("items"), "u": lines_units("items"), "sold": has_lines("items")}
    orders = common.distinct_orders(spark, data_dir, cols=["store_id"], totals=totals).where("sold")
    win = with_window(orders.select("store_id", "event_time", "rev", "u"), "event_time", "1 minute")
    return win.groupBy("window_start", "window_end", "store_id").agg(
        F.sum("rev").alias("revenue"), F.count(F.lit(1)).alias("order_count"), F.sum("u").alias("units")
    )


# --- dimensions -------------------------------------------------------------

def _enrich(lines: DataFrame, stores: DataFrame, items: DataFrame, store_cond=None) -> DataFrame:
    stores = small(stores.select(F.col("store_id").alias("_sid"), "city", "region", "added_at"))
    items = small(items.select(F.col("item_id").alias("_iid"), "item_name", "category"))
    cond = lines["store_id"] == stores["_sid"]
    if store_cond is not None:
        cond = cond & store_cond(stores)
    out = lines.join(stores, cond, "left").join(items, lines["item_id"] == items["_iid"], "left")
    return out.select(
        *common.LINEAGE_COLS, "line_pos", "order_id", "store_id", "item_id", "qty", "line_amount", "event_time",
        "city", "region", "item_name", "category",
    )


def _silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = common.read_orders(spark, data_dir, cols=["order_id", "store_id", "items", *common.LINEAGE_COLS])
    return explode_lines(rows, keep=["order_id", "store_id", "event_time", *common.LINEAGE_COLS, "run_started_at"])


def gold_enriched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with outlet and menu attributes as loaded once when the query starts."""
    first_start = common.runs(spark, data_dir).select(F.min("started_at")).scalar()
    stores = tables.outlets(spark, data_dir).where(F.col("added_at").isNull() | (F.col("added_at") <= first_start))
    return _enrich(_silver_lines(spark, data_dir), stores, tables.menu(spark, data_dir))


def gold_enriched_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with dimensions as they stand when each line's run starts."""
    lines = _silver_lines(spark, data_dir)
    return _enrich(
        lines,
        tables.outlets(spark, data_dir),
        tables.menu(spark, data_dir),
        store_cond=lambda s: s["added_at"].isNull() | (s["added_at"] <= lines["run_started_at"]),
    )


def stale_dimension_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For outlets added during the day: lines read before and after their row existed."""
    added = tables.outlets(spark, data_dir).where(F.col("added_at").isNotNull()).select("store_id", "added_at")
    rows = common.read_orders(spark, data_dir, cols=["store_id", "items"]).select(
        "store_id", "run_started_at", F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0)).cast("long").alias("n")
    )
    hits = rows.join(small(added.select(F.col("store_id").alias("_sid"), F.col("added_at").alias("_added"))), rows["store_id"] == F.col("_sid"))
    per = hits.groupBy("_sid").agg(
        F.sum(F.when(F.col("run_started_at") < F.col("_added"), F.col("n")).otherwise(0)).alias("lines_before"),
        F.sum(F.when(F.col("run_started_at") >= F.col("_added"), F.col("n")).otherwise(0)).alias("lines_after"),
    )
    out = added.join(per, added["store_id"] == per["_sid"], "left")
    return out.select(
        "store_id", "added_at",
        F.coalesce("lines_before", F.lit(0)).cast("long").alias("lines_before"),
        F.coalesce("lines_after", F.lit(0)).cast("long").alias("lines_after"),
    )


# --- orders and payments ------------------------------------------------------

def _join_frames(spark: SparkSession, data_dir: str, delay_seconds: int = DELAY_SECONDS):
    """First-read orders flagged ``late``, first-read payments flagged ``late``, and the per-run cutoff."""
    runs = common.runs(spark, data_dir)
    orders = common.read_orders(spark, data_dir, cols=["order_id", "store_id", "order_total", *common.LINEAGE_COLS]).where(
        F.col("event_time").isNotNull()
    )
    pays = common.read_payments(spark, data_dir, cols=["payment_id", "order_id", "status", *common.LINEAGE_COLS]).where(
        F.col("event_time").isNotNull()
    )
    first = common.first_read(orders.select("order_id", "store_id", "order_total", "event_time", "run_id", "uploaded_at", *common.LINEAGE_COLS), "order_id")
    first_pay = common.first_read(pays.select("payment_id", "order_id", "status", "event_time", "run_id", "uploaded_at", *common.LINEAGE_COLS), "payment_id")
    marks = combine_min(
        run_cutoffs(first, runs, "event_time", delay_seconds),
        run_cutoffs(first_pay, runs, "event_time", delay_seconds),
    )
    o = attach(first, marks, cols=("wm_before",)).withColumn("late", is_late("event_time", "wm_before"))
    # A copy without its status mustn't hide a successful one, so these are chosen among successful copies.
    paid = common.first_read(pays.where(F.col("status") == "SUCCESS").select("payment_id", "order_id", "status", "event_time", "run_id", "uploaded_at", *common.LINEAGE_COLS), "payment_id")
    p = attach(paid, marks, cols=("wm_before",)).withColumn("late", is_late("event_time", "wm_before"))
    return o, p, marks


def _join_inputs(spark: SparkSession, data_dir: str, delay_seconds: int = DELAY_SECONDS):
    """Kept orders, kept successful payments and the per-run global cutoff.

    Each stream's cutoff is computed from its first-read copies (copies
    share their event time), so the deduplication shuffle feeds both the
    cutoff and the kept rows.
    """
    o, p, marks = _join_frames(spark, data_dir, delay_seconds)
    kept_orders = o.where(~F.col("late")).select("order_id", "store_id", "order_total", F.col("event_time").alias("order_time"))
    kept_pays = p.where(~F.col("late") & (F.col("status") == "SUCCESS")).select(
        "payment_id", F.col("order_id").alias("_pay_order_id"), F.col("event_time").alias("payment_time")
    )
    return kept_orders, kept_pays, marks


def _in_bound(orders: DataFrame, pays: DataFrame):
    return (
        (orders["order_id"] == pays["_pay_order_id"])
        & (pays["payment_time"] >= orders["order_time"])
        & (pays["payment_time"] <= orders["order_time"] + _within())
    )


def payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paired with successful payments within 15 minutes, under both cutoffs."""
    orders, pays, _ = _join_inputs(spark, data_dir)
    matched = orders.join(pays, _in_bound(orders, pays), "inner")
    return matched.select(
        "order_id", "payment_id", "order_time", "payment_time", millis_between("payment_time", "order_time").alias("delay_ms")
    )


def _unpaid_with_emission(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, pays, marks = _join_inputs(spark, data_dir)
    unpaid = orders.join(pays, _in_bound(orders, pays), "left_anti").withColumn("_deadline", F.col("order_time") + _within())
    emitted = first_run_reaching(unpaid, "_deadline", marks, "wm_after", prefix="emitted")
    return emitted.where(F.col("emitted_run_id").isNotNull())


def gold_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with no successful payment within 15 minutes, with the run that emits each."""
    return _unpaid_with_emission(spark, data_dir).select("order_id", "store_id", "order_time", "order_total", "emitted_run_id")


def unpaid_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each unpaid order its alert is written."""
    e = _unpaid_with_emission(spark, data_dir)
    return e.select(
        "order_id",
        "order_time",
        "emitted_run_id",
        F.col("emitted_at").alias("emitted_at"),
        seconds_between("emitted_at", "order_time").alias("delay_s"),
    )


# --- deduplication ------------------------------------------------------------

def dedup_orders_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """First on-time row per order_id, keys kept forever.

    Late rows are dropped first; of the rest the first-read row per order_id
    survives.  Copies share their event time, so the running maximum over
    first-read copies is the cutoff, and the first-read copy is on time exactly
    when some copy is: the survivors are the on-time first-read copies.
    """
    rows = common.read_orders(spark, data_dir, cols=["order_id", *common.LINEAGE_COLS]).where(F.col("event_time").isNotNull())
    first = common.first_read(rows.select("order_id", "event_time", "run_id", "uploaded_at", *common.LINEAGE_COLS), "order_id")
    marks = run_cutoffs(first, common.runs(spark, data_dir), "event_time", DELAY_SECONDS)
    survivors = attach(first, marks, cols=("wm_before",)).where(~is_late("event_time", "wm_before"))
    return survivors.select("order_id", "event_time", "run_id", *common.LINEAGE_COLS)


def dedup_orders_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """First on-time row per order_id, each key forgotten once the cutoff passes its time plus the delay.

    A copy that comes after its key was forgotten has the same event time and is
    late by then, so the survivors are those of :func:`dedup_orders_unbounded`.
    """
    return dedup_orders_unbounded(spark, data_dir)


def unpaid_orders_by_store_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid orders and their till value per outlet per 15-minute window of order time, as the stream emits them."""
    unpaid = _unpaid_with_emission(spark, data_dir)
    win = with_window(unpaid.select("store_id", "order_time", "order_total", "emitted_at"), "order_time", "15 minutes")
    return win.groupBy("window_start", "window_end", "store_id").agg(
        F.count(F.lit(1)).alias("unpaid_orders"),
        F.sum("order_total").cast("decimal(38,2)").alias("unpaid_value"),
        F.max("emitted_at").alias("last_emitted_at"),
    )


def unpaid_stream_vs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders on which the streaming unpaid job and the whole-data audit disagree, with the reason.

    ``order_dropped_late``: the order arrived behind the cutoff, so the
    stream never held it.  ``bound_not_expired``: the cutoff had not passed
    its 15-minute bound by the last run.  ``payment_dropped_late``: the paying
    record arrived behind the cutoff, so the stream reports an order the
    audit sees as paid.  ``invalid_payment_time`` and ``other`` cover the rest.
    """
    from ordertide.plans.payments import unpaid_orders_batch

    stream = gold_unpaid_orders(spark, data_dir).select(F.col("order_id").alias("_s"))
    batch = unpaid_orders_batch(spark, data_dir).select(F.col("order_id").alias("_b"))
    o, _, marks = _join_frames(spark, data_dir)
    final_a = marks.select(F.max("wm_after")).scalar()
    orders = o.select(F.col("order_id").alias("_o"), F.col("late").alias("_late"), (F.col("event_time") + _within()).alias("_deadline"))
    diff = stream.join(batch, stream["_s"] == batch["_b"], "full_outer").where(F.col("_s").isNull() | F.col("_b").isNull())
    diff = diff.withColumn("order_id", F.coalesce("_s", "_b"))
    j = diff.join(orders, diff["order_id"] == orders["_o"], "left")
    reason = (
        F.when(F.col("_s").isNull() & F.col("_late"), "order_dropped_late")
        .when(F.col("_s").isNull() & (F.col("_deadline") > final_a), "bound_not_expired")
        .when(F.col("_b").isNull(), "payment_dropped_late")
        .otherwise("other")
    )
    return j.select("order_id", F.col("_s").isNotNull().alias("in_stream"), F.col("_b").isNotNull().alias("in_batch"), reason.alias("reason"))
