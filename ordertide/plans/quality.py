"""Data-quality audits of the landed records: orphan keys, duplicates and
their origin, lost offsets, landing files and a per-order trace through the
layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.operators.broadcast import small
from ordertide.functions.time import parse_event_time
from ordertide.operators.dedup import READ_ORDER
from ordertide.operators.lines import explode_lines, line_count
from ordertide.operators.runs import assign_runs
from ordertide.operators.windows import with_window
from ordertide.plans import common
from ordertide.sources import tables

# Offsets are grouped into blocks of this many for gap finding, so no task ever
# has to order a whole topic partition.
OFFSET_BLOCK = 1 << 16


def orphan_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ids on orders with no outlet row of exactly the same text."""
    orders = common.distinct_orders(spark, data_dir, cols=["store_id"], valid_time=False, totals={"n": line_count("items")})
    stores = small(tables.outlets(spark, data_dir).select(F.col("store_id").alias("_sid")))
    orphans = orders.join(stores, orders["store_id"] == stores["_sid"], "left_anti")
    return orphans.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("n").alias("lines"))


def orphan_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids on order lines with no menu row of exactly the same text."""
    orders = common.distinct_orders(spark, data_dir, cols=["items"], valid_time=False)
    lines = explode_lines(orders, keep=["order_id"])
    items = small(tables.menu(spark, data_dir).select(F.col("item_id").alias("_iid")))
    orphans = lines.join(items, lines["item_id"] == items["_iid"], "left_anti")
    per_order = orphans.groupBy("item_id", "order_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("qty").alias("_units"))
    return per_order.groupBy("item_id").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("orders"), F.sum("_units").alias("units")
    )


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 1-minute window: landed records against distinct orders."""
    rows = tables.order_landing(spark, data_dir).select("order_id", parse_event_time("order_ts").alias("event_time"))
    win = with_window(rows.where(F.col("event_time").isNotNull()), "event_time", "1 minute")
    per_order = win.groupBy("window_start", "window_end", "order_id").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_order.groupBy("window_start", "window_end").agg(F.sum("_n").alias("records"), F.count(F.lit(1)).alias("distinct_orders"))
    return agg.withColumn("duplicates", F.col("records") - F.col("distinct_orders"))


def duplicate_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated order record, told apart as a pipeline replay or an application re-send."""
    rows = tables.order_landing(spark, data_dir).select("order_id", "topic", *READ_ORDER).repartition("order_id")
    order = [F.col(c) for c in READ_ORDER]
    per_order = Window.partitionBy("order_id").orderBy(*order)
    per_coord = Window.partitionBy("order_id", "topic", "kafka_partition", "kafka_offset").orderBy(*order)
    ranked = rows.select(
        "*",
        F.row_number().over(per_order).alias("_n"),
        F.first("file_name").over(per_order).alias("first_file"),
        F.row_number().over(per_coord).alias("_m"),
    )
    return ranked.where(F.col("_n") > 1).select(
        "order_id", "file_name", "kafka_partition", "kafka_offset",
        F.when(F.col("_m") > 1, "replay").otherwise("resend").alias("origin"),
        "first_file",
    )


def offset_gaps(offsets: DataFrame, keys) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each key's landed range.

    ``offsets`` has the key columns and ``offset``.  Offsets are split into
    fixed blocks: gaps inside a block come from ordering that block only, and
    gaps across blocks from the small table of per-block bounds.
    """
    keys = list(keys)
    o = offsets.select(*keys, "offset").distinct().withColumn("_blk", F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)))
    inner_w = Window.partitionBy(*keys, "_blk").orderBy("offset")
    inner = o.withColumn("_prev", F.lag("offset").over(inner_w)).where(F.col("offset") - F.col("_prev") > 1).select(
        *keys, (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end")
    )
    bounds = o.groupBy(*keys, "_blk").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across_w = Window.partitionBy(*keys).orderBy("_blk")
    across = bounds.withColumn("_prev_hi", F.lag("_hi").over(across_w)).where(F.col("_lo") - F.col("_prev_hi") > 1).select(
        *keys, (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end")
    )
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges missing from the landed order and payment topics."""
    def coords(df):
        return df.select("topic", "kafka_partition", F.col("kafka_offset").alias("offset"))

    both = coords(tables.order_landing(spark, data_dir)).unionByName(coords(tables.payment_landing(spark, data_dir)))
    return offset_gaps(both, ["topic", "kafka_partition"])


def landing_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: records, partitions, production span, run, and whether it only repeats earlier records."""
    cols = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "file_name", "uploaded_at"]
    both = tables.order_landing(spark, data_dir).select(*cols).unionByName(tables.payment_landing(spark, data_dir).select(*cols))
    coord = Window.partitionBy("topic", "kafka_partition", "kafka_offset")
    flagged = both.withColumn("_seen_before", F.min("uploaded_at").over(coord) < F.col("uploaded_at"))
    per_file = flagged.groupBy("file_name").agg(
        F.first("topic").alias("topic"),
        F.min("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("kafka_partition").alias("partitions"),
        F.min("kafka_ts").alias("first_produced"),
        F.max("kafka_ts").alias("last_produced"),
        F.bool_and("_seen_before").alias("replay"),
    )
    tagged = assign_runs(per_file, "uploaded_at", common.runs(spark, data_dir))
    return tagged.select("file_name", "topic", "uploaded_at", "records", "partitions", "first_produced", "last_produced", "run_id", "replay")


def order_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: landed copies, replays, lines, time validity, gold outcome and payment."""
    from ordertide.plans.gold import counted_orders
    from ordertide.plans.payments import paid_in_time

    rows = (
        tables.order_landing(spark, data_dir)
        .select("order_id", "order_ts", line_count("items").alias("lines"), "kafka_partition", "kafka_offset", "uploaded_at")
        .repartition("order_id")
    )
    coord = Window.partitionBy("order_id", "kafka_partition", "kafka_offset")
    flagged = rows.withColumn("_replay", F.col("uploaded_at") > F.min("uploaded_at").over(coord))
    base = flagged.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if("_replay").alias("replays"),
        F.max("lines").alias("lines"),
        F.first("order_ts").alias("order_ts"),
    ).withColumn("event_time", parse_event_time("order_ts"))
    counted = counted_orders(spark, data_dir).select(F.col("order_id").alias("_cid"), "late")
    paid = paid_in_time(spark, data_dir, base.where(F.col("event_time").isNotNull()).select("order_id", "event_time")).select(
        F.col("order_id").alias("_pid"), "paid"
    )
    out = base.join(counted, base["order_id"] == counted["_cid"], "left").join(paid, base["order_id"] == paid["_pid"], "left")
    return out.select(
        "order_id",
        "landed",
        "replays",
        "lines",
        F.col("event_time").isNotNull().alias("valid_time"),
        F.coalesce(~F.col("late"), F.lit(False)).alias("counted"),
        F.coalesce(F.col("late"), F.lit(False)).alias("dropped_late"),
        F.coalesce(F.col("paid"), F.lit(False)).alias("paid"),
    )
