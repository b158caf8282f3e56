"""Sales reports over distinct orders: by day, window, channel, region,
category, item and outlet.

Orders land more than once; every report here counts one copy per order_id
and skips orders whose event time does not parse.  Order-grain reports total
the line items inside each order row; item-grain reports explode the lines.
Dimension tables are small and fixed in size and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.operators.broadcast import small
from ordertide.functions.money import LINE_AMOUNT
from ordertide.functions.time import local_hour_start
from ordertide.operators.dedup import READ_ORDER, first_copy
from ordertide.operators.lines import explode_lines, has_lines, lines_revenue, lines_total, lines_units
from ordertide.operators.topk import top_n
from ordertide.operators.windows import with_window
from ordertide.plans import common
from ordertide.plans.payments import paid_in_time
from ordertide.sources import tables

CHANNELS = ["DINE_IN", "TAKEAWAY", "DELIVERY", "DRIVE_THRU"]


def _zero():
    return F.lit(0).cast(LINE_AMOUNT)


def store_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date and outlet: orders, revenue, units and orders paid in 15 minutes."""
    totals = {"rev": lines_total("items"), "u": lines_units("items")}
    orders = common.distinct_orders(spark, data_dir, cols=["store_id"], totals=totals)
    orders = paid_in_time(spark, data_dir, orders)
    per = orders.groupBy("order_date", "store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("rev"), _zero()).alias("revenue"),
        F.coalesce(F.sum("u"), F.lit(0).cast("long")).alias("units"),
        F.count_if("paid").alias("paid_orders"),
    )
    stores = small(tables.outlets(spark, data_dir).select(F.col("store_id").alias("_sid"), "city", "region"))
    out = per.join(stores, per["store_id"] == stores["_sid"], "left")
    return out.select(
        "order_date", "store_id", "city", "region", "orders", "revenue", "units", "paid_orders",
        (F.col("orders") - F.col("paid_orders")).alias("unpaid_orders"),
    )


def channel_revenue_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and average ticket per channel per 15-minute window."""
    orders = common.distinct_orders(spark, data_dir, cols=["channel"], totals={"rev": lines_revenue("items")})
    win = with_window(orders.select("channel", "event_time", "rev"), "event_time", "15 minutes")
    agg = win.groupBy("window_start", "window_end", "channel").agg(F.count(F.lit(1)).alias("orders"), F.sum("rev").alias("revenue"))
    return agg.withColumn("avg_ticket", F.col("revenue").cast("double") / F.col("orders").cast("double"))


def _distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = common.distinct_orders(spark, data_dir, cols=["store_id", "items"])
    return explode_lines(orders, keep=["order_id", "store_id", "event_time"])


def category_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue, units and orders by outlet region and menu category."""
    lines = _distinct_lines(spark, data_dir).withColumn("hour_start", local_hour_start("event_time"))
    stores = small(tables.outlets(spark, data_dir).select(F.col("store_id").alias("_sid"), "region"))
    items = small(tables.menu(spark, data_dir).select(F.col("item_id").alias("_iid"), "category"))
    enriched = lines.join(stores, lines["store_id"] == stores["_sid"], "left").join(items, lines["item_id"] == items["_iid"], "left")
    keys = ["hour_start", "region", "category"]
    per_order = enriched.groupBy(*keys, "order_id").agg(F.sum("line_amount").alias("rev"), F.sum("qty").alias("u"))
    return per_order.groupBy(*keys).agg(
        F.sum("rev").alias("revenue"), F.sum("u").alias("units"), F.count(F.lit(1)).alias("orders")
    )


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders and revenue at outlet, city, region and chain level."""
    orders = common.distinct_orders(spark, data_dir, cols=["store_id"], totals={"rev": lines_revenue("items")})
    stores = small(tables.outlets(spark, data_dir).select(F.col("store_id").alias("_sid"), "city", "region"))
    o = orders.join(stores, orders["store_id"] == stores["_sid"], "left").select(
        "order_date", "region", "city", "store_id", "rev"
    )
    sets = [
        ["order_date", "region", "city", "store_id"],
        ["order_date", "region", "city"],
        ["order_date", "region"],
        ["order_date"],
    ]
    agg = o.groupingSets(sets, "order_date", "region", "city", "store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("rev").alias("revenue"),
        F.grouping_id("order_date", "region", "city", "store_id").alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "city").when(F.col("_gid") == 3, "region").otherwise("all")
    return agg.select(level.alias("level"), "order_date", "region", "city", "store_id", "orders", F.coalesce("revenue", _zero()).alias("revenue"))


def top_items_per_store_hour(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` best-selling items by units per outlet per local hour."""
    lines = _distinct_lines(spark, data_dir).withColumn("hour_start", local_hour_start("event_time"))
    per_item = lines.groupBy("store_id", "hour_start", "item_id").agg(F.sum("qty").alias("units"), F.sum("line_amount").alias("revenue"))
    ranked = top_n(per_item, ["store_id", "hour_start"], [F.col("units").desc_nulls_last(), F.col("item_id").asc_nulls_last()], n)
    return ranked.select("store_id", "hour_start", F.col("rank").cast("int").alias("rank"), "item_id", "units", "revenue")


def channel_pivot_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per outlet with one column per sales channel."""
    orders = common.distinct_orders(spark, data_dir, cols=["store_id", "channel"])
    bucket = F.when(F.col("channel").isin(CHANNELS), F.lower("channel")).otherwise("other")
    names = [c.lower() for c in CHANNELS] + ["other"]
    pivoted = orders.select("store_id", bucket.alias("_ch")).groupBy("store_id").pivot("_ch", names).count()
    filled = pivoted.select("store_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names])
    total = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    return filled.withColumn("total", total)


def item_spikes(spark: SparkSession, data_dir: str, min_units: int = 10, factor: float = 3.0) -> DataFrame:
    """Item windows of 5 minutes whose units exceed ``factor`` x the mean of the six windows before."""
    lines = _distinct_lines(spark, data_dir)
    per = with_window(lines.select("item_id", "event_time", "qty"), "event_time", "5 minutes").groupBy("item_id", "window_start").agg(
        F.sum("qty").alias("units")
    )
    start_s = F.unix_seconds("window_start")
    prior = Window.partitionBy("item_id").orderBy(start_s).rangeBetween(-6 * 300, -300)
    per = per.withColumn("baseline", F.coalesce(F.sum("units").over(prior), F.lit(0)).cast("double") / F.lit(6.0))
    spikes = per.where((F.col("units") >= min_units) & (F.col("units") > F.lit(factor) * F.col("baseline")))
    return spikes.select(
        "item_id", "window_start", "units", "baseline",
        F.when(F.col("baseline") != 0, F.col("units") / F.col("baseline")).alias("ratio"),
    )


def burst_peak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet: peak 2-minute revenue under tumbling windows against 30-second sliding ones."""
    orders = common.distinct_orders(spark, data_dir, cols=["store_id"], totals={"rev": lines_revenue("items")}).select(
        "store_id", "event_time", "rev"
    )

    def peak(slide):
        w = with_window(orders, "event_time", "2 minutes", slide)
        per = w.groupBy("store_id", "window_start").agg(F.coalesce(F.sum("rev"), _zero()).alias("revenue"))
        best = F.max_by(F.struct("revenue", "window_start"), F.struct(F.col("revenue"), -F.unix_micros("window_start")))
        return per.groupBy("store_id").agg(best.alias("_best"))

    t = peak(None).select("store_id", F.col("_best.window_start").alias("tumbling_start"), F.col("_best.revenue").alias("tumbling_peak"))
    s = peak("30 seconds").select(F.col("store_id").alias("_sid"), F.col("_best.window_start").alias("sliding_start"), F.col("_best.revenue").alias("sliding_peak"))
    out = t.join(s, t["store_id"].eqNullSafe(s["_sid"]))
    return out.select(
        "store_id", "tumbling_start", "tumbling_peak", "sliding_start", "sliding_peak",
        (F.col("sliding_peak") - F.col("tumbling_peak")).cast(LINE_AMOUNT).alias("gain"),
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of items: orders with both, orders with each, and how much more often than chance they meet.

    Orders with the same items are counted first; pairs are then formed once per set of items.
    """
    distinct = F.array_sort(F.array_distinct(F.filter(F.transform("items", lambda i: i["item_id"]), lambda i: i.isNotNull())))
    orders = first_copy(tables.order_landing(spark, data_dir).select("order_id", distinct.alias("ids"), *READ_ORDER), "order_id")
    sets = orders.where(F.size("ids") > 0).groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    singles = sets.select(F.explode("ids").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("orders"))
    placed = sets.select("ids", "n", F.posexplode("ids").alias("_at", "item_a"))
    later = F.explode(F.slice("ids", F.col("_at") + 2, F.size("ids")))
    pairs = placed.select("item_a", later.alias("item_b"), "n").groupBy("item_a", "item_b").agg(F.sum("n").alias("orders_both"))
    total = sets.select(F.sum("n")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(singles.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")), f"item_{side}")
    lift = F.col("orders_both").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("item_a", "item_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def enriched_category_revenue_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue and units per menu category, with the parts of outlets added during the day and of unknown ones.

    An outlet counts as known from the first run that starts after it was added.
    """
    rows = common.read_orders(spark, data_dir, cols=["order_id", "store_id", "items", *common.LINEAGE_COLS]).where(F.col("event_time").isNotNull() & has_lines("items"))
    orders = common.first_read(rows.select("order_id", "store_id", "items", "event_time", "run_started_at", "uploaded_at", *common.LINEAGE_COLS), "order_id")
    lines = explode_lines(orders, keep=["store_id", "event_time", "run_started_at"])
    stores = small(tables.outlets(spark, data_dir).select(F.col("store_id").alias("_sid"), F.col("added_at").alias("_added")))
    known = (F.col("store_id") == F.col("_sid")) & (F.col("_added").isNull() | (F.col("_added") <= F.col("run_started_at")))
    menu = small(tables.menu(spark, data_dir).select("item_id", "category"))
    total = lambda value: F.coalesce(F.sum(value), _zero()).cast("decimal(38,2)")
    return lines.join(stores, known, "left").join(menu, "item_id", "left").groupBy(local_hour_start("event_time").alias("hour_start"), "category").agg(
        total("line_amount").alias("revenue"),
        F.coalesce(F.sum(F.col("qty").cast("long")), F.lit(0)).alias("units"),
        total(F.when(F.col("_added").isNotNull(), F.col("line_amount"))).alias("added_revenue"),
        total(F.when(F.col("_sid").isNull(), F.col("line_amount"))).alias("unmatched_revenue"),
    )
