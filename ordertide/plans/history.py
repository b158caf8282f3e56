"""Dimension history: one row per version of a dimension row, and facts joined to the version in force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.broadcast import small
from ordertide.operators.lines import lines_total
from ordertide.plans import common
from ordertide.sources.versions import VersionedTable


def next_history(history: DataFrame, now: DataFrame, at: Column, key: str, attributes: list[str]) -> DataFrame:
    """The history after comparing it with the dimension as it stands at the instant ``at``.

    ``history`` has ``key``, ``version``, ``valid_from``, ``valid_to`` and ``attributes``.  A row whose
    attributes differ from its open version closes that version and opens the next; a new
    key opens version 0, valid from ``at`` on, or from ever if the history was empty.  Keys that
    are gone close their version.  Comparing the same dimension again changes nothing.
    """
    first = history.isEmpty()
    old = F.struct("version", "valid_from", *attributes)
    latest = history.groupBy(key).agg(F.max("version").alias("_last"))
    present = history.where("valid_to IS NULL").select(key, old.alias("_old")).join(latest, key, "right")
    both = present.join(now.select(key, F.struct(*attributes).alias("_new")), key, "full_outer")
    same = F.struct(*[F.col(f"_old.{a}") for a in attributes]).eqNullSafe(F.col("_new"))
    is_open, exists = F.col("_old").isNotNull(), F.col("_new").isNotNull()

    def version(number: Column, start: Column, end: Column, values: str) -> Column:
        return F.struct(number.cast("int").alias("version"), start.cast("timestamp").alias("valid_from"), end.cast("timestamp").alias("valid_to"), *[F.col(f"{values}.{a}").alias(a) for a in attributes])

    never = F.lit(None)
    kept = F.when(is_open, version(F.col("_old.version"), F.col("_old.valid_from"), F.when(~(exists & same), at), "_old"))
    opened = F.when(exists & ~(is_open & same), version(F.coalesce(F.col("_last") + 1, F.lit(0)), never if first else at, never, "_new"))
    changed = both.select(key, F.inline(F.filter(F.array(kept, opened), lambda v: v.isNotNull())))
    return history.where("valid_to IS NOT NULL").select(changed.columns).unionByName(changed)


def in_force(facts: DataFrame, history: DataFrame, key: str, at: str) -> Column:
    """The join condition of facts with the version of their key in force at ``at``; each fact meets at most one."""
    return (
        (facts[key] == history[key])
        & (history["valid_from"].isNull() | (facts[at] >= history["valid_from"]))
        & (history["valid_to"].isNull() | (facts[at] < history["valid_to"]))
    )


def revenue_by_version(landed_orders: DataFrame, table: VersionedTable) -> DataFrame:
    """Orders and revenue per version of an outlet, each order credited to the version in force at its event time.

    Orders count once, by their first copy with a valid time.  Versions without orders
    stay, with zeros; orders whose outlet has no history are left out.
    """
    rows = landed_orders.select("order_id", "store_id", common.parse_event_time("order_ts").alias("event_time"), lines_total("items").alias("_revenue"), "uploaded_at", *common.LINEAGE_COLS)
    orders = common.first_read(rows.where(F.col("event_time").isNotNull()), "order_id")
    history = table.read()
    versions = small(history.select("store_id", "version", "valid_from", "valid_to"))
    totals = orders.join(versions, in_force(orders, versions, "store_id", "event_time")).groupBy(versions["store_id"], "version").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_revenue").alias("revenue")
    )
    out = history.join(totals, ["store_id", "version"], "left")
    return out.select(
        "store_id", "version", "region", "valid_from", "valid_to",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
