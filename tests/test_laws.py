"""Stated laws of the jobs, checked on the sf0.01 tables, and every job on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from ordertide.plans import gold, sales, topic, windows
from ordertide.plans.catalog import JOBS
from ordertide.sources import tables
from tests.conftest import data_root, sf_dir

D = sf_dir("0.01")


def _one(df, expr):
    return df.select(expr).first()[0]


def test_window_membership_has_four_windows_per_order(spark):
    m = windows.window_membership(spark, D)
    per = m.groupBy("order_id").count()
    assert per.where(F.col("count") != 4).count() == 0
    assert m.where((F.col("window_start") > F.col("event_time")) | (F.col("window_end") <= F.col("event_time"))).count() == 0


def test_running_counts_end_at_table_totals(spark):
    landing = tables.order_landing(spark, D)
    total = [r.total_rows for r in windows.running_order_count(spark, D).orderBy("run_id").collect()]
    assert total == sorted(total) and total[-1] == landing.count()
    distinct = [r.distinct_orders for r in windows.running_distinct_orders(spark, D).orderBy("run_id").collect()]
    assert distinct == sorted(distinct) and distinct[-1] == landing.select("order_id").distinct().count()


def test_reconciliation_gap_is_late_plus_open(spark):
    r = gold.revenue_reconciliation(spark, D)
    assert r.where(F.col("difference") != F.col("late_revenue") + F.col("open_revenue")).count() == 0


def test_sliding_total_is_about_four_times_tumbling(spark):
    r = gold.sliding_overcount_ratio(spark, D).where(F.col("tumbling_revenue") > 20000)
    assert r.count() > 0
    assert r.where((F.col("ratio") < 3.5) | (F.col("ratio") > 4.5)).count() == 0


def test_sliding_peak_never_below_tumbling_peak(spark):
    assert sales.burst_peak_comparison(spark, D).where(F.col("gain") < 0).count() == 0


def test_backfill_counts_at_least_gold_and_totals_match_corrected(spark):
    back = gold.backfill_store_revenue(spark, D)
    tumb = gold.gold_store_revenue_tumbling(spark, D).select("window_start", "store_id", F.col("order_count").alias("g"))
    j = tumb.join(back, ["window_start", "store_id"], "left")
    assert j.where(F.col("order_count").isNull() | (F.col("order_count") < F.col("g"))).count() == 0
    corrected = gold.corrected_daily_revenue(spark, D)
    assert _one(back, F.sum("revenue")) == _one(corrected, F.sum("revenue"))
    assert _one(back, F.sum("order_count")) == _one(corrected, F.sum("order_count"))


def test_stale_lines_are_the_fresh_join_misses(spark):
    stale = {r.store_id: r.lines_before for r in gold.stale_dimension_lines(spark, D).collect()}
    fresh = gold.gold_enriched_fresh(spark, D).where(F.col("store_id").isin(list(stale)) & F.col("region").isNull())
    missed = {r.store_id: r["count"] for r in fresh.groupBy("store_id").count().collect()}
    assert {k: v for k, v in stale.items() if v} == missed


def test_bounded_dedup_equals_unbounded_when_copies_share_time(spark):
    a = gold.dedup_orders_unbounded(spark, D).select("order_id", "event_time", "run_id")
    b = gold.dedup_orders_bounded(spark, D).select("order_id", "event_time", "run_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_customers_within_five_percent(spark):
    approx = topic.approx_distinct_customers_by_window(spark, D)
    d = topic.decoded(spark, D).where(F.col("order_ts").isNotNull())
    exact = d.groupBy(F.window("event_time", "10 minutes").start.alias("window_start")).agg(F.count_distinct("customer").alias("exact"))
    j = approx.join(exact, "window_start")
    n = j.count()
    ok = j.where(F.abs(F.col("customers") - F.col("exact")) <= 0.05 * F.col("exact")).count()
    assert n > 0 and ok >= 0.95 * n


@pytest.mark.parametrize("name", sorted(JOBS))
def test_every_job_runs_on_odd_tables(spark, name):
    odd = os.path.join(data_root(), "odd")
    df = JOBS[name](spark, odd)
    df.write.format("noop").mode("overwrite").save()
    assert len(df.columns) > 0


def test_late_capture_is_what_the_correction_adds_back(spark):
    late = gold.late_order_capture(spark, D)
    corrected = gold.corrected_daily_revenue(spark, D)
    assert late.count() == _one(corrected, F.sum("late_orders"))
    assert late.where(F.col("event_time") > F.col("cutoff")).count() == 0


def test_unpaid_windows_total_the_unpaid_orders(spark):
    per_window = gold.unpaid_orders_by_store_window(spark, D)
    assert _one(per_window, F.sum("unpaid_orders")) == gold.gold_unpaid_orders(spark, D).count()


def test_pivot_and_rollup_totals_agree_with_distinct_orders(spark):
    from ordertide.plans import common

    orders = common.distinct_orders(spark, D, cols=["store_id"])
    pivot = sales.channel_pivot_by_store(spark, D)
    assert pivot.where(F.col("total") != F.col("dine_in") + F.col("takeaway") + F.col("delivery") + F.col("drive_thru") + F.col("other")).count() == 0
    assert _one(pivot, F.sum("total")) == orders.count()
    chain = sales.sales_rollup(spark, D).where(F.col("level") == "all")
    assert _one(chain, F.sum("orders")) == orders.count()
    stores = sales.sales_rollup(spark, D).where(F.col("level") == "store")
    assert _one(stores, F.sum("revenue")) == _one(chain, F.sum("revenue"))
