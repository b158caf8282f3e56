"""Tables that change, far-off times, null outlets, odd payloads and unrecorded runs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ordertide.functions.payload import customer_order, with_parsed
from ordertide.operators.asof import interval_lookup
from ordertide.operators.runs import successful_runs
from ordertide.plans import common, gold, sales, windows
from ordertide.sources.schemas import JOB_RUNS, ORDER_LANDING
from tests import fixtures
from tests.conftest import data_root


def test_an_order_dated_far_in_the_future(spark, tmp_path):
    data = fixtures.write_tables(spark, str(tmp_path / "tables"))
    path = os.path.join(data, "order_landing.parquet")
    first = dict(zip(ORDER_LANDING.names, fixtures.order_rows()[-1]))
    future = first | {"order_id": "O-LATE", "order_ts": "9999-01-01T00:00:00.000Z"}
    spark.createDataFrame([tuple(future[c] for c in ORDER_LANDING.names)], ORDER_LANDING).write.mode("append").parquet(path)
    assert gold.dedup_orders_bounded(spark, data).where("order_id = 'O-LATE'").count() == 1
    gold.gold_unpaid_orders(spark, data).collect()


def test_lookup_equals_a_comparison_with_every_interval(spark):
    t = lambda minutes: dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)
    # from seconds to years long, with a gap
    bounds = [(None, 0), (0, 0.5), (0.5, 90), (100, 10_080), (10_080, 20_161), (20_161, 3_000_000)]
    spans = spark.createDataFrame([(lo if lo is None else t(lo), t(hi), i) for i, (lo, hi) in enumerate(bounds)], "lo timestamp, hi timestamp, i int")
    times = [-4_000_000, -1, 0, 0.2, 0.5, 0.6, 89, 90, 95, 100, 101, 9_999, 10_080, 10_081, 20_161, 20_162, 2_999_999, 3_000_000, 3_000_001]
    df = spark.createDataFrame([(m, t(m)) for m in map(float, times)] + [(None, None)], "m double, at timestamp")
    got = {r.m: r.i for r in interval_lookup(df, "at", spans, "lo", "hi", ["i"]).collect()}
    want = {float(m): next((i for i, (lo, hi) in enumerate(bounds) if (lo is None or m > lo) and m <= hi), None) for m in times}
    assert got == want | {None: None}


def test_orders_without_an_outlet_are_one_row(spark):
    odd = os.path.join(data_root(), "odd")
    for job in (gold.revenue_reconciliation, gold.sliding_overcount_ratio, sales.burst_peak_comparison):
        stores = [r.store_id for r in job(spark, odd).select("store_id").collect()]
        assert None in stores and len(stores) == len(set(stores))
    parts = gold.revenue_reconciliation(spark, odd)
    assert parts.where("difference != late_revenue + open_revenue").count() == 0


def test_order_lines_are_not_sorted_before_they_are_shuffled(spark, tmp_path, capsys):
    data = fixtures.write_tables(spark, str(tmp_path / "tables"))
    orders = common.distinct_orders(spark, data, cols=["items"])
    orders.explain()
    after, before = capsys.readouterr().out.split("Exchange")
    assert "Sort" in after and "Sort" not in before
    ids = [r["order_id"] for r in orders.collect()]
    assert len(ids) == len(set(ids)) > 0


def test_running_counts_never_fall_in_schedule_order(spark):
    odd = os.path.join(data_root(), "odd")
    runs = spark.read.parquet(os.path.join(odd, "job_runs.parquet")).select("run_id", F.coalesce("started_at", "scheduled_at").alias("at"))
    for job, column in ((windows.running_order_count, "total_rows"), (windows.running_distinct_orders, "distinct_orders")):
        rows = job(spark, odd).join(runs.distinct(), "run_id").where("at IS NOT NULL").orderBy("at", "run_id", column).collect()
        values = [r[column] for r in rows]
        assert values == sorted(values)


def test_a_run_without_a_start_reads_nothing_and_keeps_its_place(spark):
    t = lambda minutes: dt.datetime(2026, 9, 14, 10, minutes)
    rows = [(1, t(2), t(2), t(3), "SUCCEEDED"), (2, t(4), None, None, "SUCCEEDED"), (3, t(6), t(6), t(7), "SUCCEEDED")]
    got = successful_runs(spark.createDataFrame(rows, JOB_RUNS)).orderBy("run_seq").collect()
    assert [(r.run_id, r.prev_started_at) for r in got] == [(1, None), (2, t(2)), (3, t(2))]


def test_payload_fields_of_another_type_and_values_of_several_objects_are_null(spark):
    whole = '{"order_id": "o", "customer": "c", "amount": 1.5, "order_ts": 7}'
    # made-up values for the test
    cases = {
        whole: ("o", "c", 1.5, 7),
        f" {whole}\n": ("o", "c", 1.5, 7),
        '{"order_id": 123, "customer": null, "amount": 2, "order_ts": "7"}': (None, None, 2.0, None),
        '{"order_id": "o", "amount": "NaN", "order_ts": 7.5}': ("o", None, None, None),
        whole + whole: (None,) * 4,
        f"{whole}, {whole}": (None,) * 4,
        f"[{whole}]": (None,) * 4,
        whole[:-1]: (None,) * 4,
        "": (None,) * 4,
        None: (None,) * 4,
    }
    df = spark.createDataFrame([(k, None if k is None else k.encode()) for k in cases], "text string, value binary")
    got = {r[0]: tuple(r)[1:] for r in with_parsed(df).select("text", *customer_order().values()).collect()}
    assert got == cases
